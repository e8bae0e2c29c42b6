"""Convert dotted version numbers to string keys that sort in version order."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    when,
)

from recordlake.functions.expressions import ColumnOrName, let
from recordlake.functions.text import cleaned

# Sentinels that sort before and after every version key.
BEFORE_ALL, AFTER_ALL = "", "~"

_VERSION_PATTERN = r"^([0-9]{1,18}(?:\.[0-9]{1,18})*+)(?:-([0-9A-Za-z]+))?\z"
_WILDCARD_PATTERN = r"^(?:[0-9]{1,18}\.)*+\*\z"


def version_key(version: ColumnOrName) -> Column:
    """Build a sort key such that 1.9 < 1.10-rc1 < 1.10 = 1.10.0 < 1.10.1.

    Pre-release tags compare lexicographically. Returns null for values that cannot be ordered,
    such as a commit hash or free text.
    """

    def build_key(text: Column) -> Column:
        release = regexp_replace(
            regexp_extract(text, _VERSION_PATTERN, 1), r"(?:\.0++)++\z", ""
        )
        tag = regexp_extract(text, _VERSION_PATTERN, 2)
        # '!' sorts before '#', and both sort before the '.' that starts another version component.
        suffix = when(tag == "", "#").otherwise(concat(lit("!"), tag))
        return when(
            text.rlike(_VERSION_PATTERN), concat(_zero_pad_numbers(release), suffix)
        )

    return let(cleaned(version), build_key)


def bound_key(bound: ColumnOrName) -> Column:
    """Build a key like `version_key`, allowing a final `*` that sorts after every number."""

    def build_key(text: Column) -> Column:
        wildcard_key = _zero_pad_numbers(translate(text, "*", AFTER_ALL))
        return when(text.rlike(_WILDCARD_PATTERN), wildcard_key).otherwise(
            version_key(text)
        )

    return let(cleaned(bound), build_key)


def successor_key(key: Column) -> Column:
    """Return a key between `key` and every later version's key, to make a bound exclusive."""
    return concat(key, lit(" "))


def _zero_pad_numbers(text: Column) -> Column:
    """Left-pad every number with zeros to 18 digits."""
    padded = regexp_replace(text, "[0-9]+", "0" * 17 + "$0")
    return regexp_replace(padded, "[0-9]*([0-9]{18})", "$1")
