"""String cleaning helpers: null handling, whitespace normalization and truncation."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    nullif,
    regexp_replace,
    substring,
    trim,
    when,
)

from recordlake.functions.expressions import ColumnOrName, as_column

ELLIPSIS = "…"

# Unicode whitespace and the separators U+001C to U+001F. Java's \s matches only ASCII.
WHITESPACE_PATTERN = r"[\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Matches a run of whitespace other than a single plain space. The leading character class cheaply
# rejects printable ASCII, which makes scanning ordinary text several times faster.
_IRREGULAR_WHITESPACE_PATTERN = rf"[\t- \x85-\x{{3000}}](?!(?<= )[!-~])(?<={WHITESPACE_PATTERN}){WHITESPACE_PATTERN}*"


def null_as_blank(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def is_non_empty(text: ColumnOrName) -> Column:
    """Check whether the text is neither null nor empty."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def blank_as_null(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Match the entire text against `pattern`, without allowing a trailing newline as `$` does."""
    return as_column(text).rlike(rf"^(?:{pattern})\z")


def cleaned(text: ColumnOrName) -> Column:
    """Collapse each run of whitespace to one space, trim both ends and convert null to ''."""
    return trim(regexp_replace(null_as_blank(text), _IRREGULAR_WHITESPACE_PATTERN, " "))


def truncate_text(text: ColumnOrName, max_chars: int) -> Column:
    """Truncate to `max_chars` code points plus an ellipsis if longer. 0 disables truncation."""
    text = as_column(text)
    if max_chars <= 0:
        return text
    truncated = concat(substring(text, 1, max_chars), lit(ELLIPSIS))
    return when(length(text) > max_chars, truncated).otherwise(text)


def parse_bigint(text: ColumnOrName) -> Column:
    """Parse the text as a bigint if it consists of 1 to 18 digits, else return null."""
    return when(full_match(text, "[0-9]{1,18}"), as_column(text).cast("bigint"))
