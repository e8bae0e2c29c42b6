"""Validate, parse, sort and bucket CVE IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from recordlake.functions.expressions import ColumnOrName, as_column, built_once
from recordlake.functions.text import blank_as_null, full_match

ID_PATTERN = "CVE-[0-9]{4}-[0-9]+"

# Size of an ID range, in consecutive sequence numbers within a year.
_IDS_PER_RANGE = 100_000

_YEAR_PATTERN = r"^[^-]*-([0-9]{1,9})(?:-|\z)"
_YEAR_AND_SEQUENCE_PATTERN = r"^[^-]*-([0-9]{1,9})-([0-9]{1,18})\z"
_MAX_YEAR_SENTINEL = 10**9


def is_well_formed(cve_id: ColumnOrName) -> Column:
    return full_match(cve_id, ID_PATTERN)


@built_once
def id_year(cve_id: ColumnOrName) -> Column:
    """Extract the year (the second '-'-separated part) as an int, or null if it is not numeric."""
    return blank_as_null(regexp_extract(cve_id, _YEAR_PATTERN, 1)).cast("int")


@built_once
def natural_key(cve_id: ColumnOrName) -> Column:
    """Build a natural sort key: a struct of year, sequence number and text, so -2 precedes -10.

    IDs missing either number sort last. Select the key as a column before sorting by it, because
    a sort re-evaluates its expressions for every comparison.
    """

    def extract_number(group: int) -> Column:
        digits = blank_as_null(
            regexp_extract(cve_id, _YEAR_AND_SEQUENCE_PATTERN, group)
        )
        return coalesce(digits.cast("bigint"), lit(_MAX_YEAR_SENTINEL))

    return struct(
        extract_number(1).alias("year"),
        extract_number(2).alias("sequence"),
        as_column(cve_id).alias("text"),
    )


@built_once
def id_range(cve_id: ColumnOrName) -> Column:
    """Build a key that groups IDs by year and sequence number bucket.

    An ID missing either number gets a group of its own.
    """
    key = natural_key(cve_id)
    bucket = call_function("div", key.sequence, lit(_IDS_PER_RANGE))
    return struct(key.year, bucket, when(key.year == _MAX_YEAR_SENTINEL, key.text))


def extract_cve_ids(text: ColumnOrName) -> Column:
    """Extract the distinct well-formed CVE IDs that occur anywhere in the text."""
    return array_distinct(regexp_extract_all(text, lit(ID_PATTERN), 0))
