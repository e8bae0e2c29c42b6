"""Helpers for date and timestamp strings. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    substring,
    substring_index,
    unix_micros,
    when,
)

from recordlake.functions.expressions import ColumnOrName, as_column, built_once
from recordlake.functions.text import cleaned, full_match

ONE_HOUR = "INTERVAL 1 HOUR"

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_UTC_TIME_PATTERN = (
    r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?(?:Z|\+00:00)"
)
_MICROS_PER_HOUR = 3_600_000_000


@built_once
def day_text(timestamp_text: ColumnOrName) -> Column:
    """Return the cleaned text before the first 'T' ('' if null), without validation or time zone conversion."""
    return substring_index(cleaned(timestamp_text), "T", 1)


@built_once
def valid_date(text: ColumnOrName) -> Column:
    """Parse a strict YYYY-MM-DD date, returning null if it is invalid."""
    return when(full_match(text, _DATE_PATTERN), as_column(text).try_cast("date"))


@built_once
def valid_time(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 UTC timestamp, returning null if it is invalid."""
    return when(
        full_match(text, f"{_DATE_PATTERN}T{_UTC_TIME_PATTERN}"),
        as_column(text).try_cast("timestamp"),
    )


def run_day(run_utc: ColumnOrName) -> Column:
    """Return the run date: the first ten characters of the run timestamp."""
    return substring(run_utc, 1, 10)


def utc_hour(timestamp: ColumnOrName) -> Column:
    """Convert `timestamp` to hours since the Unix epoch, rounded down."""
    micros = unix_micros(timestamp)
    micros_per_hour = lit(_MICROS_PER_HOUR)
    return call_function("div", micros - pmod(micros, micros_per_hour), micros_per_hour)


def utc_date(timestamp: ColumnOrName) -> Column:
    return date_from_unix_date(floor(utc_hour(timestamp) / 24).cast("int"))
