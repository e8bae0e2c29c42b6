"""Convert arrays to and from delimited strings, such as `a | b | …(+7)`."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    element_at,
    format_string,
    size,
    split,
    when,
)

from recordlake.functions.expressions import ColumnOrName, as_column, built_once, let
from recordlake.functions.text import ELLIPSIS, full_match

# The published list format: the separator and the maximum number of values in a capped list.
SEPARATOR = " | "
LIST_CAP = 50


def pack(values: ColumnOrName) -> Column:
    """Join all values into a delimited string. An empty or null array gives ''."""
    return concat_ws(SEPARATOR, values)


def pack_with_overflow(head: ColumnOrName, total_count: ColumnOrName) -> Column:
    """Join `head`, the first of `total_count` values, with a marker counting any omitted ones."""
    omitted_count = as_column(total_count) - size(head)
    marker = when(omitted_count > 0, format_string(f"{ELLIPSIS}(+%d)", omitted_count))
    return concat_ws(SEPARATOR, head, marker)


def pack_capped(values: ColumnOrName, cap: int = LIST_CAP) -> Column:
    """Join at most `cap` values, appending an overflow marker if there are more."""
    return let(
        as_column(values),
        lambda items: pack_with_overflow(F.slice(items, 1, cap), size(items)),
    )


@built_once
def unpack(cell: ColumnOrName) -> Column:
    """Split a cell into distinct non-empty values in first-seen order, without overflow markers."""
    values = F.filter(
        _split_packed(cell), lambda value: (value != "") & ~_is_overflow_marker(value)
    )
    return array_distinct(values)


def is_truncated(cell: ColumnOrName) -> Column:
    """Check whether the cell ends with an overflow marker, meaning that values were omitted."""
    return _is_overflow_marker(element_at(_split_packed(cell), -1))


def _split_packed(cell: ColumnOrName) -> Column:
    return split(cell, re.escape(SEPARATOR))


def _is_overflow_marker(value: Column) -> Column:
    return value.startswith(ELLIPSIS) & full_match(value, rf"{ELLIPSIS}\(\+[0-9]+\)")
