"""Format and parse CSV in string columns: minimal quoting, doubled quotes, literal backslashes."""

import re
from urllib.parse import quote

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    try_url_decode,
    url_encode,
    when,
)

from recordlake.functions.expressions import ColumnOrName, built_once

# All quantifiers are possessive, so matching takes linear time and constant stack space.
_QUOTED_PATTERN = r'(?:"(?:[^"]++|"")*+")?+'
_CELL_PATTERN = rf"{_QUOTED_PATTERN}(?:[^,\r\n]++|\r(?!\n))*+"
_ROW_PATTERN = rf"(?!\r?\n|\z){_CELL_PATTERN}(?:,{_CELL_PATTERN})*+"

# A sentinel for the empty name (never produced by escaping), and the pattern of escaped stems.
_EMPTY_STEM = "%"
_ESCAPED_STEM_PATTERN = r"^(?:[\w~-]|%[0-9A-F]{2})++\z"


@built_once
def csv_line(*names: str) -> Column:
    """Serialize the named string columns as one CSV row, without a line terminator."""
    quote_char = lit('"')
    escaped_quote = lit('""')

    def format_cell(name: str) -> Column:
        text = coalesce(name, lit(""))
        needs_quoting = text.contains(",") | text.contains('"')
        needs_quoting = needs_quoting | text.contains("\n") | text.contains("\r")
        quoted = concat(
            quote_char, replace(text, quote_char, escaped_quote), quote_char
        )
        return when(needs_quoting, quoted).otherwise(text)

    return concat_ws(",", *map(format_cell, names))


@built_once
def line_bytes(*names: str) -> Column:
    """Return the UTF-8 byte size of the named columns as a CSV row, including the line terminator."""
    return octet_length(csv_line(*names)).cast("bigint") + 1


def header_line(*names: str) -> str:
    return ",".join(names) + "\n"


def split_rows(text: ColumnOrName) -> Column:
    """Split CSV text into non-empty rows on LF or CRLF outside quotes."""
    return regexp_extract_all(text, lit(_ROW_PATTERN), 0)


def split_cells(row: ColumnOrName) -> Column:
    """Split a CSV row into unquoted cell values."""

    def unquote_cell(cell: Column) -> Column:
        inner = substring(cell, 2, length(cell) - 2)
        is_quoted = cell.startswith('"') & cell.endswith('"')
        return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(cell)

    cells = regexp_extract_all(
        concat(row, lit(",")), lit(f"({_QUOTED_PATTERN}[^,]*+),"), 1
    )
    return transform(cells, unquote_cell)


def file_stem(name: str) -> str:
    """Percent-encode a name, including dots, to prevent hidden files and path traversal."""
    return re.sub("^_", "%5F", quote(name, safe="").replace(".", "%2E")) or _EMPTY_STEM


@built_once
def stem_of_name(name: str) -> Column:
    """Apply the `file_stem` encoding to the named column."""
    stem = url_encode(name)
    for search, replacement in {"+": "%20", "*": "%2A", ".": "%2E", "%7E": "~"}.items():
        stem = replace(stem, lit(search), lit(replacement))
    return when(col(name) == "", _EMPTY_STEM).otherwise(
        regexp_replace(stem, "^_", "%5F")
    )


def decode_file_stem(stem: Column) -> Column:
    """Decode a stem produced by `file_stem`, leaving invalid encodings unchanged."""
    decoded = when(stem.rlike(_ESCAPED_STEM_PATTERN), try_url_decode(stem))
    return coalesce(when(stem == _EMPTY_STEM, ""), decoded, stem)
