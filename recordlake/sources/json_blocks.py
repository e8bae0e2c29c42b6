"""Parallel reader for the elements of a single large JSON array or object.

A comma separates two elements only if it is outside any string and at the array's nesting depth.
Both depend on all preceding bytes, so the file is indexed by byte block in three passes:

1. A block can start inside or outside a string. Count its quotes and compute the net depth change
   for both cases. Running sums over these summaries resolve each block's actual start state.
2. From that state, locate the array's brackets in each block and count the commas between them.
3. Split the array at the first comma of each block and parse the parts in parallel. The comma
   counts give each part's starting position and expected number of elements.

Every byte is parsed either in a part or in the small *envelope* around the array, so malformed JSON
anywhere in the file fails the read.
"""

import json
import posixpath
from collections.abc import Iterator
from itertools import batched
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    isnull,
    lead,
    lit,
    posexplode,
    raise_error,
    when,
    zeroifnull,
)

from recordlake.functions.documents import parse_json_object
from recordlake.functions.expressions import let
from recordlake.runtime.bulk_files import (
    TaskFolder,
    repartition_work_items,
    flat_map_rows,
    ship_module_to_executors,
)
from recordlake.runtime.files import Location
from recordlake.runtime.large_files import (
    BLOCK_BYTES,
    BLOCKS_PER_TASK,
    split_into_blocks,
)
from recordlake.runtime.scratch import checkpoint_reliably

ship_module_to_executors(__name__)

MALFORMED_JSON_MESSAGE = "{} does not hold the expected JSON document"

# A document whose envelope exceeds these limits is rejected as malformed.
_MAX_ENVELOPE_BYTES = 64 << 20
_MAX_ENVELOPE_BRACKETS = 20_000

_LOOK_BACK_BYTES = 1 << 12


class JsonArray(NamedTuple):
    """A parsed array: rows of `position` (1-based) and `element`, plus the enclosing document.

    `envelope` is the document with the array emptied. Its numbers are kept as their original text.
    """

    elements: DataFrame
    envelope: Any


def read_json_array(
    spark: SparkSession,
    path: str,
    element_type: str,
    field_name: str | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> JsonArray:
    """Read a top-level JSON array, or the array under `field_name` in a top-level object.

    An element that does not match `element_type` becomes null and keeps its position. Malformed
    JSON either raises ValueError immediately or fails when the elements are evaluated.
    """
    parts_df, envelope = _split_document(spark, path, field_name, "[", block_bytes)
    exploded_df = parts_df.select(
        "before", posexplode(_parse_elements("[]", f"array<{element_type}>", path))
    )
    position = (col("before") + col("pos") + 1).alias("position")
    return JsonArray(
        exploded_df.select(position, col("col").alias("element")), envelope
    )


def read_json_object(
    spark: SparkSession, path: str, value_type: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read a top-level JSON object as `key` and `value` rows, splitting it the same way as an array."""
    parts_df, _ = _split_document(spark, path, None, "{", block_bytes)
    return parts_df.select(
        explode(_parse_elements("{}", f"map<string, {value_type}>", path))
    )


def _split_document(
    spark: SparkSession,
    path: str,
    field_name: str | None,
    open_bracket: str,
    block_bytes: int,
) -> tuple[DataFrame, Any]:
    """Split an array or object using `_parts` and return each part's `text`, plus the envelope."""
    parent, name = posixpath.split(Location(spark, path).qualified())
    root = Location(spark, parent)
    if not TaskFolder(parent).info(name).is_file:
        raise FileNotFoundError(path)
    blocks_df = split_into_blocks(
        root, spark.range(1).select(lit(name).alias("file_path")), block_bytes
    )
    delimiters_df = checkpoint_reliably(
        _find_delimiters(
            root, _with_start_state(root, blocks_df), 1 if field_name is None else 2
        )
    )
    brackets_df = delimiters_df.filter("commas = 0").select("offset").orderBy("offset")
    offsets = [offset for (offset,) in brackets_df.take(_MAX_ENVELOPE_BRACKETS + 1)]
    try:
        open_offset, close_offset, envelope = _locate_container(
            TaskFolder(parent), name, offsets, field_name, open_bracket
        )
    except (ValueError, LookupError, TypeError) as exc:
        raise ValueError(MALFORMED_JSON_MESSAGE.format(path)) from exc

    def read_part(
        folder: TaskFolder, file_path: str, begin: int, end: int, **counts
    ) -> Iterator[dict]:
        yield {
            "file_path": file_path,
            "text": folder.read(file_path, begin, end),
            **counts,
        }

    schema = "file_path string, text binary, before bigint, expected bigint"
    ranges_df = repartition_work_items(
        _parts(delimiters_df, open_offset, close_offset), BLOCKS_PER_TASK
    )
    return flat_map_rows(root, ranges_df, read_part, schema), envelope


def _with_start_state(root: Location, blocks_df: DataFrame) -> DataFrame:
    """Add each block's resolved start state: the `in_string` flag and nesting `depth`."""

    def summarize_block(
        folder: TaskFolder, file_path: str, size: int, begin: int, end: int
    ) -> list[dict]:
        # Skip the last block, since nothing depends on its end state.
        scan_end = end if end < size else begin
        _, char_codes, quote_parity, depth_deltas = _scan_structural_chars(
            folder, file_path, begin, scan_end
        )
        quote_count = np.sum(char_codes == ord('"'))
        net_deltas = [depth_deltas[quote_parity == state].sum() for state in (0, 1)]
        return [
            dict(
                file_path=file_path,
                begin=begin,
                end=end,
                quotes=quote_count,
                changes=net_deltas,
            )
        ]

    schema = "file_path string, begin bigint, end bigint, quotes bigint, changes array<bigint>"
    file_window = Window.partitionBy("file_path").orderBy("begin")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    start_states_df = (
        flat_map_rows(root, blocks_df, summarize_block, schema)
        .withColumn(
            "in_string",
            (zeroifnull(F.sum("quotes").over(preceding_window)) % 2).cast("int"),
        )
        .withColumn(
            "depth",
            zeroifnull(F.sum(get("changes", "in_string")).over(preceding_window)),
        )
    )
    return repartition_work_items(
        checkpoint_reliably(start_states_df.drop("quotes", "changes")), BLOCKS_PER_TASK
    )


def _find_delimiters(
    root: Location, start_states_df: DataFrame, target_depth: int
) -> DataFrame:
    """Return the `offset` of each bracket that enters or leaves `target_depth`, with `commas` set to 0.

    Commas at that depth are aggregated into one row per block and bracket pair, containing the
    first comma's offset and the comma count.
    """

    def find_block_delimiters(
        folder: TaskFolder, file_path: str, in_string: int, depth: int, **byte_range
    ) -> Iterator[dict]:
        offsets, char_codes, quote_parity, depth_deltas = _scan_structural_chars(
            folder, file_path, **byte_range
        )
        offsets, char_codes, depth_deltas = (
            values[quote_parity == in_string]
            for values in (offsets, char_codes, depth_deltas)
        )
        depths = depth + np.cumsum(depth_deltas)
        bracket_offsets = offsets[
            (depth_deltas != 0) & (depths + (depth_deltas < 0) == target_depth)
        ]
        comma_offsets = offsets[(char_codes == ord(",")) & (depths == target_depth)]
        group_starts = np.flatnonzero(
            np.diff(np.searchsorted(bracket_offsets, comma_offsets), prepend=-1)
        )
        comma_groups = zip(
            comma_offsets[group_starts],
            np.diff(group_starts, append=len(comma_offsets)),
        )
        for offset, count in (
            *((offset, 0) for offset in bracket_offsets),
            *comma_groups,
        ):
            yield {"file_path": file_path, "offset": offset, "commas": count}

    return flat_map_rows(
        root,
        start_states_df,
        find_block_delimiters,
        "file_path string, offset bigint, commas bigint",
    )


def _scan_structural_chars(
    folder: TaskFolder, path: str, begin: int, end: int
) -> tuple[np.ndarray, ...]:
    """Find the unescaped quotes, brackets and commas in a block.

    Returns their offsets, their character codes, the running quote parity at each, and the depth
    change each causes if it is outside a string.
    """
    backslash_count, offset = 0, begin
    while offset > 0 and offset == begin - backslash_count:
        chunk = folder.read(path, max(offset - _LOOK_BACK_BYTES, 0), offset)
        backslash_count = backslash_count + len(chunk) - len(chunk.rstrip(b"\\"))
        offset = offset - len(chunk)
    begin += backslash_count % 2
    data = folder.read(path, begin, end).replace(b"\\\\", b"__").replace(b'\\"', b"__")
    is_structural = data.translate(bytes(code in b'"[]{},' for code in range(256)))
    indices = np.flatnonzero(np.frombuffer(is_structural, bool))
    char_codes = np.frombuffer(data, np.uint8)[indices]
    depth_deltas = np.isin(char_codes, list(b"[{")).astype(np.int64) - np.isin(
        char_codes, list(b"]}")
    )
    return (
        begin + indices,
        char_codes,
        np.cumsum(char_codes == ord('"')) % 2,
        depth_deltas,
    )


def _locate_container(
    folder: TaskFolder,
    path: str,
    bracket_offsets: list[int],
    field_name: str | None,
    open_bracket: str,
) -> tuple[int, int, Any]:
    """Find the target container among those at its depth. Return its bracket offsets and the envelope."""
    bracket_pairs = list(batched(bracket_offsets, 2))
    size = folder.info(path).size

    def parse_with_replacements(replacements: dict[tuple[int, int], bytes]) -> Any:
        """Parse the document after replacing the contents of the given bracket pairs."""
        bounds = (
            bound
            for open_offset, close_offset in replacements
            for bound in (open_offset + 1, close_offset)
        )
        byte_ranges = list(batched([0, *bounds, size], 2))
        if sum(end - begin for begin, end in byte_ranges) > _MAX_ENVELOPE_BYTES:
            raise ValueError("too much lies outside the array")
        chunks = (folder.read(path, *byte_range) for byte_range in byte_ranges)
        text = b"".join(map(bytes.__add__, chunks, [*replacements.values(), b""]))
        return json.loads(
            text.decode("utf-8-sig", "replace"), parse_int=str, parse_float=str
        )

    def make_placeholder(index: int, open_offset: int) -> bytes:
        """Encode a container's index as a placeholder, or return empty bytes if its type is wrong."""
        is_expected_type = (
            folder.read(path, open_offset, open_offset + 1) == open_bracket.encode()
        )
        return (
            (b'"%d"' if open_bracket == "[" else b'"%d": 0') % index * is_expected_type
        )

    indexed_document = parse_with_replacements(
        {
            pair: make_placeholder(index, pair[0])
            for index, pair in enumerate(bracket_pairs)
        }
    )
    container = indexed_document if field_name is None else indexed_document[field_name]
    if not isinstance(container, list | dict):
        raise TypeError("neither an array nor an object")
    (index,) = container
    target_pair = bracket_pairs[int(index)]
    return *target_pair, parse_with_replacements({target_pair: b""})


def _parts(delimiters_df: DataFrame, open_offset: int, close_offset: int) -> DataFrame:
    """Return element-aligned byte ranges with their preceding (`before`) and `expected` element counts.

    `expected` is null for an array with no commas, since it may be empty.
    """
    file_window = Window.partitionBy("file_path").orderBy("offset")
    offset = col("offset")
    element_count = greatest("commas", lit(1))
    is_only_part = (offset == open_offset) & (col("end") == close_offset)
    return (
        delimiters_df.filter(offset.between(open_offset, close_offset - 1))
        .withColumn("end", coalesce(lead(offset).over(file_window), lit(close_offset)))
        .withColumn("before", F.sum(element_count).over(file_window) - element_count)
        .withColumns(
            {"begin": offset + 1, "expected": when(~is_only_part, element_count)}
        )
        .drop("offset", "commas")
    )


def _parse_elements(brackets: str, data_type: str, path: str) -> Column:
    """Parse the elements in a part's `text`, failing the task if their count differs from `expected`."""

    def validate_elements(elements: Column) -> Column:
        is_complete = isnull("expected") | (F.size(elements) == col("expected"))
        return coalesce(
            when(is_complete, elements),
            raise_error(MALFORMED_JSON_MESSAGE.format(path)),
        )

    prefix = lit('{"elements":' + brackets[0])
    suffix = lit(brackets[1] + "}")
    wrapped_json = concat(prefix, col("text").cast("string"), suffix)
    return let(
        parse_json_object(wrapped_json, f"elements: {data_type}").elements,
        validate_elements,
    )
