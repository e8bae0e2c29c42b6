"""Parallel reader for CSV files whose quoted fields may contain newlines.

Whether a newline terminates a row depends on every preceding quote, so Spark reads a multiline CSV
in a single task. However, a byte block has only two possible start states: inside or outside
quotes. Each block is scanned for both, recording its end state and first row boundary. A running
parity over these summaries resolves each block's actual start state, and thus the split points.

A quote in the middle of an unquoted field, as in `5" disk`, is a literal character. After such a
quote the scan is outside quotes regardless of its start state, so the parity resets there.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    when,
    zeroifnull,
)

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

_LOOK_AHEAD_BYTES = 1 << 12


def read_csv_parts(
    root: Location, paths_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Split CSV files of any size into standalone CSV parts: `file_path`, `part_no` and `text`.

    Each part contains the file's header and roughly one block of rows. Part numbers increase with
    the file offset and skip blocks in which no row starts. An empty file yields one empty part.
    """

    def summarize_block(
        folder: TaskFolder, file_path: str, size: int, begin: int, end: int
    ) -> list[dict]:
        exit_states, split_offsets = [0, 0], [0, 0]
        if end - begin < size:
            exit_states, row_ends = _scan_block(folder, file_path, begin, end)
            if begin:
                split_offsets = [
                    int(ends[0]) if len(ends) and ends[0] < size else None
                    for ends in row_ends
                ]
        return [
            dict(
                file_path=file_path,
                size=size,
                begin=begin,
                exits=exit_states,
                cuts=split_offsets,
            )
        ]

    def read_part(
        folder: TaskFolder, file_path: str, part_no: int, begin: int, end: int
    ) -> Iterator[dict]:
        text = _read_header(folder, file_path, begin) + folder.read(
            file_path, begin, end
        )
        yield {"file_path": file_path, "part_no": part_no, "text": text}

    schema = "file_path string, size bigint, begin bigint, exits array<int>, cuts array<bigint>"
    summaries_df = flat_map_rows(
        root, split_into_blocks(root, paths_df, block_bytes), summarize_block, schema
    )
    ranges_df = repartition_work_items(
        checkpoint_reliably(_parts(summaries_df, block_bytes)), BLOCKS_PER_TASK
    )
    parts_df = flat_map_rows(
        root, ranges_df, read_part, "file_path string, part_no int, text binary"
    )
    return parts_df.withColumn("text", col("text").cast("string"))


def count_csv_rows(
    root: Location, paths_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the `row_count` for each `file_path`, excluding the header and empty lines.

    Each task counts a block's rows locally for both start states, so no text is shuffled. After an
    unterminated quote, the rest of the file counts as one row.
    """

    def count_block_rows(
        folder: TaskFolder, file_path: str, size: int, begin: int, end: int
    ) -> list[dict]:
        exit_states, row_ends = _scan_block(folder, file_path, begin, end)
        # Detecting an empty line requires the two bytes before its newline.
        data = folder.read(file_path, max(begin - 2, 0), end).rjust(
            end - begin + 2, b"\n"
        )
        byte_values = np.frombuffer(data, np.uint8)
        counts = []
        for ends in row_ends:
            last_byte = byte_values[ends - begin]
            second_last_byte = byte_values[ends - begin - 1]
            is_empty = (last_byte == ord("\n")) | (last_byte == ord("\r")) & (
                second_last_byte == ord("\n")
            )
            has_unterminated_row = begin < end == size and size not in ends[-1:]
            counts.append(int((~is_empty).sum()) + has_unterminated_row)
        return [
            dict(file_path=file_path, begin=begin, exits=exit_states, counts=counts)
        ]

    schema = "file_path string, begin bigint, exits array<int>, counts array<bigint>"
    summaries_df = flat_map_rows(
        root, split_into_blocks(root, paths_df, block_bytes), count_block_rows, schema
    )
    row_count = greatest(F.sum(get("counts", "entry")) - 1, lit(0))
    return (
        _with_quote_state(summaries_df)
        .groupBy("file_path")
        .agg(row_count.alias("row_count"))
    )


def _with_quote_state(summaries_df: DataFrame) -> DataFrame:
    """Add each block's resolved start state as `entry`: 1 if inside quotes, otherwise 0."""
    file_window = Window.partitionBy("file_path").orderBy("begin")
    parity_flip = col("exits")[0]
    is_reset = col("exits")[0] == col("exits")[1]
    flips_before_reset = last(
        when(is_reset, col("flips") - parity_flip), ignorenulls=True
    ).over(file_window)
    return (
        summaries_df.withColumn("flips", F.sum(parity_flip).over(file_window))
        .withColumn(
            "exit", ((col("flips") - zeroifnull(flips_before_reset)) % 2).cast("int")
        )
        .withColumn("entry", lag("exit", default=0).over(file_window))
    )


def _parts(summaries_df: DataFrame, block_bytes: int) -> DataFrame:
    """Return the byte range from each block's first row boundary to the next split point."""
    file_window = Window.partitionBy("file_path").orderBy("begin")
    return (
        _with_quote_state(summaries_df)
        .withColumn("cut", get("cuts", "entry"))
        .filter(isnotnull("cut"))
        .withColumn("end", coalesce(lead("cut").over(file_window), "size"))
        .withColumn("part_no", (col("begin") / block_bytes).cast("int"))
        .select("file_path", "part_no", col("cut").alias("begin"), "end")
    )


def _scan_block(
    folder: TaskFolder, path: str, begin: int, end: int
) -> tuple[list[int], list[np.ndarray]]:
    """Return a block's final quote state and row end offsets per start state (outside, inside).

    Only odd-length runs of quotes affect the state. A run belongs to the block in which it starts.
    """
    data = (
        folder.read(path, begin - 1, end)
        if begin
        else b"\n" + folder.read(path, 0, end)
    )
    chunk = data
    while chunk.endswith(b'"'):
        chunk = folder.read(
            path, begin - 1 + len(data), begin - 1 + len(data) + _LOOK_AHEAD_BYTES
        )
        data += chunk
    byte_values = np.frombuffer(data, np.uint8)
    run_bounds = np.flatnonzero(
        np.diff(byte_values == ord('"'), prepend=False, append=False)
    )
    run_starts = run_bounds[0::2]
    run_ends = run_bounds[1::2]
    odd_run_starts = run_starts[
        ((run_ends - run_starts) % 2 == 1)
        & (run_starts > 0)
        & (run_starts <= end - begin)
    ]

    # At the start of a field, an odd-length run toggles the quote state. Elsewhere it can only close quotes.
    run_counts = np.arange(len(odd_run_starts) + 1)
    is_mid_field = np.append(
        False, ~np.isin(byte_values[odd_run_starts - 1], list(b",\n"))
    )
    last_reset = np.maximum.accumulate(np.where(is_mid_field, run_counts, 0))
    newline_offsets = np.flatnonzero(byte_values[1 : end - begin + 1] == ord("\n")) + 1
    preceding_runs = np.searchsorted(odd_run_starts, newline_offsets)
    quote_states = [
        (run_counts - last_reset + entry_state * (last_reset == 0)) % 2
        for entry_state in (0, 1)
    ]
    row_ends = [
        begin + newline_offsets[in_quotes[preceding_runs] == 0]
        for in_quotes in quote_states
    ]
    return [int(in_quotes[-1]) for in_quotes in quote_states], row_ends


def _read_header(folder: TaskFolder, path: str, max_bytes: int) -> bytes:
    """Return the file's first non-empty row, or empty bytes if none ends within `max_bytes`."""
    end = 0
    while end < max_bytes:
        end = min(2 * end + _LOOK_AHEAD_BYTES, max_bytes)
        prefix, (_, (row_ends, _)) = folder.read(path, 0, end), _scan_block(
            folder, path, 0, end
        )
        header_start = len(prefix) - len(prefix.lstrip(b"\r\n"))
        if len(candidate_ends := row_ends[row_ends > header_start]):
            return prefix[header_start : candidate_ends[0]]
    return b""
