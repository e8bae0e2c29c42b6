"""Deterministic CSV export, sorted by id in natural order.

Each shard is written as part files called *pieces*, named `<shard>.<digits>.csv`, each with a
header. `operators.pieces` defines the split points. The same rows always produce byte-identical
files, regardless of input order or update history.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    substring_index,
    when,
    xxhash64,
)

from recordlake.columns import CHANGE_COLUMNS, COLUMNS, STORED_COLUMNS, string_schema
from recordlake.functions import csv_text
from recordlake.functions.csv_text import (
    csv_line,
    file_stem,
    header_line,
    decode_file_stem,
    stem_of_name,
)
from recordlake.functions.dates import run_day
from recordlake.functions.ids import natural_key
from recordlake.operators.pieces import split_into_pieces, choose_target_rows
from recordlake.runtime.bulk_files import ship_module_to_executors, write_lines
from recordlake.runtime.files import Location
from recordlake.sources.files import read_csv
from recordlake.sources.tables import empty_table

ship_module_to_executors(__name__)
ship_module_to_executors(csv_text.__name__)

CHANGE_FILE_PREFIX = "changes_"
MAX_CHANGE_ROWS = 50_000


class ChangeFile(NamedTuple):
    """A daily change file. If `suppressed`, it contains only the header."""

    path: str
    change_count: int
    suppressed: bool


def write_shards(
    rows: DataFrame, folder: Location, piece_rows: int | None = None
) -> None:
    """Export dataset rows to a new folder, in pieces of about `piece_rows`, with one shuffle."""
    row_count = rows.count()
    lines = rows.select("cve_id", "shard", csv_line(*COLUMNS).alias("line"))
    pieces_df = split_into_pieces(
        lines, piece_rows or choose_target_rows(row_count), row_count, "line"
    )
    write_lines(
        folder, pieces_df.withColumn("file", _piece_file_name()), header_line(*COLUMNS)
    )


def in_pieces(rows: DataFrame, piece_rows: int, row_count: int) -> DataFrame:
    """Assign dataset rows to pieces for `write_pieces`. `row_count` may be an estimate.

    Adds each row's `section`, its `piece` and that piece's `head`, plus the `line_bytes` and
    `line_hash` of its CSV line.
    """
    filled_df = rows.selectExpr(
        *(f"ifnull({name}, '') AS {name}" for name in STORED_COLUMNS)
    )
    return (
        split_into_pieces(filled_df, piece_rows, row_count)
        .withColumn("line", csv_line(*COLUMNS))
        .withColumn("line_bytes", octet_length("line").cast("bigint") + 1)
        .withColumn("line_hash", xxhash64("line"))
        .withColumn("piece", _piece_file_name())
        .drop("line", "digits")
    )


def write_pieces(rows: DataFrame, folder: Location) -> None:
    """Write the output of `in_pieces` as one CSV file per piece. The input need not be sorted."""
    output_cols = "piece", natural_key("cve_id"), csv_line(*COLUMNS)
    write_lines(
        folder, _sort_for_write(rows.select(*output_cols)), header_line(*COLUMNS)
    )


def write_change_files(
    changes: DataFrame,
    folder: Location,
    counts: Mapping[str, int] | None = None,
    max_rows: int = MAX_CHANGE_ROWS,
) -> dict[str, ChangeFile]:
    """Write `changes_<day>.csv` into a new folder, for each run day in `changes`.

    Passing precomputed per-day `counts` saves a Spark job and allows days with no changes.
    Days with more than `max_rows` changes get a header-only file, as the list would be too long
    to be useful.
    """
    day_col = run_day("run_utc")
    counts = (
        dict(changes.groupBy(day_col).count().collect()) if counts is None else counts
    )
    if days_to_export := [
        day for day, count in counts.items() if 0 < count <= max_rows
    ]:
        output_cols = day_col, natural_key("cve_id"), csv_line(*CHANGE_COLUMNS)
        lines = _sort_for_write(
            changes.filter(day_col.isin(days_to_export)).select(*output_cols)
        )
        write_lines(folder, lines, header_line(*CHANGE_COLUMNS), _change_file)
    for day in counts.keys() - days_to_export:
        (folder / _change_file(day)).write_text(header_line(*CHANGE_COLUMNS))
    return {
        day: ChangeFile((folder / _change_file(day)).path, count, count > max_rows)
        for day, count in counts.items()
    }


def read_shards(spark: SparkSession, folder: Location) -> DataFrame:
    """Read exported dataset rows, each with its source `file_name`."""
    if not folder.exists():
        return empty_table(spark, string_schema((*STORED_COLUMNS, "file_name")))
    shard = decode_file_stem(substring_index("file_name", ".", 1))
    return read_csv(spark, folder.path, COLUMNS).select(
        *COLUMNS, shard.alias("shard"), "file_name"
    )


def read_numbered_rows(spark: SparkSession, folder: Location) -> DataFrame:
    """Read exported dataset rows, each with its `line_no` within the shard."""
    # Each file is read sequentially by a single task, so ids are consecutive within a file.
    rows = read_shards(spark, folder).withColumn("_id", monotonically_increasing_id())
    shard_window = Window.partitionBy("shard").orderBy(natural_key("some_id"))
    lines_before = F.sum("lines").over(shard_window) - col("lines")
    file_offsets = (
        rows.groupBy("shard", "file_name")
        .agg(
            F.count("*").alias("lines"),
            F.min("_id").alias("first_id"),
            F.min("cve_id").alias("some_id"),
        )
        .select("file_name", (lines_before + 1 - col("first_id")).alias("_shift"))
    )
    line_no = (col("_id") + col("_shift")).alias("line_no")
    return rows.join(file_offsets, "file_name").select("shard", line_no, *COLUMNS)


def _sort_for_write(lines: DataFrame) -> DataFrame:
    """Repartition (file, sort key, line) rows by file and sort them for `write_lines`."""
    renamed_df = lines.toDF("file", "key", "line")
    return renamed_df.repartition("file").sortWithinPartitions(*renamed_df.columns)


def _piece_file_name() -> Column:
    shard = when(isnull("shard"), file_stem("")).otherwise(stem_of_name("shard"))
    return concat_ws(".", shard, "digits", lit("csv"))


def _change_file(day: str) -> str:
    return f"{file_stem(CHANGE_FILE_PREFIX + day)}.csv"
