"""Detect and repair missing or corrupt pieces.

A piece that no delta touches can go months without a rewrite, so a misconfigured retention job or
a bad copy could go unnoticed. Each piece is stored both as CSV and in the Parquet table, and the
pieces table records its row count, size and checksum, so either copy can be verified and restored
from the other. Piece boundaries depend only on the ids, so a restored piece has the same name and
bytes as the original.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    count,
    isnotnull,
    isnull,
    octet_length,
    posexplode,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from recordlake.columns import COLUMNS, STORED_COLUMNS
from recordlake.functions.csv_text import csv_line, header_line, split_rows
from recordlake.operators.shard_files import parse_csv_files
from recordlake.operators.stats import HEADER_BYTES
from recordlake.runtime.bulk_files import (
    TaskFolder,
    repartition_work_items,
    flat_map_rows,
)
from recordlake.runtime.files import Location
from recordlake.runtime.scratch import Scratch, checkpoint_reliably
from recordlake.runtime.totals import write_with_metrics
from recordlake.sinks.data_folder import DataFolder, Edition, csv_path
from recordlake.sources.csv_blocks import read_csv_parts


class UnrecoverablePiecesError(RuntimeError):
    """Raised when a piece has no valid copy, so only a full rebuild can recover its rows."""


def audit_pieces(edition: Edition) -> DataFrame:
    """Validate both copies of every piece against the statistics recorded at write time.

    Returns the edition's `pieces` with their `file_path`, the actual `csv_rows` and `table_rows`
    counts, and `csv_problem` and `table_problem` ('missing', 'damaged' or null). Row order is
    ignored. Rows are aggregated map-side, so only per-piece statistics are shuffled. Shards still
    stored in an adopted table have no pieces to check.
    """
    root = edition.folder.root
    pieces = edition.pieces().withColumn("file_path", csv_path())
    file_sizes = checkpoint_reliably(_get_file_sizes(root, pieces))
    has_header = col("text").startswith(header_line(*COLUMNS)).alias("has_header")
    csv_stats = (
        read_csv_parts(root, file_sizes)
        .select("file_path", has_header, split_rows("text").alias("lines"))
        .select("file_path", "has_header", posexplode("lines").alias("line_no", "line"))
        .filter("line_no > 0")
        .groupBy("file_path")
        .agg(_piece_stats().alias("csv"), bool_and("has_header").alias("has_header"))
    )
    table_stats = (
        edition.piece_rows(pieces, skip_unreadable=True)
        .select("piece", csv_line(*COLUMNS).alias("line"))
        .groupBy("piece")
        .agg(_piece_stats().alias("table"))
    )
    expected = struct("rows", "bytes", "checksum")
    size = col("size")
    is_complete = col("has_header") & (size == col("bytes") + HEADER_BYTES)
    return (
        pieces.join(file_sizes, "file_path", "left")
        .join(csv_stats, "file_path", "left")
        .join(table_stats, "piece", "left")
        .select(
            *pieces.columns,
            *(
                zeroifnull(f"{copy}.rows").alias(f"{copy}_rows")
                for copy in ("csv", "table")
            ),
            _classify_problem(size, is_complete & (col("csv") == expected)).alias(
                "csv_problem"
            ),
            _classify_problem(col("table"), col("table") == expected).alias(
                "table_problem"
            ),
        )
    )


def is_faulty() -> Column:
    """Return whether either copy of an audited piece is missing or corrupt."""
    return isnotnull("csv_problem") | isnotnull("table_problem")


def repair_pieces(folder: DataFolder) -> int:
    """Rewrite faulty pieces from their valid copies and return the number of pieces written.

    Commits a new edition with the same rows, cursor and run log, or nothing if all pieces are
    valid. Pieces in a section share a Parquet file, so all are rewritten if that file is faulty.
    """
    edition = folder.current()
    in_faulty_file = (
        count("table_problem").over(Window.partitionBy("run", "section")) > 0
    )
    to_repair = (
        audit_pieces(edition)
        .withColumn("is_due", is_faulty() | in_faulty_file)
        .filter("is_due")
    )
    unrecoverable = when(
        isnotnull("csv_problem") & isnotnull("table_problem"), col("piece")
    )
    with Scratch(folder.spark) as scratch:
        to_repair, metrics = write_with_metrics(
            scratch.table,
            to_repair,
            pieces=count("*"),
            rows=F.sum("rows"),
            lost=F.min(unrecoverable),
        )
        if metrics["lost"]:
            raise UnrecoverablePiecesError(
                f"no copy of {metrics['lost']} is sound; run a full rebuild"
            )
        if metrics["pieces"]:
            draft = edition.draft()
            draft.replace_pieces(
                to_repair,
                scratch.table(_recover_rows(edition, to_repair)),
                metrics["rows"],
            )
            draft.commit()
    return metrics["pieces"]


def _recover_rows(edition: Edition, audited: DataFrame) -> DataFrame:
    """Read each piece's rows from the Parquet table if that copy is valid, otherwise from CSV."""
    is_table_valid = isnull("table_problem")
    table_rows = edition.piece_rows(
        audited.filter(is_table_valid), skip_unreadable=True
    )
    files = audited.filter(~is_table_valid).select("file_path", "shard")
    parts = read_csv_parts(edition.folder.root, files).withColumnRenamed(
        "text", "csv_text"
    )
    csv_rows = parse_csv_files(parts).join(files, "file_path")
    return table_rows.select(*STORED_COLUMNS).union(csv_rows.select(*STORED_COLUMNS))


def _get_file_sizes(root: Location, paths: DataFrame) -> DataFrame:
    """Return the `size` of each `file_path` that exists."""

    def stat_file(folder: TaskFolder, file_path: str) -> list[dict]:
        info = folder.info(file_path)
        return [{"file_path": file_path, "size": info.size}] if info.is_file else []

    work_items = repartition_work_items(paths.select("file_path"))
    return flat_map_rows(root, work_items, stat_file, "file_path string, size bigint")


def _piece_stats() -> Column:
    """Aggregate the CSV `line` column into the statistics stored in the pieces table."""
    return struct(
        count("*").alias("rows"),
        F.sum(octet_length("line") + 1).alias("bytes"),
        bit_xor(xxhash64("line")).alias("checksum"),
    )


def _classify_problem(actual: Column, is_valid: Column) -> Column:
    return when(isnull(actual), "missing").when(~is_valid.eqNullSafe(True), "damaged")
