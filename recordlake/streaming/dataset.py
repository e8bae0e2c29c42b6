"""Streaming ingestion of record files and fetches into flattened rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import DataStreamWriter

from recordlake.columns import COLUMNS, STORED_COLUMNS, string_schema
from recordlake.functions.bands import Bands
from recordlake.operators import fetches
from recordlake.operators.catalog import flag_exploited
from recordlake.operators.fetches import FETCH_ORDER
from recordlake.operators.flatten import flatten
from recordlake.operators.keys import last_per_key
from recordlake.operators.records import scan_tree
from recordlake.sinks.stream_tables import (
    DELETED,
    VERSION,
    StreamTables,
    Table,
    Updates,
)

# Rows are versioned by fetch order, so a late-arriving older fetch cannot overwrite a newer one.
ROWS = Table(
    "rows",
    string_schema(STORED_COLUMNS),
    key=("cve_id",),
    version_type="struct<fetched_at: timestamp, fetch_id: bigint>",
)
BAD_FETCHES = Table("quarantine", fetches.FAILURE_SCHEMA, key=("fetch_id",))

_FILE_ROWS_SCHEMA = (
    f"{string_schema(('file_path', *COLUMNS, 'body', 'status'))}, folder_year int"
)


def apply_records(
    raw_fetches: DataFrame,
    index: DataFrame | None,
    tables: StreamTables,
    bands: Bands = Bands(),
) -> DataStreamWriter:
    """Merge each ID's latest successful fetch into `ROWS` and quarantine failures in `BAD_FETCHES`.

    To start from an existing dataset, seed `ROWS` with it first. The table is merge-on-read:
    micro-batches append without reading stored data, and row versions are resolved at read time.
    """

    def build_updates(batch: DataFrame) -> Updates:
        latest = last_per_key(
            batch.filter(fetches.is_successful()), ["cve_id"], FETCH_ORDER
        )
        versioned = latest.withColumn(VERSION, struct(*FETCH_ORDER))
        edits = fetches.build_edits(versioned, index, bands, keep=[VERSION])
        return {
            ROWS: edits.withColumnRenamed("withdrawn", DELETED),
            BAD_FETCHES: fetches.get_failed_fetches(batch).distinct(),
        }

    return tables.writer(
        fetches.flatten_fetches(fetches.validate_fetches(raw_fetches)), build_updates
    )


def flatten_files(
    record_files: DataFrame, index: DataFrame | None, path: str
) -> DataStreamWriter:
    """Append a flattened row for each published record and quarantine unreadable record files.

    Both outputs share a file sink partitioned by status and folder year, so each file is parsed
    once and written to exactly one partition. Read them with `read_flattened_files` and
    `read_unreadable_files`.
    """
    is_unreadable = col("status") == "unreadable"
    scanned = scan_tree(record_files).filter(
        is_unreadable | (col("status") == "published")
    )
    classified = scanned.withColumns(
        {
            "bad_body": when(is_unreadable, col("body")),
            "folder_year": when(~is_unreadable, col("folder_year")),
        }
    )
    flattened = flatten(
        classified, keep=["file_path", "status", "folder_year", "bad_body"]
    )
    return (
        flag_exploited(flattened.withColumnRenamed("bad_body", "body"), index)
        .writeStream.format("parquet")
        .partitionBy("status", "folder_year")
        .options(path=f"{path}/files", checkpointLocation=f"{path}/checkpoint")
    )


def read_flattened_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the published rows that `flatten_files` wrote to `path`."""
    return _read_files_by_status(spark, path, "published").select(
        "file_path", "folder_year", *COLUMNS
    )


def read_unreadable_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files that `flatten_files` quarantined under `path`."""
    return _read_files_by_status(spark, path, "unreadable").select(
        "file_path", "status", "body"
    )


def _read_files_by_status(spark: SparkSession, path: str, status: str) -> DataFrame:
    df = spark.read.schema(_FILE_ROWS_SCHEMA).parquet(f"{path}/files")
    return df.filter(col("status") == status)
