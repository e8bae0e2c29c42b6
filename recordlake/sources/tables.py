"""Input table schemas and readers. Each table is stored at `<folder>/<name>.parquet`."""

import math
import uuid

from pyspark.sql import DataFrame, SparkSession

from recordlake.columns import CHANGE_COLUMNS, STORED_COLUMNS, string_schema
from recordlake.runtime.files import Location

# Streams process larger backlogs over multiple micro-batches.
MAX_FILES_PER_BATCH = 10_000

LOG_ITEMS_SCHEMA = """array<struct<
    cve_id: string, page_link: string, record_link: string, date_updated: string>>"""
LOG_ERRORS_SCHEMA = "array<struct<cve_id: string, message: string>>"

SCHEMAS = {
    # The upstream directory tree of JSON records, one row per file.
    "record_files": "file_path string, body string, owner_org string, modified_at timestamp",
    # The upstream change log, one row per batch of changes.
    "delta_log": f"""batch_no bigint, fetch_time string, number_of_changes int,
        new_items {LOG_ITEMS_SCHEMA}, updated_items {LOG_ITEMS_SCHEMA}, error_items {LOG_ERRORS_SCHEMA}""",
    # Downloads of the records linked in the change log, one row per attempt.
    "record_fetches": """fetch_id bigint, cve_id string, record_link string,
        fetched_at timestamp, http_status int, body string""",
    # The current Known Exploited Vulnerabilities (KEV) catalog and the previous run's snapshot.
    "kev_catalog": """entry_no bigint, cve_id string, date_added string,
        known_ransomware_campaign_use string, catalog_version string, date_released string""",
    "kev_snapshot": "cve_id string, date_added string, known_ransomware_campaign_use string",
    # The flattened dataset, one row per CVE ID, and its downloaded CSV extracts, one row per file.
    "shard_rows": string_schema(STORED_COLUMNS),
    "shard_files": "file_path string, csv_text string",
    # Outputs of previous runs.
    "change_rows": string_schema(CHANGE_COLUMNS),
    "run_log": "line_no bigint, line_text string",
    "run_states": "state_no bigint, body string",
    # A software inventory, one row per installation.
    "asset_software": """install_id bigint, asset_id bigint, vendor string, product string,
        product_version string, cpe string, seen_at timestamp""",
    # A dataset stored as plain files by another tool, one row per file.
    "kept_files": "file_path string, file_text string",
}
SCHEMAS |= {
    # Newer versions of some record files, plus the next day's change log and downloads.
    "range_files": "file_path string, body string",
    "next_log": SCHEMAS["delta_log"],
    "next_fetches": SCHEMAS["record_fetches"],
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins."""
    return (
        spark.range(1)
        .selectExpr(f"inline(array(cast(null as struct<{schema}>)))")
        .limit(0)
    )


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` to the default parallelism if it has fewer partitions than that.

    Documents compress well and are expensive to parse, so even a small file can be CPU-intensive.
    A DataFrame with enough partitions is returned unchanged, avoiding a shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def read_landing_stream(
    spark: SparkSession, path: str, name: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files of table `name` from a landing folder, up to `max_files` per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files
    )
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, folder: str, name: str, max_files: int = MAX_FILES_PER_BATCH
) -> DataFrame:
    """Read an existing table as a stream to backfill a streaming job."""
    # Braces turn the path into a glob, which the file source accepts even for a single file.
    return read_landing_stream(
        spark, table_path(folder, f"{{{name}}}"), name, max_files
    )


def stream_in_increments(
    spark: SparkSession, folder: str, name: str, job_path: str, num_batches: int = 3
) -> DataFrame:
    """Like `stream_table`, but use multiple micro-batches so an interruption loses at most one.

    The table is read in place unless it has too few files. In that case it is rewritten once as
    smaller files under `job_path`, so a restarted job reads the same files.
    """
    table_df = read_table(spark, folder, name)
    landing_dir = Location(spark, job_path) / "landing" / name
    if not landing_dir.exists():
        if files_per_batch := len(table_df.inputFiles()) // num_batches:
            return stream_table(
                spark, folder, name, min(files_per_batch, MAX_FILES_PER_BATCH)
            )
        staging_dir = Location(spark, f"{landing_dir}-{uuid.uuid4().hex}")
        rows_per_file = table_df.count() / (
            num_batches * spark.sparkContext.defaultParallelism
        )
        table_df.write.option("maxRecordsPerFile", math.ceil(rows_per_file)).parquet(
            staging_dir.path
        )
        staging_dir.rename(landing_dir)
    file_count = len(landing_dir.glob("*.parquet"))
    return read_landing_stream(
        spark, landing_dir.path, name, math.ceil(file_count / num_batches)
    )
