"""Readers for the raw upstream formats: JSON documents, CSV files and plain text.

Each reader returns the columns of the corresponding table in `tables.SCHEMAS`.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    url_decode,
)

from recordlake.columns import CHANGE_COLUMNS, string_schema
from recordlake.runtime.bulk_files import list_files, read_files
from recordlake.runtime.files import Location
from recordlake.runtime.large_files import BLOCK_BYTES
from recordlake.runtime.scratch import checkpoint_reliably
from recordlake.sources.csv_blocks import read_csv_parts
from recordlake.sources.json_blocks import read_json_array, read_json_object
from recordlake.sources.tables import (
    LOG_ERRORS_SCHEMA,
    LOG_ITEMS_SCHEMA,
    SCHEMAS,
    empty_table,
)
from recordlake.sources.tree_stream import stream_landed_paths

# Upstream schemas of the change log and the Known Exploited Vulnerabilities (KEV) catalog.
_ITEMS_SCHEMA = "array<struct<cveId: string, cveOrgLink: string, githubLink: string, dateUpdated: string>>"
_BATCH_SCHEMA = f"""struct<fetchTime: string, numberOfChanges: int,
    new: {_ITEMS_SCHEMA}, updated: {_ITEMS_SCHEMA}, error: array<struct<cveId: string, message: string>>>"""
_CATALOG_VALUE_FIELDS = "dateAdded: string, knownRansomwareCampaignUse: string"
_CATALOG_ENTRY_SCHEMA = f"struct<cveID: string, {_CATALOG_VALUE_FIELDS}>"
SNAPSHOT_ENTRIES_SCHEMA = f"map<string, struct<{_CATALOG_VALUE_FIELDS}>>"
_SNAPSHOT_COLUMNS = "cve_id", "date_added", "known_ransomware_campaign_use"

# These options let every field round-trip exactly, regardless of its content.
_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "pathGlobFilter": "*.csv",
}


@dataclass(frozen=True)
class RecordTree:
    """Reads a copy of the upstream directory tree as `record_files`. `root` contains `cves/`."""

    spark: SparkSession
    root: str

    def paths(self) -> DataFrame:
        """Recursively list every `file_path`, excluding version control metadata."""
        return list_files(self._location())

    def read(self, paths_df: DataFrame | None = None) -> DataFrame:
        """Read all files, even unrecognized or empty ones, or only `paths_df` without listing the tree."""
        selected_paths_df = (
            self.paths()
            if paths_df is None
            else paths_df.select("file_path").distinct()
        )
        return _as_record_files(read_files(self._location(), selected_paths_df))

    def stream(self, settle_seconds: float = 0) -> DataFrame:
        """Stream each CVE-*.json file once, after it has been unmodified for `settle_seconds`."""
        root = self._location()
        return _as_record_files(
            read_files(root, stream_landed_paths(root, "CVE-*.json", settle_seconds))
        )

    def _location(self) -> Location:
        root = Location(self.spark, self.root)
        if not root.exists():
            raise FileNotFoundError(self.root)
        return root


def read_change_log(
    spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read a JSON file of any size containing an array of batches as `delta_log`."""
    log_df = read_json_array(
        spark, path, _BATCH_SCHEMA, block_bytes=block_bytes
    ).elements.select(
        col("position").alias("batch_no"),
        col("element.fetchTime").alias("fetch_time"),
        col("element.numberOfChanges").alias("number_of_changes"),
        col("element.new").cast(LOG_ITEMS_SCHEMA).alias("new_items"),
        col("element.updated").cast(LOG_ITEMS_SCHEMA).alias("updated_items"),
        col("element.error").cast(LOG_ERRORS_SCHEMA).alias("error_items"),
    )
    return _materialize_feed(log_df)


def read_catalog(
    spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read a KEV catalog JSON document of any size as `kev_catalog`."""
    entries_df, header = read_json_array(
        spark, path, _CATALOG_ENTRY_SCHEMA, "vulnerabilities", block_bytes
    )

    def get_header_field(name: str) -> Column:
        return lit(header[name] if isinstance(header.get(name), str) else None).cast(
            "string"
        )

    catalog_df = entries_df.select(
        col("position").alias("entry_no"),
        col("element.cveID").alias("cve_id"),
        col("element.dateAdded").alias("date_added"),
        col("element.knownRansomwareCampaignUse").alias(
            "known_ransomware_campaign_use"
        ),
        get_header_field("catalogVersion").alias("catalog_version"),
        get_header_field("dateReleased").alias("date_released"),
    )
    return _materialize_feed(catalog_df)


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved catalog as `kev_snapshot`, from Parquet or a `.json` object keyed by CVE ID.

    A missing snapshot is treated as empty, so every catalog entry counts as new on the first run.
    """
    if not Location(spark, path).exists():
        return empty_table(spark, SCHEMAS["kev_snapshot"])
    if not path.endswith(".json"):
        return spark.read.schema(SCHEMAS["kev_snapshot"]).parquet(path)
    entries_df = read_json_object(spark, path, f"struct<{_CATALOG_VALUE_FIELDS}>")
    return _materialize_feed(
        entries_df.select("key", "value.*").toDF(*_SNAPSHOT_COLUMNS)
    )


def explode_snapshot_entries(
    documents_df: DataFrame, entries: Column, *keep_cols: str
) -> DataFrame:
    """Explode a `SNAPSHOT_ENTRIES_SCHEMA` map into `kev_snapshot` rows, retaining `keep_cols`."""
    exploded_df = documents_df.select(*keep_cols, explode(entries)).select(
        *keep_cols, "key", "value.*"
    )
    return exploded_df.toDF(*keep_cols, *_SNAPSHOT_COLUMNS)


def read_shard_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the `.csv` files in `folder` as `shard_files`. A missing folder yields no rows.

    Large files are split into parts numbered by `part_no`.
    """
    root = Location(spark, folder)
    paths_df = list_files(root).filter(col("file_path").endswith(".csv"))
    return read_csv_parts(root, paths_df).withColumnRenamed("text", "csv_text")


def read_csv(
    spark: SparkSession, paths: str | list[str], columns: Sequence[str]
) -> DataFrame:
    """Read CSV files or folders and add `file_name`. Headers must match `columns` exactly."""
    df = spark.read.schema(string_schema(columns)).options(**_CSV_OPTIONS).csv(paths)
    escaped_name = replace("_metadata.file_name", lit("+"), lit("%2B"))
    return df.withColumn("file_name", url_decode(escaped_name)).fillna("")


def read_change_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read daily change files, or folders containing them, as `change_rows`."""
    if not paths:
        return empty_table(spark, SCHEMAS["change_rows"])
    return read_csv(spark, paths, CHANGE_COLUMNS).drop("file_name")


def read_lines(spark: SparkSession, path: str | None) -> DataFrame:
    """Read a small text file, such as the run log, as `line_no` (1-based) and `line_text`."""
    if path is None:
        return empty_table(spark, SCHEMAS["run_log"])
    lines = split(regexp_replace("value", r"\r?\n\z", ""), r"\r?\n")
    lines_df = spark.read.text(path, wholetext=True).select(posexplode(lines))
    return lines_df.select((col("pos") + 1).cast("bigint"), "col").toDF(
        "line_no", "line_text"
    )


def _materialize_feed(parsed_df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a feed so it is parsed only once and malformed input fails before a run starts."""
    return checkpoint_reliably(parsed_df)


def _as_record_files(files_df: DataFrame) -> DataFrame:
    owner = lit(None).cast("string").alias("owner_org")
    return files_df.select("file_path", col("text").alias("body"), owner, "modified_at")
