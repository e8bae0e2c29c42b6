"""Individual build steps, exposed as read-only queries over a directory of input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import size

from recordlake.columns import COLUMNS
from recordlake.functions import record_fields as fields
from recordlake.functions.packed import pack, pack_capped
from recordlake.operators import (
    catalog,
    change_log,
    flatten,
    records,
    run_states,
    shard_files,
)
from recordlake.sources.files import read_snapshot
from recordlake.sources.tables import read_table, ensure_parallelism, table_path


def flatten_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten every readable record, regardless of state, and add its KEV flag."""
    parsed = records.get_readable_records(
        ensure_parallelism(read_table(spark, sf_dir, "record_files"))
    )
    catalog_index = catalog.index_catalog(read_table(spark, sf_dir, "kev_catalog"))
    flattened = flatten.flatten(parsed, keep=["file_path", "state"])
    return catalog.flag_exploited(flattened, catalog_index).select(
        "file_path", "state", *COLUMNS
    )


def counts_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the published records in each year folder."""
    files = ensure_parallelism(read_table(spark, sf_dir, "record_files"))
    return records.count_by_folder_year(
        records.get_published_records(files, fields.HEADER_SCHEMA)
    )


def record_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each published record's assigner, title and English description as single-line text."""
    return _read_published_records(spark, sf_dir, fields.TEXT_FIELDS).select(
        "file_path",
        "cve_id",
        fields.assigner().alias("assigner_short_name"),
        fields.title().alias("title"),
        fields.english_description().alias("description_en"),
    )


def record_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each published record's publication date and effective last update."""
    return _select_record_fields(_read_published_records(spark, sf_dir), fields.dates())


def cvss_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one CVSS score per published record: the CNA's newest, falling back to the ADP's."""
    return _select_record_fields(
        _read_published_records(spark, sf_dir, fields.METRIC_FIELDS), fields.cvss()
    )


def ssvc_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ADP's three SSVC decision points for each published record."""
    return _select_record_fields(
        _read_published_records(spark, sf_dir, fields.METRIC_FIELDS), fields.ssvc()
    )


def weakness_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each published record's distinct CWE ids across all its publishers."""
    with_cwe_ids = _read_published_records(
        spark, sf_dir, fields.WEAKNESS_FIELDS
    ).withColumn("ids", fields.weakness_ids())
    return with_cwe_ids.select(
        "file_path",
        "cve_id",
        pack("ids").alias("cwe_ids_all"),
        size("ids").alias("weakness_count"),
    )


def affected_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each published record's affected vendors and products as two packed lists."""
    affected_columns = {
        field: fields.affected(field) for field in ("vendor", "product")
    }
    with_affected = _read_published_records(
        spark, sf_dir, fields.PRODUCT_FIELDS
    ).withColumns(affected_columns)
    return with_affected.select(
        "file_path",
        "cve_id",
        *(pack(field).alias(f"{field}s") for field in affected_columns),
        *(size(field).alias(f"{field}_count") for field in affected_columns),
    )


def cpe_list(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each published record's CPEs as a capped list, with the total count."""
    published = _read_published_records(spark, sf_dir, fields.PRODUCT_FIELDS)
    return published.withColumn("names", fields.product_identifiers()).select(
        "file_path",
        "cve_id",
        pack_capped("names").alias("cpes"),
        size("names").alias("cpe_count"),
    )


def best_metric_per_publisher(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the preferred score from each publisher of each published record."""
    return flatten.best_metric_per_publisher(
        _read_published_records(spark, sf_dir, fields.METRIC_FIELDS)
    )


def read_shard_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the CSV extracts as rows of strings, deduplicated by file and id."""
    return shard_files.deduplicate_file_rows(
        ensure_parallelism(read_table(spark, sf_dir, "shard_files"))
    )


def delta_log_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the change log into one row per announcement, with its position."""
    return change_log.explode_announcements(read_table(spark, sf_dir, "delta_log"))


def delta_log_window(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the change log's time range and backlog, and log any upstream errors."""
    delta_log = read_table(spark, sf_dir, "delta_log")
    cursor = run_states.get_latest_state(read_table(spark, sf_dir, "run_states")).cursor
    change_log.warn_about_errors(delta_log, cursor)
    return change_log.summarize_log_window(delta_log, cursor)


def changes_since(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct ids announced since the saved cursor, each with the link to fetch."""
    cursor = run_states.get_latest_state(read_table(spark, sf_dir, "run_states")).cursor
    changed_ids = change_log.get_changed_ids(
        read_table(spark, sf_dir, "delta_log"), cursor
    )
    return changed_ids.drop("first_position")


def kev_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the changes to the KEV catalog since the last run."""
    snapshot = read_snapshot(spark, table_path(sf_dir, "kev_snapshot"))
    catalog_index = catalog.index_catalog(read_table(spark, sf_dir, "kev_catalog"))
    return catalog.diff_catalog(snapshot, catalog_index)


def decide_mode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decide whether a run resuming from each saved state can apply a delta or must rebuild."""
    states = read_table(spark, sf_dir, "run_states")
    return run_states.decide_modes(states, read_table(spark, sf_dir, "delta_log"))


def _read_published_records(spark: SparkSession, folder: str, *parts: str) -> DataFrame:
    files = ensure_parallelism(read_table(spark, folder, "record_files"))
    return records.get_published_records(files, fields.record_schema(*parts))


def _select_record_fields(published: DataFrame, fields_struct: Column) -> DataFrame:
    return published.withColumn("cells", fields_struct).select(
        "file_path", "cve_id", "cells.*"
    )
