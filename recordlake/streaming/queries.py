"""Backfills of the streaming jobs from a folder of input tables.

Each function streams its tables through a job into a new folder under `spark.checkpoint.dir` and
returns the output table once all input is processed. Functions that run incrementally also accept
that folder as `path` to resume from an earlier call.
"""

from pyspark.sql import DataFrame, SparkSession

from recordlake.operators.catalog import index_catalog
from recordlake.runtime.scratch import Scratch, new_scratch_path
from recordlake.sinks.stream_tables import StreamTables
from recordlake.sources.tables import (
    read_table,
    stream_in_increments,
    stream_table,
    table_path,
)
from recordlake.streaming import (
    alerts,
    change_log,
    dataset,
    downloads,
    run_available_now,
)


def stream_apply_records(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Incrementally merge all fetches into the stored dataset and return the result."""
    tables = _create_stream_tables(spark, path)
    tables.seed(dataset.ROWS, table_path(sf_dir, "shard_rows"))
    fetches = stream_in_increments(spark, sf_dir, "record_fetches", tables.root.path)
    with Scratch(spark) as scratch:
        run_available_now(
            dataset.apply_records(
                fetches, _materialize_catalog_index(spark, sf_dir, scratch), tables
            )
        )
    return tables.read(dataset.ROWS)


def stream_flatten_files(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Incrementally flatten the record files and return one row per published record file."""
    path = path or new_scratch_path(spark, "stream")
    files = stream_in_increments(spark, sf_dir, "record_files", path)
    with Scratch(spark) as scratch:
        run_available_now(
            dataset.flatten_files(
                files, _materialize_catalog_index(spark, sf_dir, scratch), path
            )
        )
    return dataset.read_flattened_files(spark, path)


def stream_changed_ids(
    spark: SparkSession, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Return the records to fetch, updated incrementally from the change log."""
    tables = _create_stream_tables(spark, path)
    log = stream_in_increments(spark, sf_dir, "delta_log", tables.root.path)
    run_available_now(change_log.track_changed_ids(log, tables))
    return tables.read(change_log.CHANGED_IDS)


def stream_hourly_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count changes and upstream errors per hour, quarantining batches without a valid timestamp."""
    tables = _create_stream_tables(spark)
    log = stream_table(spark, sf_dir, "delta_log")
    run_available_now(
        change_log.count_hourly_changes(log, tables),
        change_log.quarantine_invalid_timestamps(
            log, (tables.root / "quarantine").path
        ),
    )
    return tables.read(change_log.HOURLY_CHANGES)


def stream_edit_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's edit bursts, to identify frequently republished records."""
    tables = _create_stream_tables(spark)
    run_available_now(
        change_log.track_edit_bursts(stream_table(spark, sf_dir, "delta_log"), tables)
    )
    return tables.read(change_log.BURSTS)


def stream_fetch_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count fetch failures over a sliding one-hour window, deduplicating redelivered rows."""
    tables = _create_stream_tables(spark)
    run_available_now(
        downloads.track_fetch_health(
            stream_table(spark, sf_dir, "record_fetches"), tables
        )
    )
    return tables.read(downloads.FETCH_HEALTH)


def stream_unanswered_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the announced changes with no successful fetch in the following hour."""
    tables = _create_stream_tables(spark)
    log = stream_table(spark, sf_dir, "delta_log")
    run_available_now(
        downloads.track_missing_fetches(
            log, stream_table(spark, sf_dir, "record_fetches"), tables
        )
    )
    return tables.read(downloads.RETRIES)


def stream_kev_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one alert for each record newly added to the KEV catalog."""
    tables = _create_stream_tables(spark)
    entries = stream_table(spark, sf_dir, "kev_catalog")
    snapshot, rows = (
        read_table(spark, sf_dir, name) for name in ("kev_snapshot", "shard_rows")
    )
    run_available_now(alerts.alert_on_exploited(entries, snapshot, rows, tables))
    return tables.read(alerts.EXPLOITED_ALERTS)


def stream_score_escalations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the fetches in which a record's severity score increased."""
    tables = _create_stream_tables(spark)
    run_available_now(
        alerts.track_escalations(stream_table(spark, sf_dir, "record_fetches"), tables)
    )
    return tables.read(alerts.ESCALATIONS).drop("fetched_at")


def _create_stream_tables(spark: SparkSession, path: str | None = None) -> StreamTables:
    return StreamTables(spark, path or new_scratch_path(spark, "stream"))


def _materialize_catalog_index(
    spark: SparkSession, folder: str, scratch: Scratch
) -> DataFrame:
    """Materialize the catalog index to avoid recomputing it in every micro-batch."""
    return scratch.table(index_catalog(read_table(spark, folder, "kev_catalog")))
