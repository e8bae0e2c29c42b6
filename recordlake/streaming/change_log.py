"""Streaming aggregations of the upstream change log: changed IDs, hourly counts and edit bursts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from recordlake.functions.dates import ONE_HOUR, utc_hour, valid_time
from recordlake.functions.text import blank_as_null
from recordlake.operators.change_log import (
    announcement_count,
    explode_announcements,
    error_count,
    log_position,
    get_timestamped_announcements,
)
from recordlake.operators.merge import filter_stored_by_ids
from recordlake.sinks.stream_tables import (
    StreamTables,
    Table,
    Updates,
    diff_rows,
    min_time_literal,
)

CHANGED_IDS = Table(
    "changed_ids",
    """cve_id string, record_link string, batch_no bigint, newest_fetch_time string,
        announcement_count bigint, ever_new boolean""",
    key=("cve_id",),
)
HOURLY_CHANGES = Table(
    "hourly_changes",
    """hour_start timestamp, batch_count bigint, new_count bigint, updated_count bigint,
        error_count bigint""",
    key=("hour_start",),
)
BURSTS = Table(
    "bursts",
    "cve_id string, burst_start timestamp, burst_end timestamp, announcement_count bigint",
    key=("cve_id", "burst_start"),
    by_bucket=True,
)


def track_changed_ids(log: DataFrame, tables: StreamTables) -> DataStreamWriter:
    """Upsert each announced ID into `CHANGED_IDS`, with the link from its latest announcement."""
    latest = max_by(struct("record_link", "batch_no"), log_position())
    per_id = (
        explode_announcements(log)
        .groupBy("cve_id")
        .agg(
            latest.alias("last"),
            F.max(blank_as_null("fetch_time")).alias("newest_fetch_time"),
            count("*").alias("announcement_count"),
            bool_or(col("list_name") == "new").alias("ever_new"),
        )
    )
    return tables.upserts(per_id.select("*", "last.*").drop("last"), CHANGED_IDS)


def count_hourly_changes(log: DataFrame, tables: StreamTables) -> DataStreamWriter:
    """Upsert batch, announcement and error counts per UTC hour into `HOURLY_CHANGES`."""
    per_hour = (
        log.withColumn("logged_at", valid_time("fetch_time"))
        .groupBy(F.window("logged_at", "1 hour").start.alias("hour_start"))
        .agg(
            count("*").alias("batch_count"),
            F.sum(announcement_count("new")).alias("new_count"),
            F.sum(announcement_count("updated")).alias("updated_count"),
            F.sum(error_count()).alias("error_count"),
        )
    )
    return tables.upserts(per_hour, HOURLY_CHANGES)


def quarantine_invalid_timestamps(log: DataFrame, path: str) -> DataStreamWriter:
    """Append batches without a valid timestamp, which cannot be windowed, to `<path>/batches`."""
    invalid = log.filter(valid_time("fetch_time").isNull()).withColumn(
        "problem", lit("bad_time")
    )
    writer = invalid.writeStream.format("parquet")
    return writer.options(
        path=f"{path}/batches", checkpointLocation=f"{path}/checkpoint"
    )


def track_edit_bursts(log: DataFrame, tables: StreamTables) -> DataStreamWriter:
    """Sessionize each ID's announcements into `BURSTS`, with a maximum gap of one hour.

    Spark's session window cannot update its results without a watermark. Instead, announcements
    are pre-aggregated by ID and clock hour, since each such group belongs to a single burst, and
    then merged with the stored bursts. Even a hot key yields only one row per hour.
    """

    def update_bursts(batch: DataFrame) -> Updates:
        partial_bursts = batch.groupBy(
            "cve_id", utc_hour("announced_at").alias("hour")
        ).agg(
            F.min("announced_at").alias("burst_start"),
            F.max("announced_at").alias("burst_end"),
            count("*").alias("announcement_count"),
        )
        cutoff = min_time_literal(batch, "announced_at") - expr(ONE_HOUR)
        stored = tables.read(BURSTS, tables.buckets_of(batch))
        affected = filter_stored_by_ids(
            partial_bursts, stored.filter(col("burst_end") >= cutoff)
        )
        return {
            BURSTS: diff_rows(
                affected,
                _merge_bursts(affected.unionByName(partial_bursts.drop("hour"))),
            )
        }

    return tables.writer(get_timestamped_announcements(log), update_bursts)


def _merge_bursts(partial_bursts: DataFrame) -> DataFrame:
    """Merge each ID's partial bursts that overlap or are at most an hour apart."""
    window = Window.partitionBy("cve_id").orderBy("burst_start")
    max_prior_end = F.max("burst_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_bursts.withColumn(
            "after_gap", col("burst_start") > max_prior_end + expr(ONE_HOUR)
        )
        .withColumn("burst_no", count_if("after_gap").over(window))
        .groupBy("cve_id", "burst_no")
        .agg(
            F.min("burst_start").alias("burst_start"),
            F.max("burst_end").alias("burst_end"),
            F.sum("announcement_count").alias("announcement_count"),
        )
        .drop("burst_no")
    )
