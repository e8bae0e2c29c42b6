"""Fetch monitoring: failure rates and announced changes with no successful fetch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, current_timestamp, expr, window
from pyspark.sql.streaming import DataStreamWriter

from recordlake.functions.dates import ONE_HOUR, utc_hour
from recordlake.functions.record_fields import HEADER_SCHEMA
from recordlake.operators.change_log import get_timestamped_announcements
from recordlake.operators.fetches import validate_fetches, is_successful
from recordlake.operators.keys import lookup_join
from recordlake.sinks.stream_tables import (
    StreamTables,
    Table,
    Updates,
    diff_rows,
    min_time_literal,
)

_COUNT_COLUMNS = ("fetch_count", "good_count", "http_errors", "bad_bodies")

FETCH_HEALTH = Table(
    "fetch_health",
    """window_start timestamp, fetch_count bigint, good_count bigint, http_errors bigint,
        bad_bodies bigint, failure_share double""",
    key=("window_start",),
)
RETRIES = Table(
    "retries",
    "cve_id string, announced_at timestamp",
    key=("cve_id", "announced_at"),
    by_bucket=True,
)
# First and last successful fetch times per ID and clock hour, appended by each micro-batch.
_FETCHED_HOURS = Table(
    "fetched_hours",
    "cve_id string, hour bigint, first timestamp, last timestamp",
    by_bucket=True,
)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Requires update mode.

    `dropDuplicates` would send all copies of a row to one task, whereas an aggregation combines
    them before the shuffle. A row is new if all its copies have the same micro-batch timestamp.
    """
    timestamped = stream.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        timestamped.groupBy(*stream.columns)
        .agg(is_new.alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def track_fetch_health(fetches: DataFrame, tables: StreamTables) -> DataStreamWriter:
    """Maintain `FETCH_HEALTH`: fetch and failure counts per 1-hour window, sliding by 15 minutes."""

    def update_counts(batch: DataFrame) -> Updates:
        window_start = window("fetched_at", "1 hour", "15 minutes").start.alias(
            "window_start"
        )
        is_http_error = col("outcome") == "http_error"
        batch_counts = batch.groupBy(window_start).agg(
            count("*").alias("fetch_count"),
            count_if(is_successful()).alias("good_count"),
            count_if(is_http_error).alias("http_errors"),
            count_if(~is_successful() & ~is_http_error).alias("bad_bodies"),
        )
        stored_counts = tables.read(FETCH_HEALTH).join(
            batch_counts, "window_start", "left_semi"
        )
        totals = (
            batch_counts.unionByName(stored_counts.drop("failure_share"))
            .groupBy("window_start")
            .agg(*(F.sum(name).alias(name) for name in _COUNT_COLUMNS))
        )
        failures = col("http_errors") + col("bad_bodies")
        return {
            FETCH_HEALTH: totals.withColumn(
                "failure_share", failures / col("fetch_count")
            )
        }

    outcomes = validate_fetches(fetches, HEADER_SCHEMA).select(
        "fetch_id", "fetched_at", "outcome"
    )
    return tables.writer(deduplicate_stream(outcomes), update_counts)


def track_missing_fetches(
    log: DataFrame, fetches: DataFrame, tables: StreamTables
) -> DataStreamWriter:
    """Maintain `RETRIES`: announcements with no successful fetch of their ID in the following hour.

    An entry is deleted if a matching fetch arrives late.
    """
    successful = (
        validate_fetches(fetches, HEADER_SCHEMA)
        .filter(is_successful())
        .select("cve_id", "fetched_at")
    )
    events = get_timestamped_announcements(log).unionByName(
        successful, allowMissingColumns=True
    )

    def update_retries(batch: DataFrame) -> Updates:
        new_fetches = batch.filter(col("fetched_at").isNotNull()).select(
            "cve_id",
            utc_hour("fetched_at").alias("hour"),
            col("fetched_at").alias("first"),
            col("fetched_at").alias("last"),
        )
        ids = batch.select("cve_id").distinct()
        buckets = tables.buckets_of(batch)
        pending = lookup_join(
            tables.read(RETRIES, buckets), ids, ["cve_id"], "left_semi"
        )
        announcements = pending.unionByName(
            batch.select("cve_id", "announced_at").dropna()
        ).distinct()
        # Stored fetches can only match new announcements; pending ones were already checked.
        is_recent = col("last") >= min_time_literal(batch, "announced_at")
        stored = tables.read(_FETCHED_HOURS, buckets).filter(is_recent)
        unmatched = _find_unmatched_announcements(
            announcements, _aggregate_by_hour(stored.unionByName(new_fetches))
        )
        return {
            RETRIES: diff_rows(pending, unmatched),
            _FETCHED_HOURS: _aggregate_by_hour(new_fetches),
        }

    return tables.writer(events, update_retries)


def _aggregate_by_hour(fetches: DataFrame) -> DataFrame:
    by_hour = fetches.groupBy("cve_id", "hour")
    return by_hour.agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _find_unmatched_announcements(
    announcements: DataFrame, hourly_fetches: DataFrame
) -> DataFrame:
    """Return the announcements with no fetch in the following hour.

    A match exists if and only if the last fetch in the same clock hour is at or after the
    announcement, or the first fetch in the next clock hour is at most an hour after it. Two lookups
    therefore replace a many-to-many join between each ID's announcements and fetches.
    """
    join_keys = ["cve_id", "hour"]
    announced_at = col("announced_at")
    same_hour = hourly_fetches.select(*join_keys, "last")
    next_hour = hourly_fetches.select(
        "cve_id", (col("hour") - 1).alias("hour"), "first"
    )
    joined = lookup_join(
        lookup_join(
            announcements.withColumn("hour", utc_hour(announced_at)),
            same_hour,
            join_keys,
        ),
        next_hour,
        join_keys,
    )
    is_matched = (col("last") >= announced_at) | (
        col("first") <= announced_at + expr(ONE_HOUR)
    )
    return joined.filter(~is_matched.eqNullSafe(True)).select("cve_id", "announced_at")
