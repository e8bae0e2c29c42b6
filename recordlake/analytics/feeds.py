"""Error and latency metrics for the upstream feeds and the downloader."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    lit,
    percentile,
    unix_micros,
    when,
)

from recordlake.functions.dates import utc_date
from recordlake.functions.record_fields import HEADER_SCHEMA
from recordlake.functions.text import blank_as_null, cleaned, is_non_empty
from recordlake.operators.change_log import (
    explode_announcements,
    get_timestamped_announcements,
    get_upstream_errors,
)
from recordlake.operators.fetches import validate_fetches, is_successful
from recordlake.operators.keys import lookup_join
from recordlake.operators.ordering import SplitWindow


def summarize_errors(change_log: DataFrame) -> DataFrame:
    """Count total and open upstream errors per message.

    An error is open if no batch with a later timestamp has announced its CVE id. That record may
    have changed without a change log entry, which only a full rebuild would detect.
    """
    fetch_time = blank_as_null("fetch_time")
    last_announced = (
        explode_announcements(change_log)
        .groupBy("cve_id")
        .agg(F.max(fetch_time).alias("last_heard"))
    )
    is_open = is_non_empty("cve_id") & ~(col("last_heard") > fetch_time).eqNullSafe(
        True
    )
    return (
        lookup_join(get_upstream_errors(change_log), last_announced, ["cve_id"])
        .groupBy(cleaned("message").alias("message"))
        .agg(
            F.count("*").alias("error_count"),
            count_if(is_open).alias("open_count"),
            F.min(fetch_time).alias("first_reported"),
            F.max(fetch_time).alias("last_reported"),
        )
    )


def compute_fetch_latency(change_log: DataFrame, fetches: DataFrame) -> DataFrame:
    """Compute latency from announcement to next successful fetch, in whole minutes, per UTC day.

    Announcements and fetches are unioned into one timeline per id. Each announcement is joined by
    sequence number to the first fetch at or after it, avoiding a many-to-many join on hot keys.
    """
    announcement_events = get_timestamped_announcements(change_log).select(
        "cve_id", col("announced_at").alias("at"), lit(0).alias("is_fetch")
    )
    successful_fetches = validate_fetches(fetches, HEADER_SCHEMA).filter(
        is_successful()
    )
    fetch_events = successful_fetches.select(
        "cve_id", col("fetched_at").alias("at"), lit(1).alias("is_fetch")
    )
    window = SplitWindow(by=["cve_id"], order=["at", "is_fetch"])
    events = window.with_running_total(
        window.split(announcement_events.unionByName(fetch_events).distinct()),
        fetch_no=col("is_fetch"),
    )
    announcements = events.filter("is_fetch = 0").withColumn(
        "fetch_no", col("fetch_no") + 1
    )
    fetch_times = events.filter("is_fetch = 1").select(
        "cve_id", "fetch_no", col("at").alias("until")
    )
    latency_minutes = floor((unix_micros("until") - unix_micros("at")) / 60_000_000)
    histogram = (
        lookup_join(announcements, fetch_times, ["cve_id", "fetch_no"])
        .groupBy(utc_date("at").alias("announced_on"), latency_minutes.alias("minutes"))
        .count()
    )
    minutes, count = col("minutes"), col("count")
    return histogram.groupBy("announced_on").agg(
        F.sum(count).alias("announced"),
        F.sum(when(minutes.isNull(), count).otherwise(0)).alias("never_fetched"),
        percentile(minutes, 0.5, count).alias("median_minutes"),
        F.max(minutes).alias("max_minutes"),
    )
