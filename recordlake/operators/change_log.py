"""Transformations on the upstream change log, whose batches announce new and updated records."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    count_if,
    inline,
    lit,
    max_by,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from recordlake.functions.dates import valid_time
from recordlake.functions.text import blank_as_null

# Within a batch, new records precede updated ones. These names sort in the same order.
_ANNOUNCEMENT_LISTS = ("new", "updated")
_ITEM_FIELDS = ("cve_id", "record_link", "date_updated")


def log_position() -> Column:
    """Return a struct that sorts announcements in log order, which may not be chronological."""
    return struct("batch_no", "list_name", "item_no")


def is_pending(cursor: str | None) -> Column:
    """Return true for batches not yet processed as of `cursor`. Timestamps are compared as strings.

    Batches with a null timestamp are always pending, since refetching a record is harmless.
    """
    if cursor is None:
        return lit(True)
    return col("fetch_time").isNull() | (col("fetch_time") > cursor)


def announcement_count(*list_names: str) -> Column:
    """Count a batch's announcements in the given lists ('new', 'updated'). Defaults to both."""
    sizes = [
        array_size(F.filter(f"{name}_items", _is_complete))
        for name in list_names or _ANNOUNCEMENT_LISTS
    ]
    return sum(map(zeroifnull, sizes), lit(0))


def error_count() -> Column:
    return zeroifnull(array_size("error_items"))


def explode_announcements(log_df: DataFrame) -> DataFrame:
    """Return one row per item that has both an ID and a link, along with its log position."""

    def build_list_struct(name: str) -> Column:
        # Select fields individually to enable nested column pruning.
        fields = (col(f"{name}_items.{field}").alias(field) for field in _ITEM_FIELDS)
        return struct(lit(name).alias("list_name"), arrays_zip(*fields).alias("items"))

    return (
        log_df.select(
            "batch_no",
            "fetch_time",
            inline(array(*map(build_list_struct, _ANNOUNCEMENT_LISTS))),
        )
        .select(
            "batch_no",
            "fetch_time",
            "list_name",
            posexplode("items").alias("index", "item"),
        )
        .filter(_is_complete(col("item")))
        .select(
            "batch_no",
            "list_name",
            (col("index") + 1).alias("item_no"),
            "fetch_time",
            "item.*",
        )
    )


def get_timestamped_announcements(log_df: DataFrame) -> DataFrame:
    """Return `cve_id` and `announced_at` for each announcement with a valid batch timestamp."""
    announcements_df = explode_announcements(
        log_df.withColumn("fetch_time", valid_time("fetch_time"))
    )
    return announcements_df.select(
        "cve_id", col("fetch_time").alias("announced_at")
    ).dropna()


def get_changed_ids(log_df: DataFrame, cursor: str | None) -> DataFrame:
    """Return one row per ID announced after `cursor`, with the link from its last announcement.

    `first_position` is the `log_position` of its first pending announcement.
    """
    last_announcement = max_by(
        struct("record_link", "batch_no", "list_name"), log_position()
    )
    return (
        explode_announcements(log_df.filter(is_pending(cursor)))
        .groupBy("cve_id")
        .agg(
            last_announcement.alias("last"),
            F.count("*").alias("announcement_count"),
            F.min(log_position()).alias("first_position"),
        )
        .select("cve_id", "last.*", "announcement_count", "first_position")
    )


def summarize_log_window(log_df: DataFrame, cursor: str | None) -> DataFrame:
    """Return a single row with the log's time range, batch count and backlog after `cursor`."""

    def sum_pending(count: Column) -> Column:
        return zeroifnull(F.sum(when(is_pending(cursor), count)))

    return log_df.agg(
        F.min(blank_as_null("fetch_time")).alias("oldest"),
        F.max(blank_as_null("fetch_time")).alias("newest"),
        F.count("*").alias("batch_count"),
        count_if(is_pending(cursor)).alias("pending_batches"),
        sum_pending(announcement_count()).alias("pending_announcements"),
        sum_pending(error_count()).alias("pending_errors"),
    )


def get_upstream_errors(log_df: DataFrame) -> DataFrame:
    """Return one row per processing error reported by upstream."""
    errors_df = log_df.select("batch_no", "fetch_time", posexplode("error_items"))
    return errors_df.select(
        "batch_no", (col("pos") + 1).alias("item_no"), "fetch_time", "col.*"
    )


def sample_pending_errors(
    log_df: DataFrame, cursor: str | None, limit: int = 2
) -> list[dict]:
    """Return the first `limit` pending upstream errors, for use in a run's messages."""
    errors_df = get_upstream_errors(log_df.filter(is_pending(cursor))).orderBy(
        "batch_no", "item_no"
    )
    return [row.asDict() for row in errors_df.select("cve_id", "message").take(limit)]


def warn_about_errors(log_df: DataFrame, cursor: str | None) -> None:
    """Log a warning if upstream reported errors after `cursor`. They do not affect the run."""
    if sample := sample_pending_errors(log_df, cursor):
        logging.getLogger(__name__).warning(
            "upstream reported errors, the first being %s", sample
        )


def _is_complete(item: Column) -> Column:
    return (item.cve_id != "") & (item.record_link != "")
