"""Alerts for records that are newly exploited or whose severity score has increased."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from recordlake.functions.scores import valid_score
from recordlake.functions.text import is_non_empty
from recordlake.operators.fetches import FETCH_ORDER
from recordlake.operators.history import find_score_escalations, get_scored_fetches
from recordlake.operators.keys import last_per_key, lookup_join
from recordlake.operators.merge import filter_stored_by_ids
from recordlake.sinks.stream_tables import StreamTables, Table, Updates, diff_rows
from recordlake.streaming.downloads import deduplicate_stream

_ALERT_SCHEMA = (
    "cve_id string, in_dataset boolean, score double, vendors string, products string"
)

EXPLOITED_ALERTS = Table("alerts", _ALERT_SCHEMA)
ESCALATIONS = Table(
    "escalations",
    """fetch_id bigint, cve_id string, fetched_at timestamp, old_score double, new_score double,
        became_critical boolean""",
    key=("fetch_id",),
    by_bucket=True,
)
_SCORES = Table(
    "scores",
    "cve_id string, fetched_at timestamp, fetch_id bigint, score double",
    by_bucket=True,
)
_SNAPSHOT_IDS = Table("snapshot_ids", "cve_id string", by_bucket=True)
_ALERT_DETAILS = Table("stored_facts", _ALERT_SCHEMA, by_bucket=True)


def alert_on_exploited(
    entries: DataFrame, snapshot: DataFrame, rows: DataFrame, tables: StreamTables
) -> DataStreamWriter:
    """Append one alert to `EXPLOITED_ALERTS` for each catalog ID missing from the snapshot.

    Spark's state store tracks the IDs already seen. The required columns of `snapshot` and `rows`
    are written to bucketed lookup tables when the job first starts.
    """
    detail_columns = (
        lit(True).alias("in_dataset"),
        valid_score().alias("score"),
        "vendors",
        "products",
    )
    tables.seed(_SNAPSHOT_IDS, snapshot.select("cve_id"))
    tables.seed(_ALERT_DETAILS, rows.select("cve_id", *detail_columns))

    def build_alerts(batch: DataFrame) -> Updates:
        buckets = tables.buckets_of(batch)
        new_ids = batch.join(tables.read(_SNAPSHOT_IDS, buckets), "cve_id", "left_anti")
        details = filter_stored_by_ids(new_ids, tables.read(_ALERT_DETAILS, buckets))
        return {
            EXPLOITED_ALERTS: new_ids.join(details, "cve_id", "left").fillna(
                {"in_dataset": False}
            )
        }

    ids = entries.filter(is_non_empty("cve_id")).select("cve_id")
    return tables.writer(deduplicate_stream(ids), build_alerts)


def track_escalations(fetches: DataFrame, tables: StreamTables) -> DataStreamWriter:
    """Maintain `ESCALATIONS`: fetches with a higher score than the previous one for the same ID.

    A late-arriving fetch can insert, update or delete an escalation, so each ID is recomputed from
    its earliest new fetch onward. Only the last stored score before that point is needed.
    """

    def recompute_escalations(batch: DataFrame) -> Updates:
        start_times = batch.groupBy("cve_id").agg(F.min("fetched_at").alias("since"))
        is_affected = col("fetched_at") >= col("since")
        buckets = tables.buckets_of(batch)
        scores, escalations = (
            lookup_join(tables.read(table, buckets), start_times, ["cve_id"], "inner")
            for table in (_SCORES, ESCALATIONS)
        )
        baseline = last_per_key(scores.filter(~is_affected), ["cve_id"], FETCH_ORDER)
        history = (
            baseline.unionByName(scores.filter(is_affected))
            .drop("since")
            .unionByName(batch)
        )
        stale = escalations.filter(is_affected)
        recomputed = find_score_escalations(history.distinct())
        return {
            ESCALATIONS: diff_rows(stale.drop("since"), recomputed),
            _SCORES: batch.distinct(),
        }

    return tables.writer(get_scored_fetches(fetches), recompute_escalations)
