"""Track record changes across successive fetches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct, zeroifnull

from recordlake.functions import record_fields as fields
from recordlake.functions.packed import pack
from recordlake.functions.scores import CRITICAL_SCORE, valid_score
from recordlake.operators.fetches import FETCH_ORDER, validate_fetches, is_successful
from recordlake.operators.ordering import SplitWindow
from recordlake.runtime.scratch import checkpoint_reliably

# Handles skew: one frequently edited record can account for a large share of all fetches.
_RECORD_WINDOW = SplitWindow(by=["cve_id"], order=FETCH_ORDER)


def build_record_versions(fetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each record's state, CVSS score and CWE ids.

    A version is valid from its first fetch until the first fetch of the next version.
    """
    tracked_values = struct(
        "state",
        fields.cvss().cvss_base_score.alias("cvss_base_score"),
        pack(fields.weakness_ids()).alias("cwe_ids_all"),
    )
    snapshots = (
        validate_fetches(
            fetches, fields.record_schema(fields.METRIC_FIELDS, fields.WEAKNESS_FIELDS)
        )
        .filter(is_successful())
        .select("cve_id", *FETCH_ORDER, tracked_values.alias("values"))
        .distinct()
    )
    reverse_window = _RECORD_WINDOW.reversed()
    lagged = _RECORD_WINDOW.with_previous(
        _RECORD_WINDOW.split(snapshots), "before", col("values")
    )
    counted = reverse_window.with_running_total(lagged, fetches_left=lit(1))
    version_starts = checkpoint_reliably(
        counted.filter(~col("values").eqNullSafe(col("before"))).drop("before")
    )
    numbered = _RECORD_WINDOW.with_running_total(version_starts, version_no=lit(1))
    versions = reverse_window.with_previous(
        numbered, "next", struct("fetched_at", "fetches_left")
    )
    return versions.select(
        "cve_id",
        "version_no",
        "values.*",
        col("fetched_at").alias("valid_from"),
        col("next.fetched_at").alias("valid_to"),
        (col("fetches_left") - zeroifnull("next.fetches_left")).alias("fetch_count"),
    )


def get_scored_fetches(fetches: DataFrame) -> DataFrame:
    """Return the fetches of published records that have a valid CVSS score, with that `score`."""
    validated = validate_fetches(fetches, fields.record_schema(fields.METRIC_FIELDS))
    # The generator blocks pushdown of the filter below, which would re-evaluate the CVSS expression.
    with_cvss = validated.filter(col("outcome") == "published").select(
        "cve_id", *FETCH_ORDER, inline(array(fields.cvss()))
    )
    scored_fetches = with_cvss.select(
        "cve_id", *FETCH_ORDER, valid_score().alias("score")
    )
    return scored_fetches.filter(col("score").isNotNull())


def find_score_escalations(scored_fetches: DataFrame) -> DataFrame:
    """Return the fetches whose score is higher than the record's previous score.

    Expects the deduplicated output of `get_scored_fetches`.
    """
    old_score = col("old_score")
    new_score = col("score")
    lagged = _RECORD_WINDOW.with_previous(
        _RECORD_WINDOW.split(scored_fetches), "old_score", new_score
    )
    return lagged.filter(new_score > old_score).select(
        "fetch_id",
        "cve_id",
        "fetched_at",
        old_score,
        new_score.alias("new_score"),
        ((old_score < CRITICAL_SCORE) & (new_score >= CRITICAL_SCORE)).alias(
            "became_critical"
        ),
    )
