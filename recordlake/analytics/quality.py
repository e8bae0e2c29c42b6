"""Data quality checks for the stored dataset and publishers' source records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    transform,
)

from recordlake.functions import record_fields as fields
from recordlake.functions.bands import Bands
from recordlake.functions.dates import day_text, valid_date
from recordlake.functions.documents import leaf_number
from recordlake.functions.expressions import all_true_keys
from recordlake.functions.ids import is_well_formed
from recordlake.functions.scores import (
    is_v31_vector,
    score,
    v31_base_score,
    valid_score,
)
from recordlake.operators.records import get_published_records


def find_failed_checks(
    cves: DataFrame, kev_snapshot: DataFrame, bands: Bands = Bands()
) -> DataFrame:
    """Return one row per stored row and failed data quality check."""

    def is_invalid_date(column: str) -> Column:
        return (col(column) != "") & valid_date(column).isNull()

    published_date = valid_date("date_published")
    has_invalid_optional_date = is_invalid_date("date_updated") | is_invalid_date(
        "kev_date_added"
    )
    failed_checks = all_true_keys(
        {
            "malformed_id": ~is_well_formed("cve_id"),
            "wrong_shard": bands.of_id() != col("shard"),
            "bad_date": published_date.isNull() | has_invalid_optional_date,
            "updated_before_published": valid_date("date_updated") < published_date,
            "bad_score": (col("cvss_base_score") != "") & valid_score().isNull(),
            "no_description": col("description_en") == "",
            "stale_kev_flag": col("cisa_kev") != coalesce("due_flag", lit("0")),
        }
    )
    expected_kev_flags = kev_snapshot.select("cve_id", lit("1").alias("due_flag"))
    joined = cves.join(expected_kev_flags, "cve_id", "left")
    return joined.select("cve_id", explode(failed_checks).alias("problem"), "shard")


def recompute_scores(cves: DataFrame) -> DataFrame:
    """Recompute base scores from CVSS v3.1 vectors and compare them with the stated scores."""
    scores = cves.filter(is_v31_vector("cvss_vector")).select(
        "cve_id",
        score().alias("stated_score"),
        v31_base_score("cvss_vector").alias("computed_score"),
    )
    return scores.withColumn(
        "agrees", col("stated_score").eqNullSafe(col("computed_score"))
    )


def summarize_score_disagreement(files: DataFrame) -> DataFrame:
    """Summarize how each publisher's scores differ from the enricher's on records with both."""
    base_scores = transform(fields.best_scores().block.baseScore, leaf_number)
    score_diffs = (
        get_published_records(files, fields.record_schema(fields.METRIC_FIELDS))
        .select(
            fields.assigner().alias("assigner_short_name"), base_scores.alias("numbers")
        )
        .withColumn("gap", col("numbers")[1] - col("numbers")[0])
    )
    diff = col("gap")
    assigner_stats = score_diffs.groupBy("assigner_short_name").agg(
        count(diff).alias("record_count"),
        count_if(diff > 0).alias("enricher_higher"),
        count_if(diff < 0).alias("enricher_lower"),
        avg(F.abs(diff)).alias("mean_gap"),
    )
    return assigner_stats.filter(col("record_count") > 0)


def audit_migration_timestamps(files: DataFrame) -> DataFrame:
    """Count records per year folder whose update date matches a bulk migration (`stamped_count`).

    `buried_count` is the subset where the migration date masks an earlier last publisher update.
    """
    update_dates = get_published_records(files, fields.record_schema()).select(
        "folder_year",
        day_text(fields.metadata_field("dateUpdated")).alias("stated"),
        fields.migration_days().alias("migrated"),
        fields.publisher_update_day().alias("real"),
    )
    is_migration_date = array_contains("migrated", col("stated"))
    is_overwritten = (
        is_migration_date & (col("real") != "") & (col("real") < col("stated"))
    )
    counts = update_dates.groupBy("folder_year").agg(
        count("*").alias("published_count"),
        count_if(is_migration_date).alias("stamped_count"),
        count_if(is_overwritten).alias("buried_count"),
    )
    return counts.withColumn(
        "stamped_share", col("stamped_count") / col("published_count")
    )
