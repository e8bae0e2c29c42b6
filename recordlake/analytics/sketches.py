"""Approximate aggregations that use fixed-size sketches to avoid shuffling every value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    count,
    count_if,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    lower,
    percentile_approx,
    posexplode_outer,
    sequence,
    substring,
    xxhash64,
    zeroifnull,
)

from recordlake.analytics.operations import deduplicate_changes
from recordlake.functions.dates import valid_date
from recordlake.functions.packed import unpack
from recordlake.functions.scores import valid_score
from recordlake.operators.change_log import explode_announcements

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Tracking this many IDs bounds each count's error at 0.05% of total announcements.
_MAX_TRACKED_IDS = 10_000


def estimate_distinct_products(df: DataFrame) -> DataFrame:
    """Estimate distinct vendors and products per publication year, plus an overall 'all' row."""
    dated_df = df.filter(valid_date("date_published").isNotNull()).select(
        substring("date_published", 1, 4).alias("period"),
        unpack(lower("vendors")).alias("vendors"),
        unpack(lower("products")).alias("products"),
    )
    exploded_names = posexplode_outer(arrays_zip("vendors", "products")).alias(
        "place", "names"
    )
    yearly_df = (
        dated_df.select("period", exploded_names)
        .groupBy("period")
        .agg(
            count_if(zeroifnull("place") == 0).alias("record_count"),
            _hll_sketch("names.vendors").alias("vendors"),
            _hll_sketch("names.products").alias("products"),
        )
    )
    overall_df = yearly_df.agg(
        lit("all").alias("period"),
        zeroifnull(F.sum("record_count")).alias("record_count"),
        hll_union_agg("vendors").alias("vendors"),
        hll_union_agg("products").alias("products"),
    )
    return yearly_df.unionByName(overall_df).select(
        "period",
        "record_count",
        hll_sketch_estimate("vendors").alias("distinct_vendors"),
        hll_sketch_estimate("products").alias("distinct_products"),
    )


def estimate_score_quantiles(df: DataFrame) -> DataFrame:
    """Estimate the 25th, 50th and 90th percentiles of each assigner's valid scores."""
    scores_df = df.select("assigner_short_name", valid_score().alias("score")).dropna()
    summary_df = scores_df.groupBy("assigner_short_name").agg(
        count("*").alias("scored_count"),
        percentile_approx("score", [0.25, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantile_cols = {
        name: F.col("quantiles")[index]
        for index, name in enumerate(["p25", "p50", "p90"])
    }
    return summary_df.withColumns(quantile_cols).drop("quantiles")


def find_frequently_changed_ids(log_df: DataFrame, share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all IDs with at least `share` of announcements, and none below `share / 2`."""
    top_k = expr(f"approx_top_k(cve_id, {int(2 / share)}, {_MAX_TRACKED_IDS})")
    summary_df = explode_announcements(log_df).agg(
        top_k.alias("top"), count("*").alias("total_announcements")
    )
    candidates_df = summary_df.select(
        inline("top").alias("cve_id", "estimated_count"), "total_announcements"
    )
    return candidates_df.filter(
        F.col("estimated_count") >= 0.75 * share * F.col("total_announcements")
    )


def estimate_rolling_changed_ids(changes_df: DataFrame, days: int = 30) -> DataFrame:
    """Count changes and estimate distinct IDs over a trailing window of `days` for each run day.

    Rows are aggregated once into daily sketches, which are then merged into the overlapping windows.
    """
    daily_df = (
        deduplicate_changes(changes_df)
        .groupBy("run_day")
        .agg(count("*").alias("changes"), _hll_sketch(xxhash64("cve_id")).alias("ids"))
        .withColumn("day", valid_date("run_day"))
        .withColumn("age", explode(sequence(lit(0), lit(days - 1))))
    )
    rolling_df = daily_df.groupBy(date_add("day", "age").alias("run_day")).agg(
        F.sum("changes").alias("change_count"),
        hll_sketch_estimate(hll_union_agg("ids")).alias("distinct_ids"),
        F.max("day").alias("last_day"),
    )
    return rolling_df.filter(F.col("run_day") == F.col("last_day")).drop("last_day")


def _hll_sketch(col: Column | str) -> Column:
    return hll_sketch_agg(col, _HLL_BITS)
