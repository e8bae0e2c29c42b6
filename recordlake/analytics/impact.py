"""Compute the impact of dataset changes on each installation in an inventory.

Matching follows the rules in `inventory` and likewise avoids joining installations to individual
CVEs. A changed CVE has a baseline impact (`general`) on all versions of a product, and overrides
for the versions it lists. These are aggregated per product and per listed version, and both
aggregates are joined to the installations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from recordlake.functions.cpe import ANY_VERSION, product_and_version
from recordlake.functions.packed import unpack
from recordlake.functions.scores import is_exploited, valid_score
from recordlake.operators.keys import lookup_join
from recordlake.operators.ordering import SplitWindow
from recordlake.runtime.scratch import checkpoint_reliably

_COUNT_COLUMNS = ("gained_count", "lost_count", "newly_exploited_count")


def compute_installation_impact(
    inventory: DataFrame, old_cves: DataFrame, new_cves: DataFrame
) -> DataFrame:
    """Return installations that gained or lost a matching CVE, or match a newly exploited one.

    `old_cves` and `new_cves` hold dataset rows; unchanged rows may be omitted from both.
    `urgent_id` is the top gained or newly exploited CVE, ranked by exploited status, then score.
    """
    is_urgent = col("general.is_urgent")
    window = SplitWindow(by=["product"], order=["urgency"])
    changes = window.split(_find_changed_products(old_cves, new_cves))
    changes = checkpoint_reliably(
        window.with_running_total(changes, place=is_urgent.cast("int"))
    )
    product_impact = changes.groupBy("product").agg(
        struct(
            *(F.sum(f"general.{name}").alias(name) for name in _COUNT_COLUMNS)
        ).alias("general"),
        F.min(when(is_urgent, col("urgency"))).alias("generally_urgent"),
    )

    installations = inventory.select("install_id", "asset_id", "cpe").distinct()
    installations = installations.withColumn("cpe", product_and_version("cpe")).select(
        "*", "cpe.*"
    )
    joined = lookup_join(installations, product_impact, ["product"], "inner")
    joined = lookup_join(
        joined, _aggregate_impact_by_version(changes), ["product", "version"]
    )
    counts = [
        (col("general")[name] + zeroifnull(name)).alias(name) for name in _COUNT_COLUMNS
    ]
    most_urgent = when(isnull(_COUNT_COLUMNS[0]), col("generally_urgent")).otherwise(
        col("urgent")
    )
    impact = joined.select(
        "install_id", "asset_id", *counts, most_urgent["cve_id"].alias("urgent_id")
    )
    return impact.filter(greatest(*_COUNT_COLUMNS) > 0)


def _find_changed_products(old_cves: DataFrame, new_cves: DataFrame) -> DataFrame:
    """Return the `old` and `new` versions and the baseline impact per changed CVE and product."""
    combined = old_cves.withColumn("is_new", lit(False)).union(
        new_cves.withColumn("is_new", lit(True))
    )
    product_versions = inline(
        array_compact(transform(unpack("cpes"), product_and_version))
    )
    urgency = struct(~is_exploited(), -coalesce(valid_score(), lit(-1)), "cve_id")
    is_new = col("is_new")
    exploited = col("exploited")
    wildcard_matches = (
        array_contains(column, ANY_VERSION) for column in ("old", "new")
    )
    return (
        combined.withColumns({"exploited": is_exploited(), "urgency": urgency})
        .select("cve_id", is_new, exploited, "urgency", product_versions)
        .groupBy("cve_id", "product")
        .agg(
            sort_array(collect_set(when(~is_new, col("version")))).alias("old"),
            sort_array(collect_set(when(is_new, col("version")))).alias("new"),
            bool_or(~is_new & exploited).alias("was_exploited"),
            bool_or(is_new & exploited).alias("is_exploited"),
            max_by("urgency", is_new).alias("urgency"),
        )
        .filter("old != new OR was_exploited != is_exploited")
        .withColumn("general", _match_change_impact(*wildcard_matches))
    )


def _aggregate_impact_by_version(changes: DataFrame) -> DataFrame:
    """Return count deltas from the baseline and the `urgent` CVE per product and listed version.

    `urgent` is the top-ranked CVE among those urgent for this version and the urgent baseline CVEs
    it does not override. The best baseline candidate is at the lowest rank (`place`) for which
    the version has no override.
    """
    keys = ["product", "version"]
    version = col("version")

    def matches_version(column: str) -> Column:
        is_listed = arrays_overlap(column, array(version, lit(ANY_VERSION)))
        return when(version == ANY_VERSION, size(column) > 0).otherwise(is_listed)

    versions = array_union(concat("old", "new"), array(lit(ANY_VERSION)))
    overrides = changes.withColumn("version", explode(versions))
    overrides = overrides.withColumn(
        "own", _match_change_impact(matches_version("old"), matches_version("new"))
    )
    deltas = overrides.groupBy(*keys).agg(
        *(
            F.sum(col("own")[name] - col("general")[name]).alias(name)
            for name in _COUNT_COLUMNS
        ),
        F.min(when(col("own.is_urgent"), col("urgency"))).alias("own_urgent"),
    )
    overridden_ranks = overrides.filter("general.is_urgent").select(*keys, "place")
    candidate_ranks = overridden_ranks.withColumn(
        "place", explode(array(lit(1), col("place") + 1))
    )
    eligible_ranks = candidate_ranks.distinct().join(
        overridden_ranks, overridden_ranks.columns, "left_anti"
    )
    min_ranks = eligible_ranks.groupBy(*keys).agg(F.min("place").alias("place"))
    ranked_baseline = changes.filter("general.is_urgent").select(
        "product", "place", "urgency"
    )
    deltas_with_rank = deltas.join(min_ranks, keys, "left").fillna({"place": 1})
    joined = lookup_join(deltas_with_rank, ranked_baseline, ["product", "place"])
    return joined.select(
        *keys, *_COUNT_COLUMNS, least("own_urgent", "urgency").alias("urgent")
    )


def _match_change_impact(was_matched: Column, is_matched: Column) -> Column:
    is_new_match = is_matched & ~was_matched
    is_newly_exploited = (
        is_matched & col("is_exploited") & ~(was_matched & col("was_exploited"))
    )
    flags = is_new_match, was_matched & ~is_matched, is_newly_exploited
    counts = (flag.cast("int").alias(name) for flag, name in zip(flags, _COUNT_COLUMNS))
    return struct(*counts, (is_new_match | is_newly_exploited).alias("is_urgent"))
