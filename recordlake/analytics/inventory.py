"""Match a software inventory against the CPE names in the dataset.

An installation matches a CVE if vendor and product are equal, and the versions are equal or either
is `*`. Popular products have many installations and many CVEs, so a direct join would explode.
Instead, CVEs are pre-aggregated by join key (`shelf`), and each installation looks up at most two:

    join key            covers CVEs that list the product with     matches installations of
    vendor:product      any version                                version *
    vendor:product:*    version *                                  any other version
    vendor:product:1.2  version 1.2, but not version *             version 1.2

A matching installation and CVE share exactly one key, so summing never double-counts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_union,
    col,
    concat,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    explode_outer,
    lit,
    transform,
    when,
    zeroifnull,
)

from recordlake.functions.cpe import ANY_VERSION, product_and_version
from recordlake.functions.packed import unpack
from recordlake.functions.scores import is_exploited, valid_score
from recordlake.operators.keys import lookup_join, top_n_per_key


def compute_exposure(inventory: DataFrame, cves: DataFrame) -> DataFrame:
    """Return the matching CVE count, exploited count and maximum score for each installation."""
    stats_by_key = (
        _explode_record_join_keys(cves)
        .groupBy("shelf")
        .agg(
            count("*").alias("records"),
            count_if("exploited").alias("exploited"),
            F.max("score").alias("score"),
        )
    )
    installations = inventory.select("install_id", "asset_id", "cpe").distinct()
    return (
        lookup_join(
            _explode_installation_join_keys(installations), stats_by_key, ["shelf"]
        )
        .groupBy("install_id", "asset_id", col("shelf").isNotNull().alias("matchable"))
        .agg(
            zeroifnull(F.sum("records")).alias("record_count"),
            zeroifnull(F.sum("exploited")).alias("exploited_count"),
            F.max("score").alias("max_score"),
        )
    )


def reach(inventory: DataFrame, cves: DataFrame) -> DataFrame:
    """Count the installations affected by each CVE, omitting CVEs with no matches."""
    installations = inventory.select("install_id", "cpe").distinct()
    install_counts = (
        _explode_installation_join_keys(installations).groupBy("shelf").count()
    )
    return (
        lookup_join(_explode_record_join_keys(cves), install_counts, ["shelf"], "inner")
        .groupBy("cve_id", "exploited", "score")
        .agg(F.sum("count").alias("install_count"))
    )


def rank_patch_priorities(
    inventory: DataFrame, cves: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the `top_n` CVEs for each asset, ranked by exploited status, then score.

    An asset's top CVEs are always among the top CVEs of its join keys, so only those are joined.
    """
    priority_order = [desc("exploited"), desc_nulls_last("score"), "cve_id"]
    top_per_key = top_n_per_key(
        _explode_record_join_keys(cves), ["shelf"], priority_order, top_n
    )
    asset_keys = _explode_installation_join_keys(
        inventory.select("asset_id", "cpe")
    ).dropna()
    candidates = lookup_join(asset_keys, top_per_key, ["shelf"], "inner")
    asset_cves = candidates.select(
        "asset_id", "cve_id", "exploited", "score"
    ).distinct()
    top_per_asset = top_n_per_key(asset_cves, ["asset_id"], priority_order, top_n)
    return top_per_asset.select("asset_id", "place", "cve_id", "exploited", "score")


def _explode_record_join_keys(cves: DataFrame) -> DataFrame:
    """Return one row per CVE and join key."""
    parsed_cpes = col("named")

    def build_version_key(cpe: Column) -> Column:
        has_wildcard = array_contains("in_any_version", cpe.product)
        return _product_version_key(
            cpe, when(has_wildcard, ANY_VERSION).otherwise(cpe.version)
        )

    join_keys = array_union(
        parsed_cpes["product"], transform(parsed_cpes, build_version_key)
    )
    return (
        cves.filter(col("cpes") != "")
        .withColumn(
            "named", array_compact(transform(unpack("cpes"), product_and_version))
        )
        .withColumns(
            {
                "in_any_version": F.filter(
                    parsed_cpes, lambda cpe: cpe.version == ANY_VERSION
                ).product,
                "exploited": is_exploited(),
                "score": valid_score(),
            }
        )
        .select("cve_id", "exploited", "score", explode(join_keys).alias("shelf"))
    )


def _explode_installation_join_keys(installations: DataFrame) -> DataFrame:
    """Return one row per installation and join key. An invalid `cpe` yields a single null key."""
    cpe = col("cpe")
    join_keys = when(cpe.version == ANY_VERSION, array(cpe.product)).when(
        cpe.isNotNull(),
        array(
            _product_version_key(cpe, lit(ANY_VERSION)),
            _product_version_key(cpe, cpe.version),
        ),
    )
    parsed = installations.withColumn("cpe", product_and_version("cpe"))
    return parsed.withColumn("shelf", explode_outer(join_keys)).drop("cpe")


def _product_version_key(cpe: Column, version: Column) -> Column:
    return concat(cpe.product, lit(":"), version)
