"""Infer missing CPE names from product names. Most records have product names but few have CPEs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    explode,
    lower,
    min_by,
    size,
    struct,
    transform,
)

from recordlake.functions.cpe import product_and_version
from recordlake.functions.packed import unpack
from recordlake.operators.keys import lookup_join


def suggest_cpes(cves: DataFrame) -> DataFrame:
    """Suggest the most common CPE 'vendor:product' for each product of a record without CPEs.

    Only single-vendor records are used, since a flattened row does not map products to vendors.
    Suggestions come from those that also have one product and CPE names: `supporting_records` is
    how many use the suggested name, and `support_share` is its share of all candidate counts.
    """
    single_vendor_cves = cves.select(
        "cve_id",
        "cpes",
        unpack(lower("vendors")).alias("vendors"),
        unpack(lower("products")).alias("products"),
    ).filter(size("vendors") == 1)
    vendor = col("vendors")[0].alias("vendor")
    has_cpes = col("cpes") != ""

    cpe_products = array_compact(transform(unpack("cpes"), product_and_version))[
        "product"
    ]
    candidate_counts = (
        single_vendor_cves.filter(has_cpes & (size("products") == 1))
        .withColumn("name", explode(array_distinct(cpe_products)))
        .groupBy(vendor, col("products")[0].alias("product"), "name")
        .count()
    )
    suggestions = candidate_counts.groupBy("vendor", "product").agg(
        min_by("name", struct(-col("count"), "name")).alias("cpe_product"),
        F.max("count").alias("supporting_records"),
        (F.max("count") / F.sum("count")).alias("support_share"),
    )
    products_without_cpes = single_vendor_cves.filter(~has_cpes).select(
        "cve_id", vendor, explode("products").alias("product")
    )
    return lookup_join(
        products_without_cpes, suggestions, ["vendor", "product"], "inner"
    ).select("cve_id", *suggestions.columns)
