"""Summary statistics by year, weakness, vendor and assigner.

Each query aggregates before ranking or computing running totals, so a skewed vendor or assigner
contributes only a few summary rows to a window partition.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    avg,
    col,
    collect_list,
    count_if,
    datediff,
    desc,
    explode,
    lit,
    lower,
    month,
    percentile,
    posexplode_outer,
    sort_array,
    struct,
    trunc,
    when,
    year,
)

from recordlake.analytics.decode import is_triaged
from recordlake.functions.dates import valid_date
from recordlake.functions.ids import id_year, natural_key
from recordlake.functions.packed import LIST_CAP, pack_with_overflow, unpack
from recordlake.functions.scores import (
    CRITICAL_SCORE,
    is_exploited,
    severity,
    valid_score,
)
from recordlake.operators.keys import top_n_per_key


def top_weaknesses_by_year(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the most common weaknesses per publication year and their share of that year's records."""
    # Every row also counts under a null weakness, which ranks first and holds the year's total.
    weaknesses = array_append(unpack("cwe_ids_all"), lit(None).cast("string"))
    counts_df = (
        df.withColumn("published_year", year(valid_date("date_published")))
        .filter(col("published_year").isNotNull())
        .select("published_year", explode(weaknesses).alias("weakness_id"))
        .groupBy("published_year", "weakness_id")
        .agg(F.count("*").alias("record_count"))
    )
    order_by = [desc("record_count"), asc_nulls_first("weakness_id")]
    year_total = F.max("record_count").over(Window.partitionBy("published_year"))
    ranked_df = top_n_per_key(
        counts_df, ["published_year"], order_by, top_n + 1
    ).select(
        "published_year",
        (col("place") - 1).alias("place"),
        "weakness_id",
        "record_count",
        (col("record_count") / year_total).alias("share"),
    )
    return ranked_df.filter(col("place") > 0)


def count_severity_by_year(df: DataFrame) -> DataFrame:
    """Count total and exploited records by CVE ID year and severity rating."""
    return (
        df.groupBy(
            id_year("cve_id").alias("id_year"),
            severity(valid_score()).alias("severity"),
        )
        .agg(
            F.count("*").alias("record_count"),
            count_if(is_exploited()).alias("exploited_count"),
        )
        .filter(col("id_year").isNotNull())
    )


def summarize_vendor_risk(df: DataFrame) -> DataFrame:
    """Each vendor's records, their severity and exploitation. Case in names does not matter."""
    vendor_records_df = df.select(
        explode(unpack(lower("vendors"))).alias("vendor"),
        is_exploited().alias("exploited"),
        valid_score().alias("score"),
        valid_date("date_published").alias("published"),
    )
    return vendor_records_df.groupBy("vendor").agg(
        F.count("*").alias("record_count"),
        count_if("exploited").alias("exploited_count"),
        count_if(col("score") >= CRITICAL_SCORE).alias("critical_count"),
        avg("score").alias("mean_score"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"),
    )


def aggregate_vendor_products(df: DataFrame, max_products: int = LIST_CAP) -> DataFrame:
    """Build a packed list of the products that co-occur with each vendor, ordered by first mention.

    All products are counted, but at most `max_products` per vendor are collected into a list.
    """
    first_mentions_df = (
        df.withColumns({"listed": unpack("products"), "key": natural_key("cve_id")})
        .withColumn("vendor", explode(unpack("vendors")))
        .select(
            "vendor", "key", posexplode_outer("listed").alias("place_in_row", "product")
        )
        .groupBy("vendor", "product")
        .agg(F.min(struct("key", "place_in_row")).alias("first_mention"))
    )
    has_product = col("product").isNotNull()
    # Counting mentions instead of products lets both branches reuse the shuffle above.
    mention_count = F.count(when(has_product, col("first_mention")))
    counts_df = first_mentions_df.groupBy("vendor").agg(
        mention_count.alias("product_count")
    )
    sorted_products = sort_array(
        collect_list(when(has_product, struct("place", "product")))
    )
    top_products_df = (
        top_n_per_key(
            first_mentions_df, ["vendor"], [~has_product, "first_mention"], max_products
        )
        .groupBy("vendor")
        .agg(sorted_products["product"].alias("head"))
    )
    products = pack_with_overflow("head", "product_count").alias("products")
    return counts_df.join(top_products_df, "vendor").select(
        "vendor", "product_count", products
    )


def summarize_assigner_completeness(df: DataFrame) -> DataFrame:
    """Summarize field completeness and score sources per assigner."""

    def is_populated(col_name: str) -> Column:
        return col(col_name) != ""

    is_complete = (
        is_populated("cvss_base_score")
        & is_populated("cwe_ids_all")
        & is_populated("vendors")
        & is_populated("cpes")
    )
    return df.groupBy("assigner_short_name").agg(
        F.count("*").alias("record_count"),
        count_if(col("cvss_source") == "cna").alias("own_scores"),
        count_if(col("cvss_source") == "cisa-adp").alias("enricher_scores"),
        count_if(is_populated("cwe_ids_all")).alias("with_weakness"),
        count_if(is_populated("vendors")).alias("with_vendor"),
        count_if(is_populated("cpes")).alias("with_cpe"),
        count_if(is_triaged()).alias("with_triage"),
        avg(is_complete.cast("int")).alias("complete_share"),
    )


def compute_time_to_exploitation(df: DataFrame) -> DataFrame:
    """Summarize the days from publication to KEV catalog listing, by publication year.

    The median is exact. It is computed from a histogram of delays, which stays small because the
    date range bounds the number of distinct values.
    """
    published_date = valid_date("date_published")
    delay = datediff(valid_date("kev_date_added"), published_date)
    histogram_df = (
        df.filter(is_exploited())
        .groupBy(year(published_date).alias("published_year"), delay.alias("days"))
        .count()
        .dropna()
    )
    days, count = col("days"), col("count")
    return histogram_df.groupBy("published_year").agg(
        F.sum(count).alias("record_count"),
        F.min(days).alias("min_days"),
        percentile(days, 0.5, count).alias("median_days"),
        F.max(days).alias("max_days"),
        F.sum(when(days <= 30, count).otherwise(0)).alias("within_30_days"),
    )


def compute_monthly_trend(df: DataFrame) -> DataFrame:
    """Compute monthly, trailing 12-month and cumulative record counts per assigner."""
    month_start = trunc(valid_date("date_published"), "month").alias("month_start")
    by_month = df.groupBy("assigner_short_name", month_start)
    monthly_df = by_month.agg(F.count("*").alias("record_count"))
    month_index = year("month_start") * 12 + month("month_start")
    window = Window.partitionBy("assigner_short_name").orderBy(month_index)
    return monthly_df.dropna().withColumns(
        {
            "trailing_12": F.sum("record_count").over(window.rangeBetween(-11, 0)),
            "running_total": F.sum("record_count").over(window),
        }
    )
