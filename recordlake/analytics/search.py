"""Search queries over the flat dataset."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, desc, lower, transform, when

from recordlake.columns import CVSS_COLUMNS
from recordlake.functions.cpe import product_and_version
from recordlake.functions.packed import unpack
from recordlake.functions.record_fields import ENRICHER_PROVIDER
from recordlake.functions.scores import CRITICAL_SCORE, is_exploited, score
from recordlake.functions.text import is_non_empty, null_as_blank
from recordlake.operators.merge import filter_stored_by_ids
from recordlake.operators.ordering import with_row_number


def find_exploited_critical(
    df: DataFrame, since: str, min_score: float = CRITICAL_SCORE
) -> DataFrame:
    """Rank exploited records published on or after `since` scoring at least `min_score`, newest first."""
    matched_df = df.filter(
        is_exploited() & (score() >= min_score) & (col("date_published") >= since)
    )
    output_cols = ["cvss_base_score", "products", "description_en", "date_published"]
    order_by = [desc("date_published"), "cve_id"]
    ranked_df = with_row_number(
        matched_df.select("cve_id", *output_cols), "row_no", order_by
    )
    return ranked_df.select("cve_id", "row_no", *output_cols)


def rank_exploited_by_date_added(df: DataFrame) -> DataFrame:
    """Rank exploited records by the date they were added to the KEV catalog, with blank dates last."""
    output_cols = ["kev_date_added", "cvss_base_score", "vendors", "products"]
    order_by = [col("kev_date_added") == "", "kev_date_added", "cve_id"]
    ranked_df = with_row_number(
        df.filter(is_exploited()).select("cve_id", *output_cols), "row_no", order_by
    )
    return ranked_df.select("cve_id", "row_no", *output_cols)


def find_by_weakness_and_vendor(df: DataFrame, weakness: str, vendor: str) -> DataFrame:
    """Find records by CWE and vendor substring; set `exact_match` if both equal a list element."""
    matched_df = df.filter(
        col("cwe_ids_all").contains(weakness) & col("vendors").contains(vendor)
    )
    has_exact_weakness = array_contains(unpack("cwe_ids_all"), weakness)
    is_exact_match = has_exact_weakness & array_contains(unpack("vendors"), vendor)
    return matched_df.select(
        "cve_id", "cwe_ids_all", "vendors", "title", is_exact_match.alias("exact_match")
    )


def find_by_product(
    df: DataFrame, name: str, cpe_vendor: str, cpe_product: str
) -> DataFrame:
    """Find records that affect a product, matching case-insensitively on name or CPE fields."""
    name = name.lower()
    cpe_key = f"{cpe_vendor}:{cpe_product}".lower()
    product_names = lower("products")
    cpe_keys = transform(
        unpack("cpes"), lambda cpe: null_as_blank(product_and_version(cpe).product)
    )

    # The substring check filters out nearly all rows before any list is unpacked.
    matches_name = product_names.contains(name) & array_contains(
        unpack(product_names), name
    )
    matches_cpe = lower("cpes").contains(cpe_key) & array_contains(cpe_keys, cpe_key)
    return df.filter(matches_name | matches_cpe).select(
        "cve_id",
        matches_name.alias("by_name"),
        matches_cpe.alias("by_cpe"),
        "date_published",
        "cvss_base_score",
        "cisa_kev",
    )


def get_score_provenance(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the CVSS fields and provider for each `cve_id` in `ids_df`, flagging IDs not in the dataset."""
    requested_df = ids_df.filter(is_non_empty("cve_id")).select("cve_id").distinct()
    source = col("cvss_source")
    assigner = col("assigner_short_name")
    scored_by = when(source == "cna", assigner).when(
        source == "cisa-adp", ENRICHER_PROVIDER
    )
    return requested_df.join(
        filter_stored_by_ids(requested_df, df), "cve_id", "left"
    ).select(
        "cve_id",
        source.isNotNull().alias("in_dataset"),
        *CVSS_COLUMNS,
        scored_by.alias("scored_by"),
    )
