"""Entry points that run each analytics query on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from recordlake.analytics import (
    decode,
    feeds,
    identifiers,
    inventory,
    links,
    operations,
    quality,
    search,
    sketches,
    summaries,
    version_ranges,
)
from recordlake.operators.records import upsert_tree_files
from recordlake.sources.tables import read_table, ensure_parallelism


def exploited_critical(
    spark: SparkSession, sf_dir: str, since: str = "2024-01-01"
) -> DataFrame:
    """Find exploited CVEs with a critical score published since the given date, newest first."""
    return search.find_exploited_critical(_rows(spark, sf_dir), since)


def exploited_by_date_added(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all exploited CVEs by the date they were added to the KEV catalog."""
    return search.rank_exploited_by_date_added(_rows(spark, sf_dir))


def search_weakness_vendor(
    spark: SparkSession,
    sf_dir: str,
    weakness: str = "CWE-416",
    vendor: str = "Quorvath",
) -> DataFrame:
    """Find CVEs by weakness type (CWE) and vendor."""
    return search.find_by_weakness_and_vendor(_rows(spark, sf_dir), weakness, vendor)


def records_for_product(
    spark: SparkSession,
    sf_dir: str,
    name: str = "Tessolane Gateway",
    cpe_vendor: str = "brindlewick_systems",
    cpe_product: str = "tessolane_gateway",
) -> DataFrame:
    """Find all CVEs that affect a product, matching by name or CPE."""
    return search.find_by_product(_rows(spark, sf_dir), name, cpe_vendor, cpe_product)


def score_provenance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how each CVE in the KEV catalog was scored, and by whom."""
    return search.get_score_provenance(
        _rows(spark, sf_dir), read_table(spark, sf_dir, "kev_catalog")
    )


def decode_vector(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse CVSS vectors into metric columns and flag the highest-risk combinations."""
    return decode.decode_cvss_vectors(_rows(spark, sf_dir))


def ssvc_triage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag CVEs that need immediate action, based on SSVC decisions and the exploited flag."""
    return decode.triage_records(_rows(spark, sf_dir))


def decode_cpe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse CPE names into product type, vendor, product and version."""
    return decode.decode_cpes(_rows(spark, sf_dir))


def top_weaknesses_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most common weakness types for each publication year."""
    return summaries.top_weaknesses_by_year(_rows(spark, sf_dir))


def severity_by_year(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count CVEs by id year and severity rating."""
    return summaries.count_severity_by_year(_rows(spark, sf_dir))


def vendor_risk_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vendor's number of records, their severity and their exploitation."""
    return summaries.summarize_vendor_risk(_rows(spark, sf_dir))


def vendor_product_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate the products listed with each vendor into a deterministic, size-limited list."""
    return summaries.aggregate_vendor_products(_rows(spark, sf_dir))


def assigner_completeness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the field completeness of each publisher's records."""
    return summaries.summarize_assigner_completeness(_rows(spark, sf_dir))


def time_to_exploitation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the days between a CVE's publication and its addition to the KEV catalog."""
    return summaries.compute_time_to_exploitation(_rows(spark, sf_dir))


def monthly_publication_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count CVEs per publisher and month, with trailing 12-month and running totals."""
    return summaries.compute_monthly_trend(_rows(spark, sf_dir))


def installed_cpe_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the known vulnerabilities of each installation in the inventory."""
    return inventory.compute_exposure(
        read_table(spark, sf_dir, "asset_software"), _rows(spark, sf_dir)
    )


def asset_patch_first(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three highest-priority vulnerabilities to patch on each asset."""
    return inventory.rank_patch_priorities(
        read_table(spark, sf_dir, "asset_software"), _rows(spark, sf_dir)
    )


def record_install_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the installations affected by each CVE to identify the highest-impact patches."""
    return inventory.reach(
        read_table(spark, sf_dir, "asset_software"), _rows(spark, sf_dir)
    )


def suggest_missing_cpes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Suggest CPEs for records that only have product names, based on other records."""
    return identifiers.suggest_cpes(_rows(spark, sf_dir))


def asset_version_range_match(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the CVEs for each installed product whose version ranges include its version."""
    installations = read_table(spark, sf_dir, "asset_software")
    return version_ranges.match_versions(
        installations, _read_record_files(spark, sf_dir)
    )


def records_for_version(
    spark: SparkSession,
    sf_dir: str,
    vendor: str = "Quorvath",
    product: str = "Quorvath Kernel",
    version: str = "2.1",
    cpe: str = "cpe:2.3:o:quorvath:quorvath_kernel:*",
) -> DataFrame:
    """Return a product's CVEs and whether their ranges mark a version affected or unaffected."""
    files = upsert_tree_files(
        _read_record_files(spark, sf_dir),
        ensure_parallelism(read_table(spark, sf_dir, "range_files")),
    )
    return version_ranges.find_records_for_version(files, vendor, product, version, cpe)


def dataset_quality_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the failed data quality checks for each stored row."""
    return quality.find_failed_checks(
        _rows(spark, sf_dir), read_table(spark, sf_dir, "kev_snapshot")
    )


def cvss3_score_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompute CVSS v3.1 scores from their vectors to detect incorrect stated scores."""
    return quality.recompute_scores(_rows(spark, sf_dir))


def score_disagreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each publisher's scores with the enricher's scores."""
    return quality.summarize_score_disagreement(_read_record_files(spark, sf_dir))


def migration_stamp_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the records whose update date was overwritten by the bulk migration."""
    return quality.audit_migration_timestamps(_read_record_files(spark, sf_dir))


def changes_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count changes per day and shard."""
    return operations.count_changes_by_day(_read_change_rows(spark, sf_dir))


def run_log_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the run log's row totals and count consecutive full rebuilds."""
    return operations.audit_run_log(read_table(spark, sf_dir, "run_log"))


def change_log_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile each day's change file with the counts in the run log."""
    return operations.reconcile_change_counts(
        _read_change_rows(spark, sf_dir), read_table(spark, sf_dir, "run_log")
    )


def forecast_shard_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast each shard's row count one year ahead, so shards can be rebalanced in time."""
    return operations.forecast_growth(
        _rows(spark, sf_dir), _read_change_rows(spark, sf_dir)
    )


def balance_shard_bounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the year bounds that minimise the size of the largest of three shards."""
    return operations.compute_balanced_shards(_rows(spark, sf_dir))


def upstream_error_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count change log errors per message, and how many no later announcement has resolved."""
    return feeds.summarize_errors(read_table(spark, sf_dir, "delta_log"))


def fetch_latency_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the latency from announcement to successful fetch for each day."""
    fetches = ensure_parallelism(read_table(spark, sf_dir, "record_fetches"))
    return feeds.compute_fetch_latency(read_table(spark, sf_dir, "delta_log"), fetches)


def resolve_replaced_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve each rejected duplicate to its final replacement record."""
    return links.resolve_replaced_ids(_read_record_files(spark, sf_dir))


def related_record_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group CVEs that reference one another, directly or transitively."""
    return links.group_related_records(_rows(spark, sf_dir))


def vendor_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster vendors connected by shared vulnerabilities."""
    return links.cluster_vendors(_rows(spark, sf_dir))


def approx_distinct_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct affected vendors and products, per year and overall."""
    return sketches.estimate_distinct_products(_rows(spark, sf_dir))


def approx_score_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate score quantiles for each publisher."""
    return sketches.estimate_score_quantiles(_rows(spark, sf_dir))


def approx_frequent_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the most frequent CVE ids (heavy hitters) in the change log."""
    return sketches.find_frequently_changed_ids(read_table(spark, sf_dir, "delta_log"))


def approx_rolling_changed_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the number of distinct changed CVEs over a trailing 30-day window for each day."""
    return sketches.estimate_rolling_changed_ids(_read_change_rows(spark, sf_dir))


def _rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shard_rows")


def _read_record_files(spark: SparkSession, folder: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, folder, "record_files"))


def _read_change_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "change_rows")
