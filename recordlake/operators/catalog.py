"""Index, join and diff the Known Exploited Vulnerabilities (KEV) catalog."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from recordlake.functions.dates import day_text
from recordlake.functions.expressions import first_true_key
from recordlake.functions.ids import is_well_formed
from recordlake.functions.text import blank_as_null, is_non_empty, null_as_blank
from recordlake.operators.keys import last_per_key, lookup_join

_VALUE_COLUMNS = ("date_added", "known_ransomware_campaign_use")


def index_catalog(catalog_df: DataFrame) -> DataFrame:
    """Deduplicate the catalog into the snapshot schema, taking all values from each ID's last entry."""
    entries_df = catalog_df.filter(is_non_empty("cve_id")).select(
        "cve_id", "entry_no", *_VALUE_COLUMNS
    )
    latest_df = last_per_key(entries_df, ["cve_id"], ["entry_no"])
    return latest_df.select(
        "cve_id", *(null_as_blank(name).alias(name) for name in _VALUE_COLUMNS)
    )


def get_catalog_date(catalog_df: DataFrame) -> str | None:
    """Return the catalog's release date, falling back to its version, or None if it has no rows."""
    release_date = coalesce(blank_as_null("date_released"), "catalog_version")
    return catalog_df.agg(max_by(release_date, "entry_no")).first()[0]


def flag_exploited(
    df: DataFrame, index_df: DataFrame | None, unique_ids: bool = False
) -> DataFrame:
    """Add `cisa_kev` and `kev_date_added`. If `index_df` is None, no row is flagged as exploited.

    Set `unique_ids` if the rows are already deduplicated by ID. The join then skips skew handling
    and reuses the partitioning from the deduplication.
    """
    if index_df is None:
        return df.withColumns({"cisa_kev": lit("0"), "kev_date_added": lit("")})
    lookup_df = index_df.select(
        "cve_id", null_as_blank("date_added").alias("_listed_on")
    )
    joined_df = (
        df.join(lookup_df, "cve_id", "left")
        if unique_ids
        else lookup_join(df, lookup_df, ["cve_id"])
    )
    return _with_kev_flags(joined_df, "_listed_on")


def diff_catalog(snapshot_df: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return the IDs 'added', 'dropped' or 'changed' since the snapshot, with old and new values."""

    def select_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            "cve_id",
            null_as_blank("date_added").alias(f"{prefix}_date_added"),
            null_as_blank("known_ransomware_campaign_use").alias(
                f"{prefix}_ransomware"
            ),
        )

    old_date = col("old_date_added")
    new_date = col("new_date_added")
    old_ransomware = col("old_ransomware")
    new_ransomware = col("new_ransomware")
    change_type = first_true_key(
        {
            "added": old_date.isNull(),
            "dropped": new_date.isNull(),
            "changed": (old_date != new_date) | (old_ransomware != new_ransomware),
        }
    )
    return (
        select_with_prefix(snapshot_df, "old")
        .join(select_with_prefix(index_df, "new"), "cve_id", "full")
        .select(
            "cve_id",
            change_type.alias("change_type"),
            old_date,
            new_date,
            old_ransomware,
            new_ransomware,
        )
        .filter(col("change_type").isNotNull())
    )


def refresh_exploited_flags(stored_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return stored rows with a well-formed ID in the `diff_catalog` output, with updated flags."""
    valid_changes_df = changes_df.filter(is_well_formed("cve_id")).select(
        "cve_id", "new_date_added"
    )
    return _with_kev_flags(stored_df.join(valid_changes_df, "cve_id"), "new_date_added")


def _with_kev_flags(df: DataFrame, date_added_col: str) -> DataFrame:
    """Replace `date_added_col`, which is null for IDs not in the catalog, with the KEV columns."""
    flag = when(col(date_added_col).isNotNull(), "1").otherwise("0")
    flagged_df = df.withColumns(
        {"cisa_kev": flag, "kev_date_added": day_text(date_added_col)}
    )
    return flagged_df.drop(date_added_col)
