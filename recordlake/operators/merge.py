"""Merge edits into the dataset and compare dataset versions.

A *change* consists of the row to store, its `change_type`, and the `stored_shard` that currently
holds the id. That shard is looked up rather than derived, because a row may be in the wrong shard.
A `flags_only` change leaves its text columns null, so planning it does not need to read them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    size,
    struct,
    when,
)

from recordlake.columns import (
    CHANGE_TYPES,
    COLUMNS,
    KEV_COLUMNS,
    STORED_COLUMNS,
    string_schema,
)
from recordlake.functions.bands import Bands
from recordlake.functions.expressions import all_true_keys, built_once, first_true_key
from recordlake.functions.packed import pack

CHANGE_SCHEMA = f"""{string_schema(STORED_COLUMNS)},
    change_type string, stored_shard string, flags_only boolean"""


def change_type(was_stored: Column, withdrawn: Column) -> Column:
    """Return 'added', 'updated' or 'removed', or null for a withdrawn record that was never stored."""
    return first_true_key(
        {"removed": was_stored & withdrawn, "updated": was_stored, "added": ~withdrawn}
    )


def change_counts(prefix: str = "") -> list[Column]:
    """Return one count aggregate per change type, aliased as `prefix` plus the type name."""
    return [
        count_if(col("change_type") == type_name).alias(prefix + type_name)
        for type_name in CHANGE_TYPES
    ]


def filter_stored_by_ids(ids: DataFrame, stored: DataFrame) -> DataFrame:
    """Filter the dataset to the given ids.

    Call this before outer joining a small batch to the dataset: the semi join can broadcast the
    batch, so the dataset is scanned but not shuffled.
    """
    return stored.join(ids.select("cve_id"), "cve_id", "left_semi")


def plan_changes(stored: DataFrame, edits: DataFrame) -> DataFrame:
    """Compute the changes for `edits`, which must have one row per id and a `withdrawn` flag."""
    stored_shards = filter_stored_by_ids(edits, stored).select(
        "cve_id", col("shard").alias("stored_shard")
    )
    change_type_expr = change_type(col("stored_shard").isNotNull(), col("withdrawn"))
    return (
        edits.join(stored_shards, "cve_id", "left")
        .select(*STORED_COLUMNS, change_type_expr.alias("change_type"), "stored_shard")
        .filter(col("change_type").isNotNull())
        .withColumn("flags_only", lit(False))
    )


def build_flag_updates(reflagged: DataFrame) -> DataFrame:
    """Build changes that update only the KEV flags of stored rows, in their current shards."""
    populated_columns = ("cve_id", "date_updated", *KEV_COLUMNS, "shard")
    null_string = lit(None).cast("string")
    return reflagged.select(
        *(
            name if name in populated_columns else null_string.alias(name)
            for name in STORED_COLUMNS
        ),
        lit("updated").alias("change_type"),
        col("shard").alias("stored_shard"),
        lit(True).alias("flags_only"),
    )


def drop_unchanged(changes: DataFrame, stored: DataFrame) -> DataFrame:
    """Drop no-op updates that are identical to the stored row."""
    is_unchanged = (
        (col("new.cve_id") == col("old.cve_id"))
        & (col("new.change_type") == "updated")
        & (size(_differing_columns()) == 0)
    )
    existing = filter_stored_by_ids(changes, stored).alias("old")
    return changes.alias("new").join(existing, is_unchanged, "left_anti")


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the dataset with upserts, deletes and flag updates applied. This is idempotent."""
    flags_only = col("flags_only")
    change_flags = changes.select(
        "cve_id", flags_only, struct(*KEV_COLUMNS).alias("flags")
    )
    retained = (
        stored.join(change_flags, "cve_id", "left")
        .filter(flags_only.isNull() | flags_only)
        .withColumns({name: coalesce(f"flags.{name}", name) for name in KEV_COLUMNS})
    )
    upserts = changes.filter(~flags_only & (col("change_type") != "removed"))
    return retained.select(*STORED_COLUMNS).unionByName(upserts.select(*STORED_COLUMNS))


def format_change_file_rows(
    changes: DataFrame, bands: Bands, run_utc: Column
) -> DataFrame:
    """Convert changes to the schema of the published change file."""
    date_updated = when(col("change_type") == "removed", "").otherwise(
        col("date_updated")
    )
    return changes.select(
        "cve_id",
        "change_type",
        date_updated.alias("date_updated"),
        bands.of_id().alias("shard"),
        run_utc.alias("run_utc"),
    )


def diff_columns(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Return one row per updated id and changed column, with the old and new values."""
    value_pairs = [
        struct(
            lit(name).alias("column_name"),
            col(f"old.{name}").alias("old_value"),
            col(f"new.{name}").alias("new_value"),
        )
        for name in COLUMNS[1:]
    ]
    updates = changes.filter(col("change_type") == "updated")
    return (
        stored.alias("old")
        .join(updates.alias("new"), "cve_id")
        .select("cve_id", inline(array(*value_pairs)))
        .filter(col("old_value") != col("new_value"))
    )


def detect_drift(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Reconcile `stored` against `rebuilt`, reporting ids as 'missing', 'extra' or 'differs'."""
    compared = (
        stored.withColumn("is_stored", lit(True))
        .alias("old")
        .join(
            rebuilt.withColumn("is_rebuilt", lit(True)).alias("new"), "cve_id", "full"
        )
        .withColumn("differing_columns", pack(_differing_columns()))
    )
    status = first_true_key(
        {
            "missing": col("is_stored").isNull(),
            "extra": col("is_rebuilt").isNull(),
            "differs": col("differing_columns") != "",
        }
    )
    classified = compared.select("cve_id", status.alias("status"), "differing_columns")
    return classified.filter(col("status").isNotNull())


def compute_shard_turnover(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the rows before and after, and the ids gained and lost, per shard in either version."""
    in_before = col("was").isNotNull()
    in_after = col("is_now").isNotNull()
    join_keys = ["shard", "cve_id"]
    return (
        before.select(*join_keys, lit(True).alias("was"))
        .join(after.select(*join_keys, lit(True).alias("is_now")), join_keys, "full")
        .groupBy("shard")
        .agg(
            count_if(in_before).alias("rows_before"),
            count_if(in_after).alias("rows_after"),
            count_if(~in_before).alias("ids_gained"),
            count_if(~in_after).alias("ids_lost"),
        )
    )


@built_once
def _differing_columns() -> Column:
    """Return the names of the columns that differ between the rows aliased `old` and `new`."""
    return all_true_keys(
        {name: col(f"old.{name}") != col(f"new.{name}") for name in STORED_COLUMNS[1:]}
    )
