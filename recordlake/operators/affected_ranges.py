"""Extract affected version ranges and commits, which the flattened dataset omits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    concat_ws,
    posexplode,
    posexplode_outer,
    transform,
    zeroifnull,
)

from recordlake.columns import string_schema
from recordlake.functions import record_fields as fields
from recordlake.functions.packed import pack
from recordlake.functions.text import cleaned
from recordlake.operators.records import get_current_records

# Map output string columns to source fields, for affected entries and their version ranges.
_ENTRY_FIELDS = {
    "vendor": "vendor",
    "product": "product",
    "default_status": "defaultStatus",
}
_VERSION_RANGE_FIELDS = {
    "version": "version",
    "less_than": "lessThan",
    "less_than_or_equal": "lessThanOrEqual",
    "status": "status",
    "version_type": "versionType",
}
_AFFECTED_SCHEMA = f"""affected: array<struct<{string_schema(_ENTRY_FIELDS.values())},
    versions array<struct<{string_schema(_VERSION_RANGE_FIELDS.values())},
        changes array<struct<at string, status string>>>>>>"""


def extract_affected_ranges(files_df: DataFrame) -> DataFrame:
    """Return one row per current record and version range, across all of the record's containers.

    `container_no` is 0 for the publisher and increments for the others. `entry_no` and `span_no`
    are 1-based and skip invalid elements. An entry with no ranges yields one row with `span_no` 0.
    `status_changes` packs a range's changes as `version=status`. Strings are cleaned, never null.
    """

    def format_change(change: Column) -> Column:
        return concat_ws("=", cleaned(change["at"]), cleaned(change.status))

    affected_lists = fields.all_containers()["affected"].alias("lists")
    return (
        get_current_records(
            files_df, fields.record_schema(_AFFECTED_SCHEMA), affected_lists
        )
        .select("cve_id", posexplode("lists").alias("container_no", "entries"))
        .select("*", posexplode(array_compact("entries")).alias("entry_at", "entry"))
        .select(
            "*",
            posexplode_outer(array_compact("entry.versions")).alias("span_at", "span"),
        )
        .select(
            "cve_id",
            "container_no",
            (col("entry_at") + 1).alias("entry_no"),
            zeroifnull(col("span_at") + 1).alias("span_no"),
            *(
                cleaned(f"entry.{field}").alias(name)
                for name, field in _ENTRY_FIELDS.items()
            ),
            *(
                cleaned(f"span.{field}").alias(name)
                for name, field in _VERSION_RANGE_FIELDS.items()
            ),
            pack(transform(array_compact("span.changes"), format_change)).alias(
                "status_changes"
            ),
        )
    )
