"""Derived tables for downstream consumers. Each job writes to a `path` that must not exist yet."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length, when

from recordlake.functions.record_fields import HEADER_SCHEMA
from recordlake.operators.affected_ranges import extract_affected_ranges
from recordlake.operators.fetches import (
    RECEIPT_COLUMNS,
    is_successful,
    get_latest_fetches,
)
from recordlake.operators.history import build_record_versions
from recordlake.operators.records import find_invalid_files, scan_tree
from recordlake.operators.references import extract_reference_links
from recordlake.operators.shard_files import (
    parse_csv_files,
    to_typed_rows,
    cast_columns,
)
from recordlake.runtime.scratch import Scratch, materialize_parquet


def compact_tree(files: DataFrame, path: str) -> DataFrame:
    """Compact a tree's small files into a table that downstream jobs can list and read quickly.

    Records are written to `<path>/kind=record` with the `record_files` schema, partitioned by
    folder year. All other files are listed in `<path>/kind=other`, without their bodies.
    """
    is_record = col("record").isNotNull()
    scanned = scan_tree(files, HEADER_SCHEMA).select(
        *(
            "file_path",
            "owner_org",
            "modified_at",
            "status",
            "folder_year",
            "cve_id",
            "state",
        ),
        octet_length("body").cast("bigint").alias("body_bytes"),
        when(is_record, col("body")).alias("body"),
        when(is_record, "record").otherwise("other").alias("kind"),
        when(is_record, col("folder_year")).alias("year"),
    )
    return materialize_parquet(scanned, path, "kind", "year")


def quarantine_tree(files: DataFrame, path: str) -> DataFrame:
    """Write each invalid record file with its owner, body and `problems`."""
    with Scratch(files.sparkSession) as scratch:
        invalid_files = scratch.table(find_invalid_files(files))
        bodies = files.select("file_path", "owner_org", "body")
        return materialize_parquet(bodies.join(invalid_files, "file_path"), path)


def route_fetches(requested_ids: DataFrame, fetches: DataFrame, path: str) -> DataFrame:
    """Write the latest fetch for each requested id and link, with its `outcome`.

    Successful fetches go to `<path>/verdict=usable`, the rest to `<path>/verdict=quarantined`.
    """
    verdict = when(is_successful(), "usable").otherwise("quarantined").alias("verdict")
    latest_fetches = get_latest_fetches(requested_ids, fetches, HEADER_SCHEMA)
    return materialize_parquet(
        latest_fetches.select("cve_id", *RECEIPT_COLUMNS, "body", verdict),
        path,
        "verdict",
    )


def merge_extracts(shard_files: DataFrame, path: str) -> DataFrame:
    """Write the rows of all CSV extracts as one typed table, without deduplicating."""
    return materialize_parquet(
        cast_columns(parse_csv_files(shard_files).drop("part_no", "row_no")), path
    )


def publish_typed(stored: DataFrame, path: str, view_name: str = "cves") -> DataFrame:
    """Write the typed dataset, partitioned by shard, and register it as a temp view."""
    table = materialize_parquet(to_typed_rows(stored), path, "shard").fillna(
        "", ["shard"]
    )
    table.createOrReplaceTempView(view_name)
    return table


def publish_history(fetches: DataFrame, path: str) -> DataFrame:
    """Write the history of each record's state, score and weaknesses as validity intervals."""
    return materialize_parquet(build_record_versions(fetches), path)


def publish_links(files: DataFrame, path: str) -> DataFrame:
    """Write the records' advisory and patch links as a table that joins to the dataset by id."""
    return materialize_parquet(extract_reference_links(files), path)


def publish_ranges(files: DataFrame, path: str) -> DataFrame:
    """Write the affected versions and commits as a table that joins to the dataset by id."""
    return materialize_parquet(extract_affected_ranges(files), path)
