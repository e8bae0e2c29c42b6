"""Parquet tables optimized for point lookups by id.

Files are sorted by id and split into small row groups, each with a Bloom filter. Pushing down an
IN predicate then lets Parquet skip row groups that contain none of the requested ids.
"""

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql.functions import col, lit

from recordlake.functions.expressions import is_in_values

# Longer IN lists would hit false positives in most Bloom filters, so filtering is left to a join.
MAX_LISTED_IDS = 2_000
_FALSE_POSITIVE_RATE = 1e-4


def id_writer(
    rows: DataFrame, partition_col: str, rows_per_group: int
) -> DataFrameWriter:
    """Return a lookup-optimized writer partitioned by `partition_col`. Does not shuffle."""
    options = {
        "parquet.block.row.count.limit": rows_per_group,
        "parquet.enable.dictionary#cve_id": False,
        "parquet.bloom.filter.enabled#cve_id": True,
        "parquet.bloom.filter.expected.ndv#cve_id": rows_per_group,
        "parquet.bloom.filter.fpp#cve_id": _FALSE_POSITIVE_RATE,
    }
    sorted_rows = rows.sortWithinPartitions(partition_col, "cve_id")
    return sorted_rows.write.partitionBy(partition_col).options(**options)


def id_filter(ids: DataFrame) -> Column:
    """Return a pushdown predicate for the given `cve_id`s; always true if there are too many."""
    id_rows = (
        ids.select("cve_id")
        .dropna()
        .distinct()
        .orderBy("cve_id")
        .take(MAX_LISTED_IDS + 1)
    )
    if len(id_rows) > MAX_LISTED_IDS:
        return lit(True)
    return is_in_values(col("cve_id"), [cve_id for (cve_id,) in id_rows])
