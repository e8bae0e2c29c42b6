"""Skew-resistant deduplication, ranking and joins by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct, xxhash64

from recordlake.functions.expressions import ColumnOrName


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key, sorted by `order_by`.

    With partial aggregation, each task shuffles only one row per key.
    """
    values = struct(*(name for name in df.columns if name not in keys))
    last_rows = df.groupBy(*keys).agg(max_by(values, struct(*order_by)).alias("_last"))
    return last_rows.select(*keys, "_last.*")


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows per key, sorted by `order_by`, with a 1-based rank in `place`.

    Spark limits each group to `n` rows before the shuffle (a partial window group limit).
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed `facts` to a `lookup` table with few rows per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed partitions.
    It skips skew handling when the join shares its partitioning with an upstream or downstream
    aggregation, so a hash of the keys is added as an extra join key to make the partitioning differ.
    """
    key_hash = xxhash64(*join_keys)
    joined = facts.withColumn("_route", key_hash).join(
        lookup.withColumn("_route", key_hash), [*join_keys, "_route"], how
    )
    return joined.drop("_route")
