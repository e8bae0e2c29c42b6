"""Compute global offsets in a distributed token stream."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from recordlake.operators.ordering import BLOCK_COLUMN, SplitWindow


def with_start_offset(
    df: DataFrame, order_by: Sequence[str], output_col: str = "start"
) -> DataFrame:
    """Add a column with the sum of `n_tokens` over all preceding rows, ordered by `order_by`.

    Uses a distributed prefix sum: tasks sum ranges of rows, and only their totals are propagated.
    Tied rows are placed consecutively. `df` is read twice, so it should be materialized.
    """
    window = SplitWindow(by=["_stream"], order=order_by)
    split_df = window.split(df.withColumn("_stream", lit(0)))
    totals_df = window.with_running_total(split_df, **{output_col: col("n_tokens")})
    return totals_df.withColumn(output_col, col(output_col) - col("n_tokens")).drop(
        "_stream", BLOCK_COLUMN
    )
