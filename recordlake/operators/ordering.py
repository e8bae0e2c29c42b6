"""Row numbers, running totals and lag/lead over groups too large for one task.

A window function processes each group, or the whole table if unpartitioned, in a single task.
Here rows are first range-partitioned into blocks of consecutive rows. Windows run within each
block, and small per-block aggregates carry the results across block boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    get,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from recordlake.functions.expressions import ColumnOrName, collection_literal
from recordlake.runtime.scratch import checkpoint_reliably

BLOCK_COLUMN = "_block"


def with_row_number(
    df: DataFrame, name: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a global 1-based row number using one distributed sort. `order_by` must have no ties."""
    partitioned = checkpoint_reliably(
        df.orderBy(*order_by).withColumns(
            {BLOCK_COLUMN: spark_partition_id(), name: monotonically_increasing_id()}
        )
    )
    block_stats = sorted(
        partitioned.groupBy(BLOCK_COLUMN).agg(F.min(name), count("*")).collect()
    )
    offsets = [0] * (block_stats[-1][BLOCK_COLUMN] + 1 if block_stats else 0)
    next_number = 1
    for block_id, first_id, row_count in block_stats:
        offsets[block_id] = next_number - first_id
        next_number += row_count
    offset = get(collection_literal(offsets, "array<bigint>"), col(BLOCK_COLUMN))
    return partitioned.withColumn(name, col(name) + offset).drop(BLOCK_COLUMN)


@dataclass(frozen=True)
class SplitWindow:
    """A window partitioned on `by` and sorted by `order`, in which a group may span many tasks.

    Call `split` once, then any of the other methods on its result or on a subset of its rows.
    The `by` columns must not be null, and `order` must have no ties within a group.
    """

    by: Sequence[str]
    order: Sequence[str]
    descending: bool = False

    def reversed(self) -> "SplitWindow":
        """Return this window with the sort direction reversed. It can reuse the `split` output."""
        return replace(self, descending=not self.descending)

    def split(self, df: DataFrame) -> DataFrame:
        """Range-partition the rows and add `BLOCK_COLUMN`.

        The result is checkpointed because the partition bounds come from a sample.
        """
        partitioned = df.repartitionByRange(*self.by, *self.order)
        return checkpoint_reliably(
            partitioned.withColumn(BLOCK_COLUMN, spark_partition_id())
        )

    def with_running_total(self, partitioned: DataFrame, **totals: Column) -> DataFrame:
        """Add a running total, including the current row, for each named expression in `totals`."""
        block_window = self._sorted([*self.by, BLOCK_COLUMN], self.order)
        running_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        with_carry = self._with_carry(
            partitioned,
            {name: F.sum(value) for name, value in totals.items()},
            lambda name, window: F.sum(name).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        running_totals = {
            name: F.sum(value).over(running_window)
            + coalesce(col("_carry")[name], lit(0))
            for name, value in totals.items()
        }
        return with_carry.withColumns(running_totals).drop("_carry")

    def with_previous(
        self, partitioned: DataFrame, name: str, value: Column
    ) -> DataFrame:
        """Add `value` from the group's previous row (lag), if any. `value` must not be null."""
        last_by = min_by if self.descending else max_by
        with_carry = self._with_carry(
            partitioned,
            {name: last_by(value, struct(*self.order))},
            lambda name, window: lag(name).over(window),
        )
        lag_in_block = lag(value).over(
            self._sorted([*self.by, BLOCK_COLUMN], self.order)
        )
        return with_carry.withColumn(
            name, coalesce(lag_in_block, col("_carry")[name])
        ).drop("_carry")

    def _with_carry(
        self,
        partitioned: DataFrame,
        block_aggregates: dict[str, Column],
        carry_fn: Callable[[str, WindowSpec], Column],
    ) -> DataFrame:
        """Add `_carry`, the values carried over from the group's preceding blocks, if any.

        At most one group crosses each block boundary, so the broadcast table has at most one row
        per partition.
        """
        cross_block_window = self._sorted(self.by, [BLOCK_COLUMN])
        carry = struct(
            *(
                carry_fn(name, cross_block_window).alias(name)
                for name in block_aggregates
            )
        )
        carry_by_block = (
            partitioned.groupBy(*self.by, BLOCK_COLUMN)
            .agg(
                *(aggregate.alias(name) for name, aggregate in block_aggregates.items())
            )
            .select(
                *self.by,
                BLOCK_COLUMN,
                when(row_number().over(cross_block_window) > 1, carry).alias("_carry")
            )
            .filter(col("_carry").isNotNull())
        )
        return partitioned.join(
            broadcast(carry_by_block), [*self.by, BLOCK_COLUMN], "left"
        )

    def _sorted(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> WindowSpec:
        direction = desc if self.descending else asc
        return Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
