"""Totals that are gathered while rows are written, so that no job of their own counts them."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql.functions import call_function, lit

# A tally is exact while it has fewer distinct values than this.
_MAX_TRACKED_VALUES = 1000


def write_with_metrics(
    write: Callable[[DataFrame], DataFrame], frame: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """The table that `write` makes of `frame`, and the named `aggregates` over its rows.

    They are observed in the stage that writes, whose tasks count once however often they run.
    """
    observation = Observation()
    named = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return write(frame.observe(observation, *named)), observation.get


def value_counts_agg(value: Column) -> Column:
    """An aggregate that counts rows by a value of which there are few, for `tallied` to read."""
    return call_function(
        "approx_top_k", value, lit(_MAX_TRACKED_VALUES), lit(10 * _MAX_TRACKED_VALUES)
    )


def resolve_value_counts(
    observed: list[Row], table: DataFrame, value: Column
) -> dict[Any, int]:
    """The exact rows of `table` per `value` but null. Only a full tally costs a job of its own."""
    counts = (
        observed
        if len(observed) < _MAX_TRACKED_VALUES
        else table.groupBy(value).count().collect()
    )
    return {found: count for found, count in counts if found is not None}
