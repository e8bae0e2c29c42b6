"""Helpers for composing large column expressions."""

import json
from collections.abc import Callable, Collection, Mapping
from functools import lru_cache, reduce, wraps
from typing import Any

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    from_json,
    get,
    lit,
    transform,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row however often it is referenced."""
    return transform(array(value), func)[0]


def null_unless(value: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return `value` if it satisfies `predicate`, else null, evaluating it once per row."""
    return get(F.filter(array(value), predicate), 0)


def collection_literal(value: Any, data_type: str) -> Column:
    """Build an array or map literal from one JSON string, avoiding a JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def is_in_values(column: Column, values: Collection[str]) -> Column:
    """Test membership like `isin`, but without building a literal column for each value."""
    return Column(column._jc.isInCollection(sorted(values)))


def first_true_key(conditions: Mapping[Any, Column], otherwise: Any = None) -> Column:
    """Return the key of the first true condition, or `otherwise` if none is true."""
    (label, condition), *remaining = conditions.items()
    case_expr = reduce(
        lambda acc, rule: acc.when(rule[1], rule[0]), remaining, when(condition, label)
    )
    return case_expr.otherwise(otherwise)


def all_true_keys(conditions: Mapping[str, Column]) -> Column:
    """Return the keys of all true conditions as an array, in the given order."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return array_compact(array(*labels))


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder by Spark context and arguments.

    Building an expression can take hundreds of JVM calls, which a streaming query would repeat in
    every micro-batch. Calls that pass a `Column` instead of a column name bypass the cache.
    """

    @lru_cache(maxsize=32)
    def build_cached(spark_context: SparkContext, *args) -> Column:
        return build(*args)

    @wraps(build)
    def wrapper(*args) -> Column:
        if any(isinstance(arg, Column) for arg in args):
            return build(*args)
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
