"""Robust per-group location and covariance estimates, and Mahalanobis distances from them.

The minimum covariance determinant (MCD) estimator fits the most concentrated subset of a group's
points, so the outliers it is meant to detect cannot distort it. It is computed with the
concentration steps (C-steps) of Rousseeuw and Van Driessen (1999): refit on the points closest to
the previous fit until the determinant stops decreasing.

Each step is one aggregation over all points. Moments are summed in narrow distance bins, and the
closest bins produce the next fit. A group of any size is therefore reduced to a few hundred rows
before it is collected in one task, and the fits stay in a table regardless of the number of groups.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    log2,
    median,
    size,
    sort_array,
    struct,
    when,
    zip_with,
)

from recordlake.llm.documents import materialize_shared
from recordlake.llm.tasks import Columns, map_partitions
from recordlake.operators.keys import lookup_join
from recordlake.runtime.scratch import Scratch

_FIT_SCHEMA = """group string, points double, center array<double>, whitening array<double>,
    log_det double, gain double"""

_BINS_PER_DOUBLING = 12


def fit_mcd(
    points_df: DataFrame,
    resolutions: Sequence[float],
    support_fraction: float = 0.6,
    tolerance: float = 0.05,
    max_steps: int = 20,
) -> DataFrame:
    """Fit an MCD estimate on `support_fraction` of the vectors `x` in each `group`, of any size.

    `resolutions` gives the negligible difference for each coordinate. Their squares are added to
    the variances so that a near-constant coordinate does not make the covariance singular.
    Coordinates should be rounded to a grid to bound the aggregation state of the exact medians
    used for initialisation. Iteration stops once every log determinant changes by less than
    `tolerance`.

    Returns `group`, `points` (the point count), `center`, `log_det` and `whitening` (the inverse
    Cholesky factor in row-major order).
    """
    num_dims = len(resolutions)
    with Scratch(points_df.sparkSession) as scratch:
        points_df = scratch.table(points_df.select("group", "x"))
        medians = array(*(median(col("x")[axis]) for axis in range(num_dims)))
        fits_df = scratch.table(
            points_df.groupBy("group")
            .agg(medians.alias("center"))
            .withColumn(
                "whitening", lit(np.diag(np.reciprocal(resolutions)).ravel().tolist())
            )
            .withColumn("log_det", lit(math.inf))
        )
        for _ in range(max_steps):
            fits_df = scratch.table(
                _run_concentration_step(
                    points_df, fits_df, resolutions, support_fraction
                )
            )
            if fits_df.filter(F.abs("gain") >= tolerance).isEmpty():
                break
        return materialize_shared(fits_df.drop("gain"), "fits")


def shrink_estimate(
    group_fit: Column, prior_fit: Column, prior_strength: int
) -> Column:
    """Shrink `group_fit` toward `prior_fit`, with stronger shrinkage for smaller groups.

    The two are weighted equally when the group has `prior_strength` points. A null `group_fit`
    falls back to `prior_fit`. If `prior_fit` is null, distances shrink toward zero instead,
    because a small sample says little about what is typical.
    """
    weight = group_fit.points**2 / (group_fit.points**2 + prior_strength**2)

    def shrink_field(name: str, fallback: Column) -> Column:
        target = coalesce(prior_fit[name], fallback)
        return zip_with(
            group_fit[name], target, lambda a, b: weight * a + (1 - weight) * b
        ).alias(name)

    zero_whitening = array_repeat(lit(0.0), size(group_fit.whitening))
    shrunk_fit = struct(
        shrink_field("center", group_fit.center),
        shrink_field("whitening", zero_whitening),
    )
    return when(group_fit.isNull(), prior_fit).otherwise(shrunk_fit)


def squared_distance(num_dims: int) -> Column:
    """Return the squared Mahalanobis distance of `x` for rows joined to their group's fit."""

    def build_whitening_sql(row: int) -> str:
        format_term = "whitening[{0}] * (x[{1}] - center[{1}])".format
        return " + ".join(
            format_term(row * num_dims + axis, axis) for axis in range(row + 1)
        )

    return reduce(add, (expr(build_whitening_sql(row)) ** 2 for row in range(num_dims)))


def chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square CDF at a positive `value` using the lower incomplete gamma series."""
    half = value / 2
    powers = (degrees_of_freedom / 2 + term for term in range(100 + 2 * int(value)))
    return sum(
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    low, high = 0.0, 100.0 + 4 * degrees_of_freedom
    while high - low > 1e-6:
        middle = (low + high) / 2
        is_below = chi_square_cdf(middle, degrees_of_freedom) < probability
        low, high = (middle, high) if is_below else (low, middle)
    return high


def _run_concentration_step(
    points_df: DataFrame,
    fits_df: DataFrame,
    resolutions: Sequence[float],
    support_fraction: float,
) -> DataFrame:
    """Run one concentration step for all groups."""
    num_dims = len(resolutions)
    # Truncating a normal distribution to its central points underestimates covariance by this factor.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, num_dims), num_dims + 2
    )

    def refit(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group, log_det, bins in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            bin_sums = bins.values.flatten().to_numpy().reshape(len(bins), -1)[:, 1:]
            counts = bin_sums[:, 0]
            remaining_support = support_fraction * counts.sum() - (
                np.cumsum(counts) - counts
            )
            support_sums = np.clip(remaining_support / counts, 0, 1) @ bin_sums
            moments = np.zeros((num_dims + 1, num_dims + 1))
            upper_indices = np.triu_indices(num_dims + 1)
            moments[upper_indices] = moments.T[upper_indices] = (
                support_sums / support_sums[0]
            )
            center = moments[0, 1:]
            covariance = consistency_factor * (
                moments[1:, 1:] - np.outer(center, center)
            )
            cholesky_factor = np.linalg.cholesky(
                covariance + np.diag(np.square(resolutions))
            )
            new_log_det = 2 * np.log(cholesky_factor.diagonal()).sum()
            yield {
                "group": [group.as_py()],
                "points": [counts.sum()],
                "center": [center],
                "whitening": [np.linalg.inv(cholesky_factor).ravel()],
                "log_det": [new_log_det],
                "gain": [log_det.as_py() - new_log_det],
            }

    distance_bin = floor(
        log2(squared_distance(num_dims) + 0.01) * _BINS_PER_DOUBLING
    ).alias("shell")
    factors = ["1D", *(f"x[{axis}]" for axis in range(num_dims))]
    moment_sums = [
        expr(f"sum({a} * {b})") for a, b in combinations_with_replacement(factors, 2)
    ]
    group_bins_df = (
        lookup_join(points_df, fits_df, ["group"], "inner")
        .groupBy("group", "log_det", distance_bin)
        .agg(array(*moment_sums).alias("sums"))
        .groupBy("group", "log_det")
        .agg(
            sort_array(collect_list(array_prepend("sums", col("shell").cast("double"))))
        )
    )
    return map_partitions(
        group_bins_df.toDF("group", "log_det", "shells"), refit, _FIT_SCHEMA
    )
