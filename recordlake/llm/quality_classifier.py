"""Train a classifier on labelled documents to predict the probability of good quality.

Random Fourier features map a text's statistics to a vector whose inner products approximate a
Gaussian kernel (Rahimi and Recht, 2007). Ridge regression on these features needs only the normal
equations, which are accumulated per partition, so one pass gives an exact fit for any label count.

The equations are accumulated separately per fold, so cross-validation needs no extra pass. It
selects the penalty and gives each labelled text an out-of-fold score. Isotonic regression of the
labels on those scores calibrates them into probabilities.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    lit,
    pmod,
    stddev_pop,
    xxhash64,
    zeroifnull,
)

from recordlake.llm.arrays import to_list_array
from recordlake.llm.documents import select_id_and_text, materialize_shared
from recordlake.llm.tasks import (
    Columns,
    map_partitions,
    map_text_batches,
    sum_partitions,
)
from recordlake.llm.text_features import NUM_TEXT_FEATURES, extract_text_features
from recordlake.operators.keys import lookup_join
from recordlake.runtime.scratch import Scratch

# Histogram bin edges for calibrating ridge scores. Out-of-range scores fall into the outer bins.
_SCORE_BIN_EDGES = np.linspace(-0.5, 1.5, 2001)

# Floor on the standard deviation, so a tiny change in a near-constant statistic cannot dominate.
_MIN_STDDEV = 0.01

_MATRIX_BATCH_ROWS = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """A random Fourier feature map for text statistics. The first feature is the intercept."""

    center: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def drawn(
        cls, center: np.ndarray, length_scales: np.ndarray, feature_count: int
    ) -> "FourierFeatures":
        """Sample features for the kernel `exp(-|(x - y) / length_scales|^2 / 2)` with a fixed seed."""
        rng = np.random.default_rng(0)
        frequencies = (
            rng.standard_normal((len(center), feature_count)) / length_scales[:, None]
        )
        return cls(center, frequencies, rng.uniform(0, 2 * np.pi, feature_count))

    def __call__(self, x: np.ndarray) -> np.ndarray:
        cosines = np.cos((x - self.center) @ self.frequencies + self.phases)
        return np.column_stack(
            [np.ones(len(x)), np.sqrt(2 / len(self.phases)) * cosines]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge regression `weights` and the isotonic curve that maps scores to probabilities."""

    features: FourierFeatures
    penalty: float
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return np.interp(self.features(x) @ self.weights, self.knots, self.levels)


def classify_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return `doc_id` and a `score` in [0, 1] for each row of `docs`, based only on its text.

    `labels` has `doc_id` and `label` (1 for good, 0 for bad); `options` are passed to
    `fit_quality_model`. Null texts are scored as empty, and long texts are not truncated. Rows with
    null or duplicate ids are each scored, and identical texts get identical scores. Other columns
    are not read, and empty input gives an empty result.
    """
    statistics = materialize_shared(compute_document_statistics(docs), "statistics")
    return predict_quality_scores(
        statistics, fit_quality_model(statistics, labels, **options)
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and its feature vector `x` from `extract_text_features`."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        x = extract_text_features(batch["text"]).astype(np.float32)
        return {
            "doc_id": batch["doc_id"],
            "x": to_list_array(np.full(len(x), NUM_TEXT_FEATURES), x.ravel()),
        }

    return map_text_batches(
        select_id_and_text(docs),
        featurize_batch,
        "doc_id bigint, x array<float>",
        max_rows=2048,
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    feature_count: int = 512,
    bandwidth: float = 1.0,
    penalties: Sequence[float] = (0.001, 0.01, 0.1, 1, 10, 100),
    folds: int = 4,
) -> QualityModel:
    """Fit the model on all labelled rows from `compute_document_statistics`.

    The kernel width is `bandwidth` times the typical distance of labelled texts from their mean.
    Labels other than 0 and 1 are ignored, as are labels with a null or unknown id. Multiple labels
    for one id are averaged. If there are no labels, every text scores 0.5.
    """
    typed_labels = labels.select(
        F.col("doc_id").cast("bigint"), F.col("label").cast("double")
    )
    targets = (
        typed_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("y"))
    )
    # Assign duplicate texts to the same fold to prevent label leakage.
    fold = pmod(xxhash64("x"), lit(folds)).alias("fold")
    with Scratch(statistics.sparkSession) as scratch:
        examples = lookup_join(statistics, targets, ["doc_id"], "inner").select(
            "x", "y", fold
        )
        examples = scratch.table(examples)
        center, stddevs = _compute_moments(examples)
        length_scales = (
            bandwidth * np.sqrt(NUM_TEXT_FEATURES) * np.maximum(stddevs, _MIN_STDDEV)
        )
        features = FourierFeatures.drawn(center, length_scales, feature_count)
        fold_grams = _build_normal_equations(examples, features, folds)
        total_gram = fold_grams.sum(axis=0)

        def fit_cv_weights(penalty: float) -> np.ndarray:
            return np.array(
                [
                    _solve_ridge(total_gram - fold_gram, penalty)
                    for fold_gram in fold_grams
                ]
            )

        def compute_cv_error(penalty: float) -> float:
            residual_coefs = np.column_stack([fit_cv_weights(penalty), -np.ones(folds)])
            return np.einsum("fi,fij,fj", residual_coefs, fold_grams, residual_coefs)

        penalty = min(penalties, key=compute_cv_error)
        calibration_curve = fit_isotonic_curve(
            *_aggregate_score_bins(examples, features, fit_cv_weights(penalty))
        )
    return QualityModel(
        features, penalty, _solve_ridge(total_gram, penalty), *calibration_curve
    )


def predict_quality_scores(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and the predicted `score` for each row from `compute_document_statistics`."""

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, x in _iter_feature_matrices(batches):
            yield {"doc_id": batch["doc_id"], "score": model.probabilities(x)}

    return map_partitions(
        statistics.select("doc_id", "x"), score_partition, "doc_id bigint, score double"
    )


def fit_isotonic_curve(
    counts: np.ndarray, score_sums: np.ndarray, label_sums: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pool adjacent violators over ascending score bins; return each pool's mean score and label."""
    pools = []
    for pool in np.column_stack([counts, score_sums, label_sums])[counts > 0]:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    sizes, scores, labels = np.array(pools or [[1, 0, 0.5]]).T
    return scores / sizes, labels / sizes


def _compute_moments(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of each statistic."""
    feature_cols = [F.col("x")[i] for i in range(NUM_TEXT_FEATURES)]
    agg_exprs = (
        array(*(zeroifnull(agg_fn(col)) for col in feature_cols))
        for agg_fn in (avg, stddev_pop)
    )
    means, stddevs = examples.agg(*agg_exprs).first()
    return np.array(means), np.array(stddevs)


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures, folds: int
) -> np.ndarray:
    """Compute each fold's Gram matrix of the features, with the label appended as the last column."""
    size = len(features.phases) + 2

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((folds, size, size))
        for batch, x in _iter_feature_matrices(batches):
            augmented = np.column_stack([features(x), batch["y"].to_numpy()])
            for fold in range(folds):
                fold_rows = augmented[batch["fold"].to_numpy() == fold]
                sums[fold] += fold_rows.T @ fold_rows
        return sums[:, *np.triu_indices(size)].ravel()

    upper_triangles = sum_partitions(
        examples, aggregate_partition, folds * size * (size + 1) // 2
    ).reshape(folds, -1)
    fold_grams, (rows, columns) = np.zeros((folds, size, size)), np.triu_indices(size)
    fold_grams[:, rows, columns] = fold_grams[:, columns, rows] = upper_triangles
    return fold_grams


def _solve_ridge(gram: np.ndarray, penalty: float) -> np.ndarray:
    """Solve the ridge normal equations, leaving the intercept effectively unpenalized."""
    diagonal = np.append(1e-9, np.full(len(gram) - 2, penalty))
    return np.linalg.solve(gram[:-1, :-1] + np.diag(diagonal), gram[:-1, -1])


def _aggregate_score_bins(
    examples: DataFrame, features: FourierFeatures, weights: np.ndarray
) -> np.ndarray:
    """Score rows with their fold's `weights`; return the count, score sum and label sum per bin."""
    num_bins = len(_SCORE_BIN_EDGES) + 1

    def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((3, num_bins))
        for batch, x in _iter_feature_matrices(batches):
            scores = np.einsum(
                "ij,ij->i", features(x), weights[batch["fold"].to_numpy()]
            )
            bin_idx = np.searchsorted(_SCORE_BIN_EDGES, scores)
            sums += [
                np.bincount(bin_idx, values, num_bins)
                for values in (None, scores, batch["y"].to_numpy())
            ]
        return sums.ravel()

    return sum_partitions(examples, aggregate_partition, 3 * num_bins).reshape(
        3, num_bins
    )


def _iter_feature_matrices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of at most `_MATRIX_BATCH_ROWS` rows, each with its `x` column as a matrix."""
    for batch in batches:
        for begin in range(0, batch.num_rows, _MATRIX_BATCH_ROWS):
            chunk = batch.slice(begin, _MATRIX_BATCH_ROWS)
            yield chunk, chunk["x"].flatten().to_numpy().reshape(-1, NUM_TEXT_FEATURES)
