"""Tests for the kernel classifier against NumPy reference solutions and held-out labels."""

import numpy as np
import pyarrow as pa
import pytest

from recordlake.llm import queries
from recordlake.llm.quality_classifier import (
    FourierFeatures,
    classify_quality,
    fit_quality_model,
    fit_isotonic_curve,
)
from recordlake.llm.text_features import NUM_TEXT_FEATURES, extract_text_features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents,
    make_edge_case_pairs,
    make_text,
    read_sample_rows,
)
from tests.support import make_df


def make_labels_df(spark, pairs):
    rows = [{"doc_id": doc_id, "label": label} for doc_id, label in pairs]
    return make_df(spark, "doc_id bigint, label int", rows)


def test_fourier_features_approximate_gaussian_kernel():
    x = np.random.default_rng(1).normal(size=(30, 4))
    bandwidths = np.array([1, 2, 3, 4.0])
    features = FourierFeatures.drawn(np.zeros(4), bandwidths, 20_000)(x)[:, 1:]
    kernel = np.exp(-np.sum(((x[:, None] - x) / bandwidths) ** 2, axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.04)


def test_isotonic_curve_matches_reference_regression():
    rng = np.random.default_rng(2)
    counts = rng.integers(1, 9, 40)
    positives = rng.binomial(counts, np.linspace(0.1, 0.9, 40))
    knots, levels = fit_isotonic_curve(counts, counts * np.arange(40), positives)
    expected = {
        max(
            min(
                positives[low:high].sum() / counts[low:high].sum()
                for high in range(i + 1, 41)
            )
            for low in range(i + 1)
        )
        for i in range(40)
    }
    assert list(levels) == sorted(expected) and all(np.diff(knots) > 0)


def test_text_features_are_independent_of_batching():
    texts = [*EDGE_CASE_TEXTS, make_text(1, 300), "One two, 3!\nOne two, 3!\n#"]
    batched = extract_text_features(pa.array(texts))
    unbatched = np.vstack(
        [extract_text_features(pa.array([text], pa.string())) for text in texts]
    )
    assert batched.shape == (
        len(texts),
        NUM_TEXT_FEATURES,
    ) and batched == pytest.approx(unbatched)
    assert list(batched[0]) == list(batched[1])
    assert 26 * batched[-1, :7] ** 2 == pytest.approx([2, 2, 2, 2, 1, 7, 0])
    assert 7 * batched[-1, 11:16] ** 2 == pytest.approx([5, 2, 4, 2, 2])
    assert 3 * batched[-1, -2:] ** 2 == pytest.approx([2, 2])


def test_distributed_fit_matches_ridge_regression_and_is_calibrated(
    spark, like_a_cluster
):
    """Positive examples lie mostly inside a disc, so a linear model cannot separate the classes."""
    rng = np.random.default_rng(3)
    x = np.zeros((12_000, NUM_TEXT_FEATURES), np.float32)
    x[:, :2] = rng.normal(size=(len(x), 2))
    true_probs = np.where(np.hypot(x[:, 0], x[:, 1]) < 1.2, 0.9, 0.2)
    y = rng.binomial(1, true_probs)[:8000]
    rows = [{"doc_id": doc_id, "x": vector} for doc_id, vector in enumerate(x)]
    features_df = make_df(spark, "doc_id bigint, x array<float>", rows).repartition(5)
    model = fit_quality_model(
        features_df, make_labels_df(spark, enumerate(y)), bandwidth=0.2
    )

    features = model.features(x[:8000])
    penalties = np.sqrt(model.penalty) * np.eye(features.shape[1])[1:]
    padded_y = np.append(y, np.zeros(len(penalties)))
    expected_weights = np.linalg.lstsq(np.vstack([features, penalties]), padded_y)[0]
    assert model.weights == pytest.approx(expected_weights, abs=1e-5)
    assert np.mean(np.abs(model.probabilities(x[8000:]) - true_probs[8000:])) < 0.04


def test_predicts_held_out_sample_labels(spark, sample):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample, "labels")
    }
    rows = queries.quality_scores(spark, sample).collect()
    assert len(rows) == len(read_sample_rows(sample))
    held_out = [row for row in rows if row.held_out]
    for label in (0, 1):
        predictions = [
            row.predicted for row in held_out if true_labels.get(row.doc_id) == label
        ]
        assert len(predictions) >= 10 and predictions.count(label) >= 0.9 * len(
            predictions
        )


def test_handles_edge_case_rows_invalid_labels_and_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    labels_df = make_labels_df(
        spark,
        [(40, 1), (50, 1), (50, 1), (11, 0), (6, 0), (6, 1), (None, 0), (3, None)],
    )
    rows = classify_quality(
        docs, labels_df.union(make_labels_df(spark, [(4, 7), (999, 0)]))
    ).collect()
    assert sorted(str(row.doc_id) for row in rows) == sorted(
        str(n) for n, _ in make_edge_case_pairs()
    )
    assert all(0 <= row.score <= 1 for row in rows) and dict(rows)[0] == dict(rows)[1]
    assert {
        row.score for row in classify_quality(docs, make_labels_df(spark, [])).collect()
    } == {0.5}
    assert {
        row.score
        for row in classify_quality(docs, make_labels_df(spark, [(3, 1)])).collect()
    } == {1}
    assert classify_quality(make_documents_df(spark, {}), labels_df).isEmpty()
