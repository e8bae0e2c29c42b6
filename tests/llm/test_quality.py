"""Tests for text statistics and robust outlier detection. The low-quality texts are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from recordlake.llm import queries
from recordlake.llm.outliers import chi_square_cdf, chi_square_quantile, fit_mcd
from recordlake.llm.quality import FEATURES, drop_low_quality, evaluate_quality
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_edge_case_pairs,
    make_text,
    read_sample_rows,
    read_sample_texts,
)
from tests.support import make_df

BASE_STAT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def test_chi_square_quantiles_match_published_tables():
    actual = [
        chi_square_quantile(*case)
        for case in [(0.95, 1), (0.5, 2), (0.975, 6), (0.999, 10)]
    ]
    assert actual == pytest.approx([3.841, 1.386, 14.449, 29.588], abs=1e-3)


def test_mcd_is_robust_to_one_third_outliers(spark, like_a_cluster):
    rng = np.random.default_rng(3)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    inliers = rng.multivariate_normal([10, -5], covariance, 6000)
    groups = {
        "clean": inliers,
        "dirty": [*inliers, *rng.normal([4, 9], 2, (3000, 2))],
        "few": inliers[:99],
    }
    rows = [
        {"group": name, "x": x.round(2).tolist()}
        for name, points in groups.items()
        for x in points
    ]
    points_df = make_df(spark, "group string, x array<double>", rows).repartition(3)
    fits = {
        fit.group: fit
        for fit in fit_mcd(points_df, [0.05, 0.05], tolerance=0.002).collect()
    }

    def get_scatter_matrix(name: str) -> np.ndarray:
        whitening = np.reshape(fits[name].whitening, (2, 2))
        return np.linalg.inv(whitening.T @ whitening)

    assert sorted(fits) == ["clean", "dirty", "few"]
    assert fits.pop("few").points == 99
    assert all(fit.center == pytest.approx([10, -5], abs=0.15) for fit in fits.values())
    assert get_scatter_matrix("clean") == pytest.approx(covariance, rel=0.15)
    assert get_scatter_matrix("dirty") / get_scatter_matrix("dirty")[
        1, 1
    ] == pytest.approx(covariance, rel=0.1)


def test_sample_statistics_match_reference_and_verdicts_match_labels(spark, sample):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample).collect()
    }
    texts = read_sample_texts(sample)
    assert {n: row[1:6] for n, row in rows_by_id.items()} == {
        n: plain.base_statistics(texts[n]) for n in texts
    }
    eligible_labels = [
        label
        for label in read_sample_rows(sample, "labels")
        if not rows_by_id[label["doc_id"]].base_failed
    ]
    for quality in (0, 1):
        verdicts = [
            rows_by_id[label["doc_id"]].kept
            for label in eligible_labels
            if label["quality"] == quality
        ]
        assert np.mean(verdicts) == pytest.approx(quality, abs=0.02)


def test_distances_and_verdicts_match_reference_concentration_steps(spark, sample):
    evaluated_df = evaluate_quality(
        make_documents_df(spark, read_sample_texts(sample))
    ).filter("NOT base_failed")
    actual = np.array(evaluated_df.selectExpr("distance", "kept", *FEATURES).collect())
    x = actual[:, 2:]
    variance_floor = np.diag(np.square(list(FEATURES.values())))
    consistency_factor = 0.6 / chi_square_cdf(chi_square_quantile(0.6, 6), 8)
    center = np.median(x, axis=0)
    covariance = variance_floor
    for _ in range(30):
        squared_distances = np.sum(
            (x - center) @ np.linalg.inv(covariance) * (x - center), axis=1
        )
        inliers = x[np.argsort(squared_distances)[: round(0.6 * len(x))]]
        center = inliers.mean(axis=0)
        covariance = consistency_factor * np.cov(inliers.T, ddof=0) + variance_floor
    assert actual[:, 0] == pytest.approx(np.sqrt(squared_distances), rel=0.05, abs=0.1)
    assert (
        np.mean(actual[:, 1] == (squared_distances <= chi_square_quantile(1 - 1e-6, 6)))
        >= 0.998
    )


def test_distance_changes_smoothly_with_group_size(spark):
    docs = make_documents_df(
        spark, {n: make_text(n, 90) for n in range(1000)}, source="usual"
    )
    for size in (29, 30, 99, 100):
        table_texts = {
            size * 100 + n: make_text(n, 90).replace(" ", " | ")
            for n in range(size - 1)
        }
        docs = docs.union(
            make_documents_df(
                spark, table_texts | {-size: make_text(0, 90)}, source=str(size)
            )
        )
    distances = dict(
        evaluate_quality(docs)
        .filter("doc_id < 0")
        .select("doc_id", "distance")
        .collect()
    )
    assert (
        distances[-29] == pytest.approx(distances[-30], rel=0.06)
        and distances[-30] < 0.7 * distances[-99]
    )
    assert distances[-99] == pytest.approx(distances[-100], rel=0.02)


def test_detects_outliers_per_source(spark):
    def make_table_text(seed: int) -> str:
        return make_text(seed, 90).replace(" ", " | ")

    docs = (
        make_documents_df(
            spark,
            {n: make_text(n, 90) for n in range(400)} | {-1: make_table_text(1)},
            lang="en",
            source="news",
        )
        .union(
            make_documents_df(
                spark,
                {n: make_table_text(n) for n in range(400, 520)}
                | {-2: make_text(2, 90)},
                lang="en",
            )
        )
        .union(
            make_documents_df(
                spark,
                {-3: make_table_text(3), 600: make_text(4, 90)},
                lang="en",
                source="tiny",
            )
        )
        .union(
            make_documents_df(
                spark,
                {-4: make_text(5, 90).upper(), 601: make_text(6, 9000)},
                lang="rare",
            )
        )
    )
    assert sorted(
        row.doc_id for row in evaluate_quality(docs).filter("NOT kept").collect()
    ) == [-4, -3, -2, -1]


def test_line_or_word_repetition_alone_flags_outliers(spark):
    def make_repetitive_text(repeat_count: int, lines: int = 100) -> str:
        unique_lines = [
            make_text(seed, 12) for seed in range(1000, 1000 + lines - repeat_count)
        ]
        return "\n".join(
            line + "\nagain" * (i < repeat_count) for i, line in enumerate(unique_lines)
        )

    texts = {n: make_text(n, 90) for n in range(200)} | {
        -1: make_repetitive_text(30),
        -2: make_repetitive_text(40),
        -3: make_repetitive_text(50),
        -4: make_repetitive_text(10, lines=20),
        -5: f"{make_text(1, 200)} {make_text(2, 600)} {make_text(1, 200)}",
        300: make_repetitive_text(5),
        301: "\n".join([make_text(3, 9), make_text(4, 50), make_text(3, 9)]),
    }
    rejected_df = evaluate_quality(make_documents_df(spark, texts)).filter("NOT kept")
    actual = rejected_df.select("doc_id", "base_failed").collect()
    assert sorted(actual) == [(n, False) for n in range(-5, 0)]


def test_base_rule_boundary_values(spark):
    half_repeated = f"{make_text(1, 25)} {make_text(2, 50)} {make_text(1, 25)}"
    texts = {
        1: make_text(1, 49),
        2: make_text(1, 50),
        3: half_repeated,
        4: half_repeated.replace(make_text(2, 50), make_text(2, 49)),
    }
    result_df = evaluate_quality(make_documents_df(spark, texts)).select(
        "doc_id", "base_failed", "kept", col("distance") < 0.1
    )
    assert sorted(result_df.collect()) == [
        (n, n in (1, 4), n in (2, 3), True) for n in texts
    ]


def test_edge_case_rows_are_evaluated_and_filtered_individually(spark):
    docs = make_edge_case_documents(spark)
    actual = evaluate_quality(docs).select("doc_id", *BASE_STAT_COLUMNS).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (n, *plain.base_statistics(text)) for n, text in make_edge_case_pairs()
    )
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [40, 50, 50, 51, 51, None]
    )
    assert evaluate_quality(make_documents_df(spark, {})).isEmpty()
