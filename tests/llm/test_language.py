"""Tests for language identification on held-out texts."""

import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from recordlake.llm import queries
from recordlake.llm.documents import read_texts
from recordlake.llm.language import fit_language_model, identify_languages, count_ngrams
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_edge_case_pairs,
    make_text,
    read_sample_rows,
)


@pytest.fixture(scope="module")
def model(spark, sample):
    return fit_language_model(read_texts(spark, sample), texts_per_language=60)


def test_ngrams_do_not_cross_word_or_text_boundaries():
    counts, letter_counts = count_ngrams(pa.array(["Ab, ab", "ab", None, "1 2", "é"]))
    assert counts.sum(axis=1).tolist() == [
        14,
        7,
        0,
        0,
        4,
    ] and letter_counts.tolist() == [4, 2, 0, 0, 1]
    assert (counts[0] == 2 * counts[1]).all()


def test_scores_match_reference_cosine_similarity_to_centroids(spark, model, sample):
    def vectorize(text: str) -> np.ndarray:
        counts = np.zeros(len(model.idf))
        for word in "".join(
            char if char.isalpha() else " " for char in text.lower()
        ).split():
            code_points = [0, *map(ord, word), 0]
            for ngram in (
                window
                for size in (1, 2, 3)
                for window in plain.word_ngrams(code_points, size)
            ):
                ngram_hash = reduce(
                    lambda acc, code: (acc + code) * 0x9E3779B1 % 2**32, ngram, 1
                )
                counts[ngram_hash >> 18] += any(ngram)
        weights = np.sqrt(counts) * model.idf
        return weights / np.linalg.norm(weights)

    texts = {row["doc_id"]: row["text"] for row in read_sample_rows(sample)[:40]}
    for row in identify_languages(make_documents_df(spark, texts), model).collect():
        similarities = model.centroids @ vectorize(texts[row.doc_id])
        assert row.nearest == model.languages[similarities.argmax()]
        assert row.score == pytest.approx(similarities.max(), abs=1e-4)


def test_classifies_held_out_documents_without_label_leakage(spark, sample, tmp_path):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows(sample)}
    predictions = sorted(queries.language_predictions(spark, sample).collect())
    held_out = [row for row in predictions if row.held_out]
    assert [row.doc_id for row in held_out] == [
        doc_id for doc_id in sorted(true_labels) if zlib.crc32(b"%d" % doc_id) % 3 == 1
    ]
    assert (
        np.mean([row.lang_pred == true_labels[row.doc_id] for row in held_out]) >= 0.98
    )
    assert np.mean([row.rejected for row in held_out]) <= 0.02

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    relabelled_df = read_texts(spark, sample).withColumn(
        "lang", when(is_held_out, "xx").otherwise(col("lang"))
    )
    relabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    relabelled_predictions = sorted(
        queries.language_predictions(spark, str(tmp_path)).collect()
    )
    assert [row[:3] for row in relabelled_predictions] == [
        row[:3] for row in predictions
    ]


def test_out_of_distribution_texts_are_rejected_but_keep_nearest_language(spark, model):
    assert min(Counter(model.languages).values()) > 1
    unknown_language_df = make_documents_df(
        spark, {1: "это совсем другой язык " * 20, 2: "zzqxk wvjjq " * 100}
    )
    for row in identify_languages(unknown_language_df, model).collect():
        assert (row.rejected, row.language) == (
            True,
            "und",
        ) and row.nearest in model.languages


def test_only_texts_without_letters_are_undetermined(spark, model):
    predictions = identify_languages(make_edge_case_documents(spark), model).collect()
    expected = Counter(
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in make_edge_case_pairs()
    )
    assert (
        Counter((row.doc_id, row.nearest == "und") for row in predictions) == expected
    )
    assert all(0 <= row.score <= 1 for row in predictions)
    assert identify_languages(make_documents_df(spark, {}), model).isEmpty()


@pytest.mark.parametrize(("lang", "expected"), [(None, "und"), ("xx", "xx")])
def test_fits_on_unlabelled_or_edge_case_rows(spark, lang, expected):
    model = fit_language_model(
        make_edge_case_documents(spark).withColumn("lang", lit(lang))
    )
    assert (
        identify_languages(make_documents_df(spark, {1: make_text(9, 50)}), model)
        .first()
        .nearest
        == expected
    )
