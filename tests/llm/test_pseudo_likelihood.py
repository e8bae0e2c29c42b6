"""Tests for the window network and pseudo-likelihood scoring."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from recordlake.llm import queries, vocabulary
from recordlake.llm.pseudo_likelihood import (
    TrainingConfig,
    fit_masked_model,
    score_documents,
)
from recordlake.llm.window_network import WindowNetwork
from recordlake.llm.words import Words
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_edge_case_pairs,
    make_text,
    read_sample_texts,
)

SMALL_NETWORK = WindowNetwork(reach=1, embedding=3, hidden=4, classes=3, members=2)


def make_small_weights() -> np.ndarray:
    return np.random.default_rng(8).normal(
        size=len(SMALL_NETWORK.initial_weights(np.ones(6), 0))
    )


@pytest.mark.parametrize("scale", [1, 1000])
def test_conditional_probabilities_sum_to_one(scale):
    weights = scale * make_small_weights()
    log_probs = SMALL_NETWORK.log_probabilities(
        weights, np.array([[6, 2]] * 6), np.arange(6)[::-1]
    )
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences():
    weights = make_small_weights()
    examples = (np.array([[6, 2], [2, 2], [0, 6]]), np.array([5, 0, 4]))
    gradient = np.zeros_like(weights)
    baseline = SMALL_NETWORK.log_probabilities(weights, *examples, gradient).sum()
    perturbed = [
        SMALL_NETWORK.log_probabilities(weights + step, *examples).sum()
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert gradient == pytest.approx((np.array(perturbed) - baseline) / 1e-6, abs=1e-4)


def test_scores_unseen_text_using_bidirectional_context(spark):
    def make_sentences(seed: int, corrupt_pos: int | None = None) -> str:
        """Generate word triples that share a numeric suffix, except for the word at `corrupt_pos`."""
        numbers = Random(seed).choices(range(20), k=100)
        return " ".join(
            f"{prefix}{(n + (pos == corrupt_pos)) % 20}"
            for n in numbers
            for pos, prefix in enumerate("abc")
        )

    train_df = make_documents_df(spark, {n: make_sentences(n) for n in range(100)})
    model = fit_masked_model(
        train_df, training=TrainingConfig(stages=2, batch_words=64)
    )

    unseen = dict(
        enumerate(
            [
                make_sentences(500),
                make_sentences(500, 0),
                make_sentences(500, 2),
                make_text(1, 300),
            ]
        )
    )
    clean, *corrupted, gibberish = (
        row.perplexity
        for row in sorted(
            score_documents(make_documents_df(spark, unseen), model).collect()
        )
    )
    # With only left context, a third of the words would have probability 1/20.
    assert clean < 20 ** (1 / 3) * 0.6
    assert 3 * clean < min(corrupted) and max(corrupted) < gibberish


@pytest.mark.parametrize("cache_bits", [1, 21])
def test_score_sums_word_log_probabilities_using_exact_counts(
    spark, monkeypatch, cache_bits
):
    monkeypatch.setattr(vocabulary, "_CACHE_BITS", cache_bits)
    word_pool = make_text(1, 3000).split()
    weights = [1 / rank for rank in range(1, 3001)]
    texts = {
        n: " ".join(Random(n).choices(word_pool, weights, k=200)) for n in range(100)
    }
    model = fit_masked_model(
        make_documents_df(spark, texts), training=TrainingConfig(stages=1)
    )
    predictor = model.predictor
    counts = Counter(" ".join(texts.values()).split())

    def to_symbols(words) -> list[int]:
        keys = vocabulary.hash_words(Words(pa.array([" ".join(words)])))
        return predictor.vocabulary.symbols(keys)[0].tolist()

    vocab_words = {word for word, count in counts.items() if count >= 20_000**0.5 / 8}
    assert sorted(count for _, count in model.counts.collect()) == sorted(
        counts.values()
    )
    assert (
        len(predictor.vocabulary.words)
        == len(vocab_words)
        == len(set(to_symbols(vocab_words)))
    )
    symbol_counts = Counter()
    for symbol, count in zip(to_symbols(counts), counts.values()):
        symbol_counts[symbol] += count

    words = [*texts[3].split(), "unheard-of"]
    padding = [predictor.network.symbols] * 2
    expected = 0
    padded = np.array(padding + to_symbols(words) + padding)
    for pos, word in enumerate(words):
        context = np.delete(padded[pos : pos + 5], 2)[None]
        target = padded[pos + 2 : pos + 3]
        expected += predictor.network.log_probabilities(
            predictor.weights, context, target
        )[0]
        expected += (
            0
            if word in vocab_words
            else np.log(counts.get(word, 0.01) / (symbol_counts[target[0]] + 1))
        )
    actual = score_documents(
        make_documents_df(spark, {1: " ".join(words)}), model
    ).first()
    assert actual.log_likelihood == pytest.approx(expected, rel=1e-5)


def test_vocabulary_grows_with_corpus_and_fit_is_stable_across_partition_counts(
    spark, sample
):
    def fit_and_evaluate(docs) -> tuple[int, float]:
        model = fit_masked_model(docs)
        scores_df = score_documents(docs, model)
        log_likelihood, word_count = (
            scores_df.groupBy().sum("log_likelihood", "n_words").first()
        )
        return len(model.predictor.vocabulary.words), np.exp(
            -log_likelihood / word_count
        )

    docs = make_documents_df(spark, read_sample_texts(sample))
    metrics_4, metrics_32 = (
        fit_and_evaluate(docs.repartition(num_partitions)) for num_partitions in (4, 32)
    )
    assert metrics_4 == pytest.approx(metrics_32, rel=0.1)
    subset_model = fit_masked_model(
        docs.filter("doc_id < 100"), training=TrainingConfig(stages=1)
    )
    assert len(subset_model.predictor.vocabulary.words) < metrics_4[0]


def test_scores_every_word_in_sample(spark, sample):
    rows = queries.masked_word_scores(spark, sample).collect()
    texts = read_sample_texts(sample)
    assert {row.doc_id: row.n_words for row in rows} == {
        n: len(plain.split_words(texts[n])) for n in texts
    }
    assert all(-30 * row.n_words < row.log_likelihood < 0 for row in rows)


def test_held_out_texts_score_higher_than_shuffled_copies(spark, sample):
    texts = read_sample_texts(sample)
    held_out = {n: texts.pop(n).split() for n in range(1, 150) if len(texts[n]) > 1000}
    eval_texts = {n: " ".join(words) for n, words in held_out.items()}
    eval_texts |= {
        -n: " ".join(Random(n).sample(words, len(words)))
        for n, words in held_out.items()
    }
    scores_df = score_documents(
        make_documents_df(spark, eval_texts),
        fit_masked_model(make_documents_df(spark, texts)),
    )
    scores = dict(scores_df.select("doc_id", "log_likelihood").collect())
    assert np.mean([scores[n] > scores[-n] for n in held_out]) >= 0.8


def test_edge_case_scores_are_independent_of_batching(spark):
    docs = make_edge_case_documents(spark)
    model = fit_masked_model(docs, training=TrainingConfig(stages=1))
    rows = score_documents(docs.coalesce(1), model).collect()
    expected = Counter(
        (n, len(plain.split_words(text))) for n, text in make_edge_case_pairs()
    )
    assert Counter((row.doc_id, row.n_words) for row in rows) == expected
    assert {row[2:] for row in rows if not row.n_words} == {(0, None)}
    unbatched_row = score_documents(
        make_documents_df(spark, {50: make_text(1, 80)}), model
    ).first()
    assert [row.log_likelihood for row in rows if row.doc_id == 50] == pytest.approx(
        [unbatched_row.log_likelihood] * 2
    )


def test_empty_corpus_produces_usable_model(spark):
    empty_df = make_documents_df(spark, {})
    model = fit_masked_model(empty_df, training=TrainingConfig(stages=1))
    assert score_documents(empty_df, model).isEmpty()
    assert np.isfinite(
        score_documents(make_documents_df(spark, {1: "a b"}), model).first().perplexity
    )
