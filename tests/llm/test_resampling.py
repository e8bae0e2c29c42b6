"""Tests for importance resampling against a reference that hashes every n-gram of each document."""

import hashlib
import math
import zlib
from collections import Counter
from random import Random

import numpy as np

from recordlake.llm import queries, resampling
from recordlake.llm.hashed_ngrams import HashedNgrams, update_crcs
from recordlake.llm.resampling import featurize_distinct_lines, resample
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_edge_case_pairs,
    make_text,
    read_sample_rows,
    read_sample_texts,
)

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def words_of(text: str | None) -> list[str]:
    return plain.split_words(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets_of(text: str | None) -> list[int]:
    ngrams = (
        ngram for n in (1, 2, 3) for ngram in plain.word_ngrams(words_of(text), n)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % 10_000 for ngram in ngrams]


def compute_reference_rows(
    pairs: list[tuple], target_texts: list[str | None], percent: int = 5
) -> Counter:
    doc_buckets = [buckets_of(text) for _, text in pairs]
    source_counts = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target_counts = Counter(
        bucket for text in target_texts for bucket in buckets_of(text)
    )
    source_total = source_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = {
        bucket: (target_counts[bucket] + 1)
        * source_total
        / ((source_counts[bucket] + 1) * target_total)
        for bucket in source_counts
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    rows, eligible = [], []
    for (doc_id, text), buckets in zip(pairs, doc_buckets):
        hash_key = "42" if doc_id is None else f"42:{doc_id}"
        hash_value = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
        weight = sum(log_ratios[bucket] for bucket in buckets)
        gumbel_noise = math.floor(
            -1000 * math.log(-math.log((hash_value + 0.5) / 2**32))
        )
        rows.append([doc_id, len(buckets), weight, weight + gumbel_noise, None])
        eligible += rows[-1:] * (len(words_of(text)) >= 20)
    eligible.sort(
        key=lambda row: (-row[3], math.inf if row[0] is None else row[0], row[1])
    )
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return Counter(map(tuple, rows))


def collect_result_rows(result_df) -> Counter:
    return Counter(map(tuple, result_df.select(RESULT_COLUMNS).collect()))


def test_vectorized_crc_update_matches_zlib():
    rng = np.random.default_rng(4)
    data = rng.integers(256, size=500, dtype=np.uint8)
    starts = rng.integers(400, size=300)
    ends = starts + rng.integers(101, size=300)
    crcs = rng.integers(2**32, size=300)
    expected = [
        zlib.crc32(data[start:end], int(crc))
        for start, end, crc in zip(starts, ends, crcs)
    ]
    assert update_crcs(crcs.astype(np.uint32), data, starts, ends).tolist() == expected


def test_sample_weights_and_selection_match_reference(spark, sample):
    target_texts = [row["text"] for row in read_sample_rows(sample, "benchmark")]
    expected = compute_reference_rows(
        list(read_sample_texts(sample).items()), target_texts
    )
    assert collect_result_rows(queries.importance_sample(spark, sample)) == expected


def test_duplicate_short_and_wordless_lines_match_reference(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(resampling, "_FREQUENT_ONE_IN", 50)
    rng = Random(5)
    frequent_lines = ["", "...", "One", "two, Words\r", make_text(0, 9)]
    lines = 40 * frequent_lines + [make_text(seed, 1 + seed % 7) for seed in range(200)]
    pairs = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 15)))) for n in range(300)
    ]
    docs = make_documents_df(spark, pairs)
    target_texts = [make_text(0, 9), "one\ntwo words", None]
    result_df = resample(
        docs, make_documents_df(spark, dict(enumerate(target_texts))), percent=30
    )
    assert collect_result_rows(result_df) == compute_reference_rows(
        pairs, target_texts, percent=30
    )
    expected_counts = Counter(
        line for _, text in pairs for line in text.split("\n") if line
    )
    line_rows = featurize_distinct_lines(docs, HashedNgrams()).collect()
    assert sorted(row.occurrences for row in line_rows) == sorted(
        expected_counts.values()
    )


def test_handles_edge_case_rows_and_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    empty_df = make_documents_df(spark, {})
    texts = [text for _, text in make_edge_case_pairs()]
    assert collect_result_rows(
        resample(docs, docs, percent=90)
    ) == compute_reference_rows(make_edge_case_pairs(), texts, percent=90)
    assert collect_result_rows(resample(docs, empty_df)) == compute_reference_rows(
        make_edge_case_pairs(), []
    )
    assert resample(empty_df, docs).isEmpty()
