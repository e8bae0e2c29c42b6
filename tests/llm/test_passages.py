"""Tests for compact windows and passage deduplication against brute-force references."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from recordlake.llm import queries
from recordlake.llm.arrays import mix64
from recordlake.llm.compact_windows import (
    find_compact_windows,
    compute_signature_intervals,
)
from recordlake.llm.passages import (
    PassageConfig,
    find_candidate_pairs,
    strip_repeated_passages,
    drop_repeated_passages,
)
from recordlake.runtime.scratch import Scratch
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    make_edge_case_documents,
    make_edge_case_pairs,
    make_text,
    read_sample_texts,
)

TEXT_BOUNDS = np.array([[0, 90], [90, 95], [97, 105], [105, 300]])


@pytest.mark.parametrize("distinct_tokens", [1, 6, 10**6])
def test_each_passage_has_exactly_one_compact_window_with_its_min_hash(distinct_tokens):
    ranks = mix64(np.random.default_rng(5).integers(distinct_tokens, size=300))
    covered_passages = Counter(
        (start, end, ranks[node])
        for left, node, right in find_compact_windows(ranks, TEXT_BOUNDS, 8)
        for start in range(left, node + 1)
        for end in range(max(node + 1, start + 8), right + 1)
    )
    assert covered_passages == Counter(
        (start, end, ranks[start:end].min())
        for text_start, text_end in TEXT_BOUNDS
        for start in range(text_start, text_end)
        for end in range(start + 8, text_end + 1)
    )


@pytest.mark.parametrize("distinct_tokens", [2, 10**6])
def test_signatures_match_iff_all_min_hashes_match(distinct_tokens):
    tokens = mix64(np.random.default_rng(6).integers(distinct_tokens, size=300))
    seeds = [0, 1, 2]
    intervals = zip(*compute_signature_intervals(tokens, TEXT_BOUNDS, 8, seeds))
    signatures = [
        (start, key)
        for key, first, last in intervals
        for start in range(first, last + 1)
    ]
    assert [start for start, _ in signatures] == [
        pos for begin, end in TEXT_BOUNDS for pos in range(begin, end - 7)
    ]
    factors = mix64(np.array(seeds)) | 1
    pairs = {
        (key, tuple(np.outer(factors, tokens[pos : pos + 8]).min(axis=1)))
        for pos, key in signatures
    }
    assert (
        len(pairs)
        == len({key for key, _ in pairs})
        == len({min_hashes for _, min_hashes in pairs})
    )


def get_removed_positions(row) -> set[int]:
    content = row.row.text.encode()
    word_ranges = (
        (len(content[:offset].split()) for offset in (span.begin, span.end))
        for span in row.spans
    )
    return {pos for start, end in word_ranges for pos in range(start, end)}


def test_finds_all_exact_duplicates_in_texts_with_shared_lines(spark, like_a_cluster):
    rng = Random(7)
    lines = [make_text(seed, 9 + seed) for seed in range(5)] + ["la " * 12]
    texts = {n: "\n".join(rng.choices(lines, k=rng.randint(3, 12))) for n in range(300)}
    actual = {
        row.row.doc_id: get_removed_positions(row)
        for row in strip_repeated_passages(make_documents_df(spark, texts)).collect()
    }
    expected = plain.find_exact_duplicate_positions(texts)
    assert all(expected[n] <= actual[n] for n in texts)
    assert sum(map(bool, expected.values())) > 30 and not actual[0]


def test_sample_dedup_removes_all_exact_duplicates_and_only_previously_seen_text(
    spark, sample
):
    texts, seen = read_sample_texts(sample), set()
    exact = plain.find_exact_duplicate_positions(texts)
    for row in sorted(queries.repeated_passages(spark, sample).collect()):
        before, after = (
            plain.split_words(text) for text in (texts[row.doc_id], row.text)
        )
        shingles = plain.word_ngrams(before, 5)
        shared = {
            pos + offset
            for pos, shingle in enumerate(shingles)
            if shingle in seen
            for offset in range(5)
        }
        assert len(exact[row.doc_id]) <= len(before) - len(after) <= 1.1 * len(shared)
        assert row.has_repeats == (row.text != texts[row.doc_id])
        seen.update(shingles)


def test_removes_duplicates_at_word_boundaries_and_keeps_first_occurrence(spark):
    shared = make_text(1, 50)
    long_passage = make_text(2, 200)
    extended = f"{make_text(3, 44)} {make_text(4, 6)}"
    inserts = {
        1: shared,
        2: shared.replace("a", "A").replace(" ", "\n "),
        3: make_text(1, 49),
        4: long_passage,
        5: replace_words(long_passage, 60, 130),
        6: replace_words(long_passage, *range(0, 200, 15)),
        7: make_text(3, 44),
        8: extended,
        9: extended,
        10: f"{make_text(5, 60)} {make_text(5, 60)}",
        **dict.fromkeys(range(100, 400), shared),
    }

    def wrap_in_unique_text(doc_id: int, insert: str) -> str:
        prefix = make_text(doc_id + 1000, 30)
        suffix = make_text(doc_id + 2000, 30)
        return f"{prefix} b{doc_id} {insert} a{doc_id} {suffix}"

    texts = {n: wrap_in_unique_text(n, insert) for n, insert in inserts.items()}
    rows_by_id = {
        row.row.doc_id: row
        for row in strip_repeated_passages(make_documents_df(spark, texts)).collect()
    }
    source_ids = {2: 1, 5: 4, 9: 8, **dict.fromkeys(range(100, 400), 1)}
    assert {
        n: row.spans[0].source_id for n, row in rows_by_id.items() if row.spans
    } == source_ids
    assert {n: row.text for n, row in rows_by_id.items()} == texts | {
        n: wrap_in_unique_text(n, "") for n in source_ids
    }


def test_similarity_is_evaluated_over_entire_long_passage(spark):
    passages = [
        make_text(1, 80),
        make_text(2, 58),
        make_text(3, 100),
        make_text(4, 57),
        make_text(5, 80),
    ]
    edit_positions = [(39, 40), (28, 29), (49, 50), (28, 29), (25, 26, 52, 53)]
    texts = dict(enumerate(passages))
    for n, (passage, positions) in enumerate(zip(passages, edit_positions), 10):
        texts[n] = (
            f"{make_text(n, 30)} {replace_words(passage, *positions)} {make_text(n + 10, 30)}"
        )
    # Only the first 80 words of this pair are similar.
    texts |= {
        20: make_text(6, 140),
        21: replace_words(make_text(6, 140), 39, 40, *range(80, 140, 3)),
    }
    result_df = strip_repeated_passages(make_documents_df(spark, texts)).select(
        "row.doc_id", "text"
    )
    stripped_texts = {
        n: f"{make_text(n, 30)}  {make_text(n + 10, 30)}" for n in (10, 11, 12)
    }
    assert dict(result_df.collect()) == texts | stripped_texts | {
        21: " " + texts[21].split(" ", 80)[-1]
    }


def test_frequent_lines_do_not_mask_near_duplicates(spark, like_a_cluster):
    lines = [make_text(seed, 44) for seed in range(10)]
    inserts = {n: lines[n % 10] for n in range(100)}
    for n in range(200):
        passage = f"{lines[n % 10]} {make_text(n + 100, 6)}"
        inserts |= {n + 1000: passage, n + 2000: replace_words(passage, 5 + n % 33)}
        if n % 2:
            # Make even the rare shingles first occur in a document other than the duplicate's source.
            inserts[n + 500] = replace_words(passage, 2, 12, 22, mark="other")
    texts = {
        n: f"{make_text(n + 10_000, 20)} {insert} {make_text(n + 20_000, 20)}"
        for n, insert in inserts.items()
    }
    actual = {
        row.row.doc_id: get_removed_positions(row)
        for row in strip_repeated_passages(make_documents_df(spark, texts)).collect()
    }
    expected = {
        n: positions
        for n, positions in plain.find_near_duplicate_positions(texts).items()
        if positions
    }
    assert len(expected) == 200 and {n for n in texts if actual[n]} <= set(expected)
    # At the minimum similarity, 2% of passages share no signature with their source.
    assert sum(actual[n] == positions for n, positions in expected.items()) >= 196


def count_candidates_with_common_lines(
    spark, line_count: int, *corpus_sizes: int
) -> list[int]:
    """Count candidate pairs per corpus size, sampling six of `line_count` lines for each text."""
    lines = [make_text(seed, 12) for seed in range(line_count)]
    counts = []
    for size in corpus_sizes:
        texts = {n: "\n".join(Random(n).sample(lines, 6)) for n in range(size)}
        with Scratch(spark) as scratch:
            counts.append(
                find_candidate_pairs(
                    make_documents_df(spark, texts), PassageConfig(), scratch
                ).count()
            )
    return counts


@pytest.mark.parametrize(
    "line_count",
    [
        8,
        pytest.param(
            30,
            marks=pytest.mark.xfail(
                strict=True,
                reason="2.8 times, while ever more signatures begin to repeat",
            ),
        ),
    ],
)
def test_candidate_count_scales_roughly_linearly_with_corpus_size(spark, line_count):
    base_count, doubled_corpus_count = count_candidates_with_common_lines(
        spark, line_count, 1000, 2000
    )
    assert doubled_corpus_count <= 2.5 * base_count


def test_near_duplicate_recall_on_sample(spark, sample):
    texts = read_sample_texts(sample)
    exact = plain.find_exact_duplicate_positions(texts)
    near = plain.find_near_duplicate_positions(texts)
    expected = {(n, pos) for n in texts for pos in near[n] - exact[n]}
    rows = strip_repeated_passages(make_documents_df(spark, texts)).collect()
    actual = {
        (row.row.doc_id, pos) for row in rows for pos in get_removed_positions(row)
    }
    assert len(expected) > 500 and len(expected & actual) >= 0.98 * len(expected)


def test_recomputes_n_chars_only_when_numeric(spark):
    docs = make_documents_df(
        spark, {1: make_text(1, 60), 2: f"own {make_text(1, 60)}"}, n_chars=7
    )
    for length_col, expected in (
        (col("n_chars"), [7, 4]),
        (lit("many"), ["many", "many"]),
    ):
        deduped_df = drop_repeated_passages(docs.withColumn("n_chars", length_col))
        assert [row.n_chars for row in sorted(deduped_df.collect())] == expected


def test_preserves_edge_case_rows_and_drops_fully_duplicated_documents(spark):
    docs = make_edge_case_documents(spark)
    suffix = " ".join(make_text(0, 120_000).split()[-55:])
    extra_rows = [
        (None, make_text(1, 80)),
        (60, f" {make_text(1, 80)}\n"),
        (61, f"é {suffix} 😀"),
        (61, f"é {suffix} 😀"),
    ]
    deduped_df = drop_repeated_passages(
        docs.unionByName(make_documents_df(spark, extra_rows), allowMissingColumns=True)
    )
    assert deduped_df.columns == docs.columns
    expected = [*make_edge_case_pairs(), extra_rows[0], (61, "é  😀"), (61, "é  😀")]
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        expected
    )
    assert drop_repeated_passages(make_documents_df(spark, {})).isEmpty()
