"""Tests for winnowing-based decontamination against a brute-force comparison of all windows."""

from collections import Counter
from random import Random

import pytest

from recordlake.llm import queries
from recordlake.llm.decontamination import drop_contaminated, find_contamination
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


def make_benchmark_df(spark, items: list[tuple]):
    rows = [{"item_id": item_id, "text": text} for item_id, text in items]
    return make_df(spark, "item_id bigint, text string", rows)


def expected_rows(pairs: list[tuple], items: list[tuple]) -> Counter:
    overlaps = plain.compute_overlaps([text for _, text in pairs], items)
    return Counter(
        (doc_id, *overlap, overlap[1] > 0)
        for (doc_id, _), overlap in zip(pairs, overlaps)
    )


def test_sample_matches_brute_force(spark, sample):
    items = [tuple(row.values()) for row in read_sample_rows(sample, "benchmark")]
    actual = queries.benchmark_overlap(spark, sample).collect()
    assert Counter(map(tuple, actual)) == expected_rows(
        list(read_sample_texts(sample).items()), items
    )
    assert any(row.contaminated for row in actual)


@pytest.mark.parametrize("gram_words", [1, 7, 10])
def test_finds_all_windows_despite_frequent_hash_ties(
    spark, like_a_cluster, gram_words
):
    rng = Random(2)

    def make_random_text(word_count: int) -> str:
        return "".join(
            rng.choice("aAb") + rng.choice([" ", "-", ".\n"]) for _ in range(word_count)
        )

    pairs = [(doc_id, make_random_text(rng.randint(0, 60))) for doc_id in range(150)]
    items = [(item_id, make_random_text(rng.randint(6, 14))) for item_id in range(12)]
    actual_df = find_contamination(
        make_documents_df(spark, pairs),
        make_benchmark_df(spark, items),
        gram_words=gram_words,
    )
    assert Counter(row[:6] for row in actual_df.collect()) == expected_rows(
        pairs, items
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    suffix = " ".join(make_text(0, 120_000).split()[-10:])
    items = [
        (10, "TWO, words!"),
        (9, "words"),
        (9, make_text(1, 80)),
        (2, make_text(3, 12)),
        (3, make_text(4, 10)),
    ]
    items += [
        (4, None),
        (5, "..."),
        (6, suffix),
        (6, suffix),
        (7, make_text(2, 9) + " other"),
    ]
    docs_df = make_edge_case_documents(spark)
    actual = find_contamination(docs_df, make_benchmark_df(spark, items)).collect()
    assert Counter(row[:6] for row in actual) == expected_rows(
        make_edge_case_pairs(), items
    )
    assert [row.item_ids for row in actual if row.doc_id == 4] == [["10", "9"]]

    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, items))
    assert clean_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in clean_df.collect()) == Counter(
        row.doc_id for row in actual if not row.contaminated
    )


def test_handles_empty_inputs_and_null_item_id(spark):
    single_doc_df = make_documents_df(spark, {1: "a b"})
    assert find_contamination(
        make_documents_df(spark, {}), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()
    assert find_contamination(single_doc_df, make_benchmark_df(spark, [])).first()[
        :4
    ] == (1, 2, 0, 0)
    assert find_contamination(
        single_doc_df, make_benchmark_df(spark, [(None, "a")])
    ).first()[:4] == (1, 2, 1, 0)
