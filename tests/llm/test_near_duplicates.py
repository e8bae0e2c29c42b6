"""Tests for circulant MinHash and near-duplicate grouping against an all-pairs comparison."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from recordlake.llm import jaccard, queries
from recordlake.llm.arrays import mix64
from recordlake.llm.jaccard import JaccardThreshold
from recordlake.llm.near_duplicates import (
    CirculantMinHash,
    drop_near_duplicates,
    find_near_duplicates,
)
from recordlake.runtime.scratch import Scratch
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
    make_edge_case_documents,
    make_text,
    read_sample_texts,
)


def test_signatures_match_definition():
    minhash = CirculantMinHash(bands=4, band_rows=3, universe=64)
    elements = np.array([3, 17, 63])
    initial_perm, circulant_perm = minhash.permutations()
    expected = [
        np.roll(circulant_perm, shift)[initial_perm[elements]].min()
        for shift in range(1, 13)
    ]
    assert minhash.signatures(np.array([3]), elements).tolist() == [expected]


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    minhash = CirculantMinHash()
    elements = mix64(np.arange(200 * 1500)).reshape(200, -1)
    sizes = np.full(200, 1350)
    left, right = (
        minhash.signatures(sizes, subset.ravel())
        for subset in (elements[:, :1350], elements[:, 150:])
    )
    assert (left == right).mean() == pytest.approx(0.8, abs=0.01)
    assert (minhash.buckets(left) == minhash.buckets(right)).mean() == pytest.approx(
        0.8**5, abs=0.02
    )


def test_sample_matches_brute_force(spark, sample):
    expected = plain.find_connected_components(read_sample_texts(sample), 3, 85)
    actual = queries.near_duplicate_groups(spark, sample).collect()
    assert sorted(actual) == [
        (doc_id, n_shingles, component_id, doc_id == component_id)
        for doc_id, (n_shingles, component_id) in expected.items()
    ]


def test_finds_all_near_threshold_matches_in_skewed_buckets(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(jaccard, "TILE_DOCUMENTS", 16)
    rng = Random(4)
    base_text = make_text(1, 100)
    chain_words = make_text(2, 400).split()
    # Two edits keep a text above the similarity threshold; three do not. Texts derived from each
    # variant match only one another, although all of them share buckets with the base text.
    variants = [
        replace_words(base_text, *rng.sample(range(2, 50, 4), 3), mark=f"f{n}")
        for n in range(60)
    ]
    texts = [base_text] * 30 + [
        replace_words(base_text, position) for position in range(40)
    ]
    texts += [
        replace_words(variant, rng.randrange(55, 98))
        for variant in variants
        for _ in range(2)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        make_text(3, 19),
        make_text(3, 22),
        make_text(4, 18),
        make_text(4, 21),
        *EDGE_CASE_TEXTS,
    ]
    texts_by_id = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    actual = find_near_duplicates(
        make_documents_df(spark, texts_by_id), JaccardThreshold(3, 85)
    ).collect()
    expected = plain.find_connected_components(texts_by_id, 3, 85)
    assert {
        row.doc_id: (row.n_shingles, row.component_id) for row in actual
    } == expected
    assert (
        Counter(
            Counter(component_id for _, component_id in expected.values()).values()
        )[2]
        > 55
    )


def test_texts_that_only_share_boilerplate_are_never_paired(spark):
    texts_df = make_documents_df(
        spark,
        {
            doc_id: f"{make_text(0, 60)} {make_text(doc_id, 14)}"
            for doc_id in range(1, 200)
        },
    )
    texts_df = texts_df.selectExpr("doc_id as node", "text")
    candidates_df = texts_df.selectExpr("node", "70L as n_shingles", "node as part")
    with Scratch(spark) as scratch:
        assert jaccard.find_candidate_groups(
            candidates_df, texts_df, JaccardThreshold(), scratch
        ).isEmpty()


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    docs_df = make_edge_case_documents(spark)
    duplicates = [
        (None, make_text(2, 70)),
        (60, make_text(4, 90)),
        (61, replace_words(make_text(0, 120_000), 7, 99_000)),
    ]
    deduplicated_df = drop_near_duplicates(
        docs_df.unionByName(
            make_documents_df(spark, duplicates), allowMissingColumns=True
        )
    )
    assert deduplicated_df.columns == docs_df.columns
    edge_case_ids = set(range(len(EDGE_CASE_TEXTS))) - {
        EDGE_CASE_TEXTS.index("tWO  WORDS")
    }
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*edge_case_ids, 40, 50, 51, 51, 60, None]
    )
    assert drop_near_duplicates(make_documents_df(spark, {})).isEmpty()
