"""Tests for the array helpers and the utilities that run them in Spark tasks."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as some

from recordlake.llm import documents as tables
from recordlake.llm.tasks import map_groups, split_batches, sum_partitions
from recordlake.llm.words import NON_ALPHANUMERIC, Words
from tests import support
from tests.llm import plain
from tests.llm.corpus import make_documents_df

TEXTS_STRATEGY = some.lists(
    some.none() | some.text("aAbé \n\t.\x00😀", max_size=40), min_size=2
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_word_splitting_matches_regex_reference(texts):

    for separators, pattern in [
        ((), ()),
        ((NON_ALPHANUMERIC,), (r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",)),
    ]:
        words = Words(pa.array(texts, pa.string())[1:], *separators, fold_case=True)
        expected = [plain.split_words(text, *pattern) for text in texts[1:]]
        actual = [word.decode() for word in words.strings().to_pylist()]
        assert (words.counts.tolist(), actual) == (
            list(map(len, expected)),
            sum(expected, []),
        )
        hashes = words.hashes.tolist()
        assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_split_batches_applies_limits_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", None, "bb", "c" * 9, "d", "", "", "", ""]})
    row_counts = [
        chunk.num_rows for chunk in split_batches([batch], max_bytes=4, max_rows=3)
    ]
    assert row_counts == [3, 1, 3, 2]


def test_map_groups_combines_groups_spanning_batches(spark):
    df = spark.range(50).selectExpr("id % 4 as a", "id % 2 as b", "id")
    with support.settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        sums_df = map_groups(
            df,
            ["b", "a"],
            lambda group: {"n": [sum(group["id"].to_pylist())]},
            "n bigint",
        )
        assert sorted(row.n for row in sums_df.collect()) == sorted(
            sum(range(n, 50, 4)) for n in range(4)
        )


def test_sums_vectors_across_partitions(spark):
    def count_remainders(batches):
        return sum(
            (np.bincount(batch["id"].to_numpy() % 3, minlength=3) for batch in batches),
            np.zeros(3),
        )

    assert sum_partitions(
        spark.range(10, numPartitions=20), count_remainders, 3
    ).tolist() == [4, 3, 3]


def test_exclude_docs_uses_shuffle_join_above_broadcast_limit(
    spark, monkeypatch, like_a_cluster
):
    docs = make_documents_df(
        spark, [(1, "a"), (1, "b"), (None, "c"), (None, "d"), (2, None)]
    )
    excluded_keys_df = docs.filter("text IN ('a', 'c') OR text IS NULL").select(
        "doc_id", tables.text_hash()
    )
    for limit in (tables.MAX_BROADCAST_BYTES, 0):
        monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", limit)
        remaining_df = tables.exclude_docs(docs, excluded_keys_df)
        assert sorted(row.text for row in remaining_df.collect()) == ["b", "d"]
        assert ("Broadcast" in support.get_executed_plan(remaining_df)) == bool(limit)
