"""Tests for encoding, the ORC token store and flat-file scans, using the tokenizer as reference."""

from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import orc
from pyspark.errors import PySparkException

from recordlake.llm import queries, tokens
from recordlake.llm.token_counts import count_tokens
from recordlake.llm.token_store import (
    build_document_index,
    read_token_store,
    write_token_store,
)
from recordlake.llm.tokens import Encoding
from tests.llm import plain
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_documents,
    make_edge_case_pairs,
    make_text,
    read_sample_texts,
)
from tests.support import settings


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", 20_000)
    rng = Random(1)
    fragments = [*" ".join(filter(None, EDGE_CASE_TEXTS[:-2])), "<|endoftext|>", "'ll"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=30)) for _ in range(1500)
    ]
    batches = [
        pa.record_batch({"text": texts[i : i + 100]}) for i in range(0, len(texts), 100)
    ]
    actual = [
        doc_tokens.tolist()
        for _, counts, ids in Encoding.from_file(plain.tokenizer_path(name)).encode(
            batches * 2
        )
        for doc_tokens in np.split(ids, np.cumsum(counts)[:-1])
    ]
    assert actual == [plain.token_ids(text, name) for text in texts] * 2


def test_index_of_stored_sample_tokens_matches_reference(spark, sample):
    tokens_by_doc = {
        doc_id: plain.token_ids(text)
        for doc_id, text in sorted(read_sample_texts(sample).items())
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, start, len(doc_tokens), plain.crc32(doc_tokens))
        for (doc_id, doc_tokens), start in zip(tokens_by_doc.items(), starts)
    ]
    assert sorted(queries.stored_token_ids(spark, sample).collect()) == expected


def test_edge_case_rows_round_trip(spark, tmp_path, like_a_cluster):
    write_token_store(
        make_edge_case_documents(spark), str(tmp_path / "store"), Encoding.from_file()
    )
    stored_df = read_token_store(spark, str(tmp_path / "store"))
    expected = Counter(
        (doc_id, tuple(plain.token_ids(text)))
        for doc_id, text in make_edge_case_pairs()
    )
    assert (
        Counter((row.doc_id, tuple(row.ids)) for row in stored_df.collect()) == expected
    )

    files = sorted((tmp_path / "store").glob("*.orc"))
    stored_doc_ids = [
        doc_id
        for file in files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    index = build_document_index(stored_df).orderBy("start").collect()
    assert len(files) > 1 and stored_doc_ids == [
        None,
        None,
        *sorted(stored_doc_ids[2:]),
    ]
    assert [row.doc_id for row in index] == stored_doc_ids
    assert [row.start for row in index] == [
        0,
        *accumulate(row.n_tokens for row in index[:-1]),
    ]


def test_empty_table_produces_empty_store(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, {}), str(tmp_path / "store"), Encoding.from_file()
    )
    assert build_document_index(
        read_token_store(spark, str(tmp_path / "store"))
    ).isEmpty()


def test_stripes_are_read_in_parallel_and_indexes_skip_rows(spark, tmp_path):
    path = str(tmp_path / "store")
    docs = make_documents_df(spark, {2 * n: make_text(n, 40) for n in range(4000)})
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_store(docs, path, Encoding.from_file(), stripe_bytes=1 << 16)
    (file,) = (tmp_path / "store").glob("*.orc")
    assert orc.ORCFile(file).nstripes >= 3
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(file.stat().st_size // 4)}
    ):
        assert (
            read_token_store(spark, path)
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            >= 3
        )

    def count_matched_and_scanned_rows(doc_id: int) -> tuple[int, int]:
        df = read_token_store(spark, path, [doc_id])
        matched_count = len(df.collect())
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return matched_count, scan.metrics().apply("numOutputRows").value()

    assert count_matched_and_scanned_rows(3000) == (1, 1000)
    # This odd ID is absent but within the min/max statistics, so only the Bloom filter can exclude it.
    assert count_matched_and_scanned_rows(3001) == (0, 0)


@pytest.mark.parametrize(
    ("dtype", "block_tokens", "tail"), [("<u2", 7, 30), ("<u4", 1, 0), ("<u2", 999, 0)]
)
def test_counts_tokens_in_documents_spanning_blocks_and_files(
    spark, tmp_path, like_a_cluster, dtype, block_tokens, tail
):
    lengths = [1, 1, 5, 7, 100, 1, 14, 3, 60, 1]
    # Adjacent IDs 256 and 512 contain the byte pattern of the EOS token at an unaligned offset.
    stream = [
        token
        for length in lengths
        for token in [*([256, 512] * length)[: length - 1], 1]
    ]
    parts = np.split(np.array(stream + [9] * tail, dtype), [0, 20, 50, 50, 114])
    for part_index, part in enumerate(parts):
        part.tofile(tmp_path / f"part {part_index}%.bin")
    result_df = count_tokens(spark, str(tmp_path), 1, dtype, block_tokens)
    expected = [
        (n, start, length, True)
        for n, (start, length) in enumerate(
            zip(accumulate(lengths, initial=0), lengths)
        )
    ]
    assert sorted(result_df.collect()) == expected + [
        (len(lengths), sum(lengths), tail, False)
    ] * bool(tail)


def test_count_tokens_with_empty_input_missing_eos_or_truncated_token(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), 1).isEmpty()
    (tmp_path / "a.bin").write_bytes(b"\x07\x00" * 3)
    assert count_tokens(spark, str(tmp_path), 1).collect() == [(0, 0, 3, False)]
    (tmp_path / "b.bin").write_bytes(b"\x07")
    with pytest.raises(PySparkException, match="ends within a token"):
        count_tokens(spark, str(tmp_path), 1)
