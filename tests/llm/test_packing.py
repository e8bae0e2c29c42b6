"""Tests for sequence packing in Hilbert curve order."""

from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pytest

from recordlake.llm.arrays import mix64
from recordlake.llm.packing import hilbert_index, pack_documents, assemble_sequences
from recordlake.llm.tokens import Encoding
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_documents,
    make_edge_case_pairs,
    read_sample_texts,
    words,
)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def unpack_documents(chunks: list, sequence_tokens: int) -> Counter:
    """Reassemble documents from chunks in sequence order, asserting that there are no gaps."""
    documents, position = [], 0
    for chunk in sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset)):
        assert (chunk.sequence_id, chunk.offset) == divmod(position, sequence_tokens)
        assert 0 < chunk.length == len(chunk.ids) <= sequence_tokens - chunk.offset
        assert chunk.ids_crc32 == plain.crc32(chunk.ids)
        if chunk.start == 0:
            documents.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.doc_id, chunk.start) == (documents[-1][0], len(documents[-1][2]))
        documents[-1][2].extend(chunk.ids)
        position += chunk.length
    assert all(token_count == len(ids) for _, token_count, ids in documents)
    return Counter((doc_id, tuple(ids)) for doc_id, _, ids in documents)


def test_every_sample_token_is_in_exactly_one_chunk(spark, sample):
    texts = read_sample_texts(sample)
    chunks = pack_documents(
        make_documents_df(spark, texts), Encoding.from_file()
    ).collect()
    assert unpack_documents(chunks, 2048) == Counter(
        (doc_id, tuple(plain.token_ids(texts[doc_id]))) for doc_id in texts
    )


def test_documents_are_ordered_by_hilbert_index_of_reference_vectors(spark):
    encoding = Encoding.from_file()
    projection = mix64(np.arange(6 * encoding.id_count)).reshape(6, -1) / 2.0**63 - 1

    def compute_sort_key(doc_id: int) -> int:
        vector = sum(projection[:, token] for token in plain.token_ids(texts[doc_id]))
        return hilbert_index(
            np.array([512 * (vector / np.linalg.norm(vector) + 1)]), 10
        )[0]

    texts = {doc_id: " ".join(words(doc_id, 30)) for doc_id in range(200)}
    first_chunks_df = pack_documents(make_documents_df(spark, texts), encoding).filter(
        "start = 0"
    )
    actual = [
        row.doc_id for row in first_chunks_df.orderBy("sequence_id", "offset").collect()
    ]
    assert actual == sorted(texts, key=compute_sort_key)


def test_edge_case_packing_is_lossless_and_independent_of_partitioning(
    spark, like_a_cluster
):
    chunks, repartitioned_chunks = (
        pack_documents(
            make_edge_case_documents(spark).repartition(n), Encoding.from_file()
        ).collect()
        for n in (1, 4)
    )
    assert unpack_documents(chunks, 2048) == Counter(
        (doc_id, tuple(plain.token_ids(text)))
        for doc_id, text in make_edge_case_pairs()
    )
    assert Counter(chunk[:-1] for chunk in chunks) == Counter(
        chunk[:-1] for chunk in repartitioned_chunks
    )
    assert pack_documents(make_documents_df(spark, {}), Encoding.from_file()).isEmpty()


def test_same_topic_documents_share_sequences(spark):
    texts = {
        doc_id: " ".join(Random(doc_id).choices(words(doc_id % 6, 12), k=60))
        for doc_id in range(300)
    }
    topics_by_sequence = defaultdict(set)
    for chunk in pack_documents(
        make_documents_df(spark, texts), Encoding.from_file()
    ).collect():
        topics_by_sequence[chunk.sequence_id].add(chunk.doc_id % 6)
    # If packed in doc_id order, every sequence would contain all six topics.
    assert np.mean(list(map(len, topics_by_sequence.values()))) < 2.5


@pytest.mark.parametrize(("word_count", "padding"), [(10, 5), (11, 0)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, word_count, padding
):
    text = "a " * word_count
    chunks_df = pack_documents(
        make_documents_df(spark, {1: text}), Encoding.from_file(), sequence_tokens=8
    )
    first, last = sorted(
        assemble_sequences(chunks_df, sequence_tokens=8, pad_id=0).collect()
    )
    assert first.ids + last.ids == plain.token_ids(text) + [0] * padding
