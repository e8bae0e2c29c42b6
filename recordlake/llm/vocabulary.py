"""Exact corpus word counts and the word-to-token-ID mapping used by the network.

The counts table has one row per distinct word, so it grows with the corpus. Words that reach a
minimum count get their own token. Rarer words share a token per *shape* (a hash bucket of their
first and last bytes) and split its probability in proportion to their counts.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, shiftrightunsigned

from recordlake.llm.arrays import mix64
from recordlake.llm.documents import materialize_shared
from recordlake.llm.tasks import Columns, map_partitions, split_batches
from recordlake.llm.words import Words

NUM_WORD_SHAPES = 512

# Pseudocount for a word absent from the corpus. Each shape reserves a count of one for such words.
UNSEEN_COUNT = 0.01

# Number of words a task buffers before emitting partial counts.
_WORDS_PER_BLOCK = 1 << 22

_CACHE_BITS = 21

# Every task holds a copy of the network, so the vocabulary must be bounded at any corpus size.
_MAX_WORDS = 1 << 18


def hash_words(words: Words) -> np.ndarray:
    """Return a 64-bit hash of each word. The hash modulo `NUM_WORD_SHAPES` is the word's shape."""
    shapes = mix64(
        words.data[words.begins].astype(np.uint16) << 8 | words.data[words.ends - 1]
    )
    return (
        words.hashes & ~np.uint64(NUM_WORD_SHAPES - 1) | shapes & NUM_WORD_SHAPES - 1
    ).view(np.int64)


def count_words(texts_df: DataFrame) -> DataFrame:
    """Return a materialized table with the hash of each distinct `word` and its `count`."""

    def aggregate_block(block: list[np.ndarray]) -> Columns:
        return dict(
            zip(("word", "count"), np.unique(np.concatenate(block), return_counts=True))
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        block = []
        for batch in split_batches(batches):
            block.append(hash_words(Words(batch["text"])))
            if sum(map(len, block)) >= _WORDS_PER_BLOCK:
                yield aggregate_block(block)
                block = []
        if block:
            yield aggregate_block(block)

    partial_df = map_partitions(
        texts_df, count_partition, "word bigint, count bigint"
    ).repartition("word")
    return materialize_shared(
        partial_df.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the frequent `words`, their token IDs and the `counts` of each token.

    `symbol_of` lists the token ID of each shape, then each word. IDs follow descending count.
    """

    words: pa.Array
    symbol_of: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame, min_count: int | None = None) -> "Vocabulary":
        """Build a vocabulary from the output of `count_words`.

        For N words, `min_count` defaults to sqrt(N) / 8, so the vocabulary grows with the corpus.
        Beyond a billion words it scales linearly with N, capping the vocabulary at 262,144 words.
        """
        shapes, sums = (
            counts.groupBy(pmod("word", lit(NUM_WORD_SHAPES)))
            .sum("count")
            .toArrow()
            .columns
        )
        shape_counts = np.bincount(shapes.to_numpy(), sums.to_numpy(), NUM_WORD_SHAPES)
        total = shape_counts.sum()
        min_count = min_count or math.ceil(
            max(math.sqrt(total) / 8, total / _MAX_WORDS)
        )
        frequent = counts.filter(col("count") >= min_count).toArrow().sort_by("word")
        words, word_counts = (column.to_numpy() for column in frequent.columns)
        totals = np.append(
            shape_counts
            + 1
            - np.bincount(words % NUM_WORD_SHAPES, word_counts, NUM_WORD_SHAPES),
            word_counts,
        )
        order = np.argsort(-totals, kind="stable")
        return cls(pa.array(words), np.argsort(order).astype(np.int32), totals[order])

    def symbols(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token IDs for `hash_words` hashes and a mask of fallbacks to a shape token."""
        indices = pc.index_in(hashes, self.words).fill_null(-1).to_numpy()
        return (
            self.symbol_of[
                np.where(
                    indices < 0, hashes & NUM_WORD_SHAPES - 1, NUM_WORD_SHAPES + indices
                )
            ],
            indices < 0,
        )


@dataclass(frozen=True)
class CountCache:
    """A direct-mapped cache holding the exact count of the most frequent word in each slot.

    Lets most words skip the join with the full counts table. Does not affect results.
    """

    words: np.ndarray
    log_counts: np.ndarray

    @classmethod
    def of(cls, counts: DataFrame) -> "CountCache":
        slot = shiftrightunsigned("word", 64 - _CACHE_BITS)
        top_word_aggs = max_by("word", "count"), F.max("count")
        entries = counts.filter("count > 2").groupBy(slot).agg(*top_word_aggs).toArrow()
        slots, hashes, word_counts = (column.to_numpy() for column in entries.columns)
        # Fill each slot with a sentinel that maps to another slot, so empty slots never match.
        words = ~(np.arange(1 << _CACHE_BITS) << 64 - _CACHE_BITS)
        log_counts = np.zeros(len(words), np.float32)
        words[slots], log_counts[slots] = hashes, np.log(word_counts)
        return cls(words, log_counts)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a cache-hit mask for `hash_words` hashes and their log counts (0 on a miss)."""
        slots = (hashes.view(np.uint64) >> 65 - len(self.words).bit_length()).view(
            np.int64
        )
        is_cached = self.words[slots] == hashes
        return is_cached, self.log_counts[slots] * is_cached
