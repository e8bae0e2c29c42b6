"""Match duplicate keys to their first occurrence in large datasets where most keys are unique.

Occurrences are much smaller than Spark rows, so they are shuffled in packed blocks. A task sends
only a key's first occurrence in each block to that key's partition. Later occurrences are known
duplicates and are salted across all partitions to avoid skew from hot keys.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from recordlake.llm.arrays import (
    to_binary_array,
    from_binary_array,
    mix64,
    duplicate_mask,
    run_start_mask,
)
from recordlake.llm.tasks import Columns, map_partitions, split_batches
from recordlake.operators.keys import lookup_join
from recordlake.runtime.scratch import Scratch

_OCCURRENCE_FIELDS = [
    ("key", "<i8"),
    ("doc_id", "<i8"),
    ("begin", "<i4"),
    ("end", "<i4"),
]
_OCCURRENCE_DTYPE = np.dtype([*_OCCURRENCE_FIELDS, ("role", "u1")])

# `role` values for occurrences of a duplicate key. The role stays 0 until the key is seen again.
_FIRST, _LATER = 1, 2

_OCCURRENCES_PER_BLOCK = 500_000


def occurrences(
    keys: np.ndarray, doc_ids: np.ndarray, begins: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Pack 64-bit keys and the document spans where they occur into a structured array."""
    records = np.zeros(len(keys), _OCCURRENCE_DTYPE)
    for (name, _), values in zip(
        _OCCURRENCE_FIELDS, (keys.view(np.int64), doc_ids, begins, ends)
    ):
        records[name] = values
    return records


def match_to_first_occurrence(
    texts_df: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], np.ndarray],
    num_partitions: int,
    scratch: Scratch,
) -> DataFrame:
    """Join each duplicate occurrence found by `extract_fn` to the first occurrence of its key.

    Occurrences are ordered by document id and position. Returns `doc_id`, `begin` and `end` for
    each one after the first, with `source_id`, `source_begin` and `source_end` locating the first.
    """
    repeated_df = find_repeated_occurrences(
        texts_df, extract_fn, num_partitions, scratch
    )
    first_df, later_df = (
        repeated_df.filter(condition).drop("is_first")
        for condition in ("is_first", "NOT is_first")
    )
    sources_df = first_df.toDF("key", "source_id", "source_begin", "source_end")
    return lookup_join(later_df, sources_df, ["key"], "inner").drop("key")


def find_repeated_occurrences(
    texts_df: DataFrame,
    extract_fn: Callable[[pa.RecordBatch], np.ndarray],
    num_partitions: int,
    scratch: Scratch,
) -> DataFrame:
    """Extract `occurrences` with `extract_fn` and keep those whose key appears more than once.

    Returns `key`, `doc_id`, `begin`, `end` and `is_first`. Each task holds the distinct keys of
    one of the `num_partitions` partitions in memory.
    """

    def partition_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in map(
            _mark_duplicates, _blocks(map(extract_fn, split_batches(batches)))
        ):
            salt = np.where(
                block["role"] == _LATER, block["doc_id"] + block["begin"], 0
            )
            partition_ids = (mix64(block["key"] + salt) % num_partitions).astype(
                np.int32
            )
            target_partitions, sizes = np.unique(partition_ids, return_counts=True)
            yield {
                "target": target_partitions,
                "block": to_binary_array(sizes, block.take(np.argsort(partition_ids))),
            }

    def emit_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        seen = np.zeros(0, _OCCURRENCE_DTYPE)
        for block in _blocks(
            from_binary_array(batch["block"], _OCCURRENCE_DTYPE)
            for batch in split_batches(batches)
        ):
            yield _block_to_columns(block.compress(block["role"] == _LATER))
            seen = _mark_duplicates(
                np.concatenate([seen, block.compress(block["role"] != _LATER)])
            )
            yield _block_to_columns(seen.compress(seen["role"] == _LATER))
            seen = seen.compress(seen["role"] != _LATER)
        yield _block_to_columns(seen.compress(seen["role"] == _FIRST))

    # Sort so that a retried task builds the same blocks regardless of input row order.
    sorted_df = texts_df.sortWithinPartitions(*texts_df.columns)
    blocks_df = map_partitions(sorted_df, partition_blocks, "target int, block binary")
    shuffled_df = blocks_df.repartitionById(num_partitions, "target")
    schema = "key bigint, doc_id bigint, begin int, end int, is_first boolean"
    return scratch.table(map_partitions(shuffled_df, emit_duplicates, schema))


def _blocks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += len(chunk)
        if num_buffered >= _OCCURRENCES_PER_BLOCK:
            yield np.concatenate(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield np.concatenate(buffer)


def _mark_duplicates(block: np.ndarray) -> np.ndarray:
    """Mark the first and later occurrences of each duplicate key in the block, in place."""
    duplicate_indices = np.flatnonzero(duplicate_mask(block["key"].copy()))
    duplicate_indices = duplicate_indices[
        np.lexsort(
            [block[name][duplicate_indices] for name in ("begin", "doc_id", "key")]
        )
    ]
    block["role"][duplicate_indices] = np.where(
        run_start_mask(block["key"][duplicate_indices]), _FIRST, _LATER
    )
    return block


def _block_to_columns(block: np.ndarray) -> Columns:
    return {name: block[name].copy() for name, _ in _OCCURRENCE_FIELDS} | {
        "is_first": block["role"] == _FIRST
    }
