"""Detect benchmark contamination in training documents using winnowing.

A window's fingerprint is the minimum hash of its word k-grams (Schleimer, Wilkerson and Aiken,
2003). It depends on nothing outside the window, so a window shared by a document and an item has
the same fingerprint in both, and there are no false negatives. Adjacent windows usually share a
fingerprint, so few need checking. Hits are expanded to full windows and verified on the words.

A fixed-size Bloom filter of the benchmark's fingerprints prunes non-matching text before the join.
A larger benchmark only lets more candidates through the filter.
"""

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    coalesce,
    col,
    collect_set,
    greatest,
    inline,
    lit,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from recordlake.llm.arrays import to_list_array, mix64, concat_ranges, run_start_mask
from recordlake.llm.documents import (
    select_id_and_text,
    materialize_shared,
    text_hash,
    exclude_docs,
)
from recordlake.llm.tasks import Columns, map_text_batches
from recordlake.llm.words import NON_ALPHANUMERIC, Words
from recordlake.operators.keys import lookup_join
from recordlake.runtime.scratch import Scratch

_BLOOM_FILTER_BITS = 1 << 26

_ITEM_WINDOW_SCHEMA = "item_id string, width int, fingerprint bigint, phrase binary"
_SCAN_SCHEMA = """doc_id bigint, text_hash bigint, n_words bigint,
    candidates array<struct<first: bigint, width: int, fingerprint: bigint, phrase: binary>>"""


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10, gram_words: int = 7
) -> DataFrame:
    """Find the `benchmark` items `(item_id, text)` that each row of `docs` overlaps with.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
    An item's windows are all its runs of `window_words` words, or all its words if it has fewer.

    Returns `doc_id`, `n_words`, `n_hit` (words covered by any matching window), `n_items`,
    `items_sha256` (of the comma-joined `item_ids`), `contaminated`, `item_ids` (sorted as strings)
    and `text_hash`. A null text has no words, and an item without words matches nothing. Items
    that share an id count as one; an item with a null id produces hits but is not listed. Every
    row of `docs` gets an output row, even if its id is null or duplicated. Other columns are not
    read. An empty `docs` gives no rows, and an empty `benchmark` gives no hits.
    """
    if not 0 < gram_words <= window_words:
        raise ValueError("gram_words must be from 1 to window_words")
    with Scratch(docs.sparkSession) as scratch:
        windows = scratch.table(
            _extract_item_windows(benchmark, window_words, gram_words)
        )
        widths = sorted(
            row.width for row in windows.select("width").distinct().collect()
        )
        scanned = materialize_shared(
            _scan(docs, _broadcast_bloom_filter(windows), widths, gram_words),
            "winnowed",
        )
        keyed = scanned.withColumn("doc", struct("doc_id", "text_hash"))
        candidates = keyed.select("doc", inline("candidates")).distinct()
        hits = materialize_shared(_verify_candidates(candidates, windows), "hits")

    item_ids = coalesce("item_ids", array().cast("array<string>"))
    return lookup_join(keyed.drop("candidates"), hits, ["doc"]).select(
        "doc_id",
        "n_words",
        zeroifnull("n_hit").alias("n_hit"),
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        col("n_hit").isNotNull().alias("contaminated"),
        item_ids.alias("item_ids"),
        "text_hash",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, leaving the rest unchanged."""
    return exclude_docs(
        docs, find_contamination(docs, benchmark, **options).filter("contaminated")
    )


def window_fingerprints(words: Words, width: int, gram_words: int) -> np.ndarray:
    """Fingerprint the `width`-word window starting at each word. Valid only where it fits."""
    gram_hashes = words.grams(min(gram_words, width))
    min_hashes = gram_hashes.copy()
    for offset in range(1, width - gram_words + 1):
        np.minimum(min_hashes[:-offset], gram_hashes[offset:], out=min_hashes[:-offset])
    return min_hashes ^ mix64(np.array([width]))


def _extract_item_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    def extract_windows(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"], NON_ALPHANUMERIC, fold_case=True)
        width_by_word = np.minimum(words.counts, window_words)[words.text_of]
        starts = np.flatnonzero(words.room >= width_by_word)
        widths = width_by_word[starts]
        fingerprints = np.zeros(len(starts), np.uint64)
        for width in np.unique(widths).tolist():
            mask = widths == width
            fingerprints[mask] = window_fingerprints(words, width, gram_words)[
                starts[mask]
            ]
        return {
            "item_id": batch["item_id"].take(words.text_of[starts]),
            "width": widths,
            "fingerprint": fingerprints.view(np.int64),
            "phrase": words.phrases(starts, widths),
        }

    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    return map_text_batches(items, extract_windows, _ITEM_WINDOW_SCHEMA)


def _broadcast_bloom_filter(windows: DataFrame) -> Broadcast:
    """Broadcast a bitmap of `_BLOOM_FILTER_BITS` bits, indexed by each fingerprint's low bits."""
    bit_index = pmod("fingerprint", lit(_BLOOM_FILTER_BITS)) + 1
    bitmaps = windows.groupBy(bitmap_bucket_number(bit_index)).agg(
        bitmap_construct_agg(bitmap_bit_position(bit_index))
    )
    bits = np.zeros(_BLOOM_FILTER_BITS // 8, np.uint8)
    for bucket, bitmap in bitmaps.collect():
        bits[(bucket - 1) * len(bitmap) : bucket * len(bitmap)] = np.frombuffer(
            bitmap, np.uint8
        )
    return windows.sparkSession.sparkContext.broadcast(bits)


def _scan(
    docs: DataFrame, bloom_filter: Broadcast, widths: list[int], gram_words: int
) -> DataFrame:
    """Return each document's word count and the windows whose fingerprints pass the filter."""

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"], NON_ALPHANUMERIC, fold_case=True)
        hits = [np.zeros((3, 0), np.int64)]
        for width in widths:
            fingerprints = window_fingerprints(words, width, gram_words).view(np.int64)
            run_starts = np.flatnonzero(run_start_mask(fingerprints))
            bit_index = fingerprints[run_starts] & _BLOOM_FILTER_BITS - 1
            is_hit = (bloom_filter.value[bit_index >> 3] >> (bit_index & 7) & 1).astype(
                bool
            )
            starts = concat_ranges(
                run_starts[is_hit], np.diff(run_starts, append=len(words))[is_hit]
            )
            starts = starts[words.room[starts] >= width]
            hits.append(
                np.stack([starts, np.full_like(starts, width), fingerprints[starts]])
            )
        hits = np.hstack(hits)
        starts, sizes, fingerprints = hits.take(np.argsort(hits[0]), axis=1)
        text_indices = words.text_of[starts]
        candidates = pa.StructArray.from_arrays(
            [
                starts - words.bounds[text_indices],
                sizes,
                fingerprints,
                words.phrases(starts, sizes),
            ],
            ["first", "width", "fingerprint", "phrase"],
        )
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_words": words.counts,
            "candidates": to_list_array(
                np.bincount(text_indices, minlength=batch.num_rows), candidates
            ),
        }

    return map_text_batches(
        select_id_and_text(docs, text_hash()), scan_batch, _SCAN_SCHEMA
    )


def _verify_candidates(candidates: DataFrame, windows: DataFrame) -> DataFrame:
    """Return the covered word count and matching item ids for each `doc` with a verified match."""
    join_keys = ["fingerprint", "phrase"]
    matches = lookup_join(
        candidates, windows.select(*join_keys, "item_id").distinct(), join_keys, "inner"
    )
    end = col("first") + col("width")
    preceding = (
        Window.partitionBy("doc")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = greatest(
        end - greatest("first", F.max(end).over(preceding)), lit(0)
    )
    item_ids = sort_array(collect_set("item_id"))
    return (
        matches.select("doc", "item_id", newly_covered.alias("n_hit"))
        .groupBy("doc")
        .agg(F.sum("n_hit").alias("n_hit"), item_ids.alias("item_ids"))
    )
