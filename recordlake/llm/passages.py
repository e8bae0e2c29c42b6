"""Detect and remove passages that are exact or near duplicates of those in an earlier document.

1. Group each text's passages by MinHash signature, per LSH band, using compact windows over its
   shingles.
2. Pair each group with the first occurrence of its signature in the corpus. A passage that appears
   in N documents therefore produces N candidate pairs rather than N^2.
3. Merge overlapping candidates between two documents into a single excerpt pair.
4. Run a second pass. The first occurrence of a signature may share only a boilerplate line with the
   others, masking the duplicates among them. A better source must contain a shingle missing from
   this one, so passages that differ from it get additional signatures, with one MinHash computed
   over the missing shingles only, and go through steps 2 and 3 again. One of these signatures
   hashes the entire passage, so no exact duplicate is missed.
5. Verify every excerpt pair at the word level, both per passage and over longer spans.

Each signature is matched to a single source, so the number of candidates is linear in the corpus
size regardless of its content.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    count_if,
    least,
    lit,
    lpad,
    octet_length,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import NumericType

from recordlake.functions.expressions import let
from recordlake.llm.arrays import (
    segment_bounds,
    window_coverage_mask,
    concat_ranges,
    duplicate_mask,
    run_start_mask,
)
from recordlake.llm.compact_windows import compute_signature_intervals
from recordlake.llm.documents import (
    select_id_and_text,
    key_by_doc,
    materialize_shared,
    shuffles_released,
    text_hash,
    join_findings,
)
from recordlake.llm.jaccard import JaccardThreshold
from recordlake.llm.occurrences import match_to_first_occurrence, occurrences
from recordlake.llm.stretches import flag_similar_spans
from recordlake.llm.tasks import Columns, map_text_batches
from recordlake.llm.words import Words
from recordlake.operators.keys import lookup_join
from recordlake.runtime.scratch import Scratch

_SPAN_TYPE = "struct<begin: int, end: int, source_id: bigint>"

# Approximate amount of input text whose signatures are shuffled to one partition.
_TEXT_BYTES_PER_PARTITION = 12 << 20

_PASSAGES_PER_BATCH = 4096


@dataclass(frozen=True)
class PassageConfig:
    """Settings for deduplicating passages (windows of `words` words) by shingle similarity.

    Two passages are candidates if all `band_rows` MinHashes match in at least one of the `bands`.
    The defaults give 98% recall for a single passage at the similarity threshold; a longer span
    contains many passages, each with that chance of matching. A passage that only partially
    overlaps its candidate gets `further_bands` additional bands, each with one extra MinHash.
    """

    words: int = 50
    similarity: JaccardThreshold = JaccardThreshold()
    bands: int = 4
    band_rows: int = 2
    further_bands: int = 12

    @property
    def shingles(self) -> int:
        return self.words - self.similarity.shingle_words + 1

    def signatures(self, docs: pa.RecordBatch) -> np.ndarray:
        """Return one occurrence spanning each run of passages with the same signature."""
        words = Words(docs["text"], fold_case=True)
        shingle_words = self.similarity.shingle_words
        shingle_hashes = words.grams(shingle_words)
        text_ranges = np.column_stack(
            [words.bounds[:-1], words.bounds[1:] - shingle_words + 1]
        )
        seeds = np.arange(self.bands * self.band_rows).reshape(self.bands, -1)
        runs = (
            compute_signature_intervals(
                shingle_hashes, text_ranges, self.shingles, band
            )
            for band in seeds
        )
        keys, first_idx, last_idx = map(np.concatenate, zip(*runs))
        doc_ids = docs["doc_id"].to_numpy()[words.text_of[first_idx]]
        return occurrences(
            keys, doc_ids, *words.byte_spans(first_idx, last_idx + self.words - 1)
        )

    def further_signatures(self, pairs: pa.RecordBatch) -> np.ndarray:
        """Return second-pass occurrences for the `own` passages that differ from their `source`.

        Each such passage gets an exact hash of its words. A source can only mask a near duplicate
        if it contains all MinHashes of a band, so the additional bands are limited to passages
        that share at least a quarter of their shingles with it.
        """
        target, source = (
            Words(pairs[side], fold_case=True) for side in ("own", "source")
        )
        doc_ids = pairs["doc_id"].to_numpy()
        offsets = pairs["begin"].to_numpy()
        is_cross_doc = (doc_ids != pairs["source_id"].to_numpy())[target.text_of]
        is_exact_match = is_cross_doc & (
            _find_match_positions(target, source, self.words) >= 0
        )
        starts = np.flatnonzero(~is_exact_match & (target.room >= self.words))
        runs = [(target.grams(self.words)[starts], starts, starts + self.words - 1)]

        is_missing = (
            _find_match_positions(target, source, self.similarity.shingle_words) < 0
        )
        missing_cumsum = segment_bounds(is_missing)
        missing_counts = missing_cumsum[starts + self.shingles] - missing_cumsum[starts]
        partial_starts = starts[
            (missing_counts > 0) & (4 * missing_counts <= 3 * self.shingles)
        ]
        runs += self._further_runs(target, partial_starts, is_missing)

        keys, first_idx, last_idx = map(np.concatenate, zip(*runs))
        pair_idx, (begins, ends) = target.text_of[first_idx], target.byte_spans(
            first_idx, last_idx
        )
        return occurrences(
            keys,
            doc_ids[pair_idx],
            offsets[pair_idx] + begins,
            offsets[pair_idx] + ends,
        )

    def verified(self, pairs: pa.RecordBatch) -> Columns:
        """Return the spans of each `own` excerpt that match its `source`, per passage or overall.

        Each span is trimmed to its first and last shared shingle to preserve unique text next to
        a duplicate. Spans shorter than a passage after trimming are discarded.
        """
        target, source = (
            Words(pairs[side], fold_case=True) for side in ("own", "source")
        )
        positions = _find_aligned_positions(
            target, source, self.similarity.shingle_words
        )
        is_duplicate = _find_match_positions(target, source, self.words) >= 0
        is_duplicate[
            self._similar(
                target, source, positions, ~is_duplicate & (target.room >= self.words)
            )
        ] = True

        in_span = window_coverage_mask(
            np.flatnonzero(is_duplicate), self.shingles, len(target)
        )
        in_span |= flag_similar_spans(
            target, source, positions, ~in_span, self.shingles, self.similarity
        )
        shared_idx = np.flatnonzero(in_span & (positions >= 0))
        is_run_start = run_start_mask(
            np.cumsum(~in_span)[shared_idx], target.text_of[shared_idx]
        )
        first_idx = shared_idx[is_run_start]
        last_idx = (
            shared_idx[np.roll(is_run_start, -1)] + self.similarity.shingle_words - 1
        )
        meets_min_length = last_idx - first_idx + 1 >= self.words
        begins, ends = target.byte_spans(
            first_idx[meets_min_length], last_idx[meets_min_length]
        )
        matches = pairs.drop_columns(["own", "source"]).take(
            target.text_of[first_idx[meets_min_length]]
        )
        offsets = matches["begin"].to_numpy()
        spans = {"begin": offsets + begins, "end": offsets + ends}
        return dict(zip(matches.column_names, matches.columns)) | spans

    def _further_runs(
        self, words: Words, starts: np.ndarray, is_missing: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the passages' signatures and first and last word indices for each additional band.

        Ranges are padded by half a passage on each side, since a match may be adjacent to the
        actual duplicate.
        """
        is_run_start = run_start_mask(starts - np.arange(len(starts)))
        sizes = starts[np.roll(is_run_start, -1)] - starts[is_run_start] + self.shingles
        word_idx = concat_ranges(starts[is_run_start], sizes)
        bounds = segment_bounds(sizes)
        shingle_hashes = words.grams(self.similarity.shingle_words)[word_idx]
        preferred = is_missing[word_idx]
        ranges = np.column_stack([bounds[:-1], bounds[1:]])
        padding = self.words // 2
        rows_per_band = self.band_rows + 1
        seeds = self.bands * self.band_rows + np.arange(
            self.further_bands * rows_per_band
        )
        for band in seeds.reshape(-1, rows_per_band):
            keys, *endpoints = compute_signature_intervals(
                shingle_hashes, ranges, self.shingles, band, preferred
            )
            first_idx, last_idx = (word_idx[endpoint] for endpoint in endpoints)
            first_idx = np.maximum(
                first_idx - padding, words.bounds[words.text_of[first_idx]]
            )
            yield keys, first_idx, last_idx + np.minimum(
                self.words + padding, words.room[last_idx]
            ) - 1

    def _similar(
        self,
        target: Words,
        source: Words,
        positions: np.ndarray,
        is_candidate: np.ndarray,
    ) -> np.ndarray:
        """Return the start indices of candidates similar to their aligned source passage."""
        width = self.shingles
        match_cumsum = segment_bounds(positions >= 0)
        starts = np.flatnonzero(is_candidate)
        match_counts = match_cumsum[starts + width] - match_cumsum[starts]
        starts = starts[100 * match_counts >= self.similarity.percent * width]
        if not len(starts):
            return starts
        anchors = np.flatnonzero(positions >= 0)[
            (match_cumsum[starts] + match_cumsum[starts + width]) // 2
        ]
        pair_idx = target.text_of[starts]
        limits = source.bounds[pair_idx], source.bounds[pair_idx + 1] - self.words
        source_starts = np.clip(positions[anchors] - (anchors - starts), *limits)
        in_bounds = limits[0] <= limits[1]
        starts = starts[in_bounds]
        source_starts = source_starts[in_bounds]
        is_similar = np.zeros(in_bounds.sum(), bool)
        shingles = [
            words.grams(self.similarity.shingle_words) for words in (target, source)
        ]
        for begin in range(0, len(starts), _PASSAGES_PER_BATCH):
            batch_slice = slice(begin, begin + _PASSAGES_PER_BATCH)
            target_windows = sliding_window_view(shingles[0], width)[
                starts[batch_slice]
            ]
            source_windows = sliding_window_view(shingles[1], width)[
                source_starts[batch_slice]
            ]
            set_sizes = _count_distinct_per_row(
                target_windows
            ), _count_distinct_per_row(source_windows)
            intersection_sizes = sum(set_sizes) - _count_distinct_per_row(
                np.hstack([target_windows, source_windows])
            )
            is_similar[batch_slice] = self.similarity.holds(
                intersection_sizes, *set_sizes
            )
        return starts[is_similar]


def find_repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Find spans that duplicate a document with a smaller id. First occurrences are not reported.

    Returns `doc_id`, `text_hash` and `spans` for each document with duplicates. Spans are disjoint
    and sorted, each with `begin` and `end` UTF-8 byte offsets and the lowest matching `source_id`.

    Text is split on ASCII whitespace, and A-Z are lowercased. Null texts and texts shorter than a
    passage have no duplicates. Duplicates within a document and rows with a null id are ignored.
    Rows that share an id count as one document, represented by the text with the lowest
    `text_hash`. Other columns are not read, and empty input gives an empty result.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch, shuffles_released(spark):
        schema = "doc_id bigint, text_hash bigint, begin int, end int, source_id bigint"
        matches = map_text_batches(
            find_candidate_pairs(docs, config, scratch), config.verified, schema
        )
        spans = _merge_intervals(
            matches, ["doc_id", "text_hash"], F.min("source_id").alias("source_id")
        )
        sorted_spans = sort_array(collect_list(struct("begin", "end", "source_id")))
        return materialize_shared(
            spans.groupBy("doc_id", "text_hash").agg(sorted_spans.alias("spans")),
            "spans",
        )


def find_candidate_pairs(
    docs: DataFrame, config: PassageConfig, scratch: Scratch
) -> DataFrame:
    """Return excerpt pairs to verify: `own` (at `begin` in `doc_id`) and `source` (in `source_id`)."""
    spark = docs.sparkSession
    texts = select_id_and_text(docs).dropna()
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(text_bytes / _TEXT_BYTES_PER_PARTITION),
    )

    def match_signatures(
        df: DataFrame, signature_fn: Callable[[pa.RecordBatch], np.ndarray]
    ) -> DataFrame:
        with Scratch(spark) as match_scratch:
            return scratch.table(
                _merge_match_runs(
                    match_to_first_occurrence(
                        df, signature_fn, num_partitions, match_scratch
                    )
                )
            )

    contents = texts.select("doc_id", text_hash(), col("text").cast("binary"))
    pairs = scratch.table(
        _extract_excerpts(contents, match_signatures(texts, config.signatures))
    )
    has_earlier_source = col("source_id") < col("doc_id")
    second_pass_runs = match_signatures(pairs, config.further_signatures).filter(
        has_earlier_source
    )
    return pairs.filter(has_earlier_source).union(
        _extract_excerpts(_reconstruct_contents(pairs), second_pass_runs)
    )


def strip_repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return each input `row`, its `spans` from `find_repeated_passages`, and `text` without them."""
    duplicates = find_repeated_passages(docs, config)
    spans_by_doc = duplicates.select(
        struct("doc_id", "text_hash").alias("doc"), "spans"
    )
    spans = col("spans")
    text = col("row.text").cast("string")

    def remove_spans(content: Column) -> Column:
        begins = array_prepend(spans["end"], 0)
        ends = array_append(spans["begin"], F.length(content))
        parts = zip_with(
            begins, ends, lambda begin, end: content.substr(begin + 1, end - begin)
        )
        return array_join(parts.cast("array<string>"), "")

    stripped_text = let(text.cast("binary"), remove_spans)
    return join_findings(key_by_doc(docs), spans_by_doc, ["doc"], "left").select(
        "row",
        coalesce(spans, array().cast(f"array<{_SPAN_TYPE}>")).alias("spans"),
        when(spans.isNull(), text).otherwise(stripped_text).alias("text"),
    )


def drop_repeated_passages(
    docs: DataFrame, config: PassageConfig = PassageConfig()
) -> DataFrame:
    """Remove duplicate passages from `text`, dropping documents that lose all their words.

    A numeric `n_chars` column is recomputed for modified texts. All other columns pass through
    unchanged, regardless of their names.
    """
    is_unchanged = size("spans") == 0
    deduplicated = strip_repeated_passages(docs, config).filter(
        is_unchanged | col("text").rlike(r"\S")
    )
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns and isinstance(
        docs.schema["n_chars"].dataType, NumericType
    ):
        length = when(is_unchanged, col("row.n_chars")).otherwise(F.length("text"))
        row = row.withField("n_chars", length)
    return deduplicated.select(row.alias("row")).select("row.*")


def _merge_match_runs(matches: DataFrame) -> DataFrame:
    """Merge overlapping matches per document pair into runs, with their span in each document."""
    return _merge_intervals(
        matches,
        ["doc_id", "source_id"],
        F.min("source_begin").alias("source_begin"),
        F.max("source_end").alias("source_end"),
    )


def _extract_excerpts(contents: DataFrame, runs: DataFrame) -> DataFrame:
    """Extract the `own` and `source` bytes for each run from `_merge_match_runs`.

    `contents` holds each document's `doc_id`, `text_hash` and binary `text`.
    """
    pair_cols = ["doc_id", "source_id", "begin"]
    unpivot_expr = """stack(2, true, doc_id, begin, end, false, source_id, source_begin, source_end)
        as (is_own, holder, from_byte, to_byte)"""
    byte_ranges = runs.selectExpr(*pair_cols, unpivot_expr)
    text_lookup = contents.withColumnRenamed("doc_id", "holder")
    content = col("text").substr(
        col("from_byte") + 1, col("to_byte") - col("from_byte")
    )
    excerpts = lookup_join(byte_ranges, text_lookup, ["holder"], "inner").select(
        *pair_cols,
        "is_own",
        struct("text_hash", content.alias("content")).alias("excerpt"),
    )
    is_target = col("is_own")
    target, source = (
        F.min(when(side, col("excerpt"))) for side in (is_target, ~is_target)
    )
    return excerpts.groupBy(*pair_cols).agg(
        target["text_hash"].alias("text_hash"),
        target["content"].alias("own"),
        source["content"].alias("source"),
    )


def _reconstruct_contents(pairs: DataFrame) -> DataFrame:
    """Rebuild partial document contents from their `own` excerpts, padding gaps with spaces."""
    key_cols = ["doc_id", "text_hash"]
    begin = col("begin")
    excerpt = col("own")
    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy(begin)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end = begin + F.length(excerpt)
    new_bytes = col("new")
    segment = lpad(
        excerpt.substr(-least(new_bytes, F.length(excerpt)), new_bytes),
        new_bytes,
        lit(b" "),
    )
    segments = sort_array(
        collect_list(struct(end, segment.cast("string").alias("piece")))
    )
    return (
        pairs.withColumn("new", end - zeroifnull(F.max(end).over(preceding_window)))
        .filter(new_bytes > 0)
        .groupBy(*key_cols)
        .agg(array_join(segments["piece"], "").cast("binary").alias("text"))
    )


def _merge_intervals(
    intervals: DataFrame, key_cols: list[str], *extra_aggs: Column
) -> DataFrame:
    """Merge overlapping (`begin`, `end`) intervals per key. Each key belongs to one document."""
    window = Window.partitionBy(*key_cols).orderBy("begin")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        intervals.withColumn("opens", col("begin") > prev_max_end)
        .withColumn("run", count_if("opens").over(window))
        .groupBy(*key_cols, "run")
        .agg(F.min("begin").alias("begin"), F.max("end").alias("end"), *extra_aggs)
    )


def _find_match_positions(target: Words, source: Words, width: int) -> np.ndarray:
    """Return the first position of each target `width`-gram in the same row's source, or -1."""
    valid_starts = np.flatnonzero(source.room >= width)
    source_ngrams, first_idx = np.unique(
        source.own_grams(width)[valid_starts], return_index=True
    )
    if not len(source_ngrams):
        return np.full(len(target), -1)
    target_ngrams = target.own_grams(width)
    idx = np.minimum(
        np.searchsorted(source_ngrams, target_ngrams), len(source_ngrams) - 1
    )
    return np.where(
        (source_ngrams[idx] == target_ngrams) & (target.room >= width),
        valid_starts[first_idx[idx]],
        -1,
    )


def _find_aligned_positions(target: Words, source: Words, width: int) -> np.ndarray:
    """Like `_find_match_positions`, but break ties by aligning with a uniquely matched neighbour."""
    positions = _find_match_positions(target, source, width)
    source_ngrams = source.own_grams(width)
    shared_idx = np.flatnonzero(positions >= 0)
    is_ambiguous = duplicate_mask(source_ngrams)[positions[shared_idx]]
    ambiguous = shared_idx[is_ambiguous]
    anchors = shared_idx[~is_ambiguous]
    if len(anchors):
        next_anchor_idx = np.searchsorted(anchors, ambiguous)
        neighbours = anchors[
            np.clip([next_anchor_idx - 1, next_anchor_idx], 0, len(anchors) - 1)
        ]
        farthest_first = np.take_along_axis(
            neighbours, np.argsort(-abs(neighbours - ambiguous), axis=0), axis=0
        )
        for neighbour in farthest_first:
            aligned = np.clip(
                positions[neighbour] + ambiguous - neighbour, 0, len(source) - 1
            )
            is_match = (
                source_ngrams[aligned] == source_ngrams[positions[ambiguous]]
            ) & (source.room[aligned] >= width)
            is_match &= target.text_of[neighbour] == target.text_of[ambiguous]
            positions[ambiguous[is_match]] = aligned[is_match]
    return positions


def _count_distinct_per_row(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values, axis=1)
    return 1 + np.count_nonzero(sorted_values[:, 1:] != sorted_values[:, :-1], axis=1)
