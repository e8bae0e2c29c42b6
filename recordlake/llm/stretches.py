"""Find variable-length spans that are similar overall, even if none of their windows are."""

from collections.abc import Iterator

import numpy as np

from recordlake.llm.arrays import segment_bounds, run_start_mask
from recordlake.llm.jaccard import JaccardThreshold
from recordlake.llm.words import Words


def find_dense_spans(
    positions: np.ndarray,
    group_ids: np.ndarray,
    candidate_mask: np.ndarray,
    min_length: int,
    min_percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find the longest dense span from each of `positions` to a position in the same group.

    A span is dense if `positions` covers at least `min_percent` percent of it. Input must be sorted
    by group, then by position. Returns the indices into `positions` of both endpoints, for spans
    that are at least `min_length` long and overlap `candidate_mask`.
    """
    surplus = (
        100 * (np.arange(len(positions)) - 2 * (len(candidate_mask) + 1) * group_ids)
        - min_percent * positions
    )
    suffix_max = np.maximum.accumulate(surplus[::-1])[::-1]
    last_indices = (
        np.searchsorted(-suffix_max, 100 - min_percent - surplus, "right") - 1
    )
    prefix_counts = segment_bounds(candidate_mask)
    ends = positions[last_indices] + 1
    first_indices = np.flatnonzero(
        (ends - positions >= min_length)
        & (prefix_counts[ends] > prefix_counts[positions])
    )
    return first_indices, last_indices[first_indices]


def intervals_to_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size `length` marking positions in any interval. Ends are exclusive."""
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=length + 1) for endpoints in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)[:length] > 0


def flag_similar_spans(
    query: Words,
    source: Words,
    source_positions: np.ndarray,
    candidate_mask: np.ndarray,
    min_length: int,
    threshold: JaccardThreshold,
) -> np.ndarray:
    """Return a mask of the spans of at least `min_length` shingles that are similar to the source.

    `source_positions` gives each shingle's position in the source (-1 if unmatched) and is used to
    align span endpoints. Only spans that overlap `candidate_mask` are searched. Adding a shared
    shingle never lowers the similarity, so it is enough to check spans made of complete runs of
    shared shingles.
    """
    span_mask = np.zeros(len(query), bool)
    matched = np.flatnonzero(source_positions >= 0)
    is_run_start = run_start_mask(
        matched - np.arange(len(matched)),
        source_positions[matched] - matched,
        query.text_of[matched],
    )
    run_starts = matched[is_run_start]
    run_ends = matched[np.roll(is_run_start, -1)]
    dense_spans = find_dense_spans(
        matched, query.text_of[matched], candidate_mask, min_length, threshold.percent
    )
    starts, max_ends = (matched[indices] for indices in dense_spans)
    at_run_start = np.isin(starts, run_starts)
    if not at_run_start.any():
        return span_mask
    query_shingles, source_shingles = (
        words.grams(threshold.shingle_words) for words in (query, source)
    )

    def find_similar_ends(start: int, ends: np.ndarray) -> Iterator[int]:
        source_start = source_positions[start]
        ends = ends[source_positions[ends] - source_start + 1 >= min_length]
        if not len(ends):
            return
        a, first_seen_a = np.unique(
            query_shingles[start : ends[-1] + 1], return_index=True
        )
        b, first_seen_b = np.unique(
            source_shingles[source_start : source_positions[ends].max() + 1],
            return_index=True,
        )
        indices_in_b = np.minimum(np.searchsorted(b, a), len(b) - 1)
        is_common = b[indices_in_b] == a
        common_a = first_seen_a[is_common]
        common_b = first_seen_b[indices_in_b[is_common]]
        end_offsets = ends - start, source_positions[ends] - source_start
        size_a, size_b, *intersection_bounds = (
            np.searchsorted(np.sort(first_seen), offsets, "right")
            for first_seen, offsets in zip(
                (first_seen_a, first_seen_b, common_a, common_b), 2 * end_offsets
            )
        )
        for i in np.flatnonzero(
            threshold.holds(np.minimum(*intersection_bounds), size_a, size_b)
        )[::-1]:
            intersection_size = np.count_nonzero(
                (common_a <= end_offsets[0][i]) & (common_b <= end_offsets[1][i])
            )
            if threshold.holds(intersection_size, size_a[i], size_b[i]):
                yield ends[i]

    covered_until = 0
    candidate_positions = np.append(np.flatnonzero(candidate_mask), len(query))
    for start, max_end in zip(starts[at_run_start], max_ends[at_run_start]):
        next_candidate = candidate_positions[
            candidate_positions.searchsorted(max(start, covered_until))
        ]
        if next_candidate > max_end:
            continue
        low, high = run_ends.searchsorted(
            [max(start + min_length - 1, next_candidate), max_end + 1]
        )
        if (
            end := next(find_similar_ends(start, run_ends[low:high]), None)
        ) is not None:
            covered_until = end + 1
            span_mask[start:covered_until] = True
    return span_mask
