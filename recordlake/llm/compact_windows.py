"""Compute MinHash signatures for all passages of a text without enumerating them.

In the Cartesian tree of a text's token hashes, a node holds the minimum hash of its subtree's
range. Every passage that lies in that range and contains the node has that hash as its min-hash,
so the triple (left, node, right), called a compact window, represents all of them (Feng and Deng,
2021; Peng, Wang and Deng, 2023). Only subtrees near the root are wide enough to hold a passage.
"""

from collections.abc import Sequence

import numpy as np

from recordlake.llm.arrays import mix64, run_start_mask

_LOW_32_MASK = (1 << 32) - 1

# Break ties between equal tokens by a multiplicative hash of their position to keep trees shallow.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 32)


def find_compact_windows(
    ranks: np.ndarray, text_spans: np.ndarray, width: int
) -> np.ndarray:
    """Return (left, node, right) rows for subtrees with at least `width` tokens, in text order.

    `text_spans` has one (start, end) row per text, and tokens are ordered by the upper 32 bits of
    the 64-bit `ranks`. Ends are exclusive. All trees are built together, level by level.
    """
    position_hashes = np.arange(len(ranks), dtype=np.uint32) * np.uint32(
        _HASH_MULTIPLIER
    )
    sort_keys = np.append(ranks >> 32 << 32 | position_hashes, np.uint64(0))
    levels = [np.zeros((0, 3), np.int64)]
    spans = text_spans
    while len(spans := spans[spans[:, 1] - spans[:, 0] >= width]):
        min_keys = np.minimum.reduceat(sort_keys[: spans[-1, 1] + 1], spans.ravel())[
            ::2
        ]
        nodes = (min_keys * _HASH_MULTIPLIER_INVERSE & _LOW_32_MASK).astype(np.int64)
        lefts, rights = spans.T
        levels.append(np.column_stack([lefts, nodes, rights]))
        spans = np.column_stack([lefts, nodes, nodes + 1, rights]).reshape(-1, 2)
    windows = np.concatenate(levels)
    return windows[np.argsort(windows[:, 1])]


def compute_signature_intervals(
    tokens: np.ndarray,
    text_spans: np.ndarray,
    width: int,
    seeds: Sequence[int],
    preferred_mask: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group passages of `width` tokens by MinHash signature, using one hash function per seed.

    For each hash function, a compact window covers an interval of passage start positions.
    Intersecting these intervals across functions gives runs of passages with the same signature.
    Returns each run's hashed signature, first start and last start. If `preferred_mask` is given,
    the first hash function ranks the selected tokens before all others.
    """
    multipliers = mix64(np.array(seeds)) | 1
    intervals = []
    for multiplier in multipliers:
        ranks = tokens * multiplier
        if preferred_mask is not None and not intervals:
            ranks = ranks >> 1 | (~preferred_mask).astype(np.uint64) << 63
        lefts, nodes, rights = find_compact_windows(ranks, text_spans, width).T
        start_bounds = np.maximum(lefts, nodes - width + 1), np.minimum(
            nodes, rights - width
        )
        intervals.append((*start_bounds, tokens[nodes]))

    first_starts = np.sort(
        np.concatenate([seed_first_starts for seed_first_starts, _, _ in intervals])
    )
    last_starts = np.full_like(first_starts, len(tokens))
    signatures = np.full(len(first_starts), multipliers[0])
    for seed_first_starts, seed_last_starts, min_hashes in intervals:
        window_indices = np.searchsorted(seed_first_starts, first_starts, "right") - 1
        last_starts = np.minimum(last_starts, seed_last_starts[window_indices])
        signatures = mix64(signatures + min_hashes[window_indices])

    is_run_start = run_start_mask(
        signatures, np.searchsorted(text_spans[:, 0], first_starts, "right")
    )
    return (
        signatures[is_run_start],
        first_starts[is_run_start],
        last_starts[np.roll(is_run_start, -1)],
    )
