"""Hashing and indexing helpers for flat NumPy arrays that hold a batch's concatenated rows."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    hashes = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in `data`, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    sizes = ends - starts
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
    long_spans = np.flatnonzero(sizes > 8)
    block_counts = (sizes[long_spans] - 1) >> 3
    block_indices = concat_ranges(1, block_counts)
    offsets = np.repeat(starts[long_spans], block_counts) + 8 * block_indices
    blocks = (
        uint64_view[offsets]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], block_counts) - offsets, 8)
        ]
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(blocks ^ mix64(block_indices)), segment_bounds(block_counts)[:-1]
    )
    return mix64(hashes + sizes.astype(np.uint64))


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of `width` values starting at each position, zero-padding past the end."""
    window_hashes = hashes.copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes[:-offset] += hashes[offset:]
    return mix64(window_hashes)


def segment_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given `starts` and `sizes`."""
    bounds = segment_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def count_per_segment(mask: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Count the true values in each segment of `mask`."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), bounds))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    mask = np.ones(len(columns[0]), bool)
    mask[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return mask


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of all occurrences of duplicated values, including the first."""
    order = np.argsort(values)
    duplicate_indices = np.flatnonzero(~run_start_mask(values[order]))
    mask = np.zeros(len(values), bool)
    mask[order[duplicate_indices]] = mask[order[duplicate_indices - 1]] = True
    return mask


def window_coverage_mask(starts: np.ndarray, width: int, length: int) -> np.ndarray:
    """Return a mask of the positions covered by windows of `width`. `starts` must be distinct."""
    deltas = np.zeros(length + width, np.int32)
    deltas[starts] += 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:length]) > 0


def to_list_array(sizes: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array by splitting flat values into lists of the given sizes."""
    return pa.ListArray.from_arrays(pa.array(segment_bounds(sizes), pa.int32()), values)


def to_binary_array(sizes: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array with each segment's raw bytes. `sizes` counts elements."""
    offsets = pa.array(segment_bounds(sizes) * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def spans_to_binary_array(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Copy byte spans into an Arrow binary array. Spans must be sorted and must not overlap."""
    offsets = np.append(np.column_stack([starts, ends]), len(data)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    spans_and_gaps = pa.Array.from_buffers(pa.binary(), 2 * len(starts), buffers)
    return spans_and_gaps.take(2 * np.arange(len(starts)))


def from_binary_array(column: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """Decode all values of a binary column into one flat array of `dtype`."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
