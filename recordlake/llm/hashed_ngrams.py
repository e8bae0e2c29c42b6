"""CRC-32 feature hashing of word n-grams for batches of texts."""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recordlake.llm.arrays import to_binary_array, segment_bounds, from_binary_array
from recordlake.llm.words import NON_ALPHANUMERIC, Words

# CRC-32 lookup table, indexed by the low byte shifted out of the register.
_CRC_TABLE = ~np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) for byte in range(256)], np.uint32
)

# Words up to this size are hashed in vectorized passes, one per byte; longer ones individually.
_SHORT_WORD_BYTES = 48


@dataclass(frozen=True)
class HashedNgrams:
    """Hash space-joined n-grams of 1 to `max_words` words into a fixed number of `buckets`.

    Text is split on non-alphanumeric ASCII characters, with A to Z lowercased. A text's *bag*
    lists the bucket ids of its n-grams, including duplicates, packed as bytes.
    """

    max_words: int = 3
    buckets: int = 10_000

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.buckets)

    def bags(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the bag of all n-grams for each text."""
        words = self.words(texts)
        return self._bags(words, words.room[:, None] > np.arange(self.max_words))

    def bags_across_lines(self, words: Words) -> pa.BinaryArray:
        """Return each text's bag of n-grams that span a line break."""
        breaks = np.searchsorted(words.begins, np.flatnonzero(words.data == ord("\n")))
        remaining_in_line = np.repeat(breaks, np.diff(breaks, prepend=0)) - np.arange(
            len(words)
        )
        offsets = np.arange(self.max_words)
        mask = (remaining_in_line[:, None] <= offsets) & (offsets < words.room[:, None])
        return self._bags(words, mask)

    def words(self, texts: pa.Array) -> Words:
        return Words(texts, NON_ALPHANUMERIC, fold_case=True)

    def counts(self, bags: pa.Array, occurrences: np.ndarray) -> np.ndarray:
        """Count the n-grams per bucket, weighting each bag by its `occurrences`."""
        weights = np.repeat(occurrences, self.sizes(bags))
        return np.bincount(from_binary_array(bags, self.dtype), weights, self.buckets)

    def sums(self, bags: pa.Array, values: np.ndarray) -> np.ndarray:
        """Sum the per-bucket integer `values` over each bag."""
        prefix_sums = segment_bounds(values[from_binary_array(bags, self.dtype)])
        return np.diff(prefix_sums[segment_bounds(self.sizes(bags))])

    def sizes(self, bags: pa.Array) -> np.ndarray:
        return pc.binary_length(bags).to_numpy() // self.dtype.itemsize

    def _bags(self, words: Words, mask: np.ndarray) -> pa.BinaryArray:
        """Hash n-grams into bags. `mask[i, k]` selects the (k + 1)-gram starting at word `i`."""
        starts = np.flatnonzero(mask.any(axis=1))
        mask = mask[starts]
        crcs = np.zeros(len(starts), np.uint32)
        bucket_ids = np.empty(mask.shape, self.dtype)
        for offset in range(self.max_words):
            indices = np.minimum(starts + offset, len(words) - 1)
            crcs = ~_advance_crc_registers(~crcs, ord(" ")) if offset else crcs
            crcs = update_crcs(
                crcs, words.data, words.begins[indices], words.ends[indices]
            )
            bucket_ids[:, offset] = crcs % self.buckets
        sizes = np.bincount(words.text_of[starts], mask.sum(axis=1), len(words.counts))
        return to_binary_array(sizes.astype(np.int64), bucket_ids[mask])


def update_crcs(
    crcs: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute `zlib.crc32(data[start:end], crc)` for many spans at once."""
    sizes = np.where(ends - starts > _SHORT_WORD_BYTES, 0, ends - starts).astype(
        np.uint8
    )
    order = np.argsort(sizes, kind="stable")
    registers = ~crcs[order]
    sorted_starts = starts[order]
    for offset, n_done in enumerate(np.cumsum(np.bincount(sizes))[:-1]):
        registers[n_done:] = _advance_crc_registers(
            registers[n_done:], data[offset:].take(sorted_starts[n_done:])
        )
    updated = np.empty_like(crcs)
    updated[order] = ~registers
    for i in np.flatnonzero(sizes == 0):
        updated[i] = zlib.crc32(data[starts[i] : ends[i]], int(crcs[i]))
    return updated


def _advance_crc_registers(
    registers: np.ndarray, byte_values: np.ndarray | int
) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ byte_values) ^ (registers >> 8)
