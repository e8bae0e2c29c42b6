"""Vectorized word tokenization into flat arrays, without allocating an object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from recordlake.llm.arrays import (
    to_list_array,
    mix64,
    segment_ids,
    concat_ranges,
    rolling_hashes,
    spans_to_binary_array,
    span_hashes,
)

# Word separators: either ASCII whitespace or all non-alphanumeric ASCII characters.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


class Words:
    """A batch of texts split into words on `separators`. Null texts have no words.

    `data` holds the concatenated UTF-8 texts, each terminated by a newline, and text `i` starts
    at `text_bounds[i]`. Word `j` is `data[begins[j]:ends[j]]`. Text `i` has `counts[i]` words,
    starting at index `bounds[i]`. If `fold_case` is set, ASCII letters are lowercased.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
    ):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        _, offsets, content = terminated.buffers()
        self.text_bounds = np.frombuffer(offsets, np.int32, len(terminated) + 1).astype(
            np.int64
        )
        content = content[: self.text_bounds[-1]].to_pybytes()
        self.data = np.frombuffer(content.lower() if fold_case else content, np.uint8)

        word_byte_table = bytes(code not in separators for code in range(256))
        in_word = np.frombuffer(content.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.begins = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.bounds = np.searchsorted(self.begins, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.begins)

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.begins, self.ends)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text containing each word."""
        return segment_ids(self.counts)

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word. Only valid where `room >= n`."""
        return rolling_hashes(self.hashes, n)

    def own_grams(self, n: int) -> np.ndarray:
        """Return `grams` salted with the text index, so n-grams match only at the same text index."""
        return self.grams(n) + np.repeat(
            mix64(np.arange(len(self.counts))), self.counts
        )

    def strings(self) -> pa.BinaryArray:
        return spans_to_binary_array(self.data, self.begins, self.ends)

    def phrases(self, starts: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
        """Return space-separated phrases of `lengths[i]` words beginning at word `starts[i]`."""
        return pc.binary_join(
            to_list_array(lengths, self.strings().take(concat_ranges(starts, lengths))),
            b" ",
        )

    def byte_spans(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each inclusive word range within its text."""
        text_starts = self.text_bounds[self.text_of[first_indices]]
        return (
            self.begins[first_indices] - text_starts,
            self.ends[last_indices] - text_starts,
        )
