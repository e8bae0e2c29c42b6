"""Extract a fixed-length feature vector per text that captures writing style rather than topic."""

import string

import numpy as np
import pyarrow as pa

from recordlake.llm.arrays import (
    count_per_segment,
    mix64,
    segment_ids,
    duplicate_mask,
    span_hashes,
)
from recordlake.llm.words import WHITE_SPACE, Words

_SENTENCE_ENDS, _PAUSES = b".!?", b",;:"

# Byte classes whose relative frequencies are used as features.
_CHAR_CLASSES = (
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _SENTENCE_ENDS,
    _PAUSES,
    bytes({*string.punctuation.encode()} - {*_SENTENCE_ENDS, *_PAUSES}),
    WHITE_SPACE,
    bytes(range(0x80, 0x100)),
)

# Vector length: one feature per byte class, byte entropy, 8 word features and 3 line features.
NUM_TEXT_FEATURES = len(_CHAR_CLASSES) + 1 + 8 + 3


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return `NUM_TEXT_FEATURES` finite values for each full text, treating nulls as empty.

    Ratios are square-root transformed and counts are log transformed to stabilize their variance.
    """
    words = Words(texts)
    return np.column_stack(
        [*_byte_features(words), *_word_features(words), *_line_features(words)]
    )


def _byte_features(words: Words) -> list[np.ndarray]:
    text_lengths = np.diff(words.text_bounds)
    bin_indices = 256 * segment_ids(text_lengths) + words.data
    frequencies = (
        np.bincount(bin_indices, minlength=256 * len(text_lengths)).reshape(-1, 256)
        / text_lengths[:, None]
    )
    entropy = -np.sum(frequencies * np.log(frequencies + 1e-12), axis=1)
    return [
        *(
            np.sqrt(frequencies[:, list(char_class)].sum(axis=1))
            for char_class in _CHAR_CLASSES
        ),
        entropy,
    ]


def _word_features(words: Words) -> list[np.ndarray]:
    num_texts = len(words.counts)
    word_counts = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(words.text_of, values, num_texts) / word_counts

    log_lengths = np.log(words.ends - words.begins)
    log_length_std = np.sqrt(
        np.maximum(mean_per_text(log_lengths**2) - mean_per_text(log_lengths) ** 2, 0)
    )
    first_bytes = words.data[words.begins]
    _, first_indices, term_counts = np.unique(
        words.own_grams(1), return_index=True, return_counts=True
    )
    max_term_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_term_counts, words.text_of[first_indices], term_counts)
    trigram_starts = np.flatnonzero(words.room >= 3)
    duplicate_starts = trigram_starts[
        duplicate_mask(words.own_grams(3)[trigram_starts])
    ]
    return [
        np.log1p(words.counts),
        mean_per_text(log_lengths),
        log_length_std,
        np.sqrt(mean_per_text(words.ends - words.begins <= 3)),
        np.sqrt(mean_per_text((first_bytes >= ord("A")) & (first_bytes <= ord("Z")))),
        np.sqrt(
            np.bincount(words.text_of[first_indices], minlength=num_texts) / word_counts
        ),
        np.sqrt(max_term_counts / word_counts),
        np.sqrt(
            np.bincount(words.text_of[duplicate_starts], minlength=num_texts)
            / word_counts
        ),
    ]


def _line_features(words: Words) -> list[np.ndarray]:
    """Return mean word count, terminal punctuation ratio and duplicate ratio of non-blank lines."""
    line_ids = np.searchsorted(np.flatnonzero(words.data == ord("\n")), words.begins)
    first_words = np.flatnonzero(np.diff(line_ids, prepend=-1))
    last_words = np.flatnonzero(np.diff(line_ids, append=-1))
    starts = words.begins[first_words]
    ends = words.ends[last_words]
    bounds = np.searchsorted(first_words, words.bounds)
    line_counts = np.maximum(np.diff(bounds), 1)
    ends_sentence = np.isin(words.data[ends - 1], list(_SENTENCE_ENDS))
    is_duplicate = duplicate_mask(
        span_hashes(words.data, starts, ends) + mix64(words.text_of[first_words])
    )
    ratios = (
        count_per_segment(mask, bounds) / line_counts
        for mask in (ends_sentence, is_duplicate)
    )
    return [np.log1p(words.counts / line_counts), *map(np.sqrt, ratios)]
