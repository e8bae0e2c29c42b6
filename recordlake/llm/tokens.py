"""Encode texts as token ids using a Hugging Face `tokenizers` file."""

import json
import os
import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from recordlake.llm.arrays import segment_bounds, to_list_array, spans_to_binary_array
from recordlake.llm.tasks import split_batches, resident
from recordlake.llm.words import Words

DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"

# Pipeline config of a tokenizer that lowercases text and encodes each word independently.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Matches words of lowercase Latin letters, which the steps above neither change nor split.
_PLAIN_WORD_PATTERN = "^[a-zß-öø-ÿ]+$"

# These limit worker memory usage and do not affect the token ids.
_MAX_BATCH_BYTES = 3 << 20
_REMEMBERED_BYTES = 48 << 20


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition and its end-of-document token id.

    With `plain_specials`, special token strings in the input are encoded as ordinary text. A
    special token can then be used as an `end_id` that no input text can produce.
    """

    definition: str = field(repr=False)
    end_id: int = 1
    plain_specials: bool = False

    @classmethod
    def from_file(cls, path: str | None = None, **options) -> "Encoding":
        """Load a tokenizer file, defaulting to `DEFAULT_TOKENIZER_FILE` in `$TOKENIZER_DIR`."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
        )
        return cls(file.read_text(encoding="utf-8"), **options)

    @property
    def id_count(self) -> int:
        return max(_create_encoder(self).tokenizer.get_vocab_size(), self.end_id + 1)

    @property
    def dtype(self) -> str:
        """The smallest little-endian dtype (uint16 or uint32) that fits every token id."""
        return "<u2" if self.id_count <= 1 << 16 else "<u4"

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield size-limited batches, each with its token count per `text` and flattened ids.

        `end_id` is appended to every text. A null or empty text produces only `end_id`.
        """
        for batch in split_batches(batches, _MAX_BATCH_BYTES):
            counts, ids = _create_encoder(self).encode(batch["text"])
            yield batch, counts + 1, np.insert(
                ids, segment_bounds(counts)[1:], self.end_id
            )


def ids_crc32(counts: np.ndarray, ids: np.ndarray) -> list[int]:
    """Compute the CRC-32 of each segment of token ids, serialized as little-endian uint32."""
    ids_uint32 = ids.astype("<u4")
    bounds = segment_bounds(counts).tolist()
    return [zlib.crc32(ids_uint32[start:end]) for start, end in zip(bounds, bounds[1:])]


class _TextEncoder:
    """A per-worker tokenizer wrapper."""

    def __init__(self, encoding: Encoding):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(encoding.definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = encoding.plain_specials

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = self._each(texts.cast(pa.binary()).fill_null(b""))
        return np.diff(ids_per_text.offsets.to_numpy()), ids_per_text.values.to_numpy()

    def _each(self, texts: pa.BinaryArray) -> pa.ListArray:
        ids = [_encode_text(self.tokenizer, text) for text in texts.to_pylist()]
        return to_list_array(
            list(map(len, ids)), np.fromiter(chain.from_iterable(ids), np.int32)
        )


class _WordEncoder(_TextEncoder):
    """A caching equivalent of `_TextEncoder` for tokenizers that encode each word independently.

    Most words in a corpus are repeats, and a cache lookup is far cheaper than encoding.
    """

    def __init__(self, encoding: Encoding):
        super().__init__(encoding)
        self._bare = Tokenizer(self.tokenizer.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self._bare.get_vocab()
        self._word_ends = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        )
        empty = pa.array([], pa.binary())
        self._known = pa.table({"word": empty, "ids": self._each(empty)})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pre_tokens, bounds = _pre_tokenize(Words(texts))
        dict_encoded = pre_tokens.dictionary_encode()
        ids_per_pre_token = self._looked_up(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return (
            np.diff(ids_per_pre_token.offsets.to_numpy()[bounds]),
            ids_per_pre_token.values.to_numpy(),
        )

    def _looked_up(self, distinct_words: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each word, encoding and caching any cache misses."""
        if self._known.nbytes > _REMEMBERED_BYTES:
            # Frequent words tend to be cached early, so evict the newer half.
            self._known = self._known.take(np.arange(len(self._known) // 2))
        positions = pc.index_in(self._known["word"], distinct_words)
        hit_indices = positions.drop_null().to_numpy()
        cached_ids = self._known["ids"].filter(positions.is_valid())
        miss_indices = np.delete(np.arange(len(distinct_words)), hit_indices)
        uncached_words = distinct_words.take(miss_indices).view(pa.string())
        is_plain = np.asarray(
            pc.match_substring_regex(uncached_words, _PLAIN_WORD_PATTERN)
        )
        plain_indices = miss_indices[is_plain]
        other_indices = miss_indices[~is_plain]
        words = [distinct_words.take(plain_indices), distinct_words.take(other_indices)]
        ids = [self._each_plain(words[0]), self._each(words[1])]
        new_entries = pa.table(
            {"word": pa.chunked_array(words), "ids": pa.chunked_array(ids)}
        )
        self._known = (
            pa.concat_tables([self._known, new_entries])
            if len(miss_indices)
            else self._known
        )
        order = np.empty(len(distinct_words), np.int64)
        order[np.concatenate([hit_indices, plain_indices, other_indices])] = np.arange(
            len(distinct_words)
        )
        return pa.concat_arrays([*cached_ids.chunks, *ids]).take(order)

    def _each_plain(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode plain words like `_each`, but in batches and without unneeded pipeline steps."""
        encoded_batches = (
            _encode_text(self._bare, b" ".join(batch))
            for batch in batched(words.to_pylist(), 200)
        )
        ids = np.fromiter(chain.from_iterable(encoded_batches), np.int32)
        return to_list_array(
            np.diff(np.flatnonzero(np.isin(ids, self._word_ends)), prepend=-1), ids
        )


@resident
def _create_encoder(encoding: Encoding) -> _TextEncoder:
    config = json.loads(encoding.definition)
    supports_word_cache = (
        config["normalizer"] == {"type": "Sequence", "normalizers": _WORD_NORMALIZERS}
        and config["pre_tokenizer"]
        == {"type": "Sequence", "pretokenizers": _WORD_PRE_TOKENIZERS}
        and config["model"].get("end_of_word_suffix") == "</w>"
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            for token in config["added_tokens"]
        )
    )
    return _WordEncoder(encoding) if supports_word_cache else _TextEncoder(encoding)


def _encode_text(tokenizer: Tokenizer, text: bytes) -> list[int]:
    texts = [text.decode(errors="replace")]
    return tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids


def _pre_tokenize(words: Words) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return normalized pre-tokens and the offset at which each text's pre-tokens start.

    A leading capital is lowercased unless a combining accent may follow, and trailing punctuation
    after a letter is split off. This gives fewer distinct words without changing the token ids.
    """
    data = words.data.copy()
    starts = words.begins
    ends = words.ends
    data[starts[(data[starts] - ord("A") < 26) & (data[starts + 1] < 0x80)]] |= 0x20
    is_punctuation = np.isin(np.arange(256), list(b".,;:!?"))
    split_indices = np.flatnonzero(
        is_punctuation[data[ends - 1]] & (data[ends - 2] - ord("a") < 26)
    )
    split_offsets = ends[split_indices] - 1
    pre_tokens = spans_to_binary_array(
        data,
        np.insert(starts, split_indices + 1, split_offsets),
        np.insert(ends, split_indices, split_offsets),
    )
    return pre_tokens, words.bounds + np.searchsorted(split_indices, words.bounds)
