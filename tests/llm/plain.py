"""Brute-force reference implementations of the operators in plain Python."""

import hashlib
import html
import os
import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache

from tokenizers import Tokenizer


def split_words(
    text: str | None, pattern: str = r"[^\x20\x09-\x0D]+", fold: bool = True
) -> list[str]:
    text = text or ""
    return re.findall(pattern, text.encode().lower().decode() if fold else text)


def word_ngrams(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def token_ids(text: str | None, name: str = "word_bpe_49k.json") -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]


def crc32(ids: list[int]) -> int:
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def base_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    words = split_words(text, fold=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = word_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def compute_overlaps(
    texts: list[str | None], items: list[tuple[int, str | None]]
) -> list[tuple]:
    """Return each text's word count, matched word and item counts, and hash of matched item IDs."""
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := split_words(text, pattern):
            for ngram in word_ngrams(words, min(10, len(words))):
                item_ids_by_ngram[ngram].add(str(item_id))
    ngram_sizes = set(map(len, item_ids_by_ngram))
    overlaps = []
    for text in texts:
        words = split_words(text, pattern)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(word_ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        digest = hashlib.sha256(",".join(sorted(matched_ids)).encode()).hexdigest()
        overlaps.append((len(words), len(matched_positions), len(matched_ids), digest))
    return overlaps


def shingle_set(text: str | None, shingle_size: int) -> frozenset:
    words = split_words(text)
    return frozenset(word_ngrams(words, min(shingle_size, len(words))) if words else ())


def find_connected_components(
    texts: dict[int, str | None], shingle_size: int, threshold_percent: int
) -> dict[int, tuple[int, int]]:
    """Map each ID to its shingle count and its component's minimum ID, using all-pairs Jaccard."""
    shingle_sets = {
        doc_id: shingle_set(text, shingle_size)
        for doc_id, text in sorted(texts.items())
    }
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():

        for other_id, shared_count in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            is_similar = 100 * shared_count >= threshold_percent * (
                len(shingles) + len(shingle_sets[other_id]) - shared_count
            )
            if is_similar and components[other_id] is not components[doc_id]:
                merged = components[other_id] | components[doc_id]
                components.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return {
        doc_id: (len(shingle_sets[doc_id]), min(component))
        for doc_id, component in components.items()
    }


def find_exact_duplicate_positions(
    texts: dict[int, str | None], window_size: int = 50
) -> dict[int, set[int]]:
    """Map each ID to the word positions in windows that also occur in a lower-ID document."""
    seen, positions_by_id = set(), {}
    for doc_id, text in sorted(texts.items()):
        window_hashes = list(map(hash, word_ngrams(split_words(text), window_size)))
        positions_by_id[doc_id] = {
            start + offset
            for start, window_hash in enumerate(window_hashes)
            if window_hash in seen
            for offset in range(window_size)
        }
        seen.update(window_hashes)
    return positions_by_id


def find_near_duplicate_positions(
    texts: dict[int, str | None], window_size: int = 50
) -> dict[int, set[int]]:
    """Like `find_exact_duplicate_positions`, but for near-duplicate windows.

    Windows match if they have the same first and last shingles and a Jaccard similarity >= 0.8.
    """
    seen, positions_by_id = defaultdict(set), {}
    for doc_id, text in sorted(texts.items()):
        windows = word_ngrams(word_ngrams(split_words(text), 5), window_size - 4)
        keyed_shingle_sets = [
            ((window[0], window[-1]), frozenset(window)) for window in windows
        ]
        positions_by_id[doc_id] = {
            start + offset
            for start, (endpoints, shingles) in enumerate(keyed_shingle_sets)
            if any(
                5 * len(shingles & other) >= 4 * len(shingles | other)
                for other in seen[endpoints]
            )
            for offset in range(window_size)
        }
        for endpoints, shingles in keyed_shingle_sets:
            seen[endpoints].add(shingles)
    return positions_by_id


def extract_article_text(page_html: str | None) -> str:
    """Extract the text from a page with a single `<article>` holding a headline and paragraphs."""
    article_match = re.search(r"<article>(.*)</article>", page_html or "", re.DOTALL)
    blocks = re.split(r"</?(?:p|h1|br)>", article_match[1] if article_match else "")
    lines = (
        " ".join(html.unescape(re.sub(r"</?b>", "", block)).split()) for block in blocks
    )
    return "\n".join(filter(None, lines))
