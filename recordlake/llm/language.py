"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Spherical
k-means clusters each language, so that different scripts or registers get their own centroids.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, xxhash64

from recordlake.llm.arrays import segment_bounds, count_per_segment
from recordlake.llm.documents import select_id_and_text, text_hash, join_findings
from recordlake.llm.tasks import (
    Columns,
    map_groups,
    map_text_batches,
    split_batches,
    sum_partitions,
)
from recordlake.runtime.scratch import Scratch

UNDETERMINED = "und"

_MAX_NGRAM_ORDER = 3
_FEATURE_BITS = 14
_NUM_FEATURES = 1 << _FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)

_BATCH_LIMITS = {"max_bytes": 1 << 17, "max_rows": 64}
_KMEANS_ITERATIONS = 10

# Scores are compared between texts of similar length: bucket k holds texts of about 2 ** k letters.
_NUM_LENGTH_BUCKETS = 32

_PREDICTION_SCHEMA = (
    "doc_id bigint, nearest string, score double, rejected boolean, language string"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model in which row i of `centroids` and `usual_scores` belongs to `languages[i]`.

    `usual_scores` holds the median cosine similarity of the language's training texts for each
    length bucket.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    usual_scores: np.ndarray


def fit_language_model(
    labelled_df: DataFrame,
    texts_per_language: int = 1000,
    centroids_per_language: int = 4,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, skipping rows with a null in either or with no letters.

    Training uses a bounded sample: for each language, roughly `texts_per_language` distinct,
    untruncated texts with the smallest hashes. Each language is clustered in its own task.
    """

    def count_doc_frequencies(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        batch_counts = (
            count_ngrams(batch["text"])[0]
            for batch in split_batches(batches, **_BATCH_LIMITS)
        )
        return sum(
            (np.count_nonzero(counts, axis=0) for counts in batch_counts),
            np.zeros(_NUM_FEATURES),
        )

    def fit_centroids(batch: pa.RecordBatch) -> Columns:
        sorted_chunks = split_batches([batch.sort_by("text_hash")], **_BATCH_LIMITS)
        chunk_features = (_tfidf_vectors(chunk["text"], idf) for chunk in sorted_chunks)
        vectors, letter_counts = map(np.concatenate, zip(*chunk_features))
        centroids = _spherical_kmeans(vectors, centroids_per_language)
        median_scores = _medians_by_length(
            (vectors @ centroids.T).max(axis=1), letter_counts
        )
        count = len(centroids)
        return {
            "lang": batch["lang"][:count],
            "centroid": list(centroids),
            "usual": [median_scores] * count,
        }

    with Scratch(labelled_df.sparkSession) as scratch:
        sample_df = _sample_per_language(labelled_df, texts_per_language, scratch)
        doc_frequencies = sum_partitions(
            sample_df, count_doc_frequencies, _NUM_FEATURES
        )
        idf = (1 + np.log((1 + sample_df.count()) / (1 + doc_frequencies))).astype(
            np.float32
        )
        schema = "lang string, centroid array<float>, usual array<double>"
        grouped_df = sample_df.withColumn("group", xxhash64("lang"))
        centroid_table = (
            map_groups(grouped_df, ["group"], fit_centroids, schema)
            .toArrow()
            .sort_by("lang")
        )

    def column_to_matrix(name: str, width: int) -> np.ndarray:
        return (
            centroid_table[name]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, width)
        )

    centroids = column_to_matrix("centroid", _NUM_FEATURES)
    usual_scores = column_to_matrix("usual", _NUM_LENGTH_BUCKETS)
    return LanguageModel(
        idf, centroid_table["lang"].to_pylist(), centroids, usual_scores
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = 0.5
) -> DataFrame:
    """Predict each row's language using only its full `text`.

    Returns `doc_id`, `nearest`, `score`, `rejected` and `language`. `nearest` is the language of
    the closest centroid, with ties broken by name, and `score` is the cosine similarity to that
    centroid. A text is `rejected` if its score is at most `tolerance` times the median training
    score for that language and length. `language` is `nearest`, or `und` if rejected.

    A text that is null or has no letters is rejected with `nearest` set to `und` and a score of 0,
    as is every text if the model has no languages. Null and duplicate ids pass through unchanged.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> Columns:
        local_model: LanguageModel = broadcast_model.value
        vectors, letter_counts = _tfidf_vectors(batch["text"], local_model.idf)
        # Append a column with the lowest possible similarity to represent an undetermined language.
        similarities = np.pad(vectors @ local_model.centroids.T, ((0, 0), (0, 1)))
        nearest_indices = np.where(
            letter_counts > 0, similarities.argmax(axis=1), len(local_model.languages)
        )
        scores = np.clip(similarities.max(axis=1).astype(np.float64).round(5), 0, 1)
        median_scores = np.pad(local_model.usual_scores, ((0, 1), (0, 0)))[
            nearest_indices, _length_bucket(letter_counts)
        ]
        is_rejected = scores <= tolerance * median_scores
        nearest_languages = np.array([*local_model.languages, UNDETERMINED], object)[
            nearest_indices
        ]
        return {
            "doc_id": batch["doc_id"],
            "nearest": nearest_languages,
            "score": scores,
            "rejected": is_rejected,
            "language": np.where(is_rejected, UNDETERMINED, nearest_languages),
        }

    return map_text_batches(
        select_id_and_text(docs), predict, _PREDICTION_SCHEMA, **_BATCH_LIMITS
    )


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-gram counts and the letter count of each text.

    N-grams are extracted within lower-cased words, each padded with a space on both sides.
    """
    raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    padded_texts = [
        f" {raw_text.decode(errors='replace').lower()} " for raw_text in raw_texts
    ]
    lengths = np.array(list(map(len, padded_texts)))
    code_points = _letter_codes().take(
        np.frombuffer("".join(padded_texts).encode("utf-32-le"), np.uint32)
    )
    is_letter = code_points > 0
    row_offsets = (
        np.repeat(np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, lengths) + 1
    )

    flat_indices = []
    hashes = np.ones(len(code_points), np.uint32)
    within_word = np.ones(len(code_points), bool)
    for order in range(1, _MAX_NGRAM_ORDER + 1):
        num_ngrams = len(code_points) - order + 1
        hashes = (hashes[:num_ngrams] + code_points[order - 1 :]) * _HASH_MULTIPLIER
        if order > 2:
            is_valid = within_word = (
                within_word[:num_ngrams] & is_letter[order - 2 : -1]
            )
        else:
            is_valid = is_letter[:num_ngrams] | is_letter[order - 1 :]
        # N-grams that are not within a word map to index 0, which is dropped below.
        flat_indices.append(
            (row_offsets[:num_ngrams] + (hashes >> 32 - _FEATURE_BITS)) * is_valid
        )
    counts = np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _NUM_FEATURES + 1
    )
    return counts[1:].reshape(-1, _NUM_FEATURES), count_per_segment(
        is_letter, segment_bounds(lengths)
    )


def _sample_per_language(
    labelled_df: DataFrame, texts_per_language: int, scratch: Scratch
) -> DataFrame:
    """Sample each language's lowest hash bins until `texts_per_language` texts are covered.

    Each bin is 4% wider than the previous one, so the sample can exceed the target by about 4%.
    """
    valid_df = labelled_df.select(
        *(col(name).cast("string") for name in ("lang", "text")), text_hash()
    )
    valid_df = valid_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    binned_df = valid_df.withColumn(
        "bin", floor(16 * log2(col("text_hash") + 2.0**63 + 1))
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy("bin")
    ) - col("count")
    histogram_df = binned_df.drop("text").distinct().groupBy("lang", "bin").count()
    lowest_bins_df = histogram_df.withColumn("before", preceding_count).filter(
        col("before") < texts_per_language
    )
    bins_df = scratch.table(lowest_bins_df.select("lang", "bin"))
    return scratch.table(
        join_findings(binned_df, bins_df, bins_df.columns, "left_semi").distinct()
    )


@cache
def _letter_codes() -> np.ndarray:
    """Return a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return code_points * np.strings.isalpha(code_points.view("U1"))


def _tfidf_vectors(texts: pa.Array, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ngram_counts, letter_counts = count_ngrams(texts)
    weights = np.sqrt(ngram_counts, dtype=np.float32)
    weights *= idf
    return _normalise_rows(weights), letter_counts


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    matrix *= 1 / np.sqrt(np.maximum(np.vecdot(matrix, matrix), 1e-12))[:, None]
    return matrix


def _spherical_kmeans(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return up to `num_clusters` unit-length centroids, dropping clusters that become empty."""
    labels = np.arange(len(vectors)) % num_clusters
    for _ in range(_KMEANS_ITERATIONS):
        membership = np.unique(labels)[:, None] == labels
        centroids = _normalise_rows(membership.astype(np.float32) @ vectors)
        labels = (vectors @ centroids.T).argmax(axis=1)
    return centroids


def _length_bucket(letter_counts: np.ndarray) -> np.ndarray:
    return np.log2(np.maximum(letter_counts, 1)).astype(np.int64)


def _medians_by_length(scores: np.ndarray, letter_counts: np.ndarray) -> np.ndarray:
    """Return the median score per length bucket, interpolating empty buckets.

    Buckets below the shortest observed length are interpolated toward zero.
    """
    buckets = _length_bucket(letter_counts)
    observed_buckets = np.unique(buckets)
    medians = [np.median(scores[buckets == bucket]) for bucket in observed_buckets]
    return np.interp(
        np.arange(_NUM_LENGTH_BUCKETS), [-1, *observed_buckets], [0, *medians]
    )
