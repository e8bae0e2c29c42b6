"""Score documents by masked language model pseudo-log-likelihood (Salazar et al., 2020).

A `WindowNetwork` predicts a word's symbol from its left and right context, and is trained with
every word in the corpus as a target. When several words map to one symbol, its probability is split
in proportion to their exact counts. Every word therefore has a probability, including unseen words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    lit,
    ln,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from recordlake.llm.arrays import to_list_array
from recordlake.llm.documents import (
    select_id_and_text,
    materialize_shared,
    shuffles_released,
)
from recordlake.llm.tasks import (
    Columns,
    map_text_batches,
    split_batches,
    sum_partitions,
)
from recordlake.llm.vocabulary import (
    UNSEEN_COUNT,
    CountCache,
    Vocabulary,
    count_words,
    hash_words,
)
from recordlake.llm.window_network import WindowNetwork
from recordlake.llm.words import Words
from recordlake.operators.keys import lookup_join

_FIRST_BATCH_WORDS = 32
_WORDS_PER_PASS = 4096

_PARTIAL_SCORES_SCHEMA = (
    "doc_id bigint, n_words bigint, log_likelihood double, uncached array<bigint>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each epoch covers every word in the corpus, in `stages` equal shards.

    In each stage, every task updates a local copy of the weights with AdaGrad. The copies are then
    averaged, weighted by the number of words processed. An undertrained copy would dilute the
    average, so partitions are coalesced until each has `task_words` words. The batch size starts
    small and ramps up to `batch_words`, so a task takes many steps even on a small input.
    """

    epochs: int = 1
    stages: int = 4
    task_words: int = 250_000
    batch_words: int = 4096
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class Predictor:
    """A network with its vocabulary and weights."""

    vocabulary: Vocabulary
    network: WindowNetwork
    weights: np.ndarray

    def contexts(self, words: Words, symbols: np.ndarray) -> np.ndarray:
        """Return the symbols in each word's context window."""
        radius = self.network.reach
        positions = np.arange(len(words)) + radius * (words.text_of + 1)
        total_padding = radius * (len(words.counts) + 1)
        padded = np.full(len(words) + total_padding, self.network.symbols, np.int32)
        padded[positions] = symbols
        return np.column_stack(
            [
                padded[positions + offset]
                for offset in range(-radius, radius + 1)
                if offset
            ]
        )


@dataclass(frozen=True)
class MaskedModel:
    """A symbol predictor and the `count_words` table used to derive per-word probabilities."""

    predictor: Predictor
    counts: DataFrame


def fit_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    training: TrainingConfig = TrainingConfig(),
    min_count: int | None = None,
) -> MaskedModel:
    """Count words and train the model on the `text` of all rows, without deduplication.

    The network is sized to the `Vocabulary` built with `min_count`. Text is split on ASCII
    whitespace, preserving case and punctuation. If there are no words, as with empty input, the
    model is close to uniform. Other columns are not read.
    """
    texts = docs.select(col("text").cast("string"))
    with shuffles_released(docs.sparkSession):
        counts = count_words(texts)
        vocabulary = Vocabulary.of(counts, min_count)
        class_size = math.isqrt(len(vocabulary.counts) - 1) + 1
        network = replace(
            network,
            classes=math.ceil(len(vocabulary.counts) / class_size),
            members=class_size,
        )
        padding_counts = np.full(network.symbols - len(vocabulary.counts), UNSEEN_COUNT)
        weights = network.initial_weights(
            np.append(vocabulary.counts, padding_counts), training.seed
        )

        predictor = Predictor(vocabulary, network, weights)
        num_partitions = max(
            int(vocabulary.counts.sum()) // (training.stages * training.task_words), 1
        )
        shard_id = pmod(xxhash64("text"), lit(training.stages))
        for stage in range(training.epochs * training.stages):
            shard = texts.filter(shard_id == stage % training.stages).coalesce(
                num_partitions
            )
            predictor = replace(
                predictor, weights=_train_stage(shard, predictor, training, stage)
            )
    return MaskedModel(predictor, counts)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_words`, `log_likelihood` and `perplexity` for each row.

    The log likelihood is the sum of each word's natural log probability when only that word is
    masked. Perplexity is per word; lower values mean the text is closer to the training corpus.
    Null texts and texts with no words get a log likelihood of 0 and a null perplexity. Null and
    duplicate ids pass through. Other columns are not read, and empty input gives an empty result.
    """
    sc = docs.sparkSession.sparkContext
    broadcast_model = sc.broadcast((model.predictor, CountCache.of(model.counts)))

    def score_batch(batch: pa.RecordBatch) -> Columns:
        """Compute partial log likelihoods, excluding the log counts of `uncached` words."""
        _reuse_freed_memory()
        (predictor, cache), words = broadcast_model.value, Words(batch["text"])
        word_hashes = hash_words(words)
        symbols, is_shared = predictor.vocabulary.symbols(word_hashes)
        contexts = predictor.contexts(words, symbols)
        log_probs = np.zeros(len(words))
        for begin in range(0, len(words), _WORDS_PER_PASS):
            word_slice = slice(begin, begin + _WORDS_PER_PASS)
            log_probs[word_slice] = predictor.network.log_probabilities(
                predictor.weights, contexts[word_slice], symbols[word_slice]
            )
        shared_idx = np.flatnonzero(is_shared)
        is_cached, log_counts = cache.find(word_hashes[shared_idx])
        log_probs[shared_idx] += (
            log_counts - np.log(predictor.vocabulary.counts)[symbols[shared_idx]]
        )
        uncached_idx = shared_idx[~is_cached]
        return {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "log_likelihood": np.bincount(words.text_of, log_probs, batch.num_rows),
            "uncached": to_list_array(
                np.diff(np.searchsorted(uncached_idx, words.bounds)),
                word_hashes[uncached_idx],
            ),
        }

    partial_scores = map_text_batches(
        select_id_and_text(docs), score_batch, _PARTIAL_SCORES_SCHEMA
    )
    partial_scores = materialize_shared(
        partial_scores.withColumn("row", monotonically_increasing_id()), "scores"
    )
    uncached_words = partial_scores.select("row", explode("uncached").alias("word"))
    log_count = ln(coalesce("count", lit(UNSEEN_COUNT))).alias("log_likelihood")
    uncached_scores = lookup_join(uncached_words, model.counts, ["word"]).select(
        "row", log_count
    )
    return (
        partial_scores.drop("uncached")
        .unionByName(
            uncached_scores.filter("log_likelihood != 0"), allowMissingColumns=True
        )
        .groupBy("row")
        .agg(
            *(F.max(name).alias(name) for name in ("doc_id", "n_words")),
            F.sum("log_likelihood").alias("log_likelihood"),
        )
        .withColumn("perplexity", exp(-try_divide("log_likelihood", "n_words")))
        .drop("row")
    )


def _train_stage(
    texts: DataFrame, predictor: Predictor, training: TrainingConfig, stage: int
) -> np.ndarray:
    """Run one training stage on `texts` and return the updated weights."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        _reuse_freed_memory()
        weights = predictor.weights.copy()
        grad_sq_sum = np.ones_like(predictor.weights)
        words_seen = 0
        gradient, buffer = np.empty((2, len(weights)), weights.dtype)
        rng = np.random.default_rng([training.seed, stage])
        for batch in split_batches(batches):
            words = Words(batch["text"])
            targets, _ = predictor.vocabulary.symbols(hash_words(words))
            contexts = predictor.contexts(words, targets)
            remaining_idx = rng.permutation(len(words))
            while len(remaining_idx):
                minibatch_size = min(
                    _FIRST_BATCH_WORDS + words_seen // 64, training.batch_words
                )
                minibatch_idx = remaining_idx[:minibatch_size]
                remaining_idx = remaining_idx[minibatch_size:]
                words_seen += len(minibatch_idx)
                examples = contexts.take(minibatch_idx, axis=0), targets[minibatch_idx]
                predictor.network.log_probabilities(weights, *examples, gradient)
                grad_sq_sum += np.square(gradient, buffer)
                gradient /= np.sqrt(grad_sq_sum, buffer)
                weights += np.multiply(gradient, training.learning_rate, gradient)
        return np.append(weights, 1.0) * words_seen

    weighted_sum = sum_partitions(texts, train_partition, len(predictor.weights) + 1)
    return (
        (weighted_sum[:-1] / weighted_sum[-1]).astype(np.float32)
        if weighted_sum[-1]
        else predictor.weights
    )


def _reuse_freed_memory() -> None:
    """Make the C allocator reuse memory between batches instead of returning it to the OS.

    Its trim threshold is twice the size of the largest block freed so far.
    """
    np.empty(16 << 20, np.uint8)
