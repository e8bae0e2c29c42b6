"""Select the documents most similar to a target corpus using importance resampling.

A document's importance weight is the log probability ratio of its hashed n-grams under the target
and corpus distributions. Adding Gumbel noise and taking the top scores samples without replacement
in proportion to that ratio (Xie et al., 2023).

Web text contains many duplicate lines, so texts are split on newlines and each distinct line is
featurized once. Its features are counted once per occurrence, and its weight is reused by every
document containing it. The few n-grams that span a newline are extracted and added per document.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    broadcast,
    col,
    concat_ws,
    conv,
    count,
    desc,
    explode,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from recordlake.llm.documents import select_id_and_text, shuffles_released
from recordlake.llm.hashed_ngrams import HashedNgrams
from recordlake.llm.tasks import (
    Columns,
    map_text_batches,
    split_batches,
    sum_partitions,
)
from recordlake.operators.ordering import with_row_number
from recordlake.runtime.scratch import Scratch

# Log weights are stored as fixed-point integers so that sums do not depend on summation order.
WEIGHT_SCALE = 1000

# A line is frequent if it accounts for more than 1 in N lines, so at most N lines are frequent.
_FREQUENT_ONE_IN = 10_000

_LINE_KEY_TYPE = "struct<high: bigint, low: bigint>"


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_words: int = 20,
    seed: int = 42,
    ngrams: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Score every row of `docs` against the texts in `target` and select a weighted sample.

    Returns `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank`. Samples `percent` of
    the rows with at least `min_words` words, rounded down. Sampled rows are ranked from 1 by
    descending score, then by id (nulls last), then by word count. Other rows have a null rank.

    Null or empty texts have no features and a weight of 0. Long texts are not truncated. Rows with
    the same id get the same noise, and duplicate rows are counted and ranked separately. Other
    columns are not read. An empty `docs` returns no rows, and an empty `target` is treated as a
    uniform distribution over the buckets.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        with shuffles_released(spark):
            weighted_df = _compute_importance_weights(
                select_id_and_text(docs), target, ngrams, scratch
            )
            scored_df = scratch.table(
                weighted_df.withColumn("score", col("weight") + _gumbel_noise(seed))
            )
        too_short = col("n_words") < min_words
        sample_size = percent * scored_df.filter(~too_short).count() // 100
        sort_columns = [
            too_short,
            desc("score"),
            asc_nulls_last("doc_id"),
            "n_words",
            "row",
        ]
        rank = when(col("rank") <= sample_size, col("rank"))
        return (
            with_row_number(scored_df, "rank", sort_columns)
            .withColumn("rank", rank)
            .drop("row")
        )


def featurize_distinct_lines(texts_df: DataFrame, ngrams: HashedNgrams) -> DataFrame:
    """Return the hash `key`, `occurrences` count and feature `bag` of each distinct line."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        return dict(zip(batch.column_names, batch.columns)) | {
            "bag": ngrams.bags(batch["line"])
        }

    lines_df = texts_df.select(explode(_non_empty_lines()).alias("line"))
    counts_df = lines_df.groupBy("line").agg(count("*").alias("occurrences"))
    schema = f"key {_LINE_KEY_TYPE}, occurrences bigint, bag binary"
    return map_text_batches(
        counts_df.withColumn("key", _line_key(col("line"))), featurize_batch, schema
    )


def compute_bucket_log_ratios(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's add-one smoothed log probability ratio, scaled by `WEIGHT_SCALE`."""
    corpus_total = corpus.sum() + len(corpus)
    target_total = target.sum() + len(target)
    ratios = (target + 1) * corpus_total / ((corpus + 1) * target_total)
    return np.array([math.floor(WEIGHT_SCALE * math.log(ratio)) for ratio in ratios])


def _compute_importance_weights(
    texts_df: DataFrame, target: DataFrame, ngrams: HashedNgrams, scratch: Scratch
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_features` and `weight` per row, keyed by a unique `row` id."""
    lines_df = scratch.table(featurize_distinct_lines(texts_df, ngrams))
    doc_lines_df = scratch.table(_split_into_line_keys(texts_df, ngrams))
    corpus_bags_df = lines_df.select("bag", "occurrences").union(
        doc_lines_df.select("bag", lit(1))
    )
    target_bags_df = map_text_batches(
        target.select(col("text").cast("string")),
        lambda batch: {"bag": ngrams.bags(batch["text"])},
        "bag binary",
    ).withColumn("occurrences", lit(1))
    log_ratios = compute_bucket_log_ratios(
        _count_buckets(corpus_bags_df, ngrams), _count_buckets(target_bags_df, ngrams)
    )

    def add_weights(batch: pa.RecordBatch) -> Columns:
        new_columns = {
            "n_features": ngrams.sizes(batch["bag"]),
            "weight": ngrams.sums(batch["bag"], log_ratios),
        }
        return dict(zip(batch.column_names, batch.columns)) | new_columns

    weight_fields = "n_features bigint, weight bigint"
    line_weights_df = scratch.table(
        map_text_batches(
            lines_df,
            add_weights,
            f"key {_LINE_KEY_TYPE}, occurrences bigint, {weight_fields}",
        )
    )
    schema = f"row bigint, doc_id bigint, n_words bigint, {weight_fields}"
    cross_line_df = map_text_batches(doc_lines_df.drop("keys"), add_weights, schema)
    within_line_df = _join_line_weights(
        doc_lines_df.select("row", explode("keys").alias("key")), line_weights_df
    )
    return (
        cross_line_df.unionByName(within_line_df, allowMissingColumns=True)
        .groupBy("row")
        .agg(
            *(F.max(name).alias(name) for name in ("doc_id", "n_words")),
            *(F.sum(name).alias(name) for name in ("n_features", "weight")),
        )
    )


def _split_into_line_keys(texts_df: DataFrame, ngrams: HashedNgrams) -> DataFrame:
    """Represent each text as its line `keys` and a `bag` of the features that span lines."""

    def featurize_batch(batch: pa.RecordBatch) -> Columns:
        words = ngrams.words(batch["text"])
        new_columns = {"n_words": words.counts, "bag": ngrams.bags_across_lines(words)}
        return dict(zip(batch.column_names, batch.columns)) | new_columns

    keyed_df = texts_df.withColumn("keys", transform(_non_empty_lines(), _line_key))
    schema = f"doc_id bigint, n_words bigint, keys array<{_LINE_KEY_TYPE}>, bag binary"
    return map_text_batches(keyed_df, featurize_batch, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _join_line_weights(occurrences_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the `row` of each line occurrence, joined to that line's `n_features` and `weight`.

    The few frequent lines are broadcast to avoid key skew in the shuffle join.
    """
    total = lines.agg(F.sum("occurrences")).first()[0] or 0
    is_frequent = col("occurrences") > total // _FREQUENT_ONE_IN
    frequent_df = broadcast(lines.filter(is_frequent))
    infrequent_joined_df = occurrences_df.join(frequent_df, "key", "left_anti").join(
        lines.filter(~is_frequent), "key"
    )
    return (
        occurrences_df.join(frequent_df, "key")
        .union(infrequent_joined_df)
        .select("row", "n_features", "weight")
    )


def _count_buckets(bags_df: DataFrame, ngrams: HashedNgrams) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(ngrams.buckets)
        for batch in split_batches(batches):
            counts += ngrams.counts(batch["bag"], batch["occurrences"].to_numpy())
        return counts

    return sum_partitions(
        bags_df.select("bag", "occurrences"), count_partition, ngrams.buckets
    )


def _gumbel_noise(seed: int) -> Column:
    """Return Gumbel noise scaled by `WEIGHT_SCALE`, from the first 32 bits of SHA-256(seed:id)."""
    digest = sha2(concat_ws(":", lit(str(seed)), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(
        1 << 32
    )
    return floor(-WEIGHT_SCALE * ln(-ln(uniform)))


def _non_empty_lines() -> Column:
    return array_remove(split("text", "\n"), "")


def _line_key(line: Column) -> Column:
    """Hash a line to a 128-bit join key, since 64-bit hashes would collide on a large corpus."""
    return struct(xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low"))
