"""Topic clustering of descriptions, for browsing unclassified records.

Descriptions are clustered with k-means on bag-of-words vectors. Without weighting, clusters would
form around shared boilerplate, so words are downweighted by how widely they are spread across the
weakness types of classified records. Words found only in unclassified records keep their weight
and can form new topics. Feature hashing into a fixed number of buckets includes every word while
bounding the size of the centroids.
"""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    get,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    struct,
    transform,
    unwrap_udt,
    when,
    xxhash64,
)

from recordlake.functions.expressions import collection_literal
from recordlake.functions.packed import pack, unpack
from recordlake.models.terms import words
from recordlake.runtime.scratch import Scratch, materialize_parquet

_WORDS_PER_TOPIC = 6
_NUM_HASH_BUCKETS = 1 << 15

# Document frequency at which a word gets half weight: class purity is unreliable for rare words.
_HALF_WEIGHT_ROWS = 10


def find_topics(
    df: DataFrame, path: str, topic_count: int = 40, seed: int = 1
) -> DataFrame:
    """Write topic assignments to a new `path` and return them with topic summaries.

    Each row has the record's `topic_id`, the `topic_words`, the record's first `weakness_id`, the
    topic's most common weakness (`topic_weakness`) and the fraction of the topic's classified
    records with that weakness (`weakness_share`). Descriptions with no words get a null topic.
    """
    tokenized_df = df.select(
        "cve_id",
        get(unpack("cwe_ids_all"), 0).alias("weakness_id"),
        words("description_en").alias("words"),
    )
    buckets = _compute_bucket_weights(tokenized_df)
    with Scratch(df.sparkSession) as scratch:
        clustered_df, topic_words = (
            tokenized_df.withColumn("topic_id", lit(None).cast("int")),
            [],
        )
        if buckets:
            features_df = scratch.table(_with_feature_vectors(tokenized_df, buckets))
            vocabulary = [bucket.word for bucket in buckets]
            clustered_df, topic_words = _cluster_topics(
                features_df, vocabulary, topic_count, seed
            )
        assignments_df = materialize_parquet(
            clustered_df.select("cve_id", "topic_id", "weakness_id"), path
        )

    counts_df = assignments_df.dropna().groupBy("topic_id", "weakness_id").count()
    top_weakness_df = counts_df.groupBy("topic_id").agg(
        min_by("weakness_id", struct(-col("count"), "weakness_id")).alias(
            "topic_weakness"
        ),
        (F.max("count") / F.sum("count")).alias("weakness_share"),
    )
    label = pack(
        get(collection_literal(topic_words, "array<array<string>>"), col("topic_id"))
    )
    # There is one top weakness per topic, so at most `topic_count` rows are broadcast.
    return assignments_df.join(broadcast(top_weakness_df), "topic_id", "left").select(
        *("cve_id", "topic_id", label.alias("topic_words")),
        *("weakness_id", "topic_weakness", "weakness_share"),
    )


def _hash_bucket(word: Column) -> Column:
    return pmod(xxhash64(word), lit(_NUM_HASH_BUCKETS)).cast("string")


def _compute_bucket_weights(tokenized_df: DataFrame) -> list[Row]:
    """Return each non-empty hash bucket with its most frequent `word` and a class-purity `weight`."""
    occurrences_df = tokenized_df.select("weakness_id", explode("words").alias("word"))
    classified_count = when(col("weakness_id").isNotNull(), col("count")).otherwise(0)
    purity = (F.max(classified_count) + 1) / (F.sum(classified_count) + 1)
    doc_freq = F.sum("count")
    word_weights_df = (
        occurrences_df.groupBy("word", "weakness_id")
        .count()
        .groupBy("word")
        .agg(
            doc_freq.alias("rows"),
            (purity**2 * doc_freq / (doc_freq + _HALF_WEIGHT_ROWS)).alias("weight"),
        )
    )
    bucket_weights_df = word_weights_df.groupBy(
        _hash_bucket(col("word")).alias("cell")
    ).agg(
        max_by("word", struct("rows", "word")).alias("word"),
        (F.sum(col("rows") * col("weight")) / F.sum("rows")).alias("weight"),
    )
    return sorted(bucket_weights_df.collect(), key=lambda bucket: bucket.word)


def _with_feature_vectors(tokenized_df: DataFrame, buckets: list[Row]) -> DataFrame:
    """Replace `words` with `features`, an L2-normalized vector of weighted hash bucket counts."""
    bucket_ids = [bucket.cell for bucket in buckets]
    weights = Vectors.dense([bucket.weight for bucket in buckets])
    stages = [
        CountVectorizerModel.from_vocabulary(
            bucket_ids, inputCol="words", outputCol="present"
        ),
        ElementwiseProduct(
            scalingVec=weights, inputCol="present", outputCol="weighted"
        ),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
    hashed_df = tokenized_df.withColumn("words", transform("words", _hash_bucket))
    return (
        PipelineModel(stages).transform(hashed_df).drop("words", "present", "weighted")
    )


def _cluster_topics(
    features_df: DataFrame, vocabulary: list[str], topic_count: int, seed: int
) -> tuple[DataFrame, list[list[str]]]:
    """Run k-means and return the rows with `topic_id` added, along with each topic's top words."""
    has_words = size(unwrap_udt("features")["values"]) > 0
    model = KMeans(k=topic_count, seed=seed, maxIter=10, tol=0.01).fit(
        features_df.filter(has_words)
    )

    def get_top_words(centroid: np.ndarray) -> list[str]:
        top_indices = np.argsort(-centroid, kind="stable")[:_WORDS_PER_TOPIC]
        return [vocabulary[i] for i in top_indices if centroid[i] > centroid.max() / 10]

    clustered_df = model.transform(features_df)
    topic_id = when(has_words, col("prediction"))
    return clustered_df.withColumn("topic_id", topic_id), list(
        map(get_top_words, model.clusterCenters())
    )
