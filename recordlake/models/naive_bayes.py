"""Naive Bayes backed by count tables, with no cap on the number of terms or labels."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    isnotnull,
    lit,
    log,
    log1p,
    posexplode,
    size,
    struct,
    transform,
)

from recordlake.operators.keys import lookup_join
from recordlake.runtime.bulk_files import ship_module_to_executors
from recordlake.runtime.scratch import Scratch

ship_module_to_executors(__name__)

# The terms table holds a weight for each label a term occurred with (`votes`). The labels table
# holds each label's log prior and the log probability of a term never seen with that label.
_TERMS_SCHEMA = (
    "term string, votes array<struct<guess: string, weight: decimal(18, 9)>>"
)
_LABELS_SCHEMA = "guess string, log_prior double, log_unseen double"

# A term is common if it has more than `_FEW_VOTES` labels. The most common terms are broadcast as
# a size-limited matrix and the rest are joined. These settings do not affect results.
_FEW_VOTES = 16
_MAX_COMMON_TERMS = 1 << 14
_MAX_CELLS = 1 << 22
_ROWS_PER_BATCH = 128
# Weights are summed as fixed-point integers, so totals are exact regardless of order.
_WEIGHT_SCALE = 10**9


def fit(training: DataFrame, path: str, smoothing: float = 0.1) -> None:
    """Fit a model on rows of `label` and distinct `terms`, and save it to a new directory."""
    with Scratch(training.sparkSession) as scratch:
        pairs_df = training.select(
            col("label").alias("guess"), posexplode("terms").alias("at", "term")
        )
        counts_df = scratch.table(
            pairs_df.groupBy("guess", "term").agg(
                count("*").alias("count"), count_if(col("at") == 0).alias("rows")
            )
        )
        # Decimal sums are order-independent, so identical texts get identical scores.
        weight = log1p(col("count") / smoothing).cast("decimal(18, 9)").alias("weight")
        terms_df = counts_df.groupBy("term").agg(
            collect_list(struct("guess", weight)).alias("votes")
        )
        terms_df.write.parquet(f"{path}/terms")
        vocab_size = (
            training.sparkSession.read.schema(_TERMS_SCHEMA)
            .parquet(f"{path}/terms")
            .count()
        )
        counts_df.groupBy("guess").agg(
            log(F.sum("rows")).alias("log_prior"),
            log(smoothing / (F.sum("count") + smoothing * vocab_size)).alias(
                "log_unseen"
            ),
        ).write.parquet(f"{path}/labels")


def predict(rows: DataFrame, path: str) -> DataFrame:
    """Return `rows` with `terms` replaced by the most likely label, `guess`.

    The columns other than `terms` must form a unique key. Labels that share no term with a row
    are excluded. Ties are broken by ascending label name.
    """
    terms_df = rows.sparkSession.read.schema(_TERMS_SCHEMA).parquet(f"{path}/terms")
    labels = rows.sparkSession.read.schema(_LABELS_SCHEMA).parquet(f"{path}/labels")
    key_cols = [name for name in rows.columns if name != "terms"]
    labels = labels.toArrow().sort_by("guess")
    scaled_weights = transform(
        "votes",
        lambda entry: entry.withField(
            "weight", (entry.weight * _WEIGHT_SCALE).cast("bigint")
        ),
    )
    common_terms_df = (
        terms_df.select("term", size("votes").alias("width"))
        .filter(col("width") > _FEW_VOTES)
        .orderBy(desc("width"), "term")
        .limit(min(_MAX_COMMON_TERMS, _MAX_CELLS // max(len(labels), 1)))
        .select("term")
        .hint("broadcast")
    )
    terms_df = terms_df.withColumn("votes", scaled_weights)
    common_table = terms_df.join(common_terms_df, "term", "left_semi").toArrow()
    broadcast_model = rows.sparkSession.sparkContext.broadcast(
        (
            labels,
            common_table["term"].combine_chunks(),
            _sum_label_weights(common_table["votes"], labels).astype(float),
        )
    )

    def predict_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(key_cols).append_column(
                "guess", _predict_labels(batch, *broadcast_model.value)
            )

    # Common terms have a weight for nearly every label, so avoid copying those onto each row.
    rare_terms_df = rows.select(*key_cols, explode("terms").alias("term")).join(
        common_terms_df, "term", "left_anti"
    )
    features_df = (
        lookup_join(rare_terms_df, terms_df, ["term"], "inner")
        .select(*key_cols, "votes")
        .unionByName(rows, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            *(flatten(collect_list(name)).alias(name) for name in ("terms", "votes")),
            count("votes").alias("rare_terms"),
        )
    )
    schema = rows.select(*key_cols, lit(None).cast("string").alias("guess")).schema
    return features_df.mapInArrow(predict_partition, schema).filter(isnotnull("guess"))


def _predict_labels(
    batch: pa.RecordBatch, labels: pa.Table, common_terms: pa.Array, weights: np.ndarray
) -> pa.Array:
    """Predict each row's label from the `weights` of `common_terms` and its joined term weights."""
    log_prior, log_unseen = (
        labels[name].to_numpy() for name in ("log_prior", "log_unseen")
    )
    term_indices = pc.index_in(batch["terms"].flatten(), common_terms)
    row_indices = (
        pc.list_parent_indices(batch["terms"])
        .filter(term_indices.is_valid())
        .to_numpy()
    )
    term_indices = term_indices.drop_null().to_numpy()
    num_known_terms = (
        np.bincount(row_indices, minlength=len(batch)) + batch["rare_terms"].to_numpy()
    )
    if not num_known_terms.any():
        return pa.nulls(len(batch), labels["guess"].type)

    best_indices = []
    chunk_size = max(min(_ROWS_PER_BATCH, _MAX_CELLS // len(labels)), 1)
    for start in range(0, len(batch), chunk_size):
        totals = _sum_label_weights(batch["votes"].slice(start, chunk_size), labels)
        term_slice = slice(*np.searchsorted(row_indices, [start, start + chunk_size]))
        unique_terms, col_indices = np.unique(
            term_indices[term_slice], return_inverse=True
        )
        counts = np.zeros((len(totals), len(unique_terms)))
        np.add.at(counts, (row_indices[term_slice] - start, col_indices), 1.0)
        totals += (counts @ weights[unique_terms]).astype(np.int64)
        scores = (
            log_prior
            + num_known_terms[start : start + chunk_size, None] * log_unseen
            + totals / _WEIGHT_SCALE
        )
        best_indices.append(np.where(totals > 0, scores, -np.inf).argmax(axis=1))
    return (
        labels["guess"]
        .take(pa.array(np.concatenate(best_indices), mask=num_known_terms == 0))
        .combine_chunks()
    )


def _sum_label_weights(
    weight_lists: pa.Array | pa.ChunkedArray, labels: pa.Table
) -> np.ndarray:
    """Sum weights into a matrix with one row per list and one column per label."""
    entries = pc.list_flatten(weight_lists)
    totals = np.zeros((len(weight_lists), len(labels)), np.int64)
    row_indices = np.repeat(
        np.arange(len(weight_lists)), pc.list_value_length(weight_lists).to_numpy()
    )
    col_indices = pc.index_in(
        pc.struct_field(entries, "guess"), labels["guess"]
    ).to_numpy()
    np.add.at(
        totals,
        (row_indices, col_indices),
        pc.struct_field(entries, "weight").to_numpy(),
    )
    return totals
