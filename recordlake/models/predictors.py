"""Suggested scores, weaknesses and exploitation risks.

Each job learns from the labelled rows published before a `cutoff` day, and predicts for all other
rows. Those of them that have a label are unseen by the model, and so measure its quality. A job
writes `model`, `predictions` and `quality.json` into a `path` that must be new.
"""

import json
import logging

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    desc,
    floor,
    get,
    greatest,
    least,
    lit,
    stddev_pop,
    try_divide,
    zeroifnull,
)

from recordlake.functions.dates import valid_date
from recordlake.functions.packed import unpack
from recordlake.functions.scores import MAX_SCORE, is_exploited, valid_score
from recordlake.models import naive_bayes
from recordlake.models.terms import profile_terms, text_terms
from recordlake.runtime.files import Location
from recordlake.runtime.scratch import Scratch, materialize_parquet

log = logging.getLogger(__name__)

TRAINING_CUTOFF = "2025-01-01"

# Divided by the training row count, so regularization weakens as the training set grows.
_SCORE_REG_PARAM = 4.0
_EXPLOITATION_REG_PARAM = 10.0
# Feature hashing dimension for the regressions. Every term is included, however rare.
_NUM_HASH_FEATURES = 1 << 17
# Number of probability bins used to compute ROC AUC.
_ROC_BINS = 10_000


def suggest_scores(
    rows: DataFrame, path: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict severity scores from text using ridge regression."""
    train_df, inference_df = _split_training_rows(
        rows, valid_score(), text_terms(), cutoff
    )
    count, mean, stddev = train_df.agg(
        F.count("*"), avg("label"), stddev_pop("label")
    ).first()
    predicted = lit(None).cast("double")
    if count:
        # Compensate for Spark dividing regParam by the standard deviation of the labels.
        reg_param = _SCORE_REG_PARAM * stddev / count
        regression = LinearRegression(
            regParam=reg_param, standardization=False, maxIter=30, tol=1e-4
        )
        inference_df = _fit_and_save(train_df, path, regression).transform(inference_df)
        predicted = least(greatest("prediction", lit(0.0)), lit(MAX_SCORE))
    predictions_df = _save_predictions(
        inference_df, path, actual_score=col("label"), predicted_score=predicted
    )

    actual = col("actual_score")
    metrics_df = predictions_df.agg(
        F.count(actual).alias("held_back_rows"),
        avg(F.abs(actual - col("predicted_score"))).alias("mean_error"),
        avg(F.abs(actual - lit(mean))).alias("mean_error_of_guessing_the_mean"),
    )
    _write_quality_report(metrics_df, path)
    return predictions_df


def suggest_weaknesses(
    rows: DataFrame, path: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each record's first CWE ID from text using naive Bayes."""
    train_df, inference_df = _split_training_rows(
        rows, get(unpack("cwe_ids_all"), 0), text_terms(), cutoff
    )
    naive_bayes.fit(train_df, f"{path}/model")
    majority_class = (
        train_df.groupBy("label").count().orderBy(desc("count"), "label").first()
    )
    if majority_class:
        classified_df = naive_bayes.predict(inference_df, f"{path}/model")
    else:
        classified_df = inference_df.withColumn("guess", lit(None).cast("string"))
    actual, predicted = col("label"), col("guess")
    predictions_df = _save_predictions(
        classified_df, path, actual_weakness=actual, predicted_weakness=predicted
    )

    def compute_accuracy(prediction: Column) -> Column:
        return avg((col("actual_weakness") == prediction).cast("int"))

    metrics_df = predictions_df.agg(
        F.count("actual_weakness").alias("held_back_rows"),
        compute_accuracy(col("predicted_weakness")).alias("accuracy"),
        compute_accuracy(lit(majority_class and majority_class.label)).alias(
            "accuracy_of_the_commonest"
        ),
    )
    _write_quality_report(metrics_df, path)
    return predictions_df


def rate_exploitation(
    rows: DataFrame, path: str, cutoff: str = TRAINING_CUTOFF
) -> DataFrame:
    """Predict exploitation probability from record metadata using logistic regression."""
    train_df, inference_df = _split_training_rows(
        rows, is_exploited().cast("double"), profile_terms(), cutoff
    )
    count, base_rate = train_df.agg(F.count("*"), zeroifnull(avg("label"))).first()
    likelihood = lit(base_rate)
    if 0 < base_rate < 1:
        regression = LogisticRegression(
            regParam=_EXPLOITATION_REG_PARAM / count,
            standardization=False,
            maxIter=25,
            tol=1e-4,
        )
        inference_df = _fit_and_save(train_df, path, regression).transform(inference_df)
        likelihood = vector_to_array(col("probability"))[1]
    predictions_df = _save_predictions(
        inference_df, path, exploited=col("label") == 1, likelihood=likelihood
    )
    _write_quality_report(_compute_roc_auc(predictions_df), path)
    return predictions_df


def _split_training_rows(
    rows: DataFrame, label: Column, terms: Column, cutoff: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into training and inference sets, each with `cve_id`, `label` and `terms`."""
    is_before_cutoff = valid_date("date_published") < lit(cutoff).cast("date")
    is_training = is_before_cutoff.eqNullSafe(True) & label.isNotNull()
    columns = ["cve_id", label.alias("label"), terms.alias("terms")]
    return rows.filter(is_training).select(*columns), rows.filter(~is_training).select(
        *columns
    )


def _fit_and_save(
    train_df: DataFrame, path: str, estimator: Estimator
) -> PipelineModel:
    """Fit, save and reload a model, so that predictions come from the persisted version."""
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
        inputCol="terms",
        outputCol="features",
    )
    with Scratch(train_df.sparkSession) as scratch:
        features_df = scratch.table(
            hashing_tf.transform(train_df).select("label", "features")
        )
        PipelineModel([hashing_tf, estimator.fit(features_df)]).save(f"{path}/model")
    return PipelineModel.load(f"{path}/model")


def _save_predictions(
    predictions_df: DataFrame, path: str, **columns: Column
) -> DataFrame:
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return materialize_parquet(
        predictions_df.select("cve_id", *aliased_cols), f"{path}/predictions"
    )


def _write_quality_report(metrics_df: DataFrame, path: str) -> None:
    metrics = metrics_df.first().asDict()
    log.info("quality of %s: %s", path, metrics)
    Location(metrics_df.sparkSession, f"{path}/quality.json").write_text(
        json.dumps(metrics, indent=2)
    )


def _compute_roc_auc(predictions_df: DataFrame) -> DataFrame:
    """Approximate ROC AUC from a histogram of predicted exploitation probabilities."""
    bins_df = predictions_df.groupBy(
        floor(col("likelihood") * _ROC_BINS).alias("step")
    ).agg(
        count_if("exploited").cast("double").alias("hits"),
        count_if(~col("exploited")).cast("double").alias("misses"),
    )
    negatives_below = F.sum("misses").over(Window.orderBy("step")) - col("misses") / 2
    positives = F.sum("hits")
    negatives = F.sum("misses")
    return bins_df.withColumn("wins", col("hits") * negatives_below).agg(
        zeroifnull(positives + negatives).cast("bigint").alias("held_back_rows"),
        try_divide(F.sum("wins"), positives * negatives).alias("area_under_roc"),
    )
