"""The models, trained on a folder of input tables and saved below `spark.checkpoint.dir`."""

from pyspark.sql import DataFrame, SparkSession

from recordlake.models import predictors, topics
from recordlake.runtime.scratch import new_scratch_path
from recordlake.sources.tables import read_table, ensure_parallelism


def predict_missing_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict severity scores from text for unscored and recent records."""
    return predictors.suggest_scores(
        _read_shard_rows(spark, sf_dir), new_scratch_path(spark, "scores")
    )


def predict_missing_weakness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict a weakness type from text for unclassified and recent records."""
    return predictors.suggest_weaknesses(
        _read_shard_rows(spark, sf_dir), new_scratch_path(spark, "weaknesses")
    )


def exploit_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the exploitation probability of each recent record."""
    return predictors.rate_exploitation(
        _read_shard_rows(spark, sf_dir), new_scratch_path(spark, "exploitation")
    )


def description_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each record's topic and the most common weakness in that topic."""
    return topics.find_topics(
        _read_shard_rows(spark, sf_dir), new_scratch_path(spark, "topics")
    )


def _read_shard_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, input_dir, "shard_rows"))
