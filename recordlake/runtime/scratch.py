"""Intermediate results kept in shared storage so that they survive executor loss."""

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from recordlake.runtime.files import Location


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recordlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique folder path in shared storage."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/recordlake-{label}-{uuid.uuid4().hex}"
    )


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Materialize `df` as a reliable checkpoint, so that all consumers see the same rows."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()


def materialize_parquet(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` as a new Parquet table at `path` and read it back."""
    df.write.parquet(path, partitionBy=list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


class Scratch:
    """Context manager for intermediate tables, which are deleted on exit.

    Unlike a checkpoint, a Parquet table supports column pruning and gives the optimizer accurate
    size statistics for choosing a join strategy.
    """

    def __init__(self, spark: SparkSession):
        self._folder = Location(spark, new_scratch_path(spark, "scratch"))

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        fs, scratch_path = self._folder.handles()
        fs.delete(scratch_path, True)

    def new_path(self) -> str:
        return (self._folder / uuid.uuid4().hex).path

    def table(self, df: DataFrame) -> DataFrame:
        """Write `df` to a scratch table and read it back."""
        path = self.new_path()
        df.write.parquet(path)
        return self._folder.spark.read.schema(df.schema).parquet(path)
