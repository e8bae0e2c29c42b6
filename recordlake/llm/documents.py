"""Helpers for reading document tables and joining per-document findings back to them."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from recordlake.operators.keys import lookup_join
from recordlake.runtime.scratch import new_scratch_path, materialize_parquet
from recordlake.sources.tables import ensure_parallelism, table_path

# Broadcast findings up to this size to avoid shuffling the document text.
MAX_BROADCAST_BYTES = 32 << 20

_BROADCAST_BYTES_PER_ROW = 32
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_texts(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read `<folder>/<name>.parquet` with enough partitions to use all cores."""
    return ensure_parallelism(spark.read.parquet(table_path(folder, name)))


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, `text` and `extra_cols`, to avoid clashes with an operator's columns."""
    return docs.select(
        col("doc_id").cast("bigint"), col("text").cast("string"), *extra_cols
    )


def text_hash() -> Column:
    """Hash `text`. With `doc_id`, this distinguishes rows even if ids are null or duplicated."""
    return xxhash64(col("text").cast("string")).alias("text_hash")


def materialize_shared(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a new table in shared storage, for results that outlive the call."""
    return materialize_parquet(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action instead of waiting for garbage collection.

    Intended for jobs that materialize every step and therefore never reuse shuffle output.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def join_findings(
    texts: DataFrame, findings: DataFrame, key: list[str], how: str = "inner"
) -> DataFrame:
    """Join wide rows to a narrow, materialized table of findings for a subset of them.

    The size of `findings` is estimated first. Up to `MAX_BROADCAST_BYTES` it is broadcast;
    otherwise both sides are shuffled, with hot keys split. The result is the same either way.
    """
    row_bytes = octet_length(to_json(struct("*"))) + _BROADCAST_BYTES_PER_ROW
    if (findings.agg(F.sum(row_bytes)).first()[0] or 0) <= MAX_BROADCAST_BYTES:
        return texts.join(broadcast(findings), key, how)
    return lookup_join(texts, findings, key, how)


def key_by_doc(docs: DataFrame) -> DataFrame:
    """Key rows by `doc` (id and text hash), nesting all columns in `row` to avoid name clashes."""
    key = struct(col("doc_id").cast("bigint").alias("doc_id"), text_hash())
    return docs.select(key.alias("doc"), struct("*").alias("row"))


def exclude_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Anti-join `docs` with `doc_keys` on `doc_id` and `text_hash`, preserving all columns."""
    return _join_on_doc_key(docs, doc_keys, "left_anti").select("row.*")


def select_distinct_docs(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `doc_id` and `text_hash` in `doc_keys`."""
    return (
        _join_on_doc_key(docs, doc_keys, "left_semi")
        .dropDuplicates(["doc"])
        .select("row.*")
    )


def _join_on_doc_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    keys = materialize_shared(
        doc_keys.select(struct("doc_id", "text_hash").alias("doc")), "keys"
    )
    return join_findings(key_by_doc(docs), keys, ["doc"], how)
