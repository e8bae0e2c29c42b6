"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except the last preserve the input columns, regardless of their names. Every stage
processes long texts without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from recordlake.llm.decontamination import drop_contaminated
from recordlake.llm.documents import read_texts, materialize_shared
from recordlake.llm.near_duplicates import drop_near_duplicates
from recordlake.llm.packing import pack_documents
from recordlake.llm.passages import drop_repeated_passages
from recordlake.llm.quality import drop_low_quality
from recordlake.llm.tokens import Encoding


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, and rows with
    a null or duplicate id are evaluated independently.
    """
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles.

    Each group keeps the document with the lowest id, nulls last. Identical rows are reduced to
    one copy. Texts with no words never count as duplicates and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document.

    Documents with no remaining words are dropped. Rows with a null text or id pass through
    unchanged, and rows that share an id are not deduplicated against each other.
    """
    return drop_repeated_passages(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with a benchmark item.

    Null and empty texts are kept. Rows with a null or duplicate id are evaluated independently.
    """
    return drop_contaminated(docs, read_texts(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them as segments of 2048-token sequences.

    A null or empty text yields only the end-of-text token. Duplicate rows are each packed, and
    documents at the same position on the ordering curve are sorted by id, nulls first.
    """
    return pack_documents(docs, Encoding.from_file())


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_texts(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_shared(stage(spark, docs, sf_dir), name)
    return docs
