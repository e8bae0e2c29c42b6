"""Queries that run the operators on full tables in a directory, such as `documents` and `pages`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    col,
    crc32,
    length,
    size,
    sort_array,
    zeroifnull,
)

from recordlake.llm import extraction, language, pseudo_likelihood, token_store
from recordlake.llm.decontamination import find_contamination
from recordlake.llm.documents import read_texts
from recordlake.llm.jaccard import JaccardThreshold
from recordlake.llm.near_duplicates import find_near_duplicates
from recordlake.llm.packing import pack_documents
from recordlake.llm.passages import strip_repeated_passages
from recordlake.llm.quality import evaluate_quality
from recordlake.llm.quality_classifier import classify_quality
from recordlake.llm.resampling import resample
from recordlake.llm.tokens import Encoding
from recordlake.runtime.scratch import new_scratch_path


def main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on markup-labelled and synthetic pages."""
    pages = read_texts(spark, sf_dir, "pages")
    labelled_pages = extraction.label_by_markup(pages).union(
        extraction.generate_synthetic_pages(spark)
    )
    return extraction.extract_main_text(
        pages, extraction.fit_content_model(labelled_pages)
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = read_texts(spark, sf_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        col("nearest").alias("lang_pred"),
        "score",
        "rejected",
    )


def stored_token_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents' token ids to ORC, then read them back to build an index with checksums."""
    path = new_scratch_path(spark, "token-store")
    token_store.write_token_store(read_texts(spark, sf_dir), path, Encoding.from_file())
    return token_store.build_document_index(token_store.read_token_store(spark, path))


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    docs = read_texts(spark, sf_dir)
    benchmark = read_texts(spark, sf_dir, "benchmark")
    return find_contamination(docs, benchmark).drop("item_ids", "text_hash")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and quality flags relative to its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    quality_results = evaluate_quality(read_texts(spark, sf_dir))
    return quality_results.select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def masked_word_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's pseudo-likelihood under a model trained on the full corpus."""
    docs = read_texts(spark, sf_dir)
    return pseudo_likelihood.score_documents(
        docs, pseudo_likelihood.fit_masked_model(docs)
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages that duplicate earlier documents and report the amount removed per document."""
    removed_chars = zeroifnull(length("row.text") - length("text"))
    return strip_repeated_passages(
        read_texts(spark, sf_dir).select("doc_id", "text")
    ).select(
        "row.doc_id",
        (size("spans") > 0).alias("has_repeats"),
        size("spans").cast("bigint").alias("n_spans"),
        removed_chars.cast("bigint").alias("n_removed_chars"),
        sort_array(array_distinct("spans.source_id")).alias("source_ids"),
        "text",
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each chunk's position and checksum."""
    return pack_documents(read_texts(spark, sf_dir), Encoding.from_file()).drop("ids")


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 85% Jaccard similarity over three-word shingles."""
    similarity = JaccardThreshold(shingle_words=3, percent=85)
    return find_near_duplicates(read_texts(spark, sf_dir), similarity).drop("text_hash")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a quarter of the labels."""
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    labels = read_texts(spark, sf_dir, "labels").filter(~held_out)
    train_labels = labels.select("doc_id", col("quality").alias("label"))
    return classify_quality(read_texts(spark, sf_dir), train_labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.7).cast("int").alias("predicted"),
    )


def importance_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's importance weight against the benchmark and rank the sampled 5%."""
    docs = read_texts(spark, sf_dir)
    benchmark = read_texts(spark, sf_dir, "benchmark")
    return resample(docs, benchmark).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
