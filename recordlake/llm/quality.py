"""Filter out documents whose text statistics are outliers for their language and source."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    expr,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    to_json,
    zeroifnull,
)

from recordlake.llm.arrays import (
    count_per_segment,
    window_coverage_mask,
    mix64,
    duplicate_mask,
    span_hashes,
)
from recordlake.llm.documents import (
    select_id_and_text,
    materialize_shared,
    text_hash,
    exclude_docs,
)
from recordlake.llm.outliers import (
    chi_square_quantile,
    fit_mcd,
    shrink_estimate,
    squared_distance,
)
from recordlake.llm.tasks import Columns, map_text_batches
from recordlake.llm.words import WHITE_SPACE, Words
from recordlake.operators.keys import lookup_join

# Byte values counted by each statistic. UTF-8 continuation bytes (0x80-0xBF) are excluded.
_BYTE_CLASSES = {
    "word_chars": bytes({*range(0x80), *range(0xC0, 0x100)} - {*WHITE_SPACE}),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_non_letters": (string.digits + string.punctuation).encode(),
}
_COUNT_COLUMNS = ("n_words", *_BYTE_CLASSES, "n_lines", "n_dup_lines", "n_repeat_words")

# Feature expressions for outlier detection, mapped to their resolution. The sqrt and log transforms
# make the ratios roughly normal, and the smoothing constants reduce variance for short texts.
FEATURES = {
    "ln((word_chars + 1) / (n_words + 1))": 0.06,
    "sqrt(n_symbols / (word_chars + 100))": 0.03,
    "sqrt(n_capitals / (word_chars + 100))": 0.04,
    "sqrt(n_non_letters / (word_chars + 100))": 0.06,
    "sqrt(n_dup_lines / (n_lines + 20))": 0.06,
    "sqrt(n_repeat_words / (n_words + 200))": 0.08,
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, `text_hash`, `lang`, `source` and counts over the full text for each row.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_lines` counts
    non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line. `n_repeat_words`
    counts words covered by trigrams that repeat within the text. All counts are 0 for a null text.
    """

    def compute_counts(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"])
        content = words.data.tobytes()
        counts = {"n_words": words.counts, **_count_lines(words)}
        for name, byte_class in _BYTE_CLASSES.items():
            flags = content.translate(bytes(code in byte_class for code in range(256)))
            counts[name] = count_per_segment(
                np.frombuffer(flags, bool), words.text_bounds
            )
        trigram_starts = np.flatnonzero(words.room >= 3)
        in_repeat = window_coverage_mask(
            trigram_starts[duplicate_mask(words.own_grams(3)[trigram_starts])],
            3,
            len(words),
        )
        counts["n_repeat_words"] = count_per_segment(in_repeat, words.bounds)
        return dict(zip(batch.column_names, batch.columns)) | counts

    group_cols = (col(name).cast("string") for name in ("lang", "source"))
    schema = "doc_id bigint, text_hash bigint, lang string, source string, "
    schema += ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
    return map_text_batches(
        select_id_and_text(docs, text_hash(), *group_cols), compute_counts, schema
    )


def evaluate_quality(
    docs: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    tail: float = 1e-6,
    prior_strength: int = 30,
) -> DataFrame:
    """Add quality flags to `compute_text_statistics`, including rows with null or duplicate ids.

    A document is `base_failed` if it has too few words (including null or empty texts) or too much
    repetition. The remaining documents are used to fit a robust estimate per language and source,
    with null treated as a regular group value. Each estimate is shrunk toward its language's
    estimate, which is in turn shrunk toward the corpus estimate. A group of `prior_strength`
    documents is shrunk halfway.

    `distance` is the Mahalanobis distance from that estimate, or null if all documents failed.
    A document is `kept` unless it fails the base rules or its distance exceeds the cutoff for tail
    probability `tail` under a normal distribution. Other columns are not read, and empty input
    gives an empty result.
    """
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | too_repetitive
    statistics = materialize_shared(
        compute_text_statistics(docs).withColumn("base_failed", base_failed),
        "statistics",
    )

    feature_vector = array(
        *(F.round(expr(feature) * 1024) / 1024 for feature in FEATURES)
    )
    group_keys = [to_json(array("lang", "source")), to_json(array("lang")), lit("[]")]
    points = statistics.filter(~col("base_failed")).select(
        explode(array(*group_keys)).alias("group"), feature_vector.alias("x")
    )
    fits = fit_mcd(points, list(FEATURES.values()))
    fits = fits.select("group", struct("points", "center", "whitening").alias("own"))

    levels = (
        statistics.select("lang", "source")
        .distinct()
        .select(
            group_keys[0].alias("narrowest"),
            posexplode(array(*group_keys)).alias("level", "group"),
        )
    )
    coarse_to_fine_fits = sort_array(collect_list(struct("level", "own")), asc=False)[
        "own"
    ]
    null_fit = lit(None).cast("struct<center: array<double>, whitening: array<double>>")
    shrunk_fit = aggregate(
        coarse_to_fine_fits,
        null_fit,
        lambda prior, fit: shrink_estimate(fit, prior, prior_strength),
    )
    group_fits = (
        lookup_join(levels, fits, ["group"]).groupBy("narrowest").agg(shrunk_fit)
    )
    group_fits = materialize_shared(group_fits.toDF("group", "fit"), "fits")
    with_fit = lookup_join(
        statistics.withColumn("group", group_keys[0]), group_fits, ["group"]
    )
    distance = sqrt(squared_distance(len(FEATURES))).alias("distance")
    with_distance = with_fit.select("*", "fit.*", feature_vector.alias("x")).select(
        *statistics.columns, distance
    )
    is_inlier = (
        zeroifnull("distance") <= chi_square_quantile(1 - tail, len(FEATURES)) ** 0.5
    )
    return with_distance.withColumn("kept", ~col("base_failed") & is_inlier)


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Drop rows rejected by `evaluate_quality`, preserving all columns regardless of their names."""
    return exclude_docs(docs, evaluate_quality(docs, **options).filter(~col("kept")))


def _count_lines(words: Words) -> Columns:
    ends = np.flatnonzero(words.data == ord("\n"))
    begins = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.diff(np.searchsorted(words.begins, ends), prepend=0) > 0
    begins, ends = begins[has_word], ends[has_word]
    text_idx = np.searchsorted(words.text_bounds, begins, "right") - 1
    _, distinct_idx = np.unique(
        span_hashes(words.data, begins, ends) + mix64(text_idx), return_index=True
    )
    line_counts, distinct_counts = (
        np.bincount(indices, minlength=len(words.counts))
        for indices in (text_idx, text_idx[distinct_idx])
    )
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}
