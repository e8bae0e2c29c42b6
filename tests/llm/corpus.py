"""Helpers for building small test corpora. All texts are synthetic."""

from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Edge cases for detecting words, letters, lines and tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "tWO  WORDS",
    "1234 #*$%&|<> ... \x00 \x00",
    "É é ß İ ǅ J̌ ΣΑΣ é ́ a\xa0b c d\x1ce 😀 日本語",
    "it's 'tis ''s <|endoftext|> <|ENDOFTEXT|> \"\"\"é",
    "a\na\n\n \n \na \na\r\na",
    "x" * 5000,
    "la " * 300,
]

# Column names that the operators use internally, for testing name collisions.
COLLIDING_COLUMNS = (
    """text_hash key doc row node part component component_id kept spans begin end ids
    n_words n_tokens start group x fit distance score rank curve position
    buckets candidates""".split()
)


def words(seed: int, count: int) -> list[str]:
    """Generate random words that share no 5-gram with those from another seed."""
    rng = Random(seed)
    letters = "abcdefghijklmnopqrstuvwxyzé"
    return ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(count)]


def make_text(seed: int, word_count: int) -> str:
    return " ".join(words(seed, word_count))


def replace_words(text: str, *positions: int, mark: str = "new") -> str:
    """Return the text with the words at the given positions prefixed by `mark`."""
    indexed_words = enumerate(text.split(" "))
    return " ".join(
        f"{mark}{word}" if i in positions else word for i, word in indexed_words
    )


def make_documents_df(
    spark: SparkSession, texts: dict | list[tuple], **column_values
) -> DataFrame:
    """Build a multi-partition DataFrame with one row per (doc_id, text) pair."""
    pairs = texts.items() if isinstance(texts, dict) else texts
    rows = [{"doc_id": doc_id, "text": text, **column_values} for doc_id, text in pairs]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def make_edge_case_pairs() -> list[tuple]:
    """Return the edge cases plus a very long text, a duplicate row, a duplicate ID and null IDs."""
    duplicate = (50, make_text(1, 80))
    others = [
        (51, make_text(2, 70)),
        (51, make_text(3, 60)),
        (None, make_text(4, 90)),
        (None, None),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (40, make_text(0, 120_000)),
        duplicate,
        duplicate,
        *others,
    ]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return make_documents_df(spark, make_edge_case_pairs()).withColumns(
        dict.fromkeys(COLLIDING_COLUMNS, lit("mine"))
    )


def read_sample_rows(sample_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


def read_sample_texts(sample_dir: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir)}
