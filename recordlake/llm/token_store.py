"""Store token ids in an ORC table, sorted and indexed by document id.

ORC stores the token ids, list lengths and ascending document ids with integer run-length encoding.
Stripes are kept small so that many tasks can read one file in parallel. Within a stripe, a row
index with min/max statistics and a Bloom filter lets lookups by id skip almost all of the data.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from recordlake.llm.arrays import to_list_array
from recordlake.llm.documents import select_id_and_text, materialize_shared, text_hash
from recordlake.llm.offsets import with_start_offset
from recordlake.llm.tasks import Columns, map_partitions
from recordlake.llm.tokens import Encoding, ids_crc32

SCHEMA = "doc_id bigint, text_hash bigint, n_tokens bigint, ids array<int>"

_SORT_COLUMNS = ["doc_id", "text_hash"]


def write_token_store(
    docs: DataFrame,
    path: str,
    encoding: Encoding,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
    bloom_filter_fpp: float = 0.01,
) -> None:
    """Tokenize each `text` in full and write it as a `SCHEMA` row to the new directory `path`.

    Rows are sorted by `doc_id` within and across files, nulls first. Rows with duplicate ids are
    all kept, ordered by `text_hash`. A null or empty text produces only the end-of-document token.
    Other columns are not read, and empty input produces an empty store.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch, counts, ids in encoding.encode(batches):
            keys = {name: batch[name] for name in _SORT_COLUMNS}
            yield {**keys, "n_tokens": counts, "ids": to_list_array(counts, ids)}

    # Sort before encoding so that the sort's sampling pass does not encode the texts a second time.
    sorted_df = select_id_and_text(docs, text_hash()).orderBy(*_SORT_COLUMNS)
    options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": index_stride,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": bloom_filter_fpp,
    }
    map_partitions(sorted_df, encode_partition, SCHEMA).write.options(**options).orc(
        path
    )


def read_token_store(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all rows, or only those in `doc_ids`. Filters on `doc_id` are pushed down to ORC."""
    store_df = spark.read.schema(SCHEMA).orc(path)
    return (
        store_df
        if doc_ids is None
        else store_df.filter(col("doc_id").isin(list(doc_ids)))
    )


def build_document_index(store_df: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, global token offset (`start`), `n_tokens` and `ids_crc32`."""

    def compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            counts = pc.list_value_length(batch["ids"]).to_numpy()
            checksums = ids_crc32(counts, batch["ids"].flatten().to_numpy())
            keys = {name: batch[name] for name in _SORT_COLUMNS}
            yield {**keys, "n_tokens": counts, "ids_crc32": checksums}

    schema = "doc_id bigint, text_hash bigint, n_tokens bigint, ids_crc32 bigint"
    checksums_df = materialize_shared(
        map_partitions(
            store_df.select(*_SORT_COLUMNS, "ids"), compute_checksums, schema
        ),
        "digests",
    )
    return with_start_offset(checksums_df, _SORT_COLUMNS).select(
        "doc_id", "start", "n_tokens", "ids_crc32"
    )
