"""Pack documents into training sequences so that similar documents are adjacent.

Each document's bag of tokens is reduced to a few dimensions by a hashed random projection, then
mapped to an index on a Hilbert curve. Points that are close on the curve are close in space, so
concatenating documents in curve order and splitting the token stream puts related documents in the
same sequence. Only the final sequence needs padding.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bit_count,
    col,
    collect_list,
    concat,
    flatten,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from recordlake.llm.arrays import (
    to_binary_array,
    segment_bounds,
    from_binary_array,
    to_list_array,
    mix64,
    segment_ids,
    concat_ranges,
)
from recordlake.llm.documents import (
    select_id_and_text,
    materialize_shared,
    text_hash,
    join_findings,
)
from recordlake.llm.offsets import with_start_offset
from recordlake.llm.tasks import Columns, map_partitions, map_text_batches
from recordlake.llm.tokens import Encoding, ids_crc32

PIECE_SCHEMA = """doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint,
    sequence_id bigint, offset bigint, ids array<int>"""

_ENCODED_SCHEMA = (
    "doc_id bigint, text_hash bigint, curve bigint, n_tokens bigint, ids binary"
)


def pack_documents(
    docs: DataFrame, encoding: Encoding, sequence_tokens: int = 2048, num_dims: int = 6
) -> DataFrame:
    """Encode documents and split them at sequence boundaries into `PIECE_SCHEMA` rows.

    Each token belongs to exactly one piece. A piece holds `length` token ids from position `start`
    of a document with `doc_tokens` tokens, and is placed at `offset` in its sequence. Sequences
    are numbered from 0 in Hilbert curve order.

    A null or empty text encodes to just the end token, and a long text spans as many sequences as
    needed. Ties on the curve are broken by `doc_id`, nulls first. Duplicate rows are each packed.
    Other input columns are not read, and empty input returns no pieces.
    """
    encoded_df = _encode_documents(docs, encoding, num_dims)
    order_by = ["curve", "doc_id", "text_hash", "row"]
    offsets_df = with_start_offset(
        encoded_df.select(*order_by, "n_tokens"), order_by, "position"
    )
    positions_df = materialize_shared(offsets_df.select("row", "position"), "positions")
    joined_df = join_findings(
        encoded_df.select("row", "doc_id", "n_tokens", "ids"), positions_df, ["row"]
    )
    dtype = encoding.dtype

    def split_into_pieces(batch: pa.RecordBatch) -> Columns:
        doc_starts = batch["position"].to_numpy()
        token_counts = batch["n_tokens"].to_numpy()
        first_sequence_ids = doc_starts // sequence_tokens
        piece_counts = (
            (doc_starts + token_counts - 1) // sequence_tokens - first_sequence_ids + 1
        )
        doc_indices = segment_ids(piece_counts)
        sequence_ids = concat_ranges(first_sequence_ids, piece_counts)
        piece_starts = np.maximum(
            doc_starts[doc_indices], sequence_ids * sequence_tokens
        )
        piece_lengths = (
            np.minimum(
                (doc_starts + token_counts)[doc_indices],
                (sequence_ids + 1) * sequence_tokens,
            )
            - piece_starts
        )
        token_ids = from_binary_array(batch["ids"], dtype)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": piece_starts - doc_starts[doc_indices],
            "length": piece_lengths,
            "ids_crc32": ids_crc32(piece_lengths, token_ids),
            "doc_tokens": token_counts[doc_indices],
            "sequence_id": sequence_ids,
            "offset": piece_starts % sequence_tokens,
            "ids": to_list_array(piece_lengths, token_ids.astype(np.int32)),
        }

    return map_text_batches(joined_df, split_into_pieces, PIECE_SCHEMA)


def assemble_sequences(
    pieces_df: DataFrame, sequence_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into rows of `sequence_id`, `n_tokens`, `doc_offsets` and `ids`.

    A short sequence is padded to `sequence_tokens`, unless its length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    pad_length = when(
        bit_count("n_tokens") > 1, sequence_tokens - col("n_tokens")
    ).otherwise(0)
    padding = array_repeat(lit(pad_id), pad_length.cast("int"))
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("parts.offset").alias("doc_offsets"),
        concat(flatten("parts.ids"), padding).alias("ids"),
    )


def hilbert_index(grid_coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index for each row of grid coordinates in `[0, 2 ** bits)`.

    Implements the transform from Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = grid_coords.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            is_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_set, low_bits_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(grid_coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code, which is decoded as each bit is appended.
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def _encode_documents(docs: DataFrame, encoding: Encoding, num_dims: int) -> DataFrame:
    """Materialize each document's token ids and Hilbert `curve` index, with a unique `row` id."""
    bits = min(62 // num_dims, 20)
    dtype = encoding.dtype
    vocab_size = encoding.id_count

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        hashes = mix64(np.arange(num_dims * vocab_size)).reshape(num_dims, vocab_size)
        projection = (hashes / 2.0**63 - 1).astype(np.float32)
        for batch, token_counts, token_ids in encoding.encode(batches):
            doc_starts = segment_bounds(token_counts)[:-1]
            points = np.column_stack(
                [
                    np.add.reduceat(direction.take(token_ids), doc_starts)
                    for direction in projection
                ]
            )
            points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
            grid_coords = np.clip((points + 1) / 2 * 2**bits, 0, 2**bits - 1)
            yield {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "curve": hilbert_index(grid_coords, bits),
                "n_tokens": token_counts,
                "ids": to_binary_array(token_counts, token_ids.astype(dtype)),
            }

    encoded_df = map_partitions(
        select_id_and_text(docs, text_hash()), encode_partition, _ENCODED_SCHEMA
    )
    return materialize_shared(
        encoded_df.withColumn("row", monotonically_increasing_id()), "encoded"
    )
