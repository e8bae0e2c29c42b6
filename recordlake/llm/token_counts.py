"""Compute document lengths in flat, unindexed token files delimited by an end-of-document token."""

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    get,
    least,
    lit,
    posexplode,
    sequence,
    size,
    try_element_at,
    zeroifnull,
)

from recordlake.llm.documents import materialize_shared
from recordlake.llm.tasks import Columns, map_partitions
from recordlake.operators.ordering import SplitWindow

_BLOCK_SCAN_SCHEMA = "path string, block bigint, size bigint, ends array<int>"


def count_tokens(
    spark: SparkSession,
    path: str,
    end_id: int,
    dtype: str = "<u2",
    block_tokens: int = 1 << 23,
) -> DataFrame:
    """Count tokens per document in the files under `path`, read as one stream in path order.

    Returns one row per document: a zero-based `doc_no`, its `start` offset in the stream,
    `n_tokens` including `end_id`, and `terminated`, which is false for tokens after the last
    `end_id`. A document may span any number of blocks and files; a lone `end_id` is a one-token
    document. Empty files are ignored, and a file that ends mid-token raises an error.

    Each block of `block_tokens` tokens is scanned independently, so files can be of any size.
    Blocks are fetched with Arrow range reads, on any file system that Arrow supports.
    """
    blocks_df = _blocks(spark, path, np.dtype(dtype).itemsize * block_tokens)
    scanned_df = materialize_shared(
        _scan(blocks_df, end_id, np.dtype(dtype)), "separators"
    )
    offsets_df = _compute_block_offsets(scanned_df)

    previous_end = coalesce(get("ends", col("place") - 1) + col("base"), "open_from")
    terminated_df = (
        scanned_df.select("path", "block", "ends")
        .join(offsets_df, ["path", "block"])
        .select("*", posexplode("ends").alias("place", "end"))
        .select(
            (col("docs_before") + col("place")).alias("doc_no"),
            previous_end.alias("start"),
            (col("base") + col("end") - previous_end).alias("n_tokens"),
            lit(True).alias("terminated"),
        )
    )
    block_stats_df = scanned_df.select("size", size("ends").alias("found")).unionByName(
        offsets_df.select("last_end"), allowMissingColumns=True
    )
    unterminated_df = block_stats_df.agg(
        F.sum("found").alias("doc_no"),
        zeroifnull(F.max("last_end")).alias("start"),
        (F.sum("size") - zeroifnull(F.max("last_end"))).alias("n_tokens"),
        lit(False).alias("terminated"),
    )
    return terminated_df.unionByName(unterminated_df.filter(col("n_tokens") > 0))


def _blocks(spark: SparkSession, path: str, block_bytes: int) -> DataFrame:
    """List the byte ranges to scan, spread across partitions, without reading file contents."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    offsets = sequence(lit(0).cast("bigint"), col("length") - 1, lit(block_bytes))
    blocks_df = files_df.filter("length > 0").select(
        "path", "length", explode(offsets).alias("block")
    )
    num_bytes = least(col("length") - col("block"), lit(block_bytes))
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return blocks_df.select("path", "block", num_bytes.alias("bytes")).repartition(
        num_partitions, "path", "block"
    )


def _scan(blocks_df: DataFrame, end_id: int, dtype: np.dtype) -> DataFrame:
    """Return each block's `size` in tokens and the block-relative offset after each `end_id`."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for path, offset, num_bytes in zip(*batch.to_pydict().values()):
                if num_bytes % dtype.itemsize:
                    raise ValueError(f"{path} ends within a token")
                fs, fs_path = FileSystem.from_uri(quote(path, safe="/:@"))
                with fs.open_input_file(fs_path) as file:
                    ids = np.frombuffer(file.read_at(num_bytes, offset), dtype)
                ends = np.flatnonzero(ids == end_id).astype(np.int32) + 1
                yield {
                    "path": [path],
                    "block": [offset],
                    "size": [len(ids)],
                    "ends": [ends],
                }

    return map_partitions(blocks_df, scan_partition, _BLOCK_SCAN_SCHEMA)


def _compute_block_offsets(scanned_df: DataFrame) -> DataFrame:
    """Compute global offsets for each block with an end-of-document token, using a prefix scan.

    `base` and `docs_before` count the tokens and end-of-document tokens in all preceding blocks.
    `open_from` is the start offset of the document that continues into the block.
    """
    window = SplitWindow(by=["stream"], order=["path", "block"])
    block_stats_df = scanned_df.select(
        lit(0).alias("stream"),
        "path",
        "block",
        "size",
        size("ends").alias("found"),
        try_element_at("ends", lit(-1)).alias("last_end"),
    )
    running_totals_df = window.with_running_total(
        window.split(block_stats_df), tokens=col("size"), docs=col("found")
    )
    base_offset = col("tokens") - col("size")
    boundary_blocks_df = running_totals_df.filter(col("found") > 0).withColumns(
        {
            "base": base_offset,
            "docs_before": col("docs") - col("found"),
            "last_end": base_offset + col("last_end"),
        }
    )
    offsets_df = window.with_previous(boundary_blocks_df, "open_from", col("last_end"))
    columns = "path", "block", "base", "docs_before", "open_from", "last_end"
    return materialize_shared(
        offsets_df.select(*columns).fillna({"open_from": 0}), "carries"
    )
