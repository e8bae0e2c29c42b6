"""Block-wise reading and assembly of files that are too large for a single task."""

import hashlib
import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor

from recordlake.runtime.bulk_files import (
    TaskFolder,
    repartition_work_items,
    flat_map_rows,
    run,
    ship_module_to_executors,
)
from recordlake.runtime.files import Location
from recordlake.runtime.scratch import checkpoint_reliably

ship_module_to_executors(__name__)

BLOCK_BYTES = 8 << 20
BLOCKS_PER_TASK = 16

# The CRC-32 generator polynomial in reflected form (lowest power in the highest bit).
_CRC32_POLYNOMIAL = 0xEDB88320


def split_into_blocks(
    root: Location, paths: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per block, with `file_path`, file `size`, and `begin` and `end` offsets.

    An empty file has one empty block. The result is repartitioned for `flat_map_rows`.
    """

    def split_file(folder: TaskFolder, file_path: str) -> Iterator[dict]:
        if (size := folder.info(file_path).size) is None:
            raise FileNotFoundError(folder / file_path)
        for begin in range(0, max(size, 1), block_bytes):
            end = min(begin + block_bytes, size)
            yield {"file_path": file_path, "size": size, "begin": begin, "end": end}

    schema = "file_path string, size bigint, begin bigint, end bigint"
    blocks = flat_map_rows(
        root, repartition_work_items(paths.select("file_path")), split_file, schema
    )
    return repartition_work_items(checkpoint_reliably(blocks), BLOCKS_PER_TASK)


def compute_checksums(
    root: Location, paths: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Compute the `byte_count` and CRC-32 `checksum` of each `file_path`.

    CRCs are linear, so a file's CRC is the XOR of its block CRCs, each shifted by the number of
    bytes that follow the block.
    """

    def compute_block_crc(
        folder: TaskFolder, file_path: str, size: int, begin: int, end: int
    ) -> Iterator[dict]:
        crc = _shift_crc(zlib.crc32(folder.read(file_path, begin, end)), size - end)
        yield {"file_path": file_path, "byte_count": size, "crc": crc}

    schema = "file_path string, byte_count bigint, crc bigint"
    block_crcs = flat_map_rows(
        root, split_into_blocks(root, paths, block_bytes), compute_block_crc, schema
    )
    return block_crcs.groupBy("file_path", "byte_count").agg(
        bit_xor("crc").alias("checksum")
    )


def assemble_files(
    source_root: Location,
    parts: DataFrame,
    target_root: Location,
    in_place: bool | None = None,
) -> None:
    """Assemble files under `target_root` from byte ranges of the files under `source_root`.

    Each row of the materialized table `parts` maps bytes `begin` to `end` of `source` to `offset`
    in `file_path`. Each output file is published atomically.

    On a mounted file system, tasks write `in_place` in parallel, each part at its offset. Other
    stores only support sequential writes, so one task per file copies its parts in order.
    """
    source_path = source_root.qualified()
    write_id = uuid.uuid4().hex
    target_path = target_root.qualified()
    schema = "file_path string"
    parts = parts.select("file_path", "offset", "source", "begin", "end")

    def read_chunks(source: str, begin: int, end: int) -> Iterator[bytes]:
        folder = TaskFolder(source_path)
        if (folder.info(source).size or 0) < end:
            raise OSError(f"{folder / source} is missing or too short")
        for chunk_start in range(begin, end, BLOCK_BYTES):
            yield folder.read(source, chunk_start, min(chunk_start + BLOCK_BYTES, end))

    def get_temp_path(folder: TaskFolder, file_path: str) -> str:
        name = hashlib.sha256(f"{write_id}{file_path}".encode()).hexdigest()
        return posixpath.join(posixpath.dirname(folder / file_path), f".{name}.pending")

    def write_part(
        folder: TaskFolder, file_path: str, offset: int, **source_range
    ) -> list:
        folder.system.create_dir(posixpath.dirname(folder / file_path))
        fd = os.open(get_temp_path(folder, file_path), os.O_WRONLY | os.O_CREAT, 0o666)
        with open(
            fd, "wb"
        ) as file:  # Opened by descriptor to avoid truncating other parts.
            file.seek(offset)
            file.writelines(read_chunks(**source_range))
        return []

    def commit_file(folder: TaskFolder, file_path: str) -> list:
        # An earlier attempt of this task may have already renamed the file.
        if os.path.exists(get_temp_path(folder, file_path)):
            folder.system.move(get_temp_path(folder, file_path), folder / file_path)
        return []

    def copy_in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for file_path, file_parts in groupby(rows, itemgetter("file_path")):
            with TaskFolder(target_path).replacing(file_path) as file:
                for part in file_parts:
                    file.writelines(
                        read_chunks(part["source"], part["begin"], part["end"])
                    )
        return iter(())

    if target_path.startswith("file:") if in_place is None else in_place:
        run(
            flat_map_rows(
                target_root,
                repartition_work_items(parts, BLOCKS_PER_TASK),
                write_part,
                schema,
            )
        )
        run(
            flat_map_rows(
                target_root,
                parts.filter("offset = 0").select("file_path"),
                commit_file,
                schema,
            )
        )
    else:
        num_partitions = target_root.spark.sparkContext.defaultParallelism
        sorted_parts = parts.repartition(
            num_partitions, "file_path"
        ).sortWithinPartitions("file_path", "offset")
        run(sorted_parts.mapInArrow(copy_in_order, schema))


def _shift_crc(crc: int, trailing_bytes: int) -> int:
    """Return a block's contribution to the file CRC, given the number of bytes after the block."""
    factor = 1 << 31 - 8
    while trailing_bytes:
        crc = _gf2_multiply(crc, factor) if trailing_bytes & 1 else crc
        factor = _gf2_multiply(factor, factor)
        trailing_bytes = trailing_bytes >> 1
    return crc


def _gf2_multiply(a: int, b: int) -> int:
    """Multiply two polynomials over GF(2), modulo the CRC-32 generator polynomial."""
    product = 0
    for bit in reversed(range(32)):
        product ^= b * (a >> bit & 1)
        b = b >> 1 ^ _CRC32_POLYNOMIAL * (b & 1)
    return product
