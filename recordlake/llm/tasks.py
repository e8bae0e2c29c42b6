"""Run NumPy code in Spark tasks on Arrow batches of bounded size."""

import io
import math
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import wraps
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordlake.llm.arrays import segment_bounds, run_start_mask
from recordlake.runtime.files import Location
from recordlake.runtime.scratch import new_scratch_path

# An output batch, as a mapping from column name to an array or list of values.
Columns = Mapping[str, Any]

# Both the JVM and Python hold several copies of a batch, so Spark's default is too large for texts.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "5m"

_contexts_with_library: WeakSet = WeakSet()
_worker_cache: dict = {}


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's batches and convert the output to `schema`.

    Sets a small Arrow batch size on the session unless one is already configured.
    """
    spark = df.sparkSession
    _ship_library(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_SIZE)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Workers are reused across tasks. Sharing an allocator lets Arrow and NumPy reuse each
        # other's freed memory, and allows all of it to be released at the end.
        pa.set_memory_pool(pool := pa.system_memory_pool())
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        pool.release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_text_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str, **limits
) -> DataFrame:
    """Apply `func` to each size-limited batch of `df`. `limits` are passed to `split_batches`."""
    return map_partitions(
        df, lambda batches: map(func, split_batches(batches, **limits)), schema
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 19, max_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Split batches by text size and row count. A row over `max_bytes` gets its own batch."""
    for batch in batches:
        text_columns = (
            column
            for column in batch.columns
            if column.type in (pa.string(), pa.binary())
        )
        byte_offsets = segment_bounds(
            sum(pc.binary_length(text).fill_null(0).to_numpy() for text in text_columns)
        )
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, max_rows))
            yield batch.slice(start, num_rows)
            start += num_rows


def map_groups(
    df: DataFrame,
    key_columns: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group. The caller must bound the group size.

    `key_columns` must contain non-null integers. Many small groups are sent to Python in a single
    batch, whereas `applyInArrow` would make one round trip per group.
    """

    def iter_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, current_key = [], None
        for batch in batches:
            keys = np.column_stack([batch[name].to_numpy() for name in key_columns])
            group_starts = np.flatnonzero(run_start_mask(*keys.T)).tolist()
            for start, end in zip(group_starts, [*group_starts[1:], batch.num_rows]):
                if buffer and keys[start].tolist() != current_key:
                    yield pa.concat_batches(buffer)
                    buffer = []
                buffer.append(batch.slice(start, end - start))
                current_key = keys[start].tolist()
        if buffer:
            yield pa.concat_batches(buffer)

    partitioned_df = df.repartition(*key_columns).sortWithinPartitions(*key_columns)
    return map_partitions(
        partitioned_df, lambda batches: map(func, iter_groups(batches)), schema
    )


def sum_partitions(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], np.ndarray], size: int
) -> np.ndarray:
    """Apply `func` to each partition and sum the resulting vectors of length `size`.

    Uses tree aggregation, so only one vector is collected to the driver.
    """

    def serialize_vector(vector: np.ndarray) -> list[Columns]:
        return (
            [{"vector": [vector.astype(np.float64).tobytes()]}] if vector.any() else []
        )

    def sum_vectors(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        values = (value for batch in batches for value in batch["vector"])
        return sum(
            (np.frombuffer(value.as_buffer()) for value in values), np.zeros(size)
        )

    sums_df = map_partitions(
        df, lambda batches: serialize_vector(func(batches)), "vector binary"
    )
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / 8)
        repartitioned_df = sums_df.repartition(num_partitions)
        sums_df = map_partitions(
            repartitioned_df,
            lambda batches: serialize_vector(sum_vectors(batches)),
            "vector binary",
        )
    return sum((np.frombuffer(row.vector) for row in sums_df.collect()), np.zeros(size))


def resident(build: Callable[[Any], Any]) -> Callable[[Any], Any]:
    """Cache the result of `build` on the worker for reuse by later tasks.

    All decorated functions share a single-entry cache, so a miss evicts the previous result.
    """

    @wraps(build)
    def get_or_build(config: Any) -> Any:
        if (result := _worker_cache.get((build, config))) is None:
            _worker_cache.clear()
            result = _worker_cache[build, config] = build(config)
        return result

    return get_or_build


def _ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors once, so it does not have to be installed there."""
    if spark.sparkContext in _contexts_with_library:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path in package_dir.rglob("*.py"):
            archive.writestr(
                str(path.relative_to(package_dir.parent)), path.read_bytes()
            )
    target = (
        Location(spark, new_scratch_path(spark, "code"))
        / f"recordlake-{uuid.uuid4().hex}.zip"
    )
    target.write_bytes(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(target.qualified())
    _contexts_with_library.add(spark.sparkContext)
