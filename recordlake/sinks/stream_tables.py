"""Append-only Parquet tables for streaming jobs, with exactly-once micro-batch writes.

    batches/batch=7/table=rows/bucket=3/     output of one micro-batch
    bases/rows/-1/bucket=3/                  base snapshot: seed rows or compacted batches

Spark's file sink is append-only, but these results must be updated when late data arrives. Each
micro-batch therefore appends its changed rows, and readers keep the latest row per key
(merge-on-read). A batch directory is renamed into place only after all its tables are written, so
its existence identifies a replayed batch. To use a table format that supports MERGE, replace only
this module.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamWriter

from recordlake.functions.ids import id_range
from recordlake.operators.keys import last_per_key
from recordlake.runtime.files import Location
from recordlake.runtime.scratch import Scratch
from recordlake.runtime.session import run_concurrently
from recordlake.sources.tables import empty_table

# Metadata columns of an update: an optional tombstone flag and the row version.
DELETED, VERSION = "_deleted", "_version"

# The id of the base snapshot that holds a table's seed rows, and the pointer file it contains
# when those rows are stored externally.
_SEED, _SEED_PATH = -1, "_path"


@dataclass(frozen=True)
class Table:
    """A table definition for a streaming job. Without a `key`, updates are simply appended.

    With a `version_type`, deduplication keeps the highest `VERSION` per key instead of the latest
    row. With `by_bucket`, the table is partitioned by `cve_id` bucket.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    version_type: str | None = None
    by_bucket: bool = False


Updates = Mapping[Table, DataFrame]


class StreamTables:
    """A streaming job's tables and checkpoint, kept in one directory as they must stay in sync.

    Like Spark's state store partition count, the number of `buckets` is fixed when the job first
    starts. It defaults to one per core.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.root = Location(spark, path)
        self._first_buckets = buckets or spark.sparkContext.defaultParallelism

    def read(self, table: Table, buckets: list[int] | None = None) -> DataFrame:
        """Read the table as of the last committed micro-batch, optionally limited to `buckets`."""
        stored = self._stored(table, self.last_batch(), buckets)
        return stored.filter(_is_not_deleted()).drop(DELETED, VERSION)

    def buckets_of(self, batch_df: DataFrame) -> list[int]:
        """Return the distinct buckets of a batch's `cve_id`s. Ids in one range share a bucket."""
        return batch_df.agg(collect_set(self._bucket)).first()[0]

    def last_batch(self) -> int:
        """Return the id of the last committed micro-batch, or -1 if there is none."""
        return max(self._batches(), default=_SEED)

    def seed(self, table: Table, source: DataFrame | str) -> None:
        """Seed a table with its initial rows. No-op if already seeded or the job has started.

        If `source` is the path of a Parquet table, it is read in place and must not change.
        """
        if self._batches() or self._bases(table):
            return
        staging_dir = self._pending()
        if isinstance(source, str):
            (staging_dir / _SEED_PATH).write_text(
                Location(self.spark, source).qualified()
            )
        else:
            self._write(table, source, staging_dir)
        staging_dir.rename(self._base(table, _SEED))

    def upserts(self, stream: DataFrame, table: Table) -> DataStreamWriter:
        """Return a writer that upserts a streaming aggregation's updated rows into `table`."""
        return self._each_batch(stream, lambda batch_df, scratch: {table: batch_df})

    def writer(
        self, stream: DataFrame, transform: Callable[[DataFrame], Updates]
    ) -> DataStreamWriter:
        """Return a writer that atomically commits the updates from `transform` per micro-batch.

        `transform` receives a materialized batch, so it can safely read it multiple times.
        """
        return self._each_batch(
            stream, lambda batch_df, scratch: transform(scratch.table(batch_df))
        )

    def compact(self, table: Table) -> list[str]:
        """Compact a table into a new base snapshot so readers need not scan every micro-batch.

        Safe to call while the job is running. Returns the obsolete directories, for a retention
        job to remove once existing readers have finished.
        """
        last_batch_id = self.last_batch()
        if last_batch_id not in self._bases(table):
            rows = self._stored(table, last_batch_id)
            staging_dir = self._pending()
            # Keep versioned tombstones so that late, older rows cannot restore a deleted key.
            self._write(
                table,
                rows if table.version_type else rows.filter(_is_not_deleted()),
                staging_dir,
            )
            staging_dir.rename(self._base(table, last_batch_id))
        old_bases = [
            self._base(table, base_id).path
            for base_id in self._bases(table)
            if base_id < last_batch_id
        ]
        return old_bases + self._parts(table, _SEED, last_batch_id)

    @cached_property
    def _bucket(self) -> Column:
        count_file = self.root / "buckets"
        if not count_file.exists():
            count_file.write_text(str(self._first_buckets))
        return pmod(F.hash(id_range("cve_id")), lit(int(count_file.read_text())))

    def _each_batch(
        self, stream: DataFrame, build_updates: Callable[[DataFrame, Scratch], Updates]
    ) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if self._batch(batch_id + 1).exists():
                raise RuntimeError(
                    f"the checkpoint in {self.root} is older than its tables"
                )
            if self._batch(batch_id).exists():
                # Replay of a committed batch. Spark must still evaluate it to save its state.
                batch_df.write.format("noop").mode("append").save()
                return
            staging_dir = self._pending()
            with Scratch(self.spark) as scratch:
                writes = [
                    partial(
                        self._write, table, rows, staging_dir / f"table={table.name}"
                    )
                    for table, rows in build_updates(batch_df, scratch).items()
                ]
                run_concurrently(self.spark, *writes)
            staging_dir.rename(self._batch(batch_id))

        writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
        return writer.option("checkpointLocation", (self.root / "checkpoint").path)

    def _write(self, table: Table, rows: DataFrame, target: Location) -> None:
        if table.by_bucket:
            bucketed_rows = rows.withColumn("bucket", self._bucket).hint(
                "rebalance", "bucket"
            )
            bucketed_rows.write.partitionBy("bucket").parquet(target.path)
        else:
            rows.write.parquet(target.path)

    def _stored(
        self, table: Table, last_batch_id: int, buckets: list[int] | None = None
    ) -> DataFrame:
        """Return the current row or tombstone for each key as of `last_batch_id`."""
        base_id = max(
            (batch_id for batch_id in self._bases(table) if batch_id <= last_batch_id),
            default=None,
        )
        update_paths = self._parts(
            table, _SEED if base_id is None else base_id, last_batch_id
        )
        updates = self._scan(
            table, update_paths, buckets, basePath=(self.root / "batches").path
        )
        base = self._scan(table, [], None)
        is_external = False
        if base_id is not None:
            base_dir = self._base(table, base_id)
            is_external = (base_dir / _SEED_PATH).exists()
            path = (base_dir / _SEED_PATH).read_text() if is_external else base_dir.path
            base = self._scan(table, [path], None if is_external else buckets)
        if table.key and update_paths:
            key_cols, candidates = list(table.key), updates
            if table.version_type and not is_external:
                candidates = candidates.unionByName(
                    base.join(updates, key_cols, "left_semi")
                )
            order_cols = [
                *[VERSION] * bool(table.version_type),
                "batch",
                _is_not_deleted(),
            ]
            base = base.join(updates, key_cols, "left_anti")
            updates = last_per_key(candidates, key_cols, order_cols)
            base = base.select(*candidates.columns)
        return base.unionByName(updates).drop("batch")

    def _scan(
        self, table: Table, paths: list[str], buckets: list[int] | None, **options: str
    ) -> DataFrame:
        version_field = (
            f", {VERSION} {table.version_type}" if table.version_type else ""
        )
        schema = f"{table.schema}, {DELETED} boolean{version_field}, batch bigint, bucket int"
        rows = empty_table(self.spark, schema)
        if paths:
            rows = self.spark.read.schema(schema).options(**options).parquet(*paths)
        filtered_rows = (
            rows if buckets is None else rows.filter(col("bucket").isin(buckets))
        )
        return filtered_rows.drop("table", "bucket")

    def _batches(self) -> list[int]:
        return [
            int(name.removeprefix("batch=")) for name in (self.root / "batches").names()
        ]

    def _bases(self, table: Table) -> list[int]:
        return [int(name) for name in (self.root / "bases" / table.name).names()]

    def _parts(self, table: Table, base_id: int, last_batch_id: int) -> list[str]:
        """Return the table's output paths for batches after `base_id` through `last_batch_id`."""
        batch_dirs = (
            self._batch(batch_id) / f"table={table.name}"
            for batch_id in range(base_id + 1, last_batch_id + 1)
        )
        return [batch_dir.path for batch_dir in batch_dirs if batch_dir.exists()]

    def _batch(self, batch_id: int) -> Location:
        return self.root / "batches" / f"batch={batch_id}"

    def _base(self, table: Table, base_id: int) -> Location:
        return self.root / "bases" / table.name / str(base_id)

    def _pending(self) -> Location:
        return self.root / "pending" / uuid.uuid4().hex


def diff_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the upserts and deletes that turn `old_df` into `new_df`, omitting unchanged rows."""
    signed_rows = old_df.withColumn("_sign", lit(-1)).unionByName(
        new_df.withColumn("_sign", lit(1))
    )
    net_counts = signed_rows.groupBy(*new_df.columns).agg(F.sum("_sign").alias("_sign"))
    changed_rows = net_counts.filter(col("_sign") != 0)
    return changed_rows.withColumn(DELETED, col("_sign") < 0).drop("_sign")


def min_time_literal(batch_df: DataFrame, time_col: str) -> Column:
    """Return the batch's minimum timestamp as a literal, so table scans can skip older data."""
    (micros,) = batch_df.agg(unix_micros(F.min(time_col))).first()
    return timestamp_micros(lit(micros).cast("bigint"))


def _is_not_deleted() -> Column:
    return ~col(DELETED).eqNullSafe(True)
