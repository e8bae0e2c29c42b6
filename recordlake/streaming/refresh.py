"""Continuous refresh from the change log, with the same gap detection as the scheduled job.

Upstream publishes its log as *editions*, each a complete snapshot of a rolling window. Every new
edition triggers one run of `plans.refresh`: a delta if it still covers the saved cursor, otherwise
a full rebuild from the record tree, after which the stream resumes delta runs.

The data folder's state records the last applied edition and is committed with the rows. No edition
is lost or applied twice, regardless of where the job stops and even if its checkpoint is replaced.
"""

import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from recordlake.plans.options import Feeds, Options
from recordlake.plans.refresh import refresh
from recordlake.runtime.files import Location
from recordlake.runtime.scratch import Scratch
from recordlake.sinks.data_folder import DataFolder
from recordlake.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

# State key for the timestamp of the last applied log edition.
LAST_EDITION_KEY = "last_log_edition"

_UTC_TIME_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\+00:00"


class LogEditions:
    """A landing directory for change log editions, each named by its download timestamp."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)

    def land(self, change_log: DataFrame, edition_utc: str) -> None:
        """Write an edition atomically. Do nothing if it already exists."""
        if not re.fullmatch(_UTC_TIME_PATTERN, edition_utc):
            raise ValueError(
                f"expected a time like 2026-10-01T07:00:00+00:00, not {edition_utc!r}"
            )
        target = self.root / f"edition-{re.sub('[^0-9]', '', edition_utc)}"
        if target.exists():
            return
        # A sentinel row with a null batch_no lets the stream detect an edition with an empty log.
        sentinel = self.spark.range(1, numPartitions=1).select(
            lit(None).alias("batch_no")
        )
        rows = change_log.unionByName(sentinel, allowMissingColumns=True)
        staging = self.root / f"pending-{uuid.uuid4().hex}"
        rows.withColumn("edition_utc", lit(edition_utc)).write.parquet(staging.path)
        staging.rename(target)

    def stream(self) -> DataFrame:
        """Stream all log batches with their `edition_utc`. An edition never spans micro-batches."""
        reader = self.spark.readStream.schema(
            f"{SCHEMAS['delta_log']}, edition_utc string"
        )
        return reader.parquet((self.root / "edition-*").path)


def follow_log(
    editions: DataFrame,
    folder: DataFolder,
    get_feeds: Callable[[str], Feeds],
    checkpoint: str,
    options: Options | None = None,
    after_step: Callable[[str], None] = log.info,
) -> DataStreamWriter:
    """Run one refresh for each edition in a `LogEditions.stream`, oldest first.

    `get_feeds` is called with the edition's timestamp before each run to load the record tree,
    fetches and catalog, so catalog updates are picked up as they appear. An edition that arrives
    after a newer one was applied is skipped, since the newer one covered it or triggered a rebuild.
    """
    options = replace(options or Options(), mode="auto", limit=0)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with Scratch(folder.spark) as scratch:
            last_applied = folder.current().state.values.get(LAST_EDITION_KEY) or ""
            new_editions = scratch.table(
                batch.filter(col("edition_utc") > last_applied)
            )
            for (edition_utc,) in sorted(
                new_editions.select("edition_utc").distinct().collect()
            ):
                edition_log = new_editions.filter(
                    (col("edition_utc") == edition_utc) & isnotnull("batch_no")
                )
                feeds = replace(
                    get_feeds(edition_utc), delta_log=edition_log.drop("edition_utc")
                )
                run_options, extra_state = replace(options, run_utc=edition_utc), {
                    LAST_EDITION_KEY: edition_utc
                }
                log.info(
                    "%s",
                    refresh(folder, feeds, run_options, after_step, extra_state).line,
                )

    return editions.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
