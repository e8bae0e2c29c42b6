"""Publishing an edition as plain files, for tools that read `shards/*.csv` by pattern or by name.

`sources.plain_folder` describes the layout.
"""

import logging
import math
import posixpath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    inline,
    isnotnull,
    lit,
    map_from_entries,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from recordlake.columns import CHANGE_COLUMNS, COLUMNS, STORED_COLUMNS
from recordlake.functions.csv_text import file_stem, header_line
from recordlake.functions.expressions import collection_literal, is_in_values
from recordlake.functions.text import full_match
from recordlake.operators.pieces import piece_order
from recordlake.operators.stats import HEADER_BYTES, MAX_SHARD_BYTES, warn_oversize
from recordlake.runtime.bulk_files import list_files, write_files, write_lines
from recordlake.runtime.files import Location
from recordlake.runtime.large_files import assemble_files
from recordlake.runtime.scratch import Scratch
from recordlake.runtime.totals import write_with_metrics
from recordlake.sinks.data_folder import RUN_LOG, Edition
from recordlake.sources.plain_folder import (
    CHANGE_FILE_PATTERN,
    RUN_LOG_FILE,
    SHARD_FILE_PATTERN,
    SNAPSHOT_FILE_PATTERN,
    STATE_FILE,
    read_shard_rows,
)
from recordlake.sources.tables import empty_table

log = logging.getLogger(__name__)

# Manifest of published files, each with a content `version`.
# The version is null when unknown, e.g. while the file is being replaced.
_MANIFEST_FILE = ".published/files.json"
_MANIFEST_SCHEMA = "file_path string, version string"
_EMPTIED = "emptied"

_PART_SCHEMA = "file_path string, version string, offset bigint, source string, begin bigint, end bigint"
_BAND_NAME_PATTERN = "cve_-?[0-9]+_(?:and_before|to_now|to_-?[0-9]+)"


class UnmanagedFilesError(RuntimeError):
    """Raised when publishing would overwrite or conflict with files not in the manifest."""


class PlainFolder:
    """An export folder in which each published edition replaces the previous one.

    With `whole_shards`, each shard is a single file, `shards/<shard>.csv`. Otherwise each piece is
    a separate file, so a small delta rewrites only a few of them.

    Previous publications are tracked only through the folder's manifest. Files are replaced one at
    a time, with the state last, so readers see complete files but may see a mix of two editions
    during publishing. To recover from an interruption, publish again.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        whole_shards: bool = False,
        max_shard_bytes: int = MAX_SHARD_BYTES,
        snapshot_piece_ids: int = 100_000,
    ):
        self.spark = spark
        self.root = Location(spark, path)
        self.whole_shards = whole_shards
        self.max_shard_bytes = max_shard_bytes
        self.snapshot_piece_ids = snapshot_piece_ids

    def publish(self, edition: Edition) -> int:
        """Sync the folder with `edition` and return the number of CSV files written.

        Files are never deleted. A CSV that is no longer in the edition, e.g. after the bands
        change, is truncated to its header. Unmanaged files are never modified; if any conflict,
        `UnmanagedFilesError` is raised before anything is written.
        """
        if self.whole_shards:
            warn_oversize(edition.sizes(), self.max_shard_bytes)
        snapshot_files = self._snapshot_names(edition)
        with Scratch(self.spark) as scratch:
            parts = scratch.table(self._parts(edition))
            plan, metrics = write_with_metrics(
                scratch.table,
                self._plan(edition, parts, [RUN_LOG_FILE, STATE_FILE, *snapshot_files]),
                written=count_if(col("is_due") & col("file_path").endswith(".csv")),
                foreign=count_if("is_foreign"),
            )
            if metrics["foreign"]:
                conflicts = (
                    plan.filter("is_foreign")
                    .orderBy("file_path")
                    .select("file_path")
                    .take(10)
                )
                names = ", ".join(name for (name,) in conflicts)
                raise UnmanagedFilesError(
                    f"files in {self.root} are in the way, such as {names}"
                )

            pending = plan.filter("is_due")
            self._record(
                plan.withColumn("version", when(~col("is_due"), col("version")))
            )
            assemble_files(
                edition.folder.root,
                parts.join(pending, "file_path", "left_semi"),
                self.root,
            )
            header_only = pending.filter(col("version") == _EMPTIED).select(
                "file_path", _header()
            )
            text_files = self._text(RUN_LOG_FILE, edition.text(RUN_LOG)).union(
                header_only
            )
            write_files(
                self.root,
                text_files.union(
                    _serialize_snapshot(edition.snapshot(), snapshot_files)
                ),
            )
            self._record(plan)
        write_files(self.root, self._text(STATE_FILE, edition.state.to_json()))
        log.info("%d CSV files written to %s", metrics["written"], self.root)
        return metrics["written"]

    def verify(self, edition: Edition) -> None:
        """Verify that the published shards match the edition by row count and checksum."""

        def compute_checksums(rows: DataFrame) -> set[tuple]:
            row_hash = xxhash64(to_json(struct(*STORED_COLUMNS))).cast("decimal(20)")
            return set(rows.groupBy("shard").agg(count("*"), F.sum(row_hash)).collect())

        actual = compute_checksums(read_shard_rows(self.root, self._recorded()))
        if mismatched := sorted(
            {shard for shard, *_ in actual ^ compute_checksums(edition.rows())}
        ):
            raise ValueError(
                f"the shards {mismatched} in {self.root} differ from the dataset"
            )

    def _parts(self, edition: Edition) -> DataFrame:
        """Return the CSV byte ranges for `assemble_files`. `version` identifies file content."""
        pieces = edition.csv_files().withColumnRenamed("file_path", "source")
        file_name = col("piece")
        checksum = col("checksum")
        preceding_bytes = lit(0)
        if self.whole_shards:
            file_names = {shard: f"{file_stem(shard)}.csv" for shard in edition.shards}
            shard_window = Window.partitionBy("shard")
            file_name = collection_literal(file_names, "map<string, string>")[
                col("shard")
            ]
            checksum = bit_xor("checksum").over(shard_window)
            preceding_bytes = F.sum("bytes").over(
                shard_window.orderBy(piece_order())
            ) - col("bytes")
        # Skip the header of every piece except the first in each file.
        skip_bytes = when(preceding_bytes > 0, HEADER_BYTES).otherwise(0)
        shard_parts = pieces.select(
            *(
                concat(lit("shards/"), file_name),
                F.hex(checksum),
                preceding_bytes + skip_bytes,
            ),
            *("source", skip_bytes, col("bytes") + HEADER_BYTES),
        )
        change_parts = [
            {
                "file_path": f"changes/{posixpath.basename(path)}",
                "version": path,
                "offset": 0,
            }
            | {"source": path, "begin": 0, "end": (edition.folder.root / path).size()}
            for path in edition.manifest.change_files.values()
        ]
        change_parts_expr = inline(
            collection_literal(change_parts, f"array<struct<{_PART_SCHEMA}>>")
        )
        return self.spark.range(1).select(change_parts_expr).union(shard_parts)

    def _plan(
        self, edition: Edition, parts: DataFrame, unversioned_files: list[str]
    ) -> DataFrame:
        """Build the publish plan: each relevant `file_path` with its target `version`.

        `is_due` marks files to write and `is_foreign` marks conflicting unmanaged files.
        `unversioned_files` are always rewritten.
        """
        unversioned_cols = explode(
            collection_literal(unversioned_files, "array<string>")
        ), lit(None)
        expected = parts.select("file_path", "version").distinct()
        expected = expected.union(
            self.spark.range(1).select(*unversioned_cols)
        ).withColumn("wanted", lit(True))
        managed = self._recorded().select("file_path", struct("version").alias("own"))
        existing = list_files(self.root).withColumn("present", lit(True))
        all_files = expected.join(managed, "file_path", "full").join(
            existing, "file_path", "full"
        )

        stem = regexp_extract("file_path", SHARD_FILE_PATTERN, 1)
        shard_stems = map(file_stem, edition.shards)
        is_shard_name = full_match(stem, _BAND_NAME_PATTERN) | is_in_values(
            stem, list(shard_stems)
        )
        is_reserved = full_match(
            "file_path", SHARD_FILE_PATTERN
        ) & is_shard_name | full_match("file_path", SNAPSHOT_FILE_PATTERN)
        is_expected, is_managed, is_present = map(
            isnotnull, ("wanted", "own", "present")
        )
        version = when(is_expected, col("version")).otherwise(_EMPTIED)
        return all_files.filter(
            is_expected | is_present & (is_managed | is_reserved)
        ).select(
            "file_path",
            version.alias("version"),
            (~(is_present & (col("own.version") == version).eqNullSafe(True))).alias(
                "is_due"
            ),
            (is_present & ~is_managed).alias("is_foreign"),
        )

    def _recorded(self) -> DataFrame:
        manifest_file = self.root / _MANIFEST_FILE
        if not manifest_file.exists():
            return empty_table(self.spark, _MANIFEST_SCHEMA)
        return self.spark.read.schema(_MANIFEST_SCHEMA).json(
            manifest_file.path, mode="FAILFAST"
        )

    def _record(self, plan: DataFrame) -> None:
        line = to_json(struct("file_path", "version")).alias("line")
        lines = plan.select(lit(_MANIFEST_FILE).alias("file"), line).repartition(1)
        write_lines(self.root, lines.sortWithinPartitions("line"), "")

    def _snapshot_names(self, edition: Edition) -> list[str]:
        """Return enough file names for the snapshot, reusing all earlier ones so none go stale."""
        min_files = math.ceil(edition.snapshot().count() / self.snapshot_piece_ids)
        file_count = max(
            min_files,
            self._recorded()
            .filter(full_match("file_path", SNAPSHOT_FILE_PATTERN))
            .count(),
        )
        return [
            "kev_snapshot.json",
            *(f"kev_snapshot.{i:06d}.json" for i in range(1, file_count)),
        ]

    def _text(self, file_path: str, text: str) -> DataFrame:
        columns = lit(file_path).alias("file_path"), lit(text).alias("text")
        return self.spark.range(1, numPartitions=1).select(*columns)


def _header() -> Column:
    change_header = when(
        full_match("file_path", CHANGE_FILE_PATTERN), header_line(*CHANGE_COLUMNS)
    )
    return change_header.otherwise(header_line(*COLUMNS))


def _serialize_snapshot(snapshot: DataFrame, file_names: list[str]) -> DataFrame:
    """Hash-partition the snapshot by id into `file_path` and JSON `text` rows with sorted keys."""
    values = struct(
        col("date_added").alias("dateAdded"),
        col("known_ransomware_campaign_use").alias("knownRansomwareCampaignUse"),
    )
    names_array = collection_literal(file_names, "array<string>")
    file_path = names_array[pmod(F.hash("cve_id"), lit(len(file_names)))].alias(
        "file_path"
    )
    entries = map_from_entries(sort_array(collect_list(struct("cve_id", values))))
    file_contents = snapshot.groupBy(file_path).agg(
        to_json(entries, {"ignoreNullFields": "false"}).alias("text")
    )
    all_files = snapshot.sparkSession.range(1).select(
        explode(names_array).alias("file_path")
    )
    return all_files.join(file_contents, "file_path", "left").fillna("{}")
