"""Versioned storage for the published dataset, its change files, reports and run state.

    state/00000007.json      run state, including per-shard statistics
    runs/00000007-1f0c…/     outputs of a single run
        shards/….csv         pieces written by the run
        pieces/              index of all current pieces, across all runs
        changes/….csv        daily change file
        kev_snapshot/  quarantine/  CHANGELOG.md  STATS.md  report.json
    rows/run=…/section=…/    the same pieces as one partitioned Parquet table

A run writes only to its own directories and commits the state last. Until then readers see the
previous edition, so a run can be safely retried after a failure at any point. Unchanged data stays
where an earlier run wrote it.

Current rows are selected by joining against the piece index. Spark's dynamic partition pruning
limits the scan to matching partitions, so the index is never collected to the driver.

A run that is immediately followed by another may *defer* its changes instead of rewriting pieces.
Deferred changes are merged on read until the next merge compacts them into the pieces.
"""

import copy
import json
import uuid
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    format_string,
    isnull,
    lit,
    regexp_extract,
    sequence,
    split,
    struct,
    when,
)

from recordlake.columns import STORED_COLUMNS
from recordlake.functions.expressions import collection_literal, is_in_values
from recordlake.functions.ids import id_year
from recordlake.operators.merge import (
    CHANGE_SCHEMA,
    apply_changes,
    filter_stored_by_ids,
)
from recordlake.operators.pieces import (
    choose_target_rows,
    find_containing_pieces,
    get_affected_keys,
)
from recordlake.operators.stats import (
    HEADER_BYTES,
    ShardSize,
    collect_sizes,
    measure_shards,
)
from recordlake.runtime.bulk_files import list_files
from recordlake.runtime.files import Location
from recordlake.runtime.scratch import Scratch, materialize_parquet
from recordlake.runtime.session import run_concurrently
from recordlake.runtime.totals import write_with_metrics
from recordlake.sinks import csv_export
from recordlake.sinks.commits import CommitLog
from recordlake.sinks.id_tables import id_filter, id_writer
from recordlake.sources.tables import SCHEMAS, empty_table
from recordlake.state import UNFLAGGED_KEY, RunLine, RunState

MANIFEST_KEY = "published_files"
PIECES = "pieces"
SNAPSHOT = "kev_snapshot"
RUN_LOG = "CHANGELOG.md"
STATS_REPORT = "STATS.md"

# A piece is identified by its CSV file name. `bytes` excludes the header.
PIECE_SCHEMA = """run string, section int, piece string, shard string, head string,
    rows bigint, bytes bigint, checksum bigint, year_min int, year_max int"""

# Broadcast piece keys up to this count. Above it, Spark chooses the join strategy by size.
MAX_BROADCAST_PIECES = 2_000_000

_PIECE_KEY_COLUMNS = ["run", "section", "piece"]
_ROWS_SCHEMA = f"""{SCHEMAS["shard_rows"]}, piece string, head string,
    line_bytes bigint, line_hash bigint, run string, section int"""
_MIN_GROUP_ROWS = 1000
_RUN_LOG_HEADER = (
    "# Run log\n\nOldest first: day, mode, rows added / updated / removed, total.\n\n"
)


@dataclass
class Manifest:
    """File locations and statistics for an edition. Paths in the data folder are relative to it.

    Attributes:
        piece_rows: Target rows per piece; None until the first dataset is stored.
        piece_count: Number of current pieces.
        runs: Runs that wrote the current pieces.
        sizes: Per-shard statistics.
        adopted_table: Path of the external table that still backs `adopted_shards`.
        deferred: Change tables not yet merged into `deferred_shards`, oldest first.
    """

    piece_rows: int | None = None
    piece_count: int = 0
    runs: list[str] = field(default_factory=list)
    sizes: dict[str, ShardSize] = field(default_factory=dict)
    adopted_table: str | None = None
    adopted_shards: list[str] = field(default_factory=list)
    deferred: list[str] = field(default_factory=list)
    deferred_shards: list[str] = field(default_factory=list)
    change_files: dict[str, str] = field(default_factory=dict)
    outputs: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        self.sizes = {shard: ShardSize(*size) for shard, size in self.sizes.items()}


class DataFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Location(spark, path)
        self.commits = CommitLog(self.root / "state")

    def current(self) -> "Edition":
        """Return the latest committed edition, or an empty one for a new folder."""
        return self.edition(self.commits.last_number())

    def edition(self, number: int) -> "Edition":
        state_data = json.loads(self.commits.read(number)) if number else {}
        manifest_data = state_data.pop(MANIFEST_KEY, {})
        if manifest_data and "piece_rows" not in manifest_data:
            raise ValueError(
                f"{self.root} has a layout before version 0.3; use a new folder"
            )
        return Edition(
            self, number, RunState().updated(state_data), Manifest(**manifest_data)
        )

    def superseded(self, keep_editions: int = 1) -> Iterator[str]:
        """Return files and directories that no retained edition references, for a retention job.

        Output from in-progress runs is excluded.
        """
        if keep_editions < 1:
            raise ValueError("the current edition must be kept")
        latest = self.commits.last_number()
        path = col("file_path")
        used_paths = empty_table(self.spark, "file_path string")
        for number in range(max(latest - keep_editions, 0) + 1, latest + 1):
            used_paths = used_paths.union(self.edition(number).used_paths())
        used_ancestors = _with_ancestors(used_paths).groupBy("ancestor")
        used_ancestors = used_ancestors.agg(
            bool_or(col("ancestor") == path).alias("wholly")
        )

        run_number = regexp_extract(path, "^(?:runs/|rows/run=)([0-9]+)-", 1).try_cast(
            "int"
        )
        files = list_files(self.root).filter(
            (run_number <= latest) & ~path.rlike("/[._][^/]*$")
        )
        unused_files = (
            _with_ancestors(files)
            .join(used_ancestors, "ancestor", "left")
            .groupBy("file_path")
            .agg(
                bool_or("wholly").eqNullSafe(True).alias("is_used"),
                F.min(when(isnull("wholly"), col("ancestor"))).alias("top"),
            )
            .filter("NOT is_used")
        )
        unused_roots = (
            unused_files.select("top").distinct().orderBy("top").toLocalIterator()
        )
        return (self.locate(unused_root) for (unused_root,) in unused_roots)

    def locate(self, path: str) -> str:
        """Resolve a manifest path to a full path."""
        return (self.root / path).path if path.startswith(("runs/", "rows/")) else path


@dataclass
class Edition:
    """A version of the dataset and its auxiliary outputs, as produced by one run."""

    folder: DataFolder
    number: int
    state: RunState
    manifest: Manifest

    @property
    def shards(self) -> list[str]:
        return sorted(self.manifest.sizes)

    @property
    def row_count(self) -> int:
        return sum(size.rows for size in self.manifest.sizes.values())

    @property
    def lacks_csv(self) -> bool:
        """Whether any rows exist only in an adopted table or in deferred changes."""
        return bool(self.manifest.adopted_shards or self.manifest.deferred)

    def sizes(self) -> dict[str, ShardSize]:
        return dict(sorted(self.manifest.sizes.items()))

    def pieces(self) -> DataFrame:
        """Return the piece index: one `PIECE_SCHEMA` row per piece, none for adopted shards."""
        return self.table(PIECES, PIECE_SCHEMA)

    def rows(self) -> DataFrame:
        """Return the full dataset with deferred changes applied."""
        return self._with_deferred(self._rows_in(self.pieces(), self.shards))

    def rows_near(self, ids: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the given `cve_id`s, across all shards.

        Only partitions with candidate pieces are read. Small lookups scan about a row group per id.
        """
        if not self.manifest.piece_count:
            return self.rows()
        shard = explode(collection_literal(self.shards, "array<string>")).alias("shard")
        lookup_keys = ids.select("cve_id", shard, lit(False).alias("just_before"))
        candidate_rows = self._rows_in(self._pieces_around(lookup_keys), self.shards)
        return self._with_deferred(candidate_rows).filter(id_filter(ids))

    def rows_of(self, ids: DataFrame) -> DataFrame:
        """Return the rows matching the given `cve_id`s."""
        return filter_stored_by_ids(ids, self.rows_near(ids))

    def piece_rows(self, pieces: DataFrame, skip_unreadable: bool = False) -> DataFrame:
        """Read the rows of the given `pieces`, including the `piece` column.

        `skip_unreadable` ignores corrupt files and missing runs, so callers that set it must
        validate the result.
        """
        # Pieces are never empty, but dynamic partition pruning needs a filter on this join side.
        piece_keys = pieces.filter(col("rows") > 0).select(*_PIECE_KEY_COLUMNS)
        if self.manifest.piece_count <= MAX_BROADCAST_PIECES:
            piece_keys = broadcast(piece_keys)
        stored = self._written_by(self.manifest.runs, skip_unreadable)
        return stored.join(piece_keys, _PIECE_KEY_COLUMNS, "left_semi").select(
            *STORED_COLUMNS, "piece"
        )

    def csv_files(self) -> DataFrame:
        """Return the piece index with each CSV's `file_path`, relative to the data folder."""
        if self.lacks_csv:
            raise ValueError(
                "some rows have no CSV yet: call maintenance.export_adopted"
            )
        return self.pieces().withColumn("file_path", csv_path())

    def change_files(self) -> dict[str, str]:
        """Return the change file path for each run date."""
        files = sorted(self.manifest.change_files.items())
        return {day: self.folder.locate(path) for day, path in files}

    def used_paths(self) -> DataFrame:
        """Return the `file_path` of every file or whole directory this edition references."""
        manifest = self.manifest
        paths = [
            *manifest.change_files.values(),
            *manifest.outputs.values(),
            *manifest.deferred,
        ]
        output_paths = self.folder.spark.range(1).select(
            explode(collection_literal(paths, "array<string>"))
        )
        section_path = format_string("rows/run=%s/section=%d", "run", "section")
        piece_paths = self.pieces().select(explode(array(csv_path(), section_path)))
        return output_paths.union(piece_paths).toDF("file_path")

    def output_path(self, name: str) -> str | None:
        """Return the latest path of the table or text output `name`, or None if there is none."""
        path = self.manifest.outputs.get(name)
        return path and self.folder.locate(path)

    def table(self, name: str, schema: str) -> DataFrame:
        """Read an auxiliary table, or return an empty DataFrame if it has not been written."""
        spark = self.folder.spark
        path = self.output_path(name)
        return (
            spark.read.schema(schema).parquet(path)
            if path
            else empty_table(spark, schema)
        )

    def text(self, name: str) -> str:
        path = self.output_path(name)
        return Location(self.folder.spark, path).read_text() if path else ""

    def snapshot(self) -> DataFrame:
        """Return the latest saved snapshot of the Known Exploited Vulnerabilities (KEV) catalog."""
        return self.table(SNAPSHOT, SCHEMAS["kev_snapshot"])

    def flagged_by(self) -> DataFrame:
        """Return the KEV snapshot that the stored flags reflect; empty if a rebuild ignored it."""
        if self.state.values.get(UNFLAGGED_KEY):
            return empty_table(self.folder.spark, SCHEMAS["kev_snapshot"])
        return self.snapshot()

    def draft(self) -> "Draft":
        """Create a draft of the next edition from a copy of this one."""
        number = self.number + 1
        run_id = f"{number:08d}-{uuid.uuid4().hex[:12]}"
        return Draft(
            self.folder, number, self.state, copy.deepcopy(self.manifest), run_id
        )

    def _deferred(self) -> DataFrame:
        """Union the deferred change tables, with their run order in `turn`. Needs at least one."""
        reader = self.folder.spark.read.schema(CHANGE_SCHEMA)
        tables = (
            reader.parquet(self.folder.locate(path)).withColumn("turn", lit(run_index))
            for run_index, path in enumerate(self.manifest.deferred)
        )
        return reduce(DataFrame.union, tables).fillna("", list(STORED_COLUMNS))

    def _with_deferred(self, rows: DataFrame) -> DataFrame:
        return (
            apply_changes(rows, _get_latest_changes(self._deferred()))
            if self.manifest.deferred
            else rows
        )

    def _pieces_around(self, lookup_keys: DataFrame) -> DataFrame:
        return find_containing_pieces(
            lookup_keys, self.pieces(), self.manifest.piece_count
        )

    def _rows_in(self, pieces: DataFrame, shards: Collection[str]) -> DataFrame:
        """Read the rows of `pieces`, plus those of any adopted shards in `shards`."""
        spark = self.folder.spark
        schema = SCHEMAS["shard_rows"]
        rows = empty_table(spark, schema)
        if self.manifest.piece_count:
            rows = self.piece_rows(pieces).drop("piece")
        if adopted := set(shards).intersection(self.manifest.adopted_shards):
            table = spark.read.schema(schema).parquet(self.manifest.adopted_table)
            rows = rows.union(table.filter(is_in_values(col("shard"), adopted)))
        return rows

    def _written_by(
        self, runs: Collection[str], skip_unreadable: bool = False
    ) -> DataFrame:
        """Read all rows written by `runs`, including superseded rows."""
        spark = self.folder.spark
        table_dir = self.folder.root / "rows"
        reader = spark.read.schema(_ROWS_SCHEMA).option("basePath", table_dir.path)
        if skip_unreadable:
            reader = reader.option("ignoreCorruptFiles", True)
            runs = [run for run in runs if (table_dir / f"run={run}").exists()]
        if not runs:
            return empty_table(spark, _ROWS_SCHEMA)
        return reader.parquet(*(f"{table_dir}/run={run}" for run in runs))


@dataclass
class Draft(Edition):
    """An uncommitted edition, invisible to readers until `commit`.

    `is_replaced` is set when the dataset is fully overwritten rather than updated incrementally.
    """

    run: str
    is_replaced: bool = False

    def replace_dataset(
        self, rows: DataFrame, row_count: int, piece_rows: int | None
    ) -> None:
        """Overwrite all shards with `rows`. `row_count` may be an estimate.

        `piece_rows` defaults to the current target size; a new dataset derives it from `row_count`.
        """
        self._clear(
            piece_rows or self.manifest.piece_rows or choose_target_rows(row_count)
        )
        self._store(rows, row_count, kept=self.pieces())

    def replace_pieces(
        self, pieces: DataFrame, rows: DataFrame, row_count: int
    ) -> None:
        """Replace `pieces` with `rows`, which must not include rows from any other piece.

        `row_count` may be an estimate.
        """
        self._store(
            rows,
            row_count,
            kept=self.pieces().join(pieces, _PIECE_KEY_COLUMNS, "left_anti"),
        )

    def adopt_table(self, path: str, piece_rows: int | None = None) -> None:
        """Register an existing Parquet table as the dataset without copying it.

        Each shard is split into pieces by the first run that changes it.
        """
        table_path = Location(self.folder.spark, path).qualified()
        rows = self.folder.spark.read.schema(SCHEMAS["shard_rows"]).parquet(table_path)
        sizes = collect_sizes(measure_shards(rows))
        self._clear(
            piece_rows or choose_target_rows(sum(size.rows for size in sizes.values()))
        )
        self.manifest.adopted_table, self.manifest.adopted_shards = table_path, sorted(
            sizes
        )
        self._set_sizes(sizes)

    def export_adopted(self) -> None:
        """Split all adopted shards into pieces and merge any deferred changes."""
        self._rewrite([], self.shards, added=0)

    def merge(self, changes: DataFrame, shards: Collection[str], added: int) -> None:
        """Merge a materialized table of `changes` into `shards` by rewriting the affected pieces.

        Deferred changes are applied first. Pieces and shards that become empty are dropped.
        """
        self._rewrite([changes], shards, added)

    def merge_deferred(self) -> None:
        """Merge the deferred changes by rewriting the affected pieces."""
        self._rewrite([], (), added=0)

    def defer(
        self, name: str, shards: Collection[str], sizes: dict[str, ShardSize]
    ) -> None:
        """Register change table `name` to be merged into `shards` on read, rewriting no pieces.

        No change may be `flags_only`. `sizes` holds the post-change statistics for all shards.
        """
        manifest = self.manifest
        manifest.deferred.append(manifest.outputs[name])
        manifest.deferred_shards = sorted({*manifest.deferred_shards, *shards})
        self._set_sizes(sizes)

    def write_change_files(
        self,
        changes: DataFrame,
        counts: Mapping[str, int] | None = None,
        max_rows: int = csv_export.MAX_CHANGE_ROWS,
    ) -> dict[str, csv_export.ChangeFile]:
        """Write one change file per day, superseding any earlier file for that day."""
        files = csv_export.write_change_files(
            changes, self._own("changes"), counts, max_rows
        )
        for day, file in files.items():
            self.manifest.change_files[day] = file.path.removeprefix(
                f"{self.folder.root}/"
            )
        return files

    def write_table(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Write `df` as the new version of table `name` and return the materialized table."""
        table = materialize_parquet(df, self._own(name).path, *partition_by)
        self.manifest.outputs[name] = f"runs/{self.run}/{name}"
        return table

    def write_text(self, name: str, text: str) -> None:
        self._own(name).write_text(text)
        self.manifest.outputs[name] = f"runs/{self.run}/{name}"

    def withdraw(self, name: str) -> None:
        """Remove the table or text output `name` from this edition's manifest."""
        self.manifest.outputs.pop(name, None)

    def append_run_line(self, line: RunLine) -> None:
        existing_log = self.text(RUN_LOG) or _RUN_LOG_HEADER
        self.write_text(RUN_LOG, existing_log.removesuffix("\n") + f"\n{line}\n")

    def commit(self) -> Edition:
        """Commit the state, atomically publishing everything written so far."""
        document = self.state.updated({MANIFEST_KEY: vars(self.manifest)})
        self.folder.commits.write(self.number, document.to_json())
        return Edition(
            self.folder, self.number, self.state, copy.deepcopy(self.manifest)
        )

    def _clear(self, piece_rows: int) -> None:
        self.withdraw(PIECES)
        self.is_replaced, manifest = True, self.manifest
        manifest.piece_rows, manifest.piece_count, manifest.runs = piece_rows, 0, []
        manifest.adopted_table, manifest.adopted_shards = None, []
        manifest.deferred, manifest.deferred_shards = [], []

    def _rewrite(
        self, changes: list[DataFrame], shards: Collection[str], added: int
    ) -> None:
        """Apply deferred and new changes, then write the affected pieces and adopted `shards`."""
        manifest = self.manifest
        changes_to_apply = changes
        row_count = added
        shards = {*shards, *manifest.deferred_shards}
        with Scratch(self.folder.spark) as scratch:
            if manifest.deferred:
                deferred = self._deferred()
                is_removed = col("change_type") == "removed"
                net_changes, metrics = write_with_metrics(
                    scratch.table,
                    _get_latest_changes(deferred),
                    rows=count_if(~is_removed),
                )
                # Piece lookup needs earlier changes too: an id's first one has its stored location.
                changes, changes_to_apply = [deferred, *changes], [
                    net_changes,
                    *changes,
                ]
                row_count += metrics["rows"]

            affected_pieces = self.pieces().limit(0)
            if manifest.piece_count and changes:
                affected_keys = (
                    get_affected_keys(table, manifest.piece_rows) for table in changes
                )
                matched_pieces = self._pieces_around(
                    reduce(DataFrame.union, affected_keys)
                )
                affected_pieces, metrics = write_with_metrics(
                    scratch.table, matched_pieces, rows=F.sum("rows")
                )
                row_count += metrics["rows"] or 0
            rows = reduce(
                apply_changes, changes_to_apply, self._rows_in(affected_pieces, shards)
            )

            adopted = shards.intersection(manifest.adopted_shards)
            row_count += sum(
                size.rows for name, size in manifest.sizes.items() if name in adopted
            )
            manifest.adopted_shards = sorted(set(manifest.adopted_shards) - adopted)
            manifest.deferred, manifest.deferred_shards = [], []
            manifest.piece_rows = manifest.piece_rows or choose_target_rows(row_count)
            self.replace_pieces(affected_pieces, rows, row_count)

    def _store(self, rows: DataFrame, row_count: int, kept: DataFrame) -> None:
        """Write `rows` to Parquet, export that to CSV, and index the new and `kept` pieces."""
        manifest = self.manifest
        target = self.folder.root / "rows" / f"run={self.run}"
        partitioned_rows = csv_export.in_pieces(rows, manifest.piece_rows, row_count)
        rows_per_group = max(manifest.piece_rows, _MIN_GROUP_ROWS)
        id_writer(partitioned_rows, "section", rows_per_group).parquet(target.path)

        stored = self._written_by([self.run])
        stats_aggs = count("*"), F.sum("line_bytes"), bit_xor("line_hash")
        year_aggs = F.min(id_year("cve_id")), F.max(id_year("cve_id"))
        new_pieces = stored.groupBy(*_PIECE_KEY_COLUMNS, "shard", "head").agg(
            *stats_aggs, *year_aggs
        )
        run_concurrently(
            self.folder.spark,
            lambda: csv_export.write_pieces(stored, self._own("shards")),
            lambda: self._sum_up(self.write_table(PIECES, kept.union(new_pieces))),
        )

    def _sum_up(self, pieces: DataFrame) -> None:
        """Update the manifest from the piece index, collecting one row per shard to the driver."""
        size_aggs = (
            F.sum("rows"),
            F.sum("bytes") + HEADER_BYTES,
            F.min("year_min"),
            F.max("year_max"),
        )
        stats_df = pieces.groupBy("shard").agg(
            count("*"), collect_set("run"), struct(*size_aggs)
        )
        manifest = self.manifest
        shard_stats = stats_df.toDF("shard", "pieces", "runs", "size").collect()
        manifest.piece_count = sum(row.pieces for row in shard_stats)
        manifest.runs = sorted({run for row in shard_stats for run in row.runs})
        if not manifest.deferred:
            adopted_sizes = {
                shard: manifest.sizes[shard] for shard in manifest.adopted_shards
            }
            self._set_sizes(
                adopted_sizes | {row.shard: ShardSize(*row.size) for row in shard_stats}
            )

    def _set_sizes(self, sizes: dict[str, ShardSize]) -> None:
        self.manifest.sizes = sizes
        shard_stats = {shard: size._asdict() for shard, size in self.sizes().items()}
        self.state = self.state.updated(
            {"shards": shard_stats, "total_rows": self.row_count}
        )

    def _own(self, name: str) -> Location:
        return self.folder.root / "runs" / self.run / name


def csv_path() -> Column:
    """Return an expression for a piece's CSV path, relative to the data folder."""
    return format_string("runs/%s/shards/%s", "run", "piece")


def _get_latest_changes(deferred: DataFrame) -> DataFrame:
    """Return the deferred changes with the highest `turn` for each id."""
    latest_run_index = F.max("turn").over(Window.partitionBy("cve_id"))
    return (
        deferred.withColumn("last", latest_run_index)
        .filter("turn = last")
        .drop("turn", "last")
    )


def _with_ancestors(paths: DataFrame) -> DataFrame:
    """Explode each `file_path` into a row per `ancestor`, from its run directory down to itself."""
    depths = sequence(lit(2), F.size(split("file_path", "/")))
    exploded = paths.withColumn("depth", explode(depths))
    return exploded.selectExpr(
        "file_path", "substring_index(file_path, '/', depth) AS ancestor"
    )
