"""Reader for a dataset stored as plain files by this library or another tool.

    shards/<shard>.csv           dataset rows
    kev_snapshot.json            latest KEV catalog snapshot, keyed by CVE ID
    state.json                   run state
    changes/changes_<day>.csv    daily changes
    changes/CHANGELOG.md         run log

Shards, change files and the snapshot may be split into part files, with `.<digits>` before the
extension. Each part file is a standalone CSV or JSON object. All other files are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    greatest,
    lit,
    octet_length,
    regexp_extract,
    size,
    substring_index,
)

from recordlake.columns import CHANGE_COLUMNS, STORED_COLUMNS
from recordlake.functions.csv_text import decode_file_stem, split_rows
from recordlake.functions.documents import parse_json_object
from recordlake.functions.text import full_match
from recordlake.operators.keys import last_per_key
from recordlake.operators.shard_files import parse_csv_files
from recordlake.runtime.bulk_files import list_files, read_files
from recordlake.runtime.files import Location
from recordlake.runtime.large_files import compute_checksums
from recordlake.runtime.scratch import new_scratch_path, materialize_parquet
from recordlake.sources.csv_blocks import count_csv_rows, read_csv_parts
from recordlake.sources.files import SNAPSHOT_ENTRIES_SCHEMA, explode_snapshot_entries
from recordlake.sources.tables import ensure_parallelism
from recordlake.state import RunState

STATE_FILE = "state.json"
RUN_LOG_FILE = "changes/CHANGELOG.md"

# Path patterns for the three file types that can be split. Group 1 captures the parts' shared name.
SHARD_FILE_PATTERN = r"shards/(?=[^/]*\.csv$)([^./]*)[^/]*"
CHANGE_FILE_PATTERN = r"changes/changes_([^./]*)(?:\.[0-9]+)?\.csv"
SNAPSHOT_FILE_PATTERN = r"kev_snapshot()(?:\.[0-9]+)?\.json"


@dataclass(frozen=True)
class PlainFiles:
    """A plain-file dataset as rows of `file_path`, `part_no` and `text`. Large CSVs span multiple parts."""

    files: DataFrame

    @classmethod
    def from_table(cls, files_df: DataFrame) -> "PlainFiles":
        parts_df = files_df.select("file_path", lit(0).alias("part_no"), "file_text")
        return cls(ensure_parallelism(parts_df.withColumnRenamed("file_text", "text")))

    @classmethod
    def from_folder(cls, spark: SparkSession, path: str) -> "PlainFiles":
        """Read the folder once and materialize it in shared storage. Unrecognized files are not opened."""
        root = Location(spark, path)
        if not root.exists():
            raise FileNotFoundError(path)
        paths_df = list_files(root)
        is_state_or_log = col("file_path").isin(STATE_FILE, RUN_LOG_FILE)
        csv_parts_df = read_csv_parts(
            root,
            paths_df.filter(
                _path_matches(SHARD_FILE_PATTERN) | _path_matches(CHANGE_FILE_PATTERN)
            ),
        )
        documents_df = read_files(
            root,
            paths_df.filter(_path_matches(SNAPSHOT_FILE_PATTERN) | is_state_or_log),
        )
        files_df = csv_parts_df.union(documents_df.select("file_path", lit(0), "text"))
        return cls(
            materialize_parquet(files_df, new_scratch_path(spark, "plain-files"))
        )

    def rows(self) -> DataFrame:
        """Return the dataset deduplicated by CVE ID, keeping the last row by file path and row order.

        `shard` is the source file's name up to the first dot, regardless of the row's ID.
        """
        parsed_df = parse_csv_files(self._csv(SHARD_FILE_PATTERN)).fillna("")
        deduplicated_df = last_per_key(
            parsed_df, ["cve_id"], ["file_path", "part_no", "row_no"]
        )
        return deduplicated_df.withColumn(
            "shard", _extract_name(SHARD_FILE_PATTERN)
        ).select(*STORED_COLUMNS)

    def changes(self) -> DataFrame:
        parsed_df = parse_csv_files(self._csv(CHANGE_FILE_PATTERN), CHANGE_COLUMNS)
        return parsed_df.select(*CHANGE_COLUMNS).fillna("").distinct()

    def snapshot(self) -> DataFrame:
        """Return the snapshot deduplicated by CVE ID, keeping the last entry by file path.

        A part file that is not a single JSON object is treated as empty.
        """
        wrapped_json = concat(lit('{"entries":'), "text", lit("}"))
        entries = parse_json_object(
            wrapped_json, f"entries: {SNAPSHOT_ENTRIES_SCHEMA}"
        ).entries
        entries_df = explode_snapshot_entries(
            self.files.filter(_path_matches(SNAPSHOT_FILE_PATTERN)),
            entries,
            "file_path",
        )
        return last_per_key(entries_df, ["cve_id"], ["file_path"]).drop("file_path")

    def state(self) -> RunState:
        """Return the run state, or the defaults if the file is missing or not a single JSON object."""
        return RunState.from_json(self.text(STATE_FILE))

    def text(self, file_path: str) -> str | None:
        row = self.files.filter(col("file_path") == file_path).first()
        return row and row.text

    def inventory(self) -> DataFrame:
        """Summarize the dataset by `kind` and `name`, aggregating across part files.

        `row_count` is the number of CSV data rows or snapshot IDs, or the total recorded in the
        state. `data_bytes` is the CSV size excluding headers, and `saved_cursor` is the state's
        cursor. Empty shards are omitted.
        """
        header = regexp_extract("text", r"^[^\n]*\n?", 0)

        def summarize_csv_files(kind: str, pattern: str) -> DataFrame:
            by_name = self.files.filter(_path_matches(pattern)).groupBy(
                _extract_name(pattern).alias("name")
            )
            return by_name.agg(
                lit(kind).alias("kind"),
                _row_count(),
                F.sum(octet_length("text") - octet_length(header)).alias("data_bytes"),
            )

        def build_summary_columns(
            kind: str, row_count: Column, cursor: str | None = None
        ) -> list[Column]:
            key_cols = lit(kind).alias("kind"), lit("").alias("name")
            saved_cursor = lit(cursor).cast("string").alias("saved_cursor")
            return [
                *key_cols,
                row_count.try_cast("bigint").alias("row_count"),
                saved_cursor,
            ]

        state = self.state()
        inventory_df = summarize_csv_files("shard", SHARD_FILE_PATTERN).filter(
            "row_count > 0"
        )
        state_file_df = self.files.filter(col("file_path") == STATE_FILE)
        for summary_df in (
            summarize_csv_files("changes", CHANGE_FILE_PATTERN),
            self.snapshot().agg(*build_summary_columns("snapshot", count("*"))),
            state_file_df.select(
                *build_summary_columns("state", lit(state["total_rows"]), state.cursor)
            ),
        ):
            inventory_df = inventory_df.unionByName(
                summary_df, allowMissingColumns=True
            )
        return inventory_df.select(
            "kind", "name", "row_count", "data_bytes", "saved_cursor"
        )

    def _csv(self, pattern: str) -> DataFrame:
        return self.files.filter(_path_matches(pattern)).withColumnRenamed(
            "text", "csv_text"
        )


def read_shard_rows(root: Location, paths_df: DataFrame) -> DataFrame:
    """Read all rows, including duplicates, from the shard files among `paths_df`."""
    parts_df = read_csv_parts(root, paths_df.filter(_path_matches(SHARD_FILE_PATTERN)))
    parsed_df = parse_csv_files(parts_df.withColumnRenamed("text", "csv_text")).fillna(
        ""
    )
    return parsed_df.withColumn("shard", _extract_name(SHARD_FILE_PATTERN)).select(
        *STORED_COLUMNS
    )


def describe_shard_files(root: Location) -> DataFrame:
    """Return the `file_name`, `row_count`, `byte_count` and CRC-32 `checksum` of each shard file."""
    paths_df = list_files(root).filter(_path_matches(SHARD_FILE_PATTERN))
    file_name = substring_index("file_path", "/", -1).alias("file_name")
    stats_df = count_csv_rows(root, paths_df).join(
        compute_checksums(root, paths_df), "file_path"
    )
    return stats_df.select(file_name, "row_count", "byte_count", "checksum")


def _row_count() -> Column:
    """Return an aggregate expression that counts data rows across CSV parts."""
    return F.sum(greatest(size(split_rows("text")) - 1, lit(0))).alias("row_count")


def _path_matches(pattern: str) -> Column:
    return full_match("file_path", pattern)


def _extract_name(pattern: str) -> Column:
    return decode_file_stem(regexp_extract("file_path", pattern, 1))
