"""Maintenance jobs for a data folder. Each job atomically publishes a new edition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, sha2, substring_index

from recordlake.columns import CHANGE_COLUMNS, STORED_COLUMNS, string_schema
from recordlake.functions.dates import run_day
from recordlake.operators.keys import lookup_join
from recordlake.plans import product_index
from recordlake.plans.options import Options
from recordlake.plans.refresh import publish
from recordlake.runtime.bulk_files import read_files
from recordlake.runtime.files import Location
from recordlake.runtime.scratch import Scratch
from recordlake.runtime.session import run_concurrently
from recordlake.runtime.totals import write_with_metrics
from recordlake.sinks.csv_export import MAX_CHANGE_ROWS, ChangeFile
from recordlake.sinks.data_folder import (
    RUN_LOG,
    SNAPSHOT,
    DataFolder,
    Draft,
    Edition,
    csv_path,
)
from recordlake.sinks.plain_folder import PlainFolder
from recordlake.sources.plain_folder import RUN_LOG_FILE, PlainFiles
from recordlake.state import RunState

QUARANTINED_ROWS = "quarantine/rows"
QUARANTINED_ROWS_SCHEMA = string_schema((*STORED_COLUMNS, "problem"))


def register_existing_dataset(
    folder: DataFolder,
    rows_path: str,
    snapshot_path: str | None = None,
    state: RunState | None = None,
    run_log: str | None = None,
    piece_rows: int | None = None,
) -> Edition:
    """Register an existing Parquet dataset, along with its snapshot, state and run log.

    The tables are referenced in place and never modified. Runs write CSV only for the shards they
    update; `export_adopted` exports the rest.
    """
    draft = folder.current().draft()
    draft.state = state or RunState()
    draft.adopt_table(rows_path, piece_rows)
    product_index.rebuild_if_replaced(draft)
    draft.withdraw(SNAPSHOT)
    if snapshot_path and Location(folder.spark, snapshot_path).exists():
        draft.manifest.outputs[SNAPSHOT] = Location(
            folder.spark, snapshot_path
        ).qualified()
    if run_log:
        draft.write_text(RUN_LOG, run_log)
    return draft.commit()


def export_adopted(folder: DataFolder) -> Edition:
    """Write any missing CSV files for registered or deferred rows and return the edition."""
    edition = folder.current()
    if not edition.lacks_csv:
        return edition
    draft = edition.draft()
    draft.export_adopted()
    return draft.commit()


def export_plain(
    folder: DataFolder, target: PlainFolder, verify: bool = True
) -> Edition:
    """Publish the current edition as plain files and, by default, read them back to verify them."""
    edition = export_adopted(folder)
    target.publish(edition)
    if verify:
        target.verify(edition)
    return edition


def import_plain(
    folder: DataFolder, source: PlainFiles, options: Options | None = None
) -> Edition:
    """Import a dataset stored as plain files, so that the next run can be a delta.

    Rows keep their values and source shard; use `reshard` to reassign shards. Unknown state keys
    are preserved, and the state's statistics are recomputed.
    """
    options = options or Options()
    draft = folder.current().draft()
    draft.state = source.state()
    if run_log := source.text(RUN_LOG_FILE):
        draft.write_text(RUN_LOG, run_log)
    run_concurrently(
        folder.spark,
        lambda: _overwrite_dataset(draft, source.rows(), options),
        lambda: draft.write_table(SNAPSHOT, source.snapshot()),
        lambda: draft.write_change_files(
            source.changes(), max_rows=options.max_change_rows
        ),
    )
    return publish(draft, options)


def reshard(folder: DataFolder, options: Options) -> Edition:
    """Reassign all rows to shards by `options.bands`. Later runs must use the same bands."""
    draft = folder.current().draft()
    return _publish_by_band(draft, draft.rows(), draft.row_count, options)


def publish_rows(
    folder: DataFolder, df: DataFrame, options: Options | None = None
) -> Edition:
    """Overwrite the shards with externally maintained rows, such as a streaming job's output."""
    return _publish_by_band(
        folder.current().draft(), df, df.count(), options or Options()
    )


def rewind_cursor(folder: DataFolder, cursor: str | None) -> Edition:
    """Reset the cursor so that the next delta replays the changes since `cursor`."""
    draft = folder.current().draft()
    draft.state = draft.state.with_cursor(cursor)
    return draft.commit()


def backfill_change_files(
    folder: DataFolder, change_rows: DataFrame, max_rows: int = MAX_CHANGE_ROWS
) -> dict[str, ChangeFile]:
    """Publish a change history as one file per day, each containing that day's last run."""
    draft = folder.current().draft()
    latest_df = lookup_join(
        change_rows, get_last_run_per_day(change_rows), ["run_utc"], "left_semi"
    )
    with Scratch(folder.spark) as scratch:
        changes = scratch.table(latest_df.select(*CHANGE_COLUMNS).distinct())
        files = draft.write_change_files(changes, max_rows=max_rows)
    draft.commit()
    return files


def get_last_run_per_day(change_rows: DataFrame) -> DataFrame:
    """Return the latest `run_utc` for each `run_day` in a change history."""
    by_day = change_rows.groupBy(run_day("run_utc").alias("run_day"))
    return by_day.agg(F.max("run_utc").alias("run_utc"))


def compute_shard_digests(edition: Edition) -> DataFrame:
    """Return the `file_name` and `sha256` of each CSV file in the dataset."""
    files = read_files(
        edition.folder.root, edition.pieces().select(csv_path().alias("file_path"))
    )
    file_name = substring_index("file_path", "/", -1).alias("file_name")
    return files.select(file_name, sha2("text", 256).alias("sha256"))


def _overwrite_dataset(draft: Draft, df: DataFrame, options: Options) -> None:
    """Overwrite the dataset with `df`, materializing it first to avoid recomputation."""
    with Scratch(draft.folder.spark) as scratch:
        df, metrics = write_with_metrics(scratch.table, df, count=count("*"))
        draft.replace_dataset(df, metrics["count"], options.piece_rows)


def _publish_by_band(
    draft: Draft, df: DataFrame, row_count: int, options: Options
) -> Edition:
    """Publish `df` sharded by each id's year band, and quarantine rows whose id has no year."""
    band = options.bands.of_id()
    invalid_df = df.filter(band.isNull()).select(
        *STORED_COLUMNS, lit("no_year").alias("problem")
    )
    quarantined_df = draft.table(QUARANTINED_ROWS, QUARANTINED_ROWS_SCHEMA)
    valid_df = df.filter(band.isNotNull()).withColumn("shard", band)
    run_concurrently(
        draft.folder.spark,
        lambda: draft.replace_dataset(valid_df, row_count, options.piece_rows),
        lambda: draft.write_table(
            QUARANTINED_ROWS, quarantined_df.unionByName(invalid_df)
        ),
    )
    draft.state = draft.state.with_bands(options.bands)
    return publish(draft, options)
