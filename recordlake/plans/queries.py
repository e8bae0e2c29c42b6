"""Batch job entry points that run against a directory of input tables.

Each function runs its job in a new directory under `spark.checkpoint.dir` and returns the job's
output. The input tables are never modified.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    format_string,
    lit,
    row_number,
    zeroifnull,
)

from recordlake.analytics import search
from recordlake.analytics.impact import compute_installation_impact
from recordlake.columns import COLUMNS, KEV_COLUMNS
from recordlake.functions.bands import Bands
from recordlake.functions.csv_text import csv_line
from recordlake.functions.dates import run_day
from recordlake.functions.expressions import collection_literal
from recordlake.functions.ids import natural_key
from recordlake.operators import merge, stats
from recordlake.operators.catalog import get_catalog_date, index_catalog
from recordlake.operators.change_log import get_changed_ids
from recordlake.operators.fetches import flatten_fetches, get_latest_fetches
from recordlake.operators.pieces import piece_order
from recordlake.operators.records import upsert_tree_files
from recordlake.operators.run_log import parse_run_log
from recordlake.operators.run_states import get_latest_state, load_states
from recordlake.operators.shard_files import parse_csv_files
from recordlake.plans import audit, drills, extracts, maintenance, product_index
from recordlake.plans.catch_up import catch_up
from recordlake.plans.delta import CHANGED_ROWS, compute_delta_changes, get_outcomes
from recordlake.plans.options import Feeds, Options
from recordlake.plans.rebuild import build_dataset_rows, flatten_tree
from recordlake.plans.refresh import (
    Catalog,
    refresh,
    refresh_flags,
    save_catalog_snapshot,
)
from recordlake.plans.report import RUN_REPORT, read_reports
from recordlake.runtime.files import Location
from recordlake.runtime.scratch import (
    new_scratch_path,
    checkpoint_reliably,
    materialize_parquet,
)
from recordlake.runtime.totals import write_with_metrics
from recordlake.sinks import csv_export
from recordlake.sinks.data_folder import RUN_LOG, STATS_REPORT, DataFolder, Edition
from recordlake.sinks.plain_folder import PlainFolder
from recordlake.sources.csv_blocks import read_csv_parts
from recordlake.sources.files import read_change_files, read_lines, read_snapshot
from recordlake.sources.plain_folder import PlainFiles, describe_shard_files
from recordlake.sources.tables import read_table, ensure_parallelism, table_path
from recordlake.state import RunState

# Use a fixed run timestamp to keep the results deterministic.
AUTO = Options(run_utc="2026-10-01T07:00:00+00:00")
FULL = replace(AUTO, mode="full")
DELTA = replace(AUTO, mode="delta")
NEXT_DELTA = replace(DELTA, run_utc="2026-10-02T07:00:00+00:00")


def full_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the dataset from the record tree, and return the written rows."""
    feeds = read_feeds(spark, sf_dir, "record_files", "delta_log", "kev_catalog")
    return refresh(create_data_folder(spark), feeds, FULL).edition.rows()


def dry_run_full(spark: SparkSession, sf_dir: str, limit: int = 2000) -> DataFrame:
    """Run a rebuild on the first `limit` records of the tree without advancing the cursor."""
    draft = create_data_folder(spark).current().draft()
    draft.state = _read_saved_state(spark, sf_dir)
    feeds = read_feeds(spark, sf_dir, "record_files", "kev_catalog")
    edition = refresh(draft.commit().folder, feeds, replace(FULL, limit=limit)).edition
    return _with_cursor(edition.rows(), edition)


def offline_compact_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild with no KEV catalog, descriptions truncated to 200 characters and custom bands."""
    options = replace(FULL, max_description_chars=200, bands=Bands((2021, 2024)))
    result = refresh(
        create_data_folder(spark), read_feeds(spark, sf_dir, "record_files"), options
    )
    return result.edition.rows().select(
        "cve_id", "description_en", *KEV_COLUMNS, "shard"
    )


def delta_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally update the stored dataset from the change log, and return the result."""
    return refresh(
        create_seeded_folder(spark, sf_dir), _read_delta_feeds(spark, sf_dir), DELTA
    ).edition.rows()


def delta_from_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a delta that reads the changed records from the record tree instead of from fetches."""
    feeds = read_feeds(spark, sf_dir, "record_files", "delta_log", "kev_catalog")
    return refresh(create_seeded_folder(spark, sf_dir), feeds, DELTA).edition.rows()


def dry_run_delta(spark: SparkSession, sf_dir: str, limit: int = 100) -> DataFrame:
    """Run a delta on the first `limit` changed ids without advancing the cursor."""
    options = replace(DELTA, limit=limit)
    result = refresh(
        create_seeded_folder(spark, sf_dir), _read_delta_feeds(spark, sf_dir), options
    )
    changes = result.changes.select("cve_id", "change_type", "shard")
    return _with_cursor(_with_total_rows(changes, result.edition), result.edition)


def daily_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the scheduled refresh in auto mode, and return a single summary row."""
    feeds = read_feeds(
        spark, sf_dir, "record_files", "delta_log", "record_fetches", "kev_catalog"
    )
    edition = refresh(create_seeded_folder(spark, sf_dir), feeds, AUTO).edition
    runs = parse_run_log(read_lines(spark, edition.output_path(RUN_LOG)))
    return _with_cursor(runs, edition).select(
        *(
            "run_mode",
            "added",
            "updated",
            "removed",
            "total_rows",
            "suppressed",
            "saved_cursor",
        ),
        lit(edition.state["kev_catalog_date"]).cast("string").alias("kev_catalog_date"),
        col("line_text").alias("log_line"),
    )


def delta_restart_after_stop(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Interrupt a delta run after it writes shard data, restart it, and return the dataset."""
    folder = create_seeded_folder(spark, sf_dir)
    result = drills.stop_and_restart(folder, _read_delta_feeds(spark, sf_dir), DELTA)
    return result.edition.rows().select(
        "cve_id",
        "date_updated",
        "description_en",
        "cvss_base_score",
        *KEV_COLUMNS,
        "shard",
    )


def delta_replay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the same delta twice, and return the changes that the second run reports."""
    result = drills.replay(
        create_seeded_folder(spark, sf_dir), _read_delta_feeds(spark, sf_dir), DELTA
    )
    return _with_total_rows(result.changes.drop("run_utc"), result.edition)


def delta_retry_failed_fetches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run two daily deltas and return per-id outcomes of the second, which retries failed fetches."""
    folder = create_seeded_folder(spark, sf_dir)
    first_feeds = _read_delta_feeds(spark, sf_dir)
    refresh(folder, first_feeds, DELTA)
    log, fetches = (
        read_table(spark, sf_dir, name) for name in ("next_log", "next_fetches")
    )
    second_feeds = replace(first_feeds, delta_log=log, record_fetches=fetches)
    edition = refresh(folder, second_feeds, NEXT_DELTA).edition
    rows = edition.rows().select(
        "cve_id",
        "date_updated",
        "description_en",
        "cvss_base_score",
        "cisa_kev",
        "shard",
    )
    return _with_total_rows(get_outcomes(edition).join(rows, "cve_id", "left"), edition)


def delta_asset_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a delta, and list the installations whose vulnerabilities it changed."""
    folder = create_seeded_folder(spark, sf_dir)
    old_edition = folder.current()
    result = refresh(folder, _read_delta_feeds(spark, sf_dir), DELTA)
    old_df, new_df = (
        merge.filter_stored_by_ids(result.changes, edition.rows_near(result.changes))
        for edition in (old_edition, result.edition)
    )
    return compute_installation_impact(
        read_table(spark, sf_dir, "asset_software"), old_df, new_df
    )


def run_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run a delta and then a rebuild, and return both saved run reports."""
    folder = create_seeded_folder(spark, sf_dir)
    feeds = read_feeds(
        spark, sf_dir, "record_files", "delta_log", "record_fetches", "kev_catalog"
    )
    editions = [refresh(folder, feeds, options).edition for options in (DELTA, FULL)]
    return read_reports(
        spark, [edition.output_path(RUN_REPORT) for edition in editions]
    )


def import_csv_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import a plain-file dataset, run a delta, and return each row with its change type."""
    folder = create_data_folder(spark)
    source = PlainFiles.from_table(read_table(spark, sf_dir, "kept_files"))
    maintenance.import_plain(folder, source, DELTA)
    result = refresh(folder, _read_delta_feeds(spark, sf_dir), DELTA)
    changes = result.changes.select("cve_id", "change_type")
    return (
        result.edition.rows()
        .join(changes, "cve_id", "left")
        .fillna("", ["change_type"])
    )


def publish_plain_folder(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish plain files before and after a delta, and return the final file inventory."""
    lines = sorted(read_table(spark, sf_dir, "run_log").collect())
    folder = create_seeded_folder(
        spark, sf_dir, "".join(f"{line.line_text}\n" for line in lines)
    )
    maintenance.backfill_change_files(folder, read_table(spark, sf_dir, "change_rows"))
    path = new_scratch_path(spark, "plain")
    maintenance.export_plain(folder, PlainFolder(spark, path))
    refresh(folder, _read_delta_feeds(spark, sf_dir), DELTA)
    maintenance.export_plain(folder, PlainFolder(spark, path))
    return PlainFiles.from_folder(spark, path).inventory()


def publish_named_shards(
    spark: SparkSession, sf_dir: str, bounds: tuple[int, ...] = (2021, 2024)
) -> DataFrame:
    """Publish and describe one file per shard: initially, after a delta and after resharding."""
    folder = create_seeded_folder(spark, sf_dir)
    output_dir = Location(spark, new_scratch_path(spark, "plain"))

    def publish_and_describe(edition_number: int) -> DataFrame:
        target = PlainFolder(spark, output_dir.path, whole_shards=True)
        maintenance.export_plain(folder, target, verify=False)
        files = describe_shard_files(output_dir).filter(col("row_count") > 0)
        return checkpoint_reliably(
            files.select(lit(edition_number).alias("edition"), "*")
        )

    initial_files = publish_and_describe(1)
    refresh(folder, _read_delta_feeds(spark, sf_dir), DELTA)
    refreshed_files = publish_and_describe(2)
    maintenance.reshard(folder, replace(AUTO, bands=Bands(bounds)))
    return reduce(
        DataFrame.union, [initial_files, refreshed_files, publish_and_describe(3)]
    )


def delta_bounded_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the dataset in about 100 pieces, run a delta, and return each CSV line and its piece."""
    piece_rows = max(read_table(spark, sf_dir, "shard_rows").count() // 100, 50)
    folder = create_seeded_folder(spark, sf_dir, piece_rows=piece_rows)
    maintenance.export_adopted(folder)
    files = refresh(folder, _read_delta_feeds(spark, sf_dir), DELTA).edition.csv_files()
    piece_no = row_number().over(Window.partitionBy("shard").orderBy(piece_order()))
    numbered_files = files.select(
        "file_path", "shard", piece_no.cast("bigint").alias("piece_no")
    )
    rows = parse_csv_files(
        read_csv_parts(folder.root, files).withColumnRenamed("text", "csv_text")
    )
    line = csv_line(*COLUMNS).alias("csv_line")
    return rows.join(numbered_files, "file_path").select(
        "cve_id", "shard", "piece_no", line
    )


def product_index_refresh(
    spark: SparkSession,
    sf_dir: str,
    probe: tuple[str, str, str] = (
        "Tessolane Gateway",
        "brindlewick_systems",
        "tessolane_gateway",
    ),
) -> DataFrame:
    """Build the product index, run a delta, and return all postings with the new ones flagged.

    Before and after the delta, a lookup of the product `probe` is verified against a full scan.
    """
    folder = create_seeded_folder(spark, sf_dir)
    old_edition = product_index.create_index(folder)
    product_index.verify(old_edition, *probe)
    new_edition = refresh(folder, _read_delta_feeds(spark, sf_dir), DELTA).edition
    product_index.verify(new_edition, *probe)
    is_new = (col("since") > old_edition.number).alias("is_new")
    return product_index.read_postings(new_edition).select(
        "kind", "term", "cve_id", is_new
    )


def inventory_index_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the product index, and look up all installed products using only the index."""
    folder = create_data_folder(spark)
    maintenance.register_existing_dataset(folder, table_path(sf_dir, "shard_rows"))
    search_terms = product_index.extract_inventory_terms(
        read_table(spark, sf_dir, "asset_software")
    )
    return product_index.search_products(
        product_index.create_index(folder), search_terms
    )


def audit_stored_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the dataset, audit its CSV and Parquet copies, and count rows and faulty pieces."""
    folder = create_data_folder(spark)
    maintenance.register_existing_dataset(folder, table_path(sf_dir, "shard_rows"))
    audit_df = audit.audit_pieces(maintenance.export_adopted(folder))
    row_counts = (F.sum(name).alias(name) for name in ("csv_rows", "table_rows"))
    return audit_df.groupBy("shard").agg(
        *row_counts, count_if(audit.is_faulty()).alias("faulty_pieces")
    )


def stored_score_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the dataset, and look up the score provenance of each id in the KEV catalog."""
    folder = create_data_folder(spark)
    ids = read_table(spark, sf_dir, "kev_catalog")
    maintenance.register_existing_dataset(folder, table_path(sf_dir, "shard_rows"))
    return search.get_score_provenance(
        maintenance.export_adopted(folder).rows_of(ids), ids
    )


def catch_up_daily_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Process the fetch backlog as one run per day, and return the run log entries."""
    folder = create_data_folder(spark)
    maintenance.register_existing_dataset(folder, table_path(sf_dir, "shard_rows"))
    edition = catch_up(
        folder, ensure_parallelism(read_table(spark, sf_dir, "record_fetches")), AUTO
    )
    runs = parse_run_log(read_lines(spark, edition.output_path(RUN_LOG)))
    return runs.select(
        col("run_day").cast("date"), "added", "updated", "removed", "total_rows"
    )


def delta_change_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the change file for the pending delta, and return all its changes."""
    draft = create_data_folder(spark).current().draft()
    pending_changes = _compute_pending_changes(spark, sf_dir)
    rows = merge.format_change_file_rows(
        pending_changes, DELTA.bands, lit(DELTA.run_utc)
    )
    changes, metrics = write_with_metrics(
        partial(draft.write_table, "change_rows"), rows, n=count("*")
    )
    draft.write_change_files(
        changes, {DELTA.run_day: metrics["n"]}, DELTA.max_change_rows
    )
    draft.commit()
    return changes


def delta_effective_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the pending delta's changes, excluding no-op updates."""
    changes = _compute_pending_changes(
        spark, sf_dir, replace(DELTA, skip_unchanged=True)
    )
    return merge.format_change_file_rows(changes, DELTA.bands, lit(DELTA.run_utc))


def delta_column_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview the pending delta as a column-level diff against the stored rows."""
    stored_df = read_table(spark, sf_dir, "shard_rows")
    return merge.diff_columns(stored_df, _compute_pending_changes(spark, sf_dir))


def dataset_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare the stored dataset with a full rebuild to detect drift, such as a missed change."""
    feeds = read_feeds(spark, sf_dir, "record_files", "kev_catalog")
    catalog_index = index_catalog(feeds.kev_catalog)
    rebuilt_df = build_dataset_rows(
        flatten_tree(feeds.record_files), catalog_index, FULL.bands
    )
    return merge.detect_drift(read_table(spark, sf_dir, "shard_rows"), rebuilt_df)


def fetch_changed_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join each changed id to its fetch, and separate usable responses from failed ones."""
    fetches = read_table(spark, sf_dir, "record_fetches")
    responses = extracts.route_fetches(
        _get_ids_to_fetch(spark, sf_dir), fetches, new_scratch_path(spark, "answers")
    )
    return responses.select(
        "cve_id", "record_link", "fetch_id", "http_status", "outcome"
    )


def kev_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the KEV catalog as the next run's snapshot, and return the saved snapshot."""
    draft = create_data_folder(spark).current().draft()
    entries = read_table(spark, sf_dir, "kev_catalog")
    save_catalog_snapshot(
        draft, Catalog(index_catalog(entries), get_catalog_date(entries))
    )
    edition = draft.commit()
    release_date = lit(edition.state["kev_catalog_date"]).cast("string")
    return edition.snapshot().withColumn("catalog_date", release_date)


def kev_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh only the KEV flags from the catalog, and return the old and new flag values."""
    folder = create_data_folder(spark)
    old_edition = maintenance.register_existing_dataset(
        folder, table_path(sf_dir, "shard_rows"), table_path(sf_dir, "kev_snapshot")
    )
    new_edition = refresh_flags(
        folder, read_table(spark, sf_dir, "kev_catalog"), DELTA
    ).edition
    old_flags = (col(name).alias(f"old_{name}") for name in KEV_COLUMNS)
    old_df = old_edition.rows().select("cve_id", *old_flags)
    flag_changed, date_changed = (
        col(name) != col(f"old_{name}") for name in KEV_COLUMNS
    )
    return old_df.join(
        new_edition.table(CHANGED_ROWS, merge.CHANGE_SCHEMA), "cve_id"
    ).select(
        *("cve_id", "shard", "old_cisa_kev", "old_kev_date_added", *KEV_COLUMNS),
        (flag_changed | date_changed).alias("values_changed"),
    )


def load_run_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load all saved states with defaults applied, and write the latest in the current format."""
    states = read_table(spark, sf_dir, "run_states")
    target = Location(spark, new_scratch_path(spark, "state")) / "state.json"
    target.write_text(get_latest_state(states).to_json())
    return load_states(states)


def reband_dataset(
    spark: SparkSession, sf_dir: str, bounds: tuple = (2024, "x", 2017, 2021, 2024)
) -> DataFrame:
    """Normalize the hand-edited `bounds`, reshard, and return each id's old and new shard."""
    folder = create_data_folder(spark)
    old_df = maintenance.register_existing_dataset(
        folder, table_path(sf_dir, "shard_rows")
    ).rows()
    new_df = maintenance.reshard(folder, replace(AUTO, bands=Bands.tidy(bounds))).rows()
    return old_df.select("cve_id", col("shard").alias("old_shard")).join(
        new_df.select("cve_id", col("shard").alias("new_shard")), "cve_id", "left"
    )


def export_shard_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the dataset as CSV shards, and read back each row's shard, line number and text."""
    folder = Location(spark, new_scratch_path(spark, "shards"))
    csv_export.write_shards(read_table(spark, sf_dir, "shard_rows"), folder)
    lines = csv_export.read_numbered_rows(spark, folder)
    return lines.select(
        "cve_id", "shard", "line_no", csv_line(*COLUMNS).alias("csv_line")
    )


def write_change_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the change history as daily files, then read them back and summarize each file."""
    history = read_table(spark, sf_dir, "change_rows")
    files = maintenance.backfill_change_files(create_data_folder(spark), history)
    file_stats = (
        read_change_files(spark, [file.path for file in files.values()])
        .select(run_day("run_utc").alias("run_day"), natural_key("cve_id").alias("key"))
        .groupBy("run_day")
        .agg(
            count("*").alias("rows"),
            F.min("key").alias("first"),
            F.max("key").alias("last"),
        )
    )
    outcomes = collection_literal(
        {day: file._asdict() for day, file in files.items()},
        "map<string, struct<change_count: bigint, suppressed: boolean>>",
    )
    daily_runs = maintenance.get_last_run_per_day(history).withColumn(
        "outcome", outcomes[col("run_day")]
    )
    return daily_runs.join(file_stats, "run_day", "left").select(
        "run_day",
        "run_utc",
        format_string(f"{csv_export.CHANGE_FILE_PREFIX}%s.csv", "run_day").alias(
            "file_name"
        ),
        "outcome.*",
        zeroifnull("rows").alias("rows_written"),
        col("first.text").alias("first_id"),
        col("last.text").alias("last_id"),
    )


def shard_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row counts, bytes and years per shard and in total, and warn on oversized shards."""
    stats_df = checkpoint_reliably(
        stats.measure_shards(read_table(spark, sf_dir, "shard_rows"))
    )
    stats.warn_oversize(stats.collect_sizes(stats_df))
    return stats.with_total(stats_df)


def stats_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the statistics report as a Markdown file, and return its lines."""
    sizes = stats.collect_sizes(
        stats.measure_shards(read_table(spark, sf_dir, "shard_rows"))
    )
    report = Location(spark, new_scratch_path(spark, "report")) / STATS_REPORT
    report.write_text(stats.render_report(sizes, AUTO.run_utc))
    return read_lines(spark, report.path).withColumn(
        "line_no", col("line_no").cast("int")
    )


def scan_record_tree(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compact the record tree into a table, and return each file's status and metadata."""
    files = read_table(spark, sf_dir, "record_files")
    compacted_df = extracts.compact_tree(files, new_scratch_path(spark, "records"))
    return compacted_df.select(
        "file_path", "status", "folder_year", "cve_id", "state", "body_bytes"
    )


def record_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid record files, and return each file's validation errors and owner."""
    files = ensure_parallelism(read_table(spark, sf_dir, "record_files"))
    quarantined_df = extracts.quarantine_tree(
        files, new_scratch_path(spark, "quarantine")
    )
    return quarantined_df.select(
        "file_path", explode("problems").alias("problem"), "owner_org"
    )


def merge_shards_typed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union all CSV extracts by column name into one typed table."""
    files = ensure_parallelism(read_table(spark, sf_dir, "shard_files"))
    return extracts.merge_extracts(files, new_scratch_path(spark, "merged"))


def typed_dataset(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the dataset as a typed table, registered in Spark SQL as `cves`."""
    stored_df = read_table(spark, sf_dir, "shard_rows")
    return extracts.publish_typed(stored_df, new_scratch_path(spark, "typed"))


def record_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the history of each record's state, score and weaknesses."""
    fetches = ensure_parallelism(read_table(spark, sf_dir, "record_fetches"))
    return extracts.publish_history(fetches, new_scratch_path(spark, "history"))


def reference_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each record's advisory and patch links, which the flat dataset omits."""
    files = ensure_parallelism(read_table(spark, sf_dir, "record_files"))
    return extracts.publish_links(files, new_scratch_path(spark, "links"))


def affected_version_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each record's affected versions and commits, which the flat dataset omits."""
    trees = (
        ensure_parallelism(read_table(spark, sf_dir, name))
        for name in ("record_files", "range_files")
    )
    return extracts.publish_ranges(
        upsert_tree_files(*trees), new_scratch_path(spark, "ranges")
    )


def create_data_folder(spark: SparkSession) -> DataFolder:
    return DataFolder(spark, new_scratch_path(spark, "data"))


def read_feeds(spark: SparkSession, folder: str, *names: str) -> Feeds:
    """Read each named feed from the table of the same name."""
    feeds = {name: read_table(spark, folder, name) for name in names}
    if "record_files" in feeds:
        feeds["record_files"] = ensure_parallelism(feeds["record_files"])
    return Feeds(**feeds)


def _read_delta_feeds(spark: SparkSession, folder: str) -> Feeds:
    return read_feeds(spark, folder, "delta_log", "record_fetches", "kev_catalog")


def _read_saved_state(spark: SparkSession, folder: str) -> RunState:
    return get_latest_state(read_table(spark, folder, "run_states"))


def create_seeded_folder(
    spark: SparkSession,
    folder: str,
    run_log: str | None = None,
    piece_rows: int | None = None,
) -> DataFolder:
    """Create a data folder seeded with the stored dataset, snapshot and state."""
    rows_path = table_path(folder, "shard_rows")
    snapshot_path = table_path(folder, "kev_snapshot")
    target = create_data_folder(spark)
    state = _read_saved_state(spark, folder)
    return maintenance.register_existing_dataset(
        target, rows_path, snapshot_path, state, run_log, piece_rows
    ).folder


def _get_ids_to_fetch(spark: SparkSession, folder: str) -> DataFrame:
    return get_changed_ids(
        read_table(spark, folder, "delta_log"), _read_saved_state(spark, folder).cursor
    )


def _compute_pending_changes(
    spark: SparkSession, folder: str, options: Options = DELTA
) -> DataFrame:
    """Compute the changes that a delta run would make, without applying them."""
    feeds = _read_delta_feeds(spark, folder)
    responses = get_latest_fetches(
        _get_ids_to_fetch(spark, folder), feeds.record_fetches
    )
    return compute_delta_changes(
        lambda ids: read_table(spark, folder, "shard_rows"),
        materialize_parquet(
            flatten_fetches(responses), new_scratch_path(spark, "answers")
        ),
        read_snapshot(spark, table_path(folder, "kev_snapshot")),
        index_catalog(feeds.kev_catalog),
        options,
    )


def _with_cursor(df: DataFrame, edition: Edition) -> DataFrame:
    return df.withColumn("saved_cursor", lit(edition.state.cursor).cast("string"))


def _with_total_rows(df: DataFrame, edition: Edition) -> DataFrame:
    return df.withColumn("total_rows", lit(edition.state["total_rows"]).cast("bigint"))
