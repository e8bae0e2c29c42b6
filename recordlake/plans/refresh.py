"""The scheduled job: choose between a delta and a rebuild, run it, and publish the result."""

import logging
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from recordlake.columns import CHANGE_TYPES
from recordlake.operators import merge
from recordlake.operators.catalog import (
    get_catalog_date,
    diff_catalog,
    index_catalog,
    refresh_exploited_flags,
)
from recordlake.operators.change_log import summarize_log_window, warn_about_errors
from recordlake.operators.run_states import choose_mode
from recordlake.operators.stats import render_report, warn_oversize
from recordlake.plans import delta, product_index
from recordlake.plans.options import Feeds, Options
from recordlake.plans.rebuild import rebuild
from recordlake.plans.report import RUN_REPORT, RunReport
from recordlake.runtime.scratch import Scratch
from recordlake.runtime.session import run_concurrently
from recordlake.sinks.data_folder import (
    SNAPSHOT,
    STATS_REPORT,
    DataFolder,
    Draft,
    Edition,
)
from recordlake.sources.tables import SCHEMAS, empty_table
from recordlake.state import DEFAULT_STATE, PARTIAL_KEY, UNFLAGGED_KEY, RunLine

log = logging.getLogger(__name__)

# The steps of a run, in order. Only the last one changes what readers see.
STEPS = ("mode chosen", "rows merged", "files written", "committed")


@dataclass(frozen=True)
class RunResult:
    """The edition that a run published, its report, and all its change rows."""

    edition: Edition
    report: RunReport
    changes: DataFrame

    @property
    def line(self) -> RunLine:
        return self.report.line


@dataclass(frozen=True)
class Catalog:
    """The current Known Exploited Vulnerabilities (KEV) catalog: id index and release date."""

    index: DataFrame
    released: str | None

    @classmethod
    def indexed(cls, entries: DataFrame, scratch: Scratch) -> "Catalog":
        """Build a catalog from `entries`, materializing the index because a run reuses it."""
        actions = lambda: scratch.table(
            index_catalog(entries)
        ), lambda: get_catalog_date(entries)
        return cls(*run_concurrently(entries.sparkSession, *actions))


def refresh(
    folder: DataFolder,
    feeds: Feeds,
    options: Options | None = None,
    after_step: Callable[[str], None] = log.info,
    extra_state: Mapping[str, Any] | None = None,
) -> RunResult:
    """Bring the data folder up to date, calling `after_step` as each of `STEPS` completes.

    `extra_state` is merged into the state, so it is committed atomically with the run.
    """
    options = options or Options()
    draft = folder.current().draft()
    draft.state = draft.state.updated(extra_state or {})
    with Scratch(folder.spark) as scratch:
        log_window, catalog = run_concurrently(
            folder.spark,
            lambda: _choose_run_mode(draft, feeds, options),
            lambda: feeds.kev_catalog and Catalog.indexed(feeds.kev_catalog, scratch),
        )
        after_step("mode chosen")

        catalog_index = catalog and catalog.index
        if log_window.run_mode == "full":
            counts, counts_by_year = rebuild(draft, feeds, catalog_index, options)
            report_fields = {"years": counts_by_year}
            for name in (delta.WANTED_IDS, delta.CHANGED_ROWS, delta.FAILED_FETCHES):
                draft.withdraw(name)
        else:
            changes, failed_count = delta.plan_delta(
                draft, feeds, catalog_index, options
            )
            counts = changes.counts
            _, failed_sample = run_concurrently(
                folder.spark,
                lambda: delta.merge_changes(draft, changes),
                lambda: delta.sample_failures(draft) if failed_count else [],
            )
            errors = {"log": log_window.pending_errors, "fetch": failed_count}
            report_fields = {"errors": errors, "failed_sample": failed_sample}
            if options.limit:
                # Catalog changes were not applied, so keep the old snapshot for the next diff.
                catalog = None
        if log_window.newest and not options.limit:
            draft.state = draft.state.with_cursor(log_window.newest)
        after_step("rows merged")
        return _finalize_run(
            draft,
            log_window.run_mode,
            counts,
            catalog,
            options,
            after_step,
            **report_fields,
        )


def refresh_flags(
    folder: DataFolder, catalog: DataFrame, options: Options | None = None
) -> RunResult:
    """Run a delta from the KEV catalog only, updating two columns and inserting no rows."""
    options = options or Options()
    draft = folder.current().draft()
    options = delta.resolve_delta_options(draft, options)
    with Scratch(folder.spark) as scratch:
        current_catalog = Catalog.indexed(catalog, scratch)
        catalog_diff = diff_catalog(draft.flagged_by(), current_catalog.index)
        updates = merge.build_flag_updates(
            refresh_exploited_flags(draft.rows_near(catalog_diff), catalog_diff)
        )
        changes = delta.write_changes(draft, updates)
        delta.merge_changes(draft, changes)
        return _finalize_run(
            draft, "delta", changes.counts, current_catalog, options, log.info
        )


def save_catalog_snapshot(draft: Draft, catalog: Catalog) -> None:
    """Save the applied catalog as the snapshot for the next run to diff against."""
    draft.write_table(SNAPSHOT, catalog.index)
    draft.state = draft.state.updated(
        {"kev_catalog_date": catalog.released, UNFLAGGED_KEY: False}
    )


def build_run_line(
    draft: Draft, mode: str, counts: Counter, day: str, suppressed: bool
) -> RunLine:
    """Build the log line for a run whose changes have been merged into the draft."""
    return RunLine(
        day, mode, *(counts[kind] for kind in CHANGE_TYPES), draft.row_count, suppressed
    )


def publish(draft: Draft, options: Options, report: RunReport | None = None) -> Edition:
    """Write the statistics, save and log the run report if given, and commit the draft."""
    warn_oversize(draft.sizes(), options.max_shard_bytes)
    product_index.rebuild_if_replaced(draft)
    draft.write_text(STATS_REPORT, render_report(draft.sizes(), options.run_utc))
    if report:
        draft.write_text(RUN_REPORT, report.to_json())
        draft.append_run_line(report.line)
        draft.state = draft.state.updated(
            {
                "schema_version": DEFAULT_STATE["schema_version"],
                "last_run_utc": options.run_utc,
                "run_mode_last": report.line.mode,
            }
        )
    return draft.commit()


def _choose_run_mode(draft: Draft, feeds: Feeds, options: Options) -> Row:
    """Return `run_mode`, its `reason`, and the change log's `newest` time and `pending_errors`."""
    change_log = feeds.delta_log
    cursor = draft.state.cursor
    if change_log is None:
        change_log = empty_table(draft.folder.spark, SCHEMAS["delta_log"])
    has_data = bool(draft.shards) and not draft.state.values.get(PARTIAL_KEY)
    mode_cols = choose_mode(
        lit(options.mode), lit(has_data), lit(cursor), col("oldest")
    )
    log_window = (
        summarize_log_window(change_log, cursor)
        .select("newest", "pending_errors", *mode_cols)
        .first()
    )
    log.info(
        "mode %s (%s), from %s to %s",
        log_window.run_mode,
        log_window.reason,
        cursor,
        log_window.newest,
    )
    if log_window.run_mode == "delta" and log_window.pending_errors:
        warn_about_errors(change_log, cursor)
    return log_window


def _finalize_run(
    draft: Draft,
    mode: str,
    counts: Counter,
    catalog: Catalog | None,
    options: Options,
    after_step: Callable[[str], None],
    **report_fields,
) -> RunResult:
    """Write a merged draft's change file and catalog snapshot, then publish it with its report."""
    changed_rows = draft.table(delta.CHANGED_ROWS, merge.CHANGE_SCHEMA)
    day = options.run_day
    changes = merge.format_change_file_rows(
        changed_rows, options.bands, lit(options.run_utc)
    )
    counts_by_day = {day: counts.total() if mode == "delta" else 0}
    change_files, _ = run_concurrently(
        draft.folder.spark,
        lambda: draft.write_change_files(
            changes, counts_by_day, options.max_change_rows
        ),
        lambda: catalog and save_catalog_snapshot(draft, catalog),
    )
    after_step("files written")

    run_line = build_run_line(draft, mode, counts, day, change_files[day].suppressed)
    report = RunReport(run_line, draft.sizes(), **report_fields)
    result = RunResult(publish(draft, options, report), report, changes)
    after_step("committed")
    return result
