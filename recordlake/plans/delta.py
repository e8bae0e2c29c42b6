"""The delta run: apply what was announced since the cursor, and what moved in the catalog."""

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    when,
)

from recordlake.columns import CHANGE_TYPES
from recordlake.operators import fetches, merge
from recordlake.operators.catalog import diff_catalog, refresh_exploited_flags
from recordlake.operators.change_log import get_changed_ids
from recordlake.operators.stats import ShardSize
from recordlake.plans import product_index
from recordlake.plans.options import Feeds, Options
from recordlake.runtime.scratch import Scratch
from recordlake.runtime.session import run_concurrently
from recordlake.runtime.totals import write_with_metrics
from recordlake.sinks.data_folder import Draft, Edition
from recordlake.state import DESCRIPTION_CHARS_KEY

log = logging.getLogger(__name__)

CHANGED_ROWS = "changed_rows"
FAILED_FETCHES = "quarantine/fetches"
WANTED_IDS = "wanted_ids"

_WANTED_SCHEMA = """cve_id string, record_link string, retried boolean,
    first_position struct<batch_no: bigint, list_name: string, item_no: int>"""


@dataclass(frozen=True)
class Changes:
    """A persisted change `table`, its `counts` by change type, and the affected `shards`."""

    table: DataFrame
    counts: Counter
    shards: set[str]


def plan_delta(
    draft: Draft, feeds: Feeds, catalog_index: DataFrame | None, options: Options
) -> tuple[Changes, int]:
    """Write the pending changes for `merge_changes` and return them with the failed id count.

    The cursor advances even when a fetch fails. To avoid losing the change, the id is quarantined
    and retried on subsequent runs.
    """
    options, retry_ids = resolve_delta_options(draft, options), get_ids_to_retry(draft)
    changed_ids = get_changed_ids(feeds.require("delta_log"), draft.state.cursor)
    if options.limit:
        changed_ids = changed_ids.orderBy("first_position").limit(options.limit)
    retry_links = retry_ids.select("cve_id", col("record_link").alias("failed_link"))
    requested_ids = changed_ids.join(
        retry_links, "cve_id", "left" if options.limit else "full"
    ).select(
        "cve_id",
        coalesce("record_link", "failed_link").alias("record_link"),
        col("failed_link").isNotNull().alias("retried"),
        "first_position",
    )
    requested_ids = draft.write_table(WANTED_IDS, requested_ids)

    with Scratch(draft.folder.spark) as scratch:
        latest_fetches = fetches.get_latest_fetches(
            requested_ids, _load_fetches(requested_ids, feeds, scratch)
        )
        flattened = scratch.table(
            fetches.flatten_fetches(latest_fetches, options.max_description_chars)
        )
        failed = fetches.get_failed_fetches(flattened).unionByName(
            retry_ids.join(requested_ids, "cve_id", "left_anti")
        )

        def plan_and_write_changes() -> Changes:
            planned = compute_delta_changes(
                draft.rows_near, flattened, draft.flagged_by(), catalog_index, options
            )
            return write_changes(draft, planned)

        def quarantine_failures() -> int:
            write = partial(draft.write_table, FAILED_FETCHES)
            return write_with_metrics(write, failed, ids=count("*"))[1]["ids"]

        changes, failure_count = run_concurrently(
            draft.folder.spark, plan_and_write_changes, quarantine_failures
        )
    if failure_count:
        path = draft.output_path(FAILED_FETCHES)
        log.warning("%d ids lack a usable download: see %s", failure_count, path)
    return changes, failure_count


def write_changes(draft: Draft, planned: DataFrame) -> Changes:
    """Write a run's changes to a draft table, collecting metrics during the write."""
    change_type = col("change_type")
    table, metrics = write_with_metrics(
        partial(draft.write_table, CHANGED_ROWS),
        planned,
        left=collect_set("stored_shard"),
        entered=collect_set(when(change_type != "removed", col("shard"))),
        **{name: count_if(change_type == name) for name in CHANGE_TYPES},
    )
    counts = Counter({name: metrics[name] for name in CHANGE_TYPES})
    return Changes(table, counts, {*metrics["left"], *metrics["entered"]})


def resolve_delta_options(edition: Edition, options: Options) -> Options:
    """Return the options for a delta run, using the dataset's stored description length limit.

    Conflicting bands or length limits are rejected, as new rows would not match the existing ones.
    """
    bands = edition.state.bands
    if bands not in (None, options.bands):
        raise ValueError(
            f"the dataset is divided by {bands}; reband it for {options.bands}"
        )
    max_chars = edition.state.values.get(
        DESCRIPTION_CHARS_KEY, options.max_description_chars
    )
    if options.max_description_chars not in (0, max_chars):
        raise ValueError(
            "the stored descriptions have another length; rebuild to change it"
        )
    return replace(options, max_description_chars=max_chars)


def get_ids_to_retry(edition: Edition) -> DataFrame:
    """Return the ids that still have no successful fetch, with their link and failure reason."""
    return edition.table(FAILED_FETCHES, fetches.FAILURE_SCHEMA)


def sample_failures(edition: Edition, limit: int = 2) -> list[dict[str, str]]:
    """Return up to `limit` failed fetches from the last delta run, in change log order."""
    failed = get_ids_to_retry(edition).select("cve_id", "outcome")
    with_position = failed.join(
        edition.table(WANTED_IDS, _WANTED_SCHEMA), "cve_id", "left"
    )
    ordered = with_position.orderBy(asc_nulls_last("first_position"), "cve_id").select(
        *failed.columns
    )
    return [row.asDict() for row in ordered.take(limit)]


def get_outcomes(edition: Edition) -> DataFrame:
    """Return the `outcome` and `retried` flag for each id requested by the last delta run.

    The `outcome` is a change type, 'failed', or 'ignored' for a withdrawn id that was not stored.
    """
    failed = get_ids_to_retry(edition).select("cve_id", lit("failed").alias("failure"))
    changed = edition.table(CHANGED_ROWS, merge.CHANGE_SCHEMA).select(
        "cve_id", "change_type"
    )
    outcome = coalesce("failure", "change_type", lit("ignored")).alias("outcome")
    return (
        edition.table(WANTED_IDS, _WANTED_SCHEMA)
        .join(failed, "cve_id", "left")
        .join(changed, "cve_id", "left")
        .select("cve_id", "record_link", "retried", outcome)
    )


def compute_delta_changes(
    read_stored_rows: Callable[[DataFrame], DataFrame],
    flattened: DataFrame,
    snapshot: DataFrame,
    catalog_index: DataFrame | None,
    options: Options,
) -> DataFrame:
    """Compute changes to the stored rows from flattened fetches and the current `catalog_index`.

    `read_stored_rows` returns a subset of the dataset that includes the given ids. Rows with no
    successful fetch have their exploited flags refreshed if their catalog entry changed since
    `snapshot`. This is skipped when `options.limit` is set, as it could affect any number of rows.
    """
    edits = fetches.build_edits(
        flattened, snapshot if catalog_index is None else catalog_index, options.bands
    )
    fetched_ids = flattened.filter(fetches.is_successful()).select("cve_id")
    if catalog_index is None or options.limit:
        stored = read_stored_rows(fetched_ids)
        changes = merge.plan_changes(stored, edits)
    else:
        catalog_diff = diff_catalog(snapshot, catalog_index)
        stored = read_stored_rows(fetched_ids.union(catalog_diff.select("cve_id")))
        reflagged = refresh_exploited_flags(
            stored, catalog_diff.join(fetched_ids, "cve_id", "left_anti")
        )
        changes = merge.plan_changes(stored, edits).unionByName(
            merge.build_flag_updates(reflagged)
        )
    return merge.drop_unchanged(changes, stored) if options.skip_unchanged else changes


def merge_changes(draft: Draft, changes: Changes) -> None:
    """Rewrite the pieces affected by new and deferred changes, and update any product index."""
    _update_index(draft, changes)
    if changes.shards or draft.manifest.deferred:
        draft.merge(changes.table, changes.shards, changes.counts["added"])


def defer_changes(draft: Draft, changes: Changes, sizes: dict[str, ShardSize]) -> None:
    """Like `merge_changes`, but defer the rewrite and record the resulting shard `sizes`."""
    _update_index(draft, changes)
    if changes.shards:
        draft.defer(CHANGED_ROWS, changes.shards, sizes)


def _update_index(draft: Draft, changes: Changes) -> None:
    if changes.shards and product_index.has_index(draft):
        product_index.update(draft, changes.table)


def _load_fetches(
    requested_ids: DataFrame, feeds: Feeds, scratch: Scratch
) -> DataFrame:
    if feeds.record_fetches is not None:
        return feeds.record_fetches
    linked_files = fetches.resolve_linked_files(requested_ids)
    return scratch.table(
        fetches.fetches_from_tree(linked_files, feeds.tree(linked_files))
    )
