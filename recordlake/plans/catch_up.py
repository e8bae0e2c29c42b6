"""Process a backlog of fetches as one delta run per day.

Each run is committed together with a ledger of the fetches it applied. Pending work is derived
from that ledger rather than a date watermark, so late-arriving fetches are never skipped.

A day's changes touch nearly all pieces, so rewriting them daily would copy the whole dataset once
per day. Each day is committed with its own rows, statistics, change file and run line, but the
rewrite is deferred to the final day.
"""

from collections import defaultdict
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lag,
    lit,
    row_number,
    struct,
    unix_date,
    when,
)

from recordlake.columns import COLUMNS, STORED_COLUMNS
from recordlake.functions.csv_text import line_bytes
from recordlake.functions.dates import utc_date
from recordlake.functions.expressions import collection_literal
from recordlake.functions.ids import id_year
from recordlake.operators import merge
from recordlake.operators.fetches import (
    FETCH_ORDER,
    validate_fetches,
    build_edits,
    flatten_fetches,
    is_successful,
)
from recordlake.operators.keys import last_per_key, lookup_join
from recordlake.operators.stats import HEADER_BYTES, ShardSize
from recordlake.plans.delta import (
    resolve_delta_options,
    defer_changes,
    merge_changes,
    write_changes,
)
from recordlake.plans.options import Options
from recordlake.plans.refresh import publish, build_run_line
from recordlake.plans.report import RunReport
from recordlake.runtime.scratch import Scratch, materialize_parquet
from recordlake.runtime.session import run_concurrently
from recordlake.sinks.data_folder import DataFolder, Draft, Edition
from recordlake.sources.files import read_change_files
from recordlake.sources.tables import empty_table

# State key for the date of the last completed run.
CAUGHT_UP_TO = "caught_up_to"

# Each run appends a table to the ledger. At `_MAX_LEDGER_TABLES`, they are compacted into one.
_LEDGER_PREFIX = "applied_fetches"
_LEDGER_SCHEMA = (
    "cve_id string, applied struct<fetched_at: timestamp, fetch_id: bigint>"
)
_MAX_LEDGER_TABLES = 31

# Maximum number of runs whose changes are merged on read. The next run rewrites the pieces.
_MAX_DEFERRED_RUNS = 100


def catch_up(
    folder: DataFolder,
    fetches: DataFrame,
    options: Options | None = None,
    through: date | None = None,
) -> Edition:
    """Apply each UTC day's latest successful fetches in date order, ending on `through` if given.

    After an interruption, the next call resumes at the first incomplete day. Late-arriving fetches
    for completed days trigger an extra run for the last completed day, whose change file then
    covers both runs. A late fetch is ignored only if a newer one for its id was already applied.
    """
    edition = folder.current()
    options = resolve_delta_options(edition, options or Options())
    day = utc_date("fetched_at")
    if through:
        fetches = fetches.filter(day <= through)
    if last_completed_day := edition.state.values.get(CAUGHT_UP_TO):
        day = greatest(day, lit(date.fromisoformat(last_completed_day)))
    is_new = col("applied").isNull() | (struct(*FETCH_ORDER) > col("applied"))
    pending = lookup_join(fetches, _read_ledger(edition), ["cve_id"]).filter(is_new)
    flattened = flatten_fetches(
        validate_fetches(pending).filter(is_successful()), options.max_description_chars
    )
    latest = last_per_key(
        flattened.withColumn("day", day), ["cve_id", "day"], FETCH_ORDER
    )
    with Scratch(folder.spark) as scratch:
        planned = _plan_daily_changes(edition, scratch.table(latest), options)
        planned = materialize_parquet(
            planned.hint("rebalance", "day"), scratch.new_path(), "day"
        )
        days = sorted(
            run_day for (run_day,) in planned.select("day").distinct().collect()
        )
        sizes = (
            _compute_daily_sizes(edition, planned, days[:-1]) if len(days) > 1 else {}
        )
        for run_day in days:
            day_options = replace(options, run_utc=f"{run_day}T23:59:59+00:00")
            should_defer = (
                run_day < days[-1]
                and len(edition.manifest.deferred) < _MAX_DEFERRED_RUNS
            )
            draft, day_plan = edition.draft(), planned.filter(col("day") == run_day)
            edition = _run_day(
                draft, day_plan, day_options, sizes[run_day] if should_defer else None
            )
    if edition.manifest.deferred:
        # An earlier call was interrupted, and there is no remaining day to trigger the rewrite.
        draft = edition.draft()
        draft.merge_deferred()
        edition = draft.commit()
    return edition


def _plan_daily_changes(
    edition: Edition, daily_fetches: DataFrame, options: Options
) -> DataFrame:
    """Plan the changes for all runs at once, given one flattened fetch per id and `day`.

    The shard holding an id at the start of a run is derived from that id's previous day. No-op
    fetches have a null `change_type`.
    """
    stored = merge.filter_stored_by_ids(daily_fetches, edition.rows_near(daily_fetches))
    initial_shards = stored.select("cve_id", col("shard").alias("first_shard"))
    window = Window.partitionBy("cve_id").orderBy("day")
    is_withdrawn = col("withdrawn")
    previous_shard = lag(when(~is_withdrawn, col("shard"))).over(window)
    stored_shard = when(row_number().over(window) > 1, previous_shard).otherwise(
        col("first_shard")
    )
    return (
        build_edits(
            daily_fetches,
            edition.flagged_by(),
            options.bands,
            keep=["day", *FETCH_ORDER],
        )
        .join(initial_shards, "cve_id", "left")
        .withColumns({"stored_shard": stored_shard, "flags_only": lit(False)})
        .withColumn(
            "change_type", merge.change_type(isnotnull("stored_shard"), is_withdrawn)
        )
    )


def _compute_daily_sizes(
    edition: Edition, planned: DataFrame, days: list[date]
) -> dict[date, dict[str, ShardSize]]:
    """Compute end-of-day shard statistics for each of `days` in a single pass over the dataset.

    A row version is valid from the day it is applied (`since`, inclusive) to the day of the id's
    next change (`until`, exclusive).
    """
    changes = planned.filter(isnotnull("change_type"))
    stat_cols = (
        "shard",
        line_bytes(*COLUMNS).alias("bytes"),
        id_year("cve_id").alias("year"),
    )
    first_changes = changes.groupBy("cve_id").agg(F.min("day").alias("until"))
    stored = edition.rows().select("cve_id", *stat_cols, lit(days[0]).alias("since"))
    desc_window = Window.partitionBy("cve_id").orderBy(-unix_date("day"))
    valid_until = (
        F.min("day")
        .over(desc_window.rangeBetween(Window.unboundedPreceding, -1))
        .alias("until")
    )
    new_versions = changes.select(
        *stat_cols, col("day").alias("since"), valid_until, "change_type"
    )
    interval_stats = (
        stored.join(first_changes, "cve_id", "left")
        .drop("cve_id")
        .unionByName(
            new_versions.filter(col("change_type") != "removed").drop("change_type")
        )
        .groupBy("shard", "since", "until")
        .agg(count("*"), F.sum("bytes"), F.min("year"), F.max("year"))
        .toDF("shard", "since", "until", *ShardSize._fields)
    )
    size_aggs = (
        F.sum("rows"),
        F.sum("bytes") + HEADER_BYTES,
        F.min("year_min"),
        F.max("year_max"),
    )
    daily_stats = (
        interval_stats.withColumn(
            "day", explode(collection_literal(list(map(str, days)), "array<date>"))
        )
        .filter("since <= day AND (until IS NULL OR day < until)")
        .groupBy("day", "shard")
        .agg(*size_aggs)
    )
    sizes = defaultdict(dict)
    for day, shard, *stats in daily_stats.collect():
        sizes[day][shard] = ShardSize(*stats)
    return sizes


def _run_day(
    draft: Draft,
    day_plan: DataFrame,
    options: Options,
    sizes: dict[str, ShardSize] | None,
) -> Edition:
    """Apply and publish one day's rows from `_plan_daily_changes`.

    If the resulting shard `sizes` are given, rewriting the pieces is deferred.
    """
    spark, day = draft.folder.spark, options.run_day
    planned = day_plan.filter(isnotnull("change_type")).select(
        *STORED_COLUMNS, "change_type", "stored_shard", "flags_only"
    )
    changes = write_changes(draft, planned)
    change_rows = merge.format_change_file_rows(
        changes.table, options.bands, lit(options.run_utc)
    )
    row_count = changes.counts.total()
    if day == draft.state.values.get(CAUGHT_UP_TO):
        change_rows = change_rows.unionByName(
            read_change_files(spark, draft.change_files()[day])
        )
        row_count = change_rows.count()
    apply_changes = partial(merge_changes, draft, changes)
    if sizes is not None:
        apply_changes = partial(defer_changes, draft, changes, sizes)
    _, change_files, _ = run_concurrently(
        spark,
        apply_changes,
        lambda: draft.write_change_files(
            change_rows, {day: row_count}, options.max_change_rows
        ),
        lambda: _append_to_ledger(draft, day_plan),
    )
    draft.state = draft.state.updated({CAUGHT_UP_TO: day})
    run_line = build_run_line(
        draft, "delta", changes.counts, day, change_files[day].suppressed
    )
    return publish(draft, options, RunReport(run_line, draft.sizes()))


def _list_ledger_tables(edition: Edition) -> list[str]:
    return [
        name
        for name in list(edition.manifest.outputs)
        if name.startswith(_LEDGER_PREFIX)
    ]


def _read_ledger(edition: Edition) -> DataFrame:
    """Return the sort key of the latest applied fetch for each id, in the `applied` column."""
    spark = edition.folder.spark
    paths = list(map(edition.output_path, _list_ledger_tables(edition)))
    if not paths:
        return empty_table(spark, _LEDGER_SCHEMA)
    entries = spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)
    return entries.groupBy("cve_id").agg(F.max("applied").alias("applied"))


def _append_to_ledger(draft: Draft, applied_fetches: DataFrame) -> None:
    entries = applied_fetches.select("cve_id", struct(*FETCH_ORDER).alias("applied"))
    if len(tables := _list_ledger_tables(draft)) >= _MAX_LEDGER_TABLES:
        entries = entries.unionByName(_read_ledger(draft))
        for name in tables:
            draft.withdraw(name)
    draft.write_table(f"{_LEDGER_PREFIX}_{draft.number}", entries)
