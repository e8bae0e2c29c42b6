"""Monitor daily runs: the run log, change files and shard growth."""

from bisect import bisect_left
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lag,
    lit,
    regr_slope,
    row_number,
    unix_date,
    when,
    zeroifnull,
)

from recordlake.columns import CHANGE_TYPES, COLUMNS
from recordlake.functions.bands import Bands
from recordlake.functions.csv_text import line_bytes
from recordlake.functions.dates import run_day, valid_date
from recordlake.functions.expressions import first_true_key
from recordlake.functions.ids import id_year
from recordlake.operators.keys import last_per_key
from recordlake.operators.merge import change_counts
from recordlake.operators.run_log import parse_run_log
from recordlake.runtime.scratch import checkpoint_reliably


def audit_run_log(run_log: DataFrame) -> DataFrame:
    """Validate each run's row total and count the consecutive full rebuilds ending at that run.

    Consecutive rebuilds mean the incremental path is not being used. The log has one line per
    run regardless of dataset size, so an unpartitioned window is safe.
    """
    window = Window.orderBy("line_no")
    is_full = col("run_mode") == "full"
    run_no = col("run_no")
    total_after_delta = lag("total_rows").over(window) + col("added") - col("removed")
    expected_total = when(is_full, col("added")).otherwise(total_after_delta)
    last_delta_run_no = F.max(when(is_full, 0).otherwise(run_no)).over(window)
    return (
        parse_run_log(run_log)
        .withColumn("run_no", row_number().over(window))
        .withColumn("total_ok", col("total_rows") == expected_total)
        .withColumn("full_streak", run_no - last_delta_run_no)
        .drop("line_text", "run_no")
    )


def deduplicate_changes(change_rows: DataFrame) -> DataFrame:
    """Deduplicate change rows from files loaded more than once, and add a `run_day` column."""
    deduplicated = change_rows.select(
        "cve_id", "run_utc", "change_type", "shard"
    ).distinct()
    return deduplicated.withColumn("run_day", run_day("run_utc"))


def count_changes_by_day(change_rows: DataFrame) -> DataFrame:
    """Count the rows added, updated and removed per run day and shard."""
    counts = (
        deduplicate_changes(change_rows)
        .groupBy("run_day", "shard")
        .agg(*change_counts())
    )
    return counts.withColumn("net_rows", col("added") - col("removed"))


def reconcile_change_counts(change_rows: DataFrame, run_log: DataFrame) -> DataFrame:
    """Reconcile each day's change rows with the counts logged by that day's last run."""
    log_count_names = [f"logged_{change_type}" for change_type in CHANGE_TYPES]
    file_count_names = [f"filed_{change_type}" for change_type in CHANGE_TYPES]
    latest_runs = last_per_key(parse_run_log(run_log), ["run_day"], ["line_no"])
    log_counts = latest_runs.withColumnsRenamed(
        dict(zip(CHANGE_TYPES, log_count_names))
    )
    file_counts = (
        deduplicate_changes(change_rows)
        .groupBy("run_day")
        .agg(*change_counts("filed_"))
    )
    file_count_cols = [zeroifnull(name).alias(name) for name in file_count_names]
    status = first_true_key(
        {
            "no_log": col("line_no").isNull(),
            "not_itemized": (col("run_mode") == "full") | col("suppressed"),
            "match": array(*log_count_names) == array(*file_count_cols),
            "no_file": col("filed_added").isNull(),
        },
        otherwise="mismatch",
    )
    joined = log_counts.join(file_counts, "run_day", "full")
    return joined.select(
        "run_day", *log_count_names, *file_count_cols, status.alias("status")
    )


def forecast_growth(cves: DataFrame, change_rows: DataFrame) -> DataFrame:
    """Forecast each shard's row count in one year by linear regression on cumulative net growth."""
    daily_changes = count_changes_by_day(change_rows).withColumn(
        "day", unix_date(valid_date("run_day"))
    )
    cumulative_growth = F.sum("net_rows").over(
        Window.partitionBy("shard").orderBy("day")
    )
    trends = (
        daily_changes.filter(col("day").isNotNull())
        .withColumn("growth", cumulative_growth)
        .groupBy("shard")
        .agg(
            count("*").alias("point_count"),
            regr_slope("growth", "day").alias("rows_per_day"),
        )
    )
    return (
        cves.groupBy("shard")
        .agg(count("*").alias("row_count"))
        .join(trends, "shard", "left")
        .fillna(0, ["point_count"])
        .withColumn("rows_in_a_year", col("row_count") + 365 * col("rows_per_day"))
    )


def compute_balanced_shards(cves: DataFrame) -> DataFrame:
    """Return row and byte counts for the three-way split by year that minimises the largest shard.

    The result is empty if the ids cover fewer than three years. Only one total per year is
    collected to the driver.
    """
    yearly_totals = checkpoint_reliably(
        cves.groupBy(id_year("cve_id").alias("year"))
        .agg(count("*").alias("rows"), F.sum(line_bytes(*COLUMNS)).alias("bytes"))
        .dropna()
    )
    bands = find_balanced_bands(dict(yearly_totals.select("year", "bytes").collect()))
    shard = (bands or Bands()).of_year(col("year")).alias("shard")
    return (
        yearly_totals.filter(lit(bands is not None))
        .groupBy(shard)
        .agg(F.sum("rows").alias("row_count"), F.sum("bytes").alias("byte_count"))
    )


def find_balanced_bands(bytes_by_year: Mapping[int, int]) -> Bands | None:
    """Find the two year bounds that minimise the largest of three bands, earliest first on ties."""
    years = sorted(bytes_by_year)
    if len(years) < 3:
        return None
    *prefix_sums, total = accumulate(bytes_by_year[year] for year in years)

    def compute_minimax_size(first_idx: int) -> int:
        """Minimise the largest band for a fixed first bound by splitting the rest near its midpoint."""
        mid_idx = bisect_left(
            prefix_sums, (prefix_sums[first_idx] + total) // 2, lo=first_idx + 1
        )
        splits = prefix_sums[max(mid_idx - 1, first_idx + 1) : mid_idx + 2]
        return min(
            max(prefix_sums[first_idx], split - prefix_sums[first_idx], total - split)
            for split in splits
        )

    first_idx = min(range(len(prefix_sums) - 1), key=compute_minimax_size)
    second_idx = bisect_left(
        prefix_sums, total - compute_minimax_size(first_idx), lo=first_idx + 1
    )
    return Bands((years[first_idx], years[second_idx]))
