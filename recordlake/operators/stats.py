"""Shard statistics and the report that is published with each run."""

import logging
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from recordlake.columns import COLUMNS
from recordlake.functions.csv_text import header_line, line_bytes
from recordlake.functions.ids import id_year

log = logging.getLogger(__name__)

MEBIBYTE = 1024 * 1024
MAX_SHARD_BYTES = 90 * MEBIBYTE
HEADER_BYTES = len(header_line(*COLUMNS))

# Templates for the published statistics report.
_REPORT_HEADER_TEMPLATE = """\
**Total rows:** {total_rows:,}  ·  **Shards:** {shard_count}  ·  generated {run_utc}

| shard | rows | size | years |
| --- | ---: | ---: | :---: |
"""
_REPORT_ROW_TEMPLATE = "| `{name}` | {rows:,} | {megabytes:.2f} MB | {years} |\n"


class ShardSize(NamedTuple):
    """A shard's row count, size as a single CSV file, and range of id years."""

    rows: int
    bytes: int
    year_min: int | None
    year_max: int | None


def measure_shards(df: DataFrame) -> DataFrame:
    """Compute the row count, CSV size and id year range per shard, without needing CSV files."""
    row_sizes = df.withColumns(
        {"line_bytes": line_bytes(*COLUMNS), "year": id_year("cve_id")}
    )
    return row_sizes.groupBy("shard").agg(
        count("*").alias("row_count"),
        (F.sum("line_bytes") + HEADER_BYTES).alias("byte_count"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
    )


def with_total(shard_stats: DataFrame, max_bytes: int = MAX_SHARD_BYTES) -> DataFrame:
    """Flag shards larger than `max_bytes` and append a total row for the dataset."""

    def add_flags(df: DataFrame, is_total: bool, is_oversize: Column) -> DataFrame:
        return df.select(
            lit(is_total).alias("is_total"), "*", is_oversize.alias("oversize")
        )

    total = shard_stats.agg(
        lit("TOTAL").alias("shard"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        zeroifnull(F.sum("byte_count")).alias("byte_count"),
        F.min("year_min").alias("year_min"),
        F.max("year_max").alias("year_max"),
    )
    shards = add_flags(shard_stats, False, col("byte_count") > max_bytes)
    return shards.unionByName(add_flags(total, True, lit(False)))


def collect_sizes(shard_stats: DataFrame) -> dict[str, ShardSize]:
    """Collect the `measure_shards` output (one row per year band) into a dict keyed by shard."""
    return {name: ShardSize(*size) for name, *size in shard_stats.collect()}


def warn_oversize(
    sizes: Mapping[str, ShardSize], max_bytes: int = MAX_SHARD_BYTES
) -> None:
    for name in sorted(name for name, size in sizes.items() if size.bytes > max_bytes):
        log.warning(
            "shard %s holds %d bytes of CSV, above the limit of %d: consider other band bounds",
            name,
            sizes[name].bytes,
            max_bytes,
        )


def render_report(sizes: Mapping[str, ShardSize], run_utc: str) -> str:
    """Render the shard statistics as Markdown."""

    def format_row(name: str, size: ShardSize) -> str:
        years = sorted({size.year_min, size.year_max} - {None})
        year_range = "–".join(map(str, years)) or "—"
        return _REPORT_ROW_TEMPLATE.format(
            name=name, rows=size.rows, megabytes=size.bytes / MEBIBYTE, years=year_range
        )

    total_rows = sum(size.rows for size in sizes.values())
    header = _REPORT_HEADER_TEMPLATE.format(
        total_rows=total_rows, shard_count=len(sizes), run_utc=run_utc
    )
    return header + "".join(format_row(name, sizes[name]) for name in sorted(sizes))
