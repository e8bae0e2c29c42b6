"""End-of-run report covering change counts, shard sizes and errors."""

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession

from recordlake.columns import CHANGE_TYPES
from recordlake.operators.stats import ShardSize
from recordlake.state import RunLine

RUN_REPORT = "report.json"

_TOTAL_FIELDS = (*CHANGE_TYPES, "total_rows")
_REPORT_SCHEMA = f"""line struct<mode: string, {", ".join(f"{name}: bigint" for name in _TOTAL_FIELDS)}>,
    shards map<string, struct<rows: bigint>>, years map<string, bigint>,
    errors map<string, bigint>, failed_sample array<struct<cve_id: string, outcome: string>>"""


@dataclass(frozen=True)
class RunReport:
    """Summary of a run. Use `str()` for a human-readable version.

    Attributes:
        line: The run's mode and totals.
        shards: Each shard's rows, bytes and years after the run.
        years: For a rebuild, the number of published records per year folder.
        errors: For a delta, the counts of change log errors (`log`) and failed fetches (`fetch`).
        failed_sample: For a delta, the first failed ids in announcement order, with their outcomes.
    """

    line: RunLine
    shards: dict[str, ShardSize]
    years: dict[int, int] = field(default_factory=dict)
    errors: dict[str, int] = field(default_factory=dict)
    failed_sample: list[dict[str, str]] = field(default_factory=list)

    def to_json(self) -> str:
        shards = {name: size._asdict() for name, size in self.shards.items()}
        return (
            json.dumps(asdict(self) | {"shards": shards}, indent=2, sort_keys=True)
            + "\n"
        )

    def __str__(self) -> str:
        lines = [str(self.line)]
        lines += [
            f"  {year}: {count:,} published"
            for year, count in sorted(self.years.items())
        ]
        lines += [
            f"  {source} errors: {count:,}" for source, count in self.errors.items()
        ]
        lines += [
            "  failed: {cve_id} ({outcome})".format_map(failure)
            for failure in self.failed_sample
        ]
        return "\n".join(lines)


def read_reports(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read saved reports into one table of `run_mode`, `section`, `item`, `amount` and `detail`."""
    totals_sql = ", ".join(f"'{name}', line.{name}" for name in _TOTAL_FIELDS)
    section_maps = {
        "total": f"map({totals_sql})",
        "shard": "transform_values(shards, (name, size) -> size.rows)",
        "year": "years",
        "errors": "errors",
    }
    format_entry = (
        "named_struct('section', '{}', 'item', {}, 'amount', {}, 'detail', {})".format
    )
    section_exprs = [
        f"transform(map_entries({map_expr}), one -> {format_entry(name, 'one.key', 'one.value', "''")})"
        for name, map_expr in section_maps.items()
    ]
    failure_entry = format_entry(
        "failed_sample", "one.cve_id", "place + 1L", "one.outcome"
    )
    section_exprs.append(f"transform(failed_sample, (one, place) -> {failure_entry})")
    reports = spark.read.schema(_REPORT_SCHEMA).json(paths, multiLine=True)
    return reports.selectExpr(
        "line.mode as run_mode", f"inline({' || '.join(section_exprs)})"
    )
