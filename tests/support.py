"""Test data builders and result comparison helpers. All records are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordlake.columns import COLUMNS
from recordlake.operators.pieces import piece_order
from recordlake.sinks.data_folder import Edition
from recordlake.sources.tables import SCHEMAS, table_path

OLD = "cve_2022_and_before"
MID = "cve_2023_to_2025"
NEW = "cve_2026_to_now"


def make_record(
    cve_id="CVE-2024-1", state="PUBLISHED", cna=None, adp=(), **metadata
) -> dict:
    return {
        "cveMetadata": {"cveId": cve_id, "state": state, **metadata},
        "containers": {"cna": cna or {}, "adp": list(adp)},
    }


def make_container(name=None, updated=None, **fields) -> dict:
    return {"providerMetadata": {"shortName": name, "dateUpdated": updated}, **fields}


def make_score_metric(key, base_score, **fields) -> dict:
    return {key: {"baseScore": base_score, **fields}}


def make_triage_metric(*options) -> dict:
    return {"other": {"type": "ssvc", "content": {"options": list(options)}}}


def make_record_path(cve_id: str) -> str:
    return f"cves/{cve_id.split('-')[1]}/0xxx/{cve_id}.json"


def make_record_link(cve_id: str) -> str:
    return f"https://records.example/{make_record_path(cve_id)}"


def record_file(body: dict | str | None, path: str | None = None) -> dict:
    if isinstance(body, dict):
        path = path or make_record_path(body["cveMetadata"]["cveId"])
        body = json.dumps(body)
    return {"file_path": path, "body": body}


def make_log_batch(
    batch_no: int, fetch_time: str | None, new=(), updated=(), errors=()
) -> dict:
    def make_items(ids):
        return [
            {"cve_id": cve_id, "record_link": make_record_link(cve_id)}
            for cve_id in ids
        ]

    return {
        "batch_no": batch_no,
        "fetch_time": fetch_time,
        "new_items": make_items(new),
        "updated_items": make_items(updated),
        "error_items": [{"message": message} for message in errors],
    }


def make_fetch(
    fetch_id: int, body: dict, at: str = "2026-09-02T12:00:00", **overrides
) -> dict:
    cve_id = overrides.get("cve_id", body["cveMetadata"]["cveId"])
    return {
        "fetch_id": fetch_id,
        "cve_id": cve_id,
        "record_link": make_record_link(cve_id),
        "fetched_at": datetime.fromisoformat(at),
        "http_status": 200,
        "body": json.dumps(body),
        **overrides,
    }


def catalog(
    dates_added: dict[str, str | None], date_released: str = "2026-09-30"
) -> list[dict]:
    return [
        {
            "entry_no": number,
            "cve_id": cve_id,
            "date_added": added,
            "date_released": date_released,
        }
        for number, (cve_id, added) in enumerate(dates_added.items())
    ]


def stored_row(cve_id: str, shard: str = MID, **cells) -> dict:
    return {
        **dict.fromkeys(COLUMNS, ""),
        "cve_id": cve_id,
        "cisa_kev": "0",
        "shard": shard,
        **cells,
    }


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build a table from a DDL schema or input table name. Missing keys are null; times are UTC."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_ids_df(spark: SparkSession, ids) -> DataFrame:
    return make_df(spark, "cve_id string", [{"cve_id": cve_id} for cve_id in ids])


def shard_files(edition: Edition) -> dict[str, list[str]]:
    """Return each shard's CSV file paths in piece order."""
    files_by_shard = {}
    for file in edition.csv_files().orderBy(piece_order()).collect():
        files_by_shard.setdefault(file.shard, []).append(
            edition.folder.locate(file.file_path)
        )
    return files_by_shard


def write_tables(tables_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all input tables as Parquet. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            table_path(str(tables_dir), name),
        )
    return str(tables_dir)


def read_table_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(tables_dir, name)).to_pylist()


def evaluate(spark: SparkSession, expression: Column, texts: list[str | None]) -> list:
    """Evaluate `expression` against a `text` column containing `texts` and return the results."""
    df = make_df(spark, "text string", [{"text": text} for text in texts])
    return [row[0] for row in df.select(expression).collect()]


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Map each `cve_id` to its column value (a tuple for multiple columns). IDs must be unique."""
    rows = df.select("cve_id", *columns).collect()
    by_id = {
        cve_id: values[0] if len(values) == 1 else tuple(values)
        for cve_id, *values in rows
    }
    assert len(by_id) == len(rows)
    return by_id


def run_duckdb_query(tables_dir: str, sql: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            cast_clause = "REPLACE (fetched_at::TIMESTAMP AS fetched_at)" * (
                name == "record_fetches"
            )
            source = table_path(tables_dir, name)
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * {cast_clause} FROM '{source}'"
            )
        return pa.table(conn.sql(sql))


def to_row_multiset(table: pa.Table) -> Counter:
    """Return a multiset of rows, with floats rounded and timestamps normalized to naive UTC."""

    def normalize(value):
        if isinstance(value, float):
            return float(f"{value:.9g}")
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return tuple(value) if isinstance(value, list) else value

    return Counter(tuple(map(normalize, row.values())) for row in table.to_pylist())


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> None:
    expected_table = run_duckdb_query(tables_dir, sql)
    assert df.columns == expected_table.column_names
    actual = to_row_multiset(df.toArrow())
    expected = to_row_multiset(expected_table)
    assert (actual - expected, expected - actual) == (Counter(), Counter())


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan, after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def collect_scan_metrics(df: DataFrame) -> list[dict]:
    """Execute `df` and return each Parquet scan's metrics, with its description under `plan`."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    scans = []
    as_java = df.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName().startswith("Scan parquet"):
            metrics = {
                name: metric.value() for name, metric in as_java(node.metrics()).items()
            }
            scans.append(metrics | {"plan": node.verboseStringWithOperatorId()})
        stack.extend(as_java(node.children()))
    return scans


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)
