"""Tests that text queries expressible in SQL match their DuckDB equivalents."""

import duckdb
import pyarrow as pa
import pytest

from recordlake.duckdb_sql import load_statement
from recordlake.llm import queries
from tests.support import to_row_multiset


@pytest.mark.parametrize(
    "query", [queries.benchmark_overlap, queries.near_duplicate_groups]
)
def test_query_matches_duckdb(spark, data_root, query):
    data_dir = data_root / "sf0.001"
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = pa.table(conn.sql(load_statement(query.__name__)))
    result_df = query(spark, str(data_dir))
    assert result_df.columns == expected.column_names
    assert to_row_multiset(result_df.toArrow()) == to_row_multiset(expected)
