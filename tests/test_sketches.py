"""Compare sketch estimates with exact values on inputs large enough to force approximation."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import array, col, format_string, lit, struct, when

from recordlake.analytics import queries, sketches
from recordlake.duckdb_sql import prepend_dependencies
from tests.support import run_duckdb_query


def query_exact_values(tables_dir: str, sql: str) -> dict:
    rows = (
        tuple(row.values())
        for row in run_duckdb_query(tables_dir, prepend_dependencies(sql)).to_pylist()
    )
    return {key: tuple(values) for key, *values in rows}


def assert_estimates(actual_df, expected: dict):
    """Assert that each row's key and count match exactly and its estimates are within 5% or 2."""
    rows = {key: values for key, *values in actual_df.collect()}
    assert rows.keys() == expected.keys()
    for key, (count, *estimates) in rows.items():
        assert count == expected[key][0]
        assert estimates == pytest.approx(list(expected[key][1:]), rel=0.05, abs=2)


def test_distinct_products(spark, tables_dir):
    sql = """-- uses: stored_facts
        SELECT coalesce(period, 'all'), count(*),
            len(list_distinct(flatten(list([lower(name) FOR name IN vendor_list])))),
            len(list_distinct(flatten(list([lower(name) FOR name IN product_list]))))
        FROM (SELECT *, left(date_published, 4) AS period FROM stored_facts)
        WHERE published_on IS NOT NULL GROUP BY ROLLUP (period)"""
    assert_estimates(
        queries.approx_distinct_products(spark, tables_dir),
        query_exact_values(tables_dir, sql),
    )


def test_rolling_changed_ids(spark, tables_dir):
    sql = """WITH dated AS (
            SELECT DISTINCT *, try_cast(left(run_utc, 10) AS DATE) AS day FROM change_rows)
        SELECT ends.day, count(*), count(DISTINCT cve_id)
        FROM (SELECT DISTINCT day FROM dated) AS ends
        JOIN dated ON dated.day BETWEEN ends.day - 29 AND ends.day GROUP BY ends.day"""
    assert_estimates(
        queries.approx_rolling_changed_ids(spark, tables_dir),
        query_exact_values(tables_dir, sql),
    )


def test_score_quantiles(spark, tables_dir):
    sql = """-- uses: stored_facts
        SELECT assigner_short_name, list(valid_score ORDER BY valid_score)
        FROM stored_facts WHERE valid_score IS NOT NULL GROUP BY ALL"""
    expected = query_exact_values(tables_dir, sql)
    for assigner, count, *quantiles in queries.approx_score_quantiles(
        spark, tables_dir
    ).collect():
        (scores,) = expected.pop(assigner)
        assert count == len(scores)
        for probability, value in zip((0.25, 0.5, 0.9), quantiles):
            min_rank = bisect_left(scores, value) + 1
            max_rank = bisect_right(scores, value)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )
    assert not expected


def test_frequent_changes(spark, tables_dir):
    sql = "-- uses: delta_log_items\nSELECT cve_id, count(*) FROM delta_log_items GROUP BY ALL"
    counts = {
        cve_id: count
        for cve_id, (count,) in query_exact_values(tables_dir, sql).items()
    }
    total = sum(counts.values())
    rows = queries.approx_frequent_changes(spark, tables_dir).collect()
    assert {row.cve_id for row in rows} >= {
        cve_id for cve_id in counts if counts[cve_id] >= total / 100
    }
    for cve_id, estimate, announcements in rows:
        assert announcements == total and counts[cve_id] >= total / 200
        assert abs(estimate - counts[cve_id]) <= max(total / 200, 1)


def test_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    row_id = col("id")
    rows_df = spark.range(200_000).select(
        lit("2024-01-01").alias("date_published"),
        format_string("v%d | V%d", row_id, row_id).alias("vendors"),
        when(row_id < 50_000, row_id.cast("string")).otherwise("").alias("products"),
    )
    expected = (200_000, 200_000, 50_000)
    assert_estimates(
        sketches.estimate_distinct_products(rows_df),
        {"2024": expected, "all": expected},
    )

    frequent_id = when(row_id % 100 == 0, "flood").when(row_id % 250 == 1, "busy")
    cve_id = frequent_id.otherwise(row_id.cast("string"))
    item = struct(
        *(cve_id.alias(name) for name in ("cve_id", "record_link", "date_updated"))
    )
    log_df = spark.range(100_000).select(
        row_id.alias("batch_no"),
        lit("").alias("fetch_time"),
        *(array(item).alias(name) for name in ("new_items", "updated_items")),
    )
    assert sketches.find_frequently_changed_ids(log_df).collect() == [
        ("flood", pytest.approx(2000, abs=200), 200_000)
    ]
