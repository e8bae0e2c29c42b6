"""Tests for query plan and runtime properties that small inputs would not reveal."""

import re
from collections import Counter
from itertools import combinations
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count, lit, nullif

from recordlake.analytics import queries as analytics
from recordlake.analytics.operations import find_balanced_bands
from recordlake.operators import queries as operators
from recordlake.plans import queries as plans
from recordlake.runtime.scratch import Scratch, get_shared_folder
from recordlake.runtime.totals import (
    resolve_value_counts,
    value_counts_agg,
    write_with_metrics,
)
from recordlake.sources.tables import ensure_parallelism
from tests.support import get_executed_plan, settings


@pytest.fixture(scope="module")
def sample(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    "query",
    [operators.flatten_records, plans.dataset_drift, analytics.score_disagreement],
)
def test_record_body_is_parsed_once_in_jvm(spark, sample, query):
    plan = get_executed_plan(query(spark, sample))
    assert plan.count("try_variant_get(") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_search_uses_column_pruning_and_predicate_pushdown(spark, sample):
    plan = get_executed_plan(analytics.search_weakness_vendor(spark, sample))
    assert (
        "struct<cve_id:string,title:string,cwe_ids_all:string,vendors:string>" in plan
    )
    assert "StringContains(cwe_ids_all,CWE-416)" in plan


def test_change_log_scan_prunes_unused_fields(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        read_schema = get_executed_plan(operators.changes_since(spark, sample)).split(
            "ReadSchema"
        )[1]
    assert "record_link" in read_schema and "page_link" not in read_schema


def test_input_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert ensure_parallelism(df) is df
    assert (
        ensure_parallelism(df.coalesce(1)).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )


def test_scratch_tables_use_shared_folder_and_are_cleaned_up_on_failure(spark):
    shared_dir = Path(get_shared_folder(spark))
    before = set(shared_dir.iterdir())
    with pytest.raises(ZeroDivisionError), Scratch(spark) as scratch:
        assert scratch.table(spark.range(3)).count() == 3
        assert len(set(shared_dir.iterdir()) - before) == 1
        raise ZeroDivisionError
    assert set(shared_dir.iterdir()) == before


@pytest.mark.parametrize(
    ("rows", "kinds", "jobs"), [(0, 1, 1), (5000, 900, 1), (5000, 1200, 3)]
)
def test_metrics_are_exact_and_collected_during_write(spark, rows, kinds, jobs):
    category_col = nullif(col("id") % kinds, lit(0))
    job_group = f"totals of {kinds}"
    spark.sparkContext.setJobGroup(job_group, job_group)
    with Scratch(spark) as scratch:
        aggregations = {"n": count("*"), "by": value_counts_agg(category_col)}
        written_df, metrics = write_with_metrics(
            scratch.table, spark.range(rows), **aggregations
        )
        counts = resolve_value_counts(metrics["by"], written_df, category_col)
    assert metrics["n"] == rows and counts == Counter(
        n % kinds for n in range(rows) if n % kinds
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)) == jobs


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_find_balanced_bands_matches_brute_force():
    rng = Random(9)
    for _ in range(500):
        sizes = {
            year: rng.choice([1, 1, 2, 5, 40]) for year in range(rng.randint(3, 9))
        }

        def max_band_size(bounds: tuple[int, int]) -> int:
            edges = [-1, *bounds, max(sizes)]
            return max(
                sum(size for year, size in sizes.items() if low < year <= high)
                for low, high in zip(edges, edges[1:])
            )

        assert find_balanced_bands(sizes).uppers == min(
            combinations(range(max(sizes)), 2), key=max_band_size
        )
    assert find_balanced_bands({2020: 1, 2021: 1}) is None
