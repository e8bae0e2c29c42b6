"""Tests for the operators that handle data skew, checked against plain Python results."""

from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from recordlake.operators import graphs
from recordlake.operators.keys import last_per_key, lookup_join, top_n_per_key
from recordlake.operators.ordering import BLOCK_COLUMN, SplitWindow, with_row_number
from tests.support import get_executed_plan, make_df, settings

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def rows() -> list[tuple]:
    """Return sorted (key, at, value) rows, about half of which share one hot key."""
    rng = Random(4)
    keys = ["hot"] * 8 + list("abcdwxyz")
    return sorted(
        (rng.choice(keys), position, rng.randint(-5, 9)) for position in range(600)
    )


@pytest.fixture
def table(spark, rows):
    shuffled = Random(5).sample(rows, len(rows))
    records = [dict(zip(("key", "at", "value"), row)) for row in shuffled]
    return make_df(spark, "key string, at int, value int", records)


def groups(rows, descending=False):
    ordered = rows[::-1] if descending else rows
    return [list(group) for _, group in groupby(ordered, key=lambda row: row[0])]


def test_rows_are_numbered_across_partitions(table, rows):
    numbered_df = with_row_number(table, "number", ["key", "at"])
    assert sorted(numbered_df.collect()) == [
        (*row, number) for number, row in enumerate(rows, start=1)
    ]
    assert with_row_number(table.limit(0), "number", ["at"]).isEmpty()


@pytest.mark.parametrize("descending", [False, True])
def test_split_window_matches_standard_window(table, rows, descending):
    window = SplitWindow(by=["key"], order=["at"], descending=descending)
    split_df = window.split(table)
    totals_df = window.with_running_total(split_df, total=col("value"))
    actual_df = window.with_previous(totals_df, "before", col("value"))

    expected = []
    for group in groups(rows, descending):
        values = [value for *_, value in group]
        expected += [
            (*row, *window_values)
            for row, *window_values in zip(group, accumulate(values), [None, *values])
        ]
    assert sorted(actual_df.drop(BLOCK_COLUMN).collect()) == sorted(expected)
    assert split_df.filter("key = 'hot'").select(BLOCK_COLUMN).distinct().count() >= 3


def test_row_numbers_are_stable_after_shuffle_and_cache_loss(spark, table, rows):
    numbered_df = with_row_number(table.repartition(3), "number", ["key", "at"])
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist()
    assert sorted(numbered_df.collect()) == [
        (*row, number) for number, row in enumerate(rows, start=1)
    ]


def test_groups_are_partially_reduced_before_shuffle(table, rows):
    last_df = last_per_key(table, ["key"], ["at"])
    assert sorted(last_df.collect()) == [group[-1] for group in groups(rows)]
    assert "partial_max_by" in get_executed_plan(last_df)

    top_df = top_n_per_key(table, ["key"], ["at"], 2)
    assert sorted(top_df.collect()) == [
        (*group[n], n + 1) for group in groups(rows) for n in (0, 1)
    ]
    assert "2, Partial" in get_executed_plan(top_df)


def test_lookup_join_uses_skew_join_between_aggregations(spark):
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 1000).alias("key")
    facts_df = spark.range(0, 60_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    counts_df = facts_df.groupBy("key").count()
    joined_df = (
        lookup_join(facts_df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("payload"), F.sum("count"))
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.filter("key = 0").first()[2] == 30_000**2


def make_pairs_df(spark, pairs, columns=("a", "b")):
    schema = ", ".join(f"{name} string" for name in columns)
    return make_df(
        spark, schema, [dict(zip(columns, pair)) for pair in pairs]
    ).repartition(5)


@pytest.mark.parametrize("links_per_batch", ["3", "10000"])
def test_connected_components_handles_chains_stars_and_isolated_nodes(
    spark, monkeypatch, links_per_batch
):
    rng = Random(6)
    edges = [(f"chain{n:03d}", f"chain{n + 1:03d}") for n in range(150)]
    edges += [(f"spoke{n}", "hub") for n in range(150)] + [
        ("loner", "loner"),
        ("", "é"),
    ]
    edges += [(str(rng.randrange(200)), str(rng.randrange(200))) for _ in range(120)]
    expected = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        merged = expected[a] | expected[b]
        expected |= dict.fromkeys(merged, merged)

    monkeypatch.setattr(graphs, "_BATCHES_PER_MERGE", 4)
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": links_per_batch}
    ):
        labels = graphs.connected_components(make_pairs_df(spark, edges)).collect()
    components = {
        label: {node for node, node_label in labels if node_label == label}
        for _, label in labels
    }
    assert len(labels) == len(expected)
    assert {node: components[label] for node, label in labels} == expected


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    edges = {f"n{n}": f"n{n - 1}" for n in range(1, 71)} | {
        f"fan{n}": "n3" for n in range(60)
    }
    cycles = {"self": "self", "r0": "r1", "r1": "r2", "r2": "r0", "tail": "r1"}
    resolved_df = graphs.resolve_chains(
        make_pairs_df(spark, (edges | cycles).items(), ("origin", "target"))
    )
    assert {
        origin: (target, hops) for origin, target, hops in resolved_df.collect()
    } == {
        **{f"n{n}": ("n0", n) for n in range(1, 71)},
        **{f"fan{n}": ("n0", 4) for n in range(60)},
        **dict.fromkeys(cycles, (None, None)),
    }
