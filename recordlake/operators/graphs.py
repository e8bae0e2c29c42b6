"""Iterative graph algorithms that converge in a logarithmic number of iterations.

Each iteration writes its result to shared storage. This truncates the lineage and limits
recomputation after an executor loss to the current iteration.
"""

from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from recordlake.operators.keys import lookup_join
from recordlake.runtime.scratch import Scratch, checkpoint_reliably

# Number of Arrow batches of edges a task merges at once. Limits memory without affecting results.
_BATCHES_PER_MERGE = 100

# Pointer jumps per iteration. Each iteration multiplies the distance covered by this value plus 1.
_JUMPS_PER_PASS = 3


def deduplicate_edges(links: DataFrame) -> DataFrame:
    """Return the distinct undirected edges `(a, b)`, excluding self-loops."""
    normalized = links.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return normalized.filter(col("a") != col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Assign a `component` label to each string or numeric `node` in the edges `(a, b)`.

    Connected nodes share a label, which is otherwise arbitrary. Each iteration contracts every node
    into a nearby representative, until no edges remain. Representatives are chosen by a hash that
    is reseeded each iteration, so even a long chain shrinks by a constant factor.
    `links` is read more than once, so checkpoint it if it is expensive to compute.
    """
    with Scratch(links.sparkSession) as scratch:
        mappings = []
        for seed in count():
            mapping = scratch.table(_find_representatives(links, seed))
            mappings.append(mapping)
            links = scratch.table(
                deduplicate_edges(
                    _replace_with_representatives(
                        _replace_with_representatives(links, "a", mapping), "b", mapping
                    )
                )
            )
            if links.isEmpty():
                break
        labels = mappings.pop()
        while mappings:
            labels = scratch.table(
                _replace_with_representatives(mappings.pop(), "leader", labels)
            )
        return checkpoint_reliably(
            labels.select("node", col("leader").alias("component"))
        )


def resolve_chains(links: DataFrame) -> DataFrame:
    """Follow the directed edges `(origin, target)`, one per origin, to their terminal nodes.

    Returns each `origin` with its final `target` and the number of `hops` to it. Both are null if
    the chain enters a cycle.
    """
    non_terminal_nodes = links.select(
        col("origin").alias("target"), lit(True).alias("leads_on")
    )
    first_hop = lookup_join(links, non_terminal_nodes, ["target"]).select(
        "origin",
        "target",
        lit(1).cast("bigint").alias("hops"),
        col("leads_on").isNull().alias("ended"),
    )
    with Scratch(links.sparkSession) as scratch:
        paths = scratch.table(first_hop)
        previous_count, unresolved_count = None, paths.filter(~col("ended")).count()
        # Terminal distances are consecutive: if an iteration resolves no path, no later one will.
        while unresolved_count not in (0, previous_count):
            paths = scratch.table(_extend_paths(paths))
            previous_count, unresolved_count = (
                unresolved_count,
                paths.filter(~col("ended")).count(),
            )
        result_columns = (
            when(col("ended"), col(name)).alias(name) for name in ("target", "hops")
        )
        return checkpoint_reliably(paths.select("origin", *result_columns))


def _extend_paths(paths: DataFrame) -> DataFrame:
    """Repeatedly extend each unresolved path by the known path from its target (pointer jumping)."""
    next_paths = paths.select(
        col("origin").alias("target"), struct("target", "hops", "ended").alias("onward")
    )
    unresolved = paths.filter(~col("ended"))
    for _ in range(_JUMPS_PER_PASS):
        unresolved = lookup_join(unresolved, next_paths, ["target"]).select(
            "origin",
            coalesce("onward.target", "target").alias("target"),
            (col("hops") + zeroifnull("onward.hops")).alias("hops"),
            coalesce("onward.ended", "ended").alias("ended"),
        )
    return paths.filter("ended").unionByName(unresolved)


def _replace_with_representatives(
    df: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its representative, if it has one."""
    lookup = mapping.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = lookup_join(df, lookup, [column])
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")


def _find_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Map each node to a representative (`leader`): the lowest-ranked node in its local components.

    Edges are partitioned by node, with high-degree nodes spread across several tasks. Each task
    runs union-find on its own edges to compute the local components.
    """
    batches_per_merge = _BATCHES_PER_MERGE

    # Nested so that it is pickled by value and the executors need only numpy and pyarrow.
    def find_local_components(batches):
        while chunk := list(islice(batches, batches_per_merge)):
            table = pa.Table.from_batches(chunk)
            endpoints = pa.concat_arrays(
                table["a"].chunks + table["b"].chunks
            ).dictionary_encode()
            codes = endpoints.indices.to_numpy()
            rank = np.empty(len(endpoints.dictionary), np.int64)
            rank[codes] = np.concatenate(
                [table["a_rank"].to_numpy(), table["b_rank"].to_numpy()]
            )
            rank_order = np.argsort(rank)
            a, b = np.argsort(rank_order)[codes].reshape(2, -1)
            parent = np.arange(len(rank))
            while (unmerged := a != b).any():
                a, b = a[unmerged], b[unmerged]
                np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
                while ((ancestor := parent[parent]) != parent).any():
                    parent = ancestor
                a, b = parent[a], parent[b]
            nodes = endpoints.dictionary.take(rank_order)
            yield pa.record_batch({"node": nodes, "leader": nodes.take(parent)})

    node_type = links.schema["a"].dataType.simpleString()
    symmetric_edges = links.unionByName(
        links.select(col("b").alias("a"), col("a").alias("b"))
    )
    return (
        symmetric_edges.hint("rebalance", "a")
        .withColumns(
            {f"{endpoint}_rank": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
        )
        .mapInArrow(find_local_components, f"node {node_type}, leader {node_type}")
        .groupBy("node")
        .agg(min_by("leader", xxhash64(lit(seed), "leader")).alias("leader"))
    )
