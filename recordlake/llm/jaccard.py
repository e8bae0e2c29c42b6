"""Exact Jaccard similarity of word shingles for near-duplicate candidates.

Each document is a graph `node`, and its text is looked up in a table of `node` and `text`.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from recordlake.llm.arrays import (
    count_per_segment,
    segment_ids,
    duplicate_mask,
    run_start_mask,
)
from recordlake.llm.tasks import Columns, map_groups, map_text_batches
from recordlake.llm.words import Words
from recordlake.operators.keys import lookup_join
from recordlake.runtime.scratch import Scratch

# Limits on the average size of a tile's side. They bound task memory and don't affect the result.
TILE_SHINGLES = 1 << 18
TILE_DOCUMENTS = 256

_COLUMNS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class JaccardThreshold:
    """Texts match if the Jaccard similarity of their shingle sets is at least `percent`."""

    shingle_words: int = 5
    percent: int = 80

    def holds(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle set size and the concatenated 64-bit hashes of all sets.

        Text is split on ASCII whitespace, with A to Z lowercased. A text with fewer than
        `shingle_words` words yields a single shingle of all its words.
        """
        words = Words(texts, fold_case=True)
        shingles = words.grams(self.shingle_words)
        valid = words.room >= self.shingle_words
        for count in range(1, self.shingle_words):
            if len(starts := words.bounds[:-1][words.counts == count]):
                shingles[starts], valid[starts] = words.grams(count)[starts], True
        shingles = shingles[valid]
        text_indices = words.text_of[valid]
        bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        for text_shingles in np.split(shingles, bounds[1:-1]):
            text_shingles.sort()
        distinct = run_start_mask(text_indices, shingles)
        return count_per_segment(distinct, bounds), shingles[distinct]


def verify_candidate_pairs(
    members: DataFrame, texts: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Compare each `probe` with all members `(node, n_shingles)` of its `group` by exact Jaccard.

    Returns edges `(a, b)` with the same connected components as the similar pairs, without listing
    every pair. Large groups are split into tiles, each a unit of work covering a subset of the
    probes and members. `members` is read twice.
    """

    def compare_tile(tile: pa.RecordBatch) -> Columns:
        sizes, shingles = threshold.shingle_sets(tile["text"])
        probes = np.flatnonzero(tile["probe"].to_numpy(zero_copy_only=False))
        overlap = _count_shared_shingles(sizes, shingles, probes)
        probe_indices, match_indices = np.nonzero(
            threshold.holds(overlap, sizes[probes, None], sizes)
        )
        nodes = tile["node"].to_numpy()
        roots = nodes[
            _label_components(len(nodes), probes[probe_indices], match_indices)
        ]
        return {"a": nodes[nodes != roots], "b": roots[nodes != roots]}

    # Assign each member to one column of its group's tile grid, and each probe to one row as well.
    load = greatest(col("n_shingles") / TILE_SHINGLES, lit(1 / TILE_DOCUMENTS))
    load = least(load, lit(1))
    grids = members.groupBy("group").agg(
        ceil(F.sum(when(col("probe"), load))).alias("rows"),
        ceil(F.sum(load)).alias("columns"),
    )
    tiles_expr = """array_union(
        transform(sequence(0, rows - 1), at -> at * columns + pmod(xxhash64(node), columns)),
        if(probe, transform(sequence(0, columns - 1), at -> pmod(hash(node), rows) * columns + at),
            array()))"""
    assignments = lookup_join(
        members, grids.filter(col("rows") > 0), ["group"], "inner"
    ).select("group", explode(expr(tiles_expr)).alias("tile"), "node", "probe")
    with_text = lookup_join(assignments, texts, ["node"], "inner")
    return map_groups(with_text, ["group", "tile"], compare_tile, "a bigint, b bigint")


def find_candidate_groups(
    candidates: DataFrame,
    texts: DataFrame,
    threshold: JaccardThreshold,
    scratch: Scratch,
) -> DataFrame:
    """Build groups for `verify_candidate_pairs` that cover every similar pair across `part`s.

    `candidates` has `node`, `n_shingles` and `part`, which is equal for nodes known to be connected.
    With shingles ordered by ascending frequency, two similar sets must have overlapping prefixes
    (the prefix and positional filters of Xiao et al., 2008). Texts that only share boilerplate
    have unique shingles in their prefixes, so they are pruned here and never paired.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Columns:
        sizes, shingles = threshold.shingle_sets(batch["text"])
        return {
            "node": batch["node"].take(segment_ids(sizes)),
            "shingle": shingles.view(np.int64),
        }

    candidate_texts = texts.join(candidates, "node", "left_semi")
    shingles = scratch.table(
        map_text_batches(
            candidate_texts, explode_shingles, "node bigint, shingle bigint"
        )
    )
    shared_shingles = shingles.groupBy("shingle").count().filter(col("count") > 1)

    # If this is a pair's first common shingle, their overlap is at most `rest`, which limits the
    # other set to at most `reach` shingles.
    percent = threshold.percent
    size = col("n_shingles")
    by_frequency_desc = Window.partitionBy("node").orderBy(
        desc("count"), desc("shingle")
    )
    prefixes = scratch.table(
        lookup_join(shingles, shared_shingles, ["shingle"], "inner")
        .withColumn("rest", row_number().over(by_frequency_desc).cast("bigint"))
        .join(candidates, "node")
        .filter(100 * col("rest") >= percent * size)
        .withColumn("reach", col("rest") * (100 + percent) / percent - size)
    )
    shingle_stats = prefixes.groupBy("shingle").agg(
        (F.min("part") != F.max("part")).alias("mixed"),
        F.min(size).alias("least_size"),
        F.max("reach").alias("most_reach"),
        max_by("node", struct(col("reach") - size, "node")).alias("group"),
    )
    members = scratch.table(
        lookup_join(prefixes, shingle_stats.filter("mixed"), ["shingle"], "inner")
        .filter((col("least_size") <= col("reach")) & (size <= col("most_reach")))
        .select("group", "node", "n_shingles", "part")
        .distinct()
    )
    # Members of a group's largest `part` are already connected, so skip comparisons between them.
    largest_parts = (
        members.groupBy("group", "part")
        .count()
        .groupBy("group")
        .agg(max_by("part", struct("count", "part")).alias("largest"))
    )
    is_probe = (col("part") != col("largest")).alias("probe")
    return lookup_join(members, largest_parts, ["group"]).select(
        "group", "node", "n_shingles", is_probe
    )


def _count_shared_shingles(
    sizes: np.ndarray, shingles: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Count the shingles that each set indexed by `probes` shares with every other set."""
    is_shared = duplicate_mask(shingles)
    row = segment_ids(sizes)[is_shared]
    vocabulary, column = np.unique(shingles[is_shared], return_inverse=True)
    overlap = np.zeros((len(probes), len(sizes)), np.int64)
    for start in range(0, len(vocabulary), _COLUMNS_PER_PRODUCT):
        width = min(_COLUMNS_PER_PRODUCT, len(vocabulary) - start)
        mask = (column >= start) & (column < start + width)
        incidence = np.zeros((len(sizes), width), np.float32)
        incidence[row[mask], column[mask] - start] = 1
        overlap += (incidence[probes] @ incidence.T).astype(np.int64)
    return overlap


def _label_components(count: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Label each of `count` nodes with the smallest node in its component, given edges `(a, b)`."""
    labels = np.arange(count)
    while (labels[a] != labels[b]).any():
        np.minimum.at(labels, a, labels[b])
        np.minimum.at(labels, b, labels[a])
        labels = labels[labels]
    return labels
