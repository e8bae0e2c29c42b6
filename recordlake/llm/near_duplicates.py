"""Near-duplicate document detection using circulant MinHash LSH and exact verification.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no work.
2. Nodes whose signatures match in a band share an LSH bucket.
3. Each bucket member is compared with the bucket's most central member. This connects almost all
   of a near-duplicate group in time linear in its size.
4. If a bucket's other members are still in different components, an exact filter finds the
   remaining candidates, which are verified too. Bucket sizes are not capped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    first,
    isnull,
    max_by,
    monotonically_increasing_id,
    struct,
)

from recordlake.llm.arrays import segment_bounds, to_list_array, mix64
from recordlake.llm.documents import (
    select_id_and_text,
    select_distinct_docs,
    materialize_shared,
    text_hash,
    join_findings,
    exclude_docs,
)
from recordlake.llm.jaccard import (
    JaccardThreshold,
    find_candidate_groups,
    verify_candidate_pairs,
)
from recordlake.llm.tasks import Columns, map_text_batches, resident
from recordlake.operators.graphs import connected_components
from recordlake.operators.keys import lookup_join
from recordlake.runtime.scratch import Scratch

_SKETCH_SCHEMA = """doc_id bigint, text_hash bigint, n_shingles bigint, digest_a bigint, digest_b bigint,
    buckets array<bigint>"""
_SET_DIGEST_COLUMNS = ["digest_a", "digest_b"]

_SHINGLES_PER_STEP = 1024


@dataclass(frozen=True)
class CirculantMinHash:
    """MinHash signatures from two permutations of the hash universe (Li and Li, "C-MinHash", 2022).

    The initial permutation spreads a set over the universe. Signature value k is the minimum over
    the set of the second permutation, circularly shifted by k. All values for an element are
    therefore contiguous in one lookup table. With the default bands, the probability that a pair
    shares no bucket is about 3e-6 at a similarity of 0.8, and 7e-9 at 0.85.
    """

    bands: int = 32
    band_rows: int = 5
    universe: int = 1 << 22
    seed: int = 0

    def permutations(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        return tuple(
            rng.permutation(np.arange(self.universe, dtype=np.uint32)) for _ in "ab"
        )

    def signatures(self, set_sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Compute one signature row per set of shingle hashes, with shifts starting at 1."""
        initial_permutation, shift_table = _build_permutation_tables(self)
        positions = initial_permutation[shingles % self.universe]
        signatures = np.full(
            (len(set_sizes), shift_table.shape[1]), self.universe, np.uint32
        )
        for signature, set_positions in zip(
            signatures, np.split(positions, segment_bounds(set_sizes)[1:-1])
        ):
            for start in range(0, len(set_positions), _SHINGLES_PER_STEP):
                np.minimum(
                    signature,
                    shift_table[set_positions[start : start + _SHINGLES_PER_STEP]].min(
                        axis=0
                    ),
                    out=signature,
                )
        return signatures[:, ::-1]

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Hash each signature band together with its band index to get the LSH bucket keys."""
        keys = mix64(np.arange(self.bands))
        for row in range(self.band_rows):
            keys = mix64(keys + signatures[:, row :: self.band_rows])
        return keys.view(np.int64)


def find_near_duplicates(
    docs: DataFrame,
    similarity: JaccardThreshold = JaccardThreshold(),
    minhash: CirculantMinHash = CirculantMinHash(),
) -> DataFrame:
    """Assign each row to a connected component of near-duplicate documents.

    Returns `doc_id`, `n_shingles`, `component_id`, `kept` and `text_hash`. `component_id` is the
    smallest `doc_id` in the component, and that document is marked as `kept`. A text that is null
    or has no words matches nothing. Null ids sort last. Different texts with the same id are
    separate documents, ordered by `text_hash`; identical ones get the same result. Other input
    columns are not read, and empty input returns no rows.
    """
    with Scratch(docs.sparkSession) as scratch:
        hashed_df = select_id_and_text(docs, text_hash())
        sketches_df = scratch.table(_compute_sketches(hashed_df, similarity, minhash))
        sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
        nodes_df = scratch.table(
            sketches_df.filter(col("n_shingles") > 0)
            .groupBy(*_SET_DIGEST_COLUMNS, "n_shingles")
            .agg(F.min(sort_key).alias("doc"), first("buckets").alias("buckets"))
            .withColumn("node", monotonically_increasing_id())
        )
        members_df = _find_bucket_members(nodes_df, scratch)
        candidates_df = scratch.table(
            nodes_df.select("node", "doc").join(members_df, "node", "left_semi")
        )
        texts_df = join_findings(
            hashed_df.select(sort_key.alias("doc"), "text"), candidates_df, ["doc"]
        )
        texts_df = scratch.table(
            texts_df.select("node", "text").dropDuplicates(["node"])
        )

        labelled_df = _with_component_label(
            nodes_df.drop("buckets"),
            _find_duplicate_components(members_df, texts_df, similarity, scratch),
        )
        canonical_df = labelled_df.groupBy("part").agg(F.min("doc").alias("first"))
        canonical_by_digest_df = lookup_join(
            labelled_df, canonical_df, ["part"]
        ).select(*_SET_DIGEST_COLUMNS, "first")
        canonical_key = coalesce("first", sort_key)
        result_df = lookup_join(
            sketches_df, canonical_by_digest_df, _SET_DIGEST_COLUMNS
        ).select(
            "doc_id",
            "n_shingles",
            canonical_key["doc_id"].alias("component_id"),
            (canonical_key == sort_key).alias("kept"),
            "text_hash",
        )
        return materialize_shared(result_df, "components")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep exactly one unchanged row per near-duplicate group, even if that row is duplicated."""
    counts_df = (
        find_near_duplicates(docs, **options)
        .groupBy("doc_id", "text_hash", "kept")
        .count()
    )
    duplicates_df = materialize_shared(
        counts_df.filter(~col("kept") | (col("count") > 1)), "copies"
    )
    unique_df = exclude_docs(docs, duplicates_df)
    repeated_canonical_df = duplicates_df.filter("kept")
    return (
        unique_df
        if repeated_canonical_df.isEmpty()
        else unique_df.union(select_distinct_docs(docs, repeated_canonical_df))
    )


@resident
def _build_permutation_tables(
    minhash: CirculantMinHash,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial permutation and the window of circulant values preceding each position."""
    initial_permutation, circulant = minhash.permutations()
    num_hashes = minhash.bands * minhash.band_rows
    return initial_permutation, sliding_window_view(
        np.concatenate([circulant[-num_hashes:], circulant]), num_hashes
    )


def _compute_sketches(
    hashed_df: DataFrame, similarity: JaccardThreshold, minhash: CirculantMinHash
) -> DataFrame:
    """Compute each row's shingle count, 128-bit shingle set digest and LSH buckets."""

    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        set_sizes, shingles = similarity.shingle_sets(batch["text"])
        buckets = minhash.buckets(minhash.signatures(set_sizes, shingles))
        digests = (
            np.diff(segment_bounds(hashes.view(np.int64))[segment_bounds(set_sizes)])
            for hashes in (shingles, mix64(shingles))
        )
        return {
            "doc_id": batch["doc_id"],
            "text_hash": batch["text_hash"],
            "n_shingles": set_sizes,
            **dict(zip(_SET_DIGEST_COLUMNS, digests)),
            "buckets": to_list_array(
                np.full(len(set_sizes), minhash.bands), buckets.ravel()
            ),
        }

    return map_text_batches(hashed_df, sketch_batch, _SKETCH_SCHEMA)


def _find_bucket_members(nodes_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the members of every bucket with multiple nodes, along with the bucket's `leader`.

    The leader is the member with the largest total size across its shared buckets, which makes it
    the closest to the source text that the others are variants of.
    """
    exploded_df = nodes_df.select(
        "node", "n_shingles", explode("buckets").alias("bucket")
    )
    shared_buckets_df = exploded_df.groupBy("bucket").count().filter(col("count") > 1)
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    members_df = lookup_join(
        exploded_df, shared_buckets_df, ["bucket"], "inner"
    ).withColumn("company", total_bucket_size)
    members_df = scratch.table(members_df.drop("count"))
    leader = max_by("node", struct("company", "node")).alias("leader")
    leaders_df = members_df.groupBy("bucket").agg(leader)
    return scratch.table(
        lookup_join(members_df.drop("company"), leaders_df, ["bucket"])
    )


def _find_duplicate_components(
    members_df: DataFrame,
    texts_df: DataFrame,
    similarity: JaccardThreshold,
    scratch: Scratch,
) -> DataFrame:
    """Return the connected `component` of each node that has a near duplicate."""
    is_leader = col("node") == col("leader")
    group_key = col("leader").alias("group")
    leader_groups_df = members_df.select(
        group_key, "node", "n_shingles", is_leader.alias("probe")
    )
    edges_df = scratch.table(
        verify_candidate_pairs(leader_groups_df.distinct(), texts_df, similarity)
    )
    components_df = connected_components(edges_df)

    non_leaders_df = _with_component_label(members_df.filter(~is_leader), components_df)
    bucket_status_df = non_leaders_df.groupBy("bucket").agg(
        (F.min("part") != F.max("part")).alias("apart")
    )
    unresolved_df = lookup_join(
        non_leaders_df, bucket_status_df.filter("apart"), ["bucket"], "left_semi"
    )
    unresolved_df = scratch.table(
        unresolved_df.select("node", "n_shingles", "part").distinct()
    )
    if unresolved_df.isEmpty():
        return components_df
    candidate_groups_df = scratch.table(
        find_candidate_groups(unresolved_df, texts_df, similarity, scratch)
    )
    edges_df = scratch.table(
        verify_candidate_pairs(candidate_groups_df, texts_df, similarity)
    )
    if edges_df.isEmpty():
        return components_df
    return connected_components(edges_df.union(components_df))


def _with_component_label(nodes_df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add a `part` column with the node's component, defaulting to the node's own id."""
    joined_df = nodes_df.join(components_df, "node", "left")
    return joined_df.withColumn("part", coalesce("component", "node")).drop("component")
