"""Split shards into pieces near a target size, using content-defined chunking for stable boundaries.

A row is a *boundary* if the hash of its id is divisible by the target size. A piece runs in natural
order from one boundary up to the next. This works for dense, sparse and malformed ids alike, and a
boundary depends on no other row, so the same rows produce the same pieces regardless of write
history. An insert modifies one piece or splits it in two, and a delete modifies one piece or merges
it into the preceding one.

Piece sizes are geometrically distributed. One piece in 500 million exceeds 20 times the target.

A piece is identified by its `shard` and its `head`, the id of its boundary row. The rows before a
shard's first boundary form a piece with a null head.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    conv,
    explode,
    format_string,
    get,
    inline,
    isnotnull,
    isnull,
    last,
    lit,
    lpad,
    nullif,
    pmod,
    rpad,
    struct,
    substring,
    when,
    xxhash64,
)

from recordlake.functions.expressions import built_once, collection_literal
from recordlake.functions.ids import natural_key

_SORT_KEY_TYPE = "struct<shard: string, year: bigint, sequence: bigint, text: string>"
_SORT_COLUMNS = "_place.year", "_place.sequence", "_place.text"

# Rows per section (one sort task): the minimum that justifies a core, and the maximum average.
_SECTION_ROWS = 2_000, 500_000
_SAMPLED_HEADS_PER_SECTION = 16
_MAX_SAMPLED_HEADS = 1_000_000

# For piece lookups: the number of pieces per task, and the number of salt buckets for the ids.
_PIECES_PER_SEARCH, _LANES = 10_000, 32


def choose_target_rows(row_count: int) -> int:
    """Return the target piece size for a new dataset: 1% of its rows, clamped to 50-100,000."""
    return min(max(row_count // 100, 50), 100_000)


def is_piece_boundary(target_rows: int) -> Column:
    return pmod(xxhash64("cve_id"), lit(target_rows)) == 0


def split_into_pieces(
    rows: DataFrame, target_rows: int, row_count: int, *tiebreakers: str
) -> DataFrame:
    """Add each row's `head`, the `digits` that name its piece, and its `section`.

    A section is a contiguous range of whole pieces. A single shuffle turns each section into one
    partition, sorted in natural order. `row_count` is only used to size the sections, so it can be
    an estimate. Rows with duplicate ids are ordered by the `tiebreakers` columns.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    max_sections, min_sections = (math.ceil(row_count / size) for size in _SECTION_ROWS)
    count = max(min_sections, min(max_sections, parallelism), 1)
    is_boundary = is_piece_boundary(target_rows)
    keyed = rows.withColumn("_place", _place("cve_id"))
    window = Window.partitionBy("section", "shard").orderBy(
        *_SORT_COLUMNS, *tiebreakers
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    piece_start = when(
        is_boundary,
        struct(col("cve_id").alias("head"), _encode_id_digits().alias("digits")),
    )
    return (
        keyed.withColumn(
            "section", _range_partition_id(keyed.filter(is_boundary), count, lit(False))
        )
        .repartitionById(count, "section")
        .withColumn("_piece", last(piece_start, ignorenulls=True).over(running_window))
        .selectExpr(
            "* EXCEPT (_place, _piece)",
            "_piece.head",
            "ifnull(_piece.digits, '0') digits",
        )
    )


def find_containing_pieces(
    ids: DataFrame, pieces: DataFrame, piece_count: int
) -> DataFrame:
    """Return the rows of `pieces` whose key ranges contain the `ids`, whether stored or not.

    `ids` has a `shard`, a `cve_id` and a `just_before` flag, which looks up the position immediately
    before the id instead. Heads and ids are sorted together, so each id follows its head. New ids
    are skewed toward the last piece, so ids are salted and heads are replicated to every salt
    bucket (`lane`).
    """
    heads = pieces.select(
        _place("head").alias("_place"), struct(*pieces.columns).alias("_piece")
    )
    section = _range_partition_id(
        heads, math.ceil(piece_count / _PIECES_PER_SEARCH), col("side") < 0
    )
    all_salts = explode(F.sequence(lit(0), lit(_LANES - 1))).alias("lane")
    lookup_keys = ids.select(
        _place("cve_id").alias("_place"),
        when(col("just_before"), -1).otherwise(1).alias("side"),
        pmod(F.hash("cve_id"), lit(_LANES)).alias("lane"),
    )
    window = Window.partitionBy("section", "lane", "_place.shard").orderBy(
        *_SORT_COLUMNS, "side"
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        heads.select("*", lit(0).alias("side"), all_salts)
        .unionByName(lookup_keys, allowMissingColumns=True)
        .withColumn("section", section)
        .withColumn("_piece", last("_piece", ignorenulls=True).over(running_window))
        .filter((col("side") != 0) & isnotnull("_piece"))
        .select("_piece.*")
        .distinct()
    )


def get_affected_keys(changes: DataFrame, target_rows: int) -> DataFrame:
    """Return the `ids` for `find_containing_pieces` that locate the pieces these changes rewrite.

    Removing a head from its shard merges its piece into the preceding one, which is also rewritten.
    """
    old_shard = col("stored_shard")
    new_shard = when(col("change_type") != "removed", col("shard"))
    removes_boundary = is_piece_boundary(target_rows) & ~old_shard.eqNullSafe(new_shard)
    lookups = [
        (old_shard, False),
        (nullif(new_shard, old_shard), False),
        (when(removes_boundary, old_shard), True),
    ]
    lookup_structs = (
        struct(shard.alias("shard"), lit(flag).alias("just_before"))
        for shard, flag in lookups
    )
    return changes.select("cve_id", inline(array(*lookup_structs))).filter(
        isnotnull("shard")
    )


def piece_order() -> Column:
    """Return the sort key that orders pieces by shard, then by head in natural order."""
    return _place("head")


@built_once
def _place(cve_id: str) -> Column:
    """Build a sort key from an id's shard and natural key. A null id sorts first in its shard."""
    key = natural_key(cve_id)
    year = when(isnull(cve_id), -1).otherwise(key.year)
    return struct("shard", year, key.sequence, coalesce(cve_id, lit(""))).cast(
        _SORT_KEY_TYPE
    )


def _range_partition_id(heads: DataFrame, count: int, just_before: Column) -> Column:
    """Find which of `count` sections contains the sort key `_place`, using a binary search.

    If `just_before` is true, look up the position immediately before the key. As in range
    partitioning, the section bounds are quantiles of a size-limited sample, drawn from `heads`.
    """
    if count <= 1:
        return lit(0)
    hash_ordered = heads.select("_place").orderBy(F.hash("_place"))
    sample_size = min(count * _SAMPLED_HEADS_PER_SECTION, _MAX_SAMPLED_HEADS)
    sample = sorted(sort_key for (sort_key,) in hash_ordered.take(sample_size))
    if not sample:
        return lit(0)
    bounds = [sample[len(sample) * i // count].asDict() for i in range(1, count)]
    bounds_array = collection_literal(bounds, f"array<{_SORT_KEY_TYPE}>")

    def binary_search_step(index: Column, step: Column) -> Column:
        bound = get(bounds_array, index + step - 1)
        sort_key = col("_place")
        is_past_bound = when(just_before, bound < sort_key).otherwise(bound <= sort_key)
        return when(is_past_bound, index + step).otherwise(index)

    steps = [1 << power for power in reversed(range(len(bounds).bit_length()))]
    return aggregate(lit(steps), lit(0), binary_search_step)


@built_once
def _encode_id_digits() -> Column:
    """Encode an id as a unique digit string. A canonical id needs only its year and sequence number.

    Other ids also include their first 32 bytes, to preserve sort order, followed by their hash.
    """
    year = col("_place.year")
    sequence = col("_place.sequence")
    base_digits = format_string("%010d%018d", year, sequence)
    hex_prefix = rpad(F.hex("cve_id"), 64, "0")
    hex_words = [
        *(substring(hex_prefix, pos, 16) for pos in range(1, 64, 16)),
        F.hex(xxhash64("cve_id")),
    ]
    extended_digits = concat(
        base_digits, *(lpad(conv(word, 16, 10), 20, "0") for word in hex_words)
    )
    is_canonical = col("cve_id") == format_string("CVE-%d-%04d", year, sequence)
    return when(is_canonical, base_digits).otherwise(extended_digits)
