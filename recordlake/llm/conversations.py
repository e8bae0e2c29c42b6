"""Repair the structure of chat transcripts using minimum-cost edits.

All turns are range-partitioned and sorted, so a very large conversation spreads over many tasks,
then split into *segments* of a few consecutive turns. Each segment is aligned with the grammar
independently, once per possible end state of the previous segment. The minimum-cost sequence of
alignments is selected in *chunks* of bounded size. If a conversation spans several chunks, their
boundary states are first resolved from one summary row per chunk. The text is only joined back
when the selected edits are applied.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    replace,
    right,
    rtrim,
    sha2,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from recordlake.llm.alignment import Alignment, EditCosts
from recordlake.llm.documents import materialize_shared, shuffles_released
from recordlake.llm.segments import (
    COUNT_FIELDS,
    SEGMENT_TURNS,
    STRETCH_TURNS,
    RunContext,
    TurnRun,
    select_alignments,
    plan_repairs,
    align_segment,
    merge_segments,
)
from recordlake.llm.tasks import Columns, map_partitions
from recordlake.operators.keys import lookup_join
from recordlake.runtime.scratch import Scratch

_WHITESPACE = " \t\n\x0b\x0c\r"

_RUN_SCHEMA = """conv_id bigint, place bigint, initials string, span array<bigint>, faults array<bigint>,
    options array<struct<before string, after string, cost bigint, audit string, length bigint>>"""
_CONTEXT_SCHEMA = """place bigint, context
    struct<before string, after string, position bigint, last_initial string, last_turn bigint>"""
_PLAN_SCHEMA = """conv_id bigint, place bigint, audit string, position bigint, after string,
    counts array<bigint>"""


@dataclass(frozen=True)
class RepairResult:
    """The repaired `turns` and a `report` with one row per conversation.

    `turns` has `conv_id`, a zero-based `position`, `role`, `text`, the original `turn` (null if
    inserted) and a one-letter `edit` code. `report` has `conv_id`, the `COUNT_FIELDS` and `audit`.
    """

    turns: DataFrame
    report: DataFrame


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts()
) -> RepairResult:
    """Make each conversation alternate between user and assistant, after an optional system turn.

    Rows of `conv_id`, `turn`, `role` and `text` are ordered by turn, nulls first, with ties broken
    by role and text. A row is assigned the first fault that applies: `blank` (null, or only ASCII
    whitespace), `duplicate` (role and text seen before, as in a repeated row) or `truncated` (does
    not end with `.`, `!` or `?`). Blank and duplicate rows are always deleted. `gaps` counts
    missing turn numbers, and `illegal` counts invalid role transitions between adjacent rows.

    Roles are identified by their first letter, so a null or unknown role is replaced or deleted.
    Rows with a null id form one conversation. Texts of any length are compared in full, other
    columns are not read, and empty input gives empty results. A conversation may lose all turns.
    """

    def align_partition(rows: Iterator[tuple]) -> Iterator[TurnRun]:
        return (align_segment(*row, costs) for row in rows)

    spark = turns.sparkSession
    with Scratch(spark) as scratch, shuffles_released(spark):
        indexed_turns = materialize_shared(_sort_and_index_turns(turns), "turns")
        segments = scratch.table(
            _map_rows(_group_by_segment(indexed_turns), align_partition, _RUN_SCHEMA)
        )
        contexts = scratch.table(_compute_chunk_contexts(segments, costs))
        with_context = segments.join(contexts, "place", "left")
        plans = _map_runs(
            with_context,
            _chunk_key(),
            lambda *args: plan_repairs(*args, costs),
            _PLAN_SCHEMA,
        )
        plans = materialize_shared(plans, "repairs")
    counts = (
        F.sum(col("counts")[i]).alias(name) for i, name in enumerate(COUNT_FIELDS)
    )
    audits = sort_array(collect_list(struct("place", "audit")))["audit"]
    report = plans.groupBy("conv_id").agg(
        *counts, array_join(audits, "").alias("audit")
    )
    return RepairResult(_apply_edits(indexed_turns, plans), report)


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Compute the `sha256` of each `conv_id`'s repaired turns, formatted as `role:text` lines.

    A digest cannot be computed in parallel, but the lines are streamed through it one at a time.
    """

    def hash_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, lines in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256()
            for _, line in lines:
                digest.update(line)
            yield conv_id, digest.hexdigest()

    line_feed = when(col("position") > 0, "\n").otherwise("")
    line = concat(line_feed, "role", lit(":"), "text").cast("binary")
    sorted_turns = turns.repartition("conv_id").sortWithinPartitions(
        "conv_id", "position"
    )
    lines = sorted_turns.select("conv_id", line.alias("line"))
    return _map_rows(lines, hash_partition, "conv_id bigint, sha256 string")


def _sort_and_index_turns(turns: DataFrame) -> DataFrame:
    """Sort the turns and add a `place` index that is consecutive within each partition."""
    column_types = {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    }
    typed_turns = turns.select(
        *(col(name).cast(dtype) for name, dtype in column_types.items())
    )
    last_char = right(rtrim("text", lit(_WHITESPACE)), lit(1))
    role_initial = left("role", lit(1))
    return (
        # Salt with the source partition id so that even identical rows are spread out.
        typed_turns.withColumn("origin", spark_partition_id())
        .repartitionByRange(*column_types, "origin")
        .sortWithinPartitions(*column_types)
        .select(
            *column_types,
            monotonically_increasing_id().alias("place"),
            when(role_initial.isin("s", "u", "a"), role_initial)
            .otherwise("o")
            .alias("initial"),
            coalesce(last_char, lit("")).alias("last"),
            unhex(sha2(to_json(array("role", "text")), 256)).alias("content"),
        )
    )


def _group_by_segment(indexed_turns: DataFrame) -> DataFrame:
    """Collect each segment's `rows` (without text) and the indices of first occurrences (`new`)."""
    first_seen = indexed_turns.groupBy("conv_id", "content").agg(
        F.min("place").alias("place")
    )
    metadata = indexed_turns.select(
        "conv_id", "place", struct("place", "turn", "initial", "last")
    )
    combined = metadata.toDF("conv_id", "place", "row").unionByName(
        first_seen.drop("content"), allowMissingColumns=True
    )
    return (
        combined.groupBy("conv_id", expr(f"place div {SEGMENT_TURNS}").alias("segment"))
        .agg(
            sort_array(collect_list("row")).alias("rows"),
            collect_list(when(isnull("row"), col("place"))).alias("new"),
        )
        .drop("segment")
    )


def _compute_chunk_contexts(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Return each chunk's first `place` and `context`, for conversations that may span chunks."""

    def resolve_contexts(
        chunks: list[TurnRun], conv_context: RunContext
    ) -> Iterator[tuple]:
        return (
            (run.place, context)
            for run, _, context in select_alignments(chunks, conv_context, costs)
        )

    # Wrap the id in a struct to make the join null-safe.
    keyed = segments.withColumn("key", struct("conv_id"))
    boundary_keys = (
        keyed.filter(col("place") % STRETCH_TURNS == 0).select("key").distinct()
    )
    multi_chunk = lookup_join(keyed, boundary_keys, ["key"], "left_semi")
    chunks = _map_runs(
        multi_chunk, _chunk_key(), lambda runs, _: [merge_segments(runs)], _RUN_SCHEMA
    )
    return _map_runs(chunks, struct("conv_id"), resolve_contexts, _CONTEXT_SCHEMA)


def _chunk_key() -> Column:
    return struct("conv_id", expr(f"place div {STRETCH_TURNS}"))


def _apply_edits(indexed_turns: DataFrame, plans: DataFrame) -> DataFrame:
    """Return retained and inserted turns, alternating roles backwards from each segment's end."""
    edit = col("edit")
    prior_edits = left("audit", "step")
    position = col("position") + length(replace(prior_edits, lit("D")))
    n_following = length(replace(substr("audit", col("step") + 2), lit("D")))
    is_user = (n_following % 2 == 0) == (col("after") == "u")
    steps = (
        plans.select("*", posexplode(split("audit", "")).alias("step", "edit"))
        .filter(edit != "D")
        .select(
            "conv_id",
            position.alias("position"),
            when(is_user, "user").otherwise("assistant").alias("due"),
            (col("place") + length(replace(prior_edits, lit("I")))).alias("place"),
            "edit",
        )
    )
    role = when(edit == "K", col("role")).otherwise(col("due")).alias("role")
    retained = indexed_turns.select("place", "turn", "role", "text").join(
        steps.filter(edit != "I"), "place"
    )
    placeholders = lit("").alias("text"), lit(None).alias("turn")
    inserted = steps.filter(edit == "I").select(
        "conv_id", "position", "due", *placeholders, "edit"
    )
    return retained.select("conv_id", "position", role, "text", "turn", "edit").union(
        inserted
    )


def _map_runs(
    runs: DataFrame,
    key: Column,
    func: Callable[[list[TurnRun], RunContext], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each key's sorted runs and the first run's `context`, if it has one."""

    def process_groups(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(0)):
            _, contexts, *fields, options = zip(*group)
            options = (
                [Alignment(**option) for option in run_options]
                for run_options in options
            )
            yield from func(
                list(map(TurnRun, *fields, options)), RunContext(**contexts[0] or {})
            )

    context = "context" if "context" in runs.columns else lit(False).alias("context")
    keyed = runs.select(key.alias("key"), context, *TurnRun._fields).repartition("key")
    return _map_rows(keyed.sortWithinPartitions("key", "place"), process_groups, schema)


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition, with input and output rows as plain tuples."""
    column_names = StructType.fromDDL(schema).names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for output_rows in batched(func(rows), 4096):
            yield dict(zip(column_names, zip(*output_rows)))

    return map_partitions(df, process_batches, schema)
