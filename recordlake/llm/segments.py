"""Combine the alignments of consecutive runs of turns into a minimum-cost repair.

A run is either a *segment* of a few turns or a *stretch* of many segments. Each run is summarized
by its best alignment for every pair of start and end states. The same Viterbi search can therefore
run first over the stretches of a conversation, and then over the segments of each stretch.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from recordlake.llm.alignment import (
    FORCED_DELETE,
    ENDINGS,
    Alignment,
    EditCosts,
    find_best_alignments,
)

# Turn positions per segment and per stretch. These limit per-task work and memory without affecting
# the result. Both are powers of two so that each partition starts a new segment and stretch.
SEGMENT_TURNS, STRETCH_TURNS = 32, 1 << 16

COUNT_FIELDS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

_VALID_ROLE_TRANSITIONS = {"su", "ua", "au"}


class TurnRun(NamedTuple):
    """Consecutive turns starting at `place`, with their candidate alignments in `options`.

    `span` holds the minimum and maximum turn number, if any, and `faults` holds the counts for the
    first four `COUNT_FIELDS`. A stretch stores only its last role initial and no fault counts.
    """

    conv_id: int | None
    place: int
    initials: str
    span: list[int]
    faults: list[int]
    options: list[Alignment]


class RunContext(NamedTuple):
    """A run's boundary conditions. The defaults describe a run covering a whole conversation.

    The run follows the role initial `before` and must end with `after`, or complete the
    conversation if `after` is None. `position` is the number of preceding repaired turns.
    `last_initial` and `last_turn` describe the preceding input.
    """

    before: str = ""
    after: str | None = None
    position: int = 0
    last_initial: str = ""
    last_turn: int | None = None


class RepairPlan(NamedTuple):
    """A segment's edit script, first output `position` and final role initial (`after`)."""

    conv_id: int | None
    place: int
    audit: str
    position: int
    after: str
    counts: list[int]


def align_segment(
    conv_id: int | None,
    rows: list[dict],
    non_duplicate_positions: list[int],
    costs: EditCosts,
) -> TurnRun:
    """Count a segment's faults and compute its candidate alignments.

    Each row has a `place`, a `turn` number, a role `initial` and the `last` character of its text.
    """
    fault_counts, symbols = dict.fromkeys(("blank", "duplicate", "truncated"), 0), ""
    for row in rows:
        if not row["last"] or row["place"] not in non_duplicate_positions:
            fault_counts["duplicate" if row["last"] else "blank"] += 1
            symbols += FORCED_DELETE
        elif row["last"] not in ".!?":
            fault_counts["truncated"] += 1
            symbols += row["initial"].upper()
        else:
            symbols += row["initial"]
    turn_numbers = {row["turn"] for row in rows} - {None}
    span = [min(turn_numbers), max(turn_numbers)] if turn_numbers else []
    gaps = span[1] - span[0] + 1 - len(turn_numbers) if turn_numbers else 0

    # A segment that does not start on a `SEGMENT_TURNS` boundary is the first in its conversation.
    start_position = rows[0]["place"]
    initials = "".join(row["initial"] for row in rows)
    start_states = [""] if start_position % SEGMENT_TURNS else ENDINGS
    alignments = [
        alignment
        for state in start_states
        for alignment in find_best_alignments(symbols, state, costs)
    ]
    return TurnRun(
        conv_id,
        start_position,
        initials,
        span,
        [gaps, *fault_counts.values()],
        alignments,
    )


def merge_segments(segments: Sequence[TurnRun]) -> TurnRun:
    """Merge segments into one run, replacing edit scripts with ranks that sort the same way."""
    alignments = [
        Alignment(start_state, end_state, cost, str(rank), length)
        for start_state in ENDINGS
        for end_state, (cost, rank, length) in _viterbi_forward(segments, start_state)[
            0
        ].items()
    ]
    turn_numbers = [number for segment in segments for number in segment.span]
    span, (conv_id, start_position, *_) = (
        turn_numbers[:1] + turn_numbers[-1:],
        segments[0],
    )
    return TurnRun(
        conv_id, start_position, segments[-1].initials[-1], span, [], alignments
    )


def select_alignments(
    runs: Sequence[TurnRun], context: RunContext, costs: EditCosts
) -> Iterator[tuple[TurnRun, Alignment, RunContext]]:
    """Yield each run, its alignment in the best repair given `context`, and its own context."""
    best_paths, backpointers = _viterbi_forward(runs, context.before)

    def total_cost_and_rank(state: str) -> tuple[int, int]:
        cost, rank, _ = best_paths[state]
        return cost + costs.insert * len(ENDINGS[state]), rank

    end_state = (
        min(best_paths, key=total_cost_and_rank)
        if context.after is None
        else context.after
    )
    selected = []
    for alignment_by_state in reversed(backpointers):
        selected.append(alignment_by_state[end_state])
        end_state = selected[-1].before

    _, _, position, last_initial, last_turn = context
    for run, alignment in zip(runs, reversed(selected)):
        end_state = context.after if run is runs[-1] else alignment.after
        yield run, alignment, RunContext(
            alignment.before, end_state, position, last_initial, last_turn
        )
        position = position + alignment.length
        last_initial = run.initials[-1]
        last_turn = run.span[1] if run.span else last_turn


def plan_repairs(
    segments: Sequence[TurnRun], context: RunContext, costs: EditCosts
) -> Iterator[RepairPlan]:
    """Yield each segment's edits and fault counts, including faults at segment boundaries."""
    for run, (_, end_state, cost, edit_script, _), run_context in select_alignments(
        segments, context, costs
    ):
        if closing_inserts := ENDINGS[end_state] * (run_context.after is None):
            end_state = "a"
            cost = cost + costs.insert * len(closing_inserts)
            edit_script = edit_script + closing_inserts
        gaps, *fault_counts = run.faults
        if run.span and run_context.last_turn is not None:
            gaps += max(run.span[0] - run_context.last_turn - 1, 0)
        transitions = map("".join, pairwise(run_context.last_initial + run.initials))
        counts = [
            gaps,
            *fault_counts,
            sum(pair not in _VALID_ROLE_TRANSITIONS for pair in transitions),
            cost,
        ]
        yield RepairPlan(
            run.conv_id, run.place, edit_script, run_context.position, end_state, counts
        )


def _viterbi_forward(
    runs: Sequence[TurnRun], start_state: str
) -> tuple[dict[str, tuple], list[dict]]:
    """Return the best path's cost, lexicographic edit script rank and turn count per end state.

    Also returns backpointers: for each run, the alignment on the best path to each end state.
    """
    best_paths, backpointers = {start_state: (0, 0, 0)}, []
    for run in runs:
        best_by_state = {}
        for alignment in (
            alignment for alignment in run.options if alignment.before in best_paths
        ):
            cost, rank, length = best_paths[alignment.before]
            candidate = (
                cost + alignment.cost,
                (rank, alignment.audit),
                length + alignment.length,
                alignment,
            )
            best_by_state[alignment.after] = min(
                best_by_state.get(alignment.after, candidate), candidate
            )
        ranked = enumerate(
            sorted(best_by_state.values(), key=lambda candidate: candidate[1])
        )
        best_paths = {
            selected.after: (cost, rank, length)
            for rank, (cost, _, length, selected) in ranked
        }
        backpointers.append(
            {end_state: candidate[-1] for end_state, candidate in best_by_state.items()}
        )
    return best_paths, backpointers
