"""Align a short sequence of turns with the conversation grammar using weighted edit distance.

A conversation is well formed if its role initials match `(s?(ua)+)?`. Only one string of a given
length matches, so the turns are aligned with the target of each feasible length using the
Wagner-Fischer algorithm (1974). The best cost so far bounds the deletions and insertions of other
candidates. This prunes most lengths and limits the remaining DP tables to a narrow band
(Ukkonen, 1985).

Each turn is encoded as a *mark*: `s`, `u` or `a` for its role or `o` for any other, in upper case
if its text is truncated, or `FORCED_DELETE` if it must be removed. An *audit* is an edit script
with one letter per operation: Delete, Insert, Keep or Rerole. Cost ties are broken by choosing the
lexicographically smallest script.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

FORCED_DELETE = "-"

# Maps the last emitted role ('' if none) to the edits needed to complete the conversation.
ENDINGS = {"": "", "s": "II", "u": "I", "a": ""}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit operation, and the penalty for retaining a truncated turn."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) <= 0 or self.truncated < 0:
            raise ValueError(
                "edits must cost something, and a truncated turn must not pay"
            )

    def of_match(self, mark: str, target_role: str) -> float:
        """Return the cost of aligning a turn to `target_role`. No edit can create a system turn."""
        penalty = self.truncated if mark.isupper() else 0
        if mark.lower() == target_role:
            return penalty
        return math.inf if target_role == "s" else penalty + self.rerole


class Alignment(NamedTuple):
    """The minimum-cost edits for a sequence of turns that follows the role `before`.

    `length` is the number of resulting turns, and `after` is the last role emitted so far.
    """

    before: str
    after: str
    cost: int
    audit: str
    length: int


def find_best_alignments(
    marks: str, before: str, costs: EditCosts
) -> Iterator[Alignment]:
    """Yield the best alignment for each possible final role, given the preceding role `before`.

    Insertions after the last turn are deferred to whatever follows. This allows the alignments of
    consecutive chunks to be chained, and their edit scripts to be compared chunk by chunk.
    """
    for after, (cost, edit_script) in _best_alignment_by_ending(
        marks.replace(FORCED_DELETE, ""), before, costs
    ).items():
        turn_edits = iter(re.findall("I*[DKR]", edit_script))
        edit_script = "".join(
            "D" if mark == FORCED_DELETE else next(turn_edits) for mark in marks
        )
        cost += costs.delete * marks.count(FORCED_DELETE)
        yield Alignment(
            before, after, cost, edit_script, len(edit_script) - edit_script.count("D")
        )


@lru_cache(maxsize=1 << 14)
def _best_alignment_by_ending(
    marks: str, before: str, costs: EditCosts
) -> dict[str, tuple[int, str]]:
    num_turns, best = len(marks), {}
    min_turn_costs = [
        min(costs.truncated, costs.delete) if mark.isupper() else 0 for mark in marks
    ]
    # lower_bounds[k] is a lower bound on the cost of k deletions and k insertions in an alignment.
    indel_costs = sorted(
        costs.delete + costs.insert - min_cost for min_cost in min_turn_costs
    )
    lower_bounds = list(accumulate(indel_costs, initial=sum(min_turn_costs)))

    # Two consecutive insertions do not affect later turns, so targets are at most twice as long.
    for length in sorted(
        range(2 * num_turns + 1), key=lambda length: abs(length - num_turns)
    ):
        min_deletions = max(num_turns - length, 0)
        for target in _generate_valid_targets(before, length, "s" in marks.lower()):
            after = target[-1:] or before
            current_best = best.get(after) or _align_banded(
                marks, target, min_deletions, costs
            )
            budget = current_best[0] - costs.insert * (length - num_turns)
            if (
                max_deletions := bisect_right(lower_bounds, budget) - 1
            ) >= min_deletions:
                best[after] = min(
                    current_best, _align_banded(marks, target, max_deletions, costs)
                )
    return {after: result for after, result in best.items() if result[0] < math.inf}


def _generate_valid_targets(
    before: str, length: int, has_system: bool
) -> Iterator[str]:
    """Yield the role sequences of the given `length` that the grammar allows after `before`."""
    yield (("au" if before == "u" else "ua") * length)[:length]
    if length and has_system and not before:
        yield ("s" + "ua" * length)[:length]


def _align_banded(
    marks: str, target: str, max_deletions: int, costs: EditCosts
) -> tuple[float, str]:
    """Return the minimum cost and edit script within the diagonal band set by `max_deletions`.

    Each DP cell holds the cost of aligning the suffixes of both strings. The traceback therefore
    runs forward, choosing the alphabetically first operation that stays on an optimal path.
    """
    num_turns, length = len(marks), len(target)
    insert_costs = [math.inf if role == "s" else costs.insert for role in target] + [
        math.inf
    ]
    dp = [[math.inf] * (length + 2) for _ in range(num_turns + 1)]
    dp[num_turns][length] = 0
    for i in reversed(range(num_turns)):
        row, next_row = dp[i], dp[i + 1]
        band = range(
            max(i - max_deletions, 0),
            min(i + max_deletions - num_turns, 0) + length + 1,
        )
        for j in reversed(band):
            row[j] = min(costs.delete + next_row[j], insert_costs[j] + row[j + 1])
            if j < length:
                row[j] = min(
                    row[j], costs.of_match(marks[i], target[j]) + next_row[j + 1]
                )

    edit_script, i, j = "", 0, 0
    while i < num_turns:
        if dp[i][j] == costs.delete + dp[i + 1][j]:
            edit_script, i = edit_script + "D", i + 1
        elif dp[i][j] == insert_costs[j] + dp[i][j + 1]:
            edit_script, j = edit_script + "I", j + 1
        else:
            edit_script += "K" if marks[i].lower() == target[j] else "R"
            i, j = i + 1, j + 1
    return dp[0][0], edit_script
