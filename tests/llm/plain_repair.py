"""Reference implementation of conversation repair, without alignment tables, bands or segments."""

import hashlib
import re
from itertools import pairwise, product

GRAMMAR = re.compile("(s?(ua)+)?")
ROLE_TRANSITIONS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def find_turn_faults(turns: list[tuple]) -> list[str | None]:
    """Return the fault type of each (role, text) pair, or None for a valid turn."""
    seen, faults = set(), []
    for role, text in turns:
        last_char = (text or "").strip(" \t\n\x0b\x0c\r")[-1:]
        is_duplicate = (role, text) in seen
        checks = {
            "blank": not last_char,
            "duplicate": is_duplicate,
            "truncated": last_char not in ".!?",
        }
        faults.append(
            next((fault for fault, detected in checks.items() if detected), None)
        )
        seen.add((role, text))
    return faults


def choices(role: str | None, fault: str | None) -> list[tuple[int, str, str]]:
    """Return (cost, edit code, resulting role initial) for each edit allowed on a turn."""
    if fault in ("blank", "duplicate"):
        return [(4, "D", "")]
    penalty = 3 * (fault == "truncated")
    return [
        (4, "D", ""),
        (penalty, "K", (role or "?")[0]),
        *((penalty + 3, "R", new_role) for new_role in ROLES),
    ]


def solve_by_brute_force(turns: list[tuple]) -> tuple[int, str]:
    """Return the minimum (cost, audit) over all edit scripts with up to two insertions per gap."""
    inserts = [
        (3 * len(roles), "I" * len(roles), roles)
        for roles in ("", "u", "a", "ua", "au")
    ]
    edit_options = [inserts]
    for (role, _), fault in zip(turns, find_turn_faults(turns)):
        edit_options += [choices(role, fault), inserts]
    scripts = (list(zip(*script)) for script in product(*edit_options))
    return min(
        (sum(costs), "".join(edits))
        for costs, edits, initials in scripts
        if GRAMMAR.fullmatch("".join(initials))
    )


def solve_by_dynamic_programming(turns: list[tuple]) -> tuple[int, str]:
    """Return the same result as `solve_by_brute_force`, but scale to long conversations.

    Iterates backwards, tracking the best suffix repair for each preceding role.
    """
    best_suffix = {"": (0, ""), "s": (6, "II"), "u": (3, "I"), "a": (0, "")}
    for (role, _), fault in reversed(list(zip(turns, find_turn_faults(turns)))):
        best_suffix = {
            prev_role: min(
                (
                    cost + best_suffix[initial or prev_role][0],
                    edit + best_suffix[initial or prev_role][1],
                )
                for cost, edit, initial in choices(role, fault)
                if initial in allowed
            )
            for prev_role, allowed in ROLE_TRANSITIONS.items()
        }
        for prev_role in 2 * list(ROLE_TRANSITIONS):
            cost, audit = best_suffix[ROLE_TRANSITIONS[prev_role][-1]]
            best_suffix[prev_role] = min(
                best_suffix[prev_role], (cost + 3, "I" + audit)
            )
    return best_suffix[""]


def apply_repairs(turns: list[tuple], audit: str) -> list[tuple[str, str]]:
    repaired_length = len(audit.replace("D", ""))
    source_turns = iter(turns)
    repaired = []
    for edit in audit:
        role, text = (None, "") if edit == "I" else next(source_turns)
        if edit != "D":
            expected_role = ROLES["ua"[(repaired_length + len(repaired)) % 2]]
            repaired.append((role if edit == "K" else expected_role, text))
    return repaired


def report(rows: list[tuple]) -> tuple:
    """Return the fault counts, repair cost, audit and digest for (turn, role, text) rows."""
    rows = sorted(rows, key=lambda row: [(value is not None, value) for value in row])
    turns = [row[1:] for row in rows]
    turn_numbers = {row[0] for row in rows} - {None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    fault_counts = map(
        find_turn_faults(turns).count, ("blank", "duplicate", "truncated")
    )
    initials = [(role or "?")[0] for role, _ in turns]
    illegal_transitions = sum(
        a + b not in ("su", "ua", "au") for a, b in pairwise(initials)
    )
    cost, audit = solve_by_dynamic_programming(turns)
    transcript = "\n".join(
        f"{role}:{text}" for role, text in apply_repairs(turns, audit)
    )
    return (
        gaps,
        *fault_counts,
        illegal_transitions,
        cost,
        audit,
        hashlib.sha256(transcript.encode()).hexdigest(),
    )
