"""Tests for conversation repair against a brute-force reference. All chat turns are synthetic."""

import hashlib
from collections import defaultdict
from itertools import product
from random import Random

import pytest
from pyspark.sql.functions import lit

from recordlake.llm import conversations
from recordlake.llm.alignment import (
    FORCED_DELETE,
    ENDINGS,
    EditCosts,
    find_best_alignments,
)
from recordlake.llm.conversations import (
    repair_conversations,
    compute_transcript_digests,
)
from tests.llm import plain_repair
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import make_df

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "o": "tool",
    FORCED_DELETE: "user",
}


def table(spark, rows: list[tuple]):
    records = [dict(zip(("conv_id", "turn", "role", "text"), row)) for row in rows]
    return make_df(spark, TURNS_SCHEMA, records).repartition(3)


def make_turns(symbols: str) -> list[tuple[str, str]]:
    texts = (
        f"t{i}" * symbol.isalpha() + "." * symbol.islower()
        for i, symbol in enumerate(symbols)
    )
    return [(ROLES[symbol.lower()], text) for symbol, text in zip(symbols, texts)]


def find_best_alignment(
    symbols: str, costs: EditCosts = EditCosts()
) -> tuple[int, str]:
    return min(
        (cost + costs.insert * len(ENDINGS[end_state]), audit + ENDINGS[end_state])
        for _, end_state, cost, audit, _ in find_best_alignments(symbols, "", costs)
    )


def assert_repairs_match_reference(rows: list[tuple], turns_df) -> None:
    rows_by_conv_id = defaultdict(list)
    for conv_id, *row in rows:
        rows_by_conv_id[conv_id].append(tuple(row))
    repair = repair_conversations(turns_df)
    digests = defaultdict(
        hashlib.sha256().hexdigest, compute_transcript_digests(repair.turns).collect()
    )
    actual = {
        conv_id: (*row, digests[conv_id]) for conv_id, *row in repair.report.collect()
    }
    assert actual == {
        conv_id: plain_repair.report(conv_rows)
        for conv_id, conv_rows in rows_by_conv_id.items()
    }


def test_short_conversation_alignment_matches_brute_force():
    short_sequences = [
        "".join(symbols)
        for length in range(3)
        for symbols in product("suaoSUAO-", repeat=length)
    ]
    for symbols in short_sequences + [
        "".join(Random(seed).choices("suaoSUA-", k=3)) for seed in range(40)
    ]:
        turns = make_turns(symbols)
        assert find_best_alignment(symbols) == plain_repair.solve_by_brute_force(
            turns
        ), symbols
        assert find_best_alignment(
            symbols
        ) == plain_repair.solve_by_dynamic_programming(turns), symbols


def test_banded_alignment_finds_minimum_cost_audit():
    rng = Random(1)
    for _ in range(1500):
        symbols = list("s" * rng.randint(0, 1) + "ua" * rng.randint(1, 9))
        for _ in range(rng.choice([1, 2, 4, 20])):
            symbols[rng.randrange(len(symbols))] = rng.choice(["", "uu", *"suaoSUAO-"])
        symbols = "".join(symbols)
        assert find_best_alignment(
            symbols
        ) == plain_repair.solve_by_dynamic_programming(make_turns(symbols)), symbols


def test_edit_costs_determine_alignment():
    assert find_best_alignment("uu") == (3, "KR")
    assert find_best_alignment("uu", EditCosts(rerole=9)) == (6, "KIKI")
    assert find_best_alignment("uu", EditCosts(rerole=9, insert=9)) == (8, "DD")
    with pytest.raises(ValueError, match="cost"):
        EditCosts(insert=0)


def test_repair_matches_hand_computed_example(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 2, "assistant", "Hello!"),
        (1, 2, "assistant", "Hello!"),
        (1, 3, "user", "Why?\n"),
        (1, 4, "user", "Because"),
        (1, 7, "user", " \t"),
    ]
    repair = repair_conversations(table(spark, rows))
    assert repair.report.collect() == [(1, 3, 1, 1, 1, 4, 17, "KIKDKRD")]
    assert sorted(repair.turns.drop("conv_id").collect()) == [
        (0, "system", "Be brief.", 0, "K"),
        (1, "user", "", None, "I"),
        (2, "assistant", "Hello!", 2, "K"),
        (3, "user", "Why?\n", 3, "K"),
        (4, "assistant", "Because", 4, "R"),
    ]


def test_large_conversation_is_partitioned_and_matches_reference(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(conversations, "STRETCH_TURNS", 128)
    rng, rows = Random(2), []
    for conv_id, turn_count in enumerate(
        [1500, 40, 33, 32, *rng.choices(range(1, 9), k=300)]
    ):
        for turn in rng.sample(range(turn_count + turn_count // 8), turn_count):
            role = rng.choice(
                [("user", "assistant")[turn % 2]] * 8 + list(ROLES.values())
            )
            text = rng.choice([f"t{turn}."] * 8 + ["", f"t{turn}", "again!"])
            rows.append((conv_id, turn, role, text))
    rows += [(7, 3, "user", "One row, many times.")] * 700
    assert_repairs_match_reference(rows, table(spark, rows))
    (turns_dir,) = {
        path.rpartition("/")[0]
        for path in repair_conversations(table(spark, rows)).turns.inputFiles()
        if "-turns-" in path
    }
    large_conversation_df = spark.read.parquet(turns_dir).filter("conv_id = 0")
    assert large_conversation_df.select("_metadata.file_name").distinct().count() >= 3


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [(1, turn, "user", text) for turn, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, None, None),
        (None, None, "user", "No id."),
        (2, None, "assistant", "No turn."),
        (2, None, "user", "No turn."),
        (2, -5, None, "No role."),
        (2, 9, "", "Long. " * 300_000),
        (3, 1, "usher", "b."),
        (3, 1, "usher", "a."),
        (4, 0, "system", None),
    ]
    colliding_columns = "place initial last content origin row rows new segment audit position edit".split()
    assert_repairs_match_reference(
        rows, table(spark, rows).withColumns(dict.fromkeys(colliding_columns, lit(1)))
    )
    empty_repair = repair_conversations(table(spark, []))
    assert empty_repair.turns.isEmpty() and empty_repair.report.isEmpty()
