"""Tests for data folder maintenance: importing data, resharding, catch-up runs and cleanup."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from recordlake.columns import CHANGE_COLUMNS
from recordlake.functions.bands import Bands
from recordlake.operators.stats import (
    ShardSize,
    collect_sizes,
    measure_shards,
    render_report,
)
from recordlake.plans import catch_up as catching_up
from recordlake.plans import audit, extracts, maintenance
from recordlake.plans.refresh import refresh
from recordlake.sinks.commits import CommitConflict
from recordlake.sinks.data_folder import RUN_LOG
from recordlake.sources.files import read_change_files
from recordlake.state import RunState
from tests.scenario import (
    CHANGED_FETCHES,
    CHANGED_LOG,
    DAY_TWO,
    FIRST_TREE,
    make_feeds,
    make_titled_record,
)
from tests.support import (
    MID,
    collect_by_id,
    make_fetch,
    make_df,
    make_record_link,
    make_record,
    shard_files,
    stored_row,
)


def test_run_state_preserves_unknown_keys_and_serializes_in_key_order():
    state = RunState.from_json(
        '{"zeta": [1], "total_rows": 5, "last_processed_fetchTime": 7}'
    )
    saved = json.loads(state.to_json())
    assert list(saved) == sorted(saved)
    assert (saved["zeta"], saved["total_rows"], saved["schema_version"]) == ([1], 5, 1)
    assert state.cursor is None
    assert RunState.from_json("[]") == RunState.from_json('{"cut') == RunState()


def test_report_uses_thousands_separators_only_for_rows_and_rounds_half_to_even():
    sizes = {
        "b": ShardSize(1234, 2**20 // 8, 1999, 2022),
        "a": ShardSize(1, 3 * 2**20 // 8, 2026, 2026),
        "c": ShardSize(2, 2000 * 2**20, None, None),
    }
    lines = render_report(sizes, "now").splitlines()
    assert lines[0] == "**Total rows:** 1,237  ·  **Shards:** 3  ·  generated now"
    assert lines[4:] == [
        "| `a` | 1 | 0.38 MB | 2026 |",
        "| `b` | 1,234 | 0.12 MB | 1999–2022 |",
        "| `c` | 2 | 2000.00 MB | — |",
    ]


def test_second_commit_from_same_edition_raises_conflict(folder):
    first_draft = folder.current().draft()
    second_draft = folder.current().draft()
    first_draft.write_text("note", "one")
    second_draft.write_text("note", "other")
    first_draft.commit()
    with pytest.raises(CommitConflict):
        second_draft.commit()
    assert folder.current().text("note") == "one"


def test_superseded_files_are_listed_but_not_deleted(folder):
    def write_run(*names: str, commit: bool = True) -> str:
        draft = folder.current().draft()
        for name in names:
            draft.write_text(name, "text")
        if commit:
            draft.commit()
        return folder.locate(f"runs/{draft.run}")

    first_run = write_run("logs/kept", "logs/replaced")
    aborted_run = write_run("lost", commit=False)
    write_run("logs/replaced")
    write_run("in progress", commit=False)
    assert list(folder.superseded()) == [f"{first_run}/logs/replaced", aborted_run]
    assert list(folder.superseded(keep_editions=2)) == [aborted_run]
    assert all(Path(path).exists() for path in folder.superseded())


def test_reshard_moves_rows_and_quarantines_ids_without_a_year(spark, folder):
    rows = [
        stored_row("CVE-2019-1", title="a"),
        stored_row("CVE-2024-1"),
        stored_row("CVE-X-1"),
    ]
    maintenance.publish_rows(folder, make_df(spark, "shard_rows", rows))
    edition = maintenance.reshard(folder, replace(DAY_TWO, bands=Bands((2020,))))
    assert collect_by_id(edition.rows(), "shard", "title") == {
        "CVE-2019-1": ("cve_2020_and_before", "a"),
        "CVE-2024-1": ("cve_2021_to_now", ""),
    }
    assert list(shard_files(edition)) == ["cve_2020_and_before", "cve_2021_to_now"]
    quarantined_df = edition.table(
        maintenance.QUARANTINED_ROWS, maintenance.QUARANTINED_ROWS_SCHEMA
    )
    assert collect_by_id(quarantined_df, "problem") == {"CVE-X-1": "no_year"}
    with pytest.raises(ValueError, match="reband"):
        refresh(
            folder, make_feeds(spark, tree=FIRST_TREE), replace(DAY_TWO, mode="delta")
        )


def test_backfill_overwrites_existing_change_file_for_same_day(spark, folder):
    def make_changes_df(run_times: dict[str, str]):
        rows = [
            (cve_id, "added", None, MID, run_utc)
            for cve_id, run_utc in run_times.items()
        ]
        return make_df(
            spark, "change_rows", [dict(zip(CHANGE_COLUMNS, row)) for row in rows]
        )

    maintenance.backfill_change_files(
        folder, make_changes_df({"a": "2026-03-01T07", "b": "2026-03-02T07"})
    )
    maintenance.backfill_change_files(
        folder, make_changes_df({"c": "2026-03-02T08", "d": "2026-03-02T09"})
    )
    paths = list(folder.current().change_files().values())
    assert sorted(collect_by_id(read_change_files(spark, paths), "run_utc")) == [
        "a",
        "d",
    ]


def test_catch_up_resumes_from_first_uncommitted_day(spark, built, monkeypatch):
    backlog_df = make_df(
        spark,
        "record_fetches",
        [
            make_fetch(1, make_record("CVE-2020-1", "REJECTED"), "2026-09-02T23:59:59"),
            make_fetch(2, make_record("CVE-2019-9", "REJECTED"), "2026-09-03T00:00:00"),
            make_fetch(
                3, make_titled_record("CVE-2020-1", "back again"), "2026-09-05T10:00:00"
            ),
            make_fetch(
                4, make_titled_record("CVE-2024-2", "too recent"), "2026-09-06T10:00:00"
            ),
        ],
    )
    original_publish = catching_up.publish

    def fail_on_second_day(draft, options, report):
        if report.line.day == "2026-09-03":
            raise OSError("made-up outage")
        return original_publish(draft, options, report)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="outage"):
        patch.setattr(catching_up, "publish", fail_on_second_day)
        catching_up.catch_up(built, backlog_df)
    assert built.current().state[catching_up.CAUGHT_UP_TO] == "2026-09-02"
    edition = catching_up.catch_up(built, backlog_df, through=date(2026, 9, 5))

    assert edition.text(RUN_LOG).splitlines()[-3:] == [
        "- 2026-09-02 · **delta** · +0 / ~0 / -1 · 3 total rows",
        "- 2026-09-03 · **delta** · +0 / ~0 / -0 · 3 total rows",
        "- 2026-09-05 · **delta** · +1 / ~0 / -0 · 4 total rows",
    ]
    assert list(edition.change_files()) == [f"2026-09-0{day}" for day in (1, 2, 3, 5)]
    rows = collect_by_id(edition.rows(), "title", "cisa_kev")
    assert (rows["CVE-2020-1"], rows["CVE-2024-2"]) == (
        ("back again", "1"),
        ("later copy", "0"),
    )


def test_catch_up_applies_late_arriving_fetches_for_committed_days(
    spark, built, monkeypatch
):
    def catch_up_and_get_titles(*fetches: dict) -> dict:
        edition = catching_up.catch_up(
            built, make_df(spark, "record_fetches", list(fetches))
        )
        return collect_by_id(edition.rows(), "title")

    monkeypatch.setattr(catching_up, "_MAX_LEDGER_TABLES", 2)
    initial_fetch = make_fetch(
        5, make_titled_record("CVE-2024-2", "morning"), "2026-09-02T08:00:00"
    )
    later_fetches = [
        make_fetch(
            1, make_titled_record("CVE-2024-7", "afternoon"), "2026-09-02T15:00:00"
        ),
        make_fetch(
            7, make_titled_record("CVE-2024-2", "outdated"), "2026-09-01T08:00:00"
        ),
        make_fetch(
            8, make_titled_record("CVE-2024-8", "days late"), "2026-08-30T08:00:00"
        ),
        make_fetch(
            9, make_titled_record("CVE-2024-9", "next day"), "2026-09-03T08:00:00"
        ),
    ]
    catch_up_and_get_titles(initial_fetch)
    titles = catch_up_and_get_titles(*later_fetches)
    assert [titles[f"CVE-2024-{n}"] for n in (2, 7, 8, 9)] == [
        "morning",
        "afternoon",
        "days late",
        "next day",
    ]
    edition = built.current()
    assert collect_by_id(
        read_change_files(spark, edition.change_files()["2026-09-02"]), "change_type"
    ) == {"CVE-2024-2": "updated", "CVE-2024-7": "added", "CVE-2024-8": "added"}
    catch_up_and_get_titles(initial_fetch, *later_fetches)
    assert built.current().number == edition.number


BACKLOG = [
    make_fetch(1, make_record("CVE-2020-1", "REJECTED"), "2026-09-02T10:00:00"),
    make_fetch(2, make_titled_record("CVE-2025-7", "brief"), "2026-09-02T10:00:00"),
    make_fetch(3, make_titled_record("CVE-2024-2", "second"), "2026-09-02T10:00:00"),
    make_fetch(4, make_record("CVE-2025-7", "REJECTED"), "2026-09-03T10:00:00"),
    make_fetch(
        5, make_titled_record("CVE-2024-2", 'third, "quoted"'), "2026-09-03T10:00:00"
    ),
    make_fetch(
        6, make_titled_record("CVE-2020-1", "back again"), "2026-09-03T10:00:00"
    ),
    make_fetch(7, make_record("CVE-2019-9", "REJECTED"), "2026-09-04T10:00:00"),
]


def test_catch_up_rewrites_rows_once_and_commits_one_edition_per_day(
    spark, folder, tmp_path
):
    existing_rows = [
        stored_row(f"CVE-{n}", title="first", shard=MID) for n in ("2020-1", "2024-2")
    ]
    make_df(spark, "shard_rows", existing_rows).write.parquet(str(tmp_path / "table"))
    base_number = maintenance.register_existing_dataset(
        folder, str(tmp_path / "table")
    ).number
    latest_edition = catching_up.catch_up(
        folder, make_df(spark, "record_fetches", BACKLOG)
    )
    assert len((folder.root / "rows").names()) == 1
    assert (latest_edition.number, latest_edition.csv_files().count()) == (
        base_number + 3,
        2,
    )

    final_titles = {"CVE-2020-1": "back again", "CVE-2024-2": 'third, "quoted"'}
    daily_titles = [
        {"CVE-2024-2": "second", "CVE-2025-7": "brief"},
        final_titles,
        final_titles,
    ]
    for number, titles in enumerate(daily_titles, base_number + 1):
        edition = folder.edition(number)
        assert collect_by_id(edition.rows(), "title") == titles
        assert edition.sizes() == collect_sizes(measure_shards(edition.rows()))


@pytest.mark.parametrize("follower", ["catch-up", "export", "delta"])
def test_next_job_preserves_days_committed_by_failed_catch_up(
    spark, built, monkeypatch, follower
):
    backlog_df = make_df(spark, "record_fetches", BACKLOG)
    original_publish = catching_up.publish

    def fail_on_second_day(draft, options, report):
        if report.line.day == "2026-09-03":
            raise OSError("made-up outage")
        return original_publish(draft, options, report)

    monkeypatch.setattr(catching_up, "publish", fail_on_second_day)
    with pytest.raises(OSError, match="outage"):
        catching_up.catch_up(built, backlog_df)
    backlog_titles = {"CVE-2024-2": "second", "CVE-2025-7": "brief"}
    other_titles = {"CVE-2024-10": "first", "CVE-2026-1": "first"}
    if follower == "catch-up":
        assert (
            collect_by_id(built.current().rows_of(backlog_df), "title")
            == backlog_titles
        )
        edition = catching_up.catch_up(built, backlog_df, through=date(2026, 9, 2))
    elif follower == "export":
        edition = maintenance.export_adopted(built)
    else:
        changed_feeds = make_feeds(spark, log=CHANGED_LOG, fetches=CHANGED_FETCHES)
        edition = refresh(built, changed_feeds, DAY_TWO).edition
        other_titles = {"CVE-2024-10": "second", "CVE-2024-3": "second"}
    assert (
        collect_by_id(edition.piece_rows(edition.csv_files()), "title")
        == backlog_titles | other_titles
    )
    assert edition.row_count == 4
    assert audit.audit_pieces(edition).filter(audit.is_faulty()).isEmpty()


def test_compacted_tree_contains_exactly_the_source_records(spark, tmp_path):
    extracts.compact_tree(
        make_df(spark, "record_files", FIRST_TREE), str(tmp_path / "tree")
    )
    records_df = spark.read.parquet(str(tmp_path / "tree" / "kind=record"))
    expected = {file["file_path"]: file["body"] for file in FIRST_TREE[:-1]}
    assert dict(records_df.select("file_path", "body").collect()) == expected
    assert {row.year for row in records_df.collect()} == {2020, 2024, 2025, 2026}


def test_quarantine_preserves_file_contents(spark, tmp_path):
    quarantined_df = extracts.quarantine_tree(
        make_df(spark, "record_files", FIRST_TREE), str(tmp_path / "q")
    )
    actual = {
        row.file_path: (row.problems, row.body) for row in quarantined_df.collect()
    }
    misplaced_file = FIRST_TREE[4]
    truncated_file = FIRST_TREE[-1]
    assert actual[misplaced_file["file_path"]] == (
        ["wrong_folder", "repeated_id"],
        misplaced_file["body"],
    )
    assert actual[truncated_file["file_path"]] == (
        ["unreadable"],
        truncated_file["body"],
    )


def test_fetches_are_routed_to_usable_and_quarantined_partitions(spark, tmp_path):
    ids = ["CVE-2024-1", "CVE-2024-2"]
    requests = [
        {"cve_id": cve_id, "record_link": make_record_link(cve_id)} for cve_id in ids
    ]
    fetches = [
        make_fetch(1, make_record(ids[0])),
        make_fetch(2, make_record(ids[0]), cve_id=ids[1]),
    ]
    extracts.route_fetches(
        make_df(spark, "cve_id string, record_link string", requests),
        make_df(spark, "record_fetches", fetches),
        str(tmp_path / "answers"),
    )
    usable, quarantined = (
        collect_by_id(
            spark.read.parquet(str(tmp_path / "answers" / f"verdict={verdict}")),
            "outcome",
        )
        for verdict in ("usable", "quarantined")
    )
    assert (usable, quarantined) == ({ids[0]: "published"}, {ids[1]: "wrong_id"})
