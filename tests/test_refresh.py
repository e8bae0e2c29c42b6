"""End-to-end tests of the refresh job, from the initial full build through incremental runs."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from recordlake.plans import drills
from recordlake.plans.delta import get_outcomes, get_ids_to_retry
from recordlake.plans.maintenance import rewind_cursor, compute_shard_digests
from recordlake.plans.options import Feeds, Options
from recordlake.plans.rebuild import read_rejected_files
from recordlake.plans.refresh import STEPS, refresh, refresh_flags
from recordlake.plans.report import RUN_REPORT, read_reports
from recordlake.sinks.data_folder import RUN_LOG, STATS_REPORT, DataFolder
from tests.scenario import (
    CHANGED_FETCHES,
    CHANGED_LOG,
    DAY_ONE,
    DAY_TWO,
    FIRST_CURSOR,
    FIRST_TREE,
    SECOND_CURSOR,
    TITLES_AFTER_DELTA,
    make_feeds,
    make_titled_record,
)
from tests.support import (
    MID,
    NEW,
    OLD,
    make_log_batch,
    collect_by_id,
    catalog,
    make_fetch,
    make_df,
    make_ids_df,
    make_record,
    record_file,
    collect_scan_metrics,
    shard_files,
)


def read_run_lines(edition) -> list[str]:
    return [
        line for line in edition.text(RUN_LOG).splitlines() if line.startswith("- ")
    ]


def test_initial_run_builds_and_publishes_all_outputs(built):
    edition = built.current()
    assert collect_by_id(
        edition.rows(), "title", "shard", "cisa_kev", "kev_date_added"
    ) == {
        "CVE-2020-1": ("first", OLD, "1", "2026-01-05"),
        "CVE-2024-2": ("later copy", MID, "0", ""),
        "CVE-2024-10": ("first", MID, "0", ""),
        "CVE-2026-1": ("first", NEW, "0", ""),
    }
    assert sorted(row.problem for row in read_rejected_files(edition).collect()) == [
        "no_year",
        "unreadable",
    ]
    assert read_run_lines(edition) == [
        "- 2026-09-01 · **full** · +5 / ~0 / -0 · 4 total rows"
    ]
    assert f"| `{MID}` | 2 | 0.00 MB | 2024 |" in edition.text(STATS_REPORT)

    (shard_file,), change_file = (
        shard_files(edition)[MID],
        edition.change_files()["2026-09-01"],
    )
    lines = Path(shard_file).read_text().splitlines()
    assert [line.split(",")[0] for line in lines] == [
        "cve_id",
        "CVE-2024-2",
        "CVE-2024-10",
    ]
    assert len(Path(change_file).read_text().splitlines()) == 1

    state = json.loads(built.commits.read(1))
    assert (state["last_processed_fetchTime"], state["run_mode_last"]) == (
        FIRST_CURSOR,
        "full",
    )
    assert (state["total_rows"], state["kev_catalog_date"]) == (4, "2026-09-30")
    size = Path(shard_file).stat().st_size
    assert state["shards"][MID] == {
        "rows": 2,
        "bytes": size,
        "year_min": 2024,
        "year_max": 2024,
    }


def test_delta_rewrites_only_affected_shards(spark, built):
    before = built.current()
    result = refresh(
        built, make_feeds(spark, log=CHANGED_LOG, fetches=CHANGED_FETCHES), DAY_TWO
    )
    after = built.current()

    assert collect_by_id(after.rows(), "title") == TITLES_AFTER_DELTA
    assert str(result.line) == "- 2026-09-02 · **delta** · +1 / ~1 / -1 · 4 total rows"
    assert after.state.cursor == SECOND_CURSOR
    assert after.shards == sorted(after.state["shards"]) == [OLD, MID]
    assert shard_files(after)[OLD] == shard_files(before)[OLD]
    assert shard_files(after)[MID] != shard_files(before)[MID]
    assert Path(after.change_files()["2026-09-02"]).read_text().splitlines()[1:] == [
        f"CVE-2024-3,added,,{MID},{DAY_TWO.run_utc}",
        f"CVE-2024-10,updated,,{MID},{DAY_TWO.run_utc}",
        f"CVE-2026-1,removed,,{NEW},{DAY_TWO.run_utc}",
    ]
    assert collect_by_id(before.rows(), "title")["CVE-2026-1"] == "first"
    superseded_files = [path for path in built.superseded() if path.endswith(".csv")]
    assert superseded_files == shard_files(before)[MID] + shard_files(before)[NEW]


def test_single_update_rewrites_one_piece_and_matches_full_rebuild(
    spark, folder, tmp_path
):
    def make_tree(**titles: str) -> list[dict]:
        ids = (f"CVE-2024-{number}" for number in range(60))
        return [
            record_file(make_titled_record(cve_id, titles.get(cve_id, "first")))
            for cve_id in ids
        ]

    options = replace(DAY_ONE, piece_rows=10)
    updated_tree = make_tree(**{"CVE-2024-25": "a longer title"})
    before = refresh(folder, make_feeds(spark, tree=make_tree()), options).edition
    log = [
        make_log_batch(1, SECOND_CURSOR, updated=["CVE-2024-25"]),
        make_log_batch(2, FIRST_CURSOR),
    ]
    after = refresh(
        folder, make_feeds(spark, tree=updated_tree, log=log), DAY_TWO
    ).edition

    (rewritten,) = set(after.pieces().collect()) - set(before.pieces().collect())
    assert after.manifest.piece_count == before.manifest.piece_count > 3
    assert (
        spark.read.parquet(folder.locate(f"rows/run={rewritten.run}")).count()
        == rewritten.rows
    )
    pruned_df = after.rows_near(make_ids_df(spark, ["CVE-2024-25"]))
    (scan,) = (
        scan
        for scan in collect_scan_metrics(pruned_df)
        if "dynamicpruning" in scan["plan"]
    )
    assert (scan["numFiles"], scan["numOutputRows"]) == (1, rewritten.rows)

    rebuilt = refresh(
        DataFolder(spark, str(tmp_path / "anew")),
        make_feeds(spark, tree=updated_tree),
        options,
    )
    assert dict(compute_shard_digests(after).collect()) == dict(
        compute_shard_digests(rebuilt.edition).collect()
    )
    assert after.sizes() == rebuilt.edition.sizes()
    assert sorted(after.rows().collect()) == sorted(rebuilt.edition.rows().collect())


def test_delta_truncates_descriptions_to_same_length_as_rebuild(spark, folder):
    def make_tree(cve_id: str) -> list[dict]:
        return [
            record_file(
                make_record(
                    cve_id, cna={"descriptions": [{"lang": "en", "value": "abcd"}]}
                )
            )
        ]

    refresh(
        folder,
        make_feeds(spark, tree=make_tree("CVE-2024-1")),
        replace(DAY_ONE, max_description_chars=2),
    )
    log = [
        make_log_batch(1, SECOND_CURSOR, new=["CVE-2024-2"]),
        make_log_batch(2, FIRST_CURSOR),
    ]
    delta_feeds = make_feeds(spark, tree=make_tree("CVE-2024-2"), log=log)
    with pytest.raises(ValueError, match="another length"):
        refresh(folder, delta_feeds, replace(DAY_TWO, max_description_chars=3))
    rows_df = refresh(folder, delta_feeds, DAY_TWO).edition.rows()
    assert collect_by_id(rows_df, "description_en") == {
        "CVE-2024-1": "ab…",
        "CVE-2024-2": "ab…",
    }


def test_each_run_saves_its_own_report(spark, built):
    new_ids = ["CVE-2024-9", "CVE-2024-3", "CVE-2024-8", "CVE-2024-7"]
    log = [
        make_log_batch(1, SECOND_CURSOR, new=new_ids, errors=["a", "b"]),
        make_log_batch(2, FIRST_CURSOR),
    ]
    fetches = [
        make_fetch(1, make_titled_record("CVE-2024-3", "new")),
        make_fetch(2, make_record("CVE-2024-8"), http_status=500),
    ]
    result = refresh(built, make_feeds(spark, log=log, fetches=fetches), DAY_TWO)
    assert "failed: CVE-2024-9 (not_fetched)" in str(result.report)

    reports_df = read_reports(
        spark, [built.edition(number).output_path(RUN_REPORT) for number in (1, 2)]
    )
    actual = {}
    for mode, section, item, amount, detail in reports_df.collect():
        actual.setdefault((mode, section), {})[item] = (
            (amount, detail) if detail else amount
        )
    assert actual == {
        ("full", "total"): {"added": 5, "updated": 0, "removed": 0, "total_rows": 4},
        ("full", "shard"): {OLD: 1, MID: 2, NEW: 1},
        ("full", "year"): {"2020": 1, "2024": 3, "2025": 1, "2026": 1},
        ("delta", "total"): {"added": 1, "updated": 0, "removed": 0, "total_rows": 5},
        ("delta", "shard"): {OLD: 1, MID: 3, NEW: 1},
        ("delta", "errors"): {"log": 2, "fetch": 3},
        ("delta", "failed_sample"): {
            "CVE-2024-9": (1, "not_fetched"),
            "CVE-2024-8": (2, "http_error"),
        },
    }


@pytest.mark.parametrize("step", STEPS[1:-1])
def test_interrupted_run_publishes_nothing_and_is_logged_once_after_restart(
    spark, built, step
):
    delta_feeds = make_feeds(
        spark, log=CHANGED_LOG, fetches=CHANGED_FETCHES, exploited={"CVE-2024-2": "x"}
    )
    edition = drills.stop_and_restart(
        built, delta_feeds, DAY_TWO, stop_after=step
    ).edition
    assert collect_by_id(edition.rows(), "title") == TITLES_AFTER_DELTA
    assert collect_by_id(edition.rows().filter("cisa_kev = '1'"), "kev_date_added") == {
        "CVE-2024-2": "x"
    }
    assert read_run_lines(edition)[1:] == [
        "- 2026-09-02 · **delta** · +1 / ~3 / -1 · 4 total rows"
    ]


def test_replayed_delta_rewrites_no_shards_with_skip_unchanged(spark, built):
    delta_feeds = make_feeds(spark, log=CHANGED_LOG, fetches=CHANGED_FETCHES)
    replayed = drills.replay(built, delta_feeds, DAY_TWO)
    assert collect_by_id(replayed.changes, "change_type") == {
        "CVE-2024-3": "updated",
        "CVE-2024-10": "updated",
    }

    rewind_cursor(built, FIRST_CURSOR)
    skipped = refresh(built, delta_feeds, replace(DAY_TWO, skip_unchanged=True))
    assert skipped.changes.isEmpty()
    assert shard_files(skipped.edition) == shard_files(replayed.edition)


def test_failed_fetch_is_retried_after_cursor_advances(spark, built):
    log = [
        make_log_batch(1, SECOND_CURSOR, updated=["CVE-2024-10", "CVE-2024-2"]),
        make_log_batch(2, FIRST_CURSOR),
    ]
    update = make_titled_record("CVE-2024-10", "second")
    attempts = [make_fetch(1, update), make_fetch(2, update, http_status=503)]
    failed = refresh(built, make_feeds(spark, log=log, fetches=attempts), DAY_TWO)
    assert failed.changes.isEmpty()
    pending_retries = collect_by_id(get_ids_to_retry(failed.edition), "outcome")
    assert pending_retries == {"CVE-2024-10": "http_error", "CVE-2024-2": "not_fetched"}

    retried = refresh(
        built,
        make_feeds(spark, log=log, fetches=[*attempts, make_fetch(3, update)]),
        DAY_TWO,
    )
    assert collect_by_id(retried.edition.rows(), "title")["CVE-2024-10"] == "second"
    assert collect_by_id(get_ids_to_retry(retried.edition), "outcome") == {
        "CVE-2024-2": "not_fetched"
    }
    assert collect_by_id(get_outcomes(retried.edition), "retried", "outcome") == {
        "CVE-2024-10": (True, "updated"),
        "CVE-2024-2": (True, "failed"),
    }


def test_change_log_gap_triggers_full_rebuild(spark, built):
    tree = [record_file(make_titled_record("CVE-2024-99", "only"))]
    result = refresh(
        built,
        make_feeds(spark, tree=tree, log=[make_log_batch(1, SECOND_CURSOR)]),
        DAY_TWO,
    )
    assert result.line.mode == "full"
    assert collect_by_id(result.edition.rows(), "title") == {"CVE-2024-99": "only"}
    assert list(shard_files(result.edition)) == [MID]


def test_delta_without_catalog_preserves_kev_flags(spark, built):
    log = [
        make_log_batch(1, SECOND_CURSOR, updated=["CVE-2020-1"]),
        make_log_batch(2, FIRST_CURSOR),
    ]
    delta_feeds = make_feeds(
        spark, log=log, tree=[record_file(make_titled_record("CVE-2020-1", "second"))]
    )
    edition = refresh(built, replace(delta_feeds, kev_catalog=None), DAY_TWO).edition
    actual = collect_by_id(edition.rows(), "title", "cisa_kev", "kev_date_added")
    assert actual["CVE-2020-1"] == ("second", "1", "2026-01-05")
    assert (edition.snapshot().count(), edition.state["kev_catalog_date"]) == (
        1,
        "2026-09-30",
    )


def test_limited_delta_defers_remaining_changes_to_next_run(spark, built):
    delta_feeds = make_feeds(
        spark, log=CHANGED_LOG, fetches=CHANGED_FETCHES, exploited={}
    )
    limited_run = refresh(built, delta_feeds, replace(DAY_TWO, limit=1))
    assert collect_by_id(limited_run.changes, "change_type") == {"CVE-2024-3": "added"}
    assert limited_run.edition.state.cursor == FIRST_CURSOR

    rows_df = refresh(built, delta_feeds, DAY_TWO).edition.rows()
    assert collect_by_id(rows_df, "title") == TITLES_AFTER_DELTA
    assert set(collect_by_id(rows_df, "cisa_kev").values()) == {"0"}


def test_limited_rebuild_skips_years_without_usable_records(spark, folder):
    tree = [
        record_file(make_record(f"CVE-999-{number}", "RESERVED")) for number in range(5)
    ]
    tree += [
        record_file(make_record(f"CVE-{year}-{n}"))
        for year in (2001, 2002)
        for n in (9, 10, 11)
    ]
    edition = refresh(
        folder, make_feeds(spark, tree=tree), replace(DAY_ONE, limit=2)
    ).edition
    assert sorted(collect_by_id(edition.rows(), "shard")) == [
        "CVE-2001-10",
        "CVE-2001-11",
    ]
    assert edition.state.cursor is None


def test_limited_rebuild_forces_full_rebuild_on_next_run(spark, built):
    refresh(
        built,
        make_feeds(spark, tree=FIRST_TREE),
        replace(DAY_TWO, mode="full", limit=1),
    )
    line = refresh(built, make_feeds(spark, tree=FIRST_TREE), DAY_TWO).line
    assert (line.mode, line.total_rows) == ("full", 4)


def test_refresh_flags_restores_kev_flags_after_rebuild_without_catalog(spark, built):
    feeds = make_feeds(spark, tree=FIRST_TREE)
    no_catalog_run = refresh(
        built, replace(feeds, kev_catalog=None), replace(DAY_TWO, mode="full")
    )
    assert set(collect_by_id(no_catalog_run.edition.rows(), "cisa_kev").values()) == {
        "0"
    }
    assert no_catalog_run.edition.snapshot().count() == 1
    assert no_catalog_run.edition.state["kev_catalog_date"] == "2026-09-30"
    edition = refresh_flags(built, feeds.kev_catalog, DAY_TWO).edition
    assert collect_by_id(edition.rows(), "cisa_kev")["CVE-2020-1"] == "1"


def test_refresh_flags_updates_kev_columns_without_inserting_rows(spark, built):
    latest_catalog = catalog(
        {"CVE-2024-2": "2026-09-02T10:00", "CVE-2024-404": "2026-09-02"}, "today"
    )
    result = refresh_flags(
        built, make_df(spark, "kev_catalog", latest_catalog), DAY_TWO
    )
    assert collect_by_id(
        result.edition.rows(), "title", "cisa_kev", "kev_date_added"
    ) == {
        "CVE-2020-1": ("first", "0", ""),
        "CVE-2024-2": ("later copy", "1", "2026-09-02"),
        "CVE-2024-10": ("first", "0", ""),
        "CVE-2026-1": ("first", "0", ""),
    }
    assert (result.line.updated, result.edition.state.cursor) == (2, FIRST_CURSOR)
    assert result.edition.snapshot().count() == 2
    assert result.edition.state["kev_catalog_date"] == "today"


def test_size_limits_log_oversized_shards_and_suppress_change_file(
    spark, built, caplog
):
    draft = built.current().draft()
    draft.state = draft.state.updated({"operator_note": "keep me"})
    draft.commit()
    options = replace(DAY_TWO, max_change_rows=2, max_shard_bytes=50)
    result = refresh(
        built, make_feeds(spark, log=CHANGED_LOG, fetches=CHANGED_FETCHES), options
    )
    assert read_run_lines(result.edition)[-1].endswith(
        "4 total rows (per-row log suppressed)"
    )
    assert result.changes.count() == 3
    assert f"shard {MID} holds" in caplog.text
    assert built.current().state["operator_note"] == "keep me"


def test_missing_feed_or_invalid_option_fails_before_publishing(folder):
    with pytest.raises(ValueError, match="record_files"):
        refresh(folder, Feeds())
    with pytest.raises(ValueError, match="mode"):
        Options(mode="quick")
    assert folder.current().number == 0
