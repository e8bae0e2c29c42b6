"""Tests for streaming the change log: deltas, log gaps, catalog updates and failure recovery."""

import pytest
from pyspark.errors import StreamingQueryException

from recordlake.plans.delta import get_ids_to_retry
from recordlake.plans.maintenance import compute_shard_digests
from recordlake.plans.refresh import STEPS, refresh
from recordlake.sinks.data_folder import RUN_LOG, DataFolder
from recordlake.streaming import run_available_now
from recordlake.streaming.refresh import LogEditions, follow_log
from tests.scenario import (
    CHANGED_FETCHES,
    CHANGED_LOG,
    FIRST_CATALOG,
    TITLES_AFTER_DELTA,
    make_feeds,
    make_titled_record,
)
from tests.support import (
    make_log_batch,
    collect_by_id,
    make_fetch,
    make_df,
    record_file,
)

SECOND, FIFTH, SIXTH = (f"2026-09-0{day}T07:00:00+00:00" for day in (2, 5, 6))

LATER_TREE = [
    record_file(make_titled_record(f"CVE-2024-{number}", "rebuilt"))
    for number in (2, 77)
]
LOGS = {
    SECOND: [
        make_log_batch(7, "2026-09-02T05:00:00Z", new=["CVE-2024-404"]),
        *CHANGED_LOG,
    ],
    FIFTH: [make_log_batch(1, "2026-09-05T06:00:00Z")],
    SIXTH: [
        make_log_batch(1, "2026-09-06T06:00:00Z", new=["CVE-2026-6"]),
        make_log_batch(2, "2026-09-05T06:00:00Z"),
    ],
}
RUN_LINES = [
    "- 2026-09-02 · **delta** · +1 / ~1 / -1 · 4 total rows",
    "- 2026-09-05 · **full** · +2 / ~0 / -0 · 2 total rows",
    "- 2026-09-06 · **delta** · +1 / ~1 / -0 · 3 total rows",
]


@pytest.fixture
def follow(spark, built, tmp_path):
    """Return a helper that lands a log edition per timestamp and processes all available editions."""
    editions = LogEditions(spark, str(tmp_path / "editions"))

    def make_feeds_at(timestamp: str):
        kev_catalog = (
            {"CVE-2024-77": "2026-09-06"} if timestamp == SIXTH else FIRST_CATALOG
        )
        fetches = [
            *CHANGED_FETCHES,
            make_fetch(9, make_titled_record("CVE-2026-6", "sixth")),
        ]
        return make_feeds(
            spark, tree=LATER_TREE, fetches=fetches, exploited=kev_catalog
        )

    def run_stream(
        *timestamps: str, checkpoint: str = "checkpoint", **options
    ) -> list[str]:
        for timestamp in timestamps:
            editions.land(
                make_df(spark, "delta_log", LOGS.get(timestamp, [])), timestamp
            )
        run_available_now(
            follow_log(
                editions.stream(),
                built,
                make_feeds_at,
                str(tmp_path / checkpoint),
                **options,
            )
        )
        return [
            line
            for line in built.current().text(RUN_LOG).splitlines()
            if line[:1] == "-"
        ][1:]

    return run_stream


def test_log_gap_triggers_full_rebuild_and_stream_continues(
    spark, built, follow, tmp_path
):
    assert follow() == []
    assert follow(SECOND) == RUN_LINES[:1]
    assert collect_by_id(built.current().rows(), "title") == TITLES_AFTER_DELTA
    assert get_ids_to_retry(built.current()).count() == 1

    assert follow(FIFTH) == RUN_LINES[:2]
    fresh_build = refresh(
        DataFolder(spark, str(tmp_path / "anew")), make_feeds(spark, tree=LATER_TREE)
    ).edition
    assert (
        compute_shard_digests(built.current()).collect()
        == compute_shard_digests(fresh_build).collect()
    )
    assert get_ids_to_retry(built.current()).isEmpty()

    assert follow(SIXTH, SIXTH, checkpoint="another checkpoint") == RUN_LINES
    assert collect_by_id(built.current().rows(), "title", "kev_date_added") == {
        "CVE-2024-2": ("rebuilt", ""),
        "CVE-2024-77": ("rebuilt", "2026-09-06"),
        "CVE-2026-6": ("sixth", ""),
    }
    assert list(collect_by_id(built.current().snapshot(), "date_added")) == [
        "CVE-2024-77"
    ]


def test_runs_apply_exactly_once_despite_failures_during_and_after_rebuild(
    built, follow
):
    def fail_after(step: str, occurrence: int):
        completed_steps = []

        def after_step(completed_step: str) -> None:
            completed_steps.append(completed_step)
            if completed_steps.count(step) == occurrence:
                raise OSError("made-up outage")

        return after_step

    with pytest.raises(StreamingQueryException, match="outage"):
        follow(SIXTH, SECOND, FIFTH, after_step=fail_after("rows merged", 2))
    assert collect_by_id(built.current().rows(), "title") == TITLES_AFTER_DELTA
    with pytest.raises(StreamingQueryException, match="outage"):
        follow(after_step=fail_after(STEPS[-1], 1))
    assert follow() == follow() == RUN_LINES


def test_empty_edition_triggers_rebuild_and_stale_edition_is_skipped(follow):
    lines = follow("2026-09-09T07:00:00+00:00")
    assert (
        follow(SECOND)
        == lines
        == ["- 2026-09-09 · **full** · +2 / ~0 / -0 · 2 total rows"]
    )
    with pytest.raises(ValueError, match="expected a time"):
        follow("yesterday")
