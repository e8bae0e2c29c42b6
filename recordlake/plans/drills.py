"""Recovery drills that verify on real data that runs are atomic and idempotent."""

from contextlib import suppress

from recordlake.plans.maintenance import rewind_cursor, compute_shard_digests
from recordlake.plans.options import Feeds, Options
from recordlake.plans.refresh import STEPS, RunResult, refresh
from recordlake.sinks.data_folder import DataFolder


class RecoveryDrillError(RuntimeError):
    """Raised when a drill leaves the data folder in an unexpected state."""


class _InjectedFailure(Exception):
    """Raised to abort a run deliberately."""


def stop_and_restart(
    folder: DataFolder, feeds: Feeds, options: Options, stop_after: str = "rows merged"
) -> RunResult:
    """Abort a run after the `stop_after` step, verify that readers see no change, then rerun it."""
    if stop_after not in STEPS[:-1]:
        raise ValueError(f"stop_after must be one of {STEPS[:-1]}, not {stop_after!r}")

    def inject_failure(step: str) -> None:
        if step == stop_after:
            raise _InjectedFailure

    initial_edition = folder.current()
    with suppress(_InjectedFailure):
        refresh(folder, feeds, options, after_step=inject_failure)
    if folder.current() != initial_edition:
        raise RecoveryDrillError("the stopped run changed what readers see")
    return refresh(folder, feeds, options)


def replay(folder: DataFolder, feeds: Feeds, options: Options) -> RunResult:
    """Run a refresh, rewind the cursor, rerun it and verify that every shard is byte-identical."""
    cursor = folder.current().state.cursor
    first_digests = compute_shard_digests(refresh(folder, feeds, options).edition)
    rewind_cursor(folder, cursor)
    result = refresh(folder, feeds, options)
    digest_counts = (
        first_digests.union(compute_shard_digests(result.edition))
        .groupBy(*first_digests.columns)
        .count()
    )
    if mismatches := digest_counts.filter("count = 1").orderBy("file_name").take(10):
        file_names = sorted({row.file_name for row in mismatches})
        raise RecoveryDrillError(
            f"applying the same changes again altered {file_names}"
        )
    return result
