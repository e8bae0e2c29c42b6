"""Input feeds and configuration options for a run."""

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame

from recordlake.functions.bands import Bands
from recordlake.operators.run_states import MODES
from recordlake.operators.stats import MAX_SHARD_BYTES
from recordlake.sinks.csv_export import MAX_CHANGE_ROWS
from recordlake.sources.files import RecordTree


@dataclass(frozen=True)
class Feeds:
    """The upstream inputs, with the schemas defined in `sources.tables.SCHEMAS`.

    A rebuild requires `record_files`. A delta requires `delta_log`, and reads the changed records
    from `record_fetches`, or from `record_files` if that is unset. Without `kev_catalog`, a rebuild
    sets no KEV flags and a delta falls back to the saved snapshot.
    """

    record_files: DataFrame | RecordTree | None = None
    delta_log: DataFrame | None = None
    record_fetches: DataFrame | None = None
    kev_catalog: DataFrame | None = None

    def paths(self) -> DataFrame:
        """Return the `file_path` of every record file without opening any of them."""
        files = self.require("record_files")
        return (
            files.paths()
            if isinstance(files, RecordTree)
            else files.select("file_path")
        )

    def tree(self, paths: DataFrame | None = None) -> DataFrame:
        """Return all record files or, if `paths` is given, at least the files at those paths."""
        files = self.require("record_files")
        return files.read(paths) if isinstance(files, RecordTree) else files

    def require(self, name: str) -> DataFrame | RecordTree:
        feed = getattr(self, name)
        if feed is None:
            raise ValueError(f"this run needs the feed {name}")
        return feed


@dataclass(frozen=True)
class Options:
    """Run settings. The three dataset-level settings are persisted for subsequent delta runs.

    Attributes:
        mode: 'full', 'delta', or 'auto' to run a delta whenever it is safe.
        limit: Maximum records to process in a trial run, which does not advance the cursor.
            0 means no limit.
        max_description_chars: Truncate descriptions to this length; 0 disables truncation.
        bands: The year bands that partition the dataset into shards.
        piece_rows: Target row count per piece, the unit that a delta rewrites. Takes effect on the
            next full rewrite. None keeps the current size, or derives one for a new dataset.
        max_shard_bytes: Shards whose CSV size exceeds this threshold are reported.
        max_change_rows: Change files exceeding this row count are written with only a header.
        skip_unchanged: Do not count or write no-op updates.
        run_utc: The UTC timestamp recorded for the run.
    """

    mode: str = "auto"
    limit: int = 0
    max_description_chars: int = 0
    bands: Bands = Bands()
    piece_rows: int | None = None
    max_shard_bytes: int = MAX_SHARD_BYTES
    max_change_rows: int = MAX_CHANGE_ROWS
    skip_unchanged: bool = False
    run_utc: str = field(
        default_factory=lambda: datetime.now(timezone.utc).isoformat(timespec="seconds")
    )

    def __post_init__(self):
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {self.mode!r}")
        if min(self.limit, self.max_description_chars, self.max_change_rows) < 0:
            raise ValueError("limits must not be negative")
        if self.max_shard_bytes <= 0 or (
            self.piece_rows is not None and self.piece_rows <= 0
        ):
            raise ValueError("piece_rows and max_shard_bytes must be positive")

    @property
    def run_day(self) -> str:
        return self.run_utc[:10]
