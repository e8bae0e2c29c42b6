"""State persisted between runs: the state document and run log entries."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from recordlake.functions.bands import Bands

# State file keys and their defaults. The cursor is the fetch time of the latest change log batch
# included in the dataset.
CURSOR_KEY = "last_processed_fetchTime"
DEFAULT_STATE = {
    "schema_version": 1,
    "last_run_utc": None,
    CURSOR_KEY: None,
    "run_mode_last": None,
    "total_rows": 0,
    "kev_catalog_date": None,
    "shards": {},
}

# Optional keys: the band upper bounds used to shard the dataset, the description truncation length,
# and whether the last rebuild was a partial trial run or ran without the KEV catalog. In both
# cases, later runs backfill the missing data.
BANDS_KEY = "band_uppers"
DESCRIPTION_CHARS_KEY = "max_description_chars"
PARTIAL_KEY = "is_partial"
UNFLAGGED_KEY = "is_unflagged"

# The published run log line format, and the suffix added when change file rows are suppressed.
RUN_LINE_TEMPLATE = "- {day} · **{mode}** · +{added} / ~{updated} / -{removed} · {total_rows} total rows"
SUPPRESSION_NOTE = " (per-row log suppressed)"


@dataclass(frozen=True)
class RunState:
    """A state document merged over the defaults. Unknown keys are preserved."""

    values: Mapping[str, Any] = field(default_factory=DEFAULT_STATE.copy)

    @classmethod
    def from_json(cls, text: str | None) -> "RunState":
        """Parse saved state. Anything but a single JSON object yields the defaults, triggering a rebuild."""
        try:
            saved_state = json.loads(text or "")
        except ValueError:
            return cls()
        return cls().updated(saved_state) if isinstance(saved_state, dict) else cls()

    def to_json(self) -> str:
        return json.dumps(self.values, indent=2, sort_keys=True) + "\n"

    def __getitem__(self, key: str) -> Any:
        return self.values[key]

    @property
    def cursor(self) -> str | None:
        return self[CURSOR_KEY] if isinstance(self[CURSOR_KEY], str) else None

    @property
    def bands(self) -> Bands | None:
        return Bands.tidy(self[BANDS_KEY]) if BANDS_KEY in self.values else None

    def updated(self, changes: Mapping[str, Any]) -> "RunState":
        return RunState({**self.values, **changes})

    def with_cursor(self, cursor: str | None) -> "RunState":
        return self.updated({CURSOR_KEY: cursor})

    def with_bands(self, bands: Bands) -> "RunState":
        return self.updated({BANDS_KEY: list(bands.uppers)})


@dataclass(frozen=True)
class RunLine:
    """Summary of a single run. `str()` formats it as a run log line."""

    day: str
    mode: str
    added: int
    updated: int
    removed: int
    total_rows: int
    suppressed: bool = False

    def __str__(self) -> str:
        line = RUN_LINE_TEMPLATE.format_map(
            {**vars(self), "total_rows": f"{self.total_rows:,}"}
        )
        return line + SUPPRESSION_NOTE if self.suppressed else line
