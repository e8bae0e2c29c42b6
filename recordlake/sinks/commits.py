"""Commit log of versioned JSON files. The latest commit defines what readers see."""

import re

from recordlake.runtime.files import Location


class CommitConflict(RuntimeError):
    """Raised when a concurrent writer committed first, leaving this write's base version stale."""


class CommitLog:
    """Publishes data atomically: it is written to new paths, then exposed by one commit file."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._last_seen = 0

    def last_number(self) -> int:
        """Return the latest commit version, or 0 if there are no commits.

        Streaming jobs call this every micro-batch, so the folder is listed only until a commit
        is found. Later calls probe forward from the last known version.
        """
        version = self._last_seen
        if version == 0:
            matches = (
                re.fullmatch(r"([0-9]+)\.json", name) for name in self.folder.names()
            )
            version = max((int(match[1]) for match in matches if match), default=0)
        while self._file(version + 1).exists():
            version += 1
        self._last_seen = version
        return version

    def read(self, version: int) -> str:
        return self._file(version).read_text()

    def write(self, version: int, text: str) -> None:
        try:
            self._file(version).write_text(text)
        except FileExistsError as exc:
            raise CommitConflict(
                f"{self._file(version)} was committed by another run"
            ) from exc

    def _file(self, version: int) -> Location:
        return self.folder / f"{version:08d}.json"
