"""Streaming source that discovers new files in a directory tree, regardless of name or size.

Spark's file source skips empty files and any path with a component starting with `_` or `.`. It
also lists the tree and tracks every seen path on a single machine.

This source uses timestamps as offsets. Each micro-batch lists the files last modified at or before
its end offset, so a replayed batch has the same cutoff. Listing is distributed across executors,
and paths are deduplicated in Spark's state store. A file moved in with an old modification time is
therefore still picked up by the next batch.
"""

import time
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from recordlake.runtime.bulk_files import TaskFolder, ship_module_to_executors
from recordlake.runtime.files import Location

ship_module_to_executors(__name__)

# Number of directory levels listed during partition planning: the root, `cves` and the years.
_PLANNED_LEVELS = 3

_PATHS_PER_BATCH = 10_000


def stream_landed_paths(
    root: Location, pattern: str = "*", settle_seconds: float = 0
) -> DataFrame:
    """Return a deduplicated stream with the `file_path` of each file whose name matches `pattern`.

    A file is emitted once it has been unmodified for `settle_seconds`. Use 0 only if files are
    renamed into place. Every micro-batch lists the whole tree, so set a trigger on the query.
    """
    root.spark.dataSource.register(TreeListing)
    reader = root.spark.readStream.format(TreeListing.name()).options(
        root=root.qualified(),
        pattern=pattern,
        settle_seconds=settle_seconds,
        tasks=root.spark.sparkContext.defaultParallelism,
    )
    return reader.load().dropDuplicates(["file_path"])


class TreeListing(DataSource):
    """Data source for `stream_landed_paths`. Each micro-batch contains all paths available so far."""

    @classmethod
    def name(cls) -> str:
        return "tree_listing"

    def schema(self) -> str:
        return "file_path string"

    def streamReader(self, schema: StructType) -> "ListingReader":
        settle_seconds = float(self.options["settle_seconds"])
        tasks = int(self.options["tasks"])
        return ListingReader(
            self.options["root"], self.options["pattern"], settle_seconds, tasks
        )


class ListingReader(DataSourceStreamReader):
    def __init__(self, root: str, pattern: str, settle_seconds: float, tasks: int):
        self.root = root
        self.pattern = pattern
        self.settle_seconds = settle_seconds
        self.tasks = tasks

    def initialOffset(self) -> dict:
        return {"until_ns": 0}

    def latestOffset(self) -> dict:
        return {"until_ns": time.time_ns() - round(self.settle_seconds * 1e9)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Assign folders to partitions round-robin. Only the deepest ones are listed recursively."""
        tree, current_level, folders = TaskFolder(self.root), [""], []
        for _ in range(_PLANNED_LEVELS):
            folders += [(path, False) for path in current_level]
            children = (
                child for path in current_level for child in tree.children(path)
            )
            current_level = sorted(path for path, info in children if not info.is_file)
        folders += [(path, True) for path in current_level]
        folder_groups = (
            folders[task :: self.tasks] for task in range(min(self.tasks, len(folders)))
        )
        return [InputPartition((group, end["until_ns"])) for group in folder_groups]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        for paths in batched(self._listed(*partition.value), _PATHS_PER_BATCH):
            yield pa.record_batch({"file_path": pa.array(paths, pa.string())})

    def _listed(self, folders: list[tuple[str, bool]], until_ns: int) -> Iterator[str]:
        tree, stack = TaskFolder(self.root), list(folders)
        while stack:
            folder, recursive = stack.pop()
            for path, info in tree.children(folder):
                if not info.is_file:
                    stack += [(path, True)] * recursive
                elif info.mtime_ns <= until_ns and fnmatchcase(
                    info.base_name, self.pattern
                ):
                    yield path
