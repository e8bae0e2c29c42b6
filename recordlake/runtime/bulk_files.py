"""Distributed listing, reading and writing of files by path, run on the executors.

Spark's built-in file sources list on one machine and skip empty files and names starting with
`_` or `.`, and its sinks generate their own file names. These functions include every file and
control the output names. They work on any file system that Arrow supports.
"""

import posixpath
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce
from itertools import pairwise
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordlake.runtime.files import Location
from recordlake.runtime.scratch import checkpoint_reliably

# Version control metadata folders, excluded from listings.
SKIPPED_FOLDERS = (".git",)

# Matches absolute paths and paths with an empty, `.` or `..` segment or a null character.
_UNSAFE_PATH_PATTERN = r"(?:^|/)\.{0,2}(?:/|\z)|\x00"

_BATCH_BYTES = 8 << 20
_PATHS_PER_TASK = 20_000


def ship_module_to_executors(module_name: str) -> None:
    """Register a module to be pickled by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


ship_module_to_executors(__name__)


class TaskFolder:
    """Executor-side access to a folder. All paths are relative to that folder."""

    def __init__(self, qualified_path: str):
        self.system, self.base = FileSystem.from_uri(quote(qualified_path, safe="/:@"))

    def __truediv__(self, path: str) -> str:
        return posixpath.join(self.base, path)

    def info(self, path: str) -> FileInfo:
        return self.system.get_file_info(self / path)

    def children(self, path: str) -> Iterator[tuple[str, FileInfo]]:
        """Yield the path and info of each direct child, or nothing if the folder is missing."""
        for info in self.system.get_file_info(
            FileSelector(self / path, allow_not_found=True)
        ):
            is_folder = (
                info.type == FileType.Directory
                and info.base_name not in SKIPPED_FOLDERS
            )
            if is_folder or info.is_file:
                yield posixpath.join(path, info.base_name), info

    def read(self, path: str, begin: int = 0, end: int | None = None) -> bytes:
        with self.system.open_input_file(self / path) as file:
            end = file.size() if end is None else min(end, file.size())
            return file.read_at(end - begin, begin) if begin < end else b""

    @contextmanager
    def replacing(self, path: str) -> Iterator[pa.NativeFile]:
        """Replace a file atomically by writing to a hidden temporary file and renaming it."""
        parent = posixpath.dirname(self / path)
        temp_path = posixpath.join(parent, f".{uuid.uuid4().hex}.pending")
        self.system.create_dir(parent)
        with self.system.open_output_stream(temp_path, compression=None) as file:
            yield file
        self.system.move(temp_path, self / path)


def list_files(root: Location) -> DataFrame:
    """Recursively list every `file_path`, relative to `root`. A missing folder gives no rows.

    The traversal is breadth-first, and each level is listed in parallel.
    """

    def list_children(folder: TaskFolder, file_path: str) -> Iterator[dict]:
        for path, info in folder.children(file_path):
            yield {"file_path": path, "folder": not info.is_file}

    folders = root.spark.range(1).select(lit("").alias("file_path"))
    files_by_level = []
    while count := folders.count() if files_by_level else 1:
        schema = "file_path string, folder boolean"
        entries = checkpoint_reliably(
            flat_map_rows(
                root,
                repartition_work_items(folders, count=count),
                list_children,
                schema,
            )
        )
        files_by_level.append(entries.where("NOT folder").select("file_path"))
        folders = entries.where("folder").select("file_path")
    return reduce(DataFrame.union, files_by_level)


def read_files(root: Location, paths: DataFrame) -> DataFrame:
    """Return `file_path`, `text` and `modified_at` for each path that is a file under `root`."""

    def read_file(folder: TaskFolder, file_path: str) -> Iterator[dict]:
        if (info := folder.info(file_path)).is_file:
            text = folder.read(file_path)
            yield {"file_path": file_path, "text": text, "modified_at": info.mtime}

    safe_paths = paths.select("file_path").where(
        ~col("file_path").rlike(_UNSAFE_PATH_PATTERN)
    )
    schema = "file_path string, text binary, modified_at timestamp"
    files = flat_map_rows(
        root,
        safe_paths if paths.isStreaming else repartition_work_items(safe_paths),
        read_file,
        schema,
    )
    return files.withColumn("text", col("text").cast("string"))


def write_files(root: Location, files: DataFrame) -> None:
    """Write each row's `text` to its `file_path`. A path that escapes `root` fails the job."""

    def write_file(folder: TaskFolder, file_path: str, text: str) -> list:
        if {"", ".", ".."}.intersection(file_path.split("/")):
            raise ValueError(f"{file_path!r} names no file inside the folder")
        with folder.replacing(file_path) as file:
            file.write(text.encode())
        return []

    run(
        flat_map_rows(
            root, files.select("file_path", "text"), write_file, "file_path string"
        )
    )


def write_lines(
    root: Location,
    df: DataFrame,
    header: str,
    get_file_name: Callable[[str], str] = str,
) -> None:
    """Write `header` and the `line` values of each `file` to a file named by `get_file_name`.

    A file's rows must be contiguous within one partition. Task retries are idempotent. Tasks
    return no rows, because sending bulk data in both directions can deadlock the Python worker
    and the JVM.
    """
    qualified_path = root.qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(qualified_path)
        current_name = None
        with ExitStack() as stack:
            for group in (
                group
                for batch in batches
                for group in _split_on_value_change(batch, "file")
            ):
                if (name := get_file_name(group["file"][0].as_py())) != current_name:
                    stack.close()
                    file, current_name = (
                        stack.enter_context(folder.replacing(name)),
                        name,
                    )
                    file.write(header.encode())
                lines = pa.ListArray.from_arrays(
                    [0, len(group)], group["line"].cast(pa.binary())
                )
                file.writelines([pc.binary_join(lines, b"\n")[0].as_buffer(), b"\n"])
        return iter(())

    run(df.select("file", "line").mapInArrow(write_partition, "file string"))


def flat_map_rows(
    root: Location, df: DataFrame, func: Callable[..., Iterable[dict]], schema: str
) -> DataFrame:
    """Flat-map `func(folder, **row)` over `df`, where `folder` is the `TaskFolder` for `root`."""
    qualified_path = root.qualified()
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = TaskFolder(qualified_path)
        buffer = []
        buffer_size = 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            for output_row in func(folder, **row):
                buffer.append(output_row)
                buffer_size += len(output_row["file_path"]) + len(
                    output_row.get("text", b"")
                )
                if buffer_size >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_partition, spark_schema)


def repartition_work_items(
    df: DataFrame, rows_per_task: int = _PATHS_PER_TASK, count: int | None = None
) -> DataFrame:
    """Repartition rows that are small but expensive to process, so that all cores are used."""
    count = df.count() if count is None else count
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(count // rows_per_task, min(count, cores), 1))


def run(df: DataFrame) -> None:
    """Evaluate `df` for its side effects, such as file writes, and discard the rows."""
    df.write.format("noop").mode("append").save()


def _split_on_value_change(
    batch: pa.RecordBatch, column: str
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of consecutive rows with the same value in `column`."""
    for begin, end in pairwise(
        [0, *pc.run_end_encode(batch[column]).run_ends.tolist()]
    ):
        yield batch.slice(begin, end - begin)
