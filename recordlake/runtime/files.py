"""Access to small control files (state, logs, reports) on any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder, accessed through the session's Hadoop configuration.

    Files are write-once: no method overwrites an existing file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, child: str) -> "Location":
        return Location(self.spark, f"{self.path}/{child}")

    def __str__(self) -> str:
        return self.path

    def handles(self):
        """Return the Hadoop `FileSystem` and `Path` for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def qualified(self) -> str:
        """Return the absolute path with its scheme, valid from any working directory."""
        fs, path = self.handles()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self.handles()
        return fs.exists(path)

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths under this folder that match a glob pattern."""
        fs, path = (self / pattern).handles()
        return [status.getPath().toString() for status in fs.globStatus(path) or ()]

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        fs, path = self.handles()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        fs, path = self.handles()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def read_text(self) -> str:
        fs, path = self.handles()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def write_bytes(self, content: bytes) -> None:
        """Create the file atomically by writing to a temporary file and renaming it."""
        folder, slash, name = self.path.rpartition("/")
        temp_file = Location(self.spark, f"{folder}{slash}_{uuid.uuid4().hex}-{name}")
        fs, path = temp_file.handles()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.rename(self)

    def rename(self, target: "Location") -> None:
        """Rename this file or folder to `target`, which must not already exist."""
        fs, path = self.handles()
        _, new_path = target.handles()
        if fs.exists(new_path):
            raise FileExistsError(target.path)
        fs.mkdirs(new_path.getParent())
        if not fs.rename(path, new_path):
            raise OSError(f"could not rename {self} to {target}")
