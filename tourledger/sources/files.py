"""Manage small control files and list data files on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tourledger.sources.tables import Table

DATA_FILES = Table(
    "data_files", {"path": "string", "size_bytes": "bigint", "modified_at": "timestamp"}
)


class Folder:
    """A directory on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.uri: str = self._fs.makeQualified(hadoop_path).toString()

    def _path(self, name: str):
        return self._new_path(f"{self.uri}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry exists. If `name` is omitted, check the directory itself."""
        return self._fs.exists(self._path(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._path(""))

    def file_count(self) -> int:
        """Count the files at or directly under this path, excluding marker and checksum files."""
        return 1 if self.is_file() else len(self._fs.globStatus(self._path("[^_.]*")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last file name matching a glob pattern, or None if nothing matches."""
        statuses = self._fs.globStatus(self._path(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def paths(self, pattern: str) -> list[str]:
        """Return the paths matching a glob pattern, relative to this directory."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-1 - pattern.count("/") :])
            for status in statuses
        ]

    def size_bytes(self) -> int:
        """Return the total size of all files in the directory, or 0 if it doesn't exist."""
        return (
            self._fs.getContentSummary(self._path("")).getLength()
            if self.exists()
            else 0
        )

    def modification_times(self, pattern: str) -> dict[str, float]:
        """Map each name matching a glob pattern to its modification time in epoch seconds."""
        statuses = self._fs.globStatus(self._path(pattern)) or []
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in statuses
        }

    def read_text(self, name: str) -> str:
        """Read the contents of a UTF-8 file."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a UTF-8 file, creating parent directories as needed."""
        stream = self._fs.create(self._path(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str, draft: str) -> None:
        """Create a file atomically by renaming the temp file `draft`. Raise FileExistsError if `name` exists."""
        self.write_text(draft, text)
        if self.exists(name) or not self._fs.rename(
            self._path(draft), self._path(name)
        ):
            raise FileExistsError(f"{self.uri}/{name}")

    def create_marker(self, name: str) -> "Marker":
        """Create an empty marker file and return the only handle for refreshing and removing it."""
        return Marker(self._fs, self._path(name))


class AtomicPointer:
    """A small, atomically updated value. `text` is read when the pointer is opened, and is None if never set.

    Each update writes a new numbered file, so readers never see a partial write, even if a writer crashes.
    Files are bucketed into directories of 1,000, which keeps finding the latest version cheap as they accumulate.
    """

    def __init__(self, folder: Folder, name: str):
        self._folder, self._name = folder, name
        max_bucket = int(folder.last_name(f"{name}/[0-9]*") or 0)
        # Also check the previous bucket: a crashed writer may have left the last one without a committed file.
        latest_files = (
            folder.last_name(f"{name}/{bucket:09}/[0-9]*")
            for bucket in (max_bucket, max_bucket - 1)
            if bucket >= 0
        )
        self._number = int(next(filter(None, latest_files), 0))
        self.text = folder.read_text(self._file(self._number)) if self._number else None

    def _file(self, version: int) -> str:
        return f"{self._name}/{version // 1000:09}/{version:012}"

    def advance(self, text: str) -> None:
        """Commit the next version. Raise FileExistsError if another writer has committed since this one was read."""
        name = self._file(self._number + 1)
        self._folder.publish_text(
            name, text, draft=f"{posixpath.dirname(name)}/draft-{uuid.uuid4().hex}"
        )
        self._number, self.text = self._number + 1, text


class Marker:
    """An empty marker file owned by this process; see `Folder.create_marker`."""

    def __init__(self, file_system, path):
        self._fs = file_system
        self._path = path
        self._fs.create(path, False).close()

    def refresh(self) -> None:
        """Update the modification time by overwriting the file, which also works on object stores."""
        self._fs.create(self._path, True).close()

    def remove(self) -> None:
        """Remove the file."""
        self._fs.delete(self._path, False)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a single small UTF-8 file, such as a report."""
    parent_dir, name = posixpath.split(str(path))
    Folder(spark, parent_dir or ".").write_text(name, text)


def list_data_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Recursively list data files under `paths`, excluding marker and checksum files. Missing paths are skipped."""
    existing_paths = [path for path in paths if Folder(spark, path).exists()]
    if not existing_paths:
        return DATA_FILES.empty(spark)
    listing = spark.read.load(
        existing_paths, format="binaryFile", recursiveFileLookup=True
    )
    return listing.select("path", "length", "modificationTime").toDF(
        *DATA_FILES.columns
    )
