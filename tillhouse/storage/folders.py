"""Utilities for directories and small JSON metadata files on any Hadoop-compatible file system."""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock
from uuid import uuid4

from pyspark.sql import SparkSession

_rename_lock = Lock()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


class Folder:
    """A local, HDFS or object store path, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, as required by the catalog."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._files.getFileStatus(self._path).getModificationTime()

    def fingerprint(self) -> str:
        """Return a fingerprint for detecting source changes without reading the data. Added files change the size."""
        return f"{self.uri()} {self.size()} {self.modified()}"

    def some_data_file(self) -> "Folder":
        """Return any data file at or under this path that Spark would read, or this path if there is none."""
        files = self._files.listFiles(self._path, True)
        while files.hasNext():
            path = files.next().getPath().toString()
            if not re.search("/[_.]", path.removeprefix(self.uri())):
                return Folder(self.spark, path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def create_temporary(self) -> None:
        """Create the directory, which must not already exist, and mark it for deletion on application exit."""
        if self.exists() or not self._files.mkdirs(self._path):
            raise FileExistsError(self.path)
        self._files.deleteOnExit(self._path)

    def remove_temporary(self) -> None:
        """Delete the directory immediately if this application created it with ``create_temporary``."""
        if self._files.cancelDeleteOnExit(self._path):
            self._files.delete(self._path, True)

    @contextmanager
    def becoming(self, destination: "Folder") -> Iterator["Folder"]:
        """Create and yield this staging directory. Rename it to ``destination`` on success, or delete it on failure."""
        self.create_temporary()
        try:
            yield self
            self.rename(destination)
        finally:
            self.remove_temporary()

    def read_record(self, name: str) -> dict:
        stream = self._files.open((self / name)._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def add_record(self, name: str, record: dict) -> None:
        """Create a JSON record atomically by writing a hidden temporary file and renaming it."""
        temp_file = self / f".{uuid4().hex}"
        destination = self / name
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        temp_file.rename(destination)

    def rename(self, destination: "Folder") -> None:
        """Move the file or directory to ``destination``, which must not already exist."""
        with _rename_lock:
            if destination.exists() or not self._files.rename(
                self._path, destination._path
            ):
                raise FileExistsError(f"another run has written {destination.path}")


class CommitLog:
    """An append-only log of JSON records in one directory, numbered sequentially from 1."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self._known = 0

    def __len__(self) -> int:
        step = 1
        while step:
            if (self.folder / self._name(self._known + step)).exists():
                self._known += step
                step *= 2
            else:
                step //= 2
        return self._known

    def read(self, version: int) -> dict:
        return self.folder.read_record(self._name(version))

    def add(self, version: int, record: dict) -> None:
        self.folder.add_record(self._name(version), record)

    def append(self, build_record: Callable[[int], dict]) -> int:
        """Append a record and return its version number, retrying if a concurrent writer commits that version first."""
        while True:
            version = len(self) + 1
            try:
                self.add(version, build_record(version))
                return version
            except FileExistsError:
                if len(self) < version:
                    raise

    @staticmethod
    def _name(version: int) -> str:
        return f"{version:08d}.json"
