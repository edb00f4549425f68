"""File and metadata operations on any Spark-accessible file system. No row data is handled here."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyspark.sql import SparkSession


class Folder:
    """A location on a Hadoop-compatible file system, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri = self._fs.makeQualified(path).toString()

    @property
    def arrow_uri(self) -> str:
        """The PyArrow-compatible URI of this folder, for tasks that open files directly."""
        return quote(re.sub(r"^s3[an]:", "s3:", self.uri), safe="/:@")

    def child(self, name: str) -> str:
        """Return the URI of ``name`` within this folder."""
        return f"{self.uri}/{name}"

    def subfolder(self, name: str) -> "Folder":
        return Folder(self._spark, self.child(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def make(self) -> None:
        self._fs.mkdirs(self._path(""))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted names directly under ``subfolder``, or ``[]`` if it does not exist."""
        if not self.exists(subfolder):
            return []
        # Fetch all paths from the JVM as one string to avoid several Py4J round trips per path.
        jvm = self._spark._jvm
        statuses = self._fs.listStatus(self._path(subfolder))
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, without fetching the others."""
        escaped_uri = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        matches = self._fs.globStatus(self._path_class(f"{escaped_uri}/{pattern}"))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. The file must not already exist."""
        temp_path = self._path(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._path(name)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(self.child(name))

    def move(self, name: str, destination: "Folder") -> None:
        """Move an entry to another folder on the same file system. The target must not exist."""
        target_path = destination._path(name)
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(
            self._path(name), target_path
        ):
            raise OSError(f"Cannot move {self.child(name)} to {destination.uri}")

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(name))
        self._fs.deleteOnExit(self._path(name))
        return self.child(name)

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        temp_uri = self.make_temporary(prefix)
        try:
            yield temp_uri
        finally:
            self._fs.delete(self._path_class(temp_uri), True)
            self._fs.cancelDeleteOnExit(self._path_class(temp_uri))

    def _path(self, name: str):
        return self._path_class(self.child(name))


class RunFolder(Folder):
    """A uniquely named subfolder owned by the current run, which can safely delete it."""

    def __init__(self, parent: Folder, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(parent._spark, parent.child(self.name))
        self.make()

    def remove(self) -> None:
        self._fs.delete(self._path(""), True)

    @contextmanager
    def removed_on_error(self) -> Iterator[None]:
        try:
            yield
        except BaseException:
            self.remove()
            raise
