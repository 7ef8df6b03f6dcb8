"""Path utilities backed by the Hadoop FileSystem API."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_collections import JavaArray
from pyspark.sql import DataFrame, SparkSession


class SharedPath:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def absolute(self) -> str:
        """The fully qualified path, including its scheme, for Spark readers and writers."""
        return self._files.makeQualified(self._path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches any file or directory."""
        return bool(self._files.globStatus(self._path))

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._files.listStatus(self._path)
        paths = self._spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return sorted(
            path.rpartition("/")[2] for path in _paths_to_strings(self._spark, paths)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_folder_until_exit(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        self._make_new_folder()
        self._files.deleteOnExit(self._path)

    @contextmanager
    def temporary_folder(self) -> Iterator[None]:
        """Create a new directory that is deleted when the context exits."""
        self._make_new_folder()
        try:
            yield
        finally:
            self._files.delete(self._path, True)

    def make_marker(self, content: str = "") -> None:
        """Create a marker file, failing if another writer has already created it."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content.encode())

    def write_text(self, text: str) -> None:
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move_to(self, target: "SharedPath") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")

    def change_endings(self, old: str, new: str, depth: int) -> None:
        """Replace the suffix `old` with `new` on files `depth` directories below this one."""
        escaped = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.absolute)
        for status in self._files.globStatus(
            self._new_path(f"{escaped}{'/*' * depth}/*{old}")
        ):
            path = status.getPath()
            if not self._files.rename(
                path, self._new_path(str(path).removesuffix(old) + new)
            ):
                raise OSError(f"Could not rename {path}")

    def _make_new_folder(self) -> None:
        """Create the directory, failing if it exists so cleanup never deletes existing data."""
        if self.exists():
            raise FileExistsError(self.absolute)
        self.make_folder()


def input_files(frame: DataFrame) -> list[str]:
    """Return the same paths as `DataFrame.inputFiles`, but faster for large numbers of files."""
    return _paths_to_strings(frame.sparkSession, frame._jdf.inputFiles())


def _paths_to_strings(spark: SparkSession, paths: JavaArray) -> list[str]:
    """Fetch all paths at once. Iterating would take several JVM round trips per path."""
    joined = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return joined.split("\0") if joined else []
