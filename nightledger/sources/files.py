"""Path utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

import re
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Effectively unlimited: larger than any possible difference between two file modification times.
_MAX_FILE_AGE = f"{2**61}ms"


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader with no file age limit. By default Spark skips files a week older than the newest."""
    return spark.readStream.option("maxFileAge", _MAX_FILE_AGE)


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers do not interpret it as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def has_glob_paths(folder: HadoopPath) -> bool:
    """Return whether the folder's path or any of its entry names contains glob characters.

    Spark adds all of the folder's files to a micro-batch for each glob-like path, which can duplicate rows.
    """
    return any(escape_glob(part) != part for part in (str(folder), *folder.names()))


def require_streamable(folder: HadoopPath) -> None:
    if has_glob_paths(folder):
        raise ValueError(
            f"a stream would repeat rows, since {folder} or a file in it is named with glob characters"
        )


class HadoopPath:
    """A file or folder accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = self._java("org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._files.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's entry names in sorted order, excluding hidden entries that Spark's readers ignore."""
        if not self.exists():
            return []
        # Join the paths in the JVM, since a landing folder can hold too many files for one Py4J call each.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        joined_paths = (
            self._java("scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined_paths.split("\0"))
        return sorted(
            name for name in names if name and not name.startswith((".", "_"))
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``; fails if the target exists."""
        if target.exists():
            raise FileExistsError(f"{target} exists already")
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write a new file; fails if the file exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Like ``create_text``, but atomic: write a temporary file, then rename it."""
        temp_path = HadoopPath(
            self._spark, f"{str(self).rpartition('/')[0]}/.{uuid4().hex}"
        )
        temp_path.create_text(text)
        temp_path.move_to(self)

    def remove(self) -> None:
        """Delete recursively. Use only for folders created by this run."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)

    def _java(self, class_name: str) -> Any:
        return getattr(self._spark._jvm, class_name)
