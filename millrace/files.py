"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for ``location``. The JVM object is exposed as ``system``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self.java_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self.system = self.java_path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self.system.exists(self.java_path(path))

    def is_file(self, path: str) -> bool:
        return self.system.isFile(self.java_path(path))

    def mounted_path(self, path: str) -> str | None:
        """Return the local OS path, or None if the path is only accessible through a Hadoop client."""
        uri = self.system.makeQualified(self.java_path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self.system.getContentSummary(self.java_path(path)).getLength()

    def names(self, directory: str, name_regex: str, pattern: str = "*") -> list[str]:
        """List the paths under a directory that match both the glob ``pattern`` and ``name_regex``.

        The listing is fetched from the JVM as a single string to avoid a Py4J call per path.
        """
        statuses = self.system.globStatus(
            self.java_path(f"{escape_glob(directory)}/{pattern}")
        )
        if statuses is None:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return [match[1] for match in re.finditer(rf"/({name_regex})[,}}]", listing)]

    def make_folder(self, path: str) -> None:
        self.system.mkdirs(self.java_path(path))

    def rename(self, source: str, target: str) -> None:
        if not self.system.rename(self.java_path(source), self.java_path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self.system.open(self.java_path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_path, text)
        self.rename(temp_path, path)

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, overwriting any existing content."""
        stream = self.system.create(self.java_path(path), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)
