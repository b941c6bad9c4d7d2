"""Path listing and small-file I/O on any file system that Spark can access."""

from __future__ import annotations

import re
from contextlib import closing

from pyspark.sql import SparkSession

# Backup location for files that a job replaces. Readers skip names that begin with an underscore.
BACKUP_SUFFIX = "_earlier"


class FileSystem:
    """Hadoop FileSystem wrapper for paths under ``root``, using the session's credentials.

    PySpark has no public API for this, so the calls into the JVM are confined to this class.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(hadoop_conf)

    def qualified_root(self) -> str:
        """Return the root as a fully qualified URI that resolves identically in any session."""
        return self._system.makeQualified(self._path(self._root)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern relative to the root."""
        escaped_root = re.sub(r"([*?\[\]{}])", r"\\\1", self._root)
        matches = self._system.globStatus(self._path(f"{escaped_root}/{pattern}")) or []
        depth = pattern.count("/") + 1
        paths = [matches[index].getPath().toString() for index in range(len(matches))]
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(f"{self._root}/{path}"))

    def move(self, source_path: str, target_path: str) -> None:
        """Move a file or directory, failing if the target exists."""
        source, target = (
            self._path(f"{self._root}/{path}") for path in (source_path, target_path)
        )
        self._system.mkdirs(target.getParent())
        if self.exists(target_path) or not self._system.rename(source, target):
            raise OSError(f"cannot move {source_path} to {target_path} in {self._root}")

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(f"{self._root}/{path}"))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a file, failing if it exists."""
        overwrite = False
        with closing(
            self._system.create(self._path(f"{self._root}/{path}"), overwrite)
        ) as stream:
            stream.write(text.encode())

    def remove_folder(self, path: str) -> None:
        recursive = True
        self._system.delete(self._path(f"{self._root}/{path}"), recursive)
