"""Path utilities for any file system the session can access. This module never deletes or moves files."""

from __future__ import annotations

from copy import copy

from pyspark.sql import SparkSession


class SharedPath:
    """A path on cluster storage, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: object) -> None:
        path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._files.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> SharedPath:
        child = copy(self)
        child._path = self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def children(self) -> list[str]:
        """Return the sorted names of this directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file if it does not exist."""
        self._files.createNewFile(self._path)
