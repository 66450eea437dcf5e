"""File operations not covered by the DataFrame API, using Spark's configured Hadoop file system."""

from __future__ import annotations

import posixpath

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Entry names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path)
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._locate("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return posixpath.join(self.path, name)

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def names(self, subfolder: str) -> list[str]:
        """Return a subfolder's entry names in ascending order, or an empty list if it does not exist."""
        return [entry.getPath().getName() for entry in self._entries(subfolder)]

    def last_name(self, subfolder: str) -> str | None:
        """Return the last entry name in sort order, if any, without fetching the others from the JVM."""
        entries = self._entries(subfolder)
        return entries[-1].getPath().getName() if len(entries) else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return stream.readAllBytes().decode("utf-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str, via: str) -> None:
        self.create_bytes(name, text.encode("utf-8"), via)

    def create_bytes(self, name: str, content: bytes, via: str) -> None:
        """Create a file atomically by writing to the temporary file `via` and renaming it."""
        temp_path = self._locate(via)
        target_path = self._locate(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self._fs.mkdirs(target_path.getParent())
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.child(name)} was created by another writer")

    def remove(self, name: str) -> None:
        self._fs.delete(self._locate(name), True)

    def remove_on_exit(self, name: str) -> None:
        """Mark an existing entry for deletion when the application exits."""
        self._fs.deleteOnExit(self._locate(name))

    def _entries(self, subfolder: str) -> JavaArray:
        """List a subfolder with `globStatus`, which sorts by name, unlike `listStatus`."""
        return self._fs.globStatus(self._locate(f"{subfolder}/*"))

    def _locate(self, name: str) -> JavaObject:
        return self._path_class(self.child(name))
