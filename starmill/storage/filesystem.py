"""Basic file operations for any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._made: set[str] = set()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        statuses = self._fs.globStatus(self._entry(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        """Return the size of a file or directory in bytes."""
        return self._fs.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def reserve(self, prefix: str) -> str:
        """Generate a unique name for an entry the caller will write, and track it for cleanup."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._made.add(name)
        return name

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        temp_path = self._entry(self.reserve("_draft"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(self._entry(name)) or not self._fs.rename(
            temp_path, self._entry(name)
        ):
            raise FileExistsError(self.child(name))
        self._made.add(name)

    def discard_own(self, keep: set[str]) -> None:
        """Delete only the entries created through this instance, except those in `keep`."""
        for name in self._made - keep:
            self._fs.delete(self._entry(name), True)
        self._made &= keep

    def _entry(self, name: str):
        return self._new_path(self.child(name))
