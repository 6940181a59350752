"""Basic file operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a shared disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._system = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()
        self.path = self._system.makeQualified(location).toString()

    def _locate(self, name: str):
        return self._hadoop_path(self._hadoop_path(self.path), name)

    def resolve(self, name: str) -> str:
        """Return the fully qualified path of `name`. A path with a URI scheme is returned unchanged."""
        return name if ":/" in name else f"{self.path}/{name}"

    def names(self, subdir: str = ".") -> list[str]:
        """Return the sorted entry names in `subdir`, or an empty list if it does not exist."""
        location = self._locate(subdir)
        if not self._system.exists(location):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(location)
        )

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write `text` to the file `name`, which must not exist yet."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not exist yet."""
        destination = self._locate(target)
        self._system.mkdirs(destination.getParent())
        if self._system.exists(destination):
            raise FileExistsError(self.resolve(target))
        if not self._system.rename(self._locate(source), destination):
            raise OSError(
                f"Could not move {self.resolve(source)} to {self.resolve(target)}"
            )

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique directory name starting with `prefix`."""
        name = prefix + uuid4().hex
        self._made.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete a directory reserved by this instance. Raise `ValueError` for any other name."""
        if name not in self._made:
            raise ValueError(f"{name} was not made in this run and is left alone")
        self._made.remove(name)
        self._system.delete(self._locate(name), True)
