"""Small-file I/O on any file system available to the Spark session: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. File names are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI, for readers that resolve paths differently from Spark."""
        return self._files.makeQualified(self._resolve(name)).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def is_file(self, name: str) -> bool:
        return (
            self.exists(name)
            and self._files.getFileStatus(self._resolve(name)).isFile()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths that match a glob pattern, in ascending order."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def relative_paths(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matches(pattern)
        ]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)`` without fetching the others from the JVM."""
        matches = self._matches(pattern)
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        return self.read_bytes(name).decode("utf-8")

    def read_bytes(self, name: str) -> bytes:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        self.write_new_bytes(name, text.encode("utf-8"))

    def write_new_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._resolve(f"{name}.{uuid.uuid4().hex}.draft")
        target_path = self._resolve(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            error_class = (
                FileExistsError if self._files.exists(target_path) else OSError
            )
            raise error_class(f"could not create {self.path(name)}")

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory. The destination must not exist."""
        target_path = self._resolve(new_name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._resolve(name), target_path
        ):
            raise OSError(f"could not move {self.path(name)} to {self.path(new_name)}")

    def remove(self) -> None:
        """Delete the directory recursively. Use only for temporary directories the caller has just created."""
        self._files.delete(self._hadoop_path(self.location), True)

    def _matches(self, pattern: str):
        return self._files.globStatus(self._resolve(pattern)) or []

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))
