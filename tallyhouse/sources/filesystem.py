"""Small-file operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system that contains `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of `path`, independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        statuses = self._fs.listStatus(self._path(directory))
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Only use this on directories created by the current run."""
        self._fs.delete(self._path(directory), True)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory. Raises `FileExistsError` if `new_path` already exists.

        Check-then-rename is not atomic. It is safe with concurrent writers only if rename never overwrites, as on HDFS.
        """
        if not self._fs.exists(parent := self._path(new_path).getParent()):
            self._fs.mkdirs(parent)
        if self.exists(new_path) or not self._fs.rename(
            self._path(path), self._path(new_path)
        ):
            raise FileExistsError(new_path)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises `FileExistsError` if `path` already exists."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self.rename(temp_path, path)
