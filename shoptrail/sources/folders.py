"""Directory listings and marker files on any file system that Spark can write to."""

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path_of(self, entry: str) -> str:
        """Return the full path of an entry under this directory."""
        return f"{self.path}/{entry}"

    def uri_of(self, entry: str) -> str:
        """Return the fully qualified URI, for readers unaware of Spark's default file system."""
        return (
            self._files.makeQualified(self._to_path(self.path_of(entry)))
            .toUri()
            .toASCIIString()
        )

    def has(self, entry: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._to_path(self.path_of(entry)))

    def names(self, entry: str = "") -> list[str]:
        """List entry names in this directory or a subdirectory; empty if it does not exist."""
        if not self.has(entry):
            return []
        statuses = self._files.listStatus(self._to_path(self.path_of(entry)))
        return [statuses[index].getPath().getName() for index in range(len(statuses))]

    def size(self, entry: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._files.getContentSummary(
            self._to_path(self.path_of(entry))
        ).getLength()

    def make_folder(self, entry: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._to_path(self.path_of(entry)))

    def make_file(self, entry: str) -> None:
        """Create an empty file if it does not exist."""
        self._files.createNewFile(self._to_path(self.path_of(entry)))
