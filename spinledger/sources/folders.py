"""Path helpers for any file system available through the session's Hadoop configuration."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def contains(self, relative_path: str) -> bool:
        """Return whether ``relative_path`` exists under this directory."""
        return self._system.exists(self._path.suffix(f"/{relative_path}"))

    def names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        # Fetch the listing as a single string to avoid two Py4J calls per child.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._path)
        )
        listing = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(paths)
        return [
            path.rpartition("/")[2]
            for path in listing.mkString("\0").split("\0")
            if path
        ]

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path).depth()
