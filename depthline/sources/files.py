"""File utilities for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_sequence = getattr(spark._jvm, "scala.Predef").genericWrapArray
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI of the directory."""
        return self._files.makeQualified(self._new_path(self.path)).toString()

    def path_of(self, name: str) -> str:
        """Return the full path of a file or subdirectory."""
        return f"{self.path}/{name}"

    def has_file(self, name: str) -> bool:
        """Return whether ``name`` exists and is a regular file."""
        return self._files.isFile(self._at(name))

    def names_in(self, name: str) -> list[str]:
        """Return a subdirectory's sorted, non-hidden entries, or an empty list if it is missing."""
        directory = self._at(name)
        if not self._files.exists(directory):
            return []
        # Fetch the listing as a single string to avoid several JVM round trips per entry.
        listing = self._as_sequence(
            self._paths_of(self._files.listStatus(directory))
        ).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0"))
        return sorted(
            entry for entry in names if entry and not entry.startswith(("_", "."))
        )

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` instead of overwriting."""
        parent, _, _ = name.rpartition("/")
        temp_path = self._at(f"{parent}/_{uuid.uuid4().hex}")
        target_path = self._at(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(self.path_of(name))

    def _at(self, name: str):
        return self._new_path(self.path_of(name))


class ManagedDirectory(HadoopDirectory):
    """A directory that only allows deleting paths created by this instance."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.made: set[str] = set()

    def create_text(self, name: str, text: str) -> None:
        super().create_text(name, text)
        self.made.add(name)

    def new_name(self, parent: str) -> str:
        """Reserve a unique subdirectory name. This instance owns anything written there."""
        name = f"{parent}/{uuid.uuid4().hex}"
        self.made.add(name)
        return name

    def written_in(self, name: str) -> list[str]:
        """List a subdirectory from :meth:`new_name`, making its entries individually removable."""
        entries = [f"{name}/{entry}" for entry in self.names_in(name)]
        if name in self.made:
            self.made.update(entries)
        return entries

    def remove(self, name: str) -> None:
        """Delete a path created by this instance. Raises ``KeyError`` for any other name."""
        self.made.remove(name)
        self._files.delete(self._at(name), True)
