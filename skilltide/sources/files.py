"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_HIDDEN_PREFIXES = ("_", ".")
_SEPARATOR = "\0"


class Location:
    """A file or directory on any Hadoop file system, identified by its URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self._spark = spark
        self.uri = uri.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        # Reuse the parent's file system, since resolving it takes several JVM calls.
        child = object.__new__(Location)
        child._spark, child._system = self._spark, self._system
        child.uri, child._path = f"{self.uri}/{name}", self._path.suffix(f"/{name}")
        return child

    @property
    def qualified_uri(self) -> str:
        """The URI with its scheme and absolute path, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def children(self) -> list[str]:
        """List child names, excluding marker and checksum files; empty if the path is missing."""
        if not self.exists():
            return []
        # Fetch all paths as a single string to avoid two JVM calls per entry.
        jvm = self._spark._jvm
        statuses = self._system.listStatus(self._path)
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString(_SEPARATOR)
        )
        names = (path.rpartition("/")[2] for path in joined.split(_SEPARATOR))
        return sorted(
            name for name in names if name and not name.startswith(_HIDDEN_PREFIXES)
        )

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        if not self.exists() and not self._system.mkdirs(self._path):
            raise OSError(f"could not create {self.uri}")

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target`` on the same file system. The target must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def write_bytes(self, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self._spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(content)
        temp_file.move_to(self)

    def write_text(self, text: str) -> None:
        """Write ``text`` as UTF-8 using :meth:`write_bytes`."""
        self.write_bytes(text.encode())

    def read_text(self) -> str:
        """Read a small file as UTF-8 text."""
        with closing(self._system.open(self._path)) as stream:
            return stream.readAllBytes().decode()


class OwnedFolder(Location):
    """A directory created by this run. It is the only kind of location that can be deleted."""

    def __init__(self, spark: SparkSession, uri: str):
        super().__init__(spark, uri)
        if self.exists():
            raise FileExistsError(self.uri)
        self.make_folder()

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._system.delete(self._path, True)
