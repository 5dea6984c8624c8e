"""File operations through the Hadoop FileSystem API, supporting any path that Spark can read."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(self._conf)

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def name(self) -> str:
        return self._path.getName()

    def beside(self, relative_path: str) -> "Location":
        """Resolve `relative_path` against this location's parent directory."""
        parent = self._fs.makeQualified(self._path).getParent().toString()
        return Location(self._spark, f"{parent}/{relative_path}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the total size of this file or directory in bytes, or 0 if it does not exist."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def entry_names(self) -> list[str]:
        """List the names of non-hidden direct children. Calls the JVM per entry, so use only on small directories."""
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return [name for name in names if not name.startswith(("_", "."))]

    def n_entries(self) -> int:
        """Count the entries in this directory. Much cheaper than fetching their names."""
        return len(self._fs.listStatus(self._path)) if self.exists() else 0

    def move_to(self, target: "Location") -> None:
        """Rename to `target`, which must not exist yet."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def create(self, content: bytes = b"") -> None:
        """Create a small file. Creating an empty file is atomic, even on object stores."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_temporary(self) -> None:
        """Create a new directory at this path that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(str(self))
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    @contextmanager
    def lines(self, encoding: str) -> Iterator[Iterator[str]]:
        """Yield a line iterator over a plain or compressed text file. Intended for reading the first few lines."""
        jvm = self._spark._jvm
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._conf
        ).getCodec(self._path)
        stream = self._fs.open(self._path)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            reader = jvm.java.io.BufferedReader(
                jvm.java.io.InputStreamReader(stream, encoding)
            )
            yield iter(reader.readLine, None)
        finally:
            stream.close()
