"""Small-file I/O and directory listings on the file system Spark is configured to use."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A path on a Hadoop-compatible file system, for metadata only. Use Spark for data I/O."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder."""
        return self._files.isFile(self._path)

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder called ``name``."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        hadoop = self._jvm.org.apache.hadoop
        paths = hadoop.fs.FileUtil.stat2Paths(self._files.listStatus(self._path))
        # Fetching one string from the JVM is much faster than a Py4J call per entry.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def write_text(self, name: str, text: str = "") -> None:
        """Create a text file. Fails without overwriting if the file already exists."""
        with closing(self._files.create(self._child(name), False)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def make(self) -> None:
        """Create the folder if the path does not exist."""
        if not self._files.exists(self._path):
            self._files.mkdirs(self._path)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in the folder. Fails if ``new_name`` already exists."""
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"Cannot rename {name} to {new_name} in {self.path}.")

    def _child(self, name: str):
        return self._path.suffix(f"/{name}")


class ScratchFolder(Folder):
    """A uniquely named temporary folder under ``parent``, deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(
            spark, f"{parent.rstrip('/')}/pagetide-scratch-{uuid.uuid4().hex}"
        )
        self.make()
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
