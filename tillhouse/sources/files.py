"""Small-file access through the Hadoop FileSystem API, to support HDFS and object stores."""

import re
from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def read_first_line(spark: SparkSession, path: str) -> bytes:
    """Read a text file's first non-empty line, with its line ending. Supports compressed files."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_path = hadoop.fs.Path(path)
    codec = hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(file_path)
    raw_stream = file_path.getFileSystem(hadoop_conf).open(file_path)
    with closing(
        codec.createInputStream(raw_stream) if codec else raw_stream
    ) as stream:
        buffer = b""
        while chunk := bytes(stream.readNBytes(4096)):
            buffer = (buffer + chunk).lstrip(b"\r\n")
            if line_match := re.match(rb"[^\r\n]*(\r?\n|\r(?=[^\n]))", buffer):
                return line_match[0]
    return buffer


class Folder:
    """A folder on any Hadoop-compatible file system, resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The normalized, fully qualified URI of the folder."""
        return self._files.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a folder."""
        return self._files.isDirectory(self._root)

    def names(self) -> list[str]:
        """List the entry names, or return an empty list if the folder does not exist."""
        return [entry.getPath().getName() for entry in self._listing()]

    def count(self) -> int:
        """Count the entries. Unlike ``names``, this does not fetch them from the JVM."""
        return len(self._listing())

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._hadoop_path(self._root, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        target_path = self._hadoop_path(self._root, name)
        temp_path = self._hadoop_path(self._root, f".{uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by this run."""
        self._files.delete(self._root, True)

    def _listing(self) -> Sequence:
        return self._files.listStatus(self._root) if self.exists() else ()
