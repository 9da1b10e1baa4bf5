"""File operations on any file system that Spark can write to."""

from __future__ import annotations

import os
from contextlib import suppress
from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """Manage directories and small files through the session's Hadoop FileSystem API.

    An instance can delete only the directories it allocated with ``new_folder``.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._own: set[str] = set()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def names(self, path: str) -> list[str]:
        """The sorted names in a folder; none if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_text(self, path: str) -> str | None:
        """The content of a small file, or None if it does not exist."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path):
            return None
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Encode ``text`` as UTF-8 and write it with ``write_bytes``."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file, raising ``FileExistsError`` if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid4().hex}"
        fs, temp_hadoop_path = self._locate(temp_path)
        stream = fs.create(temp_hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if fs.getUri().getScheme() == "file":
            # Use a hard link: a local rename could overwrite a file another process just created.
            with suppress(OSError):
                os.link(
                    temp_hadoop_path.toUri().getPath(),
                    self._path(path).toUri().getPath(),
                )
                fs.delete(temp_hadoop_path, False)
                return
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        """Create a directory if it does not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def move(self, src: str, dst: str) -> None:
        """Rename a file or directory. The destination must not exist."""
        fs, dst_hadoop_path = self._locate(dst)
        if fs.exists(dst_hadoop_path) or not fs.rename(
            self._path(src), dst_hadoop_path
        ):
            raise FileExistsError(f"{dst} was written by another job")

    def new_folder(self, parent: str) -> str:
        """Allocate a unique directory path under ``parent`` without creating the directory."""
        path = f"{parent}/{uuid4().hex}"
        self._own.add(path)
        return path

    def discard(self, path: str) -> bool:
        """Delete a directory from ``new_folder`` or a direct child of one; ignore other paths."""
        if self._own.isdisjoint({path, path.rpartition("/")[0]}):
            return False
        fs, hadoop_path = self._locate(path)
        return fs.delete(hadoop_path, True)
