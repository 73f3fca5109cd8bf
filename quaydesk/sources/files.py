"""Directory utilities for any file system Spark supports. These never overwrite or delete data."""

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def path(self) -> str:
        """The fully qualified path, which resolves identically in Spark's catalog and on every executor."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._root)

    def has(self, name: str) -> bool:
        """Return whether the relative path ``name`` exists in the directory."""
        return self._files.exists(self._new_path(self._root, name))

    def size(self, name: str) -> int:
        """Return the size in bytes of the file or directory at the relative path ``name``, or 0 if it is missing."""
        return (
            self._files.getContentSummary(self._new_path(self._root, name)).getLength()
            if self.has(name)
            else 0
        )

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._new_path(self._root, name))) as stream:
            return bytes(stream.readAllBytes())

    def write(self, name: str, content: bytes) -> None:
        """Atomically create a small file."""
        path = self._new_path(self._root, name)
        temp_path = self._new_path(self._root, f".{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(content)
        if self.has(name) or not self._files.rename(temp_path, path):
            raise FileExistsError(f"Another writer has made {self.path}/{name}.")


class VersionedStore:
    """Versioned subdirectories, published atomically through numbered commit log entries in ``_log``.

    Directories are never listed, so old versions add almost no read overhead. Assumes one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._log = Folder(spark, f"{self.path}/_log")

    def newest_first(self) -> Iterator[dict]:
        """Yield commit log entries, newest first, each with its version's ``folder`` name and metadata."""
        return (
            json.loads(self._log.read(str(version)))
            for version in range(self._count(), 0, -1)
        )

    def latest(self) -> str | None:
        """Return the path of the latest version, if any."""
        return next(
            (f"{self.path}/{entry['folder']}" for entry in self.newest_first()), None
        )

    @contextmanager
    def publishing(self, **metadata) -> Iterator[str]:
        """Yield the path of a new version, and commit it with ``metadata`` if the block exits without an error."""
        version = self._count() + 1
        folder = f"edition={version:010d}-{uuid.uuid4().hex[:8]}"
        yield f"{self.path}/{folder}"
        self._log.write(
            str(version), json.dumps({**metadata, "folder": folder}).encode()
        )
        logging.getLogger(__name__).info("Published %s/%s", self.path, folder)

    def _count(self) -> int:
        upper_bound = 1
        while self._log.has(str(upper_bound)):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound),
                True,
                upper_bound // 2 + 1,
                key=lambda n: not self._log.has(str(n)),
            )
            - 1
        )
