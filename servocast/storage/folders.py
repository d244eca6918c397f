"""File system operations that DataFrame readers and writers don't provide."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop file system and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._own_commits: list[Folder] = []

    def child(self, name: str) -> Folder:
        """Return the entry called ``name`` in this folder."""
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._location)

    def create(self) -> None:
        """Create this folder if it doesn't exist."""
        self._system.mkdirs(self._location)

    def names_descending(self, prefix: str) -> Iterator[str]:
        """Yield entry names starting with ``prefix`` in descending order, fetching each lazily from the JVM."""
        matches = self._system.globStatus(self.child(f"{prefix}*")._location) or []
        for index in reversed(range(len(matches))):
            yield matches[index].getPath().getName()

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._location).getModificationTime()

    def touch(self, modified_at: int) -> None:
        """Set the modification time in epoch milliseconds."""
        self._system.setTimes(self._location, modified_at, -1)

    @contextmanager
    def commit(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging folder to write to, then rename it to ``name``.

        The write is atomic for readers and never overwrites existing data.
        """
        staging = self.child(f"_staging-{uuid.uuid4().hex}")
        yield staging
        target = self.child(name)
        if target.exists():
            raise FileExistsError(f"another writer has committed {target.path}")
        if not self._system.rename(staging._location, target._location):
            raise OSError(f"could not rename {staging.path} to {target.path}")
        self._own_commits.append(target)

    @contextmanager
    def commit_in_place(self) -> Iterator[Folder]:
        """Yield a new, randomly named folder to write to. Readers don't know its path, so no rename is needed."""
        target = self.child(uuid.uuid4().hex)
        yield target
        self._own_commits.append(target)

    def expire_own_commits(self, keep: int) -> None:
        """Delete all but the latest ``keep`` subfolders committed by this instance."""
        while len(self._own_commits) > keep:
            self._system.delete(self._own_commits.pop(0)._location, True)
