"""Result tables with idempotent writes.

A table is a folder of ``batch=N`` subfolders. Each is committed with a single rename and is then
immutable, so an interrupted job leaves no partial writes, and a batch that is replayed
after a restart is detected by its ID and skipped. A table supports one writer at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from servocast.storage.folders import Folder

_BATCH_PREFIX = "batch="

# A restart needs the second-latest snapshot; retain one more to protect in-flight reads.
_SNAPSHOTS_TO_RETAIN = 3


def _batch_name(batch: int) -> str:
    return f"{_BATCH_PREFIX}{batch:010d}"


class _BatchFolders:
    """Base class for reading and writing a table's batch subfolders."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self._format = file_format
        self._options = dict(options or {})

    def batches(self, before: int | None = None) -> Iterator[int]:
        """Yield committed batch IDs, newest first, optionally limited to those below ``before``."""
        for name in self.folder.names_descending(_BATCH_PREFIX):
            batch = int(name.removeprefix(_BATCH_PREFIX))
            if before is None or batch < before:
                yield batch

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 0 for a new table."""
        return next(self.batches(), -1) + 1

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the rows of the given batches."""
        paths = [f"{self.folder.path}/{_batch_name(batch)}" for batch in batch_ids]
        if not paths:
            return self.spark.createDataFrame([], self.schema).limit(0)
        return self.spark.read.load(paths, self._format, self.schema, **self._options)

    def _write(self, df: DataFrame, batch: int) -> None:
        conformed = df.selectExpr(*self.schema.names).to(self.schema)
        with self.folder.commit(_batch_name(batch)) as staging:
            conformed.write.save(staging.path, self._format, **self._options)


class AppendTable(_BatchFolders):
    """An append-only table, such as an archive, a status log or a quarantine.

    Appends never list the table's folder, so they stay cheap in long-running jobs.
    """

    def append(self, df: DataFrame, batch: int | None = None) -> bool:
        """Append ``df`` under the given batch ID or an unused one. Return False if the batch is already committed."""
        if batch is not None and self._has(batch):
            return False
        self._write(df, self._free_batch() if batch is None else batch)
        return True

    def read(self) -> DataFrame:
        """Read all rows of the table."""
        if not self.folder.exists():
            return self.read_batches([])
        return self.spark.read.load(
            self.folder.path,
            self._format,
            self.schema,
            recursiveFileLookup=True,
            **self._options,
        )

    def _has(self, batch: int) -> bool:
        return self.folder.child(_batch_name(batch)).exists()

    def _free_batch(self) -> int:
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound), True, key=lambda batch: not self._has(batch)
        )


class SnapshotTable(_BatchFolders):
    """A table in which each batch is a full snapshot that replaces the previous one.

    Each run expires its own old snapshots and never deletes those written by other runs.
    """

    def replace(self, df: DataFrame, batch: int | None = None) -> bool:
        """Replace the table's contents with ``df``. Return False if the batch is already committed."""
        next_batch = self.next_batch()
        if batch is not None and batch < next_batch:
            return False
        self._write(df, next_batch if batch is None else batch)
        self.folder.expire_own_commits(keep=_SNAPSHOTS_TO_RETAIN)
        return True

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the latest one before the given batch."""
        return self.read_batches(islice(self.batches(before), 1))


class UpsertTable:
    """A merge-on-read table with one row per key. Keys must not be null.

    Each batch writes only changed rows, so its cost doesn't depend on the size of the
    table. Reads merge the changes into the latest snapshot, and every ``compact_every`` batches the
    changes are compacted into a new snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 64,
    ) -> None:
        self.keys = list(keys)
        self._compact_every = compact_every
        self._snapshots = SnapshotTable(spark, f"{path}/snapshots", schema)
        self._changes = AppendTable(
            spark, f"{path}/changes", f"{schema}, _batch long, _removed boolean"
        )

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 0 for a new table."""
        return max(self._snapshots.next_batch(), self._changes.next_batch())

    def upsert(
        self, df: DataFrame, batch: int | None = None, removed: DataFrame | None = None
    ) -> bool:
        """Upsert ``df`` and delete the keys in ``removed`` in one commit. Their keys must not overlap.

        Returns False without evaluating the rows if the batch is already committed.
        """
        next_batch = self.next_batch()
        batch = next_batch if batch is None else batch
        if batch < next_batch:
            return False
        if next_batch == 0:
            return self._snapshots.replace(df, batch)

        changes = df.withColumn("_removed", F.lit(False))
        if removed is not None:
            tombstones = removed.select(*self.keys, F.lit(True).alias("_removed"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.append(changes.withColumn("_batch", F.lit(batch)), batch)
        if len(self._batches_since_snapshot()) >= self._compact_every:
            self._snapshots.replace(self.read(), batch)
            self._changes.folder.expire_own_commits(
                keep=(_SNAPSHOTS_TO_RETAIN - 1) * self._compact_every
            )
        return True

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given batch."""
        snapshot = self._snapshots.read(before)
        batch_ids = self._batches_since_snapshot(before)
        if not batch_ids:
            return snapshot
        latest = changes = self._changes.read_batches(batch_ids)
        if len(batch_ids) > 1:
            latest_row = F.max_by(F.struct("*"), "_batch").alias("row")
            latest = changes.groupBy(*self.keys).agg(latest_row).select("row.*")
        unchanged = snapshot.join(changes, self.keys, "left_anti").selectExpr(
            *snapshot.columns
        )
        return unchanged.union(
            latest.filter(~F.col("_removed")).selectExpr(*snapshot.columns)
        )

    def _batches_since_snapshot(self, before: int | None = None) -> list[int]:
        snapshot_batch = next(self._snapshots.batches(before), -1)
        return list(
            takewhile(
                lambda batch: batch > snapshot_batch, self._changes.batches(before)
            )
        )
