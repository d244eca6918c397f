"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from servocast.sources.topic import StreamSource
from servocast.storage.scratch import materialize
from servocast.storage.tables import AppendTable, UpsertTable

# Keyed state can exceed the heap, so use the RocksDB state store unless the session overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    unset_keys = [
        key for key in _STATE_STORE_DEFAULTS if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, _STATE_STORE_DEFAULTS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


class StreamJob(ABC):
    """A streaming query whose checkpoint and tables share one folder.

    After a failure, Spark replays the last micro-batch with the same batch ID. Every write in
    :meth:`process` is keyed by that ID, which gives exactly-once semantics.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations, including any stateful operators."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Write the results of one micro-batch of the transformed stream."""

    def start(
        self, source: StreamSource, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, triggering every ``interval``, or with ``availableNow`` if none is given."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with _state_store_defaults(self.spark):
            return (
                self.transform(source.read_stream())
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoint")
                .foreachBatch(self.process)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, source: StreamSource) -> None:
        """Process all data currently available in the source, then stop."""
        self.start(source).awaitTermination()

    def origin(self, batch_id: int) -> tuple[str, int]:
        """Return the idempotency key for topic writes: the query ID (stable across restarts) and the batch ID."""
        return (
            self.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        )


class AggregationJob(StreamJob):
    """A streaming aggregation whose changed rows are upserted into ``table``."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, f"{folder}/table", schema, keys)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the groups updated by this micro-batch."""
        if not self.table.upsert(batch, batch_id):
            # The batch is already committed, but the state store only advances if the rows are consumed.
            batch.write.save(format="noop", mode="append")


class EventTimeAggregation(AggregationJob):
    """An aggregation by robot and event time. State is retained indefinitely unless ``lateness`` sets a watermark.

    Rows dropped by the watermark are counted in the ``late`` table, which identifies the groups to backfill.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        time_col: str,
        lateness: str | None,
    ) -> None:
        super().__init__(spark, folder, schema, ["asset_id", time_col])
        self.late = AppendTable(
            spark, f"{folder}/late", f"asset_id long, {time_col} timestamp, missed long"
        )
        self._lateness = lateness

    def aggregate(
        self, df: DataFrame, period: Column, *aggregates: Column
    ) -> DataFrame:
        """Aggregate by robot and a ``period`` derived from ``ts``. With a watermark, also emit each row's keys."""
        if not self._lateness:
            return df.groupBy("asset_id", period).agg(*aggregates)
        groups = (
            df.withWatermark("ts", self._lateness)
            .groupBy("asset_id", period)
            .agg(*aggregates)
        )
        input_keys = df.select("asset_id", period, F.lit(True).alias("arrived"))
        return groups.unionByName(input_keys, allowMissingColumns=True)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the updated groups, and count input rows whose group was not updated as late."""
        groups = batch
        if self._lateness:
            batch = materialize(batch)
            groups = batch.filter("arrived IS NULL")
            input_counts = (
                batch.filter("arrived")
                .groupBy(*self.table.keys)
                .agg(F.count("*").alias("missed"))
            )
            self.late.append(
                input_counts.join(groups, self.table.keys, "left_anti"), batch_id
            )
        super().process(groups, batch_id)
