"""Shared streaming infrastructure: checkpoints, state store configuration and run modes.

No job sets a watermark, because rows must be counted however late they arrive. State is therefore
never evicted, and is stored in RocksDB rather than on the executor heap.
"""

import contextlib
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from shoptrail.sources.stores import KeyedTable, Version

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


@contextlib.contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. Queries copy them at startup."""
    with _QUERY_START_LOCK:
        unset_keys = [
            key for key in STATE_SETTINGS if spark.conf.get(key, None) is None
        ]
        for key in unset_keys:
            spark.conf.set(key, STATE_SETTINGS[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def batch_label(batch_id: int) -> str:
    """Return a micro-batch's write label. Replays reuse it, which makes the writes idempotent."""
    return f"batch{batch_id}"


def upsert_changes(
    aggregate: DataFrame,
    table: KeyedTable,
    then: Callable[[Version], None] | None = None,
) -> DataStreamWriter:
    """Upsert each micro-batch's updated rows and pass the committed version to ``then``, if set."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        version = table.labelled(batch_label(batch_id))
        if version:
            # The batch is already committed, but must be evaluated to advance Spark's state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            version = table.upsert(batch_df, batch_label(batch_id))
        if then:
            then(version)

    return aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch)


class StreamJob(ABC):
    """Maintains tables under ``path``, resuming from its checkpoints when restarted there."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def writers(self, raw: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's writers for a raw input stream, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the results committed so far."""

    def start(self, raw: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the queries, with a trigger such as ``processingTime="1 minute"``."""
        trigger = trigger or {"processingTime": "0 seconds"}
        checkpoint_dir = f"{self.path}/checkpoints"
        with _state_store_defaults(self.spark):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_dir}/{name}"
                )
                for name, writer in self.writers(raw).items()
            ]

    def catch_up(self, raw: DataFrame) -> DataFrame:
        """Process all data that arrived since the last run, then stop and return the result."""
        queries = self.start(raw, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.result()

    def _keyed_table(self, name: str, schema: StructType, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/{name}", schema, keys)

    def _append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a Parquet file sink writer, whose metadata log guarantees exactly-once output."""
        return df.writeStream.format("parquet").option("path", f"{self.path}/{name}")

    def _appended(self, name: str, schema: StructType) -> DataFrame:
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/{name}")
            .select(*schema.names)
        )
