"""Base classes for materializing streams as tables."""

from abc import ABC, abstractmethod
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from boothlog.session import default_settings
from boothlog.sources.datasets import create_empty_df
from boothlog.sources.revisions import KeyedTable, AppendOnlyTable
from boothlog.sources.scratch import scratch_scope
from boothlog.sources.tables import TABLE_SCHEMAS

# Without watermarks, streaming state grows without bound and must be kept off the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable(ABC):
    """A streaming table stored with its checkpoint. Reusing the folder resumes the query."""

    source: ClassVar[str]
    """Name of the stream's source table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.table_path = f"{folder}/table"

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last completed micro-batch."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter: ...

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. ``"1 minute"``), or else ``availableNow``."""
        writer = self._writer(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with default_settings(stream_df.sparkSession, ROCKSDB_STATE_SETTINGS):
            return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all pending input and return the updated table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _no_input(self) -> DataFrame:
        return create_empty_df(self.spark, TABLE_SCHEMAS[self.source])


class UpsertedTable(LiveTable):
    """A live table with one row per key, upserted by each micro-batch."""

    key: ClassVar[tuple[str, ...]]

    @abstractmethod
    def _schema(self) -> StructType: ...

    @cached_property
    def _table(self) -> KeyedTable:
        return KeyedTable(self.spark, self.table_path, self._schema(), self.key)

    def read(self) -> DataFrame:
        return self._table.read()


class AggregatedTable(UpsertedTable):
    """A streaming aggregation. Spark manages the state, and changed groups are upserted."""

    @abstractmethod
    def aggregate(self, df: DataFrame) -> DataFrame:
        """Aggregate the input to one row per key."""

    def _schema(self) -> StructType:
        return self.aggregate(self._no_input()).schema

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = self.aggregate(stream_df).writeStream.outputMode("update")
        return writer.foreachBatch(self._table.upsert)


class RecomputedTable(UpsertedTable):
    """A live table for order-dependent group results that cannot be aggregated incrementally.

    Each micro-batch appends its facts to a history table, and the affected groups are recomputed
    with the batch plan. Unlike a stateful function, that plan can parallelize a single group across
    tasks. Adding facts must never remove a key from the result.
    """

    group: ClassVar[tuple[str, ...]]

    @abstractmethod
    def facts(self, batch_df: DataFrame) -> DataFrame:
        """Extract the facts to persist from a micro-batch."""

    @abstractmethod
    def compute(self, facts_df: DataFrame) -> DataFrame:
        """Compute the output rows for a set of groups from their full fact history."""

    @cached_property
    def _ledger(self) -> AppendOnlyTable:
        schema = self.facts(self._no_input()).schema
        return AppendOnlyTable(self.spark, f"{self.folder}/ledger", schema, self.group)

    def _schema(self) -> StructType:
        return self.compute(create_empty_df(self.spark, self._ledger.row_schema)).schema

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._apply)

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self._ledger.append(self.facts(batch_df), batch_id)
            self._table.upsert(
                self.compute(self._ledger.touched_by(batch_id)), batch_id
            )
