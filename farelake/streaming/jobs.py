"""Base classes for streaming jobs, providing checkpointing and exactly-once sinks.

Append-only jobs use Spark's Parquet sink. Jobs that upsert by key write to a versioned table.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from farelake.operators.frames import rebalance_for_write
from farelake.sinks.versioned import VersionedTable
from farelake.storage import Storage
from farelake.streaming.rides import AVRO_SCHEMAS, parse_rides

log = logging.getLogger(__name__)

LIVE_INTERVAL = "10 seconds"

# Compaction interval. Tables that add folders with every batch are compacted to one folder per partition.
BATCHES_PER_FOLD = 30


def count_skipped_messages(query: StreamingQuery) -> Counter[str]:
    """Count messages skipped in recent batches by reason. ``late`` counts watermark drops after partial aggregation."""
    skipped = Counter()
    for progress in query.recentProgress:
        for metrics in progress.observedMetrics.values():
            skipped += Counter(
                {reason: count or 0 for reason, count in metrics.asDict().items()}
            )
        skipped += Counter(
            late=sum(
                state.numRowsDroppedByWatermark for state in progress.stateOperators
            )
        )
    return skipped


class StreamJob(ABC):
    """A streaming job that writes its output and checkpoint to ``folder``, so a new instance can resume it."""

    partition_by: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Storage(spark).qualify(folder)
        self.schemas: Mapping[int, Mapping] = AVRO_SCHEMAS

    def with_schemas(self, schemas: Mapping[int, Mapping]) -> Self:
        """Decode Avro messages with these schemas instead of the two defaults."""
        self.schemas = schemas
        return self

    def rides(self, stream: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        return parse_rides(stream, keep, self.schemas)

    @abstractmethod
    def rows(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def sink(self, df: DataFrame) -> DataStreamWriter:
        """Return the stream writer for the transformed rows."""

    @abstractmethod
    def stored(self) -> DataFrame:
        """Read the stored rows, including partition columns."""

    def result(self) -> DataFrame:
        """Return the job's current output."""
        return self.stored().drop(*self.partition_by)

    def start(self, stream: DataFrame, live: bool = True) -> StreamingQuery:
        """Start the query with a ten-second trigger if ``live``; otherwise process the available data and stop."""
        trigger = {"processingTime": LIVE_INTERVAL} if live else {"availableNow": True}
        writer = self.sink(self.rows(stream)).option(
            "checkpointLocation", f"{self.folder}/_checkpoint"
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream: DataFrame, live: bool = False) -> Counter[str]:
        """Process data that arrived since the last run, then log and return the skipped message counts."""
        query = self.start(stream, live)
        query.awaitTermination()
        if skipped := count_skipped_messages(query):
            log.warning("%s skipped messages: %s", type(self).__name__, dict(skipped))
        return skipped


class AppendJob(StreamJob):
    """Append rows to a Parquet sink. ``spark.read.parquet(folder)`` returns each row exactly once."""

    _columns: StructType | None = None

    def sink(self, df: DataFrame) -> DataStreamWriter:
        self._columns = df.schema
        return (
            df.writeStream.format("parquet")
            .partitionBy(*self.partition_by)
            .option("path", self.folder)
        )

    def stored(self) -> DataFrame:
        return self.spark.read.load(self.folder, "parquet", self._columns)


class UpsertJob(StreamJob):
    """Merge each micro-batch into a versioned table, which commits the batch id along with the change."""

    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = VersionedTable(spark, folder, self.partition_by)

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``rows`` output to the table."""

    def stored_form(self, batch_df: DataFrame) -> DataFrame:
        """Convert a micro-batch of ``rows`` output to the table's schema."""
        return batch_df

    def sink(self, df: DataFrame) -> DataStreamWriter:
        self.table.create(self.stored_form(df).schema)
        return df.writeStream.outputMode(self.output_mode).foreachBatch(self._handle)

    def stored(self) -> DataFrame:
        return self.table.read()

    def fold_if_due(
        self, batch_id: int, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Every ``BATCHES_PER_FOLD`` batches, compact the partitions that span multiple folders."""
        if (batch_id + 1) % BATCHES_PER_FOLD == 0:
            fragmented = {
                partition
                for partition, num_folders in self.table.partitions().items()
                if num_folders > 1
            }
            self.table.rewrite(
                fragmented,
                lambda df: rebalance_for_write(transform(df), self.partition_by),
            )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.has_applied(batch_id):
            # A replayed batch is not written again, but it must still be evaluated for Spark to commit its state.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            self.store(batch_df, batch_id)


class RunningTotals(UpsertJob):
    """Maintain running sums, minima and maxima by key, including arbitrarily late messages.

    Without a watermark, Spark's state store would retain every key indefinitely. The table holds the state instead:
    each batch is aggregated independently and merged into only the affected partitions.
    """

    keys: ClassVar[tuple[str, ...]]
    measures: ClassVar[Mapping[str, Callable[[str], Column]]]

    def stored_form(self, batch_df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self.measures.items()
        )
        return batch_df.groupBy(*self.keys, *self.partition_by).agg(*agg_exprs)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(
            self.stored_form(batch_df),
            lambda existing, new: self.stored_form(existing.unionByName(new)),
            batch_id,
        )
