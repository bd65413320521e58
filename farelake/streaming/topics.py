"""File-backed and Kafka topics. Both expose ``message_id``, ``shard``, ``produced_at`` and ``payload`` columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.times import from_epoch_millis
from farelake.sources.tables import MESSAGE_ENVELOPE_SCHEMA
from farelake.storage import Storage

PayloadType = Literal["string", "binary"]

_OFFSET_BITS = 48


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a folder of Parquet files, for replays and for running without a broker."""

    spark: SparkSession
    folder: str
    payload_type: PayloadType

    @property
    def _schema(self) -> str:
        return f"{MESSAGE_ENVELOPE_SCHEMA}, payload {self.payload_type}"

    def read(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(self.folder)

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream the topic from the beginning, reading at most ``batch_limit`` files per micro-batch."""
        Storage(self.spark).make_folder(self.folder)
        limit_options = {"maxFilesPerTrigger": batch_limit} if batch_limit else {}
        return (
            self.spark.readStream.schema(self._schema)
            .options(**limit_options)
            .parquet(self.folder)
        )

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have an ID, shard and arrival time."""
        output_df = messages.select("message_id", "shard", "produced_at", "payload")
        output_df.write.parquet(self.folder, mode="append")

    def publish(self, payloads: DataFrame) -> None:
        """Append one message per ``payload``, assigning IDs above the topic's current maximum."""
        envelope = {
            "message_id": F.monotonically_increasing_id() + self._last_id() + 1,
            "shard": F.spark_partition_id(),
            "produced_at": from_epoch_millis(F.unix_millis(F.current_timestamp())),
        }
        self.append(payloads.withColumns(envelope))

    def _last_id(self) -> int:
        if not Storage(self.spark).exists(self.folder):
            return 0
        return self.read().agg(F.max("message_id")).first()[0] or 0


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka`` package on the classpath."""

    spark: SparkSession
    servers: str
    name: str
    payload_type: PayloadType
    options: Mapping[str, str] = field(default_factory=dict)

    def source_options(self) -> dict[str, str]:
        """Return the Kafka source options. New jobs start at the earliest offset; restarts resume from the checkpoint."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }

    def as_messages(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages, deriving the ID from the partition and offset."""
        shard = F.col("partition")
        return records.select(
            (F.shiftleft(shard.cast("bigint"), _OFFSET_BITS) + F.col("offset")).alias(
                "message_id"
            ),
            shard.alias("shard"),
            from_epoch_millis(F.unix_millis("timestamp")).alias("produced_at"),
            F.col("value").cast(self.payload_type).alias("payload"),
        )

    def read(self) -> DataFrame:
        return self.as_messages(
            self.spark.read.load(format="kafka", **self.source_options())
        )

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Stream the topic from the earliest offset, reading at most ``batch_limit`` messages per micro-batch."""
        limit_options = {"maxOffsetsPerTrigger": batch_limit} if batch_limit else {}
        return self.as_messages(
            self.spark.readStream.load(
                format="kafka", **self.source_options(), **limit_options
            )
        )

    def publish(self, payloads: DataFrame) -> None:
        """Publish one message per ``payload`` with at-least-once delivery."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        payloads.select(F.col("payload").alias("value")).write.save(
            format="kafka", **options
        )


Topic = FolderTopic | KafkaTopic
