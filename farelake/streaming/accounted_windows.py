"""Ten-minute window aggregation over an Avro topic that quarantines every rejected message for auditing."""

from __future__ import annotations

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.times import epoch_millis, window_start
from farelake.operators.frames import cached
from farelake.sources.tables import MESSAGE_ENVELOPE_SCHEMA
from farelake.storage import Storage
from farelake.streaming import avro
from farelake.streaming.windows import (
    WATERMARK_SECONDS,
    WINDOW_MINUTES,
    UpdatingWindows,
)

log = logging.getLogger(__name__)

_MESSAGE_COLUMNS = ("message_id", "shard", "produced_at", "payload")
_QUARANTINE_SCHEMA = f"""{MESSAGE_ENVELOPE_SCHEMA}, payload binary,
    reason string, schema_id bigint, window_start timestamp_ntz, total_amount double"""


class AuditedWindows(UpdatingWindows):
    """Writes watermarked window aggregates to ``folder/windows`` and rejected messages to ``folder/quarantine``.

    Spark's built-in watermark drops late rows without exposing them, so the watermark is derived from the table
    instead: the maximum pickup time aggregated by previous batches, minus five seconds.
    """

    measures = {**UpdatingWindows.measures, "last_pickup_ms": F.max}

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, f"{folder}/windows")
        self._quarantine = f"{folder}/quarantine"
        Storage(spark).make_folder(self._quarantine)

    def rows(self, stream_df: DataFrame) -> DataFrame:
        fields = [
            "tpep_pickup_datetime",
            "pulocationid",
            "trip_distance",
            "total_amount",
        ]
        start_time = window_start(F.col("tpep_pickup_datetime"), WINDOW_MINUTES)
        return avro.decode_messages(
            stream_df, self.schemas, _MESSAGE_COLUMNS, fields
        ).select(
            *_MESSAGE_COLUMNS,
            F.coalesce("reason", F.when(start_time.isNull(), "bad_time")).alias(
                "reason"
            ),
            "schema_id",
            start_time.alias("window_start"),
            start_time.cast("date").alias("day"),
            F.col("pulocationid").cast("bigint"),
            F.lit(1).alias("num_trips"),
            "trip_distance",
            F.col("total_amount").alias("total_revenue"),
            F.col("tpep_pickup_datetime").alias("last_pickup_ms"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Quarantine rejected messages, then merge the valid rows into the table.

        The quarantine is written first: until the batch is committed, a replay overwrites it with the same rows.
        """
        is_late = epoch_millis("window_start") + WINDOW_MINUTES * 60_000 <= F.lit(
            self._watermark_ms()
        )
        with cached(batch_df):
            flagged_df = batch_df.withColumn(
                "reason", F.coalesce("reason", F.when(is_late, "late"))
            )
            late_amount = F.when(
                F.col("reason") == "late", F.col("total_revenue")
            ).alias("total_amount")
            audit_df = flagged_df.select(
                *_MESSAGE_COLUMNS, "reason", "schema_id", "window_start", late_amount
            )
            rejected_df = audit_df.filter("reason IS NOT NULL").hint("rebalance")
            rejected_df.write.parquet(
                f"{self._quarantine}/batch={batch_id}", mode="overwrite"
            )
            super().store(flagged_df.filter("reason IS NULL"), batch_id)

    def quarantined(self) -> DataFrame:
        """Return the raw rejected messages with their ``reason``, plus the window and amount for late ones."""
        return (
            self.spark.read.schema(_QUARANTINE_SCHEMA)
            .parquet(self._quarantine)
            .drop("batch")
        )

    def reconcile(self, messages_df: DataFrame) -> Counter[str]:
        """Return rejected message counts by reason. Raise unless accepted plus rejected equals the input count."""
        rejected_counts = Counter(
            dict(self.quarantined().groupBy("reason").count().collect())
        )
        accepted_count = self.stored().agg(F.sum("num_trips")).first()[0] or 0
        input_count = messages_df.count()
        log.warning(
            "counted %d of %d messages and skipped %s",
            accepted_count,
            input_count,
            dict(rejected_counts),
        )
        if accepted_count + rejected_counts.total() != input_count:
            raise RuntimeError(
                f"{accepted_count} counted and {rejected_counts.total()} skipped messages do not add up to {input_count}"
            )
        return rejected_counts

    def _watermark_ms(self) -> int | None:
        if not (day_partitions := self.table.partitions()):
            return None
        return (
            self.table.read({max(day_partitions)})
            .agg(F.max("last_pickup_ms"))
            .first()[0]
            - WATERMARK_SECONDS * 1000
        )
