"""Ride-level reconciliation of the JSON and Avro topics, for monitoring a migration between the formats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.times import format_hour_partition, millis_between
from farelake.streaming.jobs import RunningTotals
from farelake.streaming.rides import RIDE_COLUMNS, parse_avro_rides, parse_json_rides


def union_topics(json_messages: DataFrame, avro_messages: DataFrame) -> DataFrame:
    """Union the valid rides of both topics for ``TopicReconciliation``, flagging the source with ``is_json``."""
    json_rides = parse_json_rides(json_messages, ["produced_at"]).withColumn(
        "is_json", F.lit(True)
    )
    avro_rides = parse_avro_rides(avro_messages, ["produced_at"]).withColumn(
        "is_json", F.lit(False)
    )
    return json_rides.unionByName(avro_rides)


class TopicReconciliation(RunningTotals):
    """Track each ride's message count per topic and the lag from its first JSON to its first Avro message.

    Counting in a keyed table avoids a stream-stream join, which would have to expire unmatched rows
    and would produce many-to-many matches for duplicates. The table has one row per ride, so each batch
    only appends its own counts, which are merged during periodic compaction and on read.
    """

    partition_by = ("pickup_hour",)
    keys = tuple(RIDE_COLUMNS)
    measures = {
        "json_messages": F.sum,
        "avro_messages": F.sum,
        "first_json": F.min,
        "first_avro": F.min,
    }

    def rows(self, stream: DataFrame) -> DataFrame:
        is_json = F.col("is_json")
        produced_at = F.col("produced_at")
        return stream.select(
            *self.keys,
            format_hour_partition(F.col("pickup_ms")).alias("pickup_hour"),
            is_json.cast("bigint").alias("json_messages"),
            (~is_json).cast("bigint").alias("avro_messages"),
            F.when(is_json, produced_at).alias("first_json"),
            F.when(~is_json, produced_at).alias("first_avro"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(self.stored_form(batch_df), batch_id)
        self.fold_if_due(batch_id, self.stored_form)

    def result(self) -> DataFrame:
        status = (
            F.when(F.col("avro_messages") == 0, "json_only")
            .when(F.col("json_messages") == 0, "avro_only")
            .otherwise("both")
        )
        return self.stored_form(self.stored()).select(
            *self.keys,
            "json_messages",
            "avro_messages",
            status.alias("status"),
            millis_between("first_json", "first_avro").alias("lag_ms"),
        )
