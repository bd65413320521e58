"""Ride-level streaming jobs: Parquet archives, quarantine of invalid messages, and deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.times import from_epoch_millis, format_hour_partition
from farelake.operators.frames import cached
from farelake.streaming import avro
from farelake.streaming.jobs import AppendJob, UpsertJob
from farelake.streaming.rides import (
    RIDE_COLUMNS,
    validate_json_messages,
    parse_json_rides,
)

ARCHIVE_PARTITION_COLUMNS = ("archive_year", "archive_month")

_QUARANTINE_COLUMNS = ("shard", "produced_at", "payload", "reason")


def derive_archive_partitions(epoch_ms: Column | None = None) -> list[Column]:
    """Return UTC year and month partition columns for ``epoch_ms``, defaulting to the batch's processing time."""
    utc_date = from_epoch_millis(
        F.unix_millis(F.current_timestamp()) if epoch_ms is None else epoch_ms
    ).cast("date")
    return [
        F.year(utc_date).alias("archive_year"),
        F.month(utc_date).alias("archive_month"),
    ]


class RideArchive(AppendJob):
    """Base class for Parquet archives partitioned by the UTC year and month of the pickup or processing time."""

    partition_by = ARCHIVE_PARTITION_COLUMNS

    def __init__(
        self, spark: SparkSession, folder: str, by_processing_time: bool = False
    ):
        super().__init__(spark, folder)
        self.by_processing_time = by_processing_time

    def _folder_of(self, pickup_ms: Column) -> list[Column]:
        return derive_archive_partitions(None if self.by_processing_time else pickup_ms)


class JsonRideArchive(RideArchive):
    """Archive the five ride fields of every valid JSON message."""

    def rows(self, stream: DataFrame) -> DataFrame:
        return parse_json_rides(stream, ["message_id"]).select(*self.ride_columns())

    def ride_columns(self) -> list[Column | str]:
        pickup_ms = F.col("pickup_ms")
        return [
            *(
                "message_id",
                "pickup_location_id",
                "dropoff_location_id",
                "trip_distance",
                "total_amount",
            ),
            from_epoch_millis(pickup_ms).alias("pickup_datetime"),
            pickup_ms.alias("pickup_timestamp_ms"),
            *self._folder_of(pickup_ms),
        ]


class QuarantiningRideArchive(JsonRideArchive):
    """Write valid JSON rides to ``output=rides`` and invalid messages, with a reason, to ``output=quarantine``.

    A single sink writes both partitions, so each batch is committed to both outputs together.
    """

    partition_by = ("output", *ARCHIVE_PARTITION_COLUMNS)

    def rows(self, stream: DataFrame) -> DataFrame:
        is_valid = F.col("reason").isNull()
        return (
            validate_json_messages(stream)
            .withColumns({name: F.when(is_valid, F.col(name)) for name in RIDE_COLUMNS})
            .select(
                *(
                    F.when(~is_valid, F.col(name)).alias(name)
                    for name in _QUARANTINE_COLUMNS
                ),
                F.when(is_valid, "rides").otherwise("quarantine").alias("output"),
                *self.ride_columns(),
            )
        )

    def result(self) -> DataFrame:
        return (
            self.stored()
            .filter("output = 'rides'")
            .drop(*_QUARANTINE_COLUMNS, *self.partition_by)
        )

    def dead_letters(self) -> DataFrame:
        return (
            self.stored()
            .filter("output = 'quarantine'")
            .select("message_id", *_QUARANTINE_COLUMNS)
        )


class AvroRideArchive(RideArchive):
    """Archive the full record of every valid Avro message, across all schema versions."""

    def rows(self, stream: DataFrame) -> DataFrame:
        records = avro.decode(stream, self.schemas, keep=["message_id"])
        return records.select("*", *self._folder_of(F.col("tpep_pickup_datetime")))


class DeduplicatedRides(UpsertJob):
    """Deduplicate rides, regardless of how late a duplicate arrives.

    Each batch is compared only against the matching pickup-hour partitions, and only new rides are inserted.
    """

    partition_by = ("pickup_hour",)

    def rows(self, stream: DataFrame) -> DataFrame:
        return self.rides(stream)

    def stored_form(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct().withColumn(
            "pickup_hour", format_hour_partition(F.col("pickup_ms"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.table.insert_unseen(
                self.stored_form(batch_df), list(RIDE_COLUMNS), batch_id
            )
        self.fold_if_due(batch_id)

    def result(self) -> DataFrame:
        rides = (
            super()
            .result()
            .withColumn("pickup_ms", from_epoch_millis(F.col("pickup_ms")))
        )
        return rides.withColumnRenamed("pickup_ms", "pickup_datetime")
