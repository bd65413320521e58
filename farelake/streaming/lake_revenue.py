"""Incremental revenue aggregation as files land in the lake."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.money import safe_divide
from farelake.functions.times import month_start
from farelake.storage import Storage
from farelake.streaming.jobs import RunningTotals

_SUM_COLUMNS = ("trips", "revenue", "distance", "measured")


class LakeRevenue(RunningTotals):
    """Aggregate trips, revenue and mean distance from ``Lake.stream_united`` by zone, month and service.

    Each file is counted once, and late trips update their pickup month. Totals are partitioned by source lake
    partition, and ``witness`` stores the path of one of its files to detect reloads. A reload replaces every file
    in the partition, so if that path no longer exists, the partition's totals are rebuilt from the new files.
    """

    partition_by = ("lake_month",)
    keys = ("revenue_zone", "revenue_month", "service_type")
    measures = {**dict.fromkeys(_SUM_COLUMNS, F.sum), "witness": F.max}

    def rows(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            F.col("pulocationid").alias("revenue_zone"),
            month_start("pickup_datetime").alias("revenue_month"),
            F.col("source_taxi").alias("service_type"),
            F.concat_ws("-", "source_taxi", "source_year", "source_month").alias(
                "lake_month"
            ),
            F.lit(1).alias("trips"),
            F.col("total_amount").alias("revenue"),
            F.col("trip_distance").alias("distance"),
            F.col("trip_distance").isNotNull().cast("int").alias("measured"),
            F.col("file_path").alias("witness"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        storage = Storage(self.spark)
        tracked_files = (
            self.stored().groupBy("lake_month").agg(F.max("witness")).collect()
        )
        stale_partitions = {
            (month,)
            for month, path in tracked_files
            if not storage.exists(unquote(path))
        }
        self.table.rewrite(stale_partitions, lambda df: df.limit(0))
        # Pre-aggregate by file so that max() on the ``witness`` path string does not run over every trip.
        file_totals = batch_df.groupBy(*self.keys, "lake_month", "witness").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        super().store(file_totals, batch_id)

    def result(self) -> DataFrame:
        avg_distance = safe_divide(F.sum("distance"), F.sum("measured")).alias(
            "avg_distance"
        )
        return (
            self.stored()
            .groupBy(*self.keys)
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS[:2]), avg_distance)
        )
