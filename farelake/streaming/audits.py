"""Data quality audits for the ride topics: framing errors, suspicious values and late data."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.times import epoch_millis, window_start
from farelake.operators.frames import cached
from farelake.operators.ordered import exact_percentiles, with_preceding_max
from farelake.sources.tables import read_table, stream_table
from farelake.storage import materialize, scratch_folder, new_scratch_path
from farelake.streaming import avro
from farelake.streaming.jobs import AppendJob
from farelake.streaming.rides import (
    AVRO_SCHEMAS,
    parse_rides,
    warning_counts,
    warning_flags,
)
from farelake.streaming.windows import WINDOW_MINUTES

log = logging.getLogger(__name__)

WATERMARK_DELAYS_SECONDS = (5, 60, 600, 3600)


class RideWarnings(AppendJob):
    """Add data quality warning flags to every valid ride. No ride is dropped or altered."""

    def rows(self, stream: DataFrame) -> DataFrame:
        rides = self.rides(stream, ["message_id"]).select(
            "message_id", "trip_distance", "total_amount"
        )
        return rides.withColumns(warning_flags())

    def counts(self) -> dict[str, int]:
        """Return the cumulative count of each warning type."""
        return self.result().agg(*warning_counts()).first().asDict()


def summarize_frames(messages: DataFrame) -> DataFrame:
    """Aggregate message count, body bytes and first/last arrival by framing status and schema id, without decoding."""
    return (
        avro.split_frames(messages, list(AVRO_SCHEMAS))
        .groupBy("status", "schema_id")
        .agg(
            F.count("*").alias("messages"),
            F.sum(F.length("body")).alias("body_bytes"),
            F.min("produced_at").alias("first_seen"),
            F.max("produced_at").alias("last_seen"),
        )
    )


def measure_lateness(
    messages: DataFrame, watermark_delays: Sequence[int] = WATERMARK_DELAYS_SECONDS
) -> DataFrame:
    """Count the rides that arrive behind the watermark, and those it would drop, per shard and watermark delay.

    A ride's watermark is the maximum pickup time of the preceding messages in its shard, minus the delay.
    """
    order_cols = ["produced_at", "message_id"]
    rides = parse_rides(messages, ["shard", *order_cols]).select(
        "shard", *order_cols, "pickup_ms", "total_amount"
    )
    with scratch_folder(messages.sparkSession, "lateness") as scratch_dir, cached(
        rides
    ):
        ordered_df = with_preceding_max(
            rides, ["shard"], order_cols, "pickup_ms", "latest", scratch_dir
        )
        return materialize(_count_late_rides(ordered_df, watermark_delays), "lateness")


def _count_late_rides(
    ordered_df: DataFrame, watermark_delays: Sequence[int]
) -> DataFrame:
    pickup_ms = F.col("pickup_ms")
    window_ms = F.lit(WINDOW_MINUTES * 60_000)
    watermark = F.try_subtract("latest", F.col("delay_seconds").cast("bigint") * 1000)
    is_dropped = (
        F.try_add(pickup_ms, window_ms - F.pmod(pickup_ms, window_ms)) <= watermark
    )
    return (
        ordered_df.withColumn("delay_seconds", F.explode(F.lit(list(watermark_delays))))
        .groupBy("shard", "delay_seconds")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(pickup_ms < watermark).alias("behind_watermark"),
            F.count_if(is_dropped).alias("dropped"),
            F.sum(F.when(is_dropped, F.col("total_amount")).otherwise(0.0)).alias(
                "dropped_revenue"
            ),
        )
    )


def compute_hourly_delays(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of the pickup-to-arrival delay, in whole seconds, per arrival hour."""
    # Subtract seconds and milliseconds separately so that extreme pickup times cannot overflow.
    delay_expr = "(arrival div 1000) - (pickup_ms div 1000) + floor((arrival % 1000 - pickup_ms % 1000) / 1000)"
    delays = (
        parse_rides(messages, ["produced_at"])
        .withColumn("arrival", epoch_millis("produced_at"))
        .select(
            window_start(F.col("arrival"), 60).alias("arrival_hour"),
            F.expr(delay_expr).alias("seconds"),
        )
    )
    quantiles = {
        f"p{percent}_seconds": Fraction(percent, 100) for percent in (50, 95, 99)
    }
    return exact_percentiles(delays, ["arrival_hour"], "seconds", quantiles, "messages")


def ride_quality_warnings(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the recorded JSON topic, flag suspicious amounts and distances, and log the warning counts."""
    job = RideWarnings(spark, new_scratch_path(spark, "ride_warnings"))
    job.catch_up(stream_table(spark, tables, "ride_json_messages"))
    log.warning("ride warnings: %s", job.counts())
    return job.result()


def avro_frame_census(spark: SparkSession, tables: str) -> DataFrame:
    """Count the messages and bytes of the recorded Avro topic by schema id and framing status."""
    return summarize_frames(read_table(spark, tables, "ride_avro_messages"))


def late_message_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rides in the recorded JSON topic that each candidate watermark delay would drop."""
    return measure_lateness(read_table(spark, tables, "ride_json_messages"))


def message_delay_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute hourly percentiles of the pickup-to-arrival delay for the recorded JSON topic."""
    return compute_hourly_delays(read_table(spark, tables, "ride_json_messages"))
