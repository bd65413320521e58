"""Streaming jobs that aggregate rides over pickup-time windows. Each accepts a JSON or an Avro topic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.money import (
    to_exact_decimal,
    null_propagating_sum,
    exact_sum,
    round_to_cents,
)
from farelake.functions.times import (
    MIN_EPOCH_MILLIS,
    MAX_EPOCH_MILLIS,
    from_epoch_millis,
    window_start,
)
from farelake.operators.frames import cached
from farelake.operators.lookup import join_dimension
from farelake.sources.database import Database
from farelake.sources.tables import read_table, stream_table
from farelake.storage import new_scratch_path
from farelake.streaming.jobs import AppendJob, UpsertJob, RunningTotals, StreamJob
from farelake.streaming.rides import parse_rides

WINDOW_MINUTES = 10
WATERMARK_SECONDS = 5

WINDOW_KEY = ("window_start", "pulocationid")

# Spark's initial watermark is the Unix epoch, which would make every pre-1970 ride late. Event time is therefore
# shifted forward by exactly 2000 years; the offset is only visible in query progress reports.
_EVENT_TIME_OFFSET_MS = 730_485 * 86_400_000


def _window_start(minutes: int = WINDOW_MINUTES) -> Column:
    return window_start(F.col("pickup_ms"), minutes).alias("window_start")


def _with_day_column(df: DataFrame, time_column: str = "window_start") -> DataFrame:
    return df.withColumn("day", F.col(time_column).cast("date"))


def _single_trip_measures() -> list[Column]:
    """Return a single ride's contribution to ``num_trips`` and ``total_revenue``."""
    return [F.lit(1).alias("num_trips"), F.col("total_amount").alias("total_revenue")]


class _WatermarkedWindows(StreamJob):
    """Trip count, mean distance and revenue per location and window, with a five-second watermark delay.

    State for open windows is stored in the checkpoint. A message is dropped if the watermark has passed its window
    or its pickup time is outside the years 1 to 9999. Both cases are counted; ``AuditedWindows`` also stores them.
    """

    partition_by = ("day",)

    def rows(self, stream: DataFrame) -> DataFrame:
        pickup_ms = F.col("pickup_ms")
        event_time = F.timestamp_millis(pickup_ms + _EVENT_TIME_OFFSET_MS)
        return _with_day_column(
            self.rides(stream)
            .withColumn(
                "event_time",
                F.when(
                    pickup_ms.between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS), event_time
                ),
            )
            .observe(
                "undated", F.count_if(F.col("event_time").isNull()).alias("bad_time")
            )
            .withWatermark("event_time", f"{WATERMARK_SECONDS} seconds")
            .groupBy(
                F.window("event_time", f"{WINDOW_MINUTES} minutes"),
                "pickup_location_id",
            )
            .agg(
                F.count("*").alias("num_trips"),
                F.avg("trip_distance").alias("avg_distance"),
                F.sum("total_amount").alias("total_revenue"),
            )
            .withColumn(
                "window",
                from_epoch_millis(
                    F.unix_millis("window.start") - _EVENT_TIME_OFFSET_MS
                ),
            )
            .withColumnsRenamed(
                {"window": "window_start", "pickup_location_id": "pulocationid"}
            )
        )


class TripWindows(_WatermarkedWindows, UpsertJob):
    """Upsert the watermarked windows changed by each micro-batch, including open ones, into a keyed table."""

    output_mode = "update"

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, WINDOW_KEY, batch_id)


class MirroredTripWindows(TripWindows):
    """``TripWindows`` that also upserts each micro-batch into a database table for dashboards."""

    def __init__(
        self, spark: SparkSession, folder: str, database: Database, table: str
    ):
        super().__init__(spark, folder)
        self.database = database
        self.mirror = table

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write to the database first. Batches contain full totals, so the upsert is idempotent on retry."""
        updates = batch.drop(*self.partition_by)
        staging_table = f"{self.mirror}_staging"
        with cached(batch):
            self.database.create_table(self.mirror, updates, indexes=["window_start"])
            self.database.create_table(staging_table, updates)
            self.database.refill(updates, staging_table)
            self.database.upsert(
                self.mirror, staging_table, WINDOW_KEY, updates.columns
            )
            super().store(batch, batch_id)


class ClosedWindows(_WatermarkedWindows, AppendJob):
    """Append each window's final aggregates once, after the watermark passes the window's end."""


class UpdatingWindows(RunningTotals):
    """Ten-minute totals per location that are also updated by late-arriving rides."""

    partition_by = ("day",)
    keys = WINDOW_KEY
    measures = {"num_trips": F.sum, "total_revenue": F.sum, "trip_distance": F.sum}

    def rows(self, stream: DataFrame) -> DataFrame:
        location = F.col("pickup_location_id").alias("pulocationid")
        return _with_day_column(
            self.rides(stream).select(
                _window_start(), location, *_single_trip_measures(), "trip_distance"
            )
        )

    def result(self) -> DataFrame:
        avg_distance = (F.col("trip_distance") / F.col("num_trips")).alias(
            "avg_distance"
        )
        return (
            super()
            .result()
            .select(*self.keys, "num_trips", avg_distance, "total_revenue")
        )


class SlidingDemand(RunningTotals):
    """Demand per location over a 30-minute sliding window with a ten-minute slide."""

    span_minutes = 30
    partition_by = ("day",)
    keys = ("window_start", "window_end", "pickup_location_id")
    measures = {"num_trips": F.sum, "total_revenue": F.sum}

    def rows(self, stream: DataFrame) -> DataFrame:
        offsets = F.explode(
            F.lit(list(range(0, self.span_minutes, WINDOW_MINUTES)))
        ).alias("back")
        latest_start = F.col("window_start")
        offset_minutes = F.col("back")
        windowed_rides = self.rides(stream).select(
            _window_start(), "pickup_location_id", *_single_trip_measures()
        )
        bounds = {
            "window_start": F.timestamp_add("MINUTE", -offset_minutes, latest_start),
            "window_end": F.timestamp_add(
                "MINUTE", self.span_minutes - offset_minutes, latest_start
            ),
        }
        return _with_day_column(windowed_rides.select("*", offsets).withColumns(bounds))


class BoroughRevenue(RunningTotals):
    """Hourly trip count, cross-borough trip count and revenue per pickup borough."""

    partition_by = ("day",)
    keys = ("hour_start", "pickup_borough")
    measures = {"num_trips": F.sum, "leaving_trips": F.sum, "total_revenue": F.sum}

    def __init__(self, spark: SparkSession, folder: str, zones: DataFrame):
        super().__init__(spark, folder)
        self.zones = zones

    def rows(self, stream: DataFrame) -> DataFrame:
        rides = self.rides(stream)
        for prefix, borough_column in (
            ("pickup", "origin"),
            ("dropoff", "destination"),
        ):
            rides = join_dimension(
                rides,
                f"{prefix}_location_id",
                self.zones,
                "location_id",
                {"borough": borough_column},
            )
        cross_borough_flag = F.when(
            F.col("origin") != F.col("destination"), 1
        ).otherwise(0)
        hourly_rides = rides.select(
            _window_start(60).alias("hour_start"),
            F.coalesce("origin", F.lit("Unknown")).alias("pickup_borough"),
            cross_borough_flag.alias("leaving_trips"),
            *_single_trip_measures(),
        )
        return _with_day_column(hourly_rides, "hour_start")


class PickupSessions(RunningTotals):
    """Sessionize each location's pickups using a ten-minute inactivity gap.

    Rides in the same ten-minute window always belong to the same session, so the table stores one row per location
    and window, and sessions are derived from adjacent windows on read. A late ride that merges two sessions needs
    no special handling, and the state per window is the same size however busy the location is.
    """

    gap_minutes = 10
    partition_by = ("day",)
    keys = ("pickup_location_id", "window_start")
    measures = {
        "first_ms": F.min,
        "last_ms": F.max,
        "num_trips": F.sum,
        "total_revenue": F.sum,
    }

    def rows(self, stream: DataFrame) -> DataFrame:
        pickup_bounds = (
            F.col("pickup_ms").alias(name) for name in ("first_ms", "last_ms")
        )
        window = _window_start(self.gap_minutes)
        return _with_day_column(
            self.rides(stream).select(
                "pickup_location_id", window, *pickup_bounds, *_single_trip_measures()
            )
        )

    def result(self) -> DataFrame:
        window_spec = Window.partitionBy("pickup_location_id").orderBy("first_ms")
        session_expiry_ms = F.try_add(
            F.lag("last_ms").over(window_spec), F.lit(self.gap_minutes * 60_000)
        )
        return (
            self.table.read()
            .withColumn("starts_spell", F.col("first_ms") > session_expiry_ms)
            .withColumn("spell", F.count_if("starts_spell").over(window_spec))
            .groupBy("pickup_location_id", "spell")
            .agg(
                from_epoch_millis(F.min("first_ms")).alias("first_pickup"),
                from_epoch_millis(F.max("last_ms")).alias("last_pickup"),
                F.sum("num_trips").alias("num_trips"),
                F.sum("total_revenue").alias("total_revenue"),
            )
            .drop("spell")
        )


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Roll a window table up to active locations, trips and revenue per window, sorted by window start."""
    return (
        windows.groupBy("window_start")
        .agg(
            F.count("*").alias("locations"),
            F.sum("num_trips").alias("total_trips"),
            round_to_cents(
                null_propagating_sum(to_exact_decimal(F.col("total_revenue")))
            ).alias("revenue"),
        )
        .orderBy("window_start")
    )


def reconcile_with_archive(windows: DataFrame, archived: DataFrame) -> DataFrame:
    """Join per-window trip counts and revenue from the Avro archive and a window table. The totals should match."""
    start = window_start(F.col("tpep_pickup_datetime"), WINDOW_MINUTES).alias(
        "window_start"
    )
    archive_totals = archived.groupBy(start).agg(
        F.count("*").alias("archived_trips"),
        F.sum("total_amount").alias("archived_revenue"),
    )
    window_totals = windows.groupBy("window_start").agg(
        F.sum("num_trips").alias("window_trips"),
        F.sum("total_revenue").alias("window_revenue"),
    )
    return archive_totals.join(window_totals, "window_start", "full")


def window_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize the recorded JSON topic with one row per ten-minute window, including late messages."""
    rides = parse_rides(read_table(spark, tables, "ride_json_messages"))
    windows = rides.groupBy(_window_start(), "pickup_location_id").agg(
        F.count("*").alias("num_trips"),
        exact_sum("total_amount").alias("total_revenue"),
    )
    return summarize_windows(windows)


def stream_closed_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the recorded JSON topic and return the ten-minute windows closed by the watermark."""
    job = ClosedWindows(spark, new_scratch_path(spark, "closed_windows"))
    job.catch_up(stream_table(spark, tables, "ride_json_messages"))
    return job.result()
