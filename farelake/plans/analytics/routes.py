"""Route and demand analyses: weekly demand, travel times and flows between zones."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.money import safe_divide
from farelake.functions.times import CALENDAR_START, seconds_between
from farelake.operators.dedup import count_by_key
from farelake.operators.graph import page_rank, shortest_paths
from farelake.operators.ordered import exact_percentiles
from farelake.operators.sizing import summarize
from farelake.plans.warehouse.staging import read_trip_keys
from farelake.sources.tables import read_raw_trips, read_zones
from farelake.storage import materialize

HOURS_PER_WEEK = 168
SECONDS_PER_DAY = 86_400

# Durations outside these bounds come from meter faults.
PLAUSIBLE_DURATION_SECONDS = (60, 10_800)
MIN_TRIPS_PER_LEG = 3


def zone_hourly_demand(spark: SparkSession, tables: str) -> DataFrame:
    """Count staged trips for each zone in the zone table and each hour of the week, zero-filled. Monday is 1."""
    hour_of_week = F.weekday(F.col("pickup_datetime").cast("date")) * 24 + F.hour(
        "pickup_datetime"
    )
    trips = read_trip_keys(spark, tables).filter(F.col("pickup_datetime").isNotNull())
    pickups = trips.select(
        F.col("pickup_location_id").alias("location_id"), hour_of_week.alias("slot")
    )
    zone_hour_grid = read_zones(spark, tables).select(
        "location_id",
        F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias("slot"),
    )
    demand = summarize(
        count_by_key(pickups, ["location_id", "slot"], "trips"), "hourly_demand"
    )
    return (
        zone_hour_grid.join(demand, ["location_id", "slot"], "left")
        .fillna(0, ["trips"])
        .select(
            "location_id",
            F.expr("int(slot div 24) + 1").alias("pickup_weekday"),
            (F.col("slot") % 24).alias("pickup_hour"),
            "trips",
            safe_divide(
                F.col("trips"), F.sum("trips").over(Window.partitionBy("location_id"))
            ).alias("zone_share"),
        )
    )


def route_duration_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the exact median and 90th percentile of staged trip duration for each route."""
    route_keys = ["pickup_location_id", "dropoff_location_id"]
    durations = (
        read_trip_keys(spark, tables)
        .filter(F.col("dropoff_datetime") > F.col("pickup_datetime"))
        .dropna(subset=route_keys)
        .select(
            *route_keys,
            seconds_between("pickup_datetime", "dropoff_datetime").alias("seconds"),
        )
    )
    quantiles = {"p50_seconds": Fraction(1, 2), "p90_seconds": Fraction(9, 10)}
    return summarize(
        exact_percentiles(durations, route_keys, "seconds", quantiles, "trips"),
        "route_durations",
    )


def peak_occupied_cabs(spark: SparkSession, tables: str) -> DataFrame:
    """Return the peak number of concurrent trips per service and day, and the first second it was reached.

    Each staged trip with a positive duration is active over [pickup, dropoff) in whole seconds, and for at
    least one second. Trips are aggregated to net changes per second, so each day sorts at most 86,400 rows,
    and only the daily net change is carried forward.
    """
    pickup_second, dropoff_second = (
        seconds_between(CALENDAR_START, f"{prefix}_datetime")
        for prefix in ("pickup", "dropoff")
    )
    deltas = (
        read_trip_keys(spark, tables)
        .filter(F.col("dropoff_datetime") > F.col("pickup_datetime"))
        .withColumns(
            {
                "since": pickup_second,
                "until": F.greatest(dropoff_second, pickup_second + 1),
            }
        )
        .selectExpr("service_type", "stack(2, since, 1, until, -1) AS (second, change)")
        .withColumn("day", F.expr(f"second div {SECONDS_PER_DAY}"))
    )
    intraday_window = Window.partitionBy("service_type", "day").orderBy("second")
    service_window = Window.partitionBy("service_type").orderBy("day")
    daily_stats = (
        deltas.groupBy("service_type", "day", "second")
        .agg(F.sum(F.sum("change")).over(intraday_window).alias("gain"))
        .groupBy("service_type", "day")
        .agg(
            F.max_by("gain", "second").alias("balance"),
            F.min("second").alias("first_change"),
            F.min(F.struct((-F.col("gain")).alias("loss"), "second")).alias("peak"),
        )
    )
    daily_stats = summarize(daily_stats, "daily_peaks").withColumns(
        {
            "overnight": F.sum("balance").over(service_window),
            "next_day": F.lead("day").over(service_window),
        }
    )
    # The count carried over from the previous day applies until the first change, or all day if there is none.
    midnight_sql = f"each_day * {SECONDS_PER_DAY}"
    peak_sql = f"""CASE WHEN each_day > day THEN (-balance AS loss, {midnight_sql} AS second)
                    WHEN first_change > {midnight_sql} AND peak.loss >= 0 THEN (0L AS loss, {midnight_sql} AS second)
                    ELSE peak END"""
    return (
        daily_stats.withColumn(
            "each_day",
            F.expr("explode(sequence(day, if(overnight > 0, next_day - 1, day)))"),
        )
        .withColumn("peak", F.expr(peak_sql))
        .withColumn(
            "peak_at", F.timestamp_add("SECOND", "peak.second", F.expr(CALENDAR_START))
        )
        .selectExpr(
            "service_type",
            "date(peak_at) AS service_date",
            "overnight - balance - peak.loss AS peak_cabs",
            "peak_at",
        )
        .filter("peak_cabs > 0")
    )


def _build_trip_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Build an edge from ``src`` to ``dst``, with its duration in ``seconds``, for each raw trip with both locations."""
    duration_seconds = seconds_between("pickup_datetime", "dropoff_datetime")
    trips = read_raw_trips(spark, tables).select(
        "pulocationid", "dolocationid", duration_seconds
    )
    return trips.toDF("src", "dst", "seconds").filter(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    )


def zone_flow_rank(spark: SparkSession, tables: str) -> DataFrame:
    """Score zones by trip-weighted PageRank: the long-run distribution of cabs that follow passenger flows."""
    flows = materialize(
        count_by_key(_build_trip_edges(spark, tables), ["src", "dst"], "weight"),
        "zone_flows",
    )
    endpoints = flows.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, pickups, dropoffs)"
    )
    traffic = endpoints.groupBy("node").agg(
        F.sum("pickups").alias("pickups"), F.sum("dropoffs").alias("dropoffs")
    )
    return traffic.join(page_rank(flows), "node").withColumnRenamed(
        "node", "location_id"
    )


def zone_travel_times(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the shortest travel time between zones, using the median durations of frequent routes as edge costs."""
    valid_trips = _build_trip_edges(spark, tables).filter(
        (F.col("src") != F.col("dst"))
        & F.col("seconds").between(*PLAUSIBLE_DURATION_SECONDS)
    )
    medians = exact_percentiles(
        valid_trips, ["src", "dst"], "seconds", {"cost": Fraction(1, 2)}, "trips"
    )
    legs = materialize(
        medians.filter(F.col("trips") >= MIN_TRIPS_PER_LEG).drop("trips"), "zone_legs"
    )
    return (
        shortest_paths(legs)
        .join(legs.withColumnRenamed("cost", "direct"), ["src", "dst"], "left")
        .toDF(
            "from_location_id",
            "to_location_id",
            "travel_seconds",
            "legs",
            "direct_seconds",
        )
    )
