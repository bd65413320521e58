"""Demand models: zone clustering by hourly pickup profile and a daily forecast per borough."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.operators.dedup import count_by_key
from farelake.session import run_concurrently
from farelake.sources.tables import read_raw_trips, read_zones
from farelake.storage import materialize

MIN_PICKUPS = 20
KMEANS_SEEDS = (1, 2, 3)

RECENT_WEEKS = 8

# Additive smoothing: a pseudocount per weekday that pulls low-volume boroughs toward uniform weekday shares.
WEEKDAY_PRIOR = 20


def build_hourly_profiles(
    trips: DataFrame, min_pickups: int = MIN_PICKUPS
) -> DataFrame:
    """Return ``pickups`` and their 24 hourly shares as ``features`` for locations with at least ``min_pickups``."""
    pickups = trips.selectExpr(
        "pulocationid AS location_id", "hour(pickup_datetime) AS hour"
    ).dropna()
    hourly_shares = F.array(
        *(
            F.expr(f"sum(if(hour = {hour}, copies, 0)) / sum(copies)")
            for hour in range(24)
        )
    )
    return (
        count_by_key(pickups, ["location_id", "hour"])
        .groupBy("location_id")
        .agg(
            F.sum("copies").alias("pickups"),
            array_to_vector(hourly_shares).alias("features"),
        )
        .filter(F.col("pickups") >= min_pickups)
    )


def _fit_best_kmeans(profiles: DataFrame, clusters: int) -> KMeansModel:
    """Fit k-means to convergence for each seed; select by most non-empty clusters, then lowest training cost."""

    def fit_with_seed(seed: int) -> tuple[int, float, KMeansModel]:
        # The block solver fails when there are fewer distinct profiles than clusters.
        model = KMeans(
            k=clusters, seed=seed, initSteps=3, maxIter=300, tol=1e-9, solver="row"
        ).fit(profiles)
        return (
            -sum(size > 0 for size in model.summary.clusterSizes),
            model.summary.trainingCost,
            model,
        )

    return min(
        run_concurrently(profiles.sparkSession, fit_with_seed, KMEANS_SEEDS),
        key=lambda result: result[:2],
    )[2]


def zone_demand_clusters(
    spark: SparkSession, tables: str, clusters: int = 4
) -> DataFrame:
    """Cluster pickup zones by their hourly demand profile."""
    profiles = materialize(
        build_hourly_profiles(read_raw_trips(spark, tables)), "hourly_profiles"
    )
    if profiles.isEmpty():
        return profiles.selectExpr(
            "location_id", "pickups", "0 AS cluster", "0D AS squared_distance"
        )
    model = _fit_best_kmeans(profiles, clusters)
    centroid = F.array(*map(F.lit, model.clusterCenters()))[F.col("prediction")]
    squared_diffs = F.zip_with(
        vector_to_array("features"), centroid, lambda x, y: (x - y) ** 2
    )
    return model.transform(profiles).select(
        "location_id",
        "pickups",
        F.col("prediction").alias("cluster"),
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x).alias(
            "squared_distance"
        ),
    )


def demand_forecast(
    spark: SparkSession,
    tables: str,
    history_start: date = date(2019, 1, 1),
    first_day: date = date(2020, 12, 1),
    last_day: date = date(2020, 12, 31),
) -> DataFrame:
    """Forecast daily pickups per borough from ``first_day`` to ``last_day``, alongside the actual counts.

    The forecast is the borough's mean weekly pickups over the eight weeks before ``first_day``, multiplied by
    the weekday's smoothed share of its full history. Data from ``first_day`` onward does not affect the forecast.
    """
    pickup_date = F.col("pickup_date")
    actual_trips = F.col("actual_trips")
    zones = read_zones(spark, tables).select("location_id", "borough")
    pickups = read_raw_trips(spark, tables).selectExpr(
        "pulocationid AS location_id", "date(pickup_datetime) AS pickup_date"
    )
    daily_counts = (
        count_by_key(
            pickups.filter(pickup_date.between(history_start, last_day)),
            ["location_id", "pickup_date"],
        )
        .join(zones, "location_id")
        .groupBy("borough", "pickup_date")
        .agg(F.sum("copies").alias("actual_trips"))
    )
    dates = F.explode(F.sequence(F.lit(history_start), F.lit(last_day))).alias(
        "pickup_date"
    )
    date_spine = zones.select("borough").distinct().select("borough", dates)

    def historical_trips_since(start: date) -> Column:
        return F.when((pickup_date >= start) & (pickup_date < first_day), actual_trips)

    borough_window = Window.partitionBy("borough")
    weekday_window = Window.partitionBy("borough", F.weekday(pickup_date))
    recent_weekly_avg = 7 * F.avg(
        historical_trips_since(first_day - timedelta(weeks=RECENT_WEEKS))
    ).over(borough_window)
    history_total = F.sum(historical_trips_since(history_start))
    weekday_share = (history_total.over(weekday_window) + WEEKDAY_PRIOR) / (
        history_total.over(borough_window) + 7 * WEEKDAY_PRIOR
    )
    return (
        date_spine.join(daily_counts, ["borough", "pickup_date"], "left")
        .fillna(0, ["actual_trips"])
        .withColumn(
            "forecast_trips", F.coalesce(recent_weekly_avg * weekday_share, F.lit(0.0))
        )
        .filter(pickup_date >= first_day)
    )
