"""Low-cost monitoring metrics for the raw feeds. Each shuffles only a small partial aggregate per task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import FILE_MONTH_COLUMNS
from farelake.functions.times import month_start
from farelake.operators.dedup import count_by_key
from farelake.sources.tables import read_raw_trips
from farelake.storage import materialize

# The relative rank error of a quantile is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000

# HyperLogLog with 2**15 registers has a standard error of about 0.6%.
SKETCH_BITS = 15

_TRIP_KEY = (
    "vendorid",
    "ratecodeid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
)
_ROUTE_KEY = ("pulocationid", "dolocationid")


def _has_route() -> Column:
    return F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull()


def approx_fare_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of fares per service and pickup month."""
    probabilities = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "fare_amount", list(probabilities.values()), QUANTILE_ACCURACY
    )
    return (
        read_raw_trips(spark, tables)
        .filter(F.col("fare_amount").isNotNull())
        .groupBy("service_type", month_start("pickup_datetime").alias("revenue_month"))
        .agg(
            F.count("*").alias("fares"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )


def approx_distinct_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct trips and routes per monthly file, year and feed by merging monthly HyperLogLog sketches."""
    # xxhash64 skips nulls, so hash the null flags too to distinguish which columns are null.
    trip_hash = F.xxhash64(*_TRIP_KEY, *(F.col(name).isNull() for name in _TRIP_KEY))
    route_hash = F.when(_has_route(), F.xxhash64(*_ROUTE_KEY))
    group_cols = ["service_type", *FILE_MONTH_COLUMNS]
    sketch_inputs = {"est_trips": trip_hash, "est_routes": route_hash}
    return (
        read_raw_trips(spark, tables)
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.hll_sketch_agg(value, SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def approx_busy_routes(
    spark: SparkSession, tables: str, min_share: float = 0.0015
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all trips.

    Route cardinality is low enough for each task to count every route, which is exact and as cheap as a sketch.
    """
    trips = read_raw_trips(spark, tables).filter(_has_route())
    route_counts = materialize(
        count_by_key(trips, _ROUTE_KEY, "est_trips"), "route_counts"
    )
    counts_with_total = route_counts.withColumn(
        "all_trips", route_counts.agg(F.sum("est_trips")).scalar()
    )
    return counts_with_total.filter(
        F.col("est_trips") >= F.col("all_trips") * min_share
    )
