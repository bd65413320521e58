"""Revenue analyses over the staged trips.

Trips are aggregated by their dimension keys before labels are joined, so busy zones cannot skew the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.functions.money import (
    null_propagating_sum,
    exact_sum,
    safe_divide,
    round_to_cents,
)
from farelake.functions.times import minute_diff_sql, month_start
from farelake.operators.lookup import join_dimension
from farelake.plans.warehouse.marts import UNKNOWN, UNKNOWN_ZONE, join_zone
from farelake.plans.warehouse.staging import read_staged_trips
from farelake.sources.tables import LOOKUPS, read_table, read_zones


def _join_labels(
    df: DataFrame, tables: str, lookup_table: str, output_col: str | None = None
) -> DataFrame:
    key_col, label_col = LOOKUPS[lookup_table]
    labels = read_table(df.sparkSession, tables, lookup_table)
    return join_dimension(
        df, key_col, labels, key_col, {label_col: output_col or label_col}, UNKNOWN
    )


def _monthly_zone_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Total trips and revenue (rounded to cents) by pickup zone name, service and month, skipping null pickup times."""
    by_location = (
        read_staged_trips(spark, tables)
        .filter(F.col("pickup_datetime").isNotNull())
        .groupBy(
            "pickup_location_id",
            "service_type",
            month_start("pickup_datetime").alias("revenue_month"),
        )
        .agg(F.count("*").alias("trips"), exact_sum("total_amount").alias("revenue"))
    )
    revenue = round_to_cents(null_propagating_sum(F.col("revenue")))
    return (
        join_zone(by_location, read_zones(spark, tables), "pickup")
        .fillna(UNKNOWN_ZONE, ["pickup_zone"])
        .groupBy("pickup_zone", "service_type", "revenue_month")
        .agg(F.sum("trips").alias("trips"), revenue.alias("revenue"))
    )


def zone_revenue_trend(spark: SparkSession, tables: str) -> DataFrame:
    """Return each zone's monthly revenue with month-over-month and year-over-year ratios and a year-to-date total."""
    revenue = F.col("revenue")
    year = F.year("revenue_month")
    series_keys = ["pickup_zone", "service_type"]
    series_window = Window.partitionBy(*series_keys).orderBy(
        year * 12 + F.month("revenue_month")
    )
    ytd_window = Window.partitionBy(*series_keys, year).orderBy("revenue_month")
    previous_month_revenue = F.max(revenue).over(series_window.rangeBetween(-1, -1))
    previous_year_revenue = F.max(revenue).over(series_window.rangeBetween(-12, -12))
    return _monthly_zone_totals(spark, tables).select(
        *series_keys,
        "revenue_month",
        "revenue",
        previous_month_revenue.alias("previous_month_revenue"),
        previous_year_revenue.alias("previous_year_revenue"),
        safe_divide(revenue, previous_month_revenue).alias("month_ratio"),
        safe_divide(revenue, previous_year_revenue).alias("year_ratio"),
        round_to_cents(null_propagating_sum(revenue, ytd_window)).alias("year_to_date"),
    )


def top_zones_by_month(spark: SparkSession, tables: str, top: int = 5) -> DataFrame:
    """Return the top pickup zones by revenue for each service and month, with their revenue share."""
    month_window = Window.partitionBy("service_type", "revenue_month")
    ranked = _monthly_zone_totals(spark, tables).select(
        "service_type",
        "revenue_month",
        F.row_number()
        .over(month_window.orderBy(F.desc("revenue"), "pickup_zone"))
        .alias("zone_rank"),
        "pickup_zone",
        "trips",
        "revenue",
        safe_divide(
            F.col("revenue"), null_propagating_sum(F.col("revenue"), month_window)
        ).alias("revenue_share"),
    )
    return ranked.filter(F.col("zone_rank") <= top)


def revenue_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Return revenue subtotals by service, pickup borough and zone, plus a grand total."""
    by_location = (
        read_staged_trips(spark, tables)
        .groupBy("service_type", "pickup_location_id")
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum("tip_amount").alias("tips"),
            F.sum("trip_distance").alias("distance"),
            F.count("trip_distance").alias("measured"),
        )
    )
    rollup_cols = ["service_type", "pickup_borough", "pickup_zone"]
    level_name = F.lit(["zone", "borough", "service", "all"])[
        F.bit_count(F.grouping_id())
    ]
    return (
        join_zone(by_location, read_zones(spark, tables), "pickup")
        .rollup(*rollup_cols)
        .agg(
            level_name.alias("rollup_level"),
            *(F.sum(name).alias(name) for name in ("trips", "revenue", "tips")),
            safe_divide(F.sum("distance"), F.sum("measured")).alias("avg_distance"),
        )
        .select(
            "rollup_level", *rollup_cols, "trips", "revenue", "tips", "avg_distance"
        )
    )


def borough_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Return the borough origin-destination table: trips, revenue, mean duration and share of the origin's trips."""
    duration_minutes = F.expr(minute_diff_sql("pickup_datetime", "dropoff_datetime"))
    by_route = (
        read_staged_trips(spark, tables)
        .groupBy("service_type", "pickup_location_id", "dropoff_location_id")
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum(duration_minutes).alias("minutes"),
            F.count(duration_minutes).alias("timed"),
        )
    )
    zones = read_zones(spark, tables)
    origin_window = Window.partitionBy("service_type", "pickup_borough")
    return (
        join_zone(join_zone(by_route, zones, "pickup"), zones, "dropoff")
        .groupBy("service_type", "pickup_borough", "dropoff_borough")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum("revenue").alias("revenue"),
            safe_divide(F.sum("minutes"), F.sum("timed")).alias("avg_minutes"),
        )
        .withColumn(
            "origin_share",
            safe_divide(F.col("trips"), F.sum("trips").over(origin_window)),
        )
    )


def payment_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return trip share, revenue and tip rate (tips over fares) by service, month and payment method."""
    has_fare_and_tip = (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull()
    by_payment_type = (
        read_staged_trips(spark, tables)
        .groupBy(
            "service_type",
            month_start("pickup_datetime").alias("revenue_month"),
            "payment_type",
        )
        .agg(
            F.count("*").alias("trips"),
            F.sum("total_amount").alias("revenue"),
            F.sum(F.when(has_fare_and_tip, F.col("tip_amount"))).alias("tips"),
            F.sum(F.when(has_fare_and_tip, F.col("fare_amount"))).alias("fares"),
        )
    )
    trip_count = F.sum("trips")
    month_window = Window.partitionBy("service_type", "revenue_month")
    return (
        _join_labels(
            by_payment_type, tables, "payment_type_lookup", "payment_type_description"
        )
        .groupBy("service_type", "revenue_month", "payment_type_description")
        .agg(
            trip_count.alias("trips"),
            safe_divide(trip_count, F.sum(trip_count).over(month_window)).alias(
                "trip_share"
            ),
            F.sum("revenue").alias("revenue"),
            safe_divide(F.sum("tips"), F.sum("fares")).alias("tip_rate"),
        )
    )


def vendor_rate_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Return trips, revenue, and mean fare and distance by service, vendor, rate code and trip type, with labels."""
    group_cols = ["service_type", "vendor_id", "ratecode_id", "trip_type"]
    measures = {
        "trips": F.count("*"),
        "forwarded_trips": F.count_if(F.col("store_and_forward_flag") == "Y"),
        "revenue": F.sum("total_amount"),
        "avg_fare": F.avg("fare_amount"),
        "avg_distance": F.avg("trip_distance"),
    }
    trips = read_staged_trips(spark, tables)
    summary = trips.groupBy(*group_cols).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    lookup_tables = ("vendor_lookup", "ratecode_lookup", "trip_type_lookup")
    for lookup_table in lookup_tables:
        summary = _join_labels(summary, tables, lookup_table)
    return summary.select(
        *group_cols,
        *(LOOKUPS[lookup_table][1] for lookup_table in lookup_tables),
        *measures,
    )
