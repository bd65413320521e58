"""Models downstream of staging: the intermediate views, the trip fact table and the monthly revenue mart.

Views are defined as SQL templates because the catalog stores them as SQL text. Placeholders name the input
relations, and ``{hint}`` is replaced with a broadcast hint if an input is small enough to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.functions.hashing import surrogate_key_sql
from farelake.functions.money import safe_divide
from farelake.functions.times import minute_diff_sql, month_start
from farelake.operators.lookup import join_dimension
from farelake.plans.reports.measures import (
    AVERAGED_COLUMNS,
    monthly_averages,
    monthly_sums,
)
from farelake.plans.warehouse.staging import STAGED_COLUMNS

UNKNOWN = "Unknown"
UNKNOWN_ZONE = "Unknown Zone"

# Columns hashed into the trip_id surrogate key. The rate code is excluded, so two staged trips can share an ID.
TRIP_ID_COLUMNS = (
    "service_type",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "fare_amount",
    "passenger_count",
    "trip_distance",
)

FACT_COLUMNS = (
    "trip_id",
    "vendor_id",
    "ratecode_id",
    "service_type",
    "payment_type",
    "trip_type",
    "pickup_location_id",
    "pickup_borough",
    "pickup_zone",
    "dropoff_location_id",
    "dropoff_borough",
    "dropoff_zone",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_forward_flag",
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
    "total_amount",
    "payment_type_description",
)

MART_KEY = ("pickup_zone", "revenue_month", "service_type")

MART_AMOUNT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

ZONES_VIEW = (
    "SELECT locationid AS location_id, borough, zone, service_zone FROM {taxi_zones}"
)

UNIONED_VIEW = f"""
    SELECT {", ".join(STAGED_COLUMNS)} FROM {{stg_green_tripdata}}
    UNION ALL
    SELECT {", ".join(STAGED_COLUMNS)} FROM {{stg_yellow_tripdata}}
"""

ENRICHED_VIEW = f"""
    SELECT {{hint}}
           {surrogate_key_sql(TRIP_ID_COLUMNS, doubles=["fare_amount", "trip_distance"])} AS trip_id,
           trips.*,
           {minute_diff_sql("pickup_datetime", "dropoff_datetime")} AS trip_duration_minutes,
           coalesce(payment_type_lookup.description, '{UNKNOWN}') AS payment_type_description
    FROM {{int_trips_unioned}} AS trips
    LEFT JOIN {{payment_type_lookup}} AS payment_type_lookup
           ON trips.payment_type = payment_type_lookup.payment_type
"""


def join_zone(df: DataFrame, zones: DataFrame, prefix: str) -> DataFrame:
    """Add the borough and zone name for the ``pickup`` or ``dropoff`` location. Unmatched locations get nulls."""
    column_aliases = {"borough": f"{prefix}_borough", "zone": f"{prefix}_zone"}
    return join_dimension(
        df, f"{prefix}_location_id", zones, "location_id", column_aliases
    )


def trip_facts(enriched: DataFrame, zones: DataFrame) -> DataFrame:
    """Join enriched trips to their pickup and dropoff zones, and add the ``pickup_month`` partition column."""
    joined_df = join_zone(join_zone(enriched, zones, "pickup"), zones, "dropoff")
    return joined_df.select(
        *FACT_COLUMNS, month_start("pickup_datetime").alias("pickup_month")
    )


def monthly_zone_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate revenue by pickup zone name, month and service type. Location IDs that share a name are combined."""
    return facts.groupBy(
        F.coalesce("pickup_zone", F.lit(UNKNOWN_ZONE)).alias("pickup_zone"),
        F.col("pickup_month").alias("revenue_month"),
        "service_type",
    ).agg(
        *monthly_sums(MART_AMOUNT_COLUMNS),
        F.count("*").alias("total_monthly_trips"),
        *monthly_averages(),
    )


def monthly_zone_revenue_of_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the revenue mart directly from staged trips, pre-aggregating by location before the zone join."""
    month = month_start("pickup_datetime").alias("revenue_month")
    totals_df = trips.groupBy("pickup_location_id", month, "service_type").agg(
        F.count("*").alias("trips"),
        *(
            F.sum(F.col(name).cast("double")).alias(name)
            for name in (*MART_AMOUNT_COLUMNS, *AVERAGED_COLUMNS)
        ),
        *(F.count(name).alias(f"known_{name}") for name in AVERAGED_COLUMNS),
    )
    joined_df = join_zone(totals_df, zones, "pickup").fillna(
        UNKNOWN_ZONE, ["pickup_zone"]
    )
    averages = monthly_averages(
        lambda name: safe_divide(F.sum(name), F.sum(f"known_{name}"))
    )
    trip_count = F.sum("trips").alias("total_monthly_trips")
    return joined_df.groupBy(*MART_KEY).agg(
        *monthly_sums(MART_AMOUNT_COLUMNS), trip_count, *averages
    )
