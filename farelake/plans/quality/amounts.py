"""Data quality audits of the monetary amounts in the feeds."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.functions.money import null_propagating_sum, exact_sum, round_to_cents
from farelake.functions.times import month_start
from farelake.operators.lookup import broadcast_if_small
from farelake.operators.ordered import exact_percentiles
from farelake.plans.warehouse.staging import (
    TRIP_KEY,
    read_renamed_trips,
    read_staged_trips,
)
from farelake.storage import materialize, scratch_folder

MIN_PEER_TRIPS = 20

# Grouping keys for each peer group level, ordered from most to least specific.
PEER_GROUP_KEYS = {
    "route": ("ratecode_id", "pickup_location_id", "dropoff_location_id"),
    "tariff and distance": ("ratecode_id", "distance_band"),
    "distance": ("distance_band",),
    "all trips": (),
}

# A fare is an outlier if it is more than this many interquartile ranges (IQRs) below Q1 or above Q3.
IQR_MULTIPLIER = 3

CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)


def unbalanced_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize staged trips whose total differs from the sum of their charges, by service, vendor and month.

    Null charges count as zero, and trips with a null total are excluded. Differences are rounded to cents.
    A difference that overflows the decimal type still counts as unbalanced, and makes its sum null.
    """
    total_charges = sum(F.coalesce(name, F.lit(0.0)) for name in CHARGE_COLUMNS)
    difference = F.col("difference")
    gap = F.col("gap")

    def sum_gaps_where(condition: Column) -> Column:
        return round_to_cents(
            null_propagating_sum(F.when(condition, F.abs(gap)).otherwise(0))
        )

    return (
        read_staged_trips(spark, tables)
        .filter(F.col("total_amount").isNotNull())
        .withColumn("difference", F.col("total_amount") - total_charges)
        .withColumn("gap", round_to_cents(difference.try_cast("decimal(24,6)")))
        .groupBy(
            "service_type",
            "vendor_id",
            month_start("pickup_datetime").alias("revenue_month"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.count_if(~gap.eqNullSafe(0)).alias("unbalanced_trips"),
            sum_gaps_where(difference > 0).alias("above_charges"),
            sum_gaps_where(difference < 0).alias("below_charges"),
        )
    )


def reversed_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Summarize reversals (records with a negative total) and how many match a charge, by service and month.

    A reversal matches if a row with the same trip key has the opposite total. Staging deduplicates by key
    and so never nets the two: ``matched_amount`` is revenue that the marts may overstate.
    """
    total = F.col("total_amount")
    reversals = (
        read_renamed_trips(spark, tables)
        .filter(total != 0)
        .groupBy(*TRIP_KEY, "service_type", F.abs(total).alias("amount"))
        .agg(
            F.bool_or(total < 0).alias("reversed"),
            F.bool_or(total > 0).alias("matched"),
        )
        .filter("reversed")
        .withColumn(
            "matched_amount", F.when(F.col("matched"), F.col("amount")).otherwise(0.0)
        )
    )
    return reversals.groupBy(
        "service_type", month_start("pickup_datetime").alias("revenue_month")
    ).agg(
        F.count("*").alias("reversals"),
        F.count_if("matched").alias("matched_reversals"),
        round_to_cents(exact_sum("amount")).alias("reversed_amount"),
        round_to_cents(exact_sum("matched_amount")).alias("matched_amount"),
    )


def fare_outliers(
    spark: SparkSession, tables: str, min_trips: int = MIN_PEER_TRIPS
) -> DataFrame:
    """Return staged trips whose fare is an outlier in their peer group, such as meter faults and overcharges.

    Each trip with a fare is compared with the most specific group that has at least ``min_trips`` trips: route
    and rate code, rate code and distance, distance, or else all trips. Each distance bin spans a factor of 1.4.
    The IQR has a lower bound of 1, so that a fare a few cents off a flat rate is not flagged.
    """
    fare = F.col("fare")
    distance_bin = F.floor(2 * F.log2("trip_distance")).alias("distance_band")
    fares_df = (
        read_staged_trips(spark, tables)
        .withColumnRenamed("fare_amount", "fare")
        .filter(fare.isNotNull())
    )
    trip_columns = ["service_type", *TRIP_KEY, "trip_distance", "fare"]
    with scratch_folder(spark, "fare_outliers") as scratch:
        trips = materialize(
            fares_df.select(
                *trip_columns,
                F.struct(*PEER_GROUP_KEYS["route"], distance_bin).alias("kind"),
            ),
            "trips",
            scratch,
        )
        quartiles = materialize(
            _peer_group_quartiles(trips, min_trips), "quartiles", scratch
        )
        q1, q3 = F.col("low"), F.col("high")
        # The half-cent tolerance stops floating-point error from flagging a fare exactly on the threshold.
        is_outlier = (
            F.greatest(q1 - fare, fare - q3)
            > IQR_MULTIPLIER * F.greatest(q3 - q1, F.lit(1)) + 0.005
        )
        outliers = trips.join(broadcast_if_small(quartiles), "kind").filter(is_outlier)
        return materialize(
            outliers.select(*trip_columns, "peers", "peer_trips", "median_fare"),
            "fare_outliers",
        )


def _peer_group_quartiles(trips: DataFrame, min_trips: int) -> DataFrame:
    """Return the fare quartiles of the most specific eligible peer group for each ``kind`` of trip."""
    group_keys = (
        F.array(*(F.col("kind")[name] for name in key_columns)).cast("array<bigint>")
        for key_columns in PEER_GROUP_KEYS.values()
    )
    peer_groups = F.posexplode(F.array(*group_keys)).alias("circle", "shared")
    quantiles = {
        "low": Fraction(1, 4),
        "median_fare": Fraction(1, 2),
        "high": Fraction(3, 4),
    }
    quartiles = exact_percentiles(
        trips.select(peer_groups, "fare"),
        ["circle", "shared"],
        "fare",
        quantiles,
        "peer_trips",
    )
    eligible_groups = quartiles.filter(
        (F.col("peer_trips") >= min_trips)
        | (F.col("circle") == len(PEER_GROUP_KEYS) - 1)
    )
    candidates = (
        trips.select("kind")
        .distinct()
        .select("kind", peer_groups)
        .join(eligible_groups, ["circle", "shared"])
    )
    best_matches = candidates.groupBy("kind").agg(
        F.min(F.struct("circle", "peer_trips", *quantiles)).alias("closest")
    )
    return best_matches.select(
        "kind",
        "closest.*",
        F.lit(list(PEER_GROUP_KEYS))[F.col("closest.circle")].alias("peers"),
    )
