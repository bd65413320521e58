"""Staging layer: standardize the column names of both feeds and deduplicate by trip key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import FEEDS, Feed
from farelake.operators.dedup import deduplicate_by_key
from farelake.operators.frames import union_all
from farelake.sources.tables import read_table, warehouse_schema

# Natural key of a trip within its feed. The timestamps come first because they are the most selective.
TRIP_KEY = (
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
    "vendor_id",
    "ratecode_id",
)

STAGED_COLUMNS = (
    "vendor_id",
    "ratecode_id",
    "pickup_location_id",
    "dropoff_location_id",
    "service_type",
    "payment_type",
    "trip_type",
    "pickup_datetime",
    "dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "store_and_forward_flag",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
    "total_amount",
)

_COLUMN_RENAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "ratecode_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
    "store_and_fwd_flag": "store_and_forward_flag",
}

# Yellow cabs are street-hail only (trip type 1) and charge no e-hail fee.
_COLUMN_DEFAULTS = {"trip_type": "1L", "ehail_fee": "double(NULL)"}


def get_staged_column_names(feed: Feed) -> list[str]:
    """Return the staging name of each feed column, in source column order."""
    column_mapping = _COLUMN_RENAMES | feed.common_time_names
    return [column_mapping.get(column, column) for column in feed.columns]


def rename(raw: DataFrame, feed: Feed, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Rename the feed's columns to their staging names, pass through ``extra_columns`` and add ``service_type``."""
    renamed_df = raw.select(*feed.columns, *extra_columns).toDF(
        *get_staged_column_names(feed), *extra_columns
    )
    return renamed_df.withColumn("service_type", F.lit(feed.service_type))


def stage_trips(raw: DataFrame, feed: Feed, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by trip key, keeping the greatest row when the feed's columns are compared in order.

    The raw columns in ``within`` are added to the deduplication key and included in the output.
    """
    deduped_df = deduplicate_by_key(
        rename(raw, feed, within).drop("service_type"), [*TRIP_KEY, *within]
    )
    defaults = {**_COLUMN_DEFAULTS, "service_type": f"'{feed.service_type}'"}
    exprs = (
        name if name in deduped_df.columns else f"{defaults[name]} AS {name}"
        for name in STAGED_COLUMNS
    )
    return deduped_df.selectExpr(*exprs, *within)


def read_staged_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Read both feeds' staged trips from a warehouse's staging tables, or else compute them from the raw tables."""
    if schema := warehouse_schema(tables, "staging"):
        return union_all(
            spark.table(f"{schema}.stg_{feed.table}").select(*STAGED_COLUMNS)
            for feed in FEEDS
        )
    return union_all(
        stage_trips(read_table(spark, tables, feed.table), feed) for feed in FEEDS
    )


def read_renamed_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Read all raw rows of both feeds with staging column names, without deduplicating."""
    return union_all(
        rename(read_table(spark, tables, feed.table), feed) for feed in FEEDS
    )


def read_trip_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Read only the trip key and ``service_type`` of each staged trip, which avoids ranking duplicates."""
    if warehouse_schema(tables, "staging"):
        return read_staged_trips(spark, tables).select(*TRIP_KEY, "service_type")
    return (
        read_renamed_trips(spark, tables).select(*TRIP_KEY, "service_type").distinct()
    )
