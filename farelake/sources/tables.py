"""Schemas and readers for the raw tables.

Jobs locate them through ``tables``: either a directory containing each table as ``<name>.parquet``, or the URI
of an existing warehouse, such as ``warehouse://taxi_prod``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.feeds import FEEDS, to_ddl_schema
from farelake.operators.frames import union_all

# Maps each lookup table to its (code column, label column).
LOOKUPS = {
    "payment_type_lookup": ("payment_type", "description"),
    "ratecode_lookup": ("ratecode_id", "ratecode_description"),
    "vendor_lookup": ("vendor_id", "vendor_name"),
    "trip_type_lookup": ("trip_type", "trip_type_description"),
}

ZONE_SCHEMA = "locationid bigint, borough string, zone string, service_zone string"
MESSAGE_ENVELOPE_SCHEMA = "message_id bigint, shard int, produced_at timestamp_ntz"

SCHEMAS = {
    **{
        feed.table: f"{to_ddl_schema(feed.types())}, source_year int, source_month int"
        for feed in FEEDS
    },
    **{
        name: f"{code} bigint, {label} string"
        for name, (code, label) in LOOKUPS.items()
    },
    "taxi_zones": ZONE_SCHEMA,
    "trip_csv_lines": "file_name string, line_no bigint, line_text string",
    "trip_json_files": "file_name string, json_text string",
    "ride_json_messages": f"{MESSAGE_ENVELOPE_SCHEMA}, payload string",
    "ride_avro_messages": f"{MESSAGE_ENVELOPE_SCHEMA}, payload binary",
    "product_pages": "page_id bigint, json_text string",
    "documents": "doc_id bigint, text string",
}


def warehouse_schema(tables: str, layer: str) -> str | None:
    """Return the layer's catalog schema if ``tables`` is a warehouse URI, or None if it is a directory."""
    scheme, _, warehouse_name = tables.partition("://")
    return (
        f"{warehouse_name}_{layer}"
        if warehouse_name and scheme == "warehouse"
        else None
    )


def table_path(tables: str, table_name: str) -> str:
    if warehouse_schema(tables, "raw"):
        raise ValueError(
            f"this job reads the files of {table_name}, so it needs a folder and not {tables}"
        )
    return f"{tables.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema. A file-based table may be a single file or a directory."""
    if raw_schema := warehouse_schema(tables, "raw"):
        return spark.table(f"{raw_schema}.{table_name}").to(
            StructType.fromDDL(SCHEMAS[table_name])
        )
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(tables, table_name)
    )


def stream_table(spark: SparkSession, tables: str, table_name: str) -> DataFrame:
    """Read a raw table as a stream. The braces make the path a glob, which Spark needs to stream a single file."""
    return spark.readStream.schema(SCHEMAS[table_name]).parquet(
        table_path(tables, "{" + table_name + "}")
    )


def read_raw_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Union both feeds, with common ``service_type``, ``pickup_datetime`` and ``dropoff_datetime`` columns."""
    return union_all(
        read_table(spark, tables, feed.table)
        .withColumnsRenamed(feed.common_time_names)
        .withColumn("service_type", F.lit(feed.service_type))
        for feed in FEEDS
    )


def read_zones(spark: SparkSession, tables: str) -> DataFrame:
    """Read the taxi zones, renaming the key to ``location_id`` to match the zone dimension."""
    return read_table(spark, tables, "taxi_zones").withColumnRenamed(
        "locationid", "location_id"
    )
