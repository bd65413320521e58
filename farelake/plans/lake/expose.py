"""Expose the lake through the catalog as raw tables, external tables and typed views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import FEEDS, FILE_MONTH_COLUMNS, Feed, to_ddl_schema
from farelake.operators.frames import local_rows, union_all
from farelake.session import run_concurrently
from farelake.sinks import catalog
from farelake.sources.lake import PATH_MONTH_SQL, PATH_YEAR_SQL, TAG_COLUMN_TYPES, Lake

LOAD_REPORT_SCHEMA = (
    "table_name string, rows_added bigint, total_rows bigint, total_amount double"
)


def load_raw_tables(
    spark: SparkSession,
    lake_root: str,
    schema: str,
    feeds: Sequence[Feed] = FEEDS,
    years: Sequence[int] = (),
    months: Sequence[int] = (),
) -> DataFrame:
    """Append lake months to one raw table per feed, creating it if missing, and report each table's size.

    The tables are partitioned by file month, so a monthly refresh reads only new partitions.
    The append is not idempotent: loading a month twice duplicates its rows.
    """
    lake = Lake(spark, lake_root)
    catalog.create_schema(spark, schema)

    def load_feed(feed: Feed) -> tuple:
        table = f"{schema}.{feed.table}"
        trips = lake.read(feed, years, months)
        observation = Observation()
        catalog.create_table(trips, table, FILE_MONTH_COLUMNS)
        catalog.insert_into(
            trips.observe(observation, F.count("*").alias("rows")), table
        )
        totals = spark.table(table).agg(F.count("*"), F.sum("total_amount")).first()
        return (feed.table, observation.get["rows"], *totals)

    return local_rows(
        spark, run_concurrently(spark, load_feed, feeds), LOAD_REPORT_SCHEMA
    )


def external_table_name(schema: str, feed: Feed) -> str:
    return f"{schema}.{feed.table}_external"


def declare_external_tables(
    spark: SparkSession, lake_root: str, schema: str, feeds: Sequence[Feed] = FEEDS
) -> None:
    """Drop and recreate one external table per feed over its lake directories to pick up new months.

    No data is copied or deleted. The tag columns are null unless the lake is tagged.
    """
    lake = Lake(spark, lake_root)
    catalog.create_schema(spark, schema)
    for feed in feeds:
        catalog.create_external_table(
            spark,
            external_table_name(schema, feed),
            lake.make_folder(feed),
            to_ddl_schema(feed.types() | TAG_COLUMN_TYPES),
            options={"recursiveFileLookup": "true"},
        )


def external_totals(
    spark: SparkSession, schema: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Aggregate row count, passengers, miles and revenue per tagged month from the external tables."""
    trips = union_all(spark.table(external_table_name(schema, feed)) for feed in feeds)
    sums = (
        F.sum(name).alias(name)
        for name in ("passenger_count", "trip_distance", "total_amount")
    )
    return trips.groupBy(*TAG_COLUMN_TYPES).agg(F.count("*").alias("row_count"), *sums)


def create_analytics_views(
    spark: SparkSession, lake_root: str, schema: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Create the view ``<feed>_analytics`` for each feed if it does not exist, and return their union.

    The views round the total to two decimal places and derive ``file_year`` and ``file_month`` from
    the file path, so filters on those columns prune entire files.
    """
    declare_external_tables(spark, lake_root, schema, feeds)
    views = {f"{schema}.{feed.name}_analytics": feed for feed in feeds}
    for view, feed in views.items():
        query = f"""
            SELECT '{feed.name}' AS source_taxi,
                   vendorid,
                   {feed.pickup} AS pickup_datetime,
                   {feed.dropoff} AS dropoff_datetime,
                   passenger_count,
                   trip_distance,
                   try_cast(total_amount AS DECIMAL(10, 2)) AS total_amount,
                   {PATH_YEAR_SQL} AS file_year,
                   {PATH_MONTH_SQL} AS file_month
            FROM {external_table_name(schema, feed)}
        """
        catalog.create_view(spark, view, query, replace=False)
    return union_all(spark.table(view) for view in views)
