"""Queries that build warehouse models from a directory of raw tables, each in an isolated sandbox."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.expectations import require_passed
from farelake.operators.frames import union_all
from farelake.plans.warehouse.build import Warehouse
from farelake.plans.warehouse.marts import FACT_COLUMNS, MART_KEY
from farelake.sources.tables import LOOKUPS


def build_sandbox(
    spark: SparkSession, tables: str, selectors: Sequence[str]
) -> Warehouse:
    """Create a sandbox warehouse over the raw tables and build the selected models."""
    warehouse = Warehouse.sandbox(spark)
    warehouse.bind_sources(tables, selectors)
    warehouse.build(selectors)
    return warehouse


def _build_and_read_model(spark: SparkSession, tables: str, selector: str) -> DataFrame:
    return build_sandbox(spark, tables, [selector]).relation(selector.removeprefix("+"))


def stg_green_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Build the green staging table, with standardized column names and one row per trip key."""
    return _build_and_read_model(spark, tables, "stg_green_tripdata")


def stg_yellow_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Build the yellow staging table, with standardized column names and one row per trip key."""
    return _build_and_read_model(spark, tables, "stg_yellow_tripdata")


def trips_unioned(spark: SparkSession, tables: str) -> DataFrame:
    """Build the view that unions both staging tables."""
    return _build_and_read_model(spark, tables, "+int_trips_unioned")


def trips_enriched(spark: SparkSession, tables: str) -> DataFrame:
    """Build the view that enriches the unioned trips with a surrogate key, duration and payment description."""
    return _build_and_read_model(spark, tables, "+int_trips_clean_and_enrich")


def dim_zones(spark: SparkSession, tables: str) -> DataFrame:
    """Build the zone dimension. Raises if its tests fail, because a duplicate ID would fan out trips in joins."""
    warehouse = build_sandbox(spark, tables, ["+dim_zones"])
    require_passed(warehouse.test(["dim_zones"]))
    return warehouse.relation("dim_zones")


def fct_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Build the trip fact table, partitioned by pickup month and sorted by service type and borough."""
    return _build_and_read_model(spark, tables, "fct_trips").select(*FACT_COLUMNS)


def fct_monthly_zone_revenue(spark: SparkSession, tables: str) -> DataFrame:
    """Build the revenue mart, aggregated by pickup zone, month and service type."""
    mart_df = _build_and_read_model(spark, tables, "fct_monthly_zone_revenue")
    return mart_df.select(*MART_KEY, *mart_df.drop(*MART_KEY).columns)


def lookups_load(spark: SparkSession, tables: str) -> DataFrame:
    """Load and reload the four lookup tables, and return their codes and labels. Raises on a null or duplicate key."""
    warehouse = build_sandbox(spark, tables, list(LOOKUPS))
    warehouse.build(list(LOOKUPS))
    require_passed(warehouse.test(list(LOOKUPS)))
    return union_all(
        warehouse.relation(name)
        .select(F.lit(name), "*")
        .toDF("lookup_name", "code", "label")
        for name in LOOKUPS
    )


def warehouse_build(spark: SparkSession, tables: str) -> DataFrame:
    """Build and test the whole warehouse, and list its relations with their row counts."""
    warehouse = Warehouse.sandbox(spark)
    warehouse.bind_sources(tables)
    return warehouse.build_and_test()


def warehouse_preview(spark: SparkSession, tables: str) -> DataFrame:
    """Return ten rows of the green feed, read by its source name."""
    warehouse = Warehouse.sandbox(spark)
    warehouse.bind_sources(tables, ["stg_green_tripdata"])
    return warehouse.preview("green_tripdata")
