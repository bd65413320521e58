"""Run the data tests declared on the warehouse models and report the failing rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.dedup import find_duplicate_keys
from farelake.operators.expectations import (
    evaluate_expectations,
    find_null_rows,
    find_unexpected_values,
)
from farelake.operators.frames import union_all
from farelake.plans.warehouse.marts import TRIP_ID_COLUMNS
from farelake.plans.warehouse.models import STAGING_MODELS, Model
from farelake.plans.warehouse.queries import build_sandbox
from farelake.plans.warehouse.staging import read_staged_trips, rename, stage_trips
from farelake.sources.tables import read_table

_REPORTED_KEY_COLUMNS = (
    "vendor_id",
    "ratecode_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_location_id",
    "dropoff_location_id",
)


def _check_staging_models(
    spark: SparkSession, tables: str, check: Callable[[Model, DataFrame], DataFrame]
) -> DataFrame:
    """Run ``check(model, raw_df)`` for each staging model and union the results, labeled by ``model``."""
    results = []
    for model in STAGING_MODELS:
        raw_df = read_table(spark, tables, *model.sources)
        results.append(
            check(model, raw_df).select(F.lit(model.name).alias("model"), "*")
        )
    return union_all(results)


def staging_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Return one result for each test declared on the staging models, including passing tests."""
    return _check_staging_models(
        spark,
        tables,
        lambda model, raw_df: evaluate_expectations(
            stage_trips(raw_df, model.staged_feed), model.tests
        ),
    )


def mart_tests(spark: SparkSession, tables: str) -> DataFrame:
    """Build the fact table and the monthly mart, and return one result for each of their declared tests."""
    models = ["fct_trips", "fct_monthly_zone_revenue"]
    return build_sandbox(spark, tables, models).test(models)


def not_null_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Return the key of each staged trip that fails a not-null test, once per null column.

    All required columns are key columns, so the scan filters to failing rows and only those are deduplicated.
    """

    def find_failing_keys(model: Model, raw_df: DataFrame) -> DataFrame:
        return find_null_rows(
            rename(raw_df, model.staged_feed).select(*_REPORTED_KEY_COLUMNS),
            model.tests,
        ).distinct()

    return _check_staging_models(spark, tables, find_failing_keys)


def accepted_values_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Return each unexpected code or flag in the staged feeds, with its trip count."""

    def find_failing_values(model: Model, raw_df: DataFrame) -> DataFrame:
        return find_unexpected_values(
            stage_trips(raw_df, model.staged_feed), model.tests, "trips"
        )

    return _check_staging_models(spark, tables, find_failing_values)


def unique_trip_id_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Return the key column values of each ``trip_id`` shared by multiple staged trips."""
    return find_duplicate_keys(
        read_staged_trips(spark, tables), TRIP_ID_COLUMNS, "trips"
    )
