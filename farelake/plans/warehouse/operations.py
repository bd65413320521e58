"""Scheduler and CLI entry points for operating on a persistent warehouse."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.feeds import Month
from farelake.operators.expectations import require_passed
from farelake.plans.warehouse.build import DERIVED_LAYERS, Warehouse
from farelake.storage import materialize

log = logging.getLogger(__name__)


def bind(
    spark: SparkSession,
    location: str,
    source: str,
    connector: str,
    options: Sequence[str] = (),
    environment: str = "dev",
) -> None:
    """Register a raw table backed by a Spark connector, such as ``csv``, ``jdbc`` or a cloud warehouse connector.

    ``options`` are connector options in ``key=value`` format.
    """
    connector_options = dict(option.split("=", 1) for option in options)
    Warehouse(spark, location, environment).bind_connector(
        source, connector, connector_options
    )


def build(
    spark: SparkSession,
    location: str,
    environment: str = "dev",
    select: Sequence[str] = (),
    full_refresh: bool = False,
    tables: str | None = None,
) -> DataFrame:
    """Build and test the selected models (all by default). ``+name`` selects a model and its upstream dependencies.

    If ``tables`` is given, the raw tables are first bound to the Parquet files in that directory.
    """
    warehouse = Warehouse(spark, location, environment)
    if tables:
        warehouse.bind_sources(tables, select)
    return warehouse.build_and_test(select, full_refresh)


def refresh(
    spark: SparkSession, location: str, first: Month, last: Month | None = None
) -> DataFrame:
    """Incrementally load new monthly files into the prod warehouse, rewriting only the affected months."""
    warehouse = Warehouse(spark, location, "prod")
    months = warehouse.refresh_months(first, last)
    log.info("rewrote %d pickup months", len(months))
    return warehouse.revenue_overview(months)


def run_tests(
    spark: SparkSession,
    location: str,
    environment: str = "dev",
    select: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Run the declared data tests of the built models. With ``strict``, any failure fails the job."""
    results_df = materialize(
        Warehouse(spark, location, environment).test(select), "test_results"
    )
    if strict:
        require_passed(results_df)
    return results_df


def preview(
    spark: SparkSession,
    location: str,
    source: str,
    environment: str = "dev",
    rows: int = 10,
) -> DataFrame:
    """Preview rows from a raw table to check that the environment can read it."""
    return Warehouse(spark, location, environment).preview(source, rows)


def teardown(
    spark: SparkSession,
    location: str,
    environment: str = "dev",
    layers: Sequence[str] = DERIVED_LAYERS,
) -> DataFrame:
    """Drop all tables and views in the given layers (staging, intermediate and marts by default)."""
    return Warehouse(spark, location, environment).teardown(layers)
