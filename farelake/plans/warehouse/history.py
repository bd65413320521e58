"""SCD Type 2 history of trips across monthly source files, used to reproduce past figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.feeds import FEEDS, FILE_MONTH_COLUMNS, Feed
from farelake.functions.times import file_month
from farelake.operators.frames import union_all
from farelake.plans.warehouse.staging import STAGED_COLUMNS, TRIP_KEY, stage_trips
from farelake.sources.tables import read_table


def build_trip_history(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per trip version, with its ``version_no``, ``valid_from`` and ``valid_to``.

    Each monthly file is deduplicated separately first, so a trip's window has at most one row per month.
    """
    trip_window = Window.partitionBy(*TRIP_KEY).orderBy("valid_from")
    tracked_values = F.struct(
        *(name for name in STAGED_COLUMNS if name not in TRIP_KEY)
    )
    return (
        stage_trips(raw_df, feed, within=FILE_MONTH_COLUMNS)
        .withColumn("valid_from", file_month())
        .withColumn(
            "is_repeat",
            tracked_values.eqNullSafe(F.lag(tracked_values).over(trip_window)),
        )
        .filter(~F.col("is_repeat"))
        .select(
            *STAGED_COLUMNS,
            F.row_number().over(trip_window).alias("version_no"),
            "valid_from",
            F.lead("valid_from").over(trip_window).alias("valid_to"),
        )
    )


def trip_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return every trip version, valid from its source file month until the file month that supersedes it.

    ``valid_to`` is exclusive, and null for the current version. A trip that is re-sent unchanged
    does not create a new version.
    """
    return union_all(
        build_trip_history(read_table(spark, tables, feed.table), feed)
        for feed in FEEDS
    )
