"""Monthly insert-only load for a single schedule date or a backfill range."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.feeds import FILE_MONTH_COLUMNS, Feed, Month
from farelake.functions.hashing import surrogate_key_sql
from farelake.functions.times import month_start
from farelake.operators.dedup import count_by_key
from farelake.operators.lookup import broadcast_if_small
from farelake.plans.loads.staging import ROW_ID, identity_columns
from farelake.sinks.versioned import VersionedTable
from farelake.sources.lake import filter_month_range, source_period
from farelake.sources.tables import read_table
from farelake.storage import materialize


def get_trip_table(spark: SparkSession, target: str, feed: Feed) -> VersionedTable:
    return VersionedTable(spark, f"{target}/{feed.table}", ["pickup_month"])


def merge_scheduled(
    spark: SparkSession,
    tables: str,
    target: str,
    feed: Feed,
    start: date,
    end: date | None = None,
) -> DataFrame:
    """Merge the monthly files from ``start`` to ``end`` into the feed's table, and return the load log.

    A row is inserted unless an earlier month contains the same trip; duplicates within a month are all kept.
    The result matches merging month by month, but a range needs only one merge: the few trips that appear
    in multiple months are identified first and kept only in the earliest month.
    """
    raw_df = filter_month_range(
        read_table(spark, tables, feed.table), None, Month.of(end or start)
    )
    batch_df = filter_month_range(raw_df, Month.of(start), None)
    key_cols = identity_columns(feed)
    row_id = F.expr(
        surrogate_key_sql(key_cols, doubles=["fare_amount", "trip_distance"])
    ).alias(ROW_ID)
    cross_month_duplicates = (
        batch_df.groupBy(*key_cols)
        .agg(
            F.min(source_period()).alias("first_period"),
            F.max(source_period()).alias("last_period"),
        )
        .filter(F.col("first_period") < F.col("last_period"))
        .select(row_id, "first_period")
    )
    file_name = F.expr(
        f"concat('{feed.table}_', source_year, '-', lpad(source_month, 2, '0'), '.csv')"
    )
    incoming_df = (
        batch_df.select(
            row_id,
            file_name.alias("filename"),
            "*",
            month_start(feed.pickup).alias("pickup_month"),
        )
        .join(
            broadcast_if_small(materialize(cross_month_duplicates, "resent_trips")),
            ROW_ID,
            "left",
        )
        .filter(
            F.col("first_period").isNull() | (F.col("first_period") == source_period())
        )
        .drop("first_period")
    )
    table = get_trip_table(spark, target, feed)
    table.insert_unseen(incoming_df, [ROW_ID])
    return build_load_log(raw_df, table.read(), feed)


def build_load_log(raw_df: DataFrame, target_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the staged, inserted and cumulative target row counts for each monthly file.

    Target rows record their source file, so the log is derived from the table and cannot drift from it.
    """
    month_cols = list(FILE_MONTH_COLUMNS)
    cumulative_window = Window.partitionBy("source_taxi").orderBy(*month_cols)
    return (
        count_by_key(raw_df, month_cols, "staged_rows")
        .join(count_by_key(target_df, month_cols, "inserted_rows"), month_cols, "left")
        .fillna(0, ["inserted_rows"])
        .select(
            F.lit(feed.name).alias("source_taxi"),
            *month_cols,
            "staged_rows",
            "inserted_rows",
        )
        .withColumn("target_rows", F.sum("inserted_rows").over(cumulative_window))
    )
