"""Audits of the raw feeds: unknown codes, misdated trips and column profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.feeds import FILE_MONTH_COLUMNS
from farelake.functions.times import file_month, month_start
from farelake.operators.dedup import count_by_key
from farelake.operators.frames import union_all
from farelake.operators.lookup import broadcast_if_small
from farelake.sources.tables import read_raw_trips, read_table
from farelake.storage import materialize

# Maps each coded trip column to its lookup table and that table's key column.
CODE_LOOKUPS = {
    "vendorid": ("vendor_lookup", "vendor_id"),
    "ratecodeid": ("ratecode_lookup", "ratecode_id"),
    "payment_type": ("payment_type_lookup", "payment_type"),
    "trip_type": ("trip_type_lookup", "trip_type"),
    "pulocationid": ("taxi_zones", "locationid"),
    "dolocationid": ("taxi_zones", "locationid"),
}

MEASURE_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "total_amount",
)

_FILE_KEY = ["service_type", *FILE_MONTH_COLUMNS]


def unknown_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Return raw feed codes missing from their lookup table, with row counts and first and last file months."""
    known_codes = union_all(
        read_table(spark, tables, table)
        .select(F.lit(column), lookup_key)
        .toDF("column_name", "code")
        for column, (table, lookup_key) in CODE_LOOKUPS.items()
    )
    observed_codes = (
        read_raw_trips(spark, tables)
        .withColumn("file_month", file_month())
        .unpivot(
            ["service_type", "file_month"], list(CODE_LOOKUPS), "column_name", "code"
        )
        .filter(F.col("code").isNotNull())
        .groupBy("service_type", "column_name", "code")
        .agg(
            F.count("*").alias("row_count"),
            F.min("file_month").alias("first_file_month"),
            F.max("file_month").alias("last_file_month"),
        )
    )
    return observed_codes.join(
        known_codes, ["column_name", "code"], "left_anti"
    ).select(*observed_codes.columns)


def file_period_audit(spark: SparkSession, tables: str) -> DataFrame:
    """For each monthly file, count trips dated outside its month and those a high-water mark load would skip."""
    trips = read_raw_trips(spark, tables).select(*_FILE_KEY, "pickup_datetime")
    pickup = F.col("pickup_datetime")
    pickup_month = month_start("pickup_datetime")
    file_window = Window.partitionBy("service_type").orderBy(*FILE_MONTH_COLUMNS)
    prior_files_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    file_stats = materialize(
        trips.groupBy(*_FILE_KEY).agg(
            F.count("*").alias("row_count"),
            F.count_if(pickup.isNull()).alias("undated"),
            F.count_if(pickup_month < file_month()).alias("before_month"),
            F.count_if(pickup_month == file_month()).alias("in_month"),
            F.count_if(pickup_month > file_month()).alias("after_month"),
            F.max(F.max(pickup)).over(prior_files_window).alias("high_water"),
        ),
        "file_periods",
    )
    late_counts = (
        trips.join(
            broadcast_if_small(file_stats.select(*_FILE_KEY, "high_water")), _FILE_KEY
        )
        .groupBy(*_FILE_KEY)
        .agg(F.count_if(pickup <= F.col("high_water")).alias("behind_mark"))
    )
    return file_stats.join(late_counts, _FILE_KEY)


def trip_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each measure per monthly file: null, zero, negative and distinct counts, min, max and mean."""
    unpivoted_df = read_raw_trips(spark, tables).unpivot(
        _FILE_KEY, list(MEASURE_COLUMNS), "column_name", "value"
    )
    value, frequency = F.col("value"), F.col("copies")
    conditions = {
        "null_count": value.isNull(),
        "zero_count": value == 0,
        "negative_count": value < 0,
    }
    return (
        count_by_key(unpivoted_df, [*_FILE_KEY, "column_name", "value"])
        .groupBy(*_FILE_KEY, "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            *(
                F.sum(F.when(condition, frequency).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            (
                F.sum(value * frequency) / F.sum(F.when(value.isNotNull(), frequency))
            ).alias("mean_value"),
        )
    )


def delivery_delays(spark: SparkSession, tables: str) -> DataFrame:
    """Count rows by months between pickup and delivery, to show when a month's data is complete.

    ``share_delivered`` is the cumulative fraction of the feed's dated rows that arrive within that delay.
    """
    months_late = (
        F.col("source_year") - F.expr("year(date(pickup_datetime))")
    ) * 12 + (F.col("source_month") - F.expr("month(date(pickup_datetime))"))
    delays = read_raw_trips(spark, tables).select(
        "service_type", months_late.alias("months_late")
    )
    feed_window = Window.partitionBy("service_type")
    row_count_sum = F.sum("row_count")
    return count_by_key(delays.dropna(), delays.columns, "row_count").withColumn(
        "share_delivered",
        row_count_sum.over(feed_window.orderBy("months_late"))
        / row_count_sum.over(feed_window),
    )
