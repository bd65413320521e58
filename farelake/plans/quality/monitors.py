"""Anomaly and drift monitors that compare feeds with their history to catch issues row-level checks miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.feeds import FILE_MONTH_COLUMNS
from farelake.functions.times import file_month
from farelake.operators.dedup import count_by_key
from farelake.operators.sizing import summarize
from farelake.plans.quality.feeds import MEASURE_COLUMNS
from farelake.plans.warehouse.staging import read_trip_keys
from farelake.sources.tables import read_raw_trips

BASELINE_WEEKS = 8

# Approximate relative variation in demand between comparable days, on top of Poisson noise.
EXPECTED_VARIATION = 0.1
ANOMALY_THRESHOLD = 4

# Upper edges of the histogram bins. Negative values, values above the last edge and nulls each get their own bin.
BIN_EDGES = (0, 0.5, 1, 2, 3, 5, 10, 15, 20, 30, 50, 100)

# Fixed fees have low cardinality and change by cents, so each value gets its own bin.
FEE_COLUMNS = ("extra", "mta_tax", "improvement_surcharge", "congestion_surcharge")

# Conventional population stability index (PSI) threshold for significant drift.
DRIFT_THRESHOLD = 0.25


def daily_volume_anomalies(spark: SparkSession, tables: str) -> DataFrame:
    """Detect outages by comparing daily staged trip counts with the same-weekday median of the prior eight weeks.

    Returns a row for every day from a feed's first file to its last, including months whose file is missing.
    ``deviation`` is in standard deviations, and is null when there is no earlier day to use as a baseline.
    """
    day_key = ["service_type", "pickup_date"]
    pickups = read_trip_keys(spark, tables).withColumn(
        "pickup_date", F.expr("date(pickup_datetime)")
    )
    date_spine = (
        read_raw_trips(spark, tables)
        .groupBy("service_type")
        .agg(
            F.explode(F.sequence(F.min(file_month()), F.last_day(F.max(file_month()))))
        )
        .toDF(*day_key)
    )
    weekday_window = Window.partitionBy(
        "service_type", F.weekday("pickup_date")
    ).orderBy(F.unix_date("pickup_date"))
    baseline_window = weekday_window.rangeBetween(-7 * BASELINE_WEEKS, -1)
    baseline = F.col("usual_trips")
    expected_stddev = F.sqrt(1 + baseline + (EXPECTED_VARIATION * baseline) ** 2)
    return (
        date_spine.join(
            summarize(count_by_key(pickups, day_key, "trips"), "daily_volumes"),
            day_key,
            "left",
        )
        .fillna(0, ["trips"])
        .withColumn("usual_trips", F.percentile("trips", 0.5).over(baseline_window))
        .withColumn("deviation", (F.col("trips") - baseline) / expected_stddev)
        .withColumn(
            "unusual", F.coalesce(F.abs("deviation") > ANOMALY_THRESHOLD, F.lit(False))
        )
    )


def measure_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each measure's distribution drift since the feed's previous file, to catch unit changes or new fees.

    ``stability_index`` is the population stability index (PSI), null for a feed's first file. Fees are compared
    by value and other measures by fixed bins. Additive smoothing of 0.5 is applied to each bin that occurs in
    either file, which keeps the index finite.
    """
    series_key = ["service_type", "column_name"]
    file_key = ["service_type", *FILE_MONTH_COLUMNS]
    edges_below_sql = " + ".join(f"int(value > {edge}D)" for edge in BIN_EDGES)
    fee_bin = F.when(
        F.col("column_name").isin(*FEE_COLUMNS), F.rint(F.col("value") * 100) + 0.0
    )
    binned_df = (
        read_raw_trips(spark, tables)
        .unpivot(file_key, list(MEASURE_COLUMNS), "column_name", "value")
        .withColumn(
            "band",
            F.struct(fee_bin.otherwise(F.expr(f"int(value >= 0) + {edges_below_sql}"))),
        )
    )
    histograms = (
        count_by_key(binned_df, [*file_key, "column_name", "band"])
        .groupBy(*file_key, "column_name")
        .agg(
            F.sum("copies").alias("row_count"),
            F.collect_list(F.struct("band", "copies")).alias("now"),
        )
        .withColumn(
            "was",
            F.lag("now").over(
                Window.partitionBy(*series_key).orderBy(*FILE_MONTH_COLUMNS)
            ),
        )
    )
    smoothed_bins_sql = """map_values(map_zip_with(map_from_entries(now), map_from_entries(was),
        (band, now, was) -> struct(coalesce(now, 0) + 0.5D AS now, coalesce(was, 0) + 0.5D AS was)))"""
    totals = {
        period: F.expr(f"aggregate(bands.{period}, 0D, (sum, rows) -> sum + rows)")
        for period in ("now", "was")
    }
    psi_sql = """aggregate(bands, 0D, (sum, band) ->
        sum + (band.now / now - band.was / was) * ln(band.now / now / (band.was / was)))"""
    return (
        histograms.withColumn("bands", F.expr(smoothed_bins_sql))
        .withColumns(totals)
        .select(
            *file_key,
            "column_name",
            "row_count",
            F.expr(psi_sql).alias("stability_index"),
        )
        .withColumn(
            "drifted",
            F.coalesce(F.col("stability_index") > DRIFT_THRESHOLD, F.lit(False)),
        )
    )
