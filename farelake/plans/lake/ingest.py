"""Ingest source CSV files into the typed lake."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import FEEDS, FILE_MONTH_COLUMNS, Feed, Month
from farelake.functions.parsing import (
    PLAIN_LINE_PATTERN,
    project_without_codegen,
    null_if_missing,
    parse_columns,
    parse_exported,
)
from farelake.operators.frames import with_pushdown_barrier, union_all
from farelake.session import run_concurrently
from farelake.sources.csv_files import CsvFiles, QuotedCsvFiles, header_names
from farelake.sources.lake import Lake
from farelake.sources.landing import Delivery, source_period, source_taxi
from farelake.storage import unique_name

PARTITION_COLUMNS = ["source_taxi", "source_year", "source_month"]

LAKE_COLUMNS = (
    *PARTITION_COLUMNS,
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "store_and_fwd_flag",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "passenger_count",
    "payment_type",
    "trip_type",
    "trip_distance",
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


def parse_trips(
    files: CsvFiles | QuotedCsvFiles, feed: Feed, column_types: Mapping[str, str]
) -> DataFrame:
    """Parse each CSV record into a typed row with its source file month. Unparseable values become null."""
    common_names = feed.common_time_names
    raw_df = (
        files.records([common_names.get(column, column) for column in column_types])
        .withColumnsRenamed(
            {
                common_name: feed_column
                for feed_column, common_name in common_names.items()
            }
        )
        .withColumns(
            {
                name: null_if_missing(F.col(name))
                for name, dtype in column_types.items()
                if dtype == "string"
            }
        )
    )
    is_plain = F.col("is_plain")
    if isinstance(files, CsvFiles):
        return raw_df.select(
            *parse_columns(column_types, lenient=True, plain=is_plain), *source_period()
        )
    # Quoted records can contain arbitrary text, so check only the numeric fields, in a single regex match.
    numeric_text = F.concat_ws(
        "",
        *(
            name
            for name, dtype in column_types.items()
            if dtype not in ("string", "timestamp_ntz")
        ),
    )
    period_cols = dict(zip(FILE_MONTH_COLUMNS, source_period()))
    flagged_df = with_pushdown_barrier(
        raw_df.select("file_name", *column_types),
        is_plain=numeric_text.rlike(PLAIN_LINE_PATTERN),
        **period_cols,
    )
    typed_cols = project_without_codegen(
        {
            name: parse_exported(F.col(name), dtype, plain=is_plain)
            for name, dtype in column_types.items()
        }
    )
    return flagged_df.select(*typed_cols, *period_cols)


def ingest(
    spark: SparkSession,
    source: str,
    lake_root: str,
    feeds: Sequence[Feed] = FEEDS,
    years: Sequence[int] = (),
    months: Sequence[int] = (),
    tagged: bool = False,
    quoted: bool = False,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Ingest a directory of CSV files into the lake, overwriting only the months that have source files.

    No rows are dropped: malformed lines become rows of nulls, and correction files are stored alongside
    the originals. With ``quoted``, fields may be double-quoted and typed values may use export formats.
    ``extra_columns`` are kept as strings. Returns the ``file_name`` and ``header`` of each file read.
    """
    lake = Lake(spark, lake_root, tagged, extra_columns)

    def ingest_feed(feed: Feed) -> DataFrame:
        delivery = Delivery(source, feed, years, months)
        files = (QuotedCsvFiles if quoted else CsvFiles).delivered(
            spark, delivery, exact=False
        )
        month_rows = (
            files.headers.groupBy(*source_period())
            .agg(F.bool_or(F.col("header").startswith('"')))
            .collect()
        )
        if any(has_quotes for *_, has_quotes in month_rows):
            raise ValueError(
                f"some {feed.name} files have quoted headers; ingest them with quoted set"
            )
        source_months = sorted(Month(year, month) for year, month, _ in month_rows)
        lake.replace_months(
            feed,
            parse_trips(files, feed, lake.types(feed)),
            source_months,
            by_month=True,
        )
        return files.headers

    return union_all(run_concurrently(spark, ingest_feed, feeds))


def ingest_with_metrics(
    spark: SparkSession,
    source: str,
    lake_root: str,
    feeds: Sequence[Feed] = FEEDS,
    years: Sequence[int] = (),
    months: Sequence[int] = (),
    tagged: bool = False,
    quoted: bool = False,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Ingest CSV files and return file, row and column counts and Parquet size for each ingested month.

    The metrics are also written as JSON to a unique directory under ``<lake_root>/_metrics``.
    """
    headers = ingest(
        spark, source, lake_root, feeds, years, months, tagged, quoted, extra_columns
    )
    lake = Lake(spark, lake_root)
    source_stats = (
        headers.select(
            source_taxi(),
            *source_period(),
            F.posexplode(header_names()).alias("place", "name"),
        )
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count_if(F.col("place") == 0).alias("file_count"),
            F.count_distinct("name").cast("int").alias("source_columns"),
        )
    )
    row_counts = (
        lake.read_united(feeds, years, months)
        .groupBy(*PARTITION_COLUMNS)
        .agg(F.count("*").alias("row_count"))
    )
    files = union_all(
        lake.files(feed, years).withColumn("source_taxi", F.lit(feed.name))
        for feed in feeds
    )
    metrics = (
        source_stats.join(row_counts, PARTITION_COLUMNS, "left")
        .join(
            files.groupBy(*PARTITION_COLUMNS).agg(
                F.sum("length").alias("parquet_bytes")
            ),
            PARTITION_COLUMNS,
            "left",
        )
        .fillna(0, ["row_count", "parquet_bytes"])
        .select(
            *PARTITION_COLUMNS,
            "file_count",
            "row_count",
            "source_columns",
            "parquet_bytes",
        )
    )
    metrics_path = f"{lake.root}/_metrics/{unique_name('ingest')}"
    metrics.write.json(metrics_path)
    return spark.read.schema(metrics.schema).json(metrics_path)


def read_lake_trips(
    spark: SparkSession, lake_root: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read all trips in the lake, with both feeds unioned under common column names."""
    trips = Lake(spark, lake_root, extra_columns=extra_columns).read_united()
    return trips.select(
        *PARTITION_COLUMNS, *extra_columns, *LAKE_COLUMNS[len(PARTITION_COLUMNS) :]
    )
