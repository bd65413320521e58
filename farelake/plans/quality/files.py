"""Pre-load validation checks for delivered CSV and JSON files.

Each check accepts ``CsvFiles`` or JSON documents, read from either a folder or a table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import FEEDS, FILE_MONTH_COLUMNS, INTEGER_COLUMNS, Feed
from farelake.functions import strict_json
from farelake.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    INTEGRAL_DECIMAL_PATTERN,
)
from farelake.operators.dedup import count_by_key
from farelake.operators.frames import with_pushdown_barrier
from farelake.operators.lookup import broadcast_if_small, enable_skew_join
from farelake.sources.csv_files import CsvFiles, header_names, split_fields
from farelake.sources.landing import is_correction, source_period, source_taxi
from farelake.sources.tables import read_table
from farelake.sources.text import Documents
from farelake.storage import materialize, scratch_folder

PARSE_STATUSES = ("blank", "valid", "lenient_only", "invalid")

_TRIP_KEY_COLUMNS = [
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
]


def _feed_column_names(names: Callable[[Feed], Sequence[str]]) -> Column:
    """Return ``names(feed)`` as an array for the row's ``source_taxi``, or an empty array for an unknown feed."""
    cases = (
        F.when(F.col("source_taxi") == feed.name, F.lit(list(names(feed))))
        for feed in FEEDS
    )
    return F.coalesce(*cases, F.array().cast("array<string>"))


def _numeric_columns(feed: Feed) -> list[str]:
    return [
        name
        for name, data_type in feed.types().items()
        if data_type in ("bigint", "double")
    ]


def _sum_copies_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("copies")).otherwise(0))


def header_drift(files: CsvFiles) -> DataFrame:
    """Compare each file's header with its feed's schema, and count lines with fewer or more fields than the header."""
    lines_df = files.lines.withColumn("width", F.size(split_fields("line_text")))
    header_columns = F.col("names")
    expected_columns = F.col("declared")
    field_count = F.col("width")
    return (
        files.headers.select("file_name", header_names().alias("names"))
        .join(count_by_key(lines_df, ["file_name", "width"]), "file_name", "full")
        .groupBy("file_name", "names")
        .agg(
            _sum_copies_where(field_count > 0).alias("data_lines"),
            _sum_copies_where(field_count < F.size(header_columns)).alias(
                "short_lines"
            ),
            _sum_copies_where(field_count > F.size(header_columns)).alias("long_lines"),
        )
        .withColumns(
            {
                "source_taxi": source_taxi(),
                "names": F.coalesce(header_columns, F.array()),
            }
        )
        .withColumn("declared", _feed_column_names(lambda feed: feed.columns))
        .select(
            "file_name",
            "source_taxi",
            F.array_except(expected_columns, header_columns).alias("missing_columns"),
            F.filter(
                header_columns, lambda name: ~F.array_contains(expected_columns, name)
            ).alias("extra_columns"),
            (
                F.array_intersect(header_columns, expected_columns)
                != F.array_intersect(expected_columns, header_columns)
            ).alias("reordered"),
            "data_lines",
            "short_lines",
            "long_lines",
        )
    )


def cast_failures(files: CsvFiles) -> DataFrame:
    """Count blank, valid, lenient-only and invalid values per feed and numeric column.

    Identical strings are aggregated first, so each distinct value is classified only once.
    """
    columns = list(
        dict.fromkeys(name for feed in FEEDS for name in _numeric_columns(feed))
    )
    text = F.col("text")
    is_integer = F.col("column_name").isin(*INTEGER_COLUMNS)
    integer_status = F.when(text.rlike(INTEGER_PATTERN), "valid").when(
        text.rlike(INTEGRAL_DECIMAL_PATTERN), "lenient_only"
    )
    parse_status = (
        F.when(text.isNull() | (F.trim(text) == ""), "blank")
        .when(is_integer, integer_status.otherwise("invalid"))
        .when(text.rlike(DECIMAL_PATTERN), "valid")
        .otherwise("invalid")
    )
    fields = files.records(columns).unpivot(
        source_taxi(), columns, "column_name", "text"
    )
    return (
        count_by_key(fields, fields.columns)
        .withColumn("verdict", parse_status)
        .groupBy("source_taxi", "column_name")
        .agg(
            *(
                _sum_copies_where(F.col("verdict") == status).alias(status)
                for status in PARSE_STATUSES
            )
        )
        .filter(
            F.array_contains(_feed_column_names(_numeric_columns), F.col("column_name"))
        )
    )


def diff_corrections(files: CsvFiles) -> DataFrame:
    """Classify each correction line as ``new``, ``changed`` or ``unchanged`` relative to the original files.

    An insert-only merge would silently skip the changed lines. Original files are filtered to the corrected trips
    on read, then aggregated per trip and per line text, so heavily duplicated trips cause no join fan-out.
    """
    join_keys = ["source_taxi", *FILE_MONTH_COLUMNS, "trip"]
    trip_key = F.array_join(F.array(*_TRIP_KEY_COLUMNS), ",", "").alias("trip")
    lines = files.records(_TRIP_KEY_COLUMNS).select(
        *files.lines.columns, source_taxi(), *source_period(), trip_key
    )
    status = F.when(F.col("earlier_lines").isNull(), "new").when(
        F.col("equal_lines").isNull(), "changed"
    )
    with scratch_folder(lines.sparkSession, "corrections") as scratch:
        corrections = materialize(lines.filter(is_correction()), "corrections", scratch)
        corrected_keys = broadcast_if_small(
            materialize(corrections.select(*join_keys).distinct(), "trips", scratch)
        )
        original_lines = lines.filter(~is_correction()).join(
            corrected_keys, join_keys, "left_semi"
        )
        counts_by_text = materialize(
            count_by_key(original_lines, [*join_keys, "line_text"], "equal_lines"),
            "texts",
            scratch,
        )
        counts_by_trip = counts_by_text.groupBy(*join_keys).agg(
            F.sum("equal_lines").alias("earlier_lines")
        )
        joined_df = corrections.join(
            enable_skew_join(counts_by_trip), join_keys, "left"
        ).join(counts_by_text, [*join_keys, "line_text"], "left")
        diff_df = joined_df.select(
            "file_name",
            "line_no",
            status.otherwise("unchanged").alias("status"),
            F.coalesce("earlier_lines", F.lit(0)).alias("earlier_lines"),
        )
        return materialize(diff_df, "correction_diff")


def check_json_arrays(documents: DataFrame) -> DataFrame:
    """Return each file's size in bytes, whether it is a single complete JSON array, and if so its record count."""
    record_count = strict_json.strict_array_length(F.col("json_text"))
    return with_pushdown_barrier(
        documents, record_count=record_count.cast("bigint")
    ).select(
        "file_name",
        F.octet_length("json_text").cast("bigint").alias("size_bytes"),
        F.col("record_count").isNotNull().alias("is_array"),
        "record_count",
    )


def check_delivery(
    spark: SparkSession, source: str, check: str = "headers"
) -> DataFrame:
    """Run a check on a landing folder: ``headers``, ``casts`` or ``corrections`` for CSV files, or ``json``."""
    if check == "json":
        documents = Documents(spark, source)
        non_empty_results = materialize(
            check_json_arrays(documents.filled()), "json_check"
        )
        return non_empty_results.union(
            check_json_arrays(documents.empty(non_empty_results))
        )
    csv_checks = {
        "headers": header_drift,
        "casts": cast_failures,
        "corrections": diff_corrections,
    }
    if check not in csv_checks:
        raise ValueError(
            f"unknown check {check!r}; expected one of {[*csv_checks, 'json']}"
        )
    return csv_checks[check](CsvFiles.read(spark, source))


def _read_csv_files(spark: SparkSession, tables: str) -> CsvFiles:
    return CsvFiles.from_lines(read_table(spark, tables, "trip_csv_lines"))


def csv_header_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Compare each CSV file's header and per-line field counts with its feed's declared schema."""
    return header_drift(_read_csv_files(spark, tables))


def csv_cast_failures(spark: SparkSession, tables: str) -> DataFrame:
    """Count the CSV values that strict and lenient casts would turn into nulls."""
    return cast_failures(_read_csv_files(spark, tables))


def correction_diff(spark: SparkSession, tables: str) -> DataFrame:
    """Show which lines of the correction files are new, changed or already delivered."""
    return diff_corrections(_read_csv_files(spark, tables))


def json_file_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check that each JSON trip file is well formed, and report its size and record count."""
    return check_json_arrays(read_table(spark, tables, "trip_json_files"))
