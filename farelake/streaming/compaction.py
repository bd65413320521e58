"""Small-file compaction for ride archives written by streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.sinks.folders import PartitionedParquetTable
from farelake.sinks.upkeep import compact
from farelake.storage import TARGET_FILE_BYTES
from farelake.streaming.archive import ARCHIVE_PARTITION_COLUMNS

_SUMMARY_INPUT_SCHEMA = "total_amount double, pickup_datetime timestamp_ntz, archive_year int, archive_month int"


def compact_archive(
    spark: SparkSession,
    folder: str,
    stream_output: str | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a JSON ride archive in place and return ride counts, revenue, pickup range and file counts per month.

    If a run is interrupted, the next one restores any missing data. A streaming sink's output cannot be compacted
    in place, because its metadata log lists every file. Pass it as ``stream_output`` instead: monthly partitions
    with new data are first copied to ``folder``.
    """
    archive = PartitionedParquetTable(
        spark, folder, ARCHIVE_PARTITION_COLUMNS, _SUMMARY_INPUT_SCHEMA
    )
    if archive.is_stream_output():
        raise ValueError(
            f"{folder} is a stream's output; name it as stream_output and compact into another folder"
        )
    archive.recover()
    if stream_output:
        archive.mirror(
            PartitionedParquetTable(
                spark, stream_output, ARCHIVE_PARTITION_COLUMNS, _SUMMARY_INPUT_SCHEMA
            ).read()
        )
    file_stats = compact(archive, file_bytes).withColumnsRenamed(
        {"archive_year": "year", "archive_month": "month"}
    )
    # Use a null-safe join because rides with out-of-range dates are in the null partition.
    join_condition = F.expr("archive_year <=> year AND archive_month <=> month")
    return (
        archive.read()
        .groupBy(*ARCHIVE_PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("rides"),
            F.sum("total_amount").alias("total_amount"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
        )
        .join(file_stats, join_condition, "left")
        .drop("year", "month")
    )
