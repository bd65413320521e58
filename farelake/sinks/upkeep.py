"""Maintenance for tables that accumulate small files from streaming micro-batches and merges."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.operators.frames import local_rows
from farelake.operators.lookup import broadcast_if_small
from farelake.sinks.folders import PartitionedParquetTable
from farelake.sinks.versioned import VersionedTable, partition_values_as_strings
from farelake.storage import TARGET_FILE_BYTES, materialize

_PLAN_SCHEMA = "_partition array<string>, _tasks int, _first_task int"


def read_versioned_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current snapshot of a keyed table maintained by a streaming job or a merge."""
    return VersionedTable.open(spark, folder).read()


def list_unused_folders(spark: SparkSession, folder: str) -> DataFrame:
    """List a versioned table's unreferenced directories, for a retention job to delete while no writer is active."""
    return local_rows(
        spark, zip(VersionedTable.open(spark, folder).unused_folders()), "folder string"
    )


def compact_versioned_table(
    spark: SparkSession, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a versioned table and return its file counts before and after. Must not run alongside other writers."""
    return compact(VersionedTable.open(spark, folder), file_bytes)


def compact(
    table: VersionedTable | PartitionedParquetTable, file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact partitions with more files than their size requires. Return per-partition file counts before and after.

    Each compacted partition is written by one task per output file.
    """
    partition_key = partition_values_as_strings(table.partition_by)
    target_files = F.ceil(F.col("bytes") / file_bytes)
    stats_df = materialize(
        get_partition_file_stats(table.read(), table.partition_by), "file_totals"
    )
    to_compact = (
        stats_df.filter(target_files < F.col("files"))
        .select(partition_key, target_files)
        .collect()
    )
    *task_offsets, total_tasks = accumulate(
        (num_tasks for _, num_tasks in to_compact), initial=0
    )
    plan_df = local_rows(
        table.spark,
        [(*row, offset) for row, offset in zip(to_compact, task_offsets)],
        _PLAN_SCHEMA,
    )

    def repartition_by_plan(df: DataFrame) -> DataFrame:
        joined_df = df.join(
            broadcast_if_small(plan_df), partition_key == F.col("_partition"), "left"
        )
        task_id = F.col("_first_task") + F.pmod(F.hash(*df.columns), F.col("_tasks"))
        return joined_df.repartitionById(total_tasks, task_id).select(*df.columns)

    table.rewrite({tuple(values) for values, _ in to_compact}, repartition_by_plan)
    counts_df = stats_df.selectExpr(
        *table.partition_by, "files AS files_before", "0 AS files_after"
    ).union(
        get_partition_file_stats(table.read(), table.partition_by).selectExpr(
            *table.partition_by, "0", "files"
        )
    )
    return counts_df.groupBy(*table.partition_by).agg(
        F.sum("files_before").alias("files_before"),
        F.sum("files_after").alias("files_after"),
    )


def get_partition_file_stats(
    scan_df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Return the count (``files``) and total size (``bytes``) of the non-empty files in each partition."""
    first_rows_df = scan_df.select(
        *partition_by, "_metadata.row_index", "_metadata.file_size"
    ).filter("row_index = 0")
    return first_rows_df.groupBy(*partition_by).agg(
        F.count("*").alias("files"), F.sum("file_size").alias("bytes")
    )
