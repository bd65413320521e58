"""Small helpers for combining and shaping DataFrames."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.storage import TARGET_FILE_BYTES


def local_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a job summary, that can be read without a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there is nothing to unite")
    if len(dfs) == 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is accurate for materialized data and too high after joins."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_task_count(materialized_df: DataFrame) -> int:
    """Return a task count that uses every core and limits each task to roughly ``TARGET_FILE_BYTES`` of input."""
    return max(
        materialized_df.sparkSession.sparkContext.defaultParallelism,
        estimated_bytes(materialized_df) // TARGET_FILE_BYTES,
    )


def repartition_if_small(materialized_df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores before expensive per-row work. Large tables are unchanged.

    A scan cannot split a Parquet row group, so a small table may otherwise be read by a single task.
    """
    cores = materialized_df.sparkSession.sparkContext.defaultParallelism
    return (
        materialized_df.repartition(cores)
        if estimated_bytes(materialized_df) < cores * TARGET_FILE_BYTES
        else materialized_df
    )


def rebalance_for_write(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows for a partitioned write: one task for a small partition, and many for a large one."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the ``with`` block. Partitions lost with an executor are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns behind a predicate pushdown barrier, so that later filters do not recompute them.

    Spark pushes a filter below a plain projection, inlining the expression at each reference.
    It cannot push a filter below a generator that produces the filtered column.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def is_in_dates(column: str, dates: Collection[date | None]) -> Column:
    """Build a predicate that a date column is in ``dates``, where None matches null. Supports partition pruning."""
    date_literals = "".join(f", DATE '{day.isoformat()}'" for day in dates if day)
    predicate = F.expr(f"({column} IN (NULL{date_literals})) IS TRUE")
    return predicate | F.col(column).isNull() if None in dates else predicate
