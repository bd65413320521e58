"""Order-dependent statistics that stay parallel when group sizes are skewed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.dedup import count_by_key
from farelake.operators.lookup import broadcast_if_small
from farelake.storage import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    count_col: str,
) -> DataFrame:
    """Return, per key, the value count n and the value at rank ``ceil(quantile * n)`` for each quantile.

    Values are aggregated into a histogram before sorting, so the sort for a hot key is bounded
    by its number of distinct values, such as whole seconds, rather than its row count.
    """
    key_window = Window.partitionBy(*keys)
    histogram = count_by_key(df, [*keys, value_col]).select(
        *keys,
        value_col,
        F.sum("copies").over(key_window.orderBy(value_col)).alias("up_to_here"),
        F.sum("copies").over(key_window).alias(count_col),
    )
    percentiles = []
    for name, quantile in quantiles.items():
        reaches_rank = (
            F.col("up_to_here") * quantile.denominator
            >= F.col(count_col) * quantile.numerator
        )
        percentiles.append(F.min(F.when(reaches_rank, F.col(value_col))).alias(name))
    return histogram.groupBy(*keys).agg(F.max(count_col).alias(count_col), *percentiles)


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
    parent_dir: str | None = None,
) -> DataFrame:
    """Add the maximum ``value_col`` over the preceding rows with the same non-null keys; null for the first row.

    A plain window would sort all rows of a key in one task. Instead, the rows are range-partitioned,
    each partition is scanned independently, and only the partition maxima are carried forward.
    The partitions are materialized under ``parent_dir``, so a retried task sees the same boundaries.
    """
    range_partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "slice", F.spark_partition_id()
    )
    materialized = materialize(range_partitioned, "ordered_slices", parent_dir)
    preceding_partitions = (
        Window.partitionBy(*keys)
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_maxima = (
        materialized.groupBy(*keys, "slice")
        .agg(F.max(value_col).alias("slice_max"))
        .select(
            *keys,
            "slice",
            F.max("slice_max").over(preceding_partitions).alias("carried"),
        )
    )
    preceding_rows = (
        Window.partitionBy(*keys, "slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        materialized.withColumn(output_col, F.max(value_col).over(preceding_rows))
        .join(broadcast_if_small(prefix_maxima), [*keys, "slice"])
        .select(*df.columns, F.greatest(output_col, "carried").alias(output_col))
    )
