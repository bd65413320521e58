"""Finding and removing repeated rows. All of it pre-aggregates, so a hot key shuffles one row per task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Keep one row per key: the greatest by ``order_by``, with ties broken by the remaining columns.

    Null keys compare equal, and null values rank lowest. Because every column is compared, the result does not
    depend on row order or partitioning. List the most selective key first, since Spark sorts on it.
    """
    sort_columns = [
        column
        for column in dict.fromkeys([*order_by, *df.columns])
        if column not in keys
    ]
    if not sort_columns:
        return df.distinct()
    deduplicated = df.groupBy(*keys).agg(
        F.max(F.struct(*sort_columns)).alias("survivor")
    )
    return deduplicated.select(
        *(name if name in keys else f"survivor.{name}" for name in df.columns)
    )


def count_by_key(
    df: DataFrame, keys: Sequence[str], count_column: str = "copies"
) -> DataFrame:
    """Count the rows for each distinct combination of ``keys``."""
    return df.groupBy(*keys).agg(F.count("*").alias(count_column))


def find_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    count_column: str = "copies",
    or_where: Column | bool = False,
) -> DataFrame:
    """Return the combinations of ``keys`` that occur more than once or match ``or_where``, with their row counts."""
    return count_by_key(df, keys, count_column).filter(
        (F.col(count_column) > 1) | or_where
    )
