"""Join helpers for dimension and lookup tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.frames import estimated_bytes

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024


def is_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the estimated size of ``df`` is within the limit. All broadcast hints rely on this check."""
    return estimated_bytes(df) <= limit_bytes


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. Larger inputs use a shuffle join, where Spark handles key skew."""
    return F.broadcast(df) if is_small(df, limit_bytes) else df


def broadcast_hint(
    dfs_by_alias: Mapping[str, DataFrame], limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> str:
    """Build a SQL broadcast hint for the aliases of small DataFrames; the SQL form of ``broadcast_if_small``."""
    small_aliases = [
        alias for alias, df in dfs_by_alias.items() if is_small(df, limit_bytes)
    ]
    return f"/*+ BROADCAST({', '.join(small_aliases)}) */" if small_aliases else ""


def enable_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregate to be joined on its grouping keys to a potentially skewed DataFrame.

    Spark would reuse the aggregate's partitioning, which prevents adaptive execution from splitting skewed partitions.
    This coalesce merges no partitions, but it hides the output partitioning, so the join gets its own shuffle.
    """
    return aggregated.coalesce(2**31 - 1)


def join_dimension(
    df: DataFrame,
    foreign_key: str,
    dimension: DataFrame,
    dimension_key: str,
    column_aliases: Mapping[str, str],
    default: str | None = None,
) -> DataFrame:
    """Left join ``df`` to ``dimension``, matching ``foreign_key`` to the unique ``dimension_key``.

    ``column_aliases`` maps dimension columns to their output names, which supports role-playing
    dimensions. ``default`` fills the nulls from unmatched keys and missing labels.
    """
    labels = (F.col(column).alias(name) for column, name in column_aliases.items())
    lookup = broadcast_if_small(
        dimension.select(F.col(dimension_key).alias("lookup_key"), *labels)
    )
    joined = df.join(lookup, F.col(foreign_key) == F.col("lookup_key"), "left").drop(
        "lookup_key"
    )
    return (
        joined
        if default is None
        else joined.fillna(default, list(column_aliases.values()))
    )
