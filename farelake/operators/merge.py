"""Insert-only merge, upsert and high-watermark filtering as DataFrame operations.

As in SQL MERGE, key comparison is not null-safe: a key that contains a null never matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.lookup import broadcast_if_small, is_small, enable_skew_join


def find_new_rows(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows whose key is not in the target, as in an insert-only merge. Duplicates are kept.

    For a small batch, the keys are broadcast and the target is scanned once without being shuffled. For a large
    one, the target keys are deduplicated, so any skew is on the side that adaptive execution can split.
    """
    target_keys = target.select(*keys)
    if is_small(source):
        source_keys = F.broadcast(source.select(*keys).distinct())
        existing_keys = F.broadcast(
            target_keys.join(source_keys, list(keys), "left_semi").distinct()
        )
    else:
        existing_keys = enable_skew_join(target_keys.distinct())
    return source.join(existing_keys, list(keys), "left_anti").select(*source.columns)


def upserted(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the target after an upsert: matched rows are fully replaced and unmatched source rows are inserted.

    ``source`` must be unique on ``keys``; apply ``deduplicate_by_key`` first if it is not.
    """
    unchanged = target.join(
        broadcast_if_small(source.select(*keys)), list(keys), "left_anti"
    )
    return source.unionByName(unchanged).select(*target.columns)


def filter_after_high_watermark(
    source: DataFrame, target: DataFrame, column: str
) -> DataFrame:
    """Return source rows where ``column`` exceeds the target's maximum, or is non-null if there is no maximum.

    The watermark is collected first, so the filter can be pushed down to the scan as a literal.
    """
    watermark = target.agg(F.max(column).cast("string")).first()[0]
    if watermark is None:
        return source.filter(F.col(column).isNotNull())
    return source.filter(
        F.col(column) > F.lit(watermark).cast(target.schema[column].dataType)
    )
