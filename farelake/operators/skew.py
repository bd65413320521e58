"""Hot key detection for operations that need all rows of a key in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.dedup import count_by_key

NUM_HASH_BUCKETS = 4096

# Buckets up to this size cannot overload a task, regardless of their share of the input.
HARMLESS_ROWS = 10_000


def hot_key_condition(df: DataFrame, key: Column) -> Column:
    """Return a predicate that matches all rows of every hot key, with some false positives from hash collisions.

    Scans the key once to count rows in a fixed number of hash buckets. A bucket over twice the mean size is hot.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(NUM_HASH_BUCKETS))
    bucket_counts = dict(
        count_by_key(df.select(bucket.alias("bucket")), ["bucket"]).collect()
    )
    threshold = max(2 * sum(bucket_counts.values()) / NUM_HASH_BUCKETS, HARMLESS_ROWS)
    return bucket.isin(
        [bucket_id for bucket_id, count in bucket_counts.items() if count > threshold]
    )
