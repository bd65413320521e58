"""Partition sizing for jobs whose tasks sort or aggregate their entire input."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from farelake.storage import materialize

# A row takes ten to twenty times its Parquet size in a task's memory, and about three times in a shuffle.
TASK_BYTES = 16 * 1024 * 1024
SHUFFLE_RATIO = 3
MAX_SHUFFLE_TASKS = 50_000

_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
_ADVISORY_PARTITION_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITION_NUM_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_LOCK = Lock()
_active_contexts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str | None]] = {}


@contextmanager
def small_tasks(*inputs: DataFrame) -> Iterator[None]:
    """Limit partitions to about ``TASK_BYTES`` within the context, so more input means more tasks, not larger ones.

    Unlike ``repartition``, this adds no shuffle and preserves map-side aggregation before existing shuffles.
    Smaller configured sizes are kept, and the session's settings are restored when its last active context exits.
    Concurrent queries in the same session also get small partitions, which does not affect their results.
    """
    spark = inputs[0].sparkSession
    num_partitions = min(
        sum(map(_estimate_scan_bytes, inputs)) * SHUFFLE_RATIO // TASK_BYTES,
        MAX_SHUFFLE_TASKS,
    )
    with _LOCK:
        if not _active_contexts[spark]:
            _original_settings[spark] = {
                key: spark.conf.get(key, None)
                for key in (
                    _MAX_PARTITION_BYTES_KEY,
                    _ADVISORY_PARTITION_BYTES_KEY,
                    _INITIAL_PARTITION_NUM_KEY,
                )
            }
        for key in (_MAX_PARTITION_BYTES_KEY, _ADVISORY_PARTITION_BYTES_KEY):
            spark.conf.set(key, min(_get_conf_bytes(spark, key), TASK_BYTES))
        configured_partitions = spark.conf.get(
            _INITIAL_PARTITION_NUM_KEY, None
        ) or spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set(
            _INITIAL_PARTITION_NUM_KEY, max(int(configured_partitions), num_partitions)
        )
        _active_contexts[spark] += 1
    try:
        yield
    finally:
        with _LOCK:
            _active_contexts[spark] -= 1
            if not _active_contexts[spark]:
                del _active_contexts[spark]
                for key, value in _original_settings.pop(spark).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def summarize(aggregated: DataFrame, name: str) -> DataFrame:
    """Eagerly compute an aggregation over a large input under ``small_tasks`` and return the materialized result."""
    with small_tasks(aggregated):
        return materialize(aggregated, name)


def _get_conf_bytes(spark: SparkSession, key: str) -> int:
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
        spark.conf.get(key)
    )


def _estimate_scan_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the tables that ``rows`` scans, excluding those whose size is unknown to Spark."""
    unknown_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )
    return sum(size for size in sizes if size != unknown_size)
