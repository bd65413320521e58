"""Crash-safe, in-place rewrites of plain Parquet directories.

Spark's overwrite clears a directory just before moving the new files in, and discards those files if it is
interrupted in between. To prevent data loss, the rows are first written to a backup that the next run can restore.
Concurrent writes to the same directories are not supported.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.operators.frames import rebalance_for_write
from farelake.sinks.versioned import Partition, partition_values_as_strings
from farelake.storage import Storage

log = logging.getLogger(__name__)


def filter_partitions(
    df: DataFrame, partition_by: Sequence[str], partitions: Collection[Partition]
) -> DataFrame:
    """Filter ``df`` to the given partitions, using a predicate that supports partition pruning."""
    targets = F.array(
        *(F.lit(list(values)).cast("array<string>") for values in partitions)
    )
    return df.filter(
        F.array_contains(
            targets.cast("array<array<string>>"),
            partition_values_as_strings(partition_by),
        )
    )


def find_incomplete_partitions(
    df: DataFrame, expected_df: DataFrame, partition_by: Sequence[str]
) -> set[Partition]:
    """Return the partitions in which ``df`` has fewer rows than ``expected_df``."""
    deltas_df = expected_df.select(*partition_by, F.lit(1).alias("lack")).union(
        df.select(*partition_by, F.lit(-1))
    )
    incomplete_df = (
        deltas_df.groupBy(*partition_by)
        .agg(F.sum("lack").alias("lack"))
        .filter("lack > 0")
    )
    return {
        tuple(values)
        for (values,) in incomplete_df.select(
            partition_values_as_strings(partition_by)
        ).collect()
    }


class SafeRewrite:
    """Rewrites partitions via a backup in ``folder``. ``overwrite`` must replace the partitions found in its input."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: Sequence[str],
        overwrite: Callable[[DataFrame], None],
    ):
        self._spark, self._storage = spark, Storage(spark)
        self._folder = folder
        self._partition_by = partition_by
        self._overwrite = overwrite

    def run(
        self,
        df: DataFrame,
        apply_layout: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Overwrite whole partitions with ``df``, which may read from them and must preserve their row counts."""
        backup = self._storage.new_folder(self._folder, "_rewrite")
        df.write.parquet(f"{backup.path}/rows")
        self._storage.publish_text(f"{backup.path}/_COPIED", "")
        self._overwrite(
            apply_layout(
                self._spark.read.schema(df.schema).parquet(f"{backup.path}/rows")
            )
        )
        self._storage.publish_text(f"{backup.path}/_DONE", "")
        backup.remove()

    def recover(self, read_current: Callable[[], DataFrame]) -> None:
        """Restore partitions left incomplete by an interrupted run. Its backup is marked as done, but not deleted."""
        for marker_path in list(
            self._storage.glob(f"{self._folder}/_rewrite_*/_COPIED")
        ):
            backup_dir = marker_path.rpartition("/")[0]
            if not self._storage.exists(f"{backup_dir}/_DONE"):
                backup_df = self._spark.read.parquet(f"{backup_dir}/rows")
                if incomplete := find_incomplete_partitions(
                    read_current(), backup_df, self._partition_by
                ):
                    self._overwrite(
                        filter_partitions(backup_df, self._partition_by, incomplete)
                    )
                self._storage.publish_text(f"{backup_dir}/_DONE", "")
                log.warning(
                    "restored %d partitions from %s, which is no longer needed",
                    len(incomplete),
                    backup_dir,
                )


class PartitionedParquetTable:
    """A plain Parquet table with Hive-style partitioning. ``schema`` is the fallback when there are no data files."""

    def __init__(
        self, spark: SparkSession, root: str, partition_by: Sequence[str], schema: str
    ):
        self.spark = spark
        self.partition_by = tuple(partition_by)
        self._storage = Storage(spark)
        self.root = self._storage.qualify(root)
        self._declared = StructType.fromDDL(schema)
        self._rewrite = SafeRewrite(spark, self.root, partition_by, self._overwrite)

    def is_stream_output(self) -> bool:
        """Return whether a streaming sink's metadata log tracks the files, in which case they must not be modified."""
        return self._storage.exists(f"{self.root}/_spark_metadata")

    def read(self) -> DataFrame:
        """Read the table, merging the schemas of all files."""
        partition_glob = "".join(f"/{column}=*" for column in self.partition_by)
        if not any(self._storage.glob(f"{self.root}{partition_glob}/*.parquet")):
            return self.spark.read.schema(self._declared).parquet(self.root)
        stored_df = (
            self.spark.read.option("mergeSchema", True)
            .parquet(self.root)
            .drop(*self.partition_by)
        )
        schema = StructType(
            [
                *stored_df.schema,
                *(self._declared[column] for column in self.partition_by),
            ]
        )
        return self.spark.read.schema(schema).parquet(self.root)

    def recover(self) -> None:
        self._rewrite.recover(self.read)

    def rewrite(
        self,
        partitions: Collection[Partition],
        apply_layout: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the given partitions, using ``apply_layout`` to distribute their rows across write tasks."""
        if partitions:
            self._rewrite.run(
                filter_partitions(self.read(), self.partition_by, partitions),
                apply_layout,
            )

    def mirror(self, source_df: DataFrame) -> None:
        """Sync from an append-only table, overwriting the partitions in which ``source_df`` has more rows."""
        self._storage.make_folder(self.root)
        if stale := find_incomplete_partitions(
            self.read(), source_df, self.partition_by
        ):
            self._overwrite(
                rebalance_for_write(
                    filter_partitions(source_df, self.partition_by, stale),
                    self.partition_by,
                )
            )

    def _overwrite(self, df: DataFrame) -> None:
        if self.is_stream_output():
            raise ValueError(
                f"a stream lists the files in {self.root}, so they cannot be replaced"
            )
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.root, mode="overwrite", partitionBy=list(self.partition_by))
