"""Three incremental load strategies for a staging table.

The table is partitioned by pickup month, which is derived from the trip key,
so each strategy reads and rewrites only the partitions affected by the incoming rows.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import Feed
from farelake.functions.times import month_start
from farelake.operators.dedup import deduplicate_by_key
from farelake.operators.merge import filter_after_high_watermark
from farelake.operators.sizing import small_tasks
from farelake.plans.warehouse.staging import (
    STAGED_COLUMNS,
    TRIP_KEY,
    stage_trips,
    get_staged_column_names,
)
from farelake.sinks.versioned import VersionedTable


class StagingTable:
    """The staging table for one feed. Writes are atomic: an interruption leaves the old or the new version."""

    def __init__(self, spark: SparkSession, folder: str, feed: Feed):
        self.feed = feed
        self.stored = VersionedTable(spark, folder, ["pickup_month"])

    def read(self) -> DataFrame:
        return self.stored.read().select(*STAGED_COLUMNS)

    def refresh(self, raw_df: DataFrame, full_refresh: bool = False) -> None:
        """Load trips after the pickup time high watermark. The first run or a full refresh loads everything.

        This is the cheapest strategy, but it permanently skips late-arriving trips, and a single
        far-future timestamp blocks subsequent loads.
        """
        if full_refresh or not self.stored.exists():
            with small_tasks(raw_df):
                self.stored.replace(self._staged(raw_df))
            return
        latest_month = max(
            (month for (month,) in self.stored.partitions() if month), default=None
        )
        latest_df = self.stored.read().filter(
            F.col("pickup_month") == F.lit(latest_month).cast("date")
        )
        with self._merging(raw_df):
            self.stored.upsert(
                filter_after_high_watermark(
                    self._staged(raw_df), latest_df, "pickup_datetime"
                ),
                TRIP_KEY,
            )

    def merge_newest(self, raw_df: DataFrame) -> None:
        """Upsert by trip key, inserting late trips and replacing re-sent ones. Keys containing a null never match."""
        with self._merging(raw_df):
            self.stored.upsert(self._staged(raw_df), TRIP_KEY)

    def merge_greatest(self, raw_df: DataFrame) -> None:
        """Insert late trips and keep the greatest row by column values for each trip key, matching a full rebuild."""

        def union_and_deduplicate(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            return deduplicate_by_key(
                existing_df.unionByName(incoming_df),
                TRIP_KEY,
                get_staged_column_names(self.feed),
            )

        with self._merging(raw_df):
            self.stored.merge(self._staged(raw_df), union_and_deduplicate)

    def _merging(self, raw_df: DataFrame) -> AbstractContextManager[None]:
        """Size tasks for both incoming and existing data, since a few late trips can affect every partition."""
        return (
            small_tasks(raw_df, self.stored.read())
            if self.stored.exists()
            else small_tasks(raw_df)
        )

    def _staged(self, raw_df: DataFrame) -> DataFrame:
        return stage_trips(raw_df, self.feed).withColumn(
            "pickup_month", month_start("pickup_datetime")
        )
