"""Resumable backfill of the lake from raw trip tables."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import FEEDS, Feed
from farelake.plans.lake.ingest import PARTITION_COLUMNS
from farelake.session import run_concurrently
from farelake.sources.lake import Lake, list_source_months
from farelake.sources.tables import read_table
from farelake.storage import Storage

log = logging.getLogger(__name__)


def backfill(
    spark: SparkSession,
    tables: str,
    lake_root: str,
    feeds: Sequence[Feed] = FEEDS,
    years: Sequence[int] = (),
    months: Sequence[int] = (),
    reload: bool = False,
    tagged: bool = False,
) -> None:
    """Write the selected months of the raw tables to the lake, using one job per feed.

    Each completed month gets a ``_SUCCESS`` marker and is skipped by later runs, so an interrupted
    backfill resumes where it left off. With ``reload``, completed months are overwritten too.
    """
    lake = Lake(spark, lake_root, tagged)
    storage = Storage(spark)

    def backfill_feed(feed: Feed) -> None:
        trips = read_table(spark, tables, feed.table)
        for column, values in (("source_year", years), ("source_month", months)):
            trips = trips.filter(F.col(column).isin(*values)) if values else trips
        marker_paths = {
            month: f"{lake.folder(feed, month)}/_SUCCESS"
            for month in list_source_months(trips)
        }
        pending_months = [
            month
            for month, path in marker_paths.items()
            if reload or not storage.exists(path)
        ]
        lake.replace_months(feed, trips, pending_months)
        for month in pending_months:
            storage.publish_text(marker_paths[month], "")
        log.info(
            "%s: wrote %d months, skipped %d",
            feed.name,
            len(pending_months),
            len(marker_paths) - len(pending_months),
        )

    run_concurrently(spark, backfill_feed, feeds)


def lake_inventory(spark: SparkSession, lake_root: str) -> DataFrame:
    """Return the row count, first and last pickup time, and revenue of each non-empty lake partition."""
    return (
        Lake(spark, lake_root)
        .read_united()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            F.sum("total_amount").alias("total_amount"),
        )
    )
