"""Publish the lake to a second storage root."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import FEEDS, FILE_MONTH_COLUMNS, Feed, Month
from farelake.operators.frames import local_rows
from farelake.session import run_concurrently
from farelake.sources.lake import Lake

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3

RECEIPT_SCHEMA = (
    "source_taxi string, source_year int, source_month int, destination string, "
    "source_rows bigint, published_rows bigint, published_total double, verified boolean"
)


class PublishError(Exception):
    """Raised when a month's published row count still differs from the source after all attempts."""


class _Totals(NamedTuple):
    rows: int = 0
    amount: float | None = None


def publish(
    spark: SparkSession,
    lake_root: str,
    destination_root: str,
    feeds: Sequence[Feed] = FEEDS,
    tagged: bool = False,
) -> DataFrame:
    """Copy every month of the lake to a destination, verify row counts, and return a receipt per month.

    Months with mismatched row counts are retried. Raises ``PublishError`` if any remain after ``MAX_ATTEMPTS``.
    """
    lake = Lake(spark, lake_root)
    destination = Lake(spark, destination_root, tagged)
    if lake.root == destination.root:
        raise ValueError("the destination must not be the lake itself")
    receipts = run_concurrently(
        spark, lambda feed: _publish_feed(lake, destination, feed), feeds
    )
    return local_rows(
        spark,
        [receipt for feed_receipts in receipts for receipt in feed_receipts],
        RECEIPT_SCHEMA,
    )


def _publish_feed(lake: Lake, destination: Lake, feed: Feed) -> list[tuple]:
    months = lake.months(feed)
    if not months:
        return []
    source_totals, pending = _compute_monthly_totals(lake, feed), months
    for attempt in range(1, MAX_ATTEMPTS + 1):
        destination.replace_months(feed, lake.read(feed), pending, by_month=True)
        published_totals = _compute_monthly_totals(destination, feed)
        pending = [
            month
            for month in pending
            if published_totals[month].rows != source_totals[month].rows
        ]
        if not pending:
            return [
                (
                    feed.name,
                    *month,
                    destination.folder(feed, month),
                    source_totals[month].rows,
                    *published_totals[month],
                    True,
                )
                for month in months
            ]
        log.warning(
            "%s: %d months are incomplete after attempt %d",
            feed.name,
            len(pending),
            attempt,
        )
    raise PublishError(
        f"{feed.name} did not arrive whole for {', '.join(map(str, pending))}"
    )


def _compute_monthly_totals(lake: Lake, feed: Feed) -> defaultdict[Month, _Totals]:
    totals_df = (
        lake.read(feed)
        .groupBy(*FILE_MONTH_COLUMNS)
        .agg(F.count("*"), F.sum("total_amount"))
    )
    totals = {
        Month(year, month): _Totals(row_count, amount)
        for year, month, row_count, amount in totals_df.collect()
    }
    return defaultdict(_Totals, totals)
