"""Aggregate expressions shared by the batch reports and the revenue mart."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

AVERAGED_COLUMNS = ("passenger_count", "trip_distance")


def monthly_sums(amount_cols: Sequence[str]) -> list[Column]:
    """Sum each amount column as ``revenue_monthly_<column>``; ``fare_amount`` becomes ``revenue_monthly_fare``."""
    return [
        F.sum(name).alias("revenue_monthly_" + name.replace("fare_amount", "fare"))
        for name in amount_cols
    ]


def monthly_averages(avg_fn: Callable[[str], Column] = F.avg) -> list[Column]:
    return [avg_fn(name).alias(f"avg_monthly_{name}") for name in AVERAGED_COLUMNS]
