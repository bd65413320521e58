"""Schemas of the yellow and green trip feeds, and the ``Month`` type that identifies their monthly files."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

CODE_COLUMNS = ("vendorid", "ratecodeid", "pulocationid", "dolocationid")
INTEGER_COLUMNS = (*CODE_COLUMNS, "passenger_count", "payment_type", "trip_type")
FLAG_COLUMN = "store_and_fwd_flag"
FILE_MONTH_COLUMNS = ("source_year", "source_month")


class Month(NamedTuple):
    """A calendar month, formatted as ``2019-01``."""

    year: int
    month: int

    @classmethod
    def of(cls, day: date) -> Month:
        return cls(day.year, day.month)

    @classmethod
    def parse(cls, text: str) -> Month:
        return cls.of(date.fromisoformat(f"{text}-01"))

    @property
    def period(self) -> int:
        """The month as a ``YYYYMM`` integer, such as 201901."""
        return self.year * 100 + self.month

    def __str__(self) -> str:
        return f"{self.year:04}-{self.month:02}"


@dataclass(frozen=True)
class Feed:
    """A source of trip records. ``columns`` follows the order of its standard CSV header."""

    name: str
    pickup: str
    dropoff: str
    columns: tuple[str, ...]

    @property
    def service_type(self) -> str:
        """The feed's label in the warehouse."""
        return self.name.capitalize()

    @property
    def table(self) -> str:
        """The feed's raw table name, which is also its file name prefix."""
        return f"{self.name}_tripdata"

    @property
    def common_time_names(self) -> dict[str, str]:
        """Mapping from feed-specific timestamp columns to the names shared by both feeds."""
        return {self.pickup: "pickup_datetime", self.dropoff: "dropoff_datetime"}

    def types(
        self,
        *,
        code: str = "bigint",
        integer: str = "bigint",
        distance: str = "double",
        money: str = "double",
    ) -> dict[str, str]:
        """Return the Spark type of each column. Defaults match the lake schema; loads can override them."""
        non_money_types = {
            **dict.fromkeys(INTEGER_COLUMNS, integer),
            **dict.fromkeys(CODE_COLUMNS, code),
            self.pickup: "timestamp_ntz",
            self.dropoff: "timestamp_ntz",
            FLAG_COLUMN: "string",
            "trip_distance": distance,
        }
        return {column: non_money_types.get(column, money) for column in self.columns}


YELLOW = Feed(
    name="yellow",
    pickup="tpep_pickup_datetime",
    dropoff="tpep_dropoff_datetime",
    columns=(
        "vendorid",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        "passenger_count",
        "trip_distance",
        "ratecodeid",
        "store_and_fwd_flag",
        "pulocationid",
        "dolocationid",
        "payment_type",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
        "total_amount",
        "congestion_surcharge",
    ),
)

GREEN = Feed(
    name="green",
    pickup="lpep_pickup_datetime",
    dropoff="lpep_dropoff_datetime",
    columns=(
        "vendorid",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "store_and_fwd_flag",
        "ratecodeid",
        "pulocationid",
        "dolocationid",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
        "trip_type",
        "congestion_surcharge",
    ),
)

FEEDS = (YELLOW, GREEN)


def feed_named(name: str) -> Feed:
    for feed in FEEDS:
        if feed.name == name.lower():
            return feed
    raise ValueError(
        f"unknown feed {name!r}; expected one of {[feed.name for feed in FEEDS]}"
    )


def to_ddl_schema(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"{column} {data_type}" for column, data_type in column_types.items()
    )
