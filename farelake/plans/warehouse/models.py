"""Warehouse model definitions: the dependencies, materialization and data tests of each relation."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from farelake.feeds import GREEN, YELLOW, Feed
from farelake.operators.expectations import (
    AcceptedValues,
    Expectation,
    NotNull,
    Unique,
    UniqueCombination,
)
from farelake.plans.warehouse import marts
from farelake.plans.warehouse.staging import stage_trips
from farelake.sources.tables import LOOKUPS

LAYERS = ("raw", "lookup", "staging", "intermediate", "marts")


@dataclass(frozen=True)
class Model:
    """A view defined by SQL text, or a table defined by a function of its ``sources`` and ``upstream`` models.

    ``lookups`` are the upstream models that a view joins using the model name as the alias, and may broadcast.
    ``staged_feed`` is set for staging tables, and ``is_per_trip`` for tables with one row per staged trip.
    ``short_cut`` is an equivalent model that is cheaper to compute when the upstream tables are not materialized.
    """

    name: str
    layer: str
    definition: str | Callable[..., DataFrame]
    sources: tuple[str, ...] = ()
    upstream: tuple[str, ...] = ()
    lookups: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    tests: tuple[Expectation, ...] = ()
    staged_feed: Feed | None = None
    is_per_trip: bool = False
    short_cut: Model | None = None

    @property
    def is_view(self) -> bool:
        return isinstance(self.definition, str)


def _not_null_tests(*columns: str) -> tuple[NotNull, ...]:
    return tuple(map(NotNull, columns))


_TRIP_TESTS = _not_null_tests(
    "vendor_id",
    "pickup_location_id",
    "dropoff_location_id",
    "pickup_datetime",
    "dropoff_datetime",
)
_ZONE_TESTS = (
    Unique("location_id"),
    *_not_null_tests("location_id", "borough", "zone", "service_zone"),
)
_SERVICE_TYPE_TEST = AcceptedValues("service_type", ("Green", "Yellow"))

# Codes documented by the data providers. Vendor 4 is undocumented, but common in the yellow feed.
_CODE_TESTS = (
    AcceptedValues("ratecode_id", (1, 2, 3, 4, 5, 6, 99)),
    AcceptedValues("payment_type", (1, 2, 3, 4, 5, 6)),
    AcceptedValues("store_and_forward_flag", ("Y", "N")),
)
_FEED_TESTS = {
    GREEN: (AcceptedValues("vendor_id", (1, 2)), AcceptedValues("trip_type", (1, 2))),
    YELLOW: (AcceptedValues("vendor_id", (1, 2, 4)),),
}


def _lookup_model(name: str) -> Model:
    code_col, label_col = LOOKUPS[name]
    return Model(
        name,
        "lookup",
        lambda df: df.selectExpr(
            f"bigint({code_col}) AS {code_col}", f"string({label_col}) AS {label_col}"
        ),
        sources=(name,),
        tests=(Unique(code_col), NotNull(code_col)),
    )


def _staging_model(feed: Feed) -> Model:
    return Model(
        f"stg_{feed.table}",
        "staging",
        partial(stage_trips, feed=feed),
        sources=(feed.table,),
        tests=(*_TRIP_TESTS, *_CODE_TESTS, *_FEED_TESTS[feed]),
        staged_feed=feed,
    )


STAGING_MODELS = (_staging_model(GREEN), _staging_model(YELLOW))

_ALL_MODELS = (
    *map(_lookup_model, LOOKUPS),
    *STAGING_MODELS,
    Model(
        "stg_taxi_zones",
        "staging",
        marts.ZONES_VIEW,
        sources=("taxi_zones",),
        tests=_ZONE_TESTS,
    ),
    Model(
        "int_trips_unioned",
        "intermediate",
        marts.UNIONED_VIEW,
        upstream=("stg_green_tripdata", "stg_yellow_tripdata"),
    ),
    Model(
        "int_trips_clean_and_enrich",
        "intermediate",
        marts.ENRICHED_VIEW,
        upstream=("int_trips_unioned", "payment_type_lookup"),
        lookups=("payment_type_lookup",),
        tests=(Unique("trip_id"), NotNull("trip_id")),
    ),
    Model(
        "dim_zones",
        "marts",
        lambda zones: zones,
        upstream=("stg_taxi_zones",),
        tests=_ZONE_TESTS,
    ),
    Model(
        "fct_trips",
        "marts",
        marts.trip_facts,
        upstream=("int_trips_clean_and_enrich", "dim_zones"),
        partition_by=("pickup_month",),
        cluster_by=("service_type", "pickup_borough"),
        tests=(
            Unique("trip_id"),
            *_not_null_tests("trip_id", "service_type"),
            *_TRIP_TESTS,
            _SERVICE_TYPE_TEST,
        ),
        is_per_trip=True,
    ),
    Model(
        "fct_monthly_zone_revenue",
        "marts",
        marts.monthly_zone_revenue,
        upstream=("fct_trips",),
        partition_by=("revenue_month",),
        cluster_by=("service_type", "pickup_zone"),
        tests=(
            UniqueCombination(marts.MART_KEY),
            *_not_null_tests(
                *marts.MART_KEY, "revenue_monthly_total_amount", "total_monthly_trips"
            ),
            _SERVICE_TYPE_TEST,
        ),
        short_cut=Model(
            "fct_monthly_zone_revenue",
            "marts",
            marts.monthly_zone_revenue_of_trips,
            upstream=("int_trips_unioned", "dim_zones"),
        ),
    ),
)

MODELS = {model.name: model for model in _ALL_MODELS}


def select_models(selectors: Iterable[str] = ()) -> list[Model]:
    """Return the selected models, or all models by default. ``+name`` also selects all upstream dependencies."""
    selected_names: set[str] = set()
    pending = list(selectors) or list(MODELS)
    while pending:
        selector = pending.pop()
        name = selector.removeprefix("+")
        if name not in MODELS:
            raise ValueError(f"unknown model {name!r}; expected one of {list(MODELS)}")
        selected_names.add(name)
        if selector.startswith("+"):
            pending += [f"+{parent}" for parent in MODELS[name].upstream]
    return [model for model in _ALL_MODELS if model.name in selected_names]
