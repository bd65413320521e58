"""Tests for the revenue reports and the product report."""

from datetime import datetime
from decimal import Decimal

import pytest

from farelake.feeds import GREEN, YELLOW
from farelake.operators.frames import local_rows
from farelake.plans.reports import products
from farelake.sources.lake import Lake
from tests.support import make_raw_trips_df, collect_sorted_rows, make_trip

JANUARY = datetime(2019, 1, 1)
KEY_COLUMNS = ("service_type", "revenue_zone", "revenue_month")
REPORT_COLUMNS = (*KEY_COLUMNS, "revenue_monthly_fare", "avg_monthly_passenger_count")

EXPECTED_REPORT_2019 = [
    ("green", 12, JANUARY, 7.0, 1.0),
    ("yellow", 12, JANUARY, 12.0, 2.0),
    ("yellow", None, None, None, None),
]
EXPECTED_REPORT_2020 = [("yellow", 12, JANUARY, 7.0, 1.0)]


@pytest.fixture(scope="module")
def lake_root(spark, tmp_path_factory):
    """Return the root of a lake with a duplicate trip, a refund, a trip with nulls and one that arrived a year late."""
    lake = Lake(spark, str(tmp_path_factory.mktemp("lake")))
    null_trip = make_trip(
        pickup=None, pulocationid=None, fare_amount=None, passenger_count=None
    )
    yellow_trips = [
        make_trip(),
        make_trip(),
        make_trip(fare_amount=-2.0, passenger_count=4),
        null_trip,
        make_trip(source_year=2020),
    ]
    lake.replace_months(YELLOW, make_raw_trips_df(spark, YELLOW, yellow_trips))
    lake.replace_months(GREEN, make_raw_trips_df(spark, GREEN, [make_trip(GREEN)]))
    return lake.root


def test_brand_ranking_distinguishes_missing_from_null(spark, tmp_path):
    page = """{"products": [{"price": 1.00}, {"price": 1.01, "stock": 3}, {"brand": null, "price": 5},
                            {"brand": "", "price": "7"}]}"""
    pages_df = local_rows(spark, [[page], [page[:-1]]], "json_text string")
    saved_df = products.save_product_fields(
        pages_df, str(tmp_path), ["brand", "price", "stock"]
    )
    assert (
        collect_sorted_rows(saved_df.selectExpr("string(stock)"))
        == [("3",)] + [("N/A",)] * 3
    )
    ranking = products.average_price_by_brand(saved_df).collect()
    assert ranking == [(None, 5), ("N/A", Decimal("1.01")), ("", None)]


def test_duplicate_json_keys_and_non_object_elements_do_not_drop_page(spark):
    pages = [
        '{"products": [{"id": 1, "id": 2, "brand": "A", "price": 10}, {"brand": "B", "price": 1, "price": 3}]}',
        '{"products": [7, "{\\"brand\\": \\"C\\"}", null, {"brand": "A", "price": 2}]}',
        '{"products": "[{\\"brand\\": \\"D\\"}]"}',
    ]
    products_df = products.extract_product_fields(
        local_rows(spark, zip(pages), "json_text string")
    )
    assert collect_sorted_rows(products.average_price_by_brand(products_df)) == [
        ("A", 6),
        ("B", 3),
    ]
