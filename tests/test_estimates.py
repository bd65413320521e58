"""Tests that approximate aggregations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from farelake.plans.analytics import estimates
from farelake.sources.sql import PICKUP_MONTH, RAW_TRIPS
from tests.support import data_folder, run_sql


@pytest.fixture(params=["sf0.1", "awkward"])
def tables(request, awkward_tables):
    """Use the largest datasets, since sketches are exact on small inputs."""
    return awkward_tables if request.param == "awkward" else data_folder(request.param)


def by_key(table, key_length):
    rows = (tuple(row.values()) for row in table.to_pylist())
    return {row[:key_length]: row[key_length:] for row in rows}


def test_approx_quantiles_are_observed_fares_within_rank_tolerance(spark, tables):
    sorted_fares_sql = f"""SELECT service_type, {PICKUP_MONTH}, list(fare_amount ORDER BY fare_amount)
                       FROM ({RAW_TRIPS}) WHERE fare_amount IS NOT NULL GROUP BY ALL"""
    exact = by_key(run_sql(tables, sorted_fares_sql), 2)
    estimated = by_key(estimates.approx_fare_quantiles(spark, tables).toArrow(), 2)
    assert estimated.keys() == exact.keys()
    for key, (count, *quantiles) in estimated.items():
        (fares,), tolerance = exact[key], 0.002 * count + 1
        assert count == len(fares) and quantiles == sorted(quantiles)
        for probability, fare in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(fares, fare) + 1
            max_rank = bisect_right(fares, fare)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_distinct_counts_are_within_five_percent(spark, tables):
    counts_sql = f"""
        SELECT service_type, source_year, source_month, count(*),
               count(DISTINCT (vendorid, ratecodeid, pickup_datetime, dropoff_datetime, route)),
               count(DISTINCT route) FILTER (pulocationid + dolocationid IS NOT NULL)
        FROM (SELECT *, (pulocationid, dolocationid) AS route FROM ({RAW_TRIPS}))
        GROUP BY service_type, ROLLUP (source_year, source_month)"""
    exact = by_key(run_sql(tables, counts_sql), 3)
    estimated = by_key(estimates.approx_distinct_trips(spark, tables).toArrow(), 3)
    assert estimated.keys() == exact.keys()
    for key, (row_count, *distinct_counts) in exact.items():
        assert estimated[key][0] == row_count
        assert estimated[key][1:] == pytest.approx(distinct_counts, rel=0.05, abs=2)
