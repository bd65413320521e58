"""Tests for the candidate trip key audit, using synthetic trips."""

import math
import re
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from farelake.feeds import FEEDS, GREEN, YELLOW
from farelake.operators import skew
from farelake.plans.quality import duplicates, sql
from tests.support import (
    NOON,
    assert_matches_sql,
    get_executed_plan,
    collect_sorted_rows,
    make_trip,
    write_table,
)


def stored(directory, yellow_trips, green_trips=()):
    write_table(directory, YELLOW.table, yellow_trips)
    write_table(directory, GREEN.table, green_trips)
    return str(directory)


def make_trips_per_minute(count):
    return [
        make_trip(pickup=str(NOON + timedelta(minutes=minute)))
        for minute in range(count)
    ]


@pytest.fixture
def shuffled_rows(spark, monkeypatch):
    """Return a function that audits a directory of tables and returns the row count of each shuffle stage."""
    monkeypatch.setattr(duplicates, "summarize", lambda totals, purpose: totals)

    def get_shuffle_row_counts(tables_dir):
        audit_df = duplicates.trip_key_audit(spark, tables_dir)
        get_executed_plan(audit_df)
        plan = spark._jvm.PythonSQLUtils.explainString(
            audit_df._jdf.queryExecution(), "formatted"
        )
        return [
            float(row_count)
            for row_count in re.findall(
                r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan
            )
        ]

    return get_shuffle_row_counts


def test_trips_with_unique_keys_are_shuffled_once(tmp_path, shuffled_rows):
    assert (
        1000 <= sum(shuffled_rows(stored(tmp_path, make_trips_per_minute(1000)))) < 1100
    )


def test_hot_key_duplicates_are_aggregated_before_shuffle(tmp_path, shuffled_rows):
    trips = make_trips_per_minute(1000) + [make_trip()] * 2 * skew.HARMLESS_ROWS
    assert 1000 <= sum(shuffled_rows(stored(tmp_path, trips))) < 1100


def test_hot_keys_are_detected_with_few_false_positives(spark):
    df = spark.range(100_000).selectExpr(
        "CASE id % 5 WHEN 0 THEN -1 WHEN 1 THEN NULL ELSE id END AS key"
    )
    non_hot_df = df.filter(~skew.hot_key_condition(df, F.col("key")))
    assert (
        non_hot_df.filter("key = -1 OR key IS NULL").isEmpty()
        and non_hot_df.count() > 59_000
    )


@pytest.mark.parametrize(
    "harmless_rows", [skew.HARMLESS_ROWS, 6, 0], ids=["none hot", "some hot", "all hot"]
)
def test_audit_of_nulls_duplicates_and_special_floats_is_independent_of_skew_threshold(
    spark, tmp_path, monkeypatch, harmless_rows
):
    monkeypatch.setattr(skew, "HARMLESS_ROWS", harmless_rows)
    rng = Random(1)

    def make_trip_variants(feed, minute):
        pickup = NOON + timedelta(minutes=minute)
        overrides = [
            {},
            {"source_month": 2},
            {"vendorid": None},
            {"pulocationid": 123, "dolocationid": 4},
            {"pulocationid": None, "dolocationid": 1234},
            {feed.pickup: pickup + timedelta(seconds=0.5)},
            {feed.dropoff: None},
            {feed.pickup: None, feed.dropoff: pickup},
            dict.fromkeys(feed.columns),
            *(
                {column: value}
                for column in ("fare_amount", "tip_amount")
                for value in (0.0, -0.0, math.nan)
            ),
        ]
        return [
            make_trip(feed, str(pickup)) | override
            for override in rng.choices(overrides, k=rng.randint(1, 5))
        ]

    tables_dir = stored(
        tmp_path,
        *(
            [row for minute in range(500) for row in make_trip_variants(feed, minute)]
            for feed in FEEDS
        ),
    )
    assert_matches_sql(
        duplicates.trip_key_audit(spark, tables_dir), tables_dir, sql.TRIP_KEY_AUDIT
    )


def test_concatenated_keys_collide_on_ambiguous_vendor_year_boundary(spark, tmp_path):
    # Deliberately corrupt: vendor -1 with year 2019 concatenates to the same string as a null vendor with year -12019.
    negative_year_pickup = {
        YELLOW.pickup: int(np.datetime64("-12019-01-05T08:00:00", "us").astype("int64"))
    }
    audit_df = duplicates.trip_key_audit(
        spark,
        stored(
            tmp_path,
            [make_trip(vendorid=-1), make_trip(vendorid=None) | negative_year_pickup],
        ),
    )
    assert collect_sorted_rows(audit_df.filter("shared_keys > 0")) == [
        ("Yellow", "joined_text", 2, 1, 1, 2)
    ]


def test_empty_feeds_produce_empty_audit(spark, tmp_path):
    assert duplicates.trip_key_audit(spark, stored(tmp_path, [])).isEmpty()
