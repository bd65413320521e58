"""Tests for reading from and writing to a relational database."""

from datetime import datetime, timedelta

import pytest

from farelake.operators.frames import local_rows
from tests.support import collect_sorted_rows

COLUMNS = ["key", "number"]


@pytest.fixture
def frame(spark):
    return lambda *rows: local_rows(spark, rows, "key int, number int")


def test_replace_overwrites_existing_rows(database, frame):
    database.create_schema("reports")
    database.create_schema("reports")
    assert not database.has_table("reports.numbers")
    database.replace(frame((1, 1), (2, 2)), "reports.numbers")
    assert database.replace(frame((3, None)), "reports.numbers", indexes=["key"]) == 1
    assert database.has_table("reports.numbers") and not database.has_table("numbers")
    assert collect_sorted_rows(database.read("reports.numbers")) == [(3, None)]


def test_has_table_does_not_treat_underscore_as_wildcard(database, frame):
    database.create_table("a1b", frame())
    assert not database.has_table("a_b")


def test_replace_reloads_when_task_retry_writes_duplicates(
    database, frame, monkeypatch
):
    original_count = database.count
    pending_duplicates = [1]

    def count_with_injected_duplicate(table):
        if pending_duplicates:
            database.execute(
                f"INSERT INTO {table} VALUES ({pending_duplicates.pop()}, 1)"
            )
        return original_count(table)

    monkeypatch.setattr(database, "count", count_with_injected_duplicate)
    database.replace(frame((1, 1)), "numbers")
    assert not pending_duplicates and collect_sorted_rows(database.read("numbers")) == [
        (1, 1)
    ]


def test_persistent_row_count_mismatch_raises_and_preserves_existing_table(
    database, frame, monkeypatch
):
    database.replace(frame((1, 1)), "numbers")
    monkeypatch.setattr(database, "count", lambda table: 2)
    with pytest.raises(OSError, match="3 attempts"):
        database.replace(frame((2, 2)), "numbers")
    assert collect_sorted_rows(database.read("numbers")) == [(1, 1)]
    assert database.read("sys.systables").filter("tabletype = 'T'").count() == 1


def test_time_slices_are_balanced_despite_outlier_timestamps(spark, database):
    timestamps = [datetime(2019, 3, 9) + timedelta(hours=hours) for hours in range(88)]
    source_df = local_rows(
        spark,
        zip([datetime(2009, 1, 1), *timestamps, datetime(2033, 1, 1), None]),
        "time timestamp_ntz",
    )
    database.replace(source_df, "times", indexes=["time"])
    predicates = database.time_slices("times", "time")
    result_df = database.read("times", predicates)
    assert result_df.dtypes == source_df.dtypes and collect_sorted_rows(
        result_df
    ) == collect_sorted_rows(source_df)
    assert [
        database.read("times", [predicate]).count() for predicate in predicates
    ] == pytest.approx([30, 30, 30, 1], abs=1)


def test_insert_only_merge_and_upsert_run_in_database(database, frame):
    database.replace(frame((1, 1), (2, 2)), "target")
    database.replace(frame((2, 20), (3, 30), (3, 30)), "staging")
    assert [
        database.insert_unseen("target", "staging", "key", COLUMNS) for _ in range(2)
    ] == [2, 0]
    database.replace(frame((1, None), (4, 40)), "staging")
    database.upsert("target", "staging", ["key"], COLUMNS)
    assert collect_sorted_rows(database.read("target")) == [
        (1, None),
        (2, 2),
        (3, 30),
        (3, 30),
        (4, 40),
    ]
