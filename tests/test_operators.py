"""Tests for deduplication, merges, lookups, order statistics and data quality expectations."""

import math
from datetime import date
from fractions import Fraction
from itertools import accumulate
from random import Random

import pytest

from farelake.operators import expectations
from farelake.operators.dedup import deduplicate_by_key, find_duplicate_keys
from farelake.operators.expectations import (
    AcceptedValues,
    NotNull,
    Unique,
    UniqueCombination,
)
from farelake.operators.frames import is_in_dates, local_rows, union_all
from farelake.operators.lookup import join_dimension
from farelake.operators.merge import (
    filter_after_high_watermark,
    find_new_rows,
    upserted,
)
from farelake.operators.ordered import exact_percentiles, with_preceding_max
from tests.support import collect_sorted_rows, evaluate_expression

KEY_TEXT_SCHEMA = "key int, text string"


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplicate_keeps_greatest_row_per_key(spark, partitions):
    rows = [
        (1, 1, "z"),
        (1, 2, None),
        (1, None, "zz"),
        (None, 1, "Z"),
        (None, 1, "é"),
        (2, None, None),
    ] * 2
    df = local_rows(spark, rows, "key int, number int, text string").repartition(
        partitions
    )
    assert collect_sorted_rows(deduplicate_by_key(df, ["key"])) == [
        (1, 2, None),
        (2, None, None),
        (None, 1, "é"),
    ]
    assert collect_sorted_rows(deduplicate_by_key(df, ["key"], ["text"]))[0] == (
        1,
        None,
        "zz",
    )
    assert deduplicate_by_key(df, df.columns).count() == 6


def test_find_duplicate_keys_treats_nulls_as_equal(spark):
    df = local_rows(spark, [(None, "a"), (None, "b"), (1, "a")], KEY_TEXT_SCHEMA)
    assert collect_sorted_rows(find_duplicate_keys(df, ["key"])) == [(None, 2)]


@pytest.mark.parametrize("small_batch", [True, False])
def test_insert_only_merge_keeps_duplicates_and_null_keys(
    spark, monkeypatch, small_batch
):
    monkeypatch.setattr("farelake.operators.merge.is_small", lambda df: small_batch)
    target_df = local_rows(
        spark, [(1, "old"), (1, "old"), (None, "old")], KEY_TEXT_SCHEMA
    )
    source_df = local_rows(
        spark, [(1, "new"), (2, "new"), (2, "new"), (None, "new")], KEY_TEXT_SCHEMA
    )
    assert collect_sorted_rows(find_new_rows(target_df, source_df, ["key"])) == [
        (2, "new"),
        (2, "new"),
        (None, "new"),
    ]


def test_upsert_replaces_whole_rows_and_never_matches_null_keys(spark):
    target_df = local_rows(
        spark, [(1, "old"), (2, "old"), (None, "old")], KEY_TEXT_SCHEMA
    )
    source_df = local_rows(
        spark, [(1, None), (3, "new"), (None, "new")], KEY_TEXT_SCHEMA
    )
    expected = [(1, None), (2, "old"), (3, "new"), (None, "new"), (None, "old")]
    assert collect_sorted_rows(upserted(target_df, source_df, ["key"])) == expected


@pytest.mark.parametrize(
    ("stored", "taken"), [([1, 2, None], [3]), ([None], [1, 2, 3]), ([], [1, 2, 3])]
)
def test_filter_keeps_only_rows_after_high_watermark(spark, stored, taken):
    incoming, stored = (
        local_rows(spark, zip(keys), "key int") for keys in ([1, 2, 3, None], stored)
    )
    assert collect_sorted_rows(
        filter_after_high_watermark(incoming, stored, "key")
    ) == list(zip(taken))


def test_join_dimension_keeps_unmatched_rows_with_default_label(spark):
    fact_df = local_rows(spark, zip([1, 2, 3, None]), "code int")
    dimension_df = local_rows(spark, [(1, ""), (2, None)], KEY_TEXT_SCHEMA)
    joined_df = join_dimension(
        fact_df, "code", dimension_df, "key", {"text": "label"}, default="?"
    )
    assert collect_sorted_rows(joined_df) == [(1, ""), (2, "?"), (3, "?"), (None, "?")]


def test_union_all_matches_columns_by_name(spark):
    dfs = [
        local_rows(spark, [(1, "a")], KEY_TEXT_SCHEMA),
        local_rows(spark, [("b", 2)], "text string, key int"),
    ]
    assert collect_sorted_rows(union_all([*dfs, dfs[0].drop("text")])) == [
        (1, "a"),
        (1, None),
        (2, "b"),
    ]
    with pytest.raises(ValueError, match="nothing to unite"):
        union_all([])


def test_is_in_dates_is_null_safe(spark):
    days = [date(2019, 1, 1), date(2019, 2, 1), None]
    for selected_days in ([], days[:1], days[1:]):
        assert evaluate_expression(
            spark, is_in_dates("value", selected_days), days, "date"
        ) == [day in selected_days for day in days]


def test_exact_percentiles_match_nearest_rank(spark):
    rng = Random(1)
    groups = {
        size: sorted(rng.randrange(-5, 40) for _ in range(size))
        for size in (1, 2, 3, 10, 11, 500)
    }
    df = local_rows(
        spark,
        [(key, value) for key in groups for value in groups[key]],
        "key int, value int",
    )
    quantiles = {"median": Fraction(1, 2), "high": Fraction(9, 10)}
    expected = [
        (
            size,
            size,
            *(
                values[math.ceil(quantile * size) - 1]
                for quantile in quantiles.values()
            ),
        )
        for size, values in groups.items()
    ]
    assert (
        collect_sorted_rows(exact_percentiles(df, ["key"], "value", quantiles, "size"))
        == expected
    )


def test_preceding_max_carries_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    rng, expected = Random(2), []
    for key, size in enumerate((1, 400, 30)):
        values = [i + rng.randrange(150) for i in range(size)]
        expected += zip(
            [key] * size, range(size), values, [None, *accumulate(values, max)]
        )
    rows = [row[:3] for row in rng.sample(expected, len(expected))]
    df = local_rows(spark, rows, "key int, at int, value int")
    assert (
        collect_sorted_rows(with_preceding_max(df, ["key"], ["at"], "value", "earlier"))
        == expected
    )


@pytest.fixture
def flawed(spark):
    return local_rows(
        spark,
        [(1, "Y"), (1, "y"), (1, "y"), (2, ""), (None, None), (None, None)],
        KEY_TEXT_SCHEMA,
    )


def test_each_expectation_type_counts_its_failures(flawed):
    checks = [NotNull("key"), Unique("key"), UniqueCombination(("key", "text"))]
    checks += [AcceptedValues("text", ("Y", "N")), AcceptedValues("key", (1, 2))]
    assert collect_sorted_rows(expectations.evaluate_expectations(flawed, checks)) == [
        ("accepted_values", "key", 0, True),
        ("accepted_values", "text", 2, False),
        ("not_null", "key", 2, False),
        ("unique", "key", 1, False),
        ("unique_combination", "key,text", 2, False),
    ]
    assert (
        collect_sorted_rows(
            expectations.evaluate_expectations(flawed.limit(0), checks), "passed"
        )
        == [(True,)] * 5
    )


@pytest.mark.parametrize("copies", [0, 1, 2])
@pytest.mark.parametrize(
    ("by_key", "values"),
    [([], 0), ([Unique("key")], 3), ([UniqueCombination(("key", "text"))], 5)],
)
def test_expectations_sharing_a_scan_are_independent(spark, by_key, values, copies):
    rows = [(1.0, "Y"), (2.0, "?"), (math.nan, None), (None, ""), (None, None)] * copies
    row_checks = [
        NotNull("key"),
        NotNull("text"),
        AcceptedValues("key", (1.0,)),
        AcceptedValues("text", ("Y", "?")),
    ]
    results_df = expectations.evaluate_expectations(
        local_rows(spark, rows, "key double, text string"), by_key + row_checks
    )
    expected = [values if copies > 1 else 0 for _ in by_key] + (
        [2 * copies, 2 * copies, 2, 1] if copies else [0] * 4
    )
    assert [result.failures for result in results_df.collect()] == expected


@pytest.mark.parametrize(
    "by_key", [[], [Unique("key")], [Unique("key"), UniqueCombination(("key", "text"))]]
)
def test_count_rows_reports_total_without_changing_results(flawed, by_key):
    checks = [*by_key, NotNull("key"), AcceptedValues("text", ("Y", "N"))]
    for df, row_count in ((flawed, 6), (flawed.limit(0), 0)):
        results_df = expectations.evaluate_expectations(df, checks, count_rows=True)
        assert collect_sorted_rows(results_df, "row_count") == [(row_count,)] * len(
            checks
        )
        assert collect_sorted_rows(results_df.drop("row_count")) == collect_sorted_rows(
            expectations.evaluate_expectations(df, checks)
        )


def test_lists_null_rows_and_unexpected_values(flawed):
    checks = [NotNull("key"), NotNull("text"), AcceptedValues("text", ("Y", "N"))]
    null_rows_df = expectations.find_null_rows(flawed, checks)
    assert (
        collect_sorted_rows(null_rows_df, "column_name")
        == [("key",)] * 2 + [("text",)] * 2
    )
    unexpected_df = expectations.find_unexpected_values(flawed, checks, "n")
    assert collect_sorted_rows(unexpected_df) == [("text", "", 1), ("text", "y", 2)]


def test_require_passed_raises_on_failed_expectation(flawed):
    with pytest.raises(expectations.DataTestError, match="not_null"):
        expectations.require_passed(
            expectations.evaluate_expectations(flawed, [NotNull("key")])
        )
