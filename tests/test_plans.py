"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest
from pyspark.sql import functions as F

from farelake.feeds import GREEN, YELLOW
from farelake.operators.expectations import evaluate_expectations
from farelake.operators.frames import repartition_if_small
from farelake.operators.lookup import broadcast_hint, broadcast_if_small, is_small
from farelake.operators.merge import filter_after_high_watermark, find_new_rows
from farelake.plans.quality import files as file_checks
from farelake.plans.warehouse.marts import monthly_zone_revenue_of_trips, join_zone
from farelake.plans.warehouse.models import MODELS
from farelake.plans.warehouse.queries import (
    build_sandbox,
    trips_enriched,
    warehouse_build,
)
from farelake.plans.warehouse.staging import stage_trips
from farelake.sinks.versioned import VersionedTable
from farelake.sources.lake import Lake
from farelake.sources.tables import read_table, read_zones
from farelake.storage import materialize
from farelake.streaming.publish import file_head_sorted
from farelake.streaming.rides import parse_json_rides
from tests.support import (
    get_executed_plan,
    make_raw_trips_df,
    collect_sorted_rows,
    make_trip,
)

# HotSpot does not JIT-compile methods larger than this, so they run interpreted.
MAX_COMPILED_METHOD_BYTES = 8000

DECIMAL_TYPES = GREEN.types(money="decimal(18,2)")


@pytest.fixture(autouse=True)
def whole_plans_and_no_automatic_broadcasts(configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 2000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture
def staged(spark, awkward_tables):
    return stage_trips(read_table(spark, awkward_tables, YELLOW.table), YELLOW)


def test_staging_shuffles_once_after_map_side_deduplication(staged):
    after_shuffle, before_shuffle = get_executed_plan(staged).split(
        "Exchange hashpartitioning"
    )
    assert "partial_max" in before_shuffle and "Window" not in after_shuffle


def test_zone_join_does_not_shuffle_trips(spark, awkward_tables, staged):
    plan = get_executed_plan(
        join_zone(staged, read_zones(spark, awkward_tables), "pickup")
    )
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def test_revenue_mart_joins_zones_once_after_aggregation(spark, awkward_tables, staged):
    plan = get_executed_plan(
        monthly_zone_revenue_of_trips(staged, read_zones(spark, awkward_tables))
    )
    _, before_join = plan.split("BroadcastHashJoin")
    assert "partial_sum" in before_join


def test_correction_diff_filters_original_files_to_corrected_trips_before_shuffle(
    spark, awkward_tables, monkeypatch
):
    plans = {}

    def record_plan_and_materialize(df, purpose, *args):
        plans[purpose] = get_executed_plan(df)
        return materialize(df, purpose, *args)

    monkeypatch.setattr(file_checks, "materialize", record_plan_and_materialize)
    file_checks.correction_diff(spark, awkward_tables)
    _, before_shuffle = plans["texts"].split("Exchange hashpartitioning")
    assert re.search("BroadcastHashJoin .*LeftSemi", before_shuffle)


def test_insert_only_merge_writes_each_new_row_once(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), ["part"])
    for row_count in (6, 10):
        table.insert_unseen(
            spark.range(row_count).selectExpr("id", "id % 2 AS part"), ["id"]
        )
    assert (
        len(list(tmp_path.glob("write=*"))) == 2
        and spark.read.parquet(str(tmp_path)).count() == 10
    )


def test_enriched_view_has_no_shuffle(spark, awkward_tables):
    assert "Exchange hashpartitioning" not in get_executed_plan(
        trips_enriched(spark, awkward_tables)
    )


def test_mart_expectations_share_one_scan_and_one_shuffle(spark, awkward_tables):
    marts = ["fct_trips", "fct_monthly_zone_revenue"]
    warehouse = build_sandbox(spark, awkward_tables, marts)
    for name in marts:
        plan = get_executed_plan(
            evaluate_expectations(warehouse.relation(name), MODELS[name].tests)
        )
        assert plan.count("FileScan") == 1
        _, before_shuffle = plan.split("Exchange hashpartitioning")
        assert "partial_count" in before_shuffle


def test_row_level_expectations_push_failure_filter_down_to_scan(staged):
    plan = get_executed_plan(
        evaluate_expectations(
            materialize(staged, "staged"), MODELS["stg_yellow_tripdata"].tests
        )
    )
    assert re.search(r"PushedFilters: \[[^]]*IsNull\(vendor_id\)", plan)


def test_build_summary_scans_only_view_without_row_count_from_tests(
    spark, awkward_tables
):
    scanned_tables = re.findall(
        r"FileScan parquet \S+\.(\w+)\[",
        get_executed_plan(warehouse_build(spark, awkward_tables)),
    )
    assert sorted(scanned_tables) == sorted(MODELS["int_trips_unioned"].upstream)


def test_join_side_over_size_limit_is_not_broadcast(spark, awkward_tables, staged):
    zones_df = broadcast_if_small(read_zones(spark, awkward_tables), limit_bytes=100)
    joined_df = staged.join(zones_df, staged.pickup_location_id == zones_df.location_id)
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert broadcast_hint({"zones": zones_df}, limit_bytes=100) == ""


def test_high_watermark_filter_is_pushed_down_to_scan(staged):
    target_df = staged.filter("year(pickup_datetime) = 2019")
    plan = get_executed_plan(
        filter_after_high_watermark(staged, target_df, "pickup_datetime")
    )
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThan\(tpep_pickup_datetime,2019", plan
    )


def test_small_batch_merge_does_not_shuffle_target_table(spark):
    new_rows_df = find_new_rows(spark.range(2_000_000), spark.range(-2, 2), ["id"])
    assert collect_sorted_rows(new_rows_df) == [(-2,), (-1,)]
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi.*\n.*Range \(0, 2000000",
        get_executed_plan(new_rows_df),
    )


def test_large_merge_splits_skewed_key_across_tasks(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 40,
        }
    )
    skewed_df = spark.range(600_000, numPartitions=6).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id))"
    )
    new_rows_df = find_new_rows(skewed_df.filter("key % 2 = 0"), skewed_df, ["key"])
    assert not is_small(skewed_df) and "skew=true" in get_executed_plan(new_rows_df)
    assert new_rows_df.count() == 200_000


def test_source_month_filter_prunes_other_files(spark, tmp_path):
    lake = Lake(spark, f"{tmp_path}/the lake")
    lake.replace_months(
        YELLOW,
        make_raw_trips_df(spark, YELLOW, [make_trip(), make_trip(source_month=12)]),
    )
    # Corrupted on purpose, so that opening it would fail the scan.
    (tmp_path / "the lake/yellow/2019/01/broken.parquet").write_text("not Parquet")
    assert collect_sorted_rows(
        lake.read(YELLOW, months=[12]), "source_year", "source_month"
    ) == [(2019, 12)]


def test_per_file_row_limit_is_applied_before_shuffle(spark, awkward_tables):
    plan = get_executed_plan(file_head_sorted(spark, awkward_tables))
    assert re.search(r"WindowGroupLimit .* 100, Partial", plan)


def test_json_message_is_parsed_once_when_filtering_on_fields(spark, awkward_tables):
    rides_df = parse_json_rides(read_table(spark, awkward_tables, "ride_json_messages"))
    assert (
        get_executed_plan(rides_df.filter(F.col("total_amount") > 0)).count(
            "from_json("
        )
        == 1
    )


def test_only_small_tables_are_repartitioned(spark):
    small_df = spark.range(10, numPartitions=1)
    assert (
        repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    large_df = spark.range(10**12)
    assert repartition_if_small(large_df) is large_df
