"""Tests that more data yields more tasks, not larger ones. The target task size is scaled down with the tables."""

from datetime import datetime, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from farelake.feeds import GREEN, YELLOW, Month
from farelake.operators import sizing
from farelake.plans.analytics.routes import peak_occupied_cabs
from farelake.plans.warehouse.build import Warehouse
from farelake.storage import unique_name
from tests.awkward_tables import LOOKUPS, ZONES
from tests.support import list_data_files, collect_sorted_rows, make_trip, write_table

FILES, TRIPS_PER_FILE = 24, 1000
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def busy_month(tmp_path, configure, monkeypatch):
    """Write raw tables with all trips in one month, in a session where AQE would coalesce them into one task."""
    monkeypatch.setattr(sizing, "TASK_BYTES", 64 * 1024)
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.parallelismFirst": False,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    rng = Random(1)
    for name, rows in (LOOKUPS | {"taxi_zones": ZONES, GREEN.table: []}).items():
        write_table(tmp_path, name, rows)
    for file_index in range(FILES):
        minutes = range(file_index * TRIPS_PER_FILE, (file_index + 1) * TRIPS_PER_FILE)
        pickups = (
            str(datetime(2019, 1, 1) + timedelta(minutes=minute)) for minute in minutes
        )
        trips = [
            make_trip(
                pickup=pickup, fare_amount=rng.random(), source_month=1 + file_index % 2
            )
            for pickup in pickups
        ]
        write_table(tmp_path, YELLOW.table, trips)
    return tmp_path


def test_build_and_refresh_split_large_month_across_tasks(spark, busy_month):
    warehouse = Warehouse(
        spark, str(busy_month / "warehouse"), "prod", unique_name("test")
    )
    warehouse.bind_sources(str(busy_month))
    materialized_models = [
        "stg_green_tripdata",
        "stg_yellow_tripdata",
        "fct_trips",
        "fct_monthly_zone_revenue",
    ]
    warehouse.build(materialized_models, through=Month(2019, 1))
    overview_df = warehouse.revenue_overview(warehouse.refresh_months(Month(2019, 2)))
    assert collect_sorted_rows(overview_df, "trips", "refreshed") == [
        (FILES * TRIPS_PER_FILE, True)
    ]
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in list_data_files(busy_month / "warehouse")
        )
        <= 4 * TRIPS_PER_FILE
    )


def test_peak_occupied_cabs_stays_parallel_after_scan(spark, busy_month):
    sc = spark.sparkContext
    job_group = unique_name("peaks")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert set(
            collect_sorted_rows(peak_occupied_cabs(spark, str(busy_month)), "peak_cabs")
        ) == {(10,)}
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        sum(
            stage.numCompletedTasks >= 3
            for stage in map(tracker.getStageInfo, stage_ids)
            if stage
        )
        >= 3
    )


def test_view_over_tested_tables_adds_no_shuffle_partitions(
    spark, busy_month, monkeypatch
):
    warehouse = Warehouse.sandbox(spark)
    warehouse.bind_sources(str(busy_month))
    warehouse.build(["+int_trips_clean_and_enrich"])
    partition_counts = []
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    monkeypatch.setattr(
        "farelake.plans.warehouse.build.local_rows",
        lambda *_: partition_counts.append(spark.conf.get(conf_key)),
    )
    for views in ([], ["int_trips_clean_and_enrich"]):
        warehouse.test(["stg_yellow_tripdata", *views])
    assert (
        int(partition_counts[0])
        == int(partition_counts[1])
        > int(spark.conf.get("spark.sql.shuffle.partitions"))
    )


def test_small_tasks_restores_conf_after_outermost_block_even_on_error(
    spark, configure
):
    configure({MAX_PARTITION_BYTES_KEY: "1g"})
    original_conf = spark.conf.getAll
    with pytest.raises(InterruptedError), sizing.small_tasks(spark.range(10**10)):
        with sizing.small_tasks(spark.range(1)):
            pass
        assert int(spark.conf.get(MAX_PARTITION_BYTES_KEY)) == sizing.TASK_BYTES
        raise InterruptedError
    assert spark.conf.getAll == original_conf


def test_small_tasks_preserves_lower_max_partition_bytes(spark, configure):
    configure({MAX_PARTITION_BYTES_KEY: "1m"})
    with sizing.small_tasks(spark.range(1)):
        assert int(spark.conf.get(MAX_PARTITION_BYTES_KEY)) == 1024 * 1024
