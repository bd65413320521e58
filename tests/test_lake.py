"""Tests for loading and publishing the data lake and exposing it as tables and views."""

import csv
import gzip
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farelake.feeds import FEEDS, GREEN, YELLOW, Month
from farelake.plans.lake import expose
from farelake.plans.lake.backfill import backfill, lake_inventory
from farelake.plans.lake.ingest import (
    PARTITION_COLUMNS,
    ingest,
    ingest_with_metrics,
    read_lake_trips,
)
from farelake.plans.lake.publish import PublishError, publish
from farelake.plans.lake.repair import repair_lake
from farelake.plans.lake.zones import load_zones
from farelake.sources.lake import Lake
from tests.awkward_tables import ZONES
from tests.support import (
    list_data_files,
    make_raw_trips_df,
    collect_sorted_rows,
    stopping_at_commit,
    make_trip,
    write_csv,
    write_table,
)

MONTHS = (Month(2019, 1), Month(2019, 12), Month(2020, 1))
EXPECTED_PARTITION_COUNTS = sorted(
    (feed.name, *month, 2) for feed in FEEDS for month in MONTHS
)


@pytest.fixture
def raw(tmp_path):
    """Write raw tables with two trips per source month, all with pickup times in January 2019."""
    for feed in FEEDS:
        trips = [
            make_trip(feed, source_year=year, source_month=month, total_amount=amount)
            for year, month in MONTHS
            for amount in (2.675, 1e8)
        ]
        write_table(tmp_path / "raw", feed.table, trips)
    return str(tmp_path / "raw")


@pytest.fixture
def root(tmp_path):
    return tmp_path / "lake"


def test_ingest_keeps_malformed_rows_and_nulls_unparseable_values(
    spark, tmp_path, root
):
    trips = [
        make_trip(vendorid="1.0", store_and_fwd_flag="NA"),
        make_trip(vendorid="1.5", fare_amount="$9"),
    ]
    write_csv(tmp_path / "in/yellow_tripdata_2020-03_1.csv.gz", [*trips, "", "junk"])
    write_csv(
        tmp_path / "in/green_tripdata_2019-01_1_fix.csv.gz",
        [make_trip(GREEN)],
        ["fare_amount", "vendorid"],
    )
    ingest(spark, f"{tmp_path}/in", str(root))

    ingested_df = read_lake_trips(spark, str(root))
    assert collect_sorted_rows(
        ingested_df, *PARTITION_COLUMNS, "vendorid", "store_and_fwd_flag", "fare_amount"
    ) == [
        ("green", 2019, 1, 1, None, 7.0),
        ("yellow", 2020, 3, 1, None, 7.0),
        ("yellow", 2020, 3, None, "N", None),
        ("yellow", 2020, 3, None, None, None),
    ]
    (file,) = list_data_files(root / "yellow/2020/03")
    assert pq.read_schema(file).names == list(YELLOW.columns)
    assert pq.read_metadata(file).row_group(0).column(0).compression == "SNAPPY"


def test_reingest_overwrites_only_selected_partitions_and_reports_metrics(
    spark, tmp_path, root
):
    for month in ("01", "02", "03"):
        write_csv(tmp_path / f"in/yellow_tripdata_2019-{month}_1.csv", [make_trip()])
    ingest(spark, f"{tmp_path}/in", str(root))
    january_files = list_data_files(root / "yellow/2019/01")
    write_csv(
        tmp_path / "in/yellow_tripdata_2019-02_2.csv",
        ["1,2"] * 2,
        ["vendorid", "airport_fee"],
    )
    write_csv(tmp_path / "in/yellow_tripdata_2019-03_1.csv", [])

    metrics_df = ingest_with_metrics(
        spark, f"{tmp_path}/in", str(root), years=[2019], months=[2, 3]
    )
    february, march = collect_sorted_rows(metrics_df)
    assert february[:-1] == ("yellow", 2019, 2, 2, 3, 19) and march[:-1] == (
        "yellow",
        2019,
        3,
        1,
        0,
        18,
    )
    assert february[-1] == sum(
        file.stat().st_size for file in list_data_files(root / "yellow/2019/02")
    )
    assert list_data_files(root / "yellow/2019/01") == january_files
    assert read_lake_trips(spark, str(root)).count() == 4 and any(
        root.glob("_metrics/*/*.json")
    )


def test_quoted_fields_preserve_commas_quotes_and_newlines(spark, tmp_path, root):
    places = ['Pier "4", east\nHarbour', " back\\slash\\", "N/A", ""]
    rows = [[place, "1.0E7", "2019-01-05 08:00:00.25"] for place in places]
    (tmp_path / "in").mkdir()
    for file_number, quoting, step in (
        (1, csv.QUOTE_ALL, 1),
        (2, csv.QUOTE_MINIMAL, -1),
    ):
        with gzip.open(
            tmp_path / f"in/yellow_tripdata_2019-01_{file_number}.csv.gz",
            "wt",
            newline="",
        ) as file:
            records = [["Place", "fare_amount", YELLOW.pickup], *rows]
            csv.writer(file, quoting=quoting).writerows(
                record[::step] for record in records
            )
    with pytest.raises(ValueError, match="quoted"):
        ingest(spark, f"{tmp_path}/in", str(root))
    for _ in range(2):
        ingest(spark, f"{tmp_path}/in", str(root), quoted=True, extra_columns=["place"])
    actual = collect_sorted_rows(
        read_lake_trips(spark, str(root), ["place"]),
        "place",
        "fare_amount",
        "pickup_datetime",
    )
    pickup = datetime(2019, 1, 5, 8, 0, 0, 250_000)
    assert actual == [
        (place, 1e7, pickup)
        for place in (places[1], places[0], None, None)
        for _ in range(2)
    ]


def test_writes_one_file_per_month_regardless_of_input_partitioning(spark, root):
    trips = [
        make_trip(source_year=year, source_month=month)
        for year in (2019, 2020)
        for month in range(1, 13)
    ] * 40
    Lake(spark, str(root)).replace_months(
        YELLOW, make_raw_trips_df(spark, YELLOW, trips).repartition(16)
    )
    assert len(list_data_files(root)) == 24


@pytest.fixture
def drifted(spark, root):
    """Create a lake with schema drift: January conforms, February is mixed, and March has only two mistyped columns."""
    Lake(spark, str(root)).replace_months(
        YELLOW,
        make_raw_trips_df(spark, YELLOW, [make_trip(), make_trip(source_month=2)]),
    )
    drifted_columns = {
        "VendorID": [2.0, 2.5, 3e7],
        YELLOW.pickup: ["2019-01-05 08:00:00.5", "soon", None],
    }
    for month in ("02", "03"):
        (root / "yellow/2019" / month).mkdir(exist_ok=True)
        pq.write_table(
            pa.table(drifted_columns), root / "yellow/2019" / month / "odd.parquet"
        )
    return str(root)


EXPECTED_REPAIRED_VENDORS = [
    (1, 1),
    (2, 1),
    *((month, vendor) for month in (2, 3) for vendor in (2, 3 * 10**7, None)),
]


def test_repair_rewrites_only_drifted_partitions_and_is_idempotent(
    spark, root, drifted
):
    january_files = list_data_files(root / "yellow/2019/01")
    report_columns = ["rewritten", "missing_columns", "retyped_columns"]
    assert collect_sorted_rows(repair_lake(spark, drifted), *report_columns) == [
        (False, 0, 0),
        (True, 16, 2),
        (True, 16, 2),
    ]
    repaired_files = list_data_files(root)
    assert (
        collect_sorted_rows(repair_lake(spark, drifted), *report_columns)
        == [(False, 0, 0)] * 3
    )
    assert january_files < repaired_files == list_data_files(root)
    assert (
        collect_sorted_rows(read_lake_trips(spark, drifted), "source_month", "vendorid")
        == EXPECTED_REPAIRED_VENDORS
    )


def test_repair_recovers_from_interrupted_partition_overwrite(
    spark, drifted, monkeypatch
):
    def replace_with_missing_rows(lake, feed, df, original_replace=Lake.replace_months):
        original_replace(lake, feed, df.filter("vendorid = 1"))

    with monkeypatch.context() as patch, stopping_at_commit("_DONE"):
        patch.setattr(Lake, "replace_months", replace_with_missing_rows)
        repair_lake(spark, drifted)
    repair_lake(spark, drifted)
    assert (
        collect_sorted_rows(read_lake_trips(spark, drifted), "source_month", "vendorid")
        == EXPECTED_REPAIRED_VENDORS
    )


def test_backfill_resumes_after_interruption_and_reloads_single_partition(
    spark, raw, root
):
    with stopping_at_commit("yellow/2020"):
        backfill(spark, raw, str(root))
    committed_files = list_data_files(root) - list_data_files(root / "yellow/2020")
    backfill(spark, raw, str(root))
    files_after_resume = list_data_files(root)
    backfill(spark, raw, str(root), [YELLOW], [2019], [12], reload=True)

    assert committed_files < files_after_resume
    assert {file.parent for file in files_after_resume - list_data_files(root)} == {
        root / "yellow/2019/12"
    }
    assert (
        collect_sorted_rows(
            lake_inventory(spark, str(root)), *PARTITION_COLUMNS, "row_count"
        )
        == EXPECTED_PARTITION_COUNTS
    )


def test_failed_write_preserves_existing_partition(spark, root):
    lake = Lake(spark, str(root))
    trips_df = make_raw_trips_df(spark, YELLOW, [make_trip()])
    lake.replace_months(YELLOW, trips_df)
    failing_df = trips_df.repartition(1).selectExpr(
        "* EXCEPT (extra)", "double(raise_error('broken')) AS extra"
    )
    with pytest.raises(Exception, match="broken"):
        lake.replace_months(YELLOW, failing_df)
    assert collect_sorted_rows(lake.read(YELLOW)) == collect_sorted_rows(trips_df)


@pytest.mark.parametrize("failures", [0, 2, 3])
def test_publish_attempts_each_partition_up_to_three_times(
    spark, raw, root, tmp_path, monkeypatch, failures
):
    backfill(spark, raw, str(root), [YELLOW])
    original_replace = Lake.replace_months
    attempts = []

    def replace_skipping_last_month(lake, feed, trips, months, **options):
        attempts.append(months)
        original_replace(
            lake,
            feed,
            trips,
            months if len(attempts) > failures else months[:-1],
            **options,
        )

    monkeypatch.setattr(Lake, "replace_months", replace_skipping_last_month)
    if failures == 3:
        with pytest.raises(PublishError, match="2020-01"):
            publish(spark, str(root), f"{tmp_path}/copy")
        return
    report_df = publish(spark, str(root), f"{tmp_path}/copy", [YELLOW])
    assert attempts == [list(MONTHS)] + [[MONTHS[-1]]] * failures
    assert (
        collect_sorted_rows(report_df, "source_rows", "published_rows", "verified")
        == [(2, 2, True)] * 3
    )
    assert collect_sorted_rows(
        read_lake_trips(spark, f"{tmp_path}/copy")
    ) == collect_sorted_rows(read_lake_trips(spark, str(root)))


def test_publish_rejects_destination_equal_to_source(spark, root):
    with pytest.raises(ValueError, match="the lake itself"):
        publish(spark, str(root), f"file:{root}/")


def test_raw_tables_are_created_and_appended_to(spark, raw, root, schema):
    backfill(spark, raw, str(root), [GREEN])
    loads = [
        expose.load_raw_tables(spark, str(root), schema, [GREEN], [year])
        for year in (2018, 2019, 2020)
    ]
    assert [
        collect_sorted_rows(load, "rows_added", "total_rows") for load in loads
    ] == [[(0, 0)], [(4, 4)], [(2, 6)]]
    assert collect_sorted_rows(
        spark.table(f"{schema}.green_tripdata")
    ) == collect_sorted_rows(Lake(spark, str(root)).read(GREEN))


def test_redeclared_external_tables_discover_new_partitions_without_copying_data(
    spark, raw, root, tmp_path, schema
):
    for year, expected_partitions in ((2019, 4), (2020, 6)):
        backfill(spark, raw, str(root), years=[year], tagged=True)
        expose.declare_external_tables(spark, str(root), schema)
        totals = collect_sorted_rows(
            expose.external_totals(spark, schema), *PARTITION_COLUMNS, "row_count"
        )
        assert len(totals) == expected_partitions and totals[0] == (
            "green",
            "2019",
            "01",
            2,
        )
    assert not list_data_files(tmp_path / "schema")


def test_views_derive_month_from_path_and_do_not_replace_existing_view(
    spark, raw, root, schema
):
    backfill(spark, raw, str(root), years=[2020])
    spark.sql(f"CREATE VIEW {schema}.green_analytics AS SELECT 'mine' AS source_taxi")
    views_df = expose.create_analytics_views(spark, str(root), schema)
    assert collect_sorted_rows(
        views_df, "source_taxi", "file_year", "file_month", "total_amount"
    ) == [
        ("mine", None, None, None),
        ("yellow", 2020, 1, Decimal("2.68")),
        ("yellow", 2020, 1, None),
    ]


def write_zones_csv(path, header, zones):
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *zones])
    return str(path)


def test_load_zones_preserves_string_values(spark, tmp_path, schema):
    csv_path = write_zones_csv(
        tmp_path / "zones.csv", ["LocationID", "Borough", "Zone", "service_zone"], ZONES
    )
    for _ in range(2):
        assert load_zones(
            spark, csv_path, f"{tmp_path}/parquet", f"{schema}.zones"
        ) == len(ZONES)
    assert collect_sorted_rows(spark.table(f"{schema}.zones")) == list(ZONES)


def test_load_zones_rejects_mismatched_header(spark, tmp_path, schema):
    csv_path = write_zones_csv(
        tmp_path / "zones.csv", ["LocationID", "Zone", "Borough", "service_zone"], ZONES
    )
    with pytest.raises(Exception, match="header does not conform"):
        load_zones(spark, csv_path, f"{tmp_path}/parquet", f"{schema}.zones")
