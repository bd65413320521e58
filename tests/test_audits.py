"""Test that each audit detects a data quality issue injected into synthetic rows."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from farelake.feeds import GREEN, YELLOW
from farelake.plans.analytics.routes import peak_occupied_cabs
from farelake.plans.quality import amounts, monitors
from farelake.plans.quality.feeds import delivery_delays
from farelake.plans.quality.files import check_delivery
from farelake.plans.warehouse.history import trip_history
from farelake.streaming.audits import message_delay_percentiles
from tests.support import (
    NOON,
    NOON_MS,
    ride,
    collect_sorted_rows,
    make_trip,
    write_csv,
    write_table,
)


@pytest.fixture
def tables_of(tmp_path):
    """Return a function that writes yellow trips and an empty green table, then returns their directory."""

    def write_trips(trips):
        write_table(tmp_path, YELLOW.table, trips)
        write_table(tmp_path, GREEN.table, [])
        return str(tmp_path)

    return write_trips


def test_trip_history_adds_version_only_on_change(spark, tables_of):
    tips = [(1, None), (2, None), (3, 1.0), (3, 2.0), (4, 2.0), (6, None)]
    history_df = trip_history(
        spark,
        tables_of(make_trip(source_month=month, tip_amount=tip) for month, tip in tips),
    )
    assert collect_sorted_rows(
        history_df, "version_no", "tip_amount", "valid_from", "valid_to"
    ) == [
        (1, None, date(2019, 1, 1), date(2019, 3, 1)),
        (2, 2.0, date(2019, 3, 1), date(2019, 6, 1)),
        (3, None, date(2019, 6, 1), None),
    ]


def test_fare_outliers_flags_only_fares_outside_route_bounds(spark, tables_of):
    fares = [7.0] * 20 + [3.99, 4.0, 10.0, 10.01, 1e17, None]
    trips = [make_trip(seconds=i, fare_amount=fare) for i, fare in enumerate(fares)]
    outliers_df = amounts.fare_outliers(spark, tables_of(trips * 2))
    assert collect_sorted_rows(
        outliers_df, "fare", "peers", "peer_trips", "median_fare"
    ) == [(fare, "route", 25, 7) for fare in (3.99, 10.01, 1e17)]


def test_low_volume_routes_fall_back_to_broader_peer_groups(spark, tables_of):
    baseline_trips = [make_trip(seconds=i) for i in range(20)]
    low_volume_trips = [
        make_trip(seconds=i, dolocationid=1, fare_amount=fare)
        for i, fare in enumerate([7.0, 7.5, 900.0])
    ]
    null_key_trips = [
        make_trip(ratecodeid=None, fare_amount=901.0),
        make_trip(pulocationid=None, trip_distance=None, fare_amount=902.0),
    ]
    assert collect_sorted_rows(
        amounts.fare_outliers(
            spark, tables_of(baseline_trips + low_volume_trips + null_key_trips)
        ),
        "fare",
        "peers",
        "peer_trips",
    ) == [
        (900, "tariff and distance", 23),
        (901, "distance", 24),
        (902, "all trips", 25),
    ]


def test_unbalanced_totals_detects_one_cent_and_extreme_differences(spark, tables_of):
    totals_by_vendor = {1: [7.3, 7.304, 7.31, 5.0, None], 2: [1e17, 7.0]}
    trips = [
        make_trip(
            seconds=i, vendorid=vendor, extra=0.1, mta_tax=0.2, total_amount=total
        )
        for vendor in totals_by_vendor
        for i, total in enumerate(totals_by_vendor[vendor])
    ]
    assert collect_sorted_rows(
        amounts.unbalanced_totals(spark, tables_of(trips)).drop(
            "service_type", "revenue_month"
        )
    ) == [
        (1, 4, 2, Decimal("0.01"), Decimal("2.30")),
        (2, 2, 2, None, Decimal("0.30")),
    ]


def test_reversal_matches_only_same_trip_and_amount(spark, tables_of):
    totals = [(1, 8.0), (1, -8.0), (1, -8.0), (2, 5.0), (2, -4.0), (3, -8.0), (4, 0.0)]
    reversals_df = amounts.reversed_trips(
        spark,
        tables_of(
            make_trip(seconds=duration, total_amount=total)
            for duration, total in totals
        ),
    )
    assert collect_sorted_rows(reversals_df) == [
        ("Yellow", date(2019, 1, 1), 3, 1, 20, 8)
    ]


def test_delivery_delays_count_months_from_pickup_to_source_month(spark, tables_of):
    trips = [
        *(make_trip(source_month=month) for month in (1, 1, 3)),
        make_trip(pickup="2019-02-01"),
        make_trip(pickup=None),
    ]
    delays_df = delivery_delays(spark, tables_of(trips))
    assert collect_sorted_rows(delays_df.drop("service_type")) == [
        (-1, 1, 0.25),
        (0, 2, 0.75),
        (2, 1, 1),
    ]


def test_peak_occupancy_counts_every_trip_with_positive_duration(spark, tables_of):
    durations = {
        "05 08:00:00": 45,
        "05 08:00:10": 0.5,
        "05 07:00:00": 65 * 3600,
        "05 08:00:45": 600,
        "05 08:00:09": -5,
    }
    durations |= {"07 09:00:00": 60, "09 23:00:00": 7200}
    trips = [
        make_trip(pickup=f"2019-01-{start}", seconds=seconds)
        for start, seconds in durations.items()
    ]
    expected_peaks = {
        "05 08:00:10": 3,
        "06 00:00:00": 1,
        "07 09:00:00": 2,
        "09 23:00:00": 1,
        "10 00:00:00": 1,
    }
    rows = collect_sorted_rows(
        peak_occupied_cabs(spark, tables_of(trips)), "peak_at", "peak_cabs"
    )
    assert {f"{peak_at:%d %H:%M:%S}": cabs for peak_at, cabs in rows} == expected_peaks


def test_message_delays_round_down_and_include_extreme_timestamps(spark, tmp_path):
    payloads = [
        *(ride(-delay) for delay in range(1, 98)),
        ride(0.001),
        *[ride(pickup_datetime=-(2**63))] * 2,
        "{",
    ]
    write_table(
        tmp_path,
        "ride_json_messages",
        [(message_id, 0, NOON, payload) for message_id, payload in enumerate(payloads)],
    )
    assert collect_sorted_rows(message_delay_percentiles(spark, str(tmp_path))) == [
        (NOON, 100, 49, 94, (NOON_MS + 2**63) // 1000)
    ]


def test_missing_monthly_file_is_flagged_as_volume_anomaly(spark, tables_of):
    days = [date(2019, month, day) for month in (1, 3) for day in range(1, 32)]
    trips = [
        make_trip(pickup=f"{day} 08:00:00", seconds=i, source_month=day.month)
        for day in days
        for i in range(40)
    ]
    february_df = monitors.daily_volume_anomalies(spark, tables_of(trips)).filter(
        "month(pickup_date) = 2"
    )
    rows = collect_sorted_rows(february_df, "pickup_date", "trips", "unusual")
    assert len(rows) == 28 and rows[:21] == [
        (date(2019, 2, day), 0, True) for day in range(1, 22)
    ]


def test_small_fee_increase_is_flagged_as_drift(spark, tables_of):
    fee_columns = ("improvement_surcharge", "congestion_surcharge")
    fees_by_month = {1: (0.3, 2.5), 2: (0.5, 2.5), 3: (0.5, 2.75)}
    trips = [
        make_trip(source_month=month, **dict(zip(fee_columns, fees)))
        for month, fees in fees_by_month.items()
    ]
    drifted_df = monitors.measure_drift(spark, tables_of(trips * 30)).filter("drifted")
    assert collect_sorted_rows(drifted_df, "source_month", "column_name") == [
        (2, fee_columns[0]),
        (3, fee_columns[1]),
    ]


def test_day_without_trips_is_flagged_without_affecting_later_weeks(spark, tables_of):
    outage_date = date(2019, 1, 22)
    days = {date(2019, 1, 1) + timedelta(days=offset) for offset in range(31)} - {
        outage_date
    }
    trips = [
        make_trip(pickup=f"{day} 08:00:00", seconds=i)
        for day in days
        for i in range(40)
    ]
    volumes_df = monitors.daily_volume_anomalies(spark, tables_of(trips))
    assert collect_sorted_rows(
        volumes_df.filter("unusual"), "pickup_date", "trips", "usual_trips"
    ) == [(outage_date, 0, 40.0)]


def test_unit_change_is_flagged_as_drift_in_first_month_only(spark, tables_of):
    trips = [
        make_trip(source_month=month, trip_distance=miles * unit_factor)
        for month, unit_factor in ((1, 1.0), (2, 1609.0), (3, 1609.0))
        for miles in (1, 2, 3) * 20
    ]
    drifted_df = monitors.measure_drift(spark, tables_of(trips)).filter("drifted")
    assert collect_sorted_rows(drifted_df, "source_month", "column_name") == [
        (2, "trip_distance")
    ]


def test_correction_diff_accounts_for_reordered_header(spark, tmp_path):
    header = ["vendorid", "pulocationid"]
    write_csv(tmp_path / "yellow_tripdata_2019-01_1.csv", ["1,2", "2,1", "3,3"], header)
    write_csv(
        tmp_path / "yellow_tripdata_2019-01_1_fix.csv",
        ["1,2", "3,3", "4"],
        header[::-1],
    )
    diff_df = check_delivery(spark, str(tmp_path), "corrections")
    assert collect_sorted_rows(diff_df, "line_no", "status") == [
        (2, "changed"),
        (3, "unchanged"),
        (4, "new"),
    ]
