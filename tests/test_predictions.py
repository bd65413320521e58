"""Tests for the prediction models. Models are evaluated on a holdout year, which must not leak into training."""

from datetime import date, timedelta

import numpy as np
import pytest

from farelake.feeds import GREEN, YELLOW
from farelake.plans.predictions import demand, trip_models
from farelake.sources.sql import RAW_TRIPS
from tests.awkward_tables import ZONES
from tests.support import (
    data_folder,
    collect_sorted_rows,
    run_sql,
    make_trip,
    write_table,
)

MODELS = (
    trip_models.fare_model,
    trip_models.trip_duration_model,
    trip_models.generous_tip_model,
)

TRAINING_FROM_CLAUSE = "FROM yellow_tripdata WHERE year(tpep_pickup_datetime) = 2019 AND trip_distance BETWEEN 1e-9 AND 100"
DURATION_SECONDS_SQL = "date_sub('second', tpep_pickup_datetime, tpep_dropoff_datetime)"


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize(
    ("model", "label", "bounds", "error_share"),
    [
        (trip_models.fare_model, "fare_amount", "1e-9 AND 300", 0.35),
        (trip_models.trip_duration_model, DURATION_SECONDS_SQL, "60 AND 10800", 0.55),
    ],
    ids=["fare", "duration"],
)
def test_regression_mae_beats_median_baseline(
    spark, scale, model, label, bounds, error_share
):
    data_dir = data_folder(scale)
    median = run_sql(
        data_dir,
        f"SELECT median({label}) {TRAINING_FROM_CLAUSE} AND {label} BETWEEN {bounds}",
    )[0][0].as_py()
    *_, actual, predicted = (
        column.to_numpy() for column in model(spark, data_dir).toArrow().columns
    )
    assert (
        np.abs(actual - predicted).mean()
        <= error_share * np.abs(actual - median).mean()
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_generous_tip_model_meets_minimum_auc(spark, scale):
    scored_pdf = (
        trip_models.generous_tip_model(spark, data_folder(scale)).toArrow().to_pandas()
    )
    num_positives = scored_pdf.generous.sum()
    num_negatives = (~scored_pdf.generous).sum()
    concordant_pairs = (
        scored_pdf.probability.rank()[scored_pdf.generous].sum()
        - num_positives * (num_positives + 1) / 2
    )
    assert scored_pdf.probability.between(0, 1).all()
    assert concordant_pairs / (num_positives * num_negatives) >= 0.65


@pytest.mark.parametrize("model", MODELS)
@pytest.mark.parametrize("training_trips", [0, 1, 40])
def test_every_trip_is_scored_without_holdout_leakage(
    spark, tmp_path, model, training_trips
):
    def make_yellow_trip(pickup, miles, **overrides):
        defaults = {
            "trip_distance": miles,
            "fare_amount": 3 + 2.5 * miles,
            "tip_amount": 3.0,
        }
        return make_trip(YELLOW, pickup, 100 * miles + 60, **defaults | overrides)

    holdout_overrides = [
        {},
        {"ratecodeid": 77, "pulocationid": 999},
        {"ratecodeid": None, "dolocationid": None},
    ]
    write_table(tmp_path, "taxi_zones", ZONES)
    training_rows = [
        make_yellow_trip("2019-06-03 08:00:00", 1 + i / 4)
        for i in range(training_trips)
    ]
    write_table(tmp_path, YELLOW.table, training_rows)
    write_table(
        tmp_path,
        YELLOW.table,
        [
            make_yellow_trip("2020-01-05 23:00:00", 2.0, **overrides)
            for overrides in holdout_overrides
        ],
    )

    def collect_predictions():
        return sorted(
            row[-1]
            for row in model(spark, str(tmp_path)).where("trip_distance = 2").collect()
        )

    initial_predictions = collect_predictions()
    write_table(
        tmp_path,
        YELLOW.table,
        [make_yellow_trip("2020-01-01 00:00:00", 90.0, fare_amount=1.0)] * 50,
    )
    assert len(initial_predictions) == 3 and np.isfinite(initial_predictions).all()
    assert collect_predictions() == pytest.approx(initial_predictions)


def test_zone_clusters_converge_with_low_inertia(spark):
    data_dir = data_folder("sf0.1")
    pickups_sql = (
        f"SELECT pulocationid AS zone, hour(pickup_datetime) AS hour FROM ({RAW_TRIPS})"
    )
    counts = (
        run_sql(data_dir, pickups_sql)
        .drop_null()
        .to_pandas()
        .value_counts()
        .unstack(fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 20].sort_index()
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()

    assignments = collect_sorted_rows(demand.zone_demand_clusters(spark, data_dir))
    zones, totals, clusters, distances = map(np.array, zip(*assignments))
    assert list(zones) == list(counts.index) and list(totals) == list(
        counts.sum(axis=1)
    )
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    centroid_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        centroid_distances[range(len(zones)), clusters], abs=1e-9
    )
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-4)
    assert distances.sum() <= 0.55 * ((profiles - profiles.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("hours", [[], [8], [8, 8, 9], [8] * 12 + [9, 10, 11]])
def test_cluster_count_matches_distinct_profile_count(spark, tmp_path, hours):
    busy_zone_trips = [
        make_trip(pickup=f"2019-01-05 {hour:02}:00:00", pulocationid=zone)
        for zone, hour in enumerate(hours)
    ]
    write_table(
        tmp_path,
        YELLOW.table,
        [*busy_zone_trips, make_trip(pulocationid=None), make_trip(pickup=None)] * 20,
    )
    write_table(tmp_path, GREEN.table, [make_trip(GREEN, pulocationid=99)] * 19)
    assignments = demand.zone_demand_clusters(spark, str(tmp_path)).collect()
    assert len(assignments) == len(hours) and len(
        {zone.cluster for zone in assignments}
    ) == len(set(hours))
    assert all(zone.squared_distance < 1e-12 for zone in assignments)


def test_forecast_beats_historical_mean_baseline(spark):
    data_dir = data_folder("sf0.1")
    means_sql = f"""SELECT borough, count(*) / 700 AS mean
                FROM ({RAW_TRIPS}) JOIN taxi_zones ON pulocationid = locationid
                WHERE pickup_datetime::DATE BETWEEN '2019-01-01' AND '2020-11-30' GROUP BY ALL"""
    forecast_pdf = demand.demand_forecast(spark, data_dir).toArrow().to_pandas()
    daily_pdf = forecast_pdf.merge(
        run_sql(data_dir, means_sql).to_pandas(), how="left"
    ).fillna({"mean": 0})
    errors = [
        (daily_pdf[column] - daily_pdf.actual_trips).abs().mean()
        for column in ("forecast_trips", "mean")
    ]
    assert errors[0] <= 0.75 * errors[1]


def test_forecast_includes_boroughs_without_trips_and_does_not_train_on_holdout_month(
    spark, tmp_path
):
    history_dates = [
        date(2020, 12, 1) - timedelta(days=days_ago) for days_ago in range(1, 57)
    ]
    write_table(tmp_path, "taxi_zones", ZONES)
    write_table(
        tmp_path,
        YELLOW.table,
        [make_trip(pickup=f"{day} 23:59:59") for day in history_dates] * 2,
    )
    write_table(tmp_path, GREEN.table, [make_trip(GREEN, "2020-12-01 00:00:00")] * 90)
    forecast = demand.demand_forecast(spark, str(tmp_path)).collect()
    assert len(forecast) == 31 * 4 and sum(row.actual_trips for row in forecast) == 90
    assert all(
        row.forecast_trips == pytest.approx(2 * (row.borough == "Harbour"))
        for row in forecast
    )
