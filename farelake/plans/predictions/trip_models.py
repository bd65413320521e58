"""Fare, duration and tip models, trained on one year of yellow trips and used to score the next.

All three are generalised linear models. Similar trips are pre-aggregated into weighted bins, whose number
does not grow with the data, so training scans the trips once and needs no sampling.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    Interaction,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import YELLOW
from farelake.functions.money import round_to_cents
from farelake.functions.times import seconds_between
from farelake.operators.lookup import join_dimension
from farelake.plans.analytics.routes import PLAUSIBLE_DURATION_SECONDS
from farelake.sources.tables import read_table, read_zones
from farelake.storage import materialize

MAX_MILES = 100
MAX_FARE = 300

# Distance bands are 0.1 miles wide at one mile and widen as distance increases.
DISTANCE_BANDS_PER_ROOT_MILE = 20

# Feature definitions. To avoid leakage, each expression may use only data known at pickup time.
CATEGORICAL_FEATURES = {
    "tariff": "string(ratecodeid)",
    "day_hour": "concat(if(weekday(date(pickup_datetime)) < 5, 'work ', 'rest '), hour(pickup_datetime))",
    "day_part": "string(hour(pickup_datetime) div 2)",
    "pickup_area": "pickup_area",
    "dropoff_area": "dropoff_area",
}
NUMERIC_FEATURES = {
    "miles": "trip_distance",
    "root_miles": "sqrt(trip_distance)",
    "log_miles": "log(trip_distance + 0.3)",
}


@dataclass(frozen=True)
class TripModel:
    """A GLM that predicts ``label``. Each categorical feature in ``scaled`` gets an interaction term with miles."""

    family: str
    numbers: tuple[str, ...]
    categories: tuple[str, ...]
    scaled: tuple[str, ...] = ()
    untrained: float = 0.0

    def fit(self, trips: DataFrame) -> Callable[[DataFrame], DataFrame]:
        """Train on labelled trips and return a scoring function that adds a ``prediction`` column.

        Unseen categories get the baseline effect. With no training data, the prediction defaults to ``untrained``.
        """
        binned_df = materialize(
            self._with_categories(trips)
            .groupBy(
                *self.categories,
                F.floor(F.sqrt("trip_distance") * DISTANCE_BANDS_PER_ROOT_MILE),
            )
            .agg(F.avg("trip_distance"), F.avg("label"), F.count("*"))
            .toDF(*self.categories, "distance_band", "trip_distance", "label", "trips"),
            "training_cells",
        )
        trip_count = binned_df.agg(F.sum("trips")).first()[0]
        if not trip_count:
            return lambda df: df.withColumn("prediction", F.lit(self.untrained))
        pipeline_model = self._pipeline(penalty=1 / trip_count).fit(
            self._with_numbers(binned_df)
        )

        def predict(df: DataFrame) -> DataFrame:
            features_df = self._with_numbers(self._with_categories(df))
            return pipeline_model.transform(features_df).select(
                *df.columns, "prediction"
            )

        return predict

    def _with_categories(self, df: DataFrame) -> DataFrame:
        features_df = df.withColumns(
            {name: F.expr(CATEGORICAL_FEATURES[name]) for name in self.categories}
        )
        return features_df.fillna("missing", self.categories)

    def _with_numbers(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: F.expr(NUMERIC_FEATURES[name]) for name in self.numbers}
        )

    def _pipeline(self, penalty: float) -> Pipeline:
        index_cols = [f"{name}_index" for name in self.categories]
        one_hot_cols = [f"{name}_flags" for name in self.categories]
        interactions = {
            f"{name}_slope": [f"{name}_flags", "miles"] for name in self.scaled
        }
        return Pipeline(
            stages=[
                StringIndexer(
                    inputCols=list(self.categories),
                    outputCols=index_cols,
                    handleInvalid="keep",
                ),
                OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
                *(
                    Interaction(inputCols=input_cols, outputCol=name)
                    for name, input_cols in interactions.items()
                ),
                VectorAssembler(
                    inputCols=[*self.numbers, *one_hot_cols, *interactions],
                    outputCol="features",
                ),
                GeneralizedLinearRegression(
                    family=self.family, weightCol="trips", regParam=penalty
                ),
            ]
        )


_AREA_FEATURES = ("pickup_area", "dropoff_area")

FARE_MODEL = TripModel(
    "gaussian",
    ("miles", "root_miles"),
    ("tariff", "day_part", *_AREA_FEATURES),
    scaled=("tariff",),
)
LOG_DURATION_MODEL = TripModel(
    "gaussian", ("root_miles", "log_miles"), ("day_hour", *_AREA_FEATURES)
)
GENEROUS_TIP_MODEL = TripModel(
    "binomial",
    ("root_miles", "log_miles"),
    ("day_part", *_AREA_FEATURES),
    untrained=0.5,
)


def _load_modeling_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Load yellow trips with a plausible distance and add pickup and dropoff areas (borough/service zone)."""
    zones = read_zones(spark, tables).withColumn(
        "area", F.concat_ws("/", "borough", "service_zone")
    )
    trips = read_table(spark, tables, YELLOW.table).withColumnsRenamed(
        YELLOW.common_time_names
    )
    trips = trips.filter(
        (F.col("trip_distance") > 0) & (F.col("trip_distance") <= MAX_MILES)
    )
    for location_col, area_col in zip(("pulocationid", "dolocationid"), _AREA_FEATURES):
        trips = join_dimension(
            trips, location_col, zones, "location_id", {"area": area_col}
        )
    return trips


def _is_pickup_in_year(year: int) -> Column:
    start, end = (
        F.lit(f"{y:04}-01-01").cast("timestamp_ntz") for y in (year, year + 1)
    )
    return (F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end)


def _score_next_year(
    model: TripModel, trips: DataFrame, label: Column, training_year: int
) -> DataFrame:
    predict = model.fit(
        trips.filter(_is_pickup_in_year(training_year)).withColumn("label", label)
    )
    return predict(trips.filter(_is_pickup_in_year(training_year + 1)))


def fare_model(
    spark: SparkSession, tables: str, training_year: int = 2019
) -> DataFrame:
    """Predict the fare of each trip in the year after ``training_year``, for price quotes and anomaly detection."""
    fare = F.col("fare_amount")
    trips = _load_modeling_trips(spark, tables).filter((fare > 0) & (fare <= MAX_FARE))
    return _score_next_year(FARE_MODEL, trips, fare, training_year).select(
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
        "ratecodeid",
        "trip_distance",
        "fare_amount",
        F.greatest("prediction", F.lit(0.0)).alias("predicted_fare"),
    )


def trip_duration_model(
    spark: SparkSession, tables: str, training_year: int = 2019
) -> DataFrame:
    """Predict the duration of each trip in the year after ``training_year``. Rush-hour effects are multiplicative."""
    min_seconds, max_seconds = PLAUSIBLE_DURATION_SECONDS
    trips = (
        _load_modeling_trips(spark, tables)
        .withColumn(
            "duration_seconds", seconds_between("pickup_datetime", "dropoff_datetime")
        )
        .filter(F.col("duration_seconds").between(min_seconds, max_seconds))
    )
    return _score_next_year(
        LOG_DURATION_MODEL, trips, F.log("duration_seconds"), training_year
    ).select(
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "duration_seconds",
        F.least(
            F.greatest(F.exp("prediction"), F.lit(min_seconds)), F.lit(max_seconds)
        ).alias("predicted_seconds"),
    )


def generous_tip_model(
    spark: SparkSession, tables: str, training_year: int = 2019
) -> DataFrame:
    """Predict the probability of a tip above 20% of the fare for tipped trips in the year after ``training_year``."""
    tip = F.col("tip_amount")
    fare = F.col("fare_amount")
    is_generous = F.coalesce(
        round_to_cents(tip) * 5 > round_to_cents(fare), tip * 5 > fare
    )
    trips = (
        _load_modeling_trips(spark, tables)
        .filter((tip > 0) & (fare > 0))
        .withColumn("generous", is_generous)
    )
    return _score_next_year(
        GENEROUS_TIP_MODEL, trips, F.col("generous").cast("double"), training_year
    ).select(
        "pickup_datetime",
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "generous",
        F.col("prediction").alias("probability"),
    )
