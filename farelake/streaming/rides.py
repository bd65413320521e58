"""Parsing and validation of JSON and Avro ride messages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.feeds import to_ddl_schema
from farelake.functions import strict_json
from farelake.operators.frames import with_pushdown_barrier
from farelake.streaming import avro

MAX_PLAUSIBLE_MILES = 1000

# Field names and types of a JSON ride. The pickup time is in epoch milliseconds.
JSON_FIELDS = {
    "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint",
    "trip_distance": "double",
    "total_amount": "double",
    "pickup_datetime": "bigint",
}

# The fields of an Avro ride in wire order. Both timestamps are in epoch milliseconds.
_AVRO_FIELDS = {
    "VendorID": "int",
    "tpep_pickup_datetime": "long",
    "tpep_dropoff_datetime": "long",
    "passenger_count": ["null", "int"],
    "trip_distance": "double",
    "RatecodeID": ["null", "float"],
    "store_and_fwd_flag": ["null", "string"],
    "PULocationID": "int",
    "DOLocationID": "int",
    "payment_type": ["null", "int"],
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "ehail_fee": ["null", "double"],
    "congestion_surcharge": ["null", "double"],
    "trip_type": ["null", "int"],
}


def _record_schema(field_types: dict) -> dict:
    fields = [
        {"name": name, "type": avro_type} for name, avro_type in field_types.items()
    ]
    return {"type": "record", "name": "Ride", "fields": fields}


AVRO_SCHEMAS = {
    1: _record_schema(_AVRO_FIELDS),
    2: _record_schema(_AVRO_FIELDS | {"Airport_fee": ["null", "double"]}),
}

# Maps the five ride columns used by the streaming jobs to their Avro source fields.
RIDE_COLUMNS = {
    "pickup_location_id": "pulocationid",
    "dropoff_location_id": "dolocationid",
    "pickup_ms": "tpep_pickup_datetime",
    "trip_distance": "trip_distance",
    "total_amount": "total_amount",
}


def _parse_json(messages: DataFrame) -> DataFrame:
    """Parse the payload into the five ride columns. At least one is null if the message is invalid."""
    parsed = with_pushdown_barrier(
        messages,
        ride=strict_json.parse_strict_json(
            F.col("payload"), f"struct<{to_ddl_schema(JSON_FIELDS)}>"
        ),
    )
    return parsed.selectExpr(*messages.columns, "ride.*").withColumnRenamed(
        "pickup_datetime", "pickup_ms"
    )


def _is_invalid_ride() -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in RIDE_COLUMNS))


def validate_json_messages(messages: DataFrame) -> DataFrame:
    """Add the five ride columns and a rejection ``reason``, which is null for valid messages.

    The reason is the first of ``empty``, ``not_object``, ``missing_field`` and ``wrong_type`` that applies.
    Only invalid messages are parsed a second time to determine it.
    """

    def classify_error(fields: Column) -> Column:
        return (
            F.when(F.coalesce("payload", F.lit("")) == "", "empty")
            .when(fields.isNull(), "not_object")
            .when(
                reduce(or_, (fields[key].isNull() for key in JSON_FIELDS)),
                "missing_field",
            )
            .otherwise("wrong_type")
        )

    string_schema = f"struct<{to_ddl_schema(dict.fromkeys(JSON_FIELDS, 'string'))}>"
    reason = F.transform(
        F.array(strict_json.parse_strict_json(F.col("payload"), string_schema)),
        classify_error,
    )[0]
    return _parse_json(messages).withColumn(
        "reason", F.when(_is_invalid_ride(), reason)
    )


def parse_json_rides(messages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the ``keep`` columns and the five ride columns for the valid messages of a JSON topic.

    Streaming queries report the number of invalid messages as an observed metric.
    """
    parsed = _parse_json(messages)
    if messages.isStreaming:
        parsed = parsed.observe(
            "skipped_json", F.count_if(_is_invalid_ride()).alias("invalid_json")
        )
    return parsed.filter(~_is_invalid_ride()).select(*keep, *RIDE_COLUMNS)


def parse_avro_rides(
    messages: DataFrame,
    keep: Sequence[str] = (),
    schemas: Mapping[int, Mapping] = AVRO_SCHEMAS,
) -> DataFrame:
    """Return the ``keep`` columns and the five ride columns for the valid messages of an Avro topic."""
    records = avro.decode(messages, schemas, keep, list(RIDE_COLUMNS.values()))
    bigint_casts = {
        name: F.col(name).cast("bigint") for name in ("pulocationid", "dolocationid")
    }
    ride_columns = (F.col(source).alias(name) for name, source in RIDE_COLUMNS.items())
    return records.withColumns(bigint_casts).select(*keep, *ride_columns)


def parse_rides(
    messages: DataFrame,
    keep: Sequence[str] = (),
    schemas: Mapping[int, Mapping] = AVRO_SCHEMAS,
) -> DataFrame:
    """Return the valid rides, parsing string payloads as JSON and binary payloads as Avro."""
    is_avro = dict(messages.dtypes)["payload"] == "binary"
    return (
        parse_avro_rides(messages, keep, schemas)
        if is_avro
        else parse_json_rides(messages, keep)
    )


def warning_flags() -> dict[str, Column]:
    """Return data quality warning conditions by name. Flagged rides are reported but never dropped."""
    return {
        "negative_amount": F.col("total_amount") < 0,
        "negative_distance": F.col("trip_distance") < 0,
        "huge_distance": F.col("trip_distance") > MAX_PLAUSIBLE_MILES,
    }


def warning_counts() -> list[Column]:
    return [
        F.count_if(condition).alias(name) for name, condition in warning_flags().items()
    ]
