"""Tests for serializing and publishing JSON and Avro messages. The malformed payloads are synthetic."""

import json
from collections import Counter
from datetime import datetime, timedelta, timezone
from random import Random

import pytest

from farelake.feeds import YELLOW
from farelake.operators.frames import local_rows
from farelake.streaming import avro, publish, rides
from farelake.streaming.launch import open_topic
from farelake.streaming.rides import AVRO_SCHEMAS
from farelake.streaming.topics import FolderTopic
from tests.support import (
    NOON,
    make_avro_message,
    avro_ride,
    make_raw_trips_df,
    ride,
    collect_sorted_rows,
    run_sql,
    make_trip,
)

BOUNDARY_VALUES = {
    "int": [0, -1, 63, 64, -(2**31), 2**31 - 1],
    "long": [0, -65, 2**35, -(2**63), 2**63 - 1],
    "float": [0.0, 1.5, -99.0],
    "double": [0.1, -1e308, 5e-324],
    "string": ["", "N", "é🚕" * 100],
}


def random_records(schema_id, count=200):
    rng = Random(schema_id)
    fields = avro.parse_fields(AVRO_SCHEMAS[schema_id])
    choices = {
        field.name: BOUNDARY_VALUES[field.kind] + [None] * field.nullable
        for field in fields
    }
    return [
        {name: rng.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]


def decode_payloads(spark, payloads):
    messages_df = local_rows(
        spark, enumerate(payloads), "at int, payload binary"
    ).coalesce(1)
    return (
        avro.decode(messages_df, AVRO_SCHEMAS, keep=["at"])
        .toArrow()
        .sort_by("at")
        .to_pylist()
    )


def test_boundary_values_encode_according_to_avro_spec(spark):
    records = random_records(2)
    struct_type = avro.to_struct_type(AVRO_SCHEMAS[2])
    records_df = local_rows(
        spark, [record.values() for record in records], struct_type.toDDL()
    ).coalesce(1)
    expected = sorted((make_avro_message(record, 2),) for record in records)
    assert collect_sorted_rows(avro.encode(records_df, 2, AVRO_SCHEMAS[2])) == expected


def test_java_avro_library_decodes_reference_encoding(spark):
    java_avro = spark._jvm.org.apache.avro
    schema = java_avro.Schema.Parser().parse(json.dumps(AVRO_SCHEMAS[2]))
    for record in random_records(2, 10):
        body = make_avro_message(record, 2)[avro.HEADER_BYTES :]
        decoder = java_avro.io.DecoderFactory.get().binaryDecoder(bytearray(body), None)
        decoded = java_avro.generic.GenericDatumReader(schema).read(None, decoder)
        assert list(json.loads(decoded.toString()).values()) == list(record.values())


def test_decodes_mixed_schema_versions_in_one_batch(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 37})
    mixed_records = [
        (1 + i % 2, pair[i % 2])
        for i, pair in enumerate(zip(random_records(1), random_records(2)))
    ]
    expected = [
        {"at": i, "schema_id": schema_id, "airport_fee": None} | record
        for i, (schema_id, record) in enumerate(mixed_records)
    ]
    assert (
        decode_payloads(
            spark,
            [
                make_avro_message(record, schema_id)
                for schema_id, record in mixed_records
            ],
        )
        == expected
    )


def test_truncated_and_corrupt_records_are_skipped_without_affecting_others(spark):
    valid = avro_ride(schema_id=2, store_and_fwd_flag="flag", airport_fee=1.25)
    corrupted = [
        valid.replace(b"flag", b"fl\xff\xff"),
        valid[:5] + b"\xff" * 200,
        valid[:-9] + b"\x04" * 9,
    ]
    payloads = [
        valid + b"surplus",
        None,
        *corrupted,
        *(valid[:end] for end in range(len(valid))),
        valid,
    ]
    actual = [
        (record["at"], record["airport_fee"])
        for record in decode_payloads(spark, payloads)
    ]
    assert actual == [(0, 1.25), (len(payloads) - 1, 1.25)]


def test_unsupported_schemas_are_rejected():
    def make_schema(field_type):
        return {"fields": [{"name": "value", "type": field_type}]}

    with pytest.raises(ValueError, match="unsupported"):
        avro.to_struct_type(make_schema(["int", "null"]))
    with pytest.raises(ValueError, match="changes its type"):
        avro.to_struct_type(make_schema("int"), make_schema("string"))


def test_invalid_json_message_gets_first_matching_rejection_reason(spark):
    payloads_by_reason = {
        None: [
            ride(),
            f" {ride(total_amount=-3, note=[{}])}\n",
            ride().replace("10.0", "1E+2"),
        ],
        "empty": [None, ""],
        "not_object": [
            " ",
            "null",
            ride()[:-1],
            f"[{ride()}]",
            ride() + "}",
            ride() + "," + ride(),
        ],
        "missing_field": [
            "{}",
            ride(total_amount=None, trip_distance="far"),
            ride().upper(),
        ],
        "wrong_type": [
            ride(pickup_location_id=value) for value in ("1", 1.0, True, {}, 2**63)
        ]
        + [ride(total_amount=value) for value in ("", "1", "Infinity", [1])],
    }
    cases = [
        (payload, reason)
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    ]
    validated_df = rides.validate_json_messages(
        local_rows(spark, cases, "payload string, expected string")
    )
    assert (
        validated_df.count() == len(cases)
        and collect_sorted_rows(validated_df.filter("NOT reason <=> expected")) == []
    )


def get_yellow_rows_in_millis(tables):
    rows = run_sql(tables, "FROM yellow_tripdata").to_pylist()
    for row in rows:
        for column in (YELLOW.pickup, YELLOW.dropoff):
            row[column] = row[column] and (
                row[column] - datetime(1970, 1, 1)
            ) // timedelta(milliseconds=1)
    return rows


def test_published_json_contains_exactly_the_trips_with_required_fields(spark, tables):
    source_columns = (
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "total_amount",
        YELLOW.pickup,
    )
    trips = [
        tuple(row[name] for name in source_columns)
        for row in get_yellow_rows_in_millis(tables)
    ]
    published = collect_sorted_rows(publish.publish_rides_json(spark, tables))
    assert Counter(row[1:] for row in published) == Counter(
        trip for trip in trips if None not in trip
    )
    assert all(
        json.loads(payload) == dict(zip(rides.JSON_FIELDS, values))
        for payload, *values in published
    )


def test_published_avro_contains_exactly_the_trips_matching_schema(spark, tables):
    required_fields = [
        field.name for field in avro.parse_fields(AVRO_SCHEMAS[1]) if not field.nullable
    ]
    valid_rows = [
        row
        for row in get_yellow_rows_in_millis(tables)
        if all(row[name] is not None for name in required_fields)
    ]
    expected = sorted(
        (make_avro_message(row), row[YELLOW.pickup], row["pulocationid"])
        for row in valid_rows
    )
    assert (
        expected
        and collect_sorted_rows(publish.publish_rides_avro(spark, tables)) == expected
    )


def test_publish_quarantines_invalid_rows_and_counts_warnings(spark, tmp_path):
    anomalous_trips = [
        make_trip(vendorid=2**31, total_amount=-1.0),
        make_trip(trip_distance=1000.5),
        make_trip(pulocationid=None),
    ]
    trips_df = make_raw_trips_df(spark, YELLOW, anomalous_trips).fillna(
        0.0, YELLOW.columns[10:]
    )

    topic = FolderTopic(spark, f"{tmp_path}/json", "string")
    for _ in range(2):
        warnings = publish.publish_json(trips_df, topic, f"{tmp_path}/not_json")
    assert warnings == {
        "negative_amount": 1,
        "negative_distance": 0,
        "huge_distance": 1,
    }
    assert topic.read().select("message_id").distinct().count() == 4

    publish.publish_avro(
        trips_df,
        FolderTopic(spark, f"{tmp_path}/avro", "binary"),
        f"{tmp_path}/not_avro",
    )
    assert (
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/not_json"), "bad_columns")
        == [("pulocationid",)] * 2
    )
    avro_quarantine_df = spark.read.parquet(f"{tmp_path}/not_avro")
    assert collect_sorted_rows(avro_quarantine_df, "bad_columns") == [
        ("pulocationid",),
        ("vendorid",),
    ]


def test_kafka_records_are_converted_to_messages(spark):
    # The broker address is a placeholder; no connection is made.
    topic = open_topic(spark, "kafka://broker.invalid:9092/rides", avro=False)
    assert topic.source_options() == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "rides",
        "startingOffsets": "earliest",
    }
    records = [
        (partition, 5, NOON.replace(tzinfo=timezone.utc), b"{}") for partition in (0, 1)
    ]
    kafka_df = local_rows(
        spark,
        records,
        "partition int, offset bigint, timestamp timestamp, value binary",
    )
    assert collect_sorted_rows(topic.as_messages(kafka_df)) == [
        (5, 0, NOON, "{}"),
        (2**48 + 5, 1, NOON, "{}"),
    ]
