"""Tests for the Avro-only streaming jobs, using synthetic rides. Some messages are deliberately malformed."""

import json
from datetime import UTC, date, datetime
from itertools import count

import pytest

from farelake.feeds import YELLOW, Month
from farelake.sources.tables import table_path
from farelake.streaming import launch
from farelake.streaming.rides import AVRO_SCHEMAS
from farelake.streaming.schema_archive import SchemaArchive
from tests.awkward_tables import ZONES
from tests.support import (
    NOON,
    simulate_interrupted_batch,
    make_avro_message,
    make_avro_record,
    avro_ride,
    collect_sorted_rows,
    stopping_at_commit,
    make_trip,
    write_table,
)

NOTE_SCHEMA = {
    "type": "record",
    "name": "Note",
    "fields": [{"name": "Text", "type": "string"}],
}


@pytest.fixture
def send(tmp_path):
    """Return a function that appends payloads to a file-backed topic and returns the topic's path."""
    message_ids = count(1)

    def append_messages(*payloads):
        write_table(
            tmp_path,
            "ride_avro_messages",
            [(next(message_ids), 0, NOON, payload) for payload in payloads],
        )
        return table_path(str(tmp_path), "ride_avro_messages")

    return append_messages


@pytest.fixture
def schema_files(tmp_path):
    schemas = {1: AVRO_SCHEMAS[1], 7: AVRO_SCHEMAS[2], 2**32 - 1: NOTE_SCHEMA}
    for schema_id, schema in schemas.items():
        (tmp_path / f"{schema_id}.avsc").write_text(json.dumps(schema))
    return {schema_id: f"{tmp_path}/{schema_id}.avsc" for schema_id in schemas}


def test_consumers_decode_with_supplied_schema_files(
    spark, tmp_path, send, schema_files
):
    topic = send(make_avro_message(make_avro_record(), 7, AVRO_SCHEMAS[2]), avro_ride())
    for job in ("avro-archive", "updating-windows"):
        result_df = launch.consume_rides(
            spark,
            job,
            topic,
            f"{tmp_path}/{job}",
            True,
            schemas=[f"7={schema_files[7]}"],
        )
        assert collect_sorted_rows(
            result_df, "schema_id" if job == "avro-archive" else "num_trips"
        ) == [(7 if "avro" in job else 1,)]


def test_held_messages_are_replayed_once_schema_is_known(
    spark, tmp_path, send, schema_files
):
    def run_archive(*schema_ids):
        job = SchemaArchive(
            spark,
            f"{tmp_path}/archive",
            {schema_id: schema_files[schema_id] for schema_id in schema_ids},
        )
        return (
            job.catch_up(launch.open_topic(spark, topic, avro=True).stream()),
            job.result(),
        )

    note_message = make_avro_message({"text": "é"}, 2**32 - 1, NOTE_SCHEMA)
    schema_7_message = make_avro_message(make_avro_record(), 7, AVRO_SCHEMAS[2])
    topic = send(
        avro_ride(),
        note_message,
        schema_7_message,
        schema_7_message[:20],
        avro_ride(schema_id=2),
        b"junk",
        None,
    )
    assert run_archive(1)[0] == {"archived": 1, "held": 4, "skipped": 2}
    assert run_archive(*schema_files)[0] == {"replayed": 2, "skipped": 1}
    simulate_interrupted_batch(tmp_path / "archive/replayed/7", "_checkpoint/commits")
    send(note_message)
    counts, result_df = run_archive(*schema_files)
    assert counts == {"archived": 1}
    assert collect_sorted_rows(
        result_df, "message_id", "status", "total_amount", "text"
    ) == [
        (1, "archived", 10.0, None),
        (2, "replayed", None, "é"),
        (3, "replayed", 10.0, None),
        (5, "held", None, None),
        (8, "archived", None, "é"),
    ]
    assert any(
        tmp_path.glob(
            f"archive/topic/status=held/archive_year={datetime.now(UTC).year}"
        )
    )


def test_invalid_and_late_messages_are_quarantined_once_with_reason(
    spark, tmp_path, send
):
    def consume(*payloads):
        return launch.consume_rides(
            spark, "accounted-windows", send(*payloads), f"{tmp_path}/job", avro=True
        )

    invalid_payloads = {
        ("null", None): None,
        ("short", None): b"\0",
        ("bad_magic", None): b"\1" * 9,
        ("unknown_schema", 0): b"\0" * 9,
        ("bad_record", 1): avro_ride()[:-9],
        ("bad_time", 1): avro_ride(10**15),
    }
    consume(avro_ride(604.999), avro_ride(-9000), *invalid_payloads.values())
    consume(avro_ride(1), avro_ride(605))
    with stopping_at_commit():
        consume(avro_ride(2, total_amount=3.0), avro_ride(600))
    topic = send(avro_ride(601))
    with pytest.raises(RuntimeError, match="do not add up"):
        launch.account_for_messages(spark, topic, f"{tmp_path}/job")
    assert collect_sorted_rows(consume(), "num_trips") == [(1,), (1,), (4,)]
    quarantined_df = launch.account_for_messages(spark, topic, f"{tmp_path}/job")
    assert collect_sorted_rows(
        quarantined_df,
        "message_id",
        "reason",
        "schema_id",
        "window_start",
        "total_amount",
    ) == [
        *(
            (message_id, *rejection, None, None)
            for message_id, rejection in enumerate(invalid_payloads, 3)
        ),
        (11, "late", 1, NOON, 3.0),
    ]


def test_batch_and_streamed_trips_are_deduplicated_to_one_fact_per_trip(
    spark, tmp_path, send
):
    def consume(*payloads, **options):
        mart_df = launch.stream_into_warehouse(
            spark, str(tmp_path), send(*payloads), f"{tmp_path}/live", **options
        )
        return collect_sorted_rows(
            mart_df, "revenue_month", "trips", "stream_only_trips", "revenue"
        )

    def make_batch_trip(total, **overrides):
        return make_trip(
            pickup=str(NOON),
            ratecodeid=None,
            pulocationid=1,
            dolocationid=2,
            total_amount=total,
            **overrides,
        )

    write_table(tmp_path, "taxi_zones", ZONES)
    write_table(tmp_path, YELLOW.table, [make_trip(), make_batch_trip(1.0)])
    unchanged_row = (date(2019, 1, 1), 1, 0, 8.0)
    january = date(2021, 1, 1)
    assert consume(
        avro_ride(passenger_count=0), avro_ride(ratecodeid=2.0), b"junk"
    ) == [unchanged_row, (january, 2, 1, 11)]
    with stopping_at_commit("mart"):
        consume(
            avro_ride(passenger_count=2, ratecodeid=1.5, total_amount=5.0),
            avro_ride(-86_400),
            avro_ride(10**15),
        )
    assert consume() == [unchanged_row, (january, 3, 2, 25), (None, 1, 1, 10)]
    write_table(
        tmp_path,
        YELLOW.table,
        [make_batch_trip(7.0, source_year=2021) | {"ratecodeid": 2}],
    )
    assert consume(files_from=Month(2021, 1)) == [
        unchanged_row,
        (january, 3, 1, 22),
        (None, 1, 1, 10),
    ]
    assert len(list(tmp_path.glob("live/mart/write=*/revenue_month=2019-01-01"))) == 1
