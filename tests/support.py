"""Helpers for building test input and for comparing results."""

from __future__ import annotations

import gzip
import json
import os
import struct
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelake.feeds import YELLOW, Feed
from farelake.operators.frames import local_rows
from farelake.session import get_session
from farelake.sources.tables import SCHEMAS, table_path
from farelake.storage import Storage, unique_name
from farelake.streaming.rides import AVRO_SCHEMAS

NOON = datetime(2021, 1, 31, 12)
NOON_MS = 1_612_094_400_000


def start_session(work_dir: Path) -> SparkSession:
    """Start a local Spark session. Its time zone observes DST, which must not affect any result."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(work_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    # Tests are too short to benefit from the optimising JIT compiler.
    os.environ.setdefault("SPARK_SUBMIT_OPTS", "-XX:TieredStopAtLevel=1")
    spark = get_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(work_dir / "derby.log")
    )
    return spark


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def run_sql(tables_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in ``tables_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(table_path(tables_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in ascending order, nulls last."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def evaluate_expression(
    spark: SparkSession, expression: Column, inputs: Iterable, data_type: str = "string"
) -> list:
    """Evaluate the expression for each input, which is supplied in the ``value`` column."""
    df = local_rows(spark, enumerate(inputs), f"at int, value {data_type}").repartition(
        1
    )
    return [result for _, result in sorted(df.select("at", expression).collect())]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("<")[0]) for field in table.schema]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error in sums cannot reorder rows."""
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats use a tolerance of 1e-9."""
    actual_types = _column_types(actual)
    expected_types = _column_types(expected)
    assert (
        actual_types == expected_types
    ), f"columns differ: {set(actual_types) ^ set(expected_types) or actual_types}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            for i, (actual_value, expected_value) in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist())
            ):
                assert (
                    actual_value == expected_value
                ), f"{name} should be {expected_value!r} in {actual.slice(i, 1).to_pylist()}"


def assert_matches_sql(df: DataFrame, tables_dir: str, query: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    assert_tables_equal(df.toArrow(), run_sql(tables_dir, query))


def make_trip(
    feed: Feed = YELLOW,
    pickup: str | None = "2019-01-05 08:00:00",
    seconds: float = 600,
    **values,
) -> dict:
    """Build a synthetic raw trip record; ``values`` override the column defaults."""
    pickup_time = datetime.fromisoformat(pickup) if pickup else None
    defaults = {
        "vendorid": 1,
        feed.pickup: pickup_time,
        feed.dropoff: pickup_time and pickup_time + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 0.5,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 12,
        "dolocationid": 34,
        "payment_type": 1,
        "fare_amount": 7.0,
        "total_amount": 8.0,
        "source_year": 2019,
        "source_month": 1,
    }
    return dict.fromkeys(feed.columns) | defaults | values


def make_raw_trips_df(
    spark: SparkSession, feed: Feed, trips: Iterable[dict]
) -> DataFrame:
    return local_rows(
        spark, [list(trip.values()) for trip in trips], SCHEMAS[feed.table]
    )


def write_table(tables_dir: Path, name: str, rows: Iterable[Sequence | dict]) -> None:
    """Append rows to a raw table in ``tables_dir`` as a new Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    output_dir = Path(table_path(str(tables_dir), name))
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(records, schema),
        output_dir / f"{unique_name('part')}.parquet",
    )


def format_csv_line(values: dict, columns: Sequence[str] = YELLOW.columns) -> str:
    return ",".join(
        "" if values[name] is None else str(values[name]) for name in columns
    )


def write_csv(
    path: Path, lines: Iterable[dict | str], columns: Sequence[str] = YELLOW.columns
) -> None:
    """Write a trip CSV file, gzipped if the path ends in ``.gz``. String lines are written verbatim."""
    body = [
        line if isinstance(line, str) else format_csv_line(line, columns)
        for line in lines
    ]
    content = "".join(
        f"{line}\n" for line in [",".join(columns).upper(), *body]
    ).encode()
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def ride(seconds: float = 0, **values) -> str:
    """Build a synthetic JSON ride payload with a pickup time ``seconds`` after ``NOON``."""
    defaults = {
        "pickup_location_id": 1,
        "dropoff_location_id": 2,
        "trip_distance": 1.5,
        "total_amount": 10.0,
    }
    return json.dumps(
        defaults | {"pickup_datetime": NOON_MS + round(seconds * 1000)} | values
    )


def _encode_varint(number: int) -> bytes:
    remaining = (number << 1) ^ (number >> 63)
    encoded = bytearray()
    while remaining > 0x7F:
        encoded.append(remaining & 0x7F | 0x80)
        remaining >>= 7
    return bytes([*encoded, remaining])


def _encode_avro_value(avro_type: str | list, value: object) -> bytes:
    if isinstance(avro_type, list):
        return (
            _encode_varint(0)
            if value is None
            else _encode_varint(1) + _encode_avro_value(avro_type[1], value)
        )
    if avro_type == "string":
        return _encode_varint(len(value.encode())) + value.encode()
    return (
        _encode_varint(value)
        if avro_type in ("int", "long")
        else struct.pack(f"<{avro_type[0]}", value)
    )


def make_avro_message(
    record: dict, schema_id: int = 1, schema: dict | None = None
) -> bytes:
    """Serialize a record in the Confluent wire format, field by field and independently of the library's codec."""
    fields = (schema or AVRO_SCHEMAS[schema_id])["fields"]
    body = b"".join(
        _encode_avro_value(field["type"], record.get(field["name"].lower()))
        for field in fields
    )
    return b"\0" + schema_id.to_bytes(4, "big") + body


def make_avro_record(seconds: float = 0, **values) -> dict:
    """Build a record with the required Avro fields for the same synthetic ride as ``ride``."""
    pickup_ms = NOON_MS + round(seconds * 1000)
    charge_fields = (
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "improvement_surcharge",
    )
    defaults = {
        "vendorid": 1,
        "pulocationid": 1,
        "dolocationid": 2,
        "trip_distance": 1.5,
        "total_amount": 10.0,
    }
    timestamps = {YELLOW.pickup: pickup_ms, YELLOW.dropoff: pickup_ms + 600_000}
    return dict.fromkeys(charge_fields, 0.5) | defaults | timestamps | values


def avro_ride(seconds: float = 0, schema_id: int = 1, **values) -> bytes:
    return make_avro_message(make_avro_record(seconds, **values), schema_id)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().partition("== Initial Plan ==")[0]


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


@contextmanager
def stopping_at_commit(below: str = "") -> Iterator[None]:
    """Inject a failure just before a commit to a path containing ``below``, and assert that the block raises it."""
    original_write_text = Storage.write_text

    def failing_write_text(storage: Storage, path: str, text: str) -> None:
        if below in path:
            raise InterruptedError("stopped by the test")
        original_write_text(storage, path, text)

    with patch.object(Storage, "write_text", failing_write_text), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def simulate_interrupted_batch(job_dir: Path, *log_dirs: str) -> None:
    """Make a stream's latest micro-batch look incomplete by deleting its entry and checksum from each given log."""
    for log_dir in log_dirs:
        latest_entry = max((job_dir / log_dir).glob("[0-9]*"))
        latest_entry.unlink()
        latest_entry.with_name(f".{latest_entry.name}.crc").unlink(missing_ok=True)
