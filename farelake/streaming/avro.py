"""Encode and decode framed Avro messages: magic byte 0, a four-byte big-endian schema id, then one record."""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from farelake.storage import Storage
from farelake.streaming import avro_arrays
from farelake.streaming.avro_arrays import Field, RecordReader, encode_field, join

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_arrays)

HEADER_BYTES = 5

# Reasons a message can fail to decode, in the order they are checked.
REJECTION_REASONS = ("null", "short", "bad_magic", "unknown_schema", "bad_record")

_SPARK_TYPES = {
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
}


def load_schemas(
    spark: SparkSession, schema_paths: Mapping[int, str]
) -> dict[int, dict]:
    """Read and parse the ``.avsc`` file for each schema id."""
    return {
        schema_id: json.loads(Storage(spark).read_text(path))
        for schema_id, path in schema_paths.items()
    }


def parse_fields(schema: Mapping) -> list[Field]:
    """Return the fields of a parsed Avro record schema, with lowercased names."""
    fields = []
    for field in schema["fields"]:
        match field["type"]:
            case str(avro_type) | ["null", str(avro_type)] if avro_type in _SPARK_TYPES:
                fields.append(
                    Field(
                        field["name"].lower(),
                        avro_type,
                        nullable=avro_type != field["type"],
                    )
                )
            case other:
                raise ValueError(
                    f"field {field['name']} has the unsupported type {other!r}"
                )
    return fields


def to_struct_type(*schemas: Mapping) -> StructType:
    """Merge the Avro schemas into a Spark schema that can hold records of any version."""
    versions = [
        {field.name: field for field in parse_fields(schema)} for schema in schemas
    ]
    merged_schema = StructType()
    for name in dict.fromkeys(name for version in versions for name in version):
        field_defs = [version[name] for version in versions if name in version]
        if len({field_def.kind for field_def in field_defs}) > 1:
            raise ValueError(f"field {name} changes its type between schema versions")
        nullable = len(field_defs) < len(versions) or any(
            field_def.nullable for field_def in field_defs
        )
        merged_schema.add(name, _SPARK_TYPES[field_defs[0].kind], nullable)
    return merged_schema


def split_frames(messages: DataFrame, known_schema_ids: Sequence[int]) -> DataFrame:
    """Add each payload's framing ``status``, plus its ``schema_id`` and ``body`` if the header is valid."""
    payload = F.col("payload")
    header_error = (
        F.when(payload.isNull(), "null")
        .when(F.length(payload) < HEADER_BYTES, "short")
        .when(F.substring(payload, 1, 1) != F.lit(b"\x00"), "bad_magic")
    )
    schema_id = F.conv(F.hex(F.substring(payload, 2, 4)), 16, 10).cast("bigint")
    return messages.withColumns(
        {
            "status": header_error.when(
                schema_id.isin(list(known_schema_ids)), "framed"
            ).otherwise("unknown_schema"),
            "schema_id": F.when(header_error.isNull(), schema_id),
            "body": F.when(
                header_error.isNull(), F.substr(payload, F.lit(HEADER_BYTES + 1))
            ),
        }
    )


def decode_messages(
    messages: DataFrame,
    schemas: Mapping[int, Mapping],
    keep: Sequence[str] = (),
    fields: Sequence[str] = (),
) -> DataFrame:
    """Decode every message into the ``keep`` columns, ``schema_id``, ``reason`` and record ``fields`` (default: all).

    Each message is decoded with its writer schema, and fields missing from that schema are null.
    For an invalid message, ``reason`` is the first of ``REJECTION_REASONS`` that applies and all fields are null.
    """
    fields_by_id = {
        schema_id: parse_fields(schema) for schema_id, schema in schemas.items()
    }
    selected_fields = [
        field
        for field in to_struct_type(*schemas.values())
        if not fields or field.name in fields
    ]
    string_cols = [
        field.name for field in selected_fields if field.dataType == StringType()
    ]
    raw_fields = [
        StructField(field.name, BinaryType()) if field.name in string_cols else field
        for field in selected_fields
    ]
    arrow_types = {field.name: to_arrow_type(field.dataType) for field in raw_fields}

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema_indices = pc.index_in(
                batch["schema_id"], pa.array(fields_by_id, pa.int64())
            ).fill_null(len(fields_by_id))
            for index, writer_fields in enumerate([*fields_by_id.values(), []]):
                rows = batch.filter(pc.equal(schema_indices, index))
                if not len(rows):
                    continue
                reader = RecordReader(rows["_body"].fill_null(b""))
                values = {field.name: reader.read(field) for field in writer_fields}
                for name, arrow_type in arrow_types.items():
                    rows = rows.append_column(
                        name, values.get(name, pa.nulls(len(rows))).cast(arrow_type)
                    )
                yield rows.drop_columns("_body").append_column(
                    "_intact", pa.array(reader.intact)
                )

    framing_error = F.nullif("status", F.lit("framed")).alias("reason")
    bodies = split_frames(messages, list(schemas)).select(
        *keep, "schema_id", framing_error, F.col("body").alias("_body")
    )
    output_schema = (
        StructType([*bodies.drop("_body").schema, *raw_fields])
        .add("_intact", "boolean")
        .toNullable()
    )
    records = bodies.mapInArrow(decode_batches, output_schema).withColumns(
        {name: F.col(name).cast("string") for name in string_cols}
    )
    is_valid = " AND ".join(
        ["_intact", *(f"is_valid_utf8(`{name}`) IS NOT FALSE" for name in string_cols)]
    )
    validated_df = records.withColumn(
        "reason", F.expr(f"coalesce(reason, if({is_valid}, NULL, 'bad_record'))")
    )
    field_exprs = (
        f"if(reason IS NULL, `{field.name}`, NULL) AS `{field.name}`"
        for field in selected_fields
    )
    return validated_df.selectExpr(*keep, "schema_id", "reason", *field_exprs)


def decode(
    messages: DataFrame,
    schemas: Mapping[int, Mapping],
    keep: Sequence[str] = (),
    fields: Sequence[str] = (),
) -> DataFrame:
    """Like ``decode_messages``, but drop invalid messages. Streams report them by reason as observed metrics."""
    decoded_df = decode_messages(messages, schemas, keep, fields)
    if messages.isStreaming:
        counts = (
            F.expr(f"count_if(reason = '{reason}') AS `{reason}`")
            for reason in REJECTION_REASONS
        )
        decoded_df = decoded_df.observe("skipped_avro", *counts)
    return (
        decoded_df.where("reason IS NULL")
        .drop("reason")
        .withColumn("schema_id", F.col("schema_id").try_cast("int"))
    )


def _column_or_null(df: DataFrame, field: StructField) -> Column:
    return (
        F.col(field.name) if field.name in map(str.lower, df.columns) else F.lit(None)
    )


def build_field_constraints(df: DataFrame, schema: Mapping) -> dict[str, Column]:
    """Return the not-null and 32-bit integer range constraints the schema requires, keyed by field name."""
    constraints = {}
    for field in to_struct_type(schema):
        value = _column_or_null(df, field)
        if field.dataType == IntegerType():
            in_range = value.between(-(2**31), 2**31 - 1)
            constraints[field.name] = (
                value.isNull() | in_range
                if field.nullable
                else value.isNotNull() & in_range
            )
        elif not field.nullable:
            constraints[field.name] = value.isNotNull()
    return constraints


def encode(df: DataFrame, schema_id: int, schema: Mapping) -> DataFrame:
    """Encode each row as a framed ``payload``, matching columns by name. Rows must pass ``build_field_constraints``."""
    writer_fields = parse_fields(schema)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = join(
                [
                    encode_field(values, field)
                    for values, field in zip(batch.columns, writer_fields)
                ]
            )
            yield pa.record_batch([bodies.cast(pa.binary())], names=["body"])

    spark_schema = to_struct_type(schema)
    records = df.select(
        *(_column_or_null(df, field).cast(field.dataType) for field in spark_schema)
    )
    bodies = records.toDF(*spark_schema.names).mapInArrow(encode_batches, "body binary")
    header = b"\x00" + schema_id.to_bytes(4, "big")
    return bodies.select(F.concat(F.lit(header), "body").alias("payload"))
