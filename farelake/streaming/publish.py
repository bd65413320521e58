"""Publish yellow trips to a ride topic and select trips for replay."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from farelake.feeds import YELLOW
from farelake.functions.parsing import parse
from farelake.functions.times import epoch_millis
from farelake.sources.csv_files import CsvFiles
from farelake.sources.tables import read_table
from farelake.storage import new_scratch_path
from farelake.streaming import avro
from farelake.streaming.rides import (
    AVRO_SCHEMAS,
    JSON_FIELDS,
    parse_json_rides,
    warning_counts,
)
from farelake.streaming.topics import FolderTopic, Topic

log = logging.getLogger(__name__)

REPLAY_LINES = 100


def _quarantine_invalid_trips(
    trips: DataFrame, constraints: Mapping[str, Column], quarantine: str
) -> DataFrame:
    """Return the trips that satisfy every column constraint, and append the rest to the quarantine."""
    is_valid = reduce(and_, constraints.values())
    bad_columns = F.concat_ws(
        ",", *(F.when(~condition, name) for name, condition in constraints.items())
    )
    trips.filter(~is_valid).withColumn("bad_columns", bad_columns).write.parquet(
        quarantine, mode="append"
    )
    return trips.filter(is_valid)


def publish_json(trips: DataFrame, topic: Topic, quarantine: str) -> dict[str, int]:
    """Publish each trip as a five-field JSON message, quarantining trips with a null in any of those fields.

    Suspicious values are published unchanged. Their counts are logged and returned.
    """
    source_cols = [
        "pulocationid",
        "dolocationid",
        "trip_distance",
        "total_amount",
        YELLOW.pickup,
    ]
    valid_df = _quarantine_invalid_trips(
        trips, {name: F.col(name).isNotNull() for name in source_cols}, quarantine
    )
    rides = valid_df.select(*source_cols[:-1], epoch_millis(YELLOW.pickup)).toDF(
        *JSON_FIELDS
    )

    observation = Observation()
    payload = F.to_json(F.struct(*JSON_FIELDS)).alias("payload")
    topic.publish(rides.observe(observation, *warning_counts()).select(payload))
    for warning_type, count in observation.get.items():
        if count:
            log.warning(
                "published %d rides with a %s", count, warning_type.replace("_", " ")
            )
    return observation.get


def publish_avro(
    trips: DataFrame, topic: Topic, quarantine: str, schema_id: int = 1
) -> None:
    """Publish each trip as a framed Avro record, quarantining trips that violate the schema."""
    schema = AVRO_SCHEMAS[schema_id]
    rides = trips.withColumns(
        {name: epoch_millis(name) for name in (YELLOW.pickup, YELLOW.dropoff)}
    )
    valid_df = _quarantine_invalid_trips(
        rides, avro.build_field_constraints(rides, schema), quarantine
    )
    topic.publish(avro.encode(valid_df, schema_id, schema))


def publish_rides_json(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the yellow feed to a new JSON folder topic and return each payload with its decoded fields."""
    folder = new_scratch_path(spark, "json_rides")
    topic = FolderTopic(spark, f"{folder}/topic", "string")
    publish_json(read_table(spark, tables, YELLOW.table), topic, f"{folder}/quarantine")
    decoded_df = parse_json_rides(topic.read(), ["payload"]).withColumnRenamed(
        "pickup_ms", "pickup_datetime"
    )
    return decoded_df.select("payload", *JSON_FIELDS)


def publish_rides_avro(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the yellow feed to a new Avro folder topic and return each payload with its pickup time and zone."""
    folder = new_scratch_path(spark, "avro_rides")
    topic = FolderTopic(spark, f"{folder}/topic", "binary")
    publish_avro(read_table(spark, tables, YELLOW.table), topic, f"{folder}/quarantine")
    return avro.decode(
        topic.read(), AVRO_SCHEMAS, ["payload"], [YELLOW.pickup, "pulocationid"]
    ).select(
        "payload",
        F.col(YELLOW.pickup).alias("pickup_ms"),
        F.col("pulocationid").cast("bigint"),
    )


def rank_replay_lines(files: CsvFiles, max_lines: int = REPLAY_LINES) -> DataFrame:
    """Rank the first ``max_lines`` data lines of each file by pickup time, with nulls last.

    Each task emits at most ``max_lines`` lines per file, so a large file is never shuffled in full.
    """
    file_window = Window.partitionBy("file_name")
    ranked_df = files.lines.withColumn(
        "rank", F.row_number().over(file_window.orderBy("line_no"))
    )
    file_heads = CsvFiles(
        files.headers, ranked_df.filter(F.col("rank") <= max_lines).drop("rank")
    )
    pickup_window = file_window.orderBy(F.asc_nulls_last("pickup_datetime"), "line_no")
    return (
        file_heads.records(["pickup_datetime"])
        .withColumn("pickup_datetime", parse(F.col("pickup_datetime"), "timestamp_ntz"))
        .withColumn("replay_order", F.row_number().over(pickup_window))
        .select("file_name", "line_no", "replay_order", "pickup_datetime", "line_text")
    )


def file_head_sorted(spark: SparkSession, tables: str) -> DataFrame:
    """Return the first 100 records of each CSV file, ranked by pickup time for replay."""
    return rank_replay_lines(
        CsvFiles.from_lines(read_table(spark, tables, "trip_csv_lines"))
    )
