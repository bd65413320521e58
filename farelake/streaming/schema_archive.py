"""Archive an Avro topic using user-supplied schema files, holding messages with unknown schemas for replay."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farelake.operators.frames import union_all
from farelake.storage import Storage, unique_name
from farelake.streaming import avro
from farelake.streaming.archive import (
    ARCHIVE_PARTITION_COLUMNS,
    derive_archive_partitions,
)
from farelake.streaming.jobs import AppendJob

log = logging.getLogger(__name__)

_METADATA_SCHEMA = """message_id bigint, schema_id bigint, run string, payload binary,
    status string, archive_year int, archive_month int"""


class _MessageOutcomes(AppendJob):
    """Record each message as ``archived`` (with decoded fields), ``held`` (with raw payload) or ``skipped``."""

    partition_by = ("status", *ARCHIVE_PARTITION_COLUMNS)

    def __init__(self, spark: SparkSession, folder: str, run_id: str):
        super().__init__(spark, folder)
        self.run = run_id

    def rows(self, stream: DataFrame) -> DataFrame:
        reason = F.col("reason")
        is_held = reason == "unknown_schema"
        status = (
            F.when(reason.isNull(), "archived")
            .when(is_held, "held")
            .otherwise("skipped")
        )
        return avro.decode_messages(
            stream, self.schemas, keep=["message_id", "payload"]
        ).select(
            "message_id",
            "schema_id",
            F.lit(self.run).alias("run"),
            F.when(is_held, F.col("payload")).alias("payload"),
            *avro.to_struct_type(*self.schemas.values()).names,
            status.alias("status"),
            *derive_archive_partitions(),
        )


class SchemaArchive:
    """A Parquet archive under ``folder``, partitioned by status and by processing year and month.

    ``topic`` records the outcome of every message. When a schema becomes available, a dedicated stream replays
    its held messages from there to ``replayed/<id>``. Each sink has its own checkpoint, so restarts and repeated
    replays neither lose nor duplicate messages.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema_files: Mapping[int, str]
    ):
        self.spark = spark
        self.folder = folder
        self.schemas = avro.load_schemas(spark, schema_files)
        metadata_schema = StructType.fromDDL(_METADATA_SCHEMA)
        self._fields = avro.to_struct_type(*self.schemas.values())
        if conflicting_names := set(metadata_schema.names) & set(self._fields.names):
            raise ValueError(
                f"the archive needs these field names for itself: {sorted(conflicting_names)}"
            )
        self._columns = StructType([*self._fields, *metadata_schema]).toNullable()

    def catch_up(self, stream: DataFrame) -> Counter[str]:
        """Ingest the topic, replay held messages whose schema is now known, and return this run's counts by status."""
        run_id = unique_name("run")
        topic_path = f"{self.folder}/topic"
        _MessageOutcomes(self.spark, topic_path, run_id).with_schemas(
            self.schemas
        ).catch_up(stream)
        is_replayable = (F.col("status") == "held") & F.col("schema_id").isin(
            *self.schemas
        )
        for (schema_id,) in (
            self._read(topic_path)
            .filter(is_replayable)
            .select("schema_id")
            .distinct()
            .collect()
        ):
            outcomes = (
                self.spark.readStream.schema(self._columns)
                .option("maxFileAge", "36500d")
                .parquet(topic_path)
            )
            held = outcomes.filter(
                is_replayable & (F.col("schema_id") == schema_id)
            ).select("message_id", "payload")
            _MessageOutcomes(
                self.spark, f"{self.folder}/replayed/{schema_id}", run_id
            ).with_schemas(self.schemas).catch_up(held)
        counts = Counter(
            dict(
                self._outcomes()
                .filter(F.col("run") == run_id)
                .groupBy("status")
                .count()
                .collect()
            )
        )
        log.info("%s: %s", self.folder, dict(counts))
        return counts

    def result(self) -> DataFrame:
        """Return the messages that are ``archived``, ``replayed`` or still ``held``, with the fields of all schemas."""
        outcomes = self._outcomes()
        replayed_ids = outcomes.filter("is_replay").select("message_id")
        held = outcomes.filter("status = 'held'").join(
            replayed_ids, "message_id", "left_anti"
        )
        messages = outcomes.filter(
            F.col("status").isin("archived", "replayed")
        ).unionByName(held)
        return messages.select("message_id", "schema_id", "status", *self._fields.names)

    def _read(self, folder: str) -> DataFrame:
        return self.spark.read.schema(self._columns).parquet(folder)

    def _outcomes(self) -> DataFrame:
        replay_columns = {
            "is_replay": F.lit(True),
            "status": F.expr("if(status = 'archived', 'replayed', status)"),
        }
        replay_folders = Storage(self.spark).glob(f"{self.folder}/replayed/*")
        replays = [
            self._read(folder).withColumns(replay_columns) for folder in replay_folders
        ]
        return union_all(
            [
                self._read(f"{self.folder}/topic").withColumn(
                    "is_replay", F.lit(False)
                ),
                *replays,
            ]
        )
