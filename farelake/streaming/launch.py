"""Entry points for running the streaming jobs from a scheduler or the command line.

A topic is a folder or ``kafka://<servers>/<topic>``. Its messages are JSON unless ``avro`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from farelake.feeds import YELLOW, Month
from farelake.sources.database import Database
from farelake.sources.lake import Lake, filter_month_range
from farelake.sources.tables import read_table, read_zones
from farelake.streaming import archive, windows
from farelake.streaming.accounted_windows import AuditedWindows
from farelake.streaming.audits import RideWarnings
from farelake.streaming.avro import load_schemas
from farelake.streaming.jobs import StreamJob
from farelake.streaming.lake_revenue import LakeRevenue
from farelake.streaming.live_warehouse import LiveWarehouse
from farelake.streaming.matching import TopicReconciliation, union_topics
from farelake.streaming.publish import publish_avro, publish_json
from farelake.streaming.schema_archive import SchemaArchive
from farelake.streaming.topics import FolderTopic, KafkaTopic, Topic

CONSUMERS = {
    "json-archive": archive.JsonRideArchive,
    "avro-archive": archive.AvroRideArchive,
    "triaged-archive": archive.QuarantiningRideArchive,
    "distinct-rides": archive.DeduplicatedRides,
    "warnings": RideWarnings,
    "trip-windows": windows.TripWindows,
    "accounted-windows": AuditedWindows,
    "closed-windows": windows.ClosedWindows,
    "updating-windows": windows.UpdatingWindows,
    "sliding-demand": windows.SlidingDemand,
    "busy-spells": windows.PickupSessions,
    "borough-revenue": windows.BoroughRevenue,
}


def open_topic(spark: SparkSession, address: str, avro: bool) -> Topic:
    payload_type = "binary" if avro else "string"
    if address.startswith("kafka://"):
        servers, _, topic_name = address.removeprefix("kafka://").partition("/")
        return KafkaTopic(spark, servers, topic_name, payload_type)
    return FolderTopic(spark, address, payload_type)


def _run_job(job: StreamJob, stream: DataFrame, live: bool) -> DataFrame:
    job.catch_up(stream, live)
    return job.result()


def _parse_schema_args(schema_args: Sequence[str]) -> dict[int, str]:
    return {
        int(schema_id): path
        for schema_id, path in (arg.split("=", 1) for arg in schema_args)
    }


def publish_rides(
    spark: SparkSession, tables: str, topic: str, quarantine: str, avro: bool = False
) -> None:
    """Publish the yellow trips to a topic, which is a folder or ``kafka://<servers>/<topic>``."""
    publish = publish_avro if avro else publish_json
    publish(
        read_table(spark, tables, YELLOW.table),
        open_topic(spark, topic, avro),
        quarantine,
    )


def consume_rides(
    spark: SparkSession,
    job: str,
    topic: str,
    folder: str,
    avro: bool = False,
    live: bool = False,
    batch_limit: int | None = None,
    by_processing_time: bool = False,
    tables: str | None = None,
    database: Database | None = None,
    database_table: str = "trip_windows",
    schemas: Sequence[str] = (),
) -> DataFrame:
    """Run a ride topic consumer until it has caught up, or indefinitely if ``live``.

    The jobs are json-archive, avro-archive, triaged-archive, distinct-rides, warnings, trip-windows,
    accounted-windows, closed-windows, updating-windows, sliding-demand, busy-spells and borough-revenue. The last reads
    the zone lookup from ``tables``. Given a ``database``, trip-windows also upserts into ``database_table``.
    ``by_processing_time`` partitions an archive by the current month instead of the pickup month.
    ``batch_limit`` caps each micro-batch at that many Kafka messages, or files for a folder topic.
    ``schemas``, each given as ``<id>=<.avsc file>``, replace the two default Avro schemas.
    """
    if job not in CONSUMERS:
        raise ValueError(f"unknown job {job!r}; expected one of {list(CONSUMERS)}")
    if database and job != "trip-windows":
        raise ValueError("only trip-windows writes to a database")
    if by_processing_time and not issubclass(CONSUMERS[job], archive.RideArchive):
        raise ValueError("only the archives can be filed by processing time")
    if job == "borough-revenue":
        if not tables:
            raise ValueError("borough-revenue needs tables, for the zones")
        consumer = windows.BoroughRevenue(spark, folder, read_zones(spark, tables))
    elif database:
        consumer = windows.MirroredTripWindows(spark, folder, database, database_table)
    elif by_processing_time:
        consumer = CONSUMERS[job](spark, folder, by_processing_time=True)
    else:
        consumer = CONSUMERS[job](spark, folder)
    if schemas:
        consumer.with_schemas(load_schemas(spark, _parse_schema_args(schemas)))
    return _run_job(consumer, open_topic(spark, topic, avro).stream(batch_limit), live)


def account_for_messages(spark: SparkSession, topic: str, folder: str) -> DataFrame:
    """List the messages that accounted-windows skipped, and check that they and its counts add up to the topic.

    Run it when the job has caught up and nothing new has arrived.
    """
    job = AuditedWindows(spark, folder)
    job.reconcile(open_topic(spark, topic, avro=True).read())
    return job.quarantined()


def archive_by_schemas(
    spark: SparkSession, topic: str, folder: str, schemas: Sequence[str]
) -> DataFrame:
    """Archive an Avro topic using ``schemas``, each given as ``<id>=<.avsc file>``.

    Messages with unknown schema ids are deferred, then replayed by a later run that supplies their schemas.
    """
    job = SchemaArchive(spark, folder, _parse_schema_args(schemas))
    job.catch_up(open_topic(spark, topic, avro=True).stream())
    return job.result()


def stream_into_warehouse(
    spark: SparkSession,
    tables: str,
    topic: str,
    folder: str,
    live: bool = False,
    files_from: Month | None = None,
) -> DataFrame:
    """Incrementally update the yellow trip facts and revenue mart from an Avro topic and the monthly files.

    The first run loads all files in ``tables``. Later runs load files from ``files_from`` onward, if it is set.
    """
    job = LiveWarehouse(spark, folder, read_zones(spark, tables))
    if files_from or not job.table.exists():
        raw_df = read_table(spark, tables, YELLOW.table)
        job.load_files(
            filter_month_range(raw_df, files_from, None)
            if job.table.exists()
            else raw_df
        )
    return _run_job(job, open_topic(spark, topic, avro=True).stream(), live)


def match_topics(
    spark: SparkSession,
    json_topic: str,
    avro_topic: str,
    folder: str,
    live: bool = False,
) -> DataFrame:
    """Reconcile a JSON and an Avro topic to find rides that are missing or duplicated in either."""
    topics = open_topic(spark, json_topic, avro=False), open_topic(
        spark, avro_topic, avro=True
    )
    return _run_job(
        TopicReconciliation(spark, folder),
        union_topics(*(topic.stream() for topic in topics)),
        live,
    )


def watch_lake(
    spark: SparkSession, lake_root: str, folder: str, live: bool = False
) -> DataFrame:
    """Incrementally update revenue by zone, month and service as new files land in the lake."""
    return _run_job(
        LakeRevenue(spark, folder), Lake(spark, lake_root).stream_united(), live
    )
