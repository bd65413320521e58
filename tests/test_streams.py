"""Tests for the streaming jobs, which are fed batches of synthetic rides and restarted for each batch."""

from datetime import UTC, date, datetime, timedelta
from functools import partial
from itertools import count

import pytest

from farelake.feeds import GREEN, YELLOW
from farelake.operators.frames import local_rows
from farelake.sinks.folders import PartitionedParquetTable
from farelake.sinks.versioned import VersionedTable
from farelake.sources.lake import Lake
from farelake.sources.tables import read_zones, table_path
from farelake.streaming import archive, jobs, windows
from farelake.streaming.compaction import compact_archive
from farelake.streaming.lake_revenue import LakeRevenue
from farelake.streaming.launch import consume_rides
from farelake.streaming.matching import TopicReconciliation, union_topics
from farelake.streaming.topics import FolderTopic
from tests.support import (
    NOON,
    NOON_MS,
    simulate_interrupted_batch,
    avro_ride,
    list_data_files,
    make_raw_trips_df,
    ride,
    collect_sorted_rows,
    stopping_at_commit,
    make_trip,
    write_table,
)

SECONDS_PER_DAY = 86_400


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


@pytest.fixture
def send(spark, tmp_path):
    """Return a function that appends payloads to the JSON or Avro topic and returns that topic as a stream."""
    message_ids = count(1)

    def publish(*payloads, arrival=0):
        is_avro = isinstance(payloads[0], bytes)
        table_name = "ride_avro_messages" if is_avro else "ride_json_messages"
        write_table(
            tmp_path,
            table_name,
            [
                (next(message_ids), 0, seconds_after_noon(arrival), payload)
                for payload in payloads
            ],
        )
        return FolderTopic(
            spark,
            table_path(str(tmp_path), table_name),
            "binary" if is_avro else "string",
        ).stream()

    return publish


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that restarts a job from its checkpoint and processes all available data."""

    def run_job(job_factory, stream, folder="job"):
        job = job_factory(spark, str(tmp_path / folder))
        job.catch_up(stream)
        return job

    return run_job


def make_job_failing_before_checkpoint(job_class):
    """Return a job subclass that fails after writing a batch to its table but before committing the checkpoint."""

    class FailingJob(job_class):
        def store(self, batch, batch_id):
            super().store(batch, batch_id)
            raise InterruptedError("stopped by the test")

    return FailingJob


@pytest.mark.parametrize(
    ("job", "trips"),
    [
        (archive.DeduplicatedRides, "count(*)"),
        (windows.UpdatingWindows, "sum(num_trips)"),
        (windows.TripWindows, "sum(num_trips)"),
    ],
)
def test_output_is_exactly_once_after_failure_before_or_after_write(
    send, run, job, trips
):
    run(job, send(ride()))
    with stopping_at_commit():
        run(job, send(ride(1)))
    with pytest.raises(Exception, match="stopped by the test"):
        run(make_job_failing_before_checkpoint(job), send(ride(2)))
    assert run(job, send(ride(3))).result().selectExpr(trips).first() == (4,)


def test_direct_archive_read_returns_each_ride_once_after_interruptions(
    spark, send, run, tmp_path
):
    run(archive.JsonRideArchive, send(ride()))
    simulate_interrupted_batch(tmp_path / "job", "_checkpoint/commits")
    run(archive.JsonRideArchive, send(ride(SECONDS_PER_DAY)))
    simulate_interrupted_batch(
        tmp_path / "job", "_checkpoint/commits", "_spark_metadata"
    )
    assert archive.JsonRideArchive(spark, f"{tmp_path}/job").catch_up(
        send(ride(2), "{")
    ) == {"invalid_json": 1}
    archive_df = spark.read.parquet(f"{tmp_path}/job")
    assert collect_sorted_rows(
        archive_df, "message_id", *archive.ARCHIVE_PARTITION_COLUMNS
    ) == [(1, 2021, 1), (2, 2021, 2), (3, 2021, 1)]


def test_every_message_is_routed_to_exactly_one_output(send, run, tmp_path):
    run(archive.QuarantiningRideArchive, send(ride(0.001), "{"))
    run(
        archive.QuarantiningRideArchive,
        send(ride(SECONDS_PER_DAY), None, '{"x":1,"x":2}'),
    )
    simulate_interrupted_batch(
        tmp_path / "job", "_checkpoint/commits", "_spark_metadata"
    )
    job = run(archive.QuarantiningRideArchive, send(ride(pickup_datetime=2**62)))
    rejected = collect_sorted_rows(
        job.dead_letters(), "message_id", "payload", "reason"
    )
    assert rejected == [
        (2, "{", "not_object"),
        (4, None, "empty"),
        (5, '{"x":1,"x":2}', "missing_field"),
    ]
    assert collect_sorted_rows(job.result(), "message_id", "pickup_datetime") == [
        (1, seconds_after_noon(0.001)),
        (3, seconds_after_noon(SECONDS_PER_DAY)),
        (6, None),
    ]
    months = collect_sorted_rows(
        job.stored().filter("output = 'rides'"), *archive.ARCHIVE_PARTITION_COLUMNS
    )
    assert months == [(2021, 1), (2021, 2), (None, None)]


def test_removes_duplicates_regardless_of_lateness_or_serialization(send, run):
    run(
        archive.DeduplicatedRides,
        send(ride(total_amount=0), ride(total_amount=0), ride(30 * SECONDS_PER_DAY)),
    )
    job = run(
        archive.DeduplicatedRides,
        send(ride(total_amount=-0.0, note="again"), ride(-SECONDS_PER_DAY)),
    )
    assert collect_sorted_rows(job.result(), "pickup_datetime") == [
        (seconds_after_noon(-SECONDS_PER_DAY),),
        (NOON,),
        (seconds_after_noon(30 * SECONDS_PER_DAY),),
    ]


def test_watermark_persists_across_restarts_and_drops_only_rides_in_closed_windows(
    spark, send, run, tmp_path
):
    run(windows.TripWindows, send(avro_ride(0), avro_ride(604.999), b"broken"))
    run(
        windows.TripWindows,
        send(avro_ride(1, trip_distance=2.5), avro_ride(605, schema_id=2)),
    )
    job = windows.TripWindows(spark, f"{tmp_path}/job")
    skipped_counts = job.catch_up(
        send(avro_ride(2), avro_ride(600), avro_ride()[:-9], avro_ride(10**15), b"\0")
    )
    assert collect_sorted_rows(job.result()) == [
        (NOON, 1, 2, 2.0, 20.0),
        (seconds_after_noon(600), 1, 3, 1.5, 30.0),
    ]
    assert skipped_counts == {"late": 1, "bad_record": 1, "bad_time": 1, "short": 1}


def test_closed_window_is_emitted_once(send, run):
    assert run(windows.ClosedWindows, send(ride(0), ride(604.999))).result().isEmpty()
    run(windows.ClosedWindows, send(ride(599.999), ride(605)))
    job = run(windows.ClosedWindows, send(ride(1), ride(1205)))
    assert collect_sorted_rows(job.result(), "window_start", "num_trips") == [
        (NOON, 2),
        (seconds_after_noon(600), 2),
    ]


def test_pre_epoch_ride_is_not_late_in_first_batch(send, run):
    job = run(windows.ClosedWindows, send(ride(pickup_datetime=-1), ride()))
    assert collect_sorted_rows(job.result(), "window_start") == [
        (seconds_after_noon(-NOON_MS / 1000 - 600),)
    ]


def test_windows_are_mirrored_to_database(send, run, database):
    job_factory = partial(
        windows.MirroredTripWindows, database=database, table="trip_windows"
    )
    run(job_factory, send(ride(0)))
    job = run(job_factory, send(ride(1), ride(600)))
    assert collect_sorted_rows(database.read("trip_windows")) == collect_sorted_rows(
        job.result()
    )
    assert collect_sorted_rows(job.result(), "num_trips") == [(1,), (2,)]


def test_each_ride_is_counted_in_three_sliding_windows(send, run):
    run(windows.SlidingDemand, send(ride(600)))
    job = run(windows.SlidingDemand, send(ride(599.999)))
    trips_by_window_start = {-1200: 1, -600: 2, 0: 2, 600: 1}
    expected = [
        (seconds_after_noon(start), seconds_after_noon(start + 1800), trips)
        for start, trips in trips_by_window_start.items()
    ]
    assert (
        collect_sorted_rows(job.result(), "window_start", "window_end", "num_trips")
        == expected
    )


def test_late_ride_merges_two_sessions(send, run):
    assert (
        run(windows.PickupSessions, send(ride(0), ride(1200), ride(1800.001)))
        .result()
        .count()
        == 3
    )
    job = run(windows.PickupSessions, send(ride(600), ride(600)))
    assert collect_sorted_rows(job.result()) == [
        (1, NOON, seconds_after_noon(1200), 4, 40.0),
        (1, seconds_after_noon(1800.001), seconds_after_noon(1800.001), 1, 10.0),
    ]


def test_cross_borough_count_requires_two_known_boroughs(
    spark, send, run, awkward_tables
):
    routes = [(12, 4), (12, 34), (12, 999), (999, 34)]
    stream = send(
        *(
            ride(3599, pickup_location_id=pickup_id, dropoff_location_id=dropoff_id)
            for pickup_id, dropoff_id in routes
        )
    )
    job = run(
        partial(windows.BoroughRevenue, zones=read_zones(spark, awkward_tables)), stream
    )
    assert collect_sorted_rows(job.result()) == [
        (NOON, "Harbour", 3, 1, 30.0),
        (NOON, "Unknown", 1, 0, 10.0),
    ]


def test_live_consumer_continues_when_other_consumer_stops(
    spark, send, run, tmp_path, monkeypatch
):
    monkeypatch.setattr("farelake.streaming.jobs.LIVE_INTERVAL", "200 milliseconds")
    archiver = archive.AvroRideArchive(spark, f"{tmp_path}/archive")
    stream = send(avro_ride(SECONDS_PER_DAY))
    query = archiver.start(stream)
    try:
        run(windows.UpdatingWindows, stream)
        send(avro_ride(0), avro_ride(SECONDS_PER_DAY, schema_id=2))
        query.processAllAvailable()
    finally:
        query.stop()
    totals_df = windows.reconcile_with_archive(
        run(windows.UpdatingWindows, stream).result(), archiver.result()
    )
    assert collect_sorted_rows(totals_df) == [
        (NOON, 1, 10.0, 1, 10.0),
        (seconds_after_noon(SECONDS_PER_DAY), 2, 20.0, 2, 20.0),
    ]


def test_reconciliation_matches_messages_regardless_of_arrival_lag(send, run):
    run(
        TopicReconciliation,
        union_topics(send(ride(0), ride(1)), send(avro_ride(2), avro_ride(3))),
    )
    later_streams = send(ride(0), ride(2), arrival=0.0005), send(
        avro_ride(0), arrival=SECONDS_PER_DAY
    )
    job = run(TopicReconciliation, union_topics(*later_streams))
    assert collect_sorted_rows(
        job.result(), "pickup_ms", "json_messages", "avro_messages", "status", "lag_ms"
    ) == [
        (NOON_MS, 2, 1, "both", SECONDS_PER_DAY * 1000),
        (NOON_MS + 1000, 1, 0, "json_only", None),
        (NOON_MS + 2000, 1, 1, "both", -1),
        (NOON_MS + 3000, 0, 1, "avro_only", None),
    ]


def test_reconciliation_appends_batch_rows_until_compaction(send, run, monkeypatch):
    monkeypatch.setattr(jobs, "BATCHES_PER_FOLD", 3)
    for batch_number, expected_row_count in enumerate((1, 2, 1), 1):
        job = run(TopicReconciliation, union_topics(send(ride()), send(avro_ride())))
        assert job.stored().count() == expected_row_count and collect_sorted_rows(
            job.result(), "json_messages"
        ) == [(batch_number,)]


def test_keyed_table_metadata_stays_bounded_over_200_batches(
    spark, tmp_path, monkeypatch
):
    # Only the table metadata is under test, so no rows are written or read.
    partition_paths = (
        f"write=w_{number:04}/pickup_hour=2021-01-31T12" for number in count()
    )
    batch_df = spark.range(1).toDF("pickup_hour")
    job = TopicReconciliation(spark, str(tmp_path))
    metadata_sizes = []
    monkeypatch.setattr(
        VersionedTable, "_write", lambda *_, **__: [next(partition_paths)]
    )
    monkeypatch.setattr(VersionedTable, "_read", lambda *_: batch_df)
    monkeypatch.setattr(job, "stored_form", lambda df: df)
    for batch_id in range(200):
        job.store(batch_df, batch_id)
        metadata_sizes.append(sum(file.stat().st_size for file in tmp_path.iterdir()))
    assert len(list(tmp_path.iterdir())) == 2 and max(metadata_sizes) < 1.01 * max(
        metadata_sizes[: 2 * jobs.BATCHES_PER_FOLD]
    )


def test_new_lake_files_update_past_months_and_reloads_are_not_double_counted(
    spark, run, tmp_path
):
    lake = Lake(spark, f"{tmp_path}/the lake")
    lake.replace_months(
        YELLOW,
        make_raw_trips_df(spark, YELLOW, [make_trip(pulocationid=1), make_trip()]),
    )
    run(LakeRevenue, lake.stream_united())
    lake.replace_months(
        YELLOW,
        make_raw_trips_df(
            spark, YELLOW, [make_trip(source_year=2020, trip_distance=1.5)]
        ),
    )
    lake.replace_months(
        GREEN,
        make_raw_trips_df(spark, GREEN, [make_trip(GREEN, None, total_amount=None)]),
    )
    before_reload_df = run(LakeRevenue, lake.stream_united()).result()
    assert collect_sorted_rows(before_reload_df, "revenue_zone", "trips") == [
        (1, 1),
        (12, 1),
        (12, 2),
    ]
    lake.replace_months(
        YELLOW,
        make_raw_trips_df(spark, YELLOW, [make_trip(), make_trip(trip_distance=None)]),
    )
    expected = [
        (12, date(2019, 1, 1), "yellow", 3, 24.0, 1.0),
        (12, None, "green", 1, None, 0.5),
    ]
    assert (
        collect_sorted_rows(run(LakeRevenue, lake.stream_united()).result()) == expected
    )


@pytest.fixture
def scattered(spark, tmp_path):
    """Return an archive path with six small files in January, and one each in the February and null partitions."""
    job = archive.JsonRideArchive(spark, f"{tmp_path}/archive")
    payloads = [
        *(ride(second) for second in range(600)),
        ride(SECONDS_PER_DAY),
        ride(pickup_datetime=2**62),
    ]
    messages_df = local_rows(
        spark, enumerate(payloads, 1000), "message_id bigint, payload string"
    )
    job.rows(messages_df).repartition(6).write.parquet(
        job.folder, partitionBy=list(job.partition_by)
    )
    return tmp_path / "archive"


def test_compaction_replaces_files_and_preserves_rows(spark, scattered):
    original_rows = collect_sorted_rows(spark.read.parquet(str(scattered)))
    for files_before in (6, 1):
        summary_df = compact_archive(spark, str(scattered))
        counts = collect_sorted_rows(
            summary_df, "archive_month", "rides", "files_before", "files_after"
        )
        assert (
            counts == [(1, 600, files_before, 1), (2, 1, 1, 1), (None, 1, 1, 1)]
            and len(list_data_files(scattered)) == 3
        )
        assert collect_sorted_rows(spark.read.parquet(str(scattered))) == original_rows


def test_compaction_recovers_from_interrupted_partition_overwrite(
    spark, scattered, monkeypatch
):
    original_rows = collect_sorted_rows(spark.read.parquet(str(scattered)))
    original_overwrite = PartitionedParquetTable._overwrite
    with monkeypatch.context() as patched, stopping_at_commit("_DONE"):
        patched.setattr(
            PartitionedParquetTable,
            "_overwrite",
            lambda table, df: original_overwrite(table, df.limit(5)),
        )
        compact_archive(spark, str(scattered))
    assert spark.read.parquet(str(scattered)).count() == 7
    compact_archive(spark, str(scattered))
    assert collect_sorted_rows(spark.read.parquet(str(scattered))) == original_rows


def test_large_partition_is_compacted_into_multiple_files(spark, scattered):
    january_bytes = sum(
        file.stat().st_size
        for file in list_data_files(scattered / "archive_year=2021/archive_month=1")
    )
    summary_df = compact_archive(
        spark, str(scattered), file_bytes=january_bytes // 3 + 1
    )
    assert collect_sorted_rows(
        summary_df.filter("archive_month = 1"), "files_before", "files_after"
    ) == [(6, 3)]


def test_stream_output_is_compacted_into_separate_directory(spark, send, run, tmp_path):
    for ride_count in (1, 2):
        job = run(archive.JsonRideArchive, send(ride()))
        summary_df = compact_archive(
            spark, f"{tmp_path}/compact", stream_output=job.folder
        )
        assert (
            collect_sorted_rows(summary_df, "rides", "files_after") == [(ride_count, 1)]
            and len(list_data_files(tmp_path / "job")) == ride_count
        )
    with pytest.raises(ValueError, match="stream's output"):
        compact_archive(spark, job.folder)


@pytest.mark.parametrize(
    ("job", "message"), [("json-archive", ride), ("avro-archive", avro_ride)]
)
def test_backlog_is_archived_in_batches_partitioned_by_processing_time(
    spark, send, tmp_path, job, message
):
    for second in range(2):
        send(message(second))
    (topic,) = map(str, tmp_path.iterdir())
    output_dir = f"{tmp_path}/job"
    is_avro = job.startswith("avro")
    started_at = datetime.now(UTC)
    assert (
        consume_rides(
            spark,
            job,
            topic,
            output_dir,
            is_avro,
            batch_limit=1,
            by_processing_time=True,
        ).count()
        == 2
    )

    archive_df = spark.read.parquet(output_dir)
    months = {(time.year, time.month) for time in (started_at, datetime.now(UTC))}
    assert (
        len(archive_df.inputFiles()) == 2
        and set(collect_sorted_rows(archive_df, *archive.ARCHIVE_PARTITION_COLUMNS))
        <= months
    )
