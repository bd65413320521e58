"""Tests that VersionedTable commits are atomic and rewrite only the affected partitions."""

import pytest

from farelake.operators.frames import local_rows
from farelake.sinks import upkeep, versioned
from farelake.sinks.versioned import VersionedTable
from tests.support import collect_sorted_rows, stopping_at_commit

INITIAL_ROWS = [(1, "old", "a"), (2, "old", "b/c:d"), (3, "old", None)]


@pytest.fixture
def frame(spark):
    return lambda *rows: local_rows(spark, rows, "key int, text string, part string")


@pytest.fixture
def table(spark, tmp_path, frame):
    seeded_table = VersionedTable(spark, str(tmp_path / "table"), ["part"])
    seeded_table.append(frame(*INITIAL_ROWS))
    return seeded_table


def test_table_is_readable_only_after_create(spark, tmp_path, frame):
    table = VersionedTable(spark, str(tmp_path), ["part"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.create(frame().schema)
    assert table.read().dtypes == frame().dtypes and table.read().isEmpty()


def test_upsert_rewrites_only_affected_partitions(table, frame):
    unaffected_files = [file for file in table.read().inputFiles() if "part=a" in file]
    table.upsert(frame((2, "new", "b/c:d"), (4, "new", None), (5, "new", "e")), ["key"])
    expected = [
        INITIAL_ROWS[0],
        (2, "new", "b/c:d"),
        INITIAL_ROWS[2],
        (4, "new", None),
        (5, "new", "e"),
    ]
    assert collect_sorted_rows(table.read()) == expected
    assert unaffected_files and set(unaffected_files) < set(table.read().inputFiles())
    assert table.partitions().keys() == {("a",), ("b/c:d",), ("e",), (None,)}


def test_insert_unseen_is_idempotent(table, frame):
    for _ in range(2):
        table.insert_unseen(
            frame((1, "new", "a"), (4, "new", "a"), (4, "new", "a")), ["key"]
        )
        assert collect_sorted_rows(table.read()) == [
            *INITIAL_ROWS,
            (4, "new", "a"),
            (4, "new", "a"),
        ]


def test_append_skips_replayed_batch_after_restart(spark, table, frame):
    table.append(frame((4, "new", "a")), batch_id=0)
    table.rewrite({("a",)}, lambda df: df)
    VersionedTable(spark, table.root, ["part"]).append(
        frame((4, "new", "a")), batch_id=0
    )
    assert table.read().count() == 4


def test_interrupted_commit_preserves_existing_rows_and_retry_succeeds(
    spark, table, frame
):
    updates_df = frame((1, "new", "a"), (3, "new", None))
    with stopping_at_commit():
        table.upsert(updates_df, ["key"])
    reopened_table = VersionedTable(spark, table.root, ["part"])
    assert collect_sorted_rows(reopened_table.read()) == INITIAL_ROWS
    assert reopened_table.unused_folders()
    reopened_table.upsert(updates_df, ["key"])
    assert collect_sorted_rows(reopened_table.read(), "text") == [
        ("new",),
        ("new",),
        ("old",),
    ]


def test_read_provides_snapshot_isolation(table, frame):
    snapshot_df = table.read()
    table.replace(frame((9, "new", "z")))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        INITIAL_ROWS,
        [(9, "new", "z")],
    )


@pytest.mark.parametrize("written", [0, 40])
def test_truncated_pointer_falls_back_to_previous_version(
    tmp_path, table, frame, written
):
    table.append(frame((4, "lost", "a")))
    pointer_path = tmp_path / "table/_pointer_0.json"
    pointer_path.write_bytes(pointer_path.read_bytes()[:written])
    assert collect_sorted_rows(table.read()) == INITIAL_ROWS
    table.append(frame((5, "new", "a")))
    assert collect_sorted_rows(table.read()) == [*INITIAL_ROWS, (5, "new", "a")]


def test_rewrite_fails_on_concurrent_write_conflict(spark, table, frame):
    def simulate_concurrent_upsert(df):
        VersionedTable(spark, table.root, ["part"]).upsert(
            frame((1, "new", "a")), ["key"]
        )
        return df

    with pytest.raises(RuntimeError, match="another job"):
        table.rewrite({("a",)}, simulate_concurrent_upsert)
    assert collect_sorted_rows(table.read()) == [(1, "new", "a"), *INITIAL_ROWS[1:]]


def test_append_rejects_schema_mismatch(table, frame):
    with pytest.raises(ValueError, match="columns"):
        table.append(frame((4, "new", "a")).drop("text"))


@pytest.mark.parametrize(("retention", "kept"), [(0, 1), (3600, 4)])
def test_writer_cleans_up_only_its_own_expired_dirs(
    spark, tmp_path, table, frame, monkeypatch, retention, kept
):
    monkeypatch.setattr(versioned, "RETENTION_SECONDS", retention)
    initial_dirs = set(tmp_path.glob("table/write=*"))
    second_writer = VersionedTable(spark, table.root, ["part"])
    for key in range(4):
        second_writer.replace(frame((key, "new", "a")))
    remaining_dirs = set(tmp_path.glob("table/write=*"))
    assert initial_dirs < remaining_dirs and len(remaining_dirs - initial_dirs) == kept


def test_register_exposes_current_version_in_catalog(spark, table, frame, schema):
    table.upsert(frame((1, "new", "a")), ["key"])
    table.register(f"{schema}.current")
    assert collect_sorted_rows(
        spark.table(f"{schema}.current"), "key", "text", "part"
    ) == collect_sorted_rows(table.read())


def test_append_rejects_partition_column_mismatch(spark, table, frame):
    with pytest.raises(ValueError, match="partitioned by"):
        VersionedTable(spark, table.root, ["text"]).append(frame((4, "new", "a")))


@pytest.mark.parametrize("partition_by", [[], ["part"]])
def test_compaction_requires_only_table_path(spark, tmp_path, frame, partition_by):
    for _ in range(2):
        VersionedTable(spark, str(tmp_path), partition_by).append(
            frame(*INITIAL_ROWS).coalesce(1)
        )
    file_counts = collect_sorted_rows(
        upkeep.compact_versioned_table(spark, str(tmp_path)),
        "files_before",
        "files_after",
    )
    assert file_counts == [(2, 1)] * (3 if partition_by else 1)
    assert collect_sorted_rows(
        upkeep.read_versioned_table(spark, str(tmp_path))
    ) == sorted(INITIAL_ROWS * 2)
    assert upkeep.list_unused_folders(spark, str(tmp_path)).count() == 2 * len(
        file_counts
    )
