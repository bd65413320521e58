"""Tests for shared scratch storage and file operations."""

from pathlib import Path

import pytest

from farelake import storage
from farelake.session import is_local, run_concurrently


def test_materialize_writes_to_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": f"{tmp_path}/"}.get)
    materialized_df = storage.materialize(spark.range(3), "numbers")
    assert all(f"{tmp_path}/numbers_" in file for file in materialized_df.inputFiles())
    assert materialized_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.shared_folder(spark)


def test_only_single_process_masters_are_local():
    masters = ["local", "local[8]", "local-cluster[2,1,1024]", "yarn"]
    assert list(filter(is_local, masters)) == ["local", "local[8]"]


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "kept").touch()
    with pytest.raises(InterruptedError), storage.scratch_folder(
        spark, "work", str(tmp_path)
    ) as scratch_dir:
        Path(scratch_dir, "draft").touch()
        raise InterruptedError
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    fs = storage.Storage(spark)
    path = f"{tmp_path}/note"
    fs.publish_text(path, "première")
    with pytest.raises(FileExistsError):
        fs.publish_text(path, "second")
    assert fs.read_text(path) == "première"


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda size: 1 / size, [1, 0])


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark, tmp_path):
    checkpointer = storage.IterationCheckpointer(spark, "doubling", str(tmp_path))
    df = spark.range(1)
    for _ in range(3):
        df = checkpointer.store(df.union(df))
    assert df.count() == 8 and len(list(tmp_path.iterdir())) == 1
