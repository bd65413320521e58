"""File operations for any Hadoop-compatible filesystem, and scratch space shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from farelake.session import is_local, releasing_shuffles

# Target file size, used by jobs to choose the number of output files.
TARGET_FILE_BYTES = 128 * 1024 * 1024


class Storage:
    """Lists and moves files using the session's Hadoop configuration. It never reads or writes table data."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _open(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._open(path)
        return fs.exists(hadoop_path)

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        fs, hadoop_path = self._open(path)
        return fs.makeQualified(hadoop_path).toString()

    def glob(self, pattern: str) -> Iterator[str]:
        """Return the paths matching a glob pattern, in sorted order."""
        fs, hadoop_path = self._open(pattern)
        return (
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
        )

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._open(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        fs, hadoop_path = self._open(path)
        stream = fs.create(hadoop_path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file in place. This is not atomic, so a crash may leave a partial file."""
        self.write_bytes(path, text.encode())

    def publish_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        folder, name = path.rsplit("/", 1)
        temp_path = f"{folder}/{unique_name('_' + name)}"
        self.write_text(temp_path, text)
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Raise ``FileExistsError`` rather than overwrite an existing target."""
        fs, target_path = self._open(target)
        if fs.exists(target_path):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), target_path):
            raise OSError(f"could not move {source} to {target}")

    def make_folder(self, path: str) -> None:
        fs, hadoop_path = self._open(path)
        fs.mkdirs(hadoop_path)

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        return ManagedFolder(self, parent, prefix)


class ManagedFolder:
    """A uniquely named directory created by this process. The library deletes only directories of this type."""

    def __init__(self, storage: Storage, parent: str, prefix: str):
        self.name = unique_name(prefix)
        self.path = f"{parent}/{self.name}"
        self._system, self._location = storage._open(self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)


def unique_name(prefix: str) -> str:
    """Generate a name that is unique across runs and valid for directories and catalog objects."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the checkpoint directory, for files that back a returned DataFrame."""
    return f"{shared_folder(spark)}/{unique_name(purpose)}"


@contextmanager
def scratch_folder(
    spark: SparkSession, purpose: str, parent: str | None = None
) -> Iterator[str]:
    """Yield a temporary directory, under the checkpoint directory by default, and delete it on exit."""
    folder = Storage(spark).new_folder(parent or shared_folder(spark), purpose)
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(df: DataFrame, purpose: str, parent: str | None = None) -> DataFrame:
    """Write ``df`` to shared storage and read it back.

    This truncates the lineage in a way that survives executor loss and gives the optimizer accurate size statistics.
    The upstream shuffle files are no longer needed, so they are released immediately to free disk space.
    """
    spark = df.sparkSession
    path = f"{parent or shared_folder(spark)}/{unique_name(purpose)}"
    with releasing_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm. Each new checkpoint deletes the previous one."""

    def __init__(self, spark: SparkSession, purpose: str, parent: str | None = None):
        self._storage = Storage(spark)
        self._purpose = purpose
        self._parent = parent or shared_folder(spark)
        self._current: ManagedFolder | None = None

    def store(self, df: DataFrame) -> DataFrame:
        folder = self._storage.new_folder(self._parent, self._purpose)
        checkpointed_df = materialize(df, "step", folder.path)
        if self._current:
            self._current.remove()
        self._current = folder
        return checkpointed_df
