"""Helpers for Python code that runs in Spark tasks: shipping the package to executors, and direct file I/O.

Tasks access files through Arrow, which supports mounted file systems, HDFS, S3, Google Cloud Storage and Azure.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from io import BytesIO
from pathlib import Path
from threading import Lock
from urllib.parse import quote
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelake.storage import Storage, unique_name, new_scratch_path

Batches = Iterator[pa.RecordBatch]

_BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20

_PACKAGE = Path(__file__).parent
_SHIPPING_LOCK = Lock()
_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this package, even if it is not installed on the executors.

    Arrow batches and Python workers use the executor's limited off-heap memory. Batches are therefore capped at
    4 MiB unless the session already sets a limit, and workers release unused memory after each task.
    """

    def process_partition(batches: Batches) -> Batches:
        # Share the system allocator so that Arrow and NumPy can reuse each other's freed memory.
        pa.set_memory_pool(pool := pa.system_memory_pool())
        yield from func(batches)
        pool.release_unused()

    spark = df.sparkSession
    _ship_package(spark)
    if spark.conf.get(_BATCH_LIMIT, None) is None:
        spark.conf.set(_BATCH_LIMIT, _BATCH_BYTES)
    return df.mapInArrow(process_partition, schema)


def _ship_package(spark: SparkSession) -> None:
    """Ship the sources to the executors once per application. A package loaded from an archive is already there."""
    sc = spark.sparkContext
    with _SHIPPING_LOCK:
        if sc.applicationId in _shipped_app_ids or not _PACKAGE.is_dir():
            return
        with ZipFile(
            buffer := BytesIO(), "w", ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        storage = Storage(spark)
        path = storage.qualify(f"{new_scratch_path(spark, _PACKAGE.name)}.zip")
        storage.write_bytes(path, buffer.getvalue())
        sc.addPyFile(_as_uri(path))
        _shipped_app_ids.add(sc.applicationId)


def _as_uri(path: str) -> str:
    return quote(path, safe="/:@")


def resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and a path within it."""
    return FileSystem.from_uri(_as_uri(path.replace("s3a://", "s3://", 1)))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, fs_path = resolve_filesystem(path)
    return fs.open_input_file(fs_path)


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a failed task never exposes a partial file."""
    fs, fs_path = resolve_filesystem(folder)
    temp_path = f"{fs_path}/{unique_name('_draft')}"
    stream = fs.open_output_stream(temp_path, compression=None)
    try:
        with stream:
            yield stream
    except BaseException:
        fs.delete_file(temp_path)
        raise
    fs.move(temp_path, f"{fs_path}/{name}")
