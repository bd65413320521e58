"""Output folder helpers for jobs that write one file per task."""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.sql import SparkSession

from farelake.storage import Storage


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder for task output and return its fully qualified path. Raise if it is not empty."""
    storage = Storage(spark)
    if any(storage.glob(f"{folder}/*")):
        raise FileExistsError(f"{folder} is not empty")
    storage.make_folder(folder)
    return storage.qualify(folder)


def task_file_name(suffix: str) -> str:
    """Return a file name for the current task that is stable across retries and sorts in partition order."""
    return f"part-{TaskContext.get().partitionId():07d}{suffix}"
