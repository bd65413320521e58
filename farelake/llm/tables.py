"""Readers for operator inputs: the ``documents``, ``pages`` and ``benchmark`` tables, and tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from farelake.sources.tables import table_path


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns, since pipelines pass extra columns through."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_vocabulary_file(path: str | None, default_name: str) -> bytes:
    """Read a tokenizer file, by default from ``TOKENIZER_DIR``. Tasks receive the bytes and need no local copy."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name)).read_bytes()
