"""Write and read a tokenized corpus as binary shards in document order, for training data loaders."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm.batches import (
    to_binary_array,
    chunk_ranges,
    lengths_to_offsets,
    slice_batches,
)
from farelake.llm.byte_bpe import encoder_for
from farelake.llm.files import create_output_folder, task_file_name
from farelake.llm.plane_format import PLANE_BITS, ShardReader, ShardWriter
from farelake.llm.tables import read_vocabulary_file
from farelake.storage import Storage
from farelake.tasks import Batches, map_batches, open_file, whole_file

_MANIFEST_SCHEMA = "file string, n_tokens bigint, start bigint"
_ENCODE_BYTES = 4 << 20
_READ_IDS = 1 << 20


def write_token_files(
    docs: DataFrame,
    folder: str,
    eos_token_id: int,
    tokenizer_path: str | None = None,
    chunk_ids: int = 1 << 16,
    plane_bits: int = 8,
) -> None:
    """Tokenize each ``text``, append ``eos_token_id``, and write the token ids to a new folder in ``doc_id`` order.

    Each task writes one range partition as a ``plane_format`` shard, using byte planes or, with
    ``plane_bits=1``, bit planes. The ``manifest`` table is committed last. It has one row per shard,
    with the offset of the shard's first token in the corpus.

    Null or empty text yields only the EOS token. Every row is written, including duplicates. Null ids sort
    last, and ties are broken by text hash. Other columns are ignored. Empty input produces no shards.
    """
    if plane_bits not in PLANE_BITS or chunk_ids < 1:
        raise ValueError(
            f"plane_bits must be one of {PLANE_BITS}, and chunk_ids positive"
        )
    tokenizer_json = read_vocabulary_file(tokenizer_path, "byte_bpe_50k.json")
    output_dir = create_output_folder(docs.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        slices = slice_batches(batches, "text", _ENCODE_BYTES)
        if (first_batch := next(slices, None)) is None:
            return
        file_name = task_file_name(".ids")
        encoder = encoder_for(tokenizer_json)
        with whole_file(output_dir, file_name) as stream:
            writer = ShardWriter(stream, chunk_ids, plane_bits)
            for batch in chain([first_batch], slices):
                token_ids, offsets = encoder.encode(batch["text"])
                writer.add(
                    batch["doc_id"],
                    np.diff(offsets) + 1,
                    np.insert(token_ids, offsets[1:], eos_token_id),
                )
            writer.finish()
        yield pa.record_batch({"file": [file_name], "n_tokens": [writer.n_tokens]})

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    partitioned_docs = docs.select(
        F.col("doc_id").cast("bigint"), "text"
    ).repartitionByRange(*sort_keys)
    shards = map_batches(
        partitioned_docs.sortWithinPartitions(*sort_keys),
        write_partition,
        "file string, n_tokens bigint",
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    shards.withColumn("start", start_offset).write.parquet(f"{output_dir}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, corpus offset ``start``, ``n_tokens``, and ``ids`` as little-endian uint32."""
    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    input_dir = Storage(spark).qualify(folder)

    def read_partition(batches: Batches) -> Batches:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            with open_file(f"{input_dir}/{shard['file']}") as file:
                yield from _documents(ShardReader(file), shard["start"])

    shards = manifest.repartition(max(manifest.count(), 1))
    return map_batches(
        shards,
        read_partition,
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


def _documents(reader: ShardReader, shard_start: int) -> Batches:
    offsets = lengths_to_offsets(reader.documents["n_tokens"])
    for first, last in chunk_ranges(reader.documents["n_tokens"], _READ_IDS):
        documents = reader.documents[first:last]
        bounds = offsets[first : last + 1]
        columns = {
            "doc_id": pa.array(documents["doc_id"].copy(), mask=~documents["has_id"]),
            "start": shard_start + bounds[:-1],
            "n_tokens": np.diff(bounds),
            "ids": to_binary_array(
                reader.read(bounds[0], bounds[-1]), bounds - bounds[0]
            ),
        }
        yield pa.record_batch(columns)
