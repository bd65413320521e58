"""Writer for named text files, for consumers that expect a single file rather than a directory of part files."""

from __future__ import annotations

from collections.abc import Iterator
from gzip import compress
from itertools import groupby
from operator import itemgetter
from shutil import copyfileobj

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.storage import Storage, scratch_folder, unique_name
from farelake.tasks import Batches, map_batches, open_file, whole_file

LINES_PER_SLICE = 50_000


def write_named_files(df: DataFrame, output_dir: str, gzip: bool = False) -> None:
    """Write one UTF-8 file per ``file_name``, containing its ``line_text`` values ordered by ``line_no``.

    Large files are split into slices that are sorted, encoded and compressed in parallel, so the final task only
    concatenates bytes. Each file is published atomically and overwrites any existing file with the same name.
    """
    target_dir = Storage(df.sparkSession).qualify(output_dir)
    suffix = ".gz" if gzip else ""

    with scratch_folder(df.sparkSession, "_staging", target_dir) as staging_dir:

        def write_slices(batches: Batches) -> Batches:
            for (file_name, slice_id), chunks in groupby(
                _iter_slice_chunks(batches), key=itemgetter(0)
            ):
                with whole_file(
                    staging_dir, slice_name := unique_name("slice")
                ) as stream:
                    for _, content in chunks:
                        stream.write(
                            compress(content, compresslevel=4) if gzip else content
                        )
                yield pa.record_batch(
                    {
                        "file_name": [file_name],
                        "slice": [slice_id],
                        "name": [slice_name],
                    }
                )

        def concat_slices(batches: Batches) -> Batches:
            for file in (file for batch in batches for file in batch.to_pylist()):
                if "/" in file["file_name"]:
                    raise ValueError(f"{file['file_name']!r} is not a plain file name")
                with whole_file(target_dir, file["file_name"] + suffix) as stream:
                    for slice_info in file["slices"]:
                        with open_file(
                            f"{staging_dir}/{slice_info['name']}"
                        ) as slice_stream:
                            copyfileobj(slice_stream, stream)
            yield from ()

        line = F.concat(F.coalesce("line_text", F.lit("")), F.lit("\n")).cast("binary")
        sliced_df = df.withColumn(
            "slice", F.expr(f"line_no div {LINES_PER_SLICE}")
        ).repartition("file_name", "slice")
        sorted_df = sliced_df.sortWithinPartitions("file_name", "line_no").select(
            "file_name", "slice", line.alias("line")
        )
        manifest_df = map_batches(
            sorted_df, write_slices, "file_name string, slice bigint, name string"
        )
        files_df = manifest_df.groupBy("file_name").agg(
            F.expr("sort_array(collect_list(struct(slice, name))) AS slices")
        )
        # The rows are tiny but expensive to process, so repartition explicitly to stop AQE from coalescing by size.
        num_tasks = df.sparkSession.sparkContext.defaultParallelism
        map_batches(
            files_df.repartition(num_tasks), concat_slices, "unused int"
        ).write.format("noop").mode("append").save()


def _iter_slice_chunks(batches: Batches) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield ``((file_name, slice), content)`` for each group of consecutive lines with that key in a sorted batch."""
    for batch in batches:
        names = batch["file_name"]
        slice_ids = batch["slice"]
        is_boundary = pc.or_(
            pc.not_equal(names[1:], names[:-1]),
            pc.not_equal(slice_ids[1:], slice_ids[:-1]),
        )
        offsets = [
            0,
            *(index + 1 for index in pc.indices_nonzero(is_boundary).to_pylist()),
        ]
        chunks = pc.binary_join(
            pa.ListArray.from_arrays([*offsets, len(batch)], batch["line"]), b""
        )
        yield from zip(
            zip(names.take(offsets).to_pylist(), slice_ids.take(offsets).to_pylist()),
            chunks.to_pylist(),
        )
