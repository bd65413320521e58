"""Exact substring deduplication across documents using suffix arrays (Lee et al., 2022).

Comparing every pair of shards would be quadratic in the corpus size. Text is therefore partitioned by
content, so that all occurrences of a window land in the same bucket:

1. ``anchors`` filters out windows that cannot be duplicates and assigns each remaining excerpt a ``leader`` key.
2. Excerpts with the same leader go to one bucket, which is split into shards. Each shard gets suffix and LCP
   arrays and is merged into the earlier shards by binary search. Matching is exact; hashes only partition.
3. A skewed leader that is too large for one task is salted across several, and its remaining windows are
   compared in the next round. Each round reduces the number of duplicates by orders of magnitude.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.anchors import (
    MAX_EXCERPT_WINDOWS,
    MIN_WINDOW_BYTES,
    find_candidate_excerpts,
)
from farelake.llm.batches import chunk_ranges, flatten_bytes, copy_byte_ranges
from farelake.llm.columns import passthrough_columns, join_decisions, with_text_key
from farelake.llm.shared_keys import estimate_bucket_count
from farelake.llm.suffix_arrays import MergedShards
from farelake.operators.frames import with_pushdown_barrier, union_all
from farelake.operators.lookup import broadcast_if_small, enable_skew_join
from farelake.storage import materialize, scratch_folder

_MAX_SHARD_BYTES = 1 << 20
_RESULT_COLUMNS = ("n_bytes", "removed_spans", "kept")
_SPAN_SCHEMA = "leader bigint, doc_id bigint, text_key bigint, start bigint, end bigint, excerpt binary"


def remove_repeated_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    keep: Sequence[str] = ("doc_id",),
    shard_bytes: int = 1 << 18,
    bucket_bytes: int = 4 << 20,
) -> DataFrame:
    """Return the ``keep`` columns, ``n_bytes``, ``removed_spans`` as (start, end), and the ``kept`` bytes.

    A byte of the UTF-8 text is removed if it lies in a ``min_bytes`` substring that also occurs in a document
    with a smaller ``doc_id``. Substrings are matched against the original input and never cross documents.
    Repeats within one document are retained. Spans are maximal and may split a multi-byte character, which
    is why ``kept`` is binary.

    Returns one row per input row. Null text is treated as empty. Rows with a null id are excluded from
    matching and retain all their text. Rows with the same id, such as duplicate rows, are not deduplicated
    against each other. Empty input gives empty output. Result columns replace ``keep`` columns of the same
    name. ``shard_bytes`` and ``bucket_bytes`` affect only the execution plan, not the result.
    """
    if not MIN_WINDOW_BYTES <= min_bytes <= MAX_EXCERPT_WINDOWS:
        raise ValueError(
            f"min_bytes must be from {MIN_WINDOW_BYTES} to {MAX_EXCERPT_WINDOWS}"
        )
    if not 0 < shard_bytes <= _MAX_SHARD_BYTES:
        raise ValueError(f"shard_bytes must be from 1 to {_MAX_SHARD_BYTES}")
    with scratch_folder(docs.sparkSession, "substring_dedup") as scratch:
        excerpts = find_candidate_excerpts(
            with_text_key(docs).filter(F.col("doc_id").isNotNull()), min_bytes, scratch
        )
        duplicate_spans = _find_duplicate_spans(
            excerpts, min_bytes, shard_bytes, bucket_bytes, scratch
        )
        removed_spans = materialize(_merge_spans(duplicate_spans), "removed_spans")

    packed_docs = docs.select(
        "doc_id",
        "text",
        F.struct(*passthrough_columns(keep, _RESULT_COLUMNS)).alias("others"),
    )
    docs_with_spans = with_pushdown_barrier(
        join_decisions(packed_docs, removed_spans, "left"),
        data=F.coalesce("text", F.lit("")).cast("binary"),
        spans=F.coalesce(
            "decision.spans",
            F.array().cast("array<struct<start: bigint, end: bigint>>"),
        ),
    )
    return docs_with_spans.select(
        "others.*",
        F.length("data").cast("bigint").alias("n_bytes"),
        F.col("spans").alias("removed_spans"),
        _bytes_outside_spans().alias("kept"),
    )


def _bytes_outside_spans() -> Column:
    """Return the bytes of ``data`` outside ``spans``. ``array_join`` needs strings; the casts preserve the bytes."""
    return F.expr(
        """binary(array_join(zip_with(
        concat(array(0L), spans.end), concat(spans.start, array(bigint(length(data)))),
        (start, end) -> string(substr(data, int(start + 1), int(end - start)))), ''))"""
    )


def _find_duplicate_spans(
    excerpts: DataFrame,
    window_size: int,
    shard_bytes: int,
    bucket_bytes: int,
    scratch: str,
) -> DataFrame:
    """Return possibly overlapping spans covering every window that also occurs under a smaller ``doc_id``."""
    leader_bytes = F.col("load")
    is_split = F.col("load").isNotNull()
    span_dfs, prev_skewed_bytes = [], math.inf
    while True:
        leader_sizes = materialize(
            excerpts.groupBy("leader").agg(F.sum(F.length("excerpt")).alias("load")),
            "loads",
            scratch,
        )
        total_bytes, skewed_bytes = (
            leader_sizes.agg(
                F.sum(leader_bytes),
                F.sum(F.when(leader_bytes > bucket_bytes, leader_bytes)),
            )
            .fillna(0)
            .first()
        )
        sized_excerpts = excerpts.join(
            broadcast_if_small(leader_sizes).filter(leader_bytes > bucket_bytes),
            "leader",
            "left",
        )
        if skewed_bytes > prev_skewed_bytes / 2:
            span_dfs.append(
                _find_duplicate_windows(sized_excerpts.filter(is_split), window_size)
            )
            sized_excerpts = sized_excerpts.filter(~is_split)
            skewed_bytes = 0
        hash_bucket = F.pmod(
            F.xxhash64("leader"),
            F.lit(
                estimate_bucket_count(excerpts.sparkSession, total_bytes, bucket_bytes)
            ),
        )
        salted_bucket = F.xxhash64(
            "leader", F.pmod(F.xxhash64("number"), F.ceil(leader_bytes / bucket_bytes))
        )
        bucketed = sized_excerpts.withColumn(
            "bucket", F.when(is_split, salted_bucket).otherwise(hash_bucket)
        )
        buckets = (
            bucketed.withColumn("is_split", is_split)
            .drop("load", "number")
            .groupBy("bucket", "is_split")
        )
        bucket_spans = buckets.applyInArrow(
            lambda bucket: _search_bucket(bucket, window_size, shard_bytes),
            _SPAN_SCHEMA,
        )
        round_spans = materialize(
            bucket_spans.withColumn("number", F.monotonically_increasing_id()),
            "repeats",
            scratch,
        )
        span_dfs.append(round_spans.filter(F.col("excerpt").isNull()))
        if not skewed_bytes:
            return union_all(span_dfs)
        excerpts = round_spans.filter(F.col("excerpt").isNotNull())
        prev_skewed_bytes = skewed_bytes


def _find_duplicate_windows(excerpts: DataFrame, window_size: int) -> DataFrame:
    """Find duplicates with a per-window join, as a fallback for leaders with too many distinct windows for one task."""
    exploded = excerpts.selectExpr(
        "*", f"explode(sequence(0, length(excerpt) - {window_size})) AS shift"
    )
    windows = exploded.selectExpr(
        "doc_id",
        "text_key",
        "start + shift AS start",
        f"substr(excerpt, shift + 1, {window_size}) AS bytes",
    )
    first_occurrences = windows.groupBy("bytes").agg(F.min("doc_id").alias("first_id"))
    duplicates = windows.join(enable_skew_join(first_occurrences), "bytes").filter(
        "doc_id > first_id"
    )
    return duplicates.selectExpr(
        "doc_id", "text_key", "start", f"start + {window_size} AS end"
    )


def _search_bucket(bucket: pa.Table, window_size: int, shard_bytes: int) -> pa.Table:
    """Return a bucket's duplicate spans. For a salted leader, also return the remaining spans with their bytes."""
    bucket = bucket.sort_by("doc_id")
    doc_ids = bucket["doc_id"].to_numpy()
    excerpt_codes = (
        bucket["excerpt"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    # Exact duplicates of an excerpt with a smaller doc_id can be left out of the suffix array.
    is_exact_duplicate = (
        doc_ids > doc_ids[np.unique(excerpt_codes, return_index=True)[1]][excerpt_codes]
    )
    exact_duplicates = bucket.filter(is_exact_duplicate)
    candidates = bucket.filter(~is_exact_duplicate)

    data, offsets = flatten_bytes(candidates["excerpt"].combine_chunks())
    candidate_ids = doc_ids[~is_exact_duplicate]
    sizes = np.diff(offsets)
    is_window_start = np.ones(len(data), bool)
    is_duplicate = np.zeros(len(data), bool)
    is_window_start[offsets[1:, None] - np.arange(1, window_size)] = False
    merged = MergedShards(data, window_size)
    for first, last in chunk_ranges(sizes, shard_bytes):
        start, end = offsets[first], offsets[last]
        is_duplicate[
            merged.add(
                start,
                np.repeat(candidate_ids[first:last], sizes[first:last]),
                is_window_start[start:end],
            )
        ] = True

    def mask_to_spans(window_mask: np.ndarray, with_bytes: bool) -> pa.Table:
        edges = np.flatnonzero(np.diff(window_mask, prepend=False, append=False))
        starts = edges[::2]
        ends = edges[1::2] + window_size - 1
        rows = offsets.searchsorted(starts, "right") - 1
        span_bytes = copy_byte_ranges(data, starts, ends) if with_bytes else None
        return _to_document_spans(
            candidates.drop("excerpt").take(rows),
            starts - offsets[rows],
            ends - offsets[rows],
            span_bytes,
        )

    tables = [
        _to_document_spans(
            exact_duplicates,
            0,
            pc.binary_length(exact_duplicates["excerpt"]).to_numpy(),
        ),
        mask_to_spans(is_duplicate, False),
    ]
    if bucket["is_split"][0].as_py():
        tables.append(mask_to_spans(is_window_start & ~is_duplicate, True))
    return pa.concat_tables(tables)


def _to_document_spans(
    excerpts: pa.Table,
    starts: np.ndarray | int,
    ends: np.ndarray,
    span_bytes: pa.Array | None = None,
) -> pa.Table:
    """Convert excerpt-relative spans to document-relative rows of ``_SPAN_SCHEMA``."""
    base_offsets = excerpts["start"].to_numpy()
    span_bytes = (
        pa.nulls(len(base_offsets), pa.binary()) if span_bytes is None else span_bytes
    )
    key_columns = {name: excerpts[name] for name in ("leader", "doc_id", "text_key")}
    return pa.table(
        key_columns
        | {
            "start": base_offsets + starts,
            "end": base_offsets + ends,
            "excerpt": span_bytes,
        }
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans by sorting starts and ends separately to find the gaps."""
    spans_by_doc = spans.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    sorted_bounds = with_pushdown_barrier(
        spans_by_doc, starts=F.sort_array("spans.start"), ends=F.sort_array("spans.end")
    )
    merge_expr = """zip_with(
        filter(starts, (start, at) -> at = 0 OR start > ends[at - 1]),
        filter(ends, (end, at) -> at = size(ends) - 1 OR end < starts[at + 1]),
        (start, end) -> struct(start AS start, end AS end))"""
    return sorted_bounds.selectExpr("doc_id", "text_key", f"{merge_expr} AS spans")
