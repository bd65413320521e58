"""Find candidate duplicate substrings and assign a grouping key that co-locates all their copies.

A window's anchor is its minimizer: the minimum hash over its n-grams, where n is just over half the window length.
Identical windows have the same anchor and adjacent windows usually do too, giving about one anchor per ten bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import (
    flatten_bytes,
    mix_hash64,
    lengths_to_offsets,
    run_start_mask,
    slice_batches,
    sliding_window_view,
    copy_byte_ranges,
)
from farelake.llm.screening import prefilter_by_key
from farelake.llm.shared_keys import KEY_COLUMNS, build_key_columns, shared_keys
from farelake.operators.lookup import broadcast_if_small
from farelake.storage import materialize, scratch_folder
from farelake.tasks import Batches, map_batches

MIN_WINDOW_BYTES = 8
MAX_EXCERPT_WINDOWS = 1 << 16

_SCAN_BYTES = 1 << 20


class AnchorRuns(NamedTuple):
    """Runs of consecutive window positions that share an anchor, with each text's offset into the runs."""

    anchors: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def compute_anchors(
    data: np.ndarray, offsets: np.ndarray, window_bytes: int
) -> AnchorRuns:
    """Compute the anchor of every window of ``window_bytes`` bytes that lies within a single text."""
    ngram_bytes = max(MIN_WINDOW_BYTES, window_bytes * 3 // 5)
    words = sliding_window_view(
        np.append(data, np.zeros(window_bytes, np.uint8)), "<u8"
    ).copy()
    min_hashes = np.zeros(len(words) - ngram_bytes, np.uint64)
    for shift in (*range(0, ngram_bytes - 8, 8), ngram_bytes - 8):
        min_hashes += words[shift:][: len(min_hashes)]
        mix_hash64(min_hashes)
    num_covered = 1
    num_ngrams = window_bytes - ngram_bytes + 1
    while step := min(num_covered, num_ngrams - num_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        num_covered = num_covered + step

    start_limits = np.maximum(offsets[1:] - window_bytes + 1, offsets[:-1])
    is_boundary = np.append(run_start_mask(min_hashes), True)
    is_boundary[offsets] = is_boundary[start_limits] = True
    bounds = np.flatnonzero(is_boundary)
    is_within_text = bounds[:-1] < np.repeat(
        start_limits, np.diff(bounds.searchsorted(offsets))
    )
    starts = bounds[:-1][is_within_text]
    ends = bounds[1:][is_within_text]
    return AnchorRuns(
        min_hashes[starts].view(np.int64), starts, ends, starts.searchsorted(offsets)
    )


def find_candidate_excerpts(
    texts_df: DataFrame, window_bytes: int, parent_dir: str
) -> DataFrame:
    """Merge windows whose anchor occurs in multiple documents into excerpts, materialized under ``parent_dir``.

    Each row has ``doc_id``, ``text_key``, the ``start`` offset, the ``excerpt`` bytes, a unique ``number``, and
    ``leader``: the lowest id containing its windows' anchors. All copies of a window therefore share a leader.
    """

    def extract_anchors(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", _SCAN_BYTES):
            runs = compute_anchors(*flatten_bytes(batch["text"]), window_bytes)
            key_columns = build_key_columns(
                batch["doc_id"].to_numpy(), runs.anchors, runs.offsets
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **key_columns})

    def extract_excerpts(batches: Batches) -> Batches:
        return (
            _build_excerpts(batch, window_bytes)
            for batch in slice_batches(batches, "text", _SCAN_BYTES)
        )

    with scratch_folder(texts_df.sparkSession, "anchors", parent_dir) as scratch_dir:
        anchors_df = map_batches(
            texts_df.select("doc_id", "text"),
            extract_anchors,
            f"doc_id bigint, {KEY_COLUMNS}",
        )
        matches_df = shared_keys(
            materialize(anchors_df, "anchors", scratch_dir), scratch_dir
        )
        grouped_by_doc = matches_df.withColumn("key", F.explode("keys")).groupBy(
            "doc_id"
        )
        doc_anchors_df = grouped_by_doc.agg(
            F.collect_set(F.struct("key", "leader")).alias("shared")
        )
        shared_df = materialize(
            doc_anchors_df.select("doc_id", "shared.key", "shared.leader"),
            "shared_anchors",
            parent_dir,
        )
    candidates_df = prefilter_by_key(
        texts_df, "doc_id", shared_df, "doc_id", parent_dir
    ).suspects.join(broadcast_if_small(shared_df), "doc_id")
    schema = (
        "doc_id bigint, text_key bigint, start bigint, excerpt binary, leader bigint"
    )
    excerpts_df = map_batches(candidates_df, extract_excerpts, schema).withColumn(
        "number", F.monotonically_increasing_id()
    )
    return materialize(excerpts_df, "excerpts", parent_dir)


def _build_excerpts(batch: pa.RecordBatch, window_bytes: int) -> pa.RecordBatch:
    """Merge adjacent windows with the same leader into excerpts of at most ``MAX_EXCERPT_WINDOWS`` windows."""
    data, offsets = flatten_bytes(batch["text"])
    runs = compute_anchors(data, offsets, window_bytes)
    key_indices = pc.index_in(runs.anchors, batch["key"].flatten())
    leaders = batch["leader"].flatten().take(key_indices.drop_null()).to_numpy()
    starts, ends = (
        bounds[np.asarray(key_indices.is_valid())]
        for bounds in (runs.starts, runs.ends)
    )
    is_span_start = run_start_mask(leaders) | (starts != np.roll(ends, 1))
    leaders = leaders[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]

    chunk_counts = -((starts - ends) // MAX_EXCERPT_WINDOWS)
    chunk_indices = np.arange(chunk_counts.sum()) - np.repeat(
        lengths_to_offsets(chunk_counts)[:-1], chunk_counts
    )
    starts = np.repeat(starts, chunk_counts) + chunk_indices * MAX_EXCERPT_WINDOWS
    ends = np.minimum(np.repeat(ends, chunk_counts), starts + MAX_EXCERPT_WINDOWS)
    row_indices = offsets.searchsorted(starts, "right") - 1
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_indices),
            "text_key": batch["text_key"].take(row_indices),
            "start": starts - offsets[row_indices],
            "excerpt": copy_byte_ranges(data, starts, ends + window_bytes - 1),
            "leader": np.repeat(leaders, chunk_counts),
        }
    )
