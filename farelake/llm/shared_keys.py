"""Find the hash keys that occur in more than one document, at corpus scale.

Nearly all keys are unique, and shuffling one row per key would move more data than the corpus itself. Keys are
therefore shuffled in packed per-bucket rows, and only shared keys are expanded into rows. Each slice of documents
emits a key once, under a representative id (its ``holder``), so a hot key does not skew its bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.batches import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_start_mask,
    slice_batches,
)
from farelake.operators.frames import estimated_bytes
from farelake.storage import materialize
from farelake.tasks import Batches, map_batches

KEY_COLUMNS = "keys array<bigint>, crowded array<boolean>, followed array<struct<holder: bigint, keys: array<bigint>>>"

_BUCKET_BYTES = 4 << 20
_SLICE_KEYS = 1 << 19
_PACKED_DTYPES = {"keys": np.int64, "senders": np.int64, "crowded": np.bool_}
_PACKET_SCHEMA = "bucket int, keys binary, senders binary, crowded binary"
# Maximum buckets per slice. Higher bucket counts use additional shuffle stages to avoid tiny packets.
_FAN_OUT = 1 << 14


def estimate_bucket_count(
    spark: SparkSession, total_bytes: int, bucket_bytes: int
) -> int:
    """Return a bucket count that keeps buckets small and balances load when they are hashed to tasks."""
    return max(total_bytes // bucket_bytes, 8 * _get_shuffle_partitions(spark))


def build_key_columns(
    doc_ids: np.ndarray, keys: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Build ``KEY_COLUMNS`` for a slice of documents.

    A key's holder is the smallest document id that has it. The key appears once in the holder's ``keys``, even if
    it repeats within the text or across duplicate rows, and is flagged as ``crowded`` if other ids also have it.
    Those documents list the key in ``followed``, grouped by holder.
    """
    keys = keys.view(np.int64)
    row_indices = np.repeat(np.arange(len(doc_ids)), np.diff(offsets))
    groups = _KeyGroups(keys)
    key_doc_ids = doc_ids[row_indices]
    positions = np.arange(len(keys))
    holders = groups.reduced(np.minimum, key_doc_ids)
    is_follower = key_doc_ids > holders
    is_shared = groups.reduced(np.maximum, key_doc_ids) > holders
    is_emitted = positions == groups.reduced(
        np.minimum, np.where(is_follower, len(keys), positions)
    )
    emitted_offsets = lengths_to_offsets(is_emitted)[offsets]

    order = positions[is_follower][
        np.lexsort((holders[is_follower], row_indices[is_follower]))
    ]
    starts = np.flatnonzero(
        run_start_mask(row_indices[order]) | run_start_mask(holders[order])
    )
    key_lists = pa.ListArray.from_arrays(np.append(starts, len(order)), keys[order])
    followed = pa.StructArray.from_arrays(
        [holders[order[starts]], key_lists], ["holder", "keys"]
    )
    return {
        "keys": pa.ListArray.from_arrays(emitted_offsets, keys[is_emitted]),
        "crowded": pa.ListArray.from_arrays(emitted_offsets, is_shared[is_emitted]),
        "followed": pa.ListArray.from_arrays(
            row_indices[order[starts]].searchsorted(np.arange(len(offsets))), followed
        ),
    }


def shared_keys(df: DataFrame, scratch_dir: str) -> DataFrame:
    """Return rows of ``doc_id``, ``keys`` shared with another id, and ``leader``, the smallest id with those keys.

    ``df`` must be materialized, with a non-null ``doc_id`` and ``KEY_COLUMNS``. A key may be returned more than once.
    """
    spark = df.sparkSession
    doc_keys = df.select("doc_id", "keys", "crowded")
    bucket_counts = [estimate_bucket_count(spark, estimated_bytes(df), _BUCKET_BYTES)]
    while bucket_counts[-1] > _FAN_OUT:
        bucket_counts.append(-(-bucket_counts[-1] // _FAN_OUT))
    packets = map_batches(
        doc_keys, partial(_pack_documents, buckets=bucket_counts.pop()), _PACKET_SCHEMA
    )
    for num_buckets in reversed(bucket_counts):
        coarse_packets = packets.hint("rebalance", "bucket").sortWithinPartitions(
            "bucket"
        )
        packets = map_batches(
            coarse_packets, partial(_repack, buckets=num_buckets), _PACKET_SCHEMA
        )
    buckets = packets.repartitionById(_get_shuffle_partitions(spark), "bucket").groupBy(
        "bucket"
    )
    with_leaders = buckets.applyInArrow(
        _assign_leaders, "doc_id bigint, key bigint, leader bigint, crowded boolean"
    )
    holder_keys = materialize(with_leaders, "shared_keys", scratch_dir)

    followed_keys = holder_keys.filter("crowded").withColumnRenamed("doc_id", "holder")
    keys_by_leader = followed_keys.groupBy("holder", "leader").agg(
        F.collect_set("key").alias("keys")
    )
    groups_by_holder = keys_by_leader.groupBy("holder").agg(
        F.collect_list(F.struct("leader", "keys")).alias("crowds")
    )
    followers = df.select("doc_id", F.inline("followed")).join(
        groups_by_holder, "holder"
    )
    intersect_expr = "transform(crowds, crowd -> (array_intersect(crowd.keys, keys) AS keys, crowd.leader AS leader))"
    follower_keys = followers.selectExpr(
        "doc_id", f"inline(filter({intersect_expr}, crowd -> size(crowd.keys) > 0))"
    )
    return holder_keys.select("doc_id", F.array("key").alias("keys"), "leader").union(
        follower_keys
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _pack_documents(batches: Batches, buckets: int) -> Batches:
    for docs in slice_batches(batches, "keys", _SLICE_KEYS):
        keys, is_shared = (
            np.asarray(docs[name].flatten()) for name in ("keys", "crowded")
        )
        yield _build_packets(
            [keys, np.repeat(docs["doc_id"], docs["keys"].value_lengths()), is_shared],
            buckets,
        )


def _repack(batches: Batches, buckets: int) -> Batches:
    return (
        _build_packets(_unpack_packets(pa.table(batch)), buckets)
        for batch in slice_batches(batches, "keys", 8 * _SLICE_KEYS)
    )


def _build_packets(columns: Sequence[np.ndarray], buckets: int) -> pa.RecordBatch:
    """Pack one row per bucket, range-partitioning on the keys' low 32 bits so a coarse bucket maps to few fine ones."""
    bucket = ((columns[0] & 0xFFFFFFFF) * buckets >> 32).astype(
        np.min_scalar_type(buckets)
    )
    order = np.argsort(bucket, kind="stable")
    bounds = np.append(np.flatnonzero(run_start_mask(bucket[order])), len(order))
    packed = [to_binary_array(values[order], bounds) for values in columns]
    return pa.record_batch(
        [bucket[order[bounds[:-1]]].astype(np.int32), *packed],
        names=["bucket", *_PACKED_DTYPES],
    )


def _unpack_packets(packets: pa.Table) -> list[np.ndarray]:
    return [
        flatten_bytes(packets[name].combine_chunks())[0].view(dtype)
        for name, dtype in _PACKED_DTYPES.items()
    ]


def _assign_leaders(bucket: pa.Table) -> pa.Table:
    keys, doc_ids, is_shared = _unpack_packets(bucket)
    groups = _KeyGroups(keys)
    min_ids = groups.reduced(np.minimum, doc_ids)
    max_ids = groups.reduced(np.maximum, doc_ids)
    columns = {"doc_id": doc_ids, "key": keys, "leader": min_ids, "crowded": is_shared}
    return pa.table(columns).filter(is_shared | (min_ids < max_ids))


class _KeyGroups:
    def __init__(self, keys: np.ndarray):
        self._order = np.argsort(keys)
        is_start = run_start_mask(keys[self._order])
        self._starts = np.flatnonzero(is_start)
        self._numbers = np.empty(len(keys), np.intp)
        self._numbers[self._order] = np.cumsum(is_start) - 1

    def reduced(self, ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Reduce ``values`` by key with ``ufunc`` and return each entry's group aggregate."""
        return ufunc.reduceat(values[self._order], self._starts)[self._numbers]
