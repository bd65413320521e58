"""Build per-shard suffix arrays and merge shards to find the first occurrence of every window."""

from __future__ import annotations

import numpy as np

from farelake.llm.batches import run_start_mask, sliding_window_view

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_POSITION_BITS = 21
MAX_SHARD_BYTES = (1 << _POSITION_BITS) - 1
_INITIAL_DEPTH = 5
_SEARCH_BLOCK = 1 << 18


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix positions, sorted by at least the first ``depth`` bytes of each suffix.

    Uses prefix doubling (Larsson and Sadakane, 2007), where a suffix's rank is the start index of its group.
    Each round sorts only the groups that are still tied, by the rank of the suffix after the sorted prefix.
    """
    size, bits = len(data), np.uint64(_POSITION_BITS)
    if size > MAX_SHARD_BYTES:
        raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
    suffix_array = np.arange(size)
    indices = np.arange(size)
    ranks = np.zeros(size + 1, np.uint64)
    # Key on the prefix bytes, then the prefix length, so that the end of the data sorts before a zero byte.
    keys = (
        sliding_window_view(data, ">u8")
        >> np.uint64(64 - 8 * _INITIAL_DEPTH)
        << np.uint64(3)
    )
    keys |= np.minimum(size - suffix_array, _INITIAL_DEPTH).view(np.uint64)
    tied = suffix_array.copy()
    sorted_depth = _INITIAL_DEPTH
    while True:
        packed = np.sort(keys << bits | tied.view(np.uint64))
        suffix_array[indices] = tied = (packed & np.uint64(MAX_SHARD_BYTES)).view(
            np.int64
        )
        if sorted_depth >= depth or not len(tied):
            return suffix_array
        is_group_start = run_start_mask(packed >> bits)
        ranks[tied] = group_ranks = (
            np.maximum.accumulate(indices * is_group_start) + 1
        ).view(np.uint64)
        unsorted = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied, indices = tied[unsorted], indices[unsorted]
        step = min(sorted_depth, depth - sorted_depth)
        keys = group_ranks[unsorted] << bits | ranks.take(tied + step, mode="clip")
        sorted_depth += step


def build_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, limit: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its predecessor, capped at ``limit``.

    Vectorizes Kasai et al. (2001): in text order, the LCP drops by one from each suffix to the next as long
    as the predecessor also advances by one. Bytes are therefore compared only at the end of each such run,
    for all runs at once, and the other values are derived from their distance to the end of the run.
    """
    size = len(data)
    positions = np.arange(size)
    predecessors = np.full(size, size)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    continues_run = np.zeros(size, bool)
    continues_run[:-1] = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    run_ends = np.flatnonzero(~continues_run)
    end_predecessors = predecessors[run_ends]
    words = sliding_window_view(np.append(data, np.zeros(limit + 1, np.uint8)), "<u8")

    lcp = np.zeros(len(run_ends), np.int64)
    active = np.arange(len(run_ends))
    for offset in range(0, limit, 8):
        diff_bits = (
            words[run_ends[active] + offset] ^ words[end_predecessors[active] + offset]
        )
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) >> 3
        active = active[diff_bits == 0]
    match_ends = run_ends + np.minimum(
        lcp, size - np.maximum(run_ends, end_predecessors)
    )
    return np.minimum(
        np.repeat(match_ends, np.diff(run_ends, prepend=-1)) - positions, limit
    )[suffix_array]


class MergedShards:
    """Sorted index of the distinct windows added so far, with each one's position and owner (smallest document id)."""

    def __init__(self, data: np.ndarray, window_size: int):
        self._data, self._length = data, window_size
        self._windows = sliding_window_view(data, f"S{window_size}")
        self.positions, self.owners = np.empty((2, 0), np.int64)

    def add(
        self, start: int, doc_ids: np.ndarray, is_window_start: np.ndarray
    ) -> np.ndarray:
        """Add the shard at ``start`` and return the positions of its windows that also occur under a smaller id.

        Both arrays have one entry per byte of the shard. Shards must be added in document id order: no id
        may be smaller than the largest id of an earlier shard.
        """
        shard = self._data[start:][: len(doc_ids)]
        suffix_array = build_suffix_array(shard, self._length)
        group_ids = np.cumsum(
            build_lcp_array(shard, suffix_array, self._length) < self._length
        )
        window_indices = np.flatnonzero(is_window_start[suffix_array])
        suffix_array = suffix_array[window_indices]
        group_starts = np.flatnonzero(run_start_mask(group_ids[window_indices]))
        doc_ids = doc_ids[suffix_array]
        min_doc_ids = self._merge(
            start + suffix_array[group_starts],
            np.minimum.reduceat(doc_ids, group_starts),
        )
        return (
            start
            + suffix_array[
                doc_ids
                > np.repeat(
                    min_doc_ids, np.diff(group_starts, append=len(suffix_array))
                )
            ]
        )

    def _merge(self, positions: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Binary search for sorted, distinct windows, insert the new ones, and return each one's smallest id."""
        indices = np.full(len(positions), len(self.positions))
        exists = np.zeros(len(positions), bool)
        queries = self._windows[positions if len(self.positions) else positions[:0]]
        cursor = 0
        for block_start in range(0, len(self.positions), _SEARCH_BLOCK):
            block = self._windows[
                self.positions[block_start : block_start + _SEARCH_BLOCK]
            ]
            query_slice = slice(
                cursor, cursor := int(queries.searchsorted(block[-1:], "right")[0])
            )
            block_indices = block.searchsorted(queries[query_slice])
            indices[query_slice], exists[query_slice] = (
                block_start + block_indices,
                block[block_indices] == queries[query_slice],
            )
        doc_ids[exists] = self.owners[indices[exists]]
        self.positions = np.insert(self.positions, indices[~exists], positions[~exists])
        self.owners = np.insert(self.owners, indices[~exists], doc_ids[~exists])
        return doc_ids
