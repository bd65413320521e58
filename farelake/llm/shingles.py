"""Build word shingle sets as sorted 64-bit hashes and compute their exact intersection sizes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from farelake.llm.batches import mix_hash64, lengths_to_offsets, run_start_mask

_MAX_MATRIX_CELLS = 1 << 22


def build_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles. A shorter text has one shingle, or none if it has no words.

    ASCII letters are lowercased, and words are split on ASCII whitespace.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten().dictionary_encode()
    vocabulary = words.dictionary.cast(pa.large_binary()).to_pylist()
    word_indices = words.indices.to_numpy()
    is_word = pc.binary_length(words.dictionary).to_numpy()[word_indices] > 0
    row_indices = word_lists.value_parent_indices().to_numpy()[is_word]
    word_counts = np.bincount(row_indices, minlength=len(texts))

    # Zero-pad after each text so that shingles never span two texts and short texts fill a whole shingle.
    padded = np.zeros(len(row_indices) + (len(texts) + 1) * (width - 1), np.uint64)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    padded[np.arange(len(row_indices)) + row_indices * (width - 1)] = word_hashes[
        word_indices[is_word]
    ]
    hashes = np.zeros(len(padded) - (width - 1), np.uint64)
    for shift in range(width):
        hashes = mix_hash64(hashes + padded[shift:][: len(hashes)])

    for start, count in zip(
        lengths_to_offsets(word_counts + width - 1).tolist(), word_counts.tolist()
    ):
        sorted_hashes = np.sort(hashes[start:][: max(count - width + 1, min(count, 1))])
        yield sorted_hashes[run_start_mask(sorted_hashes)]


def intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets indexed by ``left`` and ``right``.

    Only items that occur more than once become columns of the incidence matrix, so a set's intersection with
    itself may be undercounted. The matrix is multiplied in column blocks.
    """
    items = sets.flatten().to_numpy()
    sizes = sets.value_lengths().to_numpy()
    order = np.argsort(items, kind="stable")
    is_start = run_start_mask(items[order])
    is_repeated = ~(is_start & np.append(is_start[1:], True))
    row_indices = np.repeat(np.arange(len(sizes)), sizes)[order[is_repeated]]
    col_indices = np.cumsum(is_start[is_repeated]) - 1
    overlaps = np.zeros((len(left), len(right)), np.int64)
    num_cols = int(is_start[is_repeated].sum())
    block_size = max(_MAX_MATRIX_CELLS // len(sizes), 1)
    for block_start in range(0, num_cols, block_size):
        entries = slice(
            *np.searchsorted(col_indices, [block_start, block_start + block_size])
        )
        incidence = np.zeros(
            (len(sizes), min(block_size, num_cols - block_start)), np.float32
        )
        incidence[row_indices[entries], col_indices[entries] - block_start] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
