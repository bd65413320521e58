"""Encode texts into their n-best SentencePiece segmentations, and decode ids back to text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from farelake.llm.batches import (
    map_arrow_columns,
    dictionary_encode_units,
    flatten_bytes,
    lengths_to_offsets,
)
from farelake.llm.piece_lattice import COST_UNIT, PieceLattice, lattice_for
from farelake.llm.tables import read_vocabulary_file

_DEFAULT_MODEL = "piece_bpe_32k.model"
# The lattice and ids use about 40 times as much memory as the input text.
_SLICE_BYTES = 512 << 10


def encode_pieces(
    docs: DataFrame,
    n_best: int = 3,
    model_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize ``text``, returning the ``keep`` columns plus ``segmentations``, ``scores`` and ``round_trip``.

    ``segmentations`` holds the ids of up to ``n_best`` most probable segmentations of the whole text, best
    first, for use in subword regularization. Scores are log-probabilities as defined by ``PieceLattice``, and
    tie-breaking depends only on the text. ``round_trip`` is true if the best segmentation decodes to exactly
    the input. It is false if normalization changes the text, or if the text contains the word boundary marker
    U+2581, which decodes to a space.

    Null text is treated as empty and yields one empty segmentation with score 0. Null ids and duplicate rows
    are preserved, and empty input gives empty output. Output columns replace ``keep`` columns of the same name.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    model = read_vocabulary_file(model_path, _DEFAULT_MODEL)

    def encode(texts: pa.Array) -> list[pa.Array]:
        lattice = lattice_for(model)
        paths_per_text = list(segment_n_best(lattice, texts, n_best))
        costs, ids = zip(*(path for paths in paths_per_text for path in paths))
        paths = pa.ListArray.from_arrays(
            lengths_to_offsets(list(map(len, ids))), np.concatenate(ids)
        )
        offsets = lengths_to_offsets(list(map(len, paths_per_text)))
        decoded_texts = lattice.decode(paths.take(offsets[:-1]))
        return [
            pa.ListArray.from_arrays(offsets, paths),
            pa.ListArray.from_arrays(offsets, -np.array(costs) * COST_UNIT),
            pa.array(
                [
                    decoded == (text or "")
                    for decoded, text in zip(decoded_texts, texts.to_pylist())
                ]
            ),
        ]

    schema = "segmentations array<array<int>>, scores array<double>, round_trip boolean"
    return map_arrow_columns(docs, encode, schema, keep, slice_size=_SLICE_BYTES)


def decode_pieces(
    df: DataFrame,
    ids_col: str = "ids",
    model_path: str | None = None,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Decode each row's id list in ``ids_col``, returning the ``keep`` columns plus ``text``.

    A null list decodes to null and an empty list to an empty string. Null, control and out-of-vocabulary ids
    are skipped, and invalid UTF-8 becomes U+FFFD. ``text`` replaces a ``keep`` column of the same name.
    """
    model = read_vocabulary_file(model_path, _DEFAULT_MODEL)

    def decode(id_lists: pa.Array) -> list[pa.Array]:
        return [pa.array(lattice_for(model).decode(id_lists), pa.string())]

    return map_arrow_columns(df, decode, "text string", keep, source=ids_col)


def segment_n_best(
    lattice: PieceLattice, texts: pa.Array, n: int
) -> Iterator[list[tuple[int, np.ndarray]]]:
    """Yield the cost and ids of the ``n`` best paths for each text.

    A text's lattice is a chain of independent units, about one per word, and the forward pass solves each
    distinct unit once. A unit's margin is the cost gap between its best and second-best paths. The n best paths
    can differ from the best only in the n - 1 units with the smallest margins, so A* searches only those.
    """
    data, offsets = flatten_bytes(lattice.normalize(texts))
    units, unit_indices, text_offsets = dictionary_encode_units(
        data, offsets, lattice.unit_starts(data)
    )
    best_ids, best_costs, second_costs = lattice.best_paths(units)
    id_bytes, id_offsets = flatten_bytes(best_ids.take(unit_indices))
    ids, id_offsets = id_bytes.view(np.int32), id_offsets // 4
    costs = best_costs[unit_indices]
    margins = (second_costs - best_costs)[unit_indices]

    for text_start, text_end in zip(text_offsets.tolist(), text_offsets[1:].tolist()):
        ambiguous_positions = sorted(
            (
                text_start
                + np.argsort(margins[text_start:text_end], kind="stable")[: n - 1]
            ).tolist()
        )
        ambiguous_units = [
            units[unit_indices[pos]].as_py() for pos in ambiguous_positions
        ]
        starts, ends = [text_start, *(pos + 1 for pos in ambiguous_positions)], [
            *ambiguous_positions,
            text_end,
        ]
        fixed_segments = [
            ids[id_offsets[start] : id_offsets[end]] for start, end in zip(starts, ends)
        ]
        fixed_cost = int(
            costs[text_start:text_end].sum() - costs[ambiguous_positions].sum()
        )
        yield [
            (
                fixed_cost + path.cost,
                _splice_path(
                    fixed_segments, ambiguous_units, path.ids, lattice.lengths
                ),
            )
            for path in lattice.n_best(ambiguous_units, n)
        ]


def _splice_path(
    fixed_segments: list[np.ndarray],
    units: list[bytes],
    path: list[int],
    lengths: list[int],
) -> np.ndarray:
    """Split ``path`` at unit boundaries and interleave the parts with the fixed id segments."""
    byte_offsets = list(accumulate((lengths[piece_id] for piece_id in path), initial=0))
    bounds = [byte_offsets.index(end) for end in accumulate(map(len, units), initial=0)]
    segments = [fixed_segments[0]]
    for start, end, next_segment in zip(bounds, bounds[1:], fixed_segments[1:]):
        segments += [np.array(path[start:end], np.int32), next_segment]
    return np.concatenate(segments)
