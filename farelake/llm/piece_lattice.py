"""SentencePiece segmentation lattice with Viterbi and n-best search.

A path's cost is the sum of its pieces' negative log-probabilities. Costs are fixed-point integers in millionths,
so sums are exact and ties break identically on every machine. The lattice operates on UTF-8 bytes, with a plain
space in place of the word boundary marker.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from farelake.llm.batches import to_binary_array, flatten_bytes, lengths_to_offsets

COST_UNIT = 1e-6
UNREACHABLE_COST = 1 << 60

_WORD_BOUNDARY_MARKER = "▁"
# Units up to this length use the vectorized search, which takes one round of array operations per byte.
_SHORT_UNIT_LENGTH = 64


class Path(NamedTuple):
    cost: int
    ids: list[int]


class PieceLattice:
    """Lattice search for a model with byte fallback, which encodes out-of-vocabulary characters as bytes.

    Unigram model scores are log-probabilities. BPE model scores are only merge ranks, so BPE piece
    probabilities are estimated from vocabulary rank using Zipf's law.
    """

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        all_ids = range(processor.get_piece_size())
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if not all(map(processor.is_byte, self._byte_ids)):
            raise ValueError(
                "the model needs byte fallback, so that every text has a segmentation"
            )
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        normal_ids = [
            piece_id
            for piece_id in all_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        self._pieces = {
            processor.id_to_piece(piece_id)
            .replace(_WORD_BOUNDARY_MARKER, " ")
            .encode(): piece_id
            for piece_id in normal_ids
        }
        id_to_bytes = {piece_id: piece for piece, piece_id in self._pieces.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        self._spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in all_ids], pa.large_binary()
        )
        self.lengths = pc.binary_length(self._spellings).to_pylist()
        self._adds_space = processor.normalize("a").startswith(_WORD_BOUNDARY_MARKER)

        losses = -np.array([processor.get_score(piece_id) for piece_id in normal_ids])
        if np.array_equal(losses, np.rint(losses)):
            ranks = np.arange(1, len(normal_ids) + 1)
            losses = np.log(ranks * np.sum(1 / ranks))
        self.costs = np.full(len(all_ids), round(losses.max() / COST_UNIT))
        self.costs[normal_ids] = np.maximum(np.rint(losses / COST_UNIT), 1)
        self._cost_list = self.costs.tolist()
        self._index_pieces()

    def _index_pieces(self) -> None:
        """Build the trie (node 0 is the dead state, node 1 the root) and the character lookup tables."""
        self._nodes = {b"": 1}
        self._joins = np.zeros((256, 256), bool)
        self._joins[:, 0x80:0xC0] = True
        self._has_piece = np.zeros(0x110000, bool)
        self._has_piece[
            [ord(text) for piece in self._pieces if len(text := piece.decode()) == 1]
        ] = True
        for piece in self._pieces:
            for length in range(1, len(piece) + 1):
                self._nodes.setdefault(piece[:length], len(self._nodes) + 1)
        prefixes = list(self._nodes)[1:]
        self._joins[
            tuple(zip(*(prefix[-2:] for prefix in prefixes if len(prefix) > 1)))
        ] = True
        self._children = np.zeros(
            (len(self._nodes) + 1, 256), np.min_scalar_type(len(self._nodes))
        )
        parents = [self._nodes[prefix[:-1]] for prefix in prefixes]
        self._children[parents, [prefix[-1] for prefix in prefixes]] = range(
            2, len(self._nodes) + 1
        )
        self._node_pieces = np.full(len(self._children), -1)
        self._node_pieces[[self._nodes[piece] for piece in self._pieces]] = list(
            self._pieces.values()
        )

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalization, replacing word boundary markers with spaces. Nulls are treated as empty."""
        normalized = [
            self._processor.normalize(text or "").replace(_WORD_BOUNDARY_MARKER, " ")
            for text in texts.to_pylist()
        ]
        return pa.array(normalized, pa.large_string())

    def decode(self, id_lists: pa.Array) -> list[str | None]:
        """Decode each id list to text. Null, control and unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        ids = id_lists.flatten()
        valid_ids = pc.if_else(
            pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._spellings))),
            ids,
            None,
        )
        data, offsets = flatten_bytes(self._spellings.take(valid_ids))
        text_bytes = to_binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        )
        dummy_prefix = b" " if self._adds_space else b""
        texts = (
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in text_bytes.to_pylist()
        )
        return [
            text if is_valid else None
            for text, is_valid in zip(texts, id_lists.is_valid().to_pylist())
        ]

    def unit_starts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the positions where every path splits, because no piece contains the surrounding byte pair."""
        is_start = np.ones(len(data), bool)
        is_start[1:] = ~self._joins.take(data[:-1].astype(np.intp) << 8 | data[1:])
        return is_start

    def _edges(self, unit: bytes) -> Iterator[tuple[int, int, int]]:
        """Yield the start, end and id of every matching piece, ordered by start."""
        start = 0
        for character in unit.decode():
            char_end = start + len(character.encode())
            end = char_end
            while end <= len(unit) and (prefix := unit[start:end]) in self._nodes:
                if prefix in self._pieces:
                    yield start, end, self._pieces[prefix]
                end += 1
            if unit[start:char_end] not in self._pieces:
                yield from (
                    (pos, pos + 1, self._byte_ids[unit[pos]])
                    for pos in range(start, char_end)
                )
            start = char_end

    def n_best(self, units: list[bytes], n: int) -> list[Path]:
        """Return up to ``n`` lowest-cost paths through the concatenated units, in ascending order of cost.

        A forward Viterbi pass computes the minimum cost to reach each position, which the backward A* search
        uses as its heuristic. The heuristic is exact, so each queue entry leads to a path with exactly its
        estimated cost, and the queue can be truncated to the number of paths still needed.
        """
        size = sum(map(len, units))
        forward_costs = [0] + [UNREACHABLE_COST] * size
        incoming_edges = [()] * (size + 1)
        offset = 0
        for unit in units:
            for start, end, piece_id in self._edges(unit):
                incoming_edges[offset + end] += (piece_id,)
                forward_costs[offset + end] = min(
                    forward_costs[offset + end],
                    forward_costs[offset + start] + self._cost_list[piece_id],
                )
            offset += len(unit)

        paths = []
        queue = [(forward_costs[size], size, None)]
        while queue and len(paths) < n:
            estimate, pos, tail = queue.pop(0)
            if pos == 0:
                paths.append(Path(estimate, list(_backtrack_path(tail))))
            for piece_id in incoming_edges[pos]:
                start = pos - self.lengths[piece_id]
                total_cost = (
                    estimate
                    - forward_costs[pos]
                    + self._cost_list[piece_id]
                    + forward_costs[start]
                )
                insort(queue, (total_cost, start, (piece_id, tail)), key=_heap_priority)
            del queue[n - len(paths) :]
        return paths

    def best_paths(self, units: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return, for each unit in a batch, the best path's ids as int32 bytes, its cost and the second-best cost."""
        data, offsets = flatten_bytes(units)
        sizes = np.diff(offsets)
        # A unit of n bytes has n + 1 lattice positions, so the position before byte i of unit u is i + u.
        unit_starts, unit_ends = (
            bounds + np.arange(len(units)) for bounds in (offsets[:-1], offsets[1:])
        )
        best_costs, second_costs = np.full(
            (2, len(data) + len(units)), UNREACHABLE_COST
        )
        best_costs[unit_starts] = 0
        backpointers = np.zeros(len(best_costs), np.int32)
        short_units = np.flatnonzero(sizes <= _SHORT_UNIT_LENGTH)
        for starts, length, piece_ids in self._edges_by_start(
            data, offsets, short_units
        ):
            ends = starts + length
            costs = self.costs[piece_ids]
            new_costs = best_costs[starts] + costs
            old_costs = best_costs[ends]
            second_costs[ends] = np.minimum(
                np.minimum(second_costs[ends], second_costs[starts] + costs),
                np.maximum(new_costs, old_costs),
            )
            improved = new_costs < old_costs
            best_costs[ends[improved]], backpointers[ends[improved]] = (
                new_costs[improved],
                piece_ids[improved],
            )

        on_best_path = np.zeros(len(best_costs), bool)
        lengths = np.array(self.lengths)
        for unit_idx in np.flatnonzero(sizes > _SHORT_UNIT_LENGTH):
            best_path, *alternatives = self.n_best([units[unit_idx].as_py()], 2)
            ends = unit_starts[unit_idx] + np.cumsum(lengths[best_path.ids])
            on_best_path[ends], backpointers[ends] = True, best_path.ids
            best_costs[ends[-1]], second_costs[ends[-1]] = best_path.cost, (
                alternatives[0].cost if alternatives else UNREACHABLE_COST
            )
        positions = unit_ends[short_units]
        while len(positions):
            on_best_path[positions] = True
            positions = positions - lengths[backpointers[positions]]
            positions = positions[best_costs[positions] > 0]
        ids = to_binary_array(
            backpointers[on_best_path],
            lengths_to_offsets(on_best_path)[np.append(unit_starts, len(best_costs))],
        )
        return ids, best_costs[unit_ends], second_costs[unit_ends]

    def _edges_by_start(
        self, data: np.ndarray, offsets: np.ndarray, unit_indices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Vectorized ``_edges``: yield start positions, length and piece ids for each in-unit offset and piece length."""
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        needs_fallback = ~self._has_piece[code_points][
            np.cumsum((data & 0xC0) != 0x80) - 1
        ]
        starts = offsets[unit_indices]
        ends = offsets[unit_indices + 1]
        while len(unit_indices):
            fallback = np.flatnonzero(needs_fallback[starts])
            yield starts[fallback] + unit_indices[fallback], 1, np.take(
                self._byte_ids, data[starts[fallback]]
            )
            active = np.arange(len(unit_indices))
            nodes = np.ones(len(unit_indices), np.intp)
            length = 0
            while len(active):
                nodes = self._children[nodes, data[starts[active] + length]]
                piece_ids = self._node_pieces[nodes]
                length = length + 1
                matched = active[piece_ids >= 0]
                yield starts[matched] + unit_indices[matched], length, piece_ids[
                    piece_ids >= 0
                ]
                can_extend = (nodes > 0) & (starts[active] + length < ends[active])
                active = active[can_extend]
                nodes = nodes[can_extend]
            has_next = starts + 1 < ends
            unit_indices = unit_indices[has_next]
            starts = starts[has_next] + 1
            ends = ends[has_next]


@lru_cache(maxsize=1)
def lattice_for(model: bytes) -> PieceLattice:
    """Return the lattice for a serialized model, cached per worker and reused across tasks."""
    return PieceLattice(model)


def _heap_priority(entry: tuple) -> tuple[int, int]:
    """Order by cost, then by position, so that tied paths are completed one at a time."""
    return entry[:2]


def _backtrack_path(tail: tuple | None) -> Iterator[int]:
    while tail:
        piece_id, tail = tail
        yield piece_id
