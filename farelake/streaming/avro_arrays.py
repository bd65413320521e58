"""Vectorized Avro binary encoding and decoding of flat records, one field at a time across an Arrow batch.

PySpark does not bundle the package that ``from_avro`` needs, and that function accepts only one writer schema.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_FIXED_WIDTH_DTYPES = {"float": np.dtype("<f4"), "double": np.dtype("<f8")}
_VARINT_SHIFTS = np.arange(0, 70, 7, dtype=np.uint64)


class Field(NamedTuple):
    """An Avro field. ``kind`` is int, long, float, double or string. A nullable field is a union with null first."""

    name: str
    kind: str
    nullable: bool


def _to_binary_array(lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)


class RecordReader:
    """Decode a batch with one read offset per record. ``intact`` becomes false for truncated or malformed records."""

    def __init__(self, bodies: pa.Array):
        bodies = bodies.cast(pa.large_binary())
        _, offsets, data = bodies.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            bodies.offset : bodies.offset + len(bodies) + 1
        ]
        self._bytes = np.append(np.frombuffer(data or b"", np.uint8), np.uint8(0))
        self._at = bounds[:-1].copy()
        self._end = bounds[1:]
        self.intact = np.ones(len(bodies), dtype=bool)

    def read(self, field: Field) -> pa.Array:
        """Decode the next field of every record. Strings are returned as raw bytes."""
        present = self.intact.copy()
        if field.nullable:
            union_index = self._long(present)
            self.intact &= (union_index == 0) | (union_index == 1)
            present = union_index == 1
        if field.kind == "string":
            values = pc.if_else(present, self._text(present), None)
        elif field.kind in _FIXED_WIDTH_DTYPES:
            dtype = _FIXED_WIDTH_DTYPES[field.kind]
            raw_bytes = self._bytes.take(
                self._at[:, None] + np.arange(dtype.itemsize), mode="clip"
            )
            self._at += present * dtype.itemsize
            values = pa.array(raw_bytes.view(dtype).ravel(), mask=~present)
        else:
            longs = self._long(present)
            narrowed = longs.astype(np.int32 if field.kind == "int" else np.int64)
            self.intact &= narrowed == longs
            values = pa.array(narrowed, mask=~present)
        self.intact &= self._at <= self._end
        return values

    def _long(self, present: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(present), np.uint64)
        has_more = present.copy()
        for shift in _VARINT_SHIFTS:
            if not has_more.any():
                break
            byte = self._bytes.take(self._at, mode="clip") * has_more
            zigzag |= (byte & 0x7F).astype(np.uint64) << shift
            self._at += has_more
            has_more = byte >= 0x80
        self.intact &= ~has_more
        return (zigzag >> np.uint64(1)).astype(np.int64) ^ -(
            zigzag & np.uint64(1)
        ).astype(np.int64)

    def _text(self, present: np.ndarray) -> pa.Array:
        lengths = self._long(present)
        self.intact &= (lengths >= 0) & (lengths <= self._end - self._at)
        lengths *= self.intact
        offset_deltas = np.repeat(self._at - (np.cumsum(lengths) - lengths), lengths)
        self._at += lengths
        return _to_binary_array(
            lengths, self._bytes[np.arange(len(offset_deltas)) + offset_deltas]
        )


def _encode_longs(values: np.ndarray) -> pa.Array:
    values = values.astype(np.int64)
    shifted = ((values << 1) ^ (values >> 63)).view(np.uint64)[
        :, None
    ] >> _VARINT_SHIFTS
    byte_mask = (shifted > 0) | (_VARINT_SHIFTS == 0)
    chunks = shifted[byte_mask]
    return _to_binary_array(
        byte_mask.sum(axis=1),
        np.where(chunks > 0x7F, chunks | 0x80, chunks).astype(np.uint8),
    )


def join(arrays: list[pa.Array]) -> pa.Array:
    """Concatenate binary arrays element-wise."""
    return pc.binary_join_element_wise(*arrays, pa.scalar(b"", pa.large_binary()))


def encode_field(values: pa.Array, field: Field) -> pa.Array:
    """Encode one field of every record as Avro binary."""
    if field.kind == "string":
        utf8_bytes = values.cast(pa.large_binary()).fill_null(b"")
        encoded = join(
            [_encode_longs(pc.binary_length(utf8_bytes).to_numpy()), utf8_bytes]
        )
    elif field.kind in _FIXED_WIDTH_DTYPES:
        dtype = _FIXED_WIDTH_DTYPES[field.kind]
        encoded = _to_binary_array(
            np.full(len(values), dtype.itemsize),
            values.fill_null(0).to_numpy().astype(dtype),
        )
    else:
        encoded = _encode_longs(values.fill_null(0).to_numpy())
    if not field.nullable:
        return encoded
    present = values.is_valid()
    union_index = _encode_longs(present.to_numpy(zero_copy_only=False))
    return pc.if_else(present, join([union_index, encoded]), union_index)
