"""A compressed file format for token ids with random access.

The ids are split into fixed-size chunks. Each chunk is transposed into planes, each holding the same byte or
bit of every id, and each plane is stored as a zstandard frame. High-order planes are nearly constant and
compress to almost nothing, so all vocabularies share one 32-bit layout. Integers are little-endian:

    chunks       the frames of each chunk, from the lowest plane to the highest
    chunk index  int64 offset of every frame, followed by the end offset of the last frame
    documents    per document: int64 id, int64 token count, one validity byte (0 for a null id)
    footer       int64 token count, document count, ids per chunk and bits per plane, then magic bytes ``IDPLANE1``
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard

from farelake.llm.batches import lengths_to_offsets

TOKEN_ID_DTYPE = np.dtype("<u4")
PLANE_BITS = (1, 8)

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<i8"), ("has_id", "?")])
_FOOTER = struct.Struct("<4q8s")
_MAGIC = b"IDPLANE1"


def to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    """Transpose ids into four byte planes or 32 bit planes, one per row."""
    planes = np.ascontiguousarray(
        ids.astype(TOKEN_ID_DTYPE).view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T
    )
    if plane_bits == 8:
        return planes
    return np.stack(
        [np.packbits(plane & (1 << bit)) for plane in planes for bit in range(8)]
    )


def from_planes(planes: np.ndarray, plane_bits: int, count: int) -> np.ndarray:
    """Reconstruct ``count`` ids from their planes. This is the inverse of ``to_planes``."""
    if plane_bits == 1:
        bits = np.unpackbits(planes, axis=1, count=count).reshape(
            TOKEN_ID_DTYPE.itemsize, 8, count
        )
        planes = np.bitwise_or.reduce(
            bits << np.arange(8, dtype=np.uint8)[:, None], axis=1
        )
    return np.stack(planes, axis=1).view(TOKEN_ID_DTYPE).ravel()


class ShardWriter:
    """Appends documents to a stream, buffering only a partial chunk, the chunk index and the document table."""

    def __init__(self, stream: pa.NativeFile, chunk_ids: int, plane_bits: int):
        self._stream = stream
        self._chunk_ids = chunk_ids
        self._plane_bits = plane_bits
        self._compress = zstandard.ZstdCompressor(write_checksum=True).compress
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self._frame_sizes: list[int] = []
        self._documents = bytearray()
        self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        columns = [
            doc_ids.fill_null(0).to_numpy(),
            lengths,
            np.asarray(doc_ids.is_valid()),
        ]
        self._documents += np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE).tobytes()
        self.n_tokens += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._chunk_ids:
            self._write_chunk()

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk()
        num_documents = len(self._documents) // _DOCUMENT_DTYPE.itemsize
        footer = _FOOTER.pack(
            self.n_tokens, num_documents, self._chunk_ids, self._plane_bits, _MAGIC
        )
        self._stream.write(
            lengths_to_offsets(self._frame_sizes).astype("<i8").tobytes()
            + self._documents
            + footer
        )

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._chunk_ids])
        frames = [self._compress(plane) for plane in to_planes(chunk, self._plane_bits)]
        self._frame_sizes += map(len, frames)
        self._stream.write(b"".join(frames))


class ShardReader:
    """Loads a shard's metadata and reads ranges of token ids, decompressing only the chunks needed."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = max(file.size() - _FOOTER.size, 0)
        footer = file.read_at(_FOOTER.size, footer_offset)
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("this is not a whole file of token id planes")
        self.n_tokens, num_documents, self._chunk_ids, self._plane_bits, _ = (
            _FOOTER.unpack(footer)
        )
        self._file, self._planes = file, 32 // self._plane_bits
        self._decompress = zstandard.ZstdDecompressor().decompress
        num_frames = -(-self.n_tokens // self._chunk_ids) * self._planes
        metadata_size = (num_frames + 1) * 8 + num_documents * _DOCUMENT_DTYPE.itemsize
        metadata = file.read_at(metadata_size, footer_offset - metadata_size)
        self._index = np.frombuffer(metadata, "<i8", num_frames + 1)
        self.documents = np.frombuffer(
            metadata, _DOCUMENT_DTYPE, offset=self._index.nbytes
        )

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at positions ``[start, end)`` of this file."""
        chunk_indices = range(start // self._chunk_ids, -(-end // self._chunk_ids))
        ids = np.concatenate(
            [np.empty(0, TOKEN_ID_DTYPE), *map(self._chunk, chunk_indices)]
        )
        return ids[start % self._chunk_ids :][: end - start]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        offsets = self._index[chunk_idx * self._planes :][: self._planes + 1].tolist()
        compressed = self._file.read_at(offsets[-1] - offsets[0], offsets[0])
        frames = (
            compressed[start - offsets[0] : end - offsets[0]]
            for start, end in zip(offsets, offsets[1:])
        )
        planes = np.stack(
            [np.frombuffer(self._decompress(frame), np.uint8) for frame in frames]
        )
        count = min(self._chunk_ids, self.n_tokens - chunk_idx * self._chunk_ids)
        return from_planes(planes, self._plane_bits, count)
