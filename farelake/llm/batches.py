"""Helpers for applying NumPy and Arrow functions to a text column in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from farelake.llm.columns import passthrough_columns, column
from farelake.tasks import Batches, map_batches

SLICE_BYTES = 2 << 20


def map_arrow_columns(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str],
    source: str = "text",
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to the ``source`` column and return the ``keep`` columns plus the results, typed by ``schema``.

    A computed column replaces a passthrough column of the same name. No shuffle is required.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_schema = df.select(
        *passthrough_columns(keep, computed_schema.names)
    ).schema
    input_names = list(dict.fromkeys([source, *passthrough_schema.names]))

    def process_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, 0, slice_size):
            passthrough_arrays = (
                batch[input_names.index(name)] for name in passthrough_schema.names
            )
            yield pa.record_batch(
                [*passthrough_arrays, *func(batch[0])],
                names=passthrough_schema.names + computed_schema.names,
            )

    input_df = df.select(
        *(column(name).alias(f"c{index}") for index, name in enumerate(input_names))
    )
    return map_batches(
        input_df,
        process_batches,
        StructType(passthrough_schema.fields + computed_schema.fields),
    )


def slice_batches(batches: Batches, size_col: int | str, target_size: int) -> Batches:
    """Slice batches on row boundaries to about ``target_size`` bytes or list elements of ``size_col`` each."""
    for batch in batches:
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(batch[size_col].type)
            else pc.binary_length
        )
        for start, end in chunk_ranges(
            length_func(batch[size_col]).fill_null(0).to_numpy(), target_size
        ):
            yield batch.slice(start, end - start)


def chunk_ranges(lengths: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return ranges of consecutive items whose total length, excluding the last item, is below ``target_size``."""
    bounds = [
        *np.flatnonzero(
            run_start_mask(lengths_to_offsets(lengths)[:-1] // target_size)
        ).tolist(),
        len(lengths),
    ]
    return zip(bounds, bounds[1:])


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``data``. ``offsets`` are measured in elements, not bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Copy the given byte ranges, which may overlap, into a binary array."""
    raw_bytes = data.tobytes()
    return pa.array(
        [raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )


def dictionary_encode_units(
    data: np.ndarray, offsets: np.ndarray, is_unit_start: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into units, such as words, and dictionary-encode them so each distinct unit is processed once.

    Returns the distinct units, the dictionary index of each occurrence, and each text's offset into the indices.
    """
    is_boundary = np.append(is_unit_start, True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    units = to_binary_array(data, bounds).dictionary_encode()
    return units.dictionary, units.indices.to_numpy(), np.searchsorted(bounds, offsets)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return each item's start offset (exclusive prefix sum), followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sliding_window_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the ``dtype`` value starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=(1,))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values in place, so each output bit depends on many input bits."""
    values *= np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(29)
    return values
