"""Bitmap prefilter that keeps non-matching rows out of a shuffle join.

Per-document results quickly become too large to broadcast, yet apply to only a small fraction of the corpus.
A bitmap of their keys is hundreds of times smaller, and lets all other documents skip the shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.operators.lookup import is_small
from farelake.storage import materialize

# Cap the broadcast bitmap at 32 MiB. Below the cap, the false positive rate is about 1 in 32.
MAX_BITS = 1 << 28
_BITS_PER_KEY = 32
_WORD_BITS, _PAGE_WORDS = 64, 16


class PrefilterResult(NamedTuple):
    suspects: DataFrame
    """Candidate rows: every row that has a match, plus some false positives."""

    cleared: DataFrame
    """Rows guaranteed to have no match."""


def prefilter_by_key(
    df: DataFrame,
    key: str,
    lookup_df: DataFrame,
    lookup_key: Column | str,
    parent_dir: str | None = None,
) -> PrefilterResult:
    """Split ``df`` by whether its integer ``key`` may match a ``lookup_key`` in the materialized ``lookup_df``.

    Matching is null-safe. All rows are returned as candidates if ``lookup_df`` is small enough to broadcast, or
    so large that its keys would saturate the bitmap. The bitmap is written under ``parent_dir``, which defaults
    to the shared directory.
    """
    keys = lookup_df.select(lookup_key).toDF("key")
    if is_small(lookup_df) or (num_keys := keys.count()) > MAX_BITS // 2:
        return PrefilterResult(df, df.limit(0))
    num_bits = min(max(num_keys, 1) * _BITS_PER_KEY, MAX_BITS)
    bitmap = materialize(_build_bitmap(keys, num_bits), "bitmap", parent_dir)
    page, word, mask = _bit_position(df[key], num_bits)
    joined = df.join(F.broadcast(bitmap), page == bitmap["page"], "left")
    is_set = F.coalesce(bitmap["words"][word], F.lit(0)).bitwiseAND(mask) != 0
    return PrefilterResult(
        joined.filter(is_set).select(df["*"]), joined.filter(~is_set).select(df["*"])
    )


def _build_bitmap(keys: DataFrame, num_bits: int) -> DataFrame:
    """Build a sparse bitmap with one row of ``words`` for each ``page`` that has a bit set."""
    positions = keys.select(*_bit_position(F.col("key"), num_bits)).toDF(
        "page", "word", "mask"
    )
    words = (
        F.bit_or(F.when(F.col("word") == i, F.col("mask"))) for i in range(_PAGE_WORDS)
    )
    return positions.groupBy("page").agg(F.array(*words).alias("words"))


def _bit_position(key: Column, num_bits: int) -> tuple[Column, Column, Column]:
    """Hash a key to its page, its word index within the page, and its bit mask within the word."""
    bit = F.pmod(F.xxhash64(key.cast("bigint")), F.lit(num_bits))
    word = F.floor(bit / _WORD_BITS)
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), (bit % _WORD_BITS).cast("int")
    )
    return F.floor(word / _PAGE_WORDS), (word % _PAGE_WORDS).cast("int"), mask
