"""Helpers for escaping user-supplied column names and joining per-document decisions back to documents."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.screening import prefilter_by_key
from farelake.operators.lookup import broadcast_if_small


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def passthrough_columns(
    names: Iterable[str], output_names: Iterable[str]
) -> list[Column]:
    """Return the named columns, excluding any that an output column replaces (case-insensitive)."""
    replaced_names = {name.lower() for name in output_names}
    return [column(name) for name in names if name.lower() not in replaced_names]


def with_text_key(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and a ``text_key`` hash that distinguishes different texts with the same id."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.xxhash64("text").alias("text_key"), "text"
    )


def join_decisions(docs: DataFrame, decisions_df: DataFrame, how: str) -> DataFrame:
    """Join the materialized ``decisions_df`` on ``doc_id`` and ``text_key``, as a struct column ``decision``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If the decisions are too large to broadcast,
    only the candidate documents from ``prefilter_by_key`` are shuffled. The join key includes the id, so a large
    group of duplicates does not cause skew.
    """
    decision_struct_df = broadcast_if_small(decisions_df).select(
        F.struct("*").alias("decision")
    )
    decision = decision_struct_df["decision"]
    join_condition = docs["doc_id"].eqNullSafe(decision["doc_id"]) & (
        F.xxhash64(docs["text"]) == decision["text_key"]
    )
    candidates_df, unmatched_df = prefilter_by_key(
        docs, "doc_id", decisions_df, "doc_id"
    )
    joined_df = candidates_df.join(decision_struct_df, join_condition, how)
    if how == "left":
        return joined_df.union(unmatched_df.select("*", F.lit(None)))
    return joined_df.union(unmatched_df) if how == "left_anti" else joined_df
