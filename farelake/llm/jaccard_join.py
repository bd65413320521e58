"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Compute each document's PartEnum signatures in one scan. Identical sets are deduplicated into one class.
2. Group sets that share a signature into a block keyed by their minimum id, the leader. Near-duplicates share
   hundreds of signatures but few leaders, so each set is sent to few blocks. Boilerplate blocks are skipped.
3. Verify each block exactly with ``jaccard_blocks``, which returns per-set rows rather than pairs.
4. Compute connected components from the resulting spanning links.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import (
    SLICE_BYTES,
    map_arrow_columns,
    lengths_to_offsets,
    slice_batches,
)
from farelake.llm.columns import join_decisions, with_text_key
from farelake.llm.jaccard_blocks import find_block_links
from farelake.llm.partenum import PartEnum
from farelake.llm.shared_keys import KEY_COLUMNS, build_key_columns, shared_keys
from farelake.llm.shingles import build_shingle_sets
from farelake.operators.graph import connected_components
from farelake.operators.lookup import broadcast_if_small, enable_skew_join
from farelake.storage import materialize, scratch_folder
from farelake.tasks import Batches, map_batches


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_sets: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Two rows are linked if the Jaccard similarity of their shingle sets (see ``build_shingle_sets``) is greater
    than or equal to ``similarity``. ``component_id`` is the minimum id in the row's connected component, and
    ``n_links`` is the number of other rows directly linked to it. There are no false negatives. ``tile_sets``
    affects only the execution plan.

    Null texts and texts without words have no links. Rows with a null id have no links and a null component.
    Duplicate rows link to each other, and rows with the same id are a single node and so share a component.
    Other columns are ignored, and empty input gives empty output.
    """
    with scratch_folder(docs.sparkSession, "jaccard_join") as scratch:
        clustered = _cluster_documents(
            docs, shingle_words, similarity, tile_sets, scratch, count_links=True
        )
        return materialize(clustered.drop("text_key"), "similarity_classes")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_sets: int = 512,
) -> DataFrame:
    """Keep the document with the minimum id in each ``similarity_classes`` component, preserving all columns.

    All unlinked rows are kept. Retained rows with the same id and text are deduplicated.
    Links are not counted, so sets already known to be connected are never compared.
    """
    with scratch_folder(docs.sparkSession, "jaccard_join") as scratch:
        clustered = _cluster_documents(
            docs, shingle_words, similarity, tile_sets, scratch, count_links=False
        )
        grouped = clustered.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(
            "doc_id", "text_key", "component_id"
        )
        duplicates = materialize(
            grouped.count().filter("doc_id != component_id OR count > 1"),
            "near_duplicates",
        )
    unique_docs = join_decisions(docs, duplicates, "left_anti")
    exact_duplicates = duplicates.filter("doc_id = component_id")
    if exact_duplicates.isEmpty():
        return unique_docs
    return unique_docs.union(
        join_decisions(docs, exact_duplicates, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _cluster_documents(
    docs: DataFrame,
    width: int,
    similarity: float,
    tile_sets: int,
    scratch: str,
    count_links: bool,
) -> DataFrame:
    if width < 1:
        raise ValueError("shingle_words must be at least 1")
    threshold = Fraction(similarity).limit_denominator(10**6)
    texts = with_text_key(docs)
    signatures = materialize(
        _compute_signatures(texts, width, PartEnum(threshold)), "signatures", scratch
    )
    eligible = signatures.filter(F.col("set_key").isNotNull())
    classes = materialize(_group_identical_sets(eligible), "classes", scratch)
    members = materialize(
        _with_block_leaders(classes, shared_keys(eligible, scratch)), "members", scratch
    )
    sets = materialize(_with_shingles(members, texts, width), "sets", scratch)
    return _assign_row_clusters(
        signatures,
        classes,
        find_block_links(sets, threshold, tile_sets, count_links, scratch),
        scratch,
    )


def _compute_signatures(texts: DataFrame, width: int, scheme: PartEnum) -> DataFrame:
    """Compute each row's set size, set digest and signatures. Rows excluded from the join have a null digest."""

    def compute_batch_signatures(batches: Batches) -> Batches:
        for batch in slice_batches(batches, "text", SLICE_BYTES):
            ids, sets = batch["doc_id"], list(build_shingle_sets(batch["text"], width))
            eligible_sets = [
                s if has_id else s[:0]
                for s, has_id in zip(sets, ids.is_valid().to_pylist())
            ]
            digests = pa.array(
                [xxhash.xxh3_128_digest(s) if len(s) else None for s in eligible_sets],
                pa.binary(),
            )
            signatures = [scheme.signatures(s) for s in eligible_sets]
            offsets = lengths_to_offsets(list(map(len, signatures)))
            key_cols = build_key_columns(
                ids.fill_null(0).to_numpy(), np.concatenate(signatures), offsets
            )
            sizes = list(map(len, sets))
            set_cols = {
                "n_shingles": sizes,
                "expendable": list(map(scheme.expendable, sizes)),
                "set_key": digests,
            }
            yield pa.record_batch(
                {"doc_id": ids, "text_key": batch["text_key"], **set_cols, **key_cols}
            )

    base_schema = "doc_id bigint, text_key bigint, n_shingles bigint, expendable bigint, set_key binary"
    return map_batches(texts, compute_batch_signatures, f"{base_schema}, {KEY_COLUMNS}")


def _group_identical_sets(signatures: DataFrame) -> DataFrame:
    """Deduplicate identical sets, returning a representative row and the number of ``copies`` for each."""
    first = F.min(F.struct("doc_id", "text_key", "n_shingles", "expendable")).alias(
        "first"
    )
    return (
        signatures.groupBy("set_key")
        .agg(first, F.count("*").alias("copies"))
        .select("set_key", "first.*", "copies")
    )


def _with_block_leaders(classes: DataFrame, shared_signatures: DataFrame) -> DataFrame:
    """Return the candidate classes with the ``leaders`` of the blocks they must be compared in.

    Each class skips whole blocks in ascending leader order, up to its budget of ``expendable`` signatures, so
    two similar sets both remain in their last common block. A boilerplate signature appears in many sets and
    therefore has a very small leader id, so a set that shares only boilerplate is assigned to no block.
    """
    counts = shared_signatures.groupBy("doc_id", "leader").agg(
        F.sum(F.size("keys")).alias("signatures")
    )
    blocks = counts.groupBy("doc_id").agg(
        F.expr("sort_array(collect_list(struct(leader, signatures))) AS blocks")
    )
    n_skipped = F.expr(
        """aggregate(blocks, (0L AS signatures, 0 AS blocks), (sum, block) -> (
        sum.signatures + block.signatures AS signatures,
        sum.blocks + int(sum.signatures + block.signatures <= expendable) AS blocks)).blocks"""
    )
    leaders = F.slice("blocks.leader", n_skipped + 1, F.size("blocks")).alias("leaders")
    return (
        classes.join(blocks, "doc_id")
        .select(*classes.columns, leaders)
        .filter(F.size("leaders") > 0)
    )


def _with_shingles(members: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Recompute shingles for the candidates. Storing every document's set would take more space than the corpus."""

    def compute_shingles(values: pa.Array) -> list[pa.Array]:
        sets = list(build_shingle_sets(values, width))
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(list(map(len, sets))),
                np.concatenate(sets).view(np.int64),
            )
        ]

    candidates = (
        join_decisions(texts, members, "inner").select("decision.*", "text").distinct()
    )
    return map_arrow_columns(
        candidates, compute_shingles, "shingles array<bigint>", members.columns
    )


def _assign_row_clusters(
    signatures: DataFrame, classes: DataFrame, links: DataFrame, scratch: str
) -> DataFrame:
    duplicate_sets = (
        broadcast_if_small(classes)
        .filter("copies > 1")
        .selectExpr("set_key", "doc_id AS first_id", "copies")
    )
    docs = signatures.join(duplicate_sets, "set_key", "left")
    duplicate_links = docs.filter("doc_id != first_id").select("doc_id", "first_id")
    components = connected_components(
        links.select("src", "dst").union(duplicate_links), scratch
    )
    degrees = links.groupBy("set_key").agg(F.sum("n_links").alias("n_links"))
    joined = docs.join(enable_skew_join(degrees), "set_key", "left")
    return joined.join(
        broadcast_if_small(components), F.col("doc_id") == F.col("node"), "left"
    ).selectExpr(
        "doc_id",
        "text_key",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links",
    )
