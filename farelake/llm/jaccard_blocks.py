"""Find exact similarity links within blocks of candidate sets, regardless of block size.

Members of a large block are first compared only with the block's leader. Those close to a leader form a cell
and need no pairwise comparison, so a large cluster of near-duplicates is processed in linear time. Pairs that
share an earlier block are skipped as well. The remaining comparisons are distributed by splitting the block
into parts, where each pair of parts is a tile small enough for a single task.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.shingles import intersection_sizes
from farelake.operators.graph import connected_components
from farelake.operators.lookup import broadcast_if_small, enable_skew_join
from farelake.storage import materialize

# A set uses one tile slot (the ``seats`` column) per this many shingles, bounding both tile bytes and set count.
_SHINGLES_PER_SLOT = 1024
# A skip group (the ``circle`` column) holds block members that share an earlier block or a cell,
# and so need no pairwise comparison in this block.
_SKIP_GROUP_SQL = """CASE WHEN array_min(leaders) < leader THEN array(0, array_min(leaders))
                  WHEN cell IS NOT NULL THEN array(1, cell) END"""
_LINK_SCHEMA = "set_key binary, src bigint, dst bigint, n_links bigint"


def find_block_links(
    sets: DataFrame,
    threshold: Fraction,
    tile_sets: int,
    count_links: bool,
    scratch: str,
) -> DataFrame:
    """Return rows of ``set_key``, a link from its id ``src`` to a connected id ``dst``, and a partial ``n_links``.

    ``sets`` must be materialized and contain ``set_key``, ``doc_id``, ``copies``, ``n_shingles``, ``shingles``
    and the ``leaders`` of each set's blocks. The links span every connected component. The partial counts sum
    to the exact total only if ``count_links`` is set.
    """
    cells = materialize(
        _assign_cells(sets, threshold, tile_sets, count_links, scratch),
        "cells",
        scratch,
    )
    entries = _explode_block_entries(
        sets.join(
            broadcast_if_small(cells).select("set_key", "cell"), "set_key", "left"
        )
    )
    entries = entries.withColumn("circle", F.expr(_SKIP_GROUP_SQL))
    layout = materialize(_plan_tile_layout(entries, tile_sets), "layout", scratch)
    tiles = _deal(entries.join(broadcast_if_small(layout), "leader")).groupBy(
        "leader", "low", "high"
    )
    tile_links = tiles.applyInArrow(
        lambda tile: _verify_tile(tile, threshold), _LINK_SCHEMA
    )
    cell_sizes = enable_skew_join(
        cells.groupBy("cell").agg(F.sum("copies").alias("rows"))
    )
    cell_links = cells.join(cell_sizes, "cell").selectExpr(
        "set_key", "doc_id", "cell", "rows - copies"
    )
    return materialize(tile_links.union(cell_links), "links", scratch)


def _explode_block_entries(sets: DataFrame) -> DataFrame:
    n_slots = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT)
    return sets.select(
        "*", n_slots.alias("seats"), F.explode("leaders").alias("leader")
    )


def _assign_cells(
    sets: DataFrame,
    threshold: Fraction,
    tile_sets: int,
    count_links: bool,
    scratch: str,
) -> DataFrame:
    """Assign a ``cell`` to each set that is close to the leader of a large block.

    By the triangle inequality, two sets within half the maximum Jaccard distance of a leader are linked.
    When links are not counted, the sets only need to be connected through some chain of leaders.
    """
    entries = _explode_block_entries(sets)
    large_blocks = (
        entries.groupBy("leader")
        .agg(F.sum("seats").alias("seats"))
        .filter(F.col("seats") > tile_sets)
    )
    leader_entries = entries.filter("doc_id = leader").join(
        large_blocks, "leader", "left_semi"
    )
    pivots = leader_entries.groupBy("leader").agg(
        F.min_by("shingles", "set_key").alias("pivot")
    )
    with_pivot = entries.join(
        broadcast_if_small(materialize(pivots, "pivots", scratch)), "leader"
    )
    overlap = F.size(F.array_intersect("shingles", "pivot")).cast("bigint")
    size_sum = F.size("pivot") + F.col("n_shingles")
    is_close = _meets_threshold(
        overlap, size_sum, (1 + threshold) / 2 if count_links else threshold
    )
    neighbors = materialize(
        with_pivot.filter(is_close).select("set_key", "doc_id", "copies", "leader"),
        "close",
        scratch,
    )
    cells = neighbors.groupBy("set_key", "doc_id", "copies").agg(
        F.min("leader").alias("cell")
    )
    if count_links:
        return cells
    components = connected_components(
        neighbors.selectExpr("doc_id AS src", "leader AS dst"), scratch
    )
    merged = cells.join(
        broadcast_if_small(components), F.col("doc_id") == F.col("node"), "left"
    )
    return merged.select(
        "set_key", "doc_id", "copies", F.coalesce("component", "cell").alias("cell")
    )


def _meets_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, threshold: Fraction
) -> Column | np.ndarray:
    """Check the Jaccard threshold in integer arithmetic, given the intersection size and the sum of the set sizes."""
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= size_sum * threshold.numerator
    )


def _plan_tile_layout(entries: DataFrame, tile_sets: int) -> DataFrame:
    """Return each multi-set block's main (largest) skip group and the part counts for it and the other members.

    A block that fits in one tile is kept as a single part, unless its skip group leaves nothing to compare.
    """
    skip_groups = entries.groupBy("leader", "circle").agg(
        F.sum("seats").alias("seats"), F.count("*").alias("sets")
    )
    blocks = skip_groups.groupBy("leader").agg(
        F.sum("sets").alias("sets"),
        F.sum("seats").alias("seats"),
        F.max(F.when(F.col("circle").isNotNull(), F.struct("seats", "circle"))).alias(
            "largest"
        ),
    )
    main_group = F.when(
        (F.col("seats") > tile_sets) | (F.col("seats") == F.col("largest.seats")),
        F.col("largest"),
    )
    main_group_slots = F.coalesce(main_group["seats"], F.lit(0))
    return blocks.filter("sets > 1").select(
        "leader",
        main_group["circle"].alias("main_circle"),
        F.ceil((F.col("seats") - main_group_slots) / tile_sets).alias("open_parts"),
        F.ceil(main_group_slots / tile_sets).alias("settled_parts"),
    )


def _deal(entries: DataFrame) -> DataFrame:
    """Hash-partition sets into parts and replicate each set to every tile that includes its part.

    No tile is created when both parts belong to the main skip group.
    """
    partitioned = entries.selectExpr(
        "*",
        """IF(circle = main_circle,
            open_parts + pmod(xxhash64(set_key), settled_parts), pmod(xxhash64(set_key), open_parts)) AS part""",
        "IF(circle = main_circle, open_parts, open_parts + settled_parts) AS partners",
    )
    replicated = partitioned.filter("partners > 0").selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS partner"
    )
    return replicated.selectExpr(
        *(
            "leader",
            "least(part, partner) AS low",
            "greatest(part, partner) AS high",
            "part",
        ),
        *("set_key", "doc_id", "copies", "cell", "shingles"),
        "filter(leaders, other -> other < leader) AS earlier_blocks",
    )


def _verify_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """For each linked set, return the minimum reachable id and the number of directly linked rows in this tile.

    A pair that appears in several blocks is evaluated only in the block with the smallest leader.
    """
    ids, copies, parts = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "part")
    )
    left, right = (
        np.flatnonzero(parts == tile[side][0].as_py()) for side in ("low", "high")
    )
    cells = (
        tile["cell"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    pair_mask = (cells[left, None] != cells[right]) | (cells[right] < 0)
    pair_mask &= (
        intersection_sizes(tile["earlier_blocks"].combine_chunks(), left, right) == 0
    )
    if tile["low"][0] == tile["high"][0]:
        pair_mask = np.triu(pair_mask, 1)
    if pair_mask.any():
        sets = tile["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        pair_mask &= _meets_threshold(
            intersection_sizes(sets, left, right),
            sizes[left, None] + sizes[right],
            threshold,
        )

    rows, columns = np.nonzero(pair_mask)
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])
    min_ids = ids.copy()
    while (min_ids[dst] < min_ids[src]).any():
        np.minimum.at(min_ids, src, min_ids[dst])
    n_links = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    return pa.table(
        {"set_key": tile["set_key"], "src": ids, "dst": min_ids, "n_links": n_links}
    ).filter(n_links > 0)
