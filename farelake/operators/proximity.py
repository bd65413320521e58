"""Exact single-linkage clustering of 2D points without pairwise comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.graph import connected_components
from farelake.operators.lookup import broadcast_if_small
from farelake.storage import materialize, scratch_folder

# Offsets to four of the eight neighbouring cells; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = ((1, 0), (0, 1), (1, 1), (1, -1))

# Width of the strips that partition a group when dropping isolated points, as a multiple of the maximum distance.
_STRIP_WIDTH_FACTOR = 512


def cluster_nearby(
    points: DataFrame, keys: Sequence[str], x: str, y: str, max_distance: int
) -> DataFrame:
    """Add a ``cluster`` ID shared by points that have the same keys and are transitively connected.

    Two points are connected if they are at most ``max_distance`` apart on both axes (Chebyshev distance).
    Coordinates must be non-negative integers. Provably isolated points are dropped, but singleton clusters may remain.

    Points are binned into a square grid with cell size ``max_distance``. All points in a cell are connected, so
    only cells need linking, and only to their eight neighbours. Work is linear in the number of points regardless
    of density, and no task handles more than one strip of a group.
    """
    with scratch_folder(points.sparkSession, "clusters") as scratch_dir:
        candidates = materialize(
            _drop_isolated_points(points, keys, x, max_distance),
            "candidates",
            scratch_dir,
        )
        binned = candidates.withColumns(
            {
                "cell_x": F.expr(f"{x} div {max_distance}"),
                "cell_y": F.expr(f"{y} div {max_distance}"),
            }
        )
        components = connected_components(
            _build_cell_edges(binned, keys, x, y, max_distance), scratch_dir
        )
        clustered = (
            binned.withColumn("node", _cell_key(keys, F.col("cell_x"), F.col("cell_y")))
            .join(broadcast_if_small(components), "node", "left")
            .select(*points.columns, F.coalesce("component", "node").alias("cluster"))
        )
        return materialize(clustered, "clusters")


def _cell_key(keys: Sequence[str], cell_x: Column, cell_y: Column) -> Column:
    return F.struct(cell_x.alias("cell_x"), cell_y.alias("cell_y"), *keys)


def _drop_isolated_points(
    points: DataFrame, keys: Sequence[str], x: str, max_distance: int
) -> DataFrame:
    """Keep points within ``max_distance`` along ``x`` of a neighbour, or of a strip boundary that may hide one."""
    strip_width = max_distance * _STRIP_WIDTH_FACTOR
    strip_window = Window.partitionBy(F.expr(f"{x} div {strip_width}"), *keys).orderBy(
        x
    )
    position = F.col(x)
    min_gap = F.least(
        position - F.lag(x).over(strip_window),
        F.lead(x).over(strip_window) - position,
        position % strip_width,
        strip_width - position % strip_width,
    )
    return (
        points.withColumn("nearest", min_gap)
        .filter(F.col("nearest") <= max_distance)
        .drop("nearest")
    )


def _build_cell_edges(
    binned: DataFrame, keys: Sequence[str], x: str, y: str, max_distance: int
) -> DataFrame:
    """Build edges between neighbouring cells that contain a pair of points within ``max_distance``.

    With the axes oriented from the near cell to the far cell, a far point is in range of a near point if,
    after shifting it back by ``max_distance``, neither of its coordinates exceeds the near point's.
    A single sweep with a running maximum detects whether such a pair exists.
    """
    stack_args = ", ".join(
        f"{dx}, {dy}, {far}" for dx, dy in _NEIGHBOUR_OFFSETS for far in (0, 1)
    )
    projected = binned.selectExpr(
        "*", f"stack({2 * len(_NEIGHBOUR_OFFSETS)}, {stack_args}) AS (dx, dy, far)"
    ).selectExpr(
        *keys,
        "dx",
        "dy",
        "far",
        "cell_x - far * dx AS near_x",
        "cell_y - far * dy AS near_y",
        f"dx * {x} - far * {max_distance}L AS along_x",
        f"dy * {y} - far * {max_distance}L AS along_y",
    )
    sweep_window = Window.partitionBy("near_x", "near_y", *keys, "dx", "dy").orderBy(
        F.desc("along_x")
    )
    is_far = F.col("far") == 1
    near_x, near_y = F.col("near_x"), F.col("near_y")
    return (
        projected.withColumn(
            "furthest_near", F.max(F.when(~is_far, F.col("along_y"))).over(sweep_window)
        )
        .filter(is_far & (F.col("furthest_near") >= F.col("along_y")))
        .select(
            _cell_key(keys, near_x, near_y).alias("src"),
            _cell_key(keys, near_x + F.col("dx"), near_y + F.col("dy")).alias("dst"),
        )
    )
