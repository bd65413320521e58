"""Graph algorithms over edge tables with the columns ``src`` and ``dst``.

All of them run iterative joins until convergence and checkpoint their state to shared storage, so they
scale to large graphs and tolerate executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.operators.lookup import broadcast_if_small, enable_skew_join
from farelake.storage import IterationCheckpointer, materialize, scratch_folder

# Iterations that run as one query plan before the state is checkpointed and tested for convergence.
_PAGE_RANK_ITERATIONS_PER_STEP = 10
_RELAXATIONS_PER_STEP = 4


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank as ``node`` and ``score``, for distinct edges with a positive ``weight``.

    Dangling nodes distribute their score over all nodes. Iteration stops once the L1 change between
    checkpoints is within ``tolerance``. Materialize ``edges`` first, as it is read several times.
    """
    with scratch_folder(edges.sparkSession, "page_rank") as scratch_dir:
        transitions = materialize(
            _build_transitions(edges, damping), "moves", scratch_dir
        )
        checkpointer = IterationCheckpointer(edges.sparkSession, "shares", scratch_dir)
        ranks, residual = (
            transitions.filter(F.col("src").isNull()).selectExpr(
                "dst AS node", "chance AS share"
            ),
            1.0,
        )
        while residual > tolerance:
            new_ranks = ranks
            for _ in range(_PAGE_RANK_ITERATIONS_PER_STEP):
                contribs = new_ranks.join(
                    broadcast_if_small(transitions),
                    F.col("node").eqNullSafe(F.col("src")),
                )
                new_ranks = contribs.groupBy(F.col("dst").alias("node")).agg(
                    F.expr("sum(share * chance) AS share")
                )
            deltas = new_ranks.selectExpr("*", "share AS change").union(
                ranks.selectExpr("node", "0D", "-share")
            )
            ranks = checkpointer.store(
                deltas.groupBy("node").agg(
                    *(F.sum(name).alias(name) for name in ("share", "change"))
                )
            )
            residual = ranks.agg(F.sum(F.abs("change"))).first()[0] or 0.0
        nodes = ranks.filter(F.col("node").isNotNull())
        score = F.col("share") / nodes.agg(F.sum("share")).scalar()
        return materialize(nodes.select("node", score.alias("score")), "page_rank")


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Build the transition probabilities (``chance``) from ``src`` to ``dst``, teleporting via a virtual null node.

    The virtual node avoids a global sum in each iteration. Its self-loop of probability 0.5 prevents oscillation.
    """
    endpoints = edges.selectExpr(
        "stack(2, src, double(weight), dst, 0D) AS (src, weight)"
    )
    nodes = endpoints.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    node_prob = 0.5 / max(nodes.count(), 1)
    teleports = nodes.selectExpr(
        f"stack(3, src, NULL, if(outgoing > 0, {1 - damping}D, 1D), NULL, src, {node_prob}D, NULL, NULL, {node_prob}D)"
    )
    edge_probs = edges.join(enable_skew_join(nodes), "src").selectExpr(
        "src", "dst", f"{damping}D * weight / outgoing AS chance"
    )
    return edge_probs.union(teleports)


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each node to every other reachable node, and the fewest ``hops`` at that cost.

    Runs Bellman-Ford from all sources at once; each iteration extends only the paths that just improved.
    Edges must be distinct and materialized, with a positive integer ``cost``.
    """
    destinations = edges.selectExpr("dst AS via").distinct()
    # Zero-cost self-loops carry existing paths forward, so each iteration reads the state only once.
    self_loops = destinations.selectExpr(
        "via", "true AS stays", "via AS next", "0L AS next_cost"
    )
    out_edges = edges.selectExpr("src", "false", "dst", "cost")
    paths = edges.select(
        "src", "dst", "cost", F.lit(1).alias("hops"), F.lit(True).alias("improved")
    )
    with scratch_folder(edges.sparkSession, "shortest_paths") as scratch_dir:
        transitions = broadcast_if_small(
            materialize(self_loops.union(out_edges), "moves", scratch_dir)
        )
        checkpointer = IterationCheckpointer(edges.sparkSession, "shortest_paths")
        while not paths.filter("improved").isEmpty():
            for _ in range(_RELAXATIONS_PER_STEP):
                paths = _relax_edges(paths, transitions)
            paths = checkpointer.store(paths)
    return paths.drop("improved")


def _relax_edges(paths: DataFrame, transitions: DataFrame) -> DataFrame:
    exploded = paths.selectExpr(
        "*",
        "dst AS via",
        "explode(if(improved, array(true, false), array(true))) AS stays",
    )
    candidates = exploded.join(transitions, ["via", "stays"]).selectExpr(
        "src",
        "next AS dst",
        "(cost + next_cost AS cost, hops + int(NOT stays) AS hops, NOT stays AS improved) AS path",
    )
    shortest = (
        candidates.filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.min("path").alias("path"))
    )
    return shortest.select("src", "dst", "path.*")


def connected_components(edges: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node connected to it. These root nodes are omitted.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and a chain converges in a logarithmic number of steps.
    Nodes may be of any orderable type. The result is stored under ``parent_dir``, by default the shared folder.
    """
    oriented = edges.select(
        F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")
    )
    checkpointer = IterationCheckpointer(edges.sparkSession, "components", parent_dir)
    current_edges = checkpointer.store(
        oriented.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = checkpointer.store(_small_star(_large_star(current_edges)))
    return current_edges.toDF("node", "component")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, high, true, low, false) AS (node, has_lesser)"
    )
    node_flags = endpoints.groupBy("node").agg(
        (F.bool_or("has_lesser") & (F.count("*") > 1)).alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("low")).agg(
        F.min("low").alias("least")
    )
    return edges.join(enable_skew_join(min_neighbours), "low", "left").select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges.join(enable_skew_join(min_neighbours), "high")
        .select(new_high, "least")
        .toDF("high", "low")
        .distinct()
    )
