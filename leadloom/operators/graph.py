"""Iterative graph algorithms implemented with joins and aggregations.

Iterations resume from materialized tables, which truncates the lineage and lets a job recover
from executor loss. Edges have the columns ``src`` and ``dst``.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.columns import null_to_zero
from leadloom.operators.skew import find_hot_keys, lookup_join, salted_join
from leadloom.workspace import materialize, replace_materialized, temporary_steps

_STEPS_PER_CHECKPOINT = 5
_HOPS_PER_CHECKPOINT = 8
_CHECKPOINTS_PER_COMPACTION = 16


@contextmanager
def edges_by(edges: DataFrame, end: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins per-node values to the edges on the column ``end``.

    The edges should already be materialized. They are repartitioned, sorted and cached once, so
    each iteration only shuffles the values. Hot keys are salted across several partitions.
    """
    hot_keys = find_hot_keys(edges, [end])
    join_keys = [end, "_salt"] if hot_keys else [end]
    salted_edges = hot_keys.deal(edges, "_salt") if hot_keys else edges
    cached_edges = (
        salted_edges.repartition(*join_keys).sortWithinPartitions(*join_keys).persist()
    )

    def join_edges(node_values: DataFrame) -> DataFrame:
        salted_values = (
            hot_keys.repeat(node_values, "_salt") if hot_keys else node_values
        )
        return cached_edges.join(salted_values, join_keys).drop("_salt")

    try:
        yield join_edges
    finally:
        cached_edges.unpersist()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )


def traverse_chains(links: DataFrame) -> DataFrame:
    """Number the nodes along chains, given each ``node``, its ``successor`` and ``is_start``.

    Returns the reachable nodes with their ``step`` from the start. A chain ends at a missing
    successor or a cycle. Pointer jumping doubles the distance covered in each iteration, so a chain
    of a million pages takes twenty iterations and is never collected on one machine.
    """
    state = materialize(
        links.selectExpr(
            "node", "successor", "successor AS ahead", "IF(is_start, 0, NULL) AS step"
        )
    )
    stride = 1
    while not state.filter(f"step = {stride - 1} AND successor IS NOT NULL").isEmpty():
        reached_nodes = (
            state.filter("step IS NOT NULL AND ahead IS NOT NULL")
            .groupBy(F.expr("ahead AS node"))
            .agg(F.expr(f"min(step) + {stride} AS arrival"))
        )
        next_state = (
            lookup_join(
                state, state.selectExpr("node AS ahead", "ahead AS further"), ["ahead"]
            )
            .join(reached_nodes, "node", "left")
            .selectExpr(
                "node",
                "successor",
                "further AS ahead",
                "coalesce(step, arrival) AS step",
            )
        )
        state = replace_materialized(state, next_state)
        stride *= 2
    return state.filter("step IS NOT NULL").drop("ahead")


def _with_min_neighbour(edges: DataFrame, neighbours: DataFrame) -> DataFrame:
    min_neighbours = neighbours.groupBy("src").agg(
        F.expr("least(src, min(dst)) AS least")
    )
    return lookup_join(edges, min_neighbours, ["src"], "inner")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has no other incident edge."""
    endpoints = edges.selectExpr("posexplode(array(dst, src)) AS (points, node)")
    flags = endpoints.groupBy("node").agg(
        F.expr("max(points) = 1 AND count(*) > 1 AS tangled")
    )
    return flags.filter("tangled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node of its ``component``, omitting that root node itself.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge list never grows, and long paths need only O(log n) iterations.
    """
    oriented = edges.filter("src <> dst").selectExpr(
        "greatest(src, dst) AS src", "least(src, dst) AS dst"
    )
    oriented = materialize(oriented.distinct())
    while not _is_star_forest(oriented):
        reversed_edges = oriented.selectExpr("dst AS src", "src AS dst")
        large_stars = _with_min_neighbour(
            reversed_edges, symmetrize_edges(oriented)
        ).selectExpr("dst AS src", "least AS dst")
        small_stars = (
            _with_min_neighbour(large_stars, large_stars)
            .selectExpr("explode(array(src, dst)) AS src", "least AS dst")
            .filter("src <> dst")
        )
        oriented = replace_materialized(oriented, small_stars.distinct())
    return oriented.selectExpr("src AS node", "dst AS component")


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the ``nearest`` source and its distance in ``hops`` for each reachable ``node``.

    Edges are undirected, and ties go to the smallest source. This multi-source breadth-first search
    runs several hops per checkpoint and keeps only the most recent levels in its working set.
    """
    # Zero-length self-loops let one join per hop both retain visited nodes and expand the frontier.
    # A plan that read its input twice would double in size with every hop.
    arcs = symmetrize_edges(edges).selectExpr(
        "src", "stack(2, dst, 1, src, 0) AS (dst, length)"
    )
    with temporary_steps(edges.sparkSession) as keep_result:
        seeds = sources.selectExpr(
            "node AS src", "0 AS hops", "node AS nearest"
        ).distinct()
        checkpoint, distance = materialize(seeds), 0
        checkpoints = [checkpoint]
        with edges_by(materialize(arcs.distinct()), "src") as join_edges:
            while not checkpoint.filter(f"hops = {distance}").isEmpty():
                # In an undirected graph, visited neighbours are in the current or previous level.
                visited = checkpoint.filter(f"hops >= {distance - 1}")
                for level in range(distance, distance + _HOPS_PER_CHECKPOINT):
                    visited = (
                        join_edges(visited)
                        .filter(f"length = 0 OR hops = {level}")
                        .groupBy(F.expr("dst AS src"))
                        .agg(
                            F.expr(
                                "min(struct(hops + length AS hops, nearest)) AS best"
                            )
                        )
                        .select("src", "best.*")
                    )
                checkpoint = materialize(visited.filter(f"hops > {distance}"))
                distance += _HOPS_PER_CHECKPOINT
                checkpoints.append(checkpoint)
                if len(checkpoints) > _CHECKPOINTS_PER_COMPACTION:
                    checkpoints = [materialize(reduce(DataFrame.union, checkpoints))]
        return keep_result(
            reduce(DataFrame.union, checkpoints).withColumnRenamed("src", "node")
        )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Add each ``node``'s PageRank as ``rank``, using ``share`` as the normalized edge weight.

    Dangling nodes redistribute their rank uniformly, which naively requires a global sum between
    iterations. However, each iteration only adds a uniform term to every node and propagates the
    rest along the edges, so the result is a weighted sum of *walks*: the value at each node after
    propagating a unit value over 1, 2, ... edges. Walks need one shuffle per step and no global
    sums, and the weights follow from the constraint that ranks sum to one.
    """
    num_nodes = nodes.count()
    if num_nodes == 0 or iterations == 0:
        return nodes.withColumn("rank", F.lit(1 / max(num_nodes, 1)))

    # Explicit null filters on both endpoints keep the optimized edge plan identical in every step,
    # so all steps within a checkpoint reuse a single shuffle of the edges.
    edges = materialize(edges).filter("src IS NOT NULL AND dst IS NOT NULL")
    hot_keys = find_hot_keys(edges, ["src"])
    damped_sum = F.expr(f"sum(value * share) * {float(damping)}D AS value")
    checkpoints: list[DataFrame] = []
    pending: list[DataFrame] = []
    walk = nodes.selectExpr("node AS src", "1D AS value")
    for step in range(1, iterations + 1):
        walk = (
            salted_join(edges, walk, hot_keys)
            .groupBy(F.expr("dst AS src"))
            .agg(damped_sum)
        )
        pending.append(walk.withColumn("step", F.lit(step)))
        if len(pending) == _STEPS_PER_CHECKPOINT or step == iterations:
            checkpoints.append(materialize(reduce(DataFrame.union, pending)))
            walk = checkpoints[-1].filter(f"step = {step}").drop("step")
            pending = []
    walks = reduce(DataFrame.union, checkpoints)

    step_mass = dict(walks.groupBy("step").sum("value").collect())
    # weights[k] is the uniform term added k iterations ago.
    weights: list[float] = []
    for _ in range(iterations + 1):
        propagated = sum(
            weight * step_mass.get(lag, 0.0) for lag, weight in enumerate(weights, 1)
        )
        weights.insert(0, (1 - propagated) / num_nodes)
    contribs = walks.groupBy(F.expr("src AS node")).agg(
        F.sum(F.col("value") * F.get(F.lit(weights), "step")).alias("rank")
    )
    return nodes.join(contribs, "node", "left").withColumn(
        "rank", null_to_zero("rank") + weights[0]
    )
