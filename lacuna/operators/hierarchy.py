"""Traverse hierarchies of any depth, with support for multiple parents and cycles.

``edges`` has the columns ``source, target`` and points from child to parent.

Each iteration doubles the distance covered and writes about one row per node, so a chain of n edges costs
O(n log n) rows. Most nodes have one parent and need only these jump pointers. Ancestors are enumerated
only for each *fork* (a node with multiple parents) and for one node of each fork-free cycle.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.operators.reshaping import union_by_name
from lacuna.operators.skew import salted_join
from lacuna.session import run_concurrently
from lacuna.workspace import materialize

# Path doubling finds a walk once per midpoint, so it is only worthwhile up to this many walks per edge.
MAX_DOUBLING_WIDTH = 8


class _Ancestry(NamedTuple):
    """A hierarchy split into single-parent trees, each rooted at a *top*: a parentless node, fork or cycle node.

    ``tops`` has ``node, top, steps_up`` for single-parent nodes; ``steps_up`` is null if the tree root is
    on a fork-free cycle. ``jumps[k]`` has ``node, above`` for the ancestor 2 ** k steps up within a tree.
    ``paths`` has ``top, node, steps`` for all ancestors of the tree roots.
    """

    tops: DataFrame
    jumps: list[DataFrame]
    paths: DataFrame

    def on_loops(self) -> DataFrame:
        """Return the ``paths``, with ``steps_up``, to cycle nodes: those reachable from their own tree root."""
        rooted_paths = self.paths.join(
            self.tops.withColumnRenamed("top", "own_top"), "node", "left"
        )
        rooted_paths = rooted_paths.withColumn(
            "steps_up", F.when(F.isnull("own_top"), 0).otherwise(F.col("steps_up"))
        )
        return rooted_paths.filter(F.col("top") == F.coalesce("own_top", "node")).drop(
            "own_top"
        )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source, target, steps`` for every node reachable from a source, including itself at 0 steps.

    This enumerates all pairs and is intended for small graphs, such as the language fallback graph.
    """
    paths = _extend_paths(edges, edges).filter(F.col("source") != F.col("target"))
    return paths.union(edges.select("source", "source", F.lit(0)).distinct())


def find_cycles(edges: DataFrame) -> DataFrame:
    """Return ``node, loop_id, steps`` for every node on a cycle.

    ``steps`` is the length of the shortest cycle through the node. ``loop_id`` is the smallest
    node id in its strongly connected component.
    """
    ancestry = _build_ancestry(materialize(_filter_non_leaf_edges(edges.distinct())))
    cycle_nodes = materialize(ancestry.on_loops())
    root_stats = cycle_nodes.groupBy("top").agg(
        F.min("node").alias("smallest"), F.max("steps").alias("circuit")
    )
    root_paths = ancestry.paths.join(
        root_stats.select(F.col("top").alias("node"), "smallest"), "node"
    )
    mutual_paths = root_paths.join(
        ancestry.paths.toDF("node", "top", "steps"), ["top", "node"], "left_semi"
    )
    components = root_stats.join(
        mutual_paths.groupBy("top").agg(F.min("smallest").alias("loop_id")), "top"
    )
    cycle_length = F.coalesce(F.col("steps") + F.col("steps_up"), "circuit")
    return salted_join(cycle_nodes, components, ["top"]).select(
        "node", "loop_id", cycle_length.alias("steps")
    )


def sum_over_descendants(weights: DataFrame, edges: DataFrame) -> DataFrame:
    """Sum the value columns of ``weights`` over each ``node`` and all of its descendants.

    Each node is counted once, even with cycles or multiple paths. Sums propagate up each tree by
    pointer jumping; above its root, the whole tree contributes a single total.
    """
    ancestry = _build_ancestry(materialize(edges.distinct()))

    def sum_by_node(df: DataFrame, node: Column) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in weights.columns if name != "node"]
        return df.withColumn("node", node).groupBy("node").agg(*sums)

    subtree_totals = weights
    for jumps in ancestry.jumps:
        node_and_ancestor = F.explode(F.array_compact(F.array("node", "above")))
        subtree_totals = sum_by_node(
            subtree_totals.join(jumps, "node", "left"), node_and_ancestor
        )
    tree_totals = sum_by_node(
        weights.join(ancestry.tops, "node", "left"), F.coalesce("top", "node")
    )
    propagated_totals = ancestry.paths.join(
        tree_totals.withColumnRenamed("node", "top"), "top"
    ).select(*weights.columns)
    # Avoid double counting: a cycle node already receives its whole tree's total, including its own subtree.
    acyclic_totals = subtree_totals.join(ancestry.on_loops(), "node", "left_anti")
    return sum_by_node(acyclic_totals.unionByName(propagated_totals), F.col("node"))


def find_nearest_marked_ancestor(edges: DataFrame, marked: DataFrame) -> DataFrame:
    """Return ``source, steps`` and the ``marked`` row of each unmarked node's nearest marked ancestor.

    ``marked`` has one row per node, keyed by a first column named ``ancestor``. The smallest id breaks ties.
    The search runs downward from the marked nodes, keeping only the first one to reach each descendant.
    """
    reversed_edges = edges.distinct().select(
        F.col("target").alias("source"), F.col("source").alias("target")
    )
    reversed_edges = materialize(
        reversed_edges.join(
            marked.select(F.col("ancestor").alias("target")), "target", "left_anti"
        )
    )
    seed_edges = reversed_edges.join(
        marked.select(F.col("ancestor").alias("source")), "source", "left_semi"
    )
    nearest = _extend_paths(seed_edges, reversed_edges, nearest_only=True).toDF(
        "ancestor", "source", "steps"
    )
    return salted_join(nearest, marked, ["ancestor"])


def _filter_non_leaf_edges(edges: DataFrame) -> DataFrame:
    """Keep edges whose source has children, since a leaf cannot be an intermediate node on a path."""
    return edges.join(
        edges.select(F.col("target").alias("source")).distinct(), "source", "left_semi"
    )


def _build_ancestry(edges: DataFrame) -> _Ancestry:
    """Decompose materialized, distinct edges into trees and find the ancestors of their roots."""
    forks = edges.groupBy("source").count().filter(F.col("count") > 1)
    single_parent_edges = edges.join(forks, "source", "left_anti")
    non_leaf_edges = _filter_non_leaf_edges(edges)

    def find_ancestors(sources: DataFrame) -> DataFrame:
        return _extend_paths(
            edges.join(sources, "source", "left_semi"), non_leaf_edges
        ).toDF("top", "node", "steps")

    def build_forest() -> _Ancestry:
        roots, jumps = _find_tree_roots(single_parent_edges)
        cycle_roots = roots.filter(F.col("node") == F.col("top")).select(
            F.col("node").alias("source")
        )
        return _Ancestry(roots, jumps, find_ancestors(cycle_roots))

    forest, fork_paths = run_concurrently(
        edges.sparkSession, build_forest, lambda: find_ancestors(forks)
    )
    return forest._replace(paths=forest.paths.union(fork_paths))


def _find_tree_roots(
    single_parent_edges: DataFrame,
) -> tuple[DataFrame, list[DataFrame]]:
    """Compute ``tops`` and ``jumps`` for single-parent edges using pointer jumping.

    Each jump tracks the smallest node it visits. If two consecutive jumps have the same minimum,
    they have traversed a cycle, and that node becomes the tree root.
    """
    active = single_parent_edges.select(
        "source", "target", F.lit(1), "target", F.lit(False)
    )
    active = materialize(active.toDF("node", "above", "steps", "smallest", "at_top"))
    resolved = active.limit(0)
    jumps = [active.select("node", "above")]
    while not active.isEmpty():
        next_jumps = union_by_name(active, resolved).select(
            F.col("node").alias("above"), F.struct("*").alias("next")
        )
        at_root = F.isnull("next")
        found_cycle = ~F.col("next.at_top") & (
            F.col("smallest") == F.col("next.smallest")
        )
        doubled = active.join(next_jumps, "above", "left").select(
            "node",
            F.when(found_cycle, F.col("smallest"))
            .otherwise(F.coalesce("next.above", "above"))
            .alias("above"),
            F.when(at_root, F.col("steps"))
            .when(~found_cycle, F.col("steps") + F.col("next.steps"))
            .alias("steps"),
            F.least("smallest", "next.smallest").alias("smallest"),
            (at_root | found_cycle | F.col("next.at_top")).alias("at_top"),
        )
        doubled = materialize(doubled)
        jumps.append(
            doubled.filter(F.col("steps") == 2 ** len(jumps)).select("node", "above")
        )
        active = doubled.filter(~F.col("at_top"))
        resolved = resolved.union(doubled.filter("at_top"))
    return (
        resolved.select(
            "node", F.col("above").alias("top"), F.col("steps").alias("steps_up")
        ),
        jumps,
    )


def _extend_paths(
    seed_edges: DataFrame, edges: DataFrame, *, nearest_only: bool = False
) -> DataFrame:
    """Return ``source, target, steps`` for the shortest paths that start with a seed edge and follow ``edges``.

    With ``nearest_only``, keep only the shortest path per target, breaking ties by smallest source. Each
    iteration appends fixed-length walks to the frontier paths and to the walks themselves, doubling the next
    stride. Only those walks and the new paths are written. Both join sides are materialized, which lets
    adaptive execution split the skewed partition of a node that most paths pass through.
    """
    is_walk, steps = F.col("is_walk"), F.col("steps")

    def keep_shortest(df: DataFrame) -> DataFrame:
        if not nearest_only:
            return df.groupBy("source", "target", "is_walk").agg(
                F.min("steps").alias("steps")
            )
        grouped = df.groupBy("target", "is_walk", F.when(is_walk, F.col("source")))
        best = grouped.agg(F.min(F.struct("steps", "source")).alias("best"))
        return best.select("best.source", "target", "is_walk", "best.steps")

    initial = union_by_name(
        seed_edges.withColumn("is_walk", F.lit(False)),
        edges.withColumn("is_walk", F.lit(True)),
    )
    current = materialize(keep_shortest(initial.withColumn("steps", F.lit(1))))
    paths = current.filter(~is_walk)
    walks = current.filter(is_walk)
    depth = 1
    stride = 1
    walk_counts = []
    while True:
        num_walks, max_steps = current.agg(
            F.count_if(is_walk), F.max(F.when(~is_walk, steps))
        ).first()
        if max_steps != depth:
            return paths.select("source", "target", "steps")
        walk_counts.append(num_walks)
        should_double = max(walk_counts) <= MAX_DOUBLING_WIDTH * walk_counts[0]
        frontier = paths.filter(steps > depth - stride)
        prefixes = (
            frontier.union(walks) if should_double else frontier
        ).withColumnRenamed("target", "via")
        extended = prefixes.join(
            walks.select(F.col("source").alias("via"), "target"), "via"
        )
        extended = extended.select("source", "target", "is_walk", steps + stride)
        current = materialize(
            keep_shortest(paths.union(extended)).filter(is_walk | (steps > depth))
        )
        paths = paths.union(current.filter(~is_walk))
        depth = depth + stride
        if should_double:
            walks, stride = current.filter(is_walk), 2 * stride
