"""Connected components by randomised contraction.

Each node picks the nearby node with the smallest hash as its representative. Nodes sharing one are merged,
and this repeats until no edges remain. The graph shrinks by a constant fraction per iteration, regardless
of its topology (Bögeholz, Brand and Todor, "In-database Connected Component Analysis", 2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lacuna.operators.skew import HotKeys, find_hot_keys, salted_join
from lacuna.workspace import materialize

# Search radius in hops. Reaching past a hub lets all its neighbours converge at once, which saves most iterations.
HOPS = 4


def to_undirected_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate ``source, target`` edges, dropping self-loops and putting the smaller node first."""
    non_loop_edges = edges.filter(F.col("source") != F.col("target"))
    endpoints = [
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    ]
    return non_loop_edges.select(*endpoints).distinct()


def neighbours(edges: DataFrame) -> DataFrame:
    """Return ``node, neighbour`` rows for both directions of every edge."""
    return edges.select(
        F.stack(F.lit(2), "source", "target", "target", "source").alias(
            "node", "neighbour"
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node, given the materialized output of ``to_undirected_edges``.

    Each component is identified by the id of one of its nodes.
    """
    levels = []
    while not levels or not edges.isEmpty():
        hot_keys = find_hot_keys(neighbours(edges), ["node"])
        representatives = materialize(
            _find_local_representatives(neighbours(edges), hot_keys, seed=len(levels))
        )
        for endpoint in ("source", "target"):
            edges = _relabel_nodes(edges, endpoint, representatives, hot_keys)
        edges = materialize(to_undirected_edges(edges))
        levels.append(representatives)
    components = levels.pop()
    for representatives in reversed(levels):
        components = _relabel_nodes(representatives, "component", components)
    return components


def _find_local_representatives(
    adjacency: DataFrame, hot_keys: HotKeys, seed: int
) -> DataFrame:
    """Return ``node, component``, mapping each node to the node with the smallest hash within ``HOPS`` hops."""

    def hash_key(node: str) -> Column:
        return F.struct(
            F.xxhash64(node, F.lit(seed)).alias("hash"), F.col(node).alias("id")
        )

    min_keys = adjacency.groupBy("node").agg(
        F.least(hash_key("node"), F.min(hash_key("neighbour"))).alias("lot")
    )
    for _ in range(HOPS - 1):
        propagated = salted_join(adjacency, min_keys, ["node"], hot=hot_keys)
        min_keys = propagated.groupBy(F.col("neighbour").alias("node")).agg(
            F.min("lot").alias("lot")
        )
    return min_keys.select("node", F.col("lot.id").alias("component"))


def _relabel_nodes(
    df: DataFrame,
    column: str,
    representatives: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Replace the node ids in ``column`` with their representatives, leaving unmatched nodes unchanged."""
    joined = salted_join(
        df, representatives.toDF(column, "_leader"), [column], "left", hot=hot_keys
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).select(*df.columns)
