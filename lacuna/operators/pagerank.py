"""PageRank with a fixed number of iterations.

In each iteration a node propagates its damped weight along its edges, and the remaining weight is
redistributed uniformly over all nodes. A direct implementation needs a global sum, and therefore a
materialized table, per iteration. However, the result is a linear combination of random walks: weight
redistributed k iterations ago has since moved k steps. The walks are therefore computed first, as one
chain of joins that drops a node once no walk reaches it, and then combined in a single aggregation.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.operators.reshaping import union_by_name
from lacuna.operators.skew import HotKeys, find_hot_keys, salted_join
from lacuna.workspace import materialize

# Steps per materialized batch. They share one shuffle of the edges, and executor loss recomputes at most one batch.
STEPS_PER_TABLE = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return ``node, weight`` for every endpoint of the distinct ``source, target`` edges. Weights sum to 1."""
    edges = materialize(edges)
    endpoints = edges.select(
        F.stack(F.lit(2), "source", F.lit(1), "target", F.lit(0)).alias(
            "node", "outgoing"
        )
    )
    out_degrees = materialize(
        endpoints.groupBy("node").agg(F.sum("outgoing").alias("degree"))
    )
    out_edges = edges.withColumnRenamed("source", "node")
    hot_keys = find_hot_keys(out_edges, ["node"])
    transitions = materialize(
        salted_join(out_edges, out_degrees, ["node"], hot=hot_keys)
    )

    walks = _compute_walk_masses(
        out_degrees.select("node"), transitions, hot_keys, iterations
    )
    mass_by_step = dict(walks.groupBy("steps").agg(F.sum("mass")).collect())
    coefficient = F.get(
        F.lit(_compute_walk_coefficients(mass_by_step, iterations, damping)),
        F.col("steps"),
    )
    return walks.groupBy("node").agg(F.sum(coefficient * F.col("mass")).alias("weight"))


def _compute_walk_masses(
    nodes: DataFrame, transitions: DataFrame, hot_keys: HotKeys, max_steps: int
) -> DataFrame:
    """Return ``node, mass, steps`` after 0 to ``max_steps`` steps, starting with a mass of 1 on every node."""
    masses = nodes.withColumn("mass", F.lit(1.0))
    batches = [masses.withColumn("steps", F.lit(0))]
    for completed_steps in range(0, max_steps, STEPS_PER_TABLE):
        if completed_steps:
            transitions = materialize(
                salted_join(transitions, masses, ["node"], "left_semi", hot=hot_keys)
            )
        # The planner would infer this filter only where a step feeds the next, and so compute that step twice.
        transitions = transitions.filter(F.col("target").isNotNull())
        pending = []
        for steps in range(
            completed_steps + 1, min(completed_steps + STEPS_PER_TABLE, max_steps) + 1
        ):
            contributions = salted_join(
                transitions, masses, ["node"], hot=hot_keys
            ).groupBy(F.col("target").alias("node"))
            masses = contributions.agg(
                F.sum(F.col("mass") / F.col("degree")).alias("mass")
            )
            pending.append(masses.withColumn("steps", F.lit(steps)))
        batches.append(materialize(union_by_name(*pending)))
        masses = batches[-1].filter(F.col("steps") == steps).drop("steps")
    return union_by_name(*batches)


def _compute_walk_coefficients(
    mass_by_step: Mapping[int, float], iterations: int, damping: float
) -> list[float]:
    """Compute the coefficient of each k-step walk in the final weights, given each walk's total mass."""
    num_nodes = mass_by_step.get(0, 1.0)
    coefficients = [1 / num_nodes]
    for _ in range(iterations):
        damped = [damping * coefficient for coefficient in coefficients]
        propagated_mass = sum(
            coefficient * mass_by_step.get(steps, 0.0)
            for steps, coefficient in enumerate(damped, start=1)
        )
        coefficients = [(1 - propagated_mass) / num_nodes, *damped]
    return coefficients
