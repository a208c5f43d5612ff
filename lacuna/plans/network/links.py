"""Connected components and PageRank on the item link graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.components import (
    connected_components,
    neighbours,
    to_undirected_edges,
)
from lacuna.operators.labels import with_label_flag
from lacuna.operators.pagerank import pagerank
from lacuna.operators.patterns import item_links, property_edges
from lacuna.operators.skew import with_group_size
from lacuna.sources.tables import read_statements, read_terms
from lacuna.vocabulary import ENGLISH, P_DIFFERENT_FROM
from lacuna.workspace import materialize


def different_from_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster easily confused items into connected components of the undirected different-from graph.

    The cluster id is the smallest entity id in the component.
    """
    edges = materialize(
        to_undirected_edges(
            property_edges(read_statements(spark, data_dir), P_DIFFERENT_FROM)
        )
    )
    degrees = neighbours(edges).groupBy("node").agg(F.count("*").alias("neighbours"))
    nodes = materialize(connected_components(edges).join(degrees, "node"))
    clustered = with_group_size(
        nodes, ["component"], "cluster_size", F.min("node").alias("cluster_id")
    )
    return clustered.select(
        F.col("node").alias("entity"), "cluster_id", "cluster_size", "neighbours"
    )


def entity_link_weight(
    spark: SparkSession,
    data_dir: str,
    *,
    language: str = ENGLISH,
    iterations: int = 20,
    damping: float = 0.85
) -> DataFrame:
    """Compute each linked entity's PageRank and flag whether it has a label, to prioritize missing labels.

    An entity scores highly when high-scoring entities link to it. Duplicate edges and self-loops are
    ignored.
    """
    links = item_links(read_statements(spark, data_dir)).filter(
        F.col("entity") != F.col("target")
    )
    edges = links.select(F.col("entity").alias("source"), "target").distinct()
    weights = pagerank(edges, iterations, damping).withColumnRenamed("node", "entity")
    return with_label_flag(weights, read_terms(spark, data_dir), language)
