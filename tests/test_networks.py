"""Compare graph algorithms with pure Python references on graphs that break naive implementations."""

from collections import Counter, defaultdict
from math import log2
from random import Random

import pyarrow.parquet as pq
import pytest

from lacuna.operators import hierarchy
from lacuna.operators.components import connected_components, to_undirected_edges
from lacuna.operators.hierarchy import (
    find_cycles,
    find_nearest_marked_ancestor,
    shortest_paths,
    sum_over_descendants,
)
from lacuna.operators.pagerank import pagerank
from lacuna.plans.network.hierarchies import clade_completeness, nearest_named_ancestor
from lacuna.plans.network.links import entity_link_weight
from lacuna.vocabulary import P_PARENT_TAXON, TAXON
from lacuna.workspace import materialize
from tests.builders import Tables
from tests.comparison import assert_rows_equal, run_query

CHAIN = [(f"chain{i}", f"chain{i + 1}") for i in range(140)]
LOOP = [
    ("loop1", "loop2"),
    ("loop2", "loop3"),
    ("loop3", "loop1"),
    ("tail", "loop1"),
    ("self", "self"),
]
HUBS = [
    edge
    for leaf in range(20)
    for edge in [("fan", f"leaf{leaf}"), (f"leaf{leaf}", "sink")]
]


def generate_random_edges(
    seed: int, num_nodes: int = 30, max_edges: int = 40
) -> list[tuple[str, str]]:
    rng = Random(seed)
    return sorted(
        {
            (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
            for _ in range(max_edges)
        }
    )


def create_edges_df(spark, edges):
    return materialize(spark.createDataFrame(edges, "source string, target string"))


def reference_distances(start: str, edges) -> dict[str, int]:
    distances, frontier, depth = {}, {start}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            target for source, target in edges if source in frontier
        } - distances.keys(), depth + 1
    return distances


def reference_pagerank(edges, iterations: int, damping: float) -> dict[str, float]:
    nodes = {node for edge in edges for node in edge}
    out_degrees = Counter(source for source, _ in edges)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(ranks[node] for node in nodes - out_degrees.keys())
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target in edges:
            contributions[target] += ranks[source] / out_degrees[source]
        ranks = {
            node: (1 - damping) / len(nodes) + damping * contributions[node]
            for node in nodes
        }
    return ranks


@pytest.mark.parametrize(
    "edges",
    [
        CHAIN + LOOP + HUBS + generate_random_edges(1),
        LOOP + generate_random_edges(1, 80, 400),
    ],
    ids=["deep", "dense"],
)
def test_shortest_paths_match_bfs(spark, edges):
    sources = {source for source, _ in edges}
    expected = [
        (source, *target_and_distance)
        for source in sources
        for target_and_distance in reference_distances(source, edges).items()
    ]
    assert_rows_equal(shortest_paths(create_edges_df(spark, edges + LOOP)), expected)


# Simple cycles of several lengths with long incoming chains, a cycle with a branch, and sparse and dense random graphs.
CYCLIC_GRAPH_EDGES = [
    *LOOP,
    *HUBS,
    *(
        (f"ring{size}-{i}", f"ring{size}-{(i + 1) % size}")
        for size in (2, 4, 7, 8)
        for i in range(size)
    ),
    *((f"a{i}", f"a{i + 1}") for i in range(11)),
    *[
        ("a11", "ring4-2"),
        ("z", "a3"),
        ("z", "a9"),
        ("ring7-3", "a5"),
        ("leaf3", "ring8-5"),
    ],
    *generate_random_edges(4),
    *(
        (f"d{source}", f"d{target}")
        for source, target in generate_random_edges(5, 40, 200)
    ),
]


def test_descendant_sums_count_each_node_once_per_ancestor(spark):
    weights = {
        node: i
        for i, node in enumerate(
            sorted({node for edge in CYCLIC_GRAPH_EDGES for node in edge})
        )
    }
    expected = Counter()
    for node, weight in weights.items():
        expected.update(
            dict.fromkeys(reference_distances(node, CYCLIC_GRAPH_EDGES), weight)
        )
    weights_df = spark.createDataFrame(
        list(weights.items()), "node string, weight long"
    )
    assert_rows_equal(
        sum_over_descendants(
            weights_df, create_edges_df(spark, CYCLIC_GRAPH_EDGES * 2)
        ),
        expected.items(),
    )


def test_find_cycles_returns_min_node_id_and_shortest_cycle_length_per_node(spark):
    distances = {
        node: reference_distances(node, CYCLIC_GRAPH_EDGES)
        for edge in CYCLIC_GRAPH_EDGES
        for node in edge
    }
    expected = [
        (
            node,
            min(other for other in distances[node] if node in distances[other]),
            1 + min(return_distances),
        )
        for node in distances
        if (
            return_distances := [
                distances[parent][node]
                for child, parent in CYCLIC_GRAPH_EDGES
                if child == node and node in distances[parent]
            ]
        )
    ]
    assert_rows_equal(find_cycles(create_edges_df(spark, CYCLIC_GRAPH_EDGES)), expected)


def test_nearest_marked_ancestor_matches_bfs(spark):
    marked_nodes = ["ring4-0", "ring8-1", "sink", "n3", "n11", "dn5", "dn6"]
    expected = []
    for node in {source for source, _ in CYCLIC_GRAPH_EDGES} - set(marked_nodes):
        if candidates := [
            (distance, ancestor)
            for ancestor, distance in reference_distances(
                node, CYCLIC_GRAPH_EDGES
            ).items()
            if ancestor in marked_nodes
        ]:
            expected.append((node, *min(candidates)))
    nearest_df = find_nearest_marked_ancestor(
        create_edges_df(spark, CYCLIC_GRAPH_EDGES),
        spark.createDataFrame(zip(marked_nodes), "ancestor string"),
    )
    assert_rows_equal(nearest_df.select("source", "steps", "ancestor"), expected)


def test_long_chain_or_cycle_materializes_about_n_log_n_rows(spark, monkeypatch):
    n, materialized_dfs = 5_000, []

    def materialize_and_track(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    def assert_result_and_write_bound(result_df, expected):
        assert_rows_equal(result_df, expected)
        written_row_count = sum(
            pq.read_metadata(file).num_rows
            for df in materialized_dfs
            for file in df.inputFiles()
        )
        # Allow for two pointer-doubling runs, each writing a few tables in addition to its iterations.
        assert written_row_count < 2 * n * (log2(n) + 4)
        materialized_dfs.clear()

    monkeypatch.setattr(hierarchy, "materialize", materialize_and_track)
    nodes_df = spark.range(n)
    chain_df, cycle_df = (
        nodes_df.selectExpr("id AS source", f"(id + 1) % {modulus} AS target")
        for modulus in (2 * n, n)
    )
    sums_df = sum_over_descendants(
        nodes_df.selectExpr("id AS node", "1 AS weight"), chain_df
    )
    assert_result_and_write_bound(
        sums_df, [(node, min(node + 1, n)) for node in range(n + 1)]
    )
    nearest_df = find_nearest_marked_ancestor(
        chain_df, spark.range(n, n + 1).toDF("ancestor")
    )
    assert_result_and_write_bound(
        nearest_df, [(n, node, n - node) for node in range(n)]
    )
    assert_result_and_write_bound(
        find_cycles(cycle_df), [(node, 0, n) for node in range(n)]
    )


def test_connected_components_ignore_edge_direction(spark):
    edges = [
        (source, target)
        for source, target in CHAIN + LOOP + HUBS + generate_random_edges(2)
        if source != target
    ]
    undirected_edges = edges + [edge[::-1] for edge in edges]
    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        to_undirected_edges(create_edges_df(spark, edges))
    ).collect():
        nodes_by_component[component].append(node)
    assert sum(map(len, nodes_by_component.values())) == len(
        {source for source, _ in undirected_edges}
    )
    for component, nodes in nodes_by_component.items():
        assert sorted(nodes) == sorted(reference_distances(component, undirected_edges))


def test_pagerank_with_split_hub_matches_reference(spark, as_if_large):
    edges = LOOP + HUBS + generate_random_edges(3)
    ranks = dict(
        pagerank(create_edges_df(spark, edges), iterations=7, damping=0.6).collect()
    )
    assert ranks == pytest.approx(reference_pagerank(edges, 7, 0.6), rel=1e-12)


def test_link_weights_match_reference_pagerank_after_twenty_iterations(
    spark, awkward_dir
):
    links = run_query(
        awkward_dir,
        "SELECT DISTINCT entity, value FROM stated WHERE value_type = 'item'",
    )
    edges = [(source, target) for source, target in links if source != target]
    labelled_entities = {
        entity
        for (entity,) in run_query(awkward_dir, "SELECT entity FROM english_label")
    }
    rows = entity_link_weight(spark, awkward_dir).collect()
    assert {row.entity: row.weight for row in rows} == pytest.approx(
        reference_pagerank(edges, 20, 0.85), rel=1e-12
    )
    assert all(row.has_label is (row.entity in labelled_entities) for row in rows)


def test_empty_graph_returns_no_link_weights(spark, empty_dir):
    assert entity_link_weight(spark, empty_dir).collect() == []


@pytest.fixture(scope="module")
def tree_dir(tmp_path_factory) -> str:
    """Write a hierarchy with a diamond (Q1's two parents share a parent) and a cycle between Q6 and Q7."""
    tables = Tables()
    for entity, name in {
        "Q1": None,
        "Q2": "two",
        "Q4": "four",
        "Q5": None,
        "Q6": None,
        "Q7": None,
    }.items():
        tables.item(entity, TAXON, common_name=name)
    tables.item("Q10", "Q99", common_name="ten")
    for child, parent in [(1, 2), (1, 10), (2, 4), (10, 4), (5, 1), (6, 7), (7, 6)]:
        tables.statement(f"Q{child}", P_PARENT_TAXON, f"Q{parent}")
    return tables.write(tmp_path_factory.mktemp("tree"))


def test_descendant_counts_are_distinct_and_exclude_self(spark, tree_dir):
    descendant_counts = dict(
        clade_completeness(spark, tree_dir).select("ancestor", "descendants").collect()
    )
    assert descendant_counts == {"Q1": 1, "Q2": 2, "Q10": 2, "Q4": 3, "Q6": 1, "Q7": 1}


def test_nearest_named_ancestor_breaks_ties_by_lexicographic_id(spark, tree_dir):
    assert_rows_equal(
        nearest_named_ancestor(spark, tree_dir),
        [
            ("Q1", "Q10", 1, "ten"),
            ("Q5", "Q10", 2, "ten"),
            ("Q6", None, None, None),
            ("Q7", None, None, None),
        ],
    )
