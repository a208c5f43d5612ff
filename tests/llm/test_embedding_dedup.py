"""Tests for embedding deduplication, using all-pairs cosine similarity as the reference."""

import math
import re

import numpy as np
from pyspark.sql import functions as F

from lacuna.llm import embedding_dedup
from lacuna.llm.embedding_dedup import cluster_embeddings
from lacuna.llm.jobs import similar_embeddings
from lacuna.llm.quantizer import fit_quantizer
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import documents, reference_connected_components, read_stored_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def sample_vectors_at_cosine(
    vectors: np.ndarray, cosines: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, sample a random unit vector with the given cosine similarity to it."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * (noise * vectors).sum(axis=1, keepdims=True)
    )
    return vectors * cosines[:, None] + orthogonal * np.sqrt(1 - cosines**2)[:, None]


def make_adversarial_rows(crowd: int) -> list[tuple]:
    """Build pairs near the threshold with varied norms, exact duplicates, and a dense cluster of ``crowd`` vectors."""
    rng = np.random.default_rng(0)
    originals = normalize_vectors(rng.standard_normal((900, 50)))
    near_duplicates = sample_vectors_at_cosine(
        originals, rng.uniform(0.9795, 0.982, 900), rng
    )
    dense_cluster = sample_vectors_at_cosine(
        originals[[0] * crowd], rng.uniform(0.975, 0.999, crowd), rng
    )
    vectors = np.vstack(
        [
            originals,
            near_duplicates * rng.uniform(0.1, 9, (900, 1)),
            originals[:60],
            dense_cluster,
        ]
    )
    return [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in enumerate(vectors)
    ]


def brute_force_dedup(rows, threshold: float = 0.98) -> list[tuple]:
    ids, vectors, labels = map(np.array, zip(*rows))
    adjacency = (
        (normalize_vectors(vectors) @ normalize_vectors(vectors).T >= threshold)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    components = reference_connected_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (id_, n, components[id_], components[id_] == id_)
        for id_, n in zip(ids.tolist(), adjacency.sum(axis=1))
    ]


def test_exhaustive_probing_matches_brute_force_across_tiles(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 150)
    rows = make_adversarial_rows(crowd=900)
    clusters_df = cluster_embeddings(
        documents(spark, rows, VECTORS_SCHEMA), probe_sigmas=math.inf, max_sample=400
    )
    assert_rows_equal(clusters_df, brute_force_dedup(rows))


def test_default_probing_has_high_recall_and_no_false_positives_near_threshold(spark):
    rows = make_adversarial_rows(crowd=0)
    actual = dict(
        cluster_embeddings(documents(spark, rows, VECTORS_SCHEMA))
        .select("vec_id", "n_links")
        .collect()
    )
    expected = {vec_id: n_links for vec_id, n_links, *_ in brute_force_dedup(rows)}
    assert all(actual[vec_id] <= n_links for vec_id, n_links in expected.items())
    assert sum(actual.values()) >= 0.995 * sum(expected.values())


def test_dense_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng, pair_counts = np.random.default_rng(2), []
    random_vectors = normalize_vectors(rng.standard_normal((2_000, 50)))
    dense_cluster = sample_vectors_at_cosine(
        random_vectors[[0] * 1_000], rng.uniform(0.997, 1, 1_000), rng
    )

    def spy_link_tiles(tiles_df, compare, original=embedding_dedup.link_tiles):
        counts_df = (
            tiles_df.filter("id >= 2000")
            .groupBy("tile")
            .agg(F.count_if("is_probe") * F.count("codes"))
        )
        pair_counts.extend(n_pairs for _, n_pairs in counts_df.collect())
        return original(tiles_df, compare)

    monkeypatch.setattr(embedding_dedup, "link_tiles", spy_link_tiles)
    rows = [
        (vec_id, vector.tolist(), 1)
        for vec_id, vector in enumerate([*random_vectors, *dense_cluster])
    ]
    linked_df = cluster_embeddings(documents(spark, rows, VECTORS_SCHEMA)).filter(
        "n_links > 0"
    )
    assert_rows_equal(
        linked_df,
        [(vec_id, 1_000, 0, vec_id == 0) for vec_id in [0, *range(2_000, 3_000)]],
    )
    assert sum(pair_counts) == 0


def test_index_input_is_deduplicated_without_shuffling_vectors(
    spark, monkeypatch, as_if_large
):
    index_inputs = []

    def spy_build_index(vectors_df, *args, original=embedding_dedup._build_index):
        index_inputs.append(vectors_df)
        return original(vectors_df, *args)

    monkeypatch.setattr(embedding_dedup, "_build_index", spy_build_index)
    rows = [
        (1, [1.0, 2.0], 1),
        (2, [1.0, 2.0], 1),
        (3, [2.0, 1.0], 1),
        (3, [9.0, 1.0], 1),
        (4, [0.0, 0.0], 1),
    ]
    cluster_embeddings(documents(spark, rows, VECTORS_SCHEMA))
    assert_rows_equal(
        index_inputs[0].select("id", "embedding", "copies"),
        [(1, [1.0, 2.0], 2), (3, [2.0, 1.0], 1)],
    )
    assert not re.search(r"\bExchange", get_physical_plan(index_inputs[0]))


def test_quantizer_prunes_most_candidates_without_false_negatives():
    rng = np.random.default_rng(1)
    quantizer = fit_quantizer(
        normalize_vectors(rng.standard_normal((2_000, 64))), n_lists=1
    )
    members = normalize_vectors(rng.standard_normal((300, 64)))
    queries = sample_vectors_at_cosine(members, np.full(300, 0.98), rng)
    _, codes, errors = quantizer.encode(quantizer.fit_width(members))
    candidates = quantizer.may_be_within(
        quantizer.fit_width(queries), 0, codes, errors, radius=0.2
    )
    assert candidates.diagonal().all() and candidates.mean() < 0.01


def test_invalid_vectors_are_not_linked_even_to_exact_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    singletons = [(vector, 1) for vector in invalid_vectors * 2] + [
        ([1.0, 2.0], None)
    ] * 2
    singletons += [([1.0, 2.0], 2), ([1.0, 2.0, 0.0], 1)]
    linked = [
        (1, [1.0, 2.0], 1),
        (1, [1.0, 2.0], 1),
        (2, [1e300, 2e300], 1),
        (3, [1e-300, 2e-300], 1),
        (3, [5.0], 4),
    ]
    rows = [
        *linked,
        (None, [1.0, 2.0], 1),
        *((vec_id, *row) for vec_id, row in enumerate(singletons, start=10)),
    ]
    expected = [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False)]
    expected += [
        (vec_id, 0, vec_id, True) for vec_id in range(10, 10 + len(singletons))
    ]
    assert_rows_equal(
        cluster_embeddings(documents(spark, rows, VECTORS_SCHEMA)), expected
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(documents(spark, [], VECTORS_SCHEMA)).collect() == []


def test_job_matches_brute_force_on_sample_at_low_threshold(spark, sample_dir):
    expected = brute_force_dedup(
        read_stored_rows(sample_dir, "embeddings", "vec_id", "embedding", "label"), 0.35
    )
    assert_rows_equal(similar_embeddings(spark, sample_dir, threshold=0.35), expected)
    assert not all(is_representative for *_, is_representative in expected)
