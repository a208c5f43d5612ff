"""Tests for the Jaccard similarity join, using an all-pairs comparison as the reference."""

import hashlib
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F

from lacuna.llm import families
from lacuna.llm.jaccard_join import drop_near_duplicates, cluster_by_jaccard
from lacuna.llm.jobs import similar_documents
from lacuna.llm.linking import assign_tiles, find_spanning_forest
from lacuna.llm.shingles import Shingling
from lacuna.operators import skew
from tests.comparison import assert_rows_equal
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    reference_connected_components,
    read_stored_rows,
    apply_random_edits,
)


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_jaccard_components(rows, width: int, percent: int) -> list[tuple]:
    """Return the expected ``(doc_id, n_shingles, component_id, n_links)`` for each document."""
    sorted_rows = sorted(
        rows,
        key=lambda row: hashlib.sha256((row[1] or "").encode()).digest(),
        reverse=True,
    )
    sets = {
        doc_id: shingle_set(text, width)
        for doc_id, text in sorted_rows
        if doc_id is not None
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = reference_connected_components(sets, edges)
    return [
        (doc_id, len(shingles), components[doc_id], degrees[doc_id])
        for doc_id, shingles in sets.items()
    ]


def make_adversarial_rows() -> list[tuple]:
    """Build near duplicates across threshold and size-band limits, chains, tiny sets, shared text and edge cases."""
    rng, texts = Random(0), []
    for seed, n_words in enumerate([18, 34, 66, 130, 258]):
        texts += [
            apply_random_edits(
                generate_text(seed, n_words), edit_seed, edit_seed % (2 + n_words // 30)
            )
            for edit_seed in range(25)
        ]
    chain_words = generate_text(10, 400).split()
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 200, 3)]
    texts += [" ".join(chain_words[300:end]) for end in range(300, 345)]
    texts += [" ".join(rng.choices("abc", k=rng.randint(1, 60))) for _ in range(120)]
    texts += [
        f"{generate_text(20, 120)} {generate_text(seed, seed)}" for seed in range(40)
    ]
    texts += ["Same  WORDS\nhere", "same words here", "É", "é"] * 3 + [
        apply_random_edits(generate_text(99, 60_000), 1, 300)
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts, start=10),
        *make_edge_case_rows(),
        (7, "twice over"),
        (8, "one text"),
        (9, "another text"),
    ]


@pytest.mark.parametrize(
    "width, percent, count_links", [(3, 90, True), (5, 80, False), (2, 45, False)]
)
def test_clusters_match_brute_force_with_split_keys_and_many_tiles(
    spark, monkeypatch, width, percent, count_links
):
    monkeypatch.setattr(families, "BLOCK_BYTES", 12_000)
    monkeypatch.setattr(skew, "ROWS_PER_PART", 30)
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 150)
    options = {"width": width, "threshold": percent / 100, "count_links": count_links}
    clusters_df = cluster_by_jaccard(
        documents(spark, make_adversarial_rows()), **options
    )
    assert_rows_equal(
        clusters_df,
        [
            row[: len(clusters_df.columns)]
            for row in brute_force_jaccard_components(
                make_adversarial_rows(), width, percent
            )
        ],
    )


def test_job_matches_brute_force_on_sample(spark, sample_dir):
    expected = brute_force_jaccard_components(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 3, 90
    )
    assert_rows_equal(
        similar_documents(spark, sample_dir), [row[:3] for row in expected]
    )


@pytest.fixture
def pairs_verified(monkeypatch) -> list[int]:
    """Reduce the tile size and record the number of candidate pairs in each tile."""
    pair_counts = []

    def spy_link_tiles(tiles_df, compare, original=families.link_tiles):
        counts_df = tiles_df.groupBy("tile").agg(
            F.count_if("is_probe") * F.count_if(~F.col("is_probe"))
        )
        pair_counts.extend(n_pairs for _, n_pairs in counts_df.collect())
        return original(tiles_df, compare)

    monkeypatch.setattr(families, "link_tiles", spy_link_tiles)
    monkeypatch.setattr(families, "BLOCK_BYTES", 50_000)
    return pair_counts


def test_large_family_near_threshold_is_clustered_exactly_with_few_comparisons(
    spark, pairs_verified
):
    rows = [
        (seed, apply_random_edits(generate_text(1, 80), seed, seed % 4))
        for seed in range(350)
    ]
    rows += [
        (350 + seed, apply_random_edits(text, -seed - 1_000, 1))
        for seed, text in rows[:150]
    ]
    clusters_df = cluster_by_jaccard(documents(spark, rows), width=3, threshold=0.9)
    assert_rows_equal(
        clusters_df, [row[:3] for row in brute_force_jaccard_components(rows, 3, 90)]
    )
    assert sum(pairs_verified) < 0.05 * len(rows) ** 2


def test_probe_near_pivot_is_still_paired_with_matching_outlier(spark, monkeypatch):
    monkeypatch.setattr(families, "LARGE_FAMILY_BLOCKS", 0)
    words = [f"w{i}" for i in range(120)]
    pivot, probe, outlier = (" ".join(words[:size]) for size in (100, 104, 114))
    near_duplicates = [f"{pivot} own{i}" for i in range(100)]
    texts_df = spark.createDataFrame(
        list(enumerate([pivot, probe, outlier, *near_duplicates])),
        "id long, text string",
    )
    sets_df = texts_df.selectExpr(
        "named_struct('cost', 1L, 'id', 0L) AS family", "id", "1 AS weight"
    )
    probes_df, members_df = sets_df.filter("id IN (1, 2)"), sets_df.filter("id <> 1")
    probes_df, members_df = families._assign_branches(
        probes_df, members_df, texts_df, Shingling(1, Fraction(9, 10))
    )
    pairs = {
        frozenset([a.id, b.id])
        for a, b in product(probes_df.collect(), members_df.collect())
        if a.branch == b.branch
    }
    assert {1, 2} in pairs and {2, 3} not in pairs


def test_large_duplicate_groups_are_deduplicated_with_linear_comparisons(
    spark, pairs_verified
):
    shared_prefix = generate_text(1, 120)
    duplicate_text = generate_text(2, 120)
    rows = [(doc_id, f"{shared_prefix} tail{doc_id}") for doc_id in range(10, 3_010)]
    rows += [(doc_id, duplicate_text) for doc_id in range(4_000, 7_000)]
    edge_case_rows = [
        (1, None),
        (2, ""),
        (3, "repeated"),
        (None, duplicate_text),
        (None, duplicate_text),
    ]
    df = documents(spark, [*rows, *edge_case_rows, (3, "repeated")])
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text"),
        [rows[0], (4_000, duplicate_text), *edge_case_rows],
    )
    assert sum(pairs_verified) < 3_200


def test_empty_input_returns_no_clusters(spark):
    assert cluster_by_jaccard(documents(spark, [])).collect() == []


def test_similarity_threshold_is_inclusive():
    ten_words, nine_words, eight_words = (
        b" ".join(b"%d" % word for word in range(size)) for size in (10, 9, 8)
    )
    assert Shingling(1, Fraction(9, 10)).links(
        [nine_words, eight_words], [b"other", ten_words]
    ).tolist() == [[False, True], [False] * 2]


@given(st.sets(st.integers(0, 99), min_size=17, max_size=27))
def test_deletion_signatures_include_subset_changed_by_removing_one_word(words):
    shingling, words = Shingling(1, Fraction(9, 10)), [b"%d" % word for word in words]
    larger, smaller = (
        shingling.partitions(b" ".join(tokens))[-1] for tokens in (words, words[1:])
    )
    (changed_subset,) = smaller.subsets()[smaller.subsets() != larger.subsets()]
    assert changed_subset in larger.deletions()


@given(arrays(bool, st.tuples(st.integers(0, 8), st.integers(0, 8))))
def test_spanning_forest_is_sparse_and_preserves_components(adjacency):
    def find_components(rows, columns):
        return reference_connected_components(
            range(16), [(row, 8 + column) for row, column in zip(rows, columns)]
        )

    rows, columns = find_spanning_forest(adjacency)
    assert find_components(rows, columns) == find_components(
        *np.nonzero(adjacency)
    ) and len(rows) <= sum(adjacency.shape)


def test_each_same_key_pair_appears_in_exactly_one_bounded_tile(spark):
    df = spark.range(300).select(
        "id", (F.col("id") < 290).alias("key"), F.lit(1).alias("weight")
    )
    tiles = defaultdict(lambda: ([], []))
    for row in assign_tiles(df.filter("id >= 150"), df, ["key"], 40).collect():
        tiles[row.tile][row.is_probe].append(row.id)
    pairs = [
        (probe, member)
        for members, probes in tiles.values()
        for probe in probes
        for member in members
    ]
    assert_rows_equal(
        pairs,
        [(a, b) for a in range(150, 300) for b in range(300) if (a < 290) == (b < 290)],
    )
    assert max(len(block) for tile in tiles.values() for block in tile) < 60
