"""Tests for spot signatures against a pure Python reference implementation."""

import re
from collections import defaultdict
from itertools import combinations

import pytest
import regex
from pyspark.sql import functions as F

from lacuna.llm import spot_signatures as matcher
from lacuna.llm.spot_signatures import (
    COMMON_WORDS,
    fingerprint,
    likeness,
    match_fingerprints,
    spot_signatures,
)
from lacuna.llm.tables import read_corpus_table
from tests.comparison import assert_rows_equal, to_multiset, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    reference_connected_components,
    apply_random_edits,
)


def reference_signatures(
    text: str | None, chain: int = 2, distance: int = 1
) -> frozenset:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    if not words:
        return frozenset([text] if text else [])
    content_words, anchors = [], []
    for word in words:
        if word in COMMON_WORDS:
            anchors.append((word, len(content_words)))
        else:
            content_words.append(word)
    anchors = (
        [("", pos) for pos in range(len(content_words))]
        if 32 * len(anchors) < len(words)
        else [("", 0), *anchors]
    )
    return frozenset(
        (anchor, *content_words[pos + distance - 1 : pos + chain * distance : distance])
        for anchor, pos in anchors
    )


def compute_similarities(spark, pairs, **options) -> list[float]:
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    scores_df = pairs_df.select(
        likeness(spot_signatures("a"), spot_signatures("b"), **options)
    )
    return [score for (score,) in scores_df.collect()]


@pytest.mark.parametrize("chain, distance", [(2, 1), (3, 2)])
def test_pairwise_signature_overlap_matches_reference(spark, chain, distance):
    texts = [
        *EDGE_CASE_TEXTS,
        "the of the",
        "the otter",
        *(apply_random_edits(generate_text(1, 80), seed, seed) for seed in range(12)),
    ]
    signatures_col = spot_signatures("text", chain=chain, distance=distance)
    actual = [
        set(signatures)
        for (signatures,) in documents(spark, enumerate(texts))
        .select(signatures_col)
        .collect()
    ]
    expected = [reference_signatures(text, chain, distance) for text in texts]
    assert [[len(a & b) for a in actual] for b in actual] == [
        [len(a & b) for a in expected] for b in expected
    ]


def test_similarity_tolerates_boilerplate_and_formatting_but_detects_appended_text(
    spark,
):
    article = generate_text(1, 300)
    long_text = generate_text(2, 40_000)
    menu = "Home | News | Sport | Weather | Login | Contact"
    pairs = [
        (article, article.upper().replace(",", ";")),
        (article, f"{menu}\n{article}\n{menu}"),
    ]
    reformatted, with_menu, unrelated, extended = compute_similarities(
        spark,
        [*pairs, (article, generate_text(3, 300)), (long_text, long_text + article)],
    )
    assert (
        reformatted == 1 and with_menu > 0.9 and unrelated < 0.02 and 0.9 < extended < 1
    )


def test_empty_texts_match_and_length_mismatches_are_pruned(spark):
    pairs = [
        (None, ""),
        ("", "otter"),
        ("?", "!"),
        (generate_text(1, 100), generate_text(1, 300)),
    ]
    assert compute_similarities(spark, pairs) == [
        1,
        0,
        0,
        pytest.approx(1 / 3, abs=0.1),
    ]
    assert compute_similarities(spark, pairs, threshold=0.5) == [1, 0, 0, 0]


@pytest.mark.parametrize("hubs", [0, 1])
def test_match_fingerprints_agrees_with_brute_force(spark, hubs):
    texts = [
        apply_random_edits(generate_text(size, size), seed, seed % 9)
        for size in (20, 45, 100, 230)
        for seed in range(20)
    ]
    texts += [generate_text(7, size) for size in range(1, 150, 3)] + EDGE_CASE_TEXTS
    ids_by_signatures = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_signatures[reference_signatures(text)].append(doc_id)
    scored_pairs = [
        (ids_by_signatures[a][0], ids_by_signatures[b][0], len(a & b) / len(a | b))
        for a, b in combinations(ids_by_signatures, 2)
    ]

    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    members_df, pairs_df = match_fingerprints(
        documents(spark, rows), threshold=0.75, hubs=hubs
    )
    expected_pairs = [pair for pair in scored_pairs if pair[2] >= 0.75]
    components = reference_connected_components(
        range(len(texts)), [pair[:2] for pair in expected_pairs]
    )
    assert_rows_equal(
        members_df,
        [
            (doc_id, ids[0], components[ids[0]])
            for ids in ids_by_signatures.values()
            for doc_id in ids
        ],
    )
    assert 0.75 in [score for *_, score in scored_pairs]
    if hubs:
        assert to_multiset(pairs_df) < to_multiset(expected_pairs)
    else:
        assert_rows_equal(pairs_df, expected_pairs)


def test_clusters_near_duplicates_with_linear_candidate_count(
    spark, monkeypatch, as_if_large
):
    candidate_counts = []

    def count_and_verify(candidates, *args, verify=matcher._verify):
        candidate_counts.append(candidates.count())
        assert not re.search(
            "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(candidates)
        )
        return verify(candidates, *args)

    monkeypatch.setattr(matcher, "_verify", count_and_verify)
    texts = [
        apply_random_edits(generate_text(1, 300), seed, 2) for seed in range(1_500)
    ]
    members_df, _ = match_fingerprints(
        documents(spark, [*enumerate(texts), (-1, generate_text(2, 300))])
    )
    assert_rows_equal(
        members_df.groupBy("component_id").count(), [(0, len(texts)), (-1, 1)]
    )
    assert len(texts) < sum(candidate_counts) <= 4 * len(texts)


def test_empty_input_yields_no_matches(spark):
    assert [df.collect() for df in match_fingerprints(documents(spark, []))] == [[], []]


def test_fingerprint_hex_encodes_signatures_without_udfs_or_shuffles(spark, sample_dir):
    signatures_df = read_corpus_table(spark, sample_dir, "documents").select(
        spot_signatures("text").alias("signatures")
    )
    fingerprints_df = signatures_df.select(
        "signatures", fingerprint(F.col("signatures"))
    )
    assert all(
        encoded == "".join(f"{signature % 2**64:016X}" for signature in signatures)
        for signatures, encoded in fingerprints_df.collect()
    )
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(fingerprints_df))
