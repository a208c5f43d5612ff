"""Tests for quality scoring: held-out accuracy, k-NN voting and degenerate input."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lacuna.llm.jobs import document_quality
from lacuna.llm.latent_semantics import fit_latent_space, count_terms
from lacuna.llm.quality import fit_quality_classifier, compute_knn_scores
from lacuna.llm.tables import read_corpus_table
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed: int, n_words: int = 100) -> str:
    """Generate deliberately corrupted text to use as a low-quality example."""
    return generate_text(seed, n_words).upper().replace(" ", "!! ")


def scores(spark, classifier, texts) -> list[float]:
    return [
        score
        for (score,) in documents(spark, enumerate(texts))
        .select(classifier.score("text"))
        .collect()
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        (seed, generate_text(seed, 100) if seed % 2 else generate_corrupted_text(seed))
        for seed in range(100, 200)
    ]
    labels = [(doc_id, doc_id % 2) for doc_id, _ in rows] + [
        (None, 1),
        (5, None),
        (6, 7),
        (999, 0),
        (-(2**60), 1),
    ]
    return fit_quality_classifier(
        documents(spark, rows * 2 + make_edge_case_rows()),
        documents(spark, labels * 2, LABELS_SCHEMA),
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    result_df = document_quality(spark, sample_dir)
    rows = result_df.collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert sum(is_correct) >= 0.95 * len(is_correct) > 0
    assert "Exchange" not in get_physical_plan(result_df)

    is_held_out = (
        F.col("doc_id").isin([row.doc_id for row in rows if row.held_out]).cast("int")
    )
    flipped_df = read_corpus_table(spark, sample_dir, "labels").withColumn(
        "quality", F.abs(F.col("quality") - is_held_out)
    )
    flipped_df.write.parquet(str(tmp_path / "labels.parquet"))
    read_corpus_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_rows_equal(document_quality(spark, str(tmp_path)), rows)


def test_knn_weights_by_similarity_includes_ties_and_ignores_negative_similarities():
    quality = np.array([1.0, 0.0, 0.0, 0.0])
    similarities = np.array(
        [
            [0.9, 0.3, 0.2, 0.1],
            [0.6, 0.2, 0.2, 0.1],
            [0.1, -0.2, -0.3, -0.4],
            [-1, 0, -1, -1],
        ]
    )
    assert compute_knn_scores(similarities, quality, 2) == pytest.approx(
        [0.75, 0.6, 1, 0.25]
    )


def test_batched_scores_match_per_document_knn_search(spark):
    train_texts = [generate_text(seed, 20) for seed in range(40)]
    test_texts = [generate_text(seed, 20) for seed in range(40, 940)]
    train_labels = [seed % 2 for seed in range(40)]
    train_dfs = documents(spark, enumerate(train_texts)), documents(
        spark, enumerate(train_labels), LABELS_SCHEMA
    )
    latent_space = fit_latent_space([count_terms(pa.array(train_texts))], 8)
    train_vectors = latent_space.vectors(count_terms(pa.array(train_texts)))
    expected = []
    for text in test_texts:
        (vector,) = latent_space.vectors(count_terms(pa.array([text])))
        weights, labels = zip(*sorted(zip(train_vectors @ vector, train_labels))[-3:])
        expected.append(np.average(labels, weights=weights))
    model = fit_quality_classifier(*train_dfs, dimensions=8, neighbours=3)
    assert scores(spark, model, test_texts) == pytest.approx(expected, abs=1e-5)


def test_mostly_corrupted_text_scores_low_despite_clean_prefix(spark, classifier):
    clean_score, corrupted_score = scores(
        spark,
        classifier,
        [
            generate_text(1, 5_000),
            generate_text(1, 5_000) + generate_corrupted_text(2, 50_000),
        ],
    )
    assert corrupted_score < 0.5 <= clean_score


def test_blank_texts_score_zero_and_identical_texts_score_equally(spark, classifier):
    texts = [text for _, text in make_edge_case_rows()]
    actual = scores(spark, classifier, texts * 2)
    assert actual[: len(texts)] == actual[len(texts) :] and all(
        0 <= score <= 1 for score in actual
    )
    assert actual[:4] == [0] * 4 and scores(spark, classifier, []) == []


def test_score_is_neutral_without_labels_and_max_labelled_is_respected(spark):
    df = documents(spark, [(1, generate_text(1, 50)), (2, generate_corrupted_text(2))])
    assert scores(
        spark,
        fit_quality_classifier(df, documents(spark, [], LABELS_SCHEMA)),
        ["x", " ", None],
    ) == [0.5, 0, 0]
    single_example_model = fit_quality_classifier(
        df, documents(spark, [(1, 1), (2, 0)], LABELS_SCHEMA), max_labelled=1
    )
    assert scores(
        spark, single_example_model, [generate_text(1, 50), generate_corrupted_text(2)]
    ) in ([0, 0], [1, 1])
