"""Tests for language identification: held-out accuracy, rejection and degenerate input."""

import zlib

import pytest
from pyspark.sql import functions as F

from lacuna.llm.jobs import document_languages
from lacuna.llm.language import fit_language_identifier
from lacuna.llm.tables import read_corpus_table
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import (
    LANGUAGES,
    documents,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
)

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    rows = [
        (seed, generate_text(seed, 150, language), language)
        for seed, language in enumerate(list(LANGUAGES) * 20)
    ]
    invalid_rows = [
        (None, "no id", "xx"),
        (100, None, "yy"),
        (101, "no language", None),
        (102, "123", "zz"),
    ]
    return fit_language_identifier(
        documents(spark, rows + rows[:1] * 50 + invalid_rows, LABELLED_SCHEMA)
    )


def predict_languages(spark, identifier, texts, **options) -> list:
    predictions_df = documents(spark, enumerate(texts)).select(
        identifier.identify("text", **options)
    )
    return [prediction for (prediction,) in predictions_df.collect()]


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_dir, tmp_path
):
    true_labels = dict(read_stored_rows(sample_dir, "documents", "doc_id", "lang"))
    result_df = document_languages(spark, sample_dir)
    rows = result_df.collect()
    held_out = [row for row in rows if row.held_out]
    assert {row.doc_id for row in held_out} == {
        id_ for id_ in true_labels if zlib.crc32(str(id_).encode()) % 5 == 0
    }
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in rows) <= 0.01 * len(
        true_labels
    ) and "Exchange" not in get_physical_plan(result_df)

    masked_lang = F.when(
        F.col("doc_id").isin([row.doc_id for row in held_out]), "xx"
    ).otherwise(F.col("lang"))
    relabelled_df = read_corpus_table(spark, sample_dir, "documents").withColumn(
        "lang", masked_lang
    )
    relabelled_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(document_languages(spark, str(tmp_path)), rows)


def test_prediction_uses_full_text_and_ignores_case(spark, identifier):
    texts = [
        generate_text(1, 3_000, "en") + " " + generate_text(2, 30_000, "de"),
        generate_text(200, 40, "es").upper(),
    ]
    assert [
        (prediction.language, prediction.rejected)
        for prediction in predict_languages(spark, identifier, texts)
    ] == [
        ("de", False),
        ("es", False),
    ]


def test_low_margin_is_rejected_and_ties_resolve_to_first_language_code(
    spark, identifier
):
    mixed_text = generate_text(300, 2_000, "de") + " " + generate_text(301, 2_000, "es")
    monolingual, mixed, unknown = predict_languages(
        spark,
        identifier,
        [generate_text(302, 200), mixed_text, "выдра живёт в реке"],
        min_margin=0.05,
    )
    assert not monolingual.rejected and monolingual.score > 0.95 and mixed.rejected
    assert unknown == ("de", pytest.approx(1 / 3), 0, True)


def test_only_texts_without_letters_are_undetermined(spark, identifier):
    texts = [text for _, text in make_edge_case_rows()]
    for text, prediction in zip(
        texts, predict_languages(spark, identifier, texts), strict=True
    ):
        if any(map(str.isalpha, text or "")):
            assert prediction.language in LANGUAGES and 0 < prediction.score <= 1
        else:
            assert prediction == ("und", 0, 0, True)


def test_margin_rejection_is_skipped_with_fewer_than_two_languages(spark):
    monolingual_model, empty_model = (
        fit_language_identifier(documents(spark, rows, LABELLED_SCHEMA))
        for rows in ([(1, "otter", "en")], [])
    )
    assert predict_languages(spark, monolingual_model, ["выдра"]) == [
        ("en", 1, 1, False)
    ]
    assert predict_languages(spark, empty_model, ["otter", None]) == [
        ("und", 0, 0, False),
        ("und", 0, 0, True),
    ]
    assert predict_languages(spark, monolingual_model, []) == []
