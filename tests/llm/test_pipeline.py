"""End-to-end tests for the corpus pipeline, using a synthetic corpus with a case for each processing rule."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    LANGUAGES,
    documents,
    library_ids,
    generate_text,
    apply_random_edits,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, rows, labels) -> str:
    df = documents(
        spark,
        [(*row, None, row[1] and len(row[1]) or None) for row in rows],
        DOCUMENTS_SCHEMA,
    )
    df.withColumn("odd.name", F.lit(1)).write.parquet(
        str(data_dir / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    return str(data_dir)


@pytest.fixture
def stage_results(monkeypatch) -> list:
    """Capture the output DataFrame of each pipeline stage."""
    results = []

    def spy_materialize(df, original=corpus_pipeline.materialize):
        results.append(original(df))
        return results[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", spy_materialize)
    return results


def test_each_stage_drops_only_expected_rows(spark, tmp_path, stage_results):
    clean = [
        (seed, generate_text(seed, 200, lang), lang)
        for seed, lang in enumerate(list(LANGUAGES) * 15)
    ]
    # The low-quality text is deliberately corrupted, and the password is a dummy test value.
    low_quality = [
        (seed, generate_text(seed, 200).upper().replace(" ", "!! "), "en")
        for seed in range(100, 115)
    ]
    secret_row = (400, f"{generate_text(400, 200)} password=correct.horse", "en")
    unknown_language = [
        (200, None, "en"),
        (201, "", None),
        (202, "12 34", "de"),
        (203, "выдра живёт в реке", None),
    ]
    duplicates = [
        (300, *clean[0][1:]),
        (301, apply_random_edits(clean[1][1], 0, 2), "de"),
        clean[2],
    ]
    edge_cases = [
        (None, generate_text(500, 200), "en"),
        (501, generate_text(501, 30_000), None),
    ]
    rows = [
        *clean,
        *low_quality,
        secret_row,
        *unknown_language,
        *duplicates,
        *edge_cases,
    ]
    labels = [(row[0], 1) for row in clean[:30]] + [
        (row[0], 0) for row in low_quality[:10]
    ]
    data_dir = write_corpus(spark, tmp_path, rows, labels)

    packed_df = corpus_pipeline.run(spark, data_dir)

    input_dtypes = spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    for stage_df, dropped_rows in zip(
        stage_results, [unknown_language, low_quality, duplicates, []]
    ):
        for row in dropped_rows:
            rows.remove(row)
        assert stage_df.dtypes == input_dtypes
        assert sorted(str(row.doc_id) for row in stage_df.collect()) == sorted(
            str(row[0]) for row in rows
        )
    texts = {doc_id: text for doc_id, text, _ in rows} | {
        400: f"{generate_text(400, 200)} password=[REDACTED]"
    }
    assert all(
        (row.text, row.n_chars) == (texts[row.doc_id], len(row.text))
        for row in stage_results[3].collect()
    )
    token_counts = dict(packed_df.groupBy("doc_id").sum("length").collect())
    assert token_counts == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in texts.items()
    }


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
