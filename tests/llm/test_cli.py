"""Tests for the corpus jobs' command-line interface."""

import runpy
import sys

from tests.llm.corpus import read_stored_rows


def test_cli_runs_corpus_job(spark, sample_dir, tmp_path, monkeypatch):
    output_path = str(tmp_path / "fingerprints")
    monkeypatch.setattr(
        sys,
        "argv",
        ["llm", "run", "document_fingerprints", sample_dir, "--save", output_path],
    )
    runpy.run_module("lacuna.llm", run_name="__main__")
    fingerprint_by_id = dict(spark.read.parquet(output_path).collect())
    fingerprint_by_text = {}
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        assert (
            fingerprint_by_text.setdefault(text, fingerprint_by_id[doc_id])
            == fingerprint_by_id[doc_id]
        )
    assert len(set(fingerprint_by_text.values())) > 0.95 * len(fingerprint_by_text)
