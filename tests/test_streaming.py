"""Tests that streaming jobs match batch results regardless of micro-batch boundaries, restarts and replays."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from lacuna.sources.tables import read_terms
from lacuna.sources.versioned import VersionedTable
from lacuna.specs import spec_sql
from lacuna.streaming.edits import stream_hourly_edit_counts, stream_latest_term_state
from lacuna.streaming.keywords import stream_qualified_keywords
from lacuna.streaming.profiles import read_current_sample, stream_taxon_profile_refresh
from lacuna.streaming.terms import (
    get_language_counts_table,
    get_rejected_terms_table,
    stream_language_coverage,
    stream_taxon_term_flags,
    stream_term_ingest,
)
from lacuna.vocabulary import TAXON
from tests.awkward import build_edge_case_tables
from tests.builders import Tables, append_rows
from tests.comparison import assert_matches_sql, assert_rows_equal, run_query

STREAMED_TABLES = {
    stream_term_ingest: ["entity_terms"],
    stream_taxon_term_flags: ["entity_terms"],
    stream_language_coverage: ["entity_terms"],
    stream_latest_term_state: ["term_edits"],
    stream_hourly_edit_counts: ["term_edits"],
    stream_taxon_profile_refresh: ["term_edits"],
    stream_qualified_keywords: ["entity_statements", "statement_qualifiers"],
}


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_replay_is_idempotent_after_crash_between_upsert_and_commit(
    spark, job, tmp_path, monkeypatch
):
    rows_by_table = build_edge_case_tables().rows
    data_dir = tmp_path / "data"
    for table in rows_by_table.keys() - STREAMED_TABLES[job]:
        append_rows(data_dir, table, rows_by_table[table])

    def append_and_run(*chunk_ids: int):
        for chunk_id in chunk_ids:
            for table in STREAMED_TABLES[job]:
                append_rows(data_dir, table, rows_by_table[table][chunk_id::3])
        return job(
            spark, str(data_dir), output_dir=str(tmp_path / "out"), batch_bytes=1
        )

    def upsert_and_crash(
        table, batch_df, version, original_upsert=VersionedTable.upsert
    ):
        original_upsert(table, batch_df, version)
        if version == 1:
            raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(VersionedTable, "upsert", upsert_and_crash)
        append_and_run(0, 1)

    assert_matches_sql(append_and_run(2), spec_sql(job), str(data_dir))


def test_joins_many_qualifiers_arriving_before_their_statement(
    spark, tmp_path, as_if_large
):
    def append_and_run(qualifier_values: range, num_statements: int):
        tables = Tables()
        for value in qualifier_values:
            tables.add("statement_qualifiers", "S1", "P642", f"Q{value}")
        for _ in range(num_statements):
            tables.add("entity_statements", "S1", "Q1", "P31", "Q5", "item", None, True)
        return stream_qualified_keywords(
            spark, tables.write(tmp_path / "data"), output_dir=str(tmp_path)
        )

    assert append_and_run(range(3_000), num_statements=0).collect() == []
    keywords_df = append_and_run(range(2_000, 5_000), num_statements=2)
    assert_rows_equal(
        keywords_df, [("S1", "Q1", f"P31=Q5[P642=Q{value}]") for value in range(5_000)]
    )


def test_reassigned_alias_rebuilds_only_old_and_new_entity_profiles(spark, tmp_path):
    tables = Tables()
    next_batch = Tables()
    job_dir = tmp_path / "taxon_profile_refresh"
    for entity in ("Q1", "Q2", "Q3"):
        tables.item(entity, TAXON)
    tables.item("Q4", TAXON, common_name="mink")
    tables.item("Q5", TAXON, alias="stoat")
    alias_id = tables.term("Q1", "alias", "otter")
    tables.edit("update", alias_id, datetime(2024, 3, 2), "Q2", "alias", "otter")
    tables.edit("update", 999, datetime(2024, 3, 2), "Q5", "description", "hunter")
    stream_taxon_profile_refresh(
        spark, tables.write(tmp_path / "data"), output_dir=str(tmp_path)
    )
    assert_rows_equal(
        read_current_sample(spark, str(job_dir)).select("entity"),
        [("Q2",), ("Q4",), ("Q5",)],
    )

    next_batch.edit("update", alias_id, datetime(2024, 3, 3), "Q3", "alias", "otter")
    next_batch.edit("delete", alias_id, datetime(2024, 3, 1))
    assert_rows_equal(
        stream_taxon_profile_refresh(
            spark, next_batch.write(tmp_path / "data"), output_dir=str(tmp_path)
        ),
        [
            ("Q1", "left", None, [], [], []),
            ("Q3", "entered", None, [], ["otter"], []),
            ("Q4", "same", None, [], [], ["mink"]),
            ("Q5", "changed", "hunter", [], ["stoat"], []),
        ],
    )
    rebuilt_df = spark.read.parquet(str(max((job_dir / "profiles").iterdir())))
    assert_rows_equal(rebuilt_df.select("entity"), [("Q1",), ("Q2",), ("Q3",)])


def test_invalid_rows_are_quarantined_unchanged(spark, awkward_dir, tmp_path):
    first_run_rows = stream_term_ingest(
        spark, awkward_dir, output_dir=str(tmp_path)
    ).collect()
    assert_rows_equal(
        stream_term_ingest(spark, awkward_dir, output_dir=str(tmp_path)), first_run_rows
    )
    invalid_rows_sql = """SELECT * FROM entity_terms WHERE
        term_full_entity_id || term_entity_type || term_language || term_type || nullif(term_text, '') IS NULL"""
    assert_rows_equal(
        get_rejected_terms_table(spark, str(tmp_path / "term_ingest")).read(),
        run_query(awkward_dir, invalid_rows_sql),
    )


def test_stream_reads_language_from_partition_directories(spark, sample_dir, tmp_path):
    read_terms(spark, sample_dir).write.parquet(
        str(tmp_path / "entity_terms.parquet"), partitionBy="term_language"
    )
    assert_matches_sql(
        stream_language_coverage(spark, str(tmp_path)),
        spec_sql(stream_language_coverage),
        sample_dir,
    )


def test_running_stream_updates_counts_after_each_batch(spark, tmp_path):
    counts_table = get_language_counts_table(spark, str(tmp_path / "language_coverage"))

    def append_label(entity: str) -> str:
        tables = Tables()
        tables.term(entity, "label", "otter")
        return tables.write(tmp_path / "data")

    def wait_for_batch(version: int) -> None:
        deadline = time.monotonic() + 120
        while counts_table.latest_version() != version:
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        options = {"output_dir": str(tmp_path), "every": "1 second"}
        stream_future = pool.submit(
            stream_language_coverage, spark, append_label("Q1"), **options
        )
        try:
            wait_for_batch(0)
            assert_rows_equal(counts_table.read(), [("en", 1, 0, 0)])
            append_label("Q2")
            wait_for_batch(1)
            assert_rows_equal(counts_table.read(), [("en", 2, 0, 0)])
        finally:
            for query in spark.streams.active:
                query.stop()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
