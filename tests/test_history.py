"""Test change feed merges and completeness trends."""

from datetime import datetime

from lacuna.plans.history.edits import (
    completeness_change_after_edits,
    daily_completeness_trend,
    term_edits_merge,
)
from lacuna.plans.quality.terms import term_table_deduplication
from lacuna.specs import spec_sql
from tests.awkward import build_edge_case_tables
from tests.builders import Tables
from tests.comparison import assert_matches_sql, assert_rows_equal


def test_merge_handles_overlapping_and_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    tables = build_edge_case_tables()
    edits = sorted(tables.rows["term_edits"], key=lambda edit: edit["edited_at"])
    for i, batch in enumerate([edits[150:], edits[:200], edits[:200]]):
        tables.rows["term_edits"] = batch
        merged_df = term_edits_merge(
            spark, tables.write(tmp_path / f"feed{i}"), output_dir=str(tmp_path)
        )
    assert_matches_sql(merged_df, spec_sql(term_edits_merge), awkward_dir)


def test_rerun_recovers_from_interrupted_merge(spark, awkward_dir, tmp_path):
    # Simulate partial output from an interrupted merge.
    partial_output_dir = tmp_path / "current_terms" / "0000000001-0000000001"
    partial_output_dir.mkdir(parents=True)
    (partial_output_dir / "part-00000.parquet").write_bytes(b"cut off")
    merged_df = term_edits_merge(spark, awkward_dir, output_dir=str(tmp_path))
    assert_matches_sql(merged_df, spec_sql(term_edits_merge), awkward_dir)


def test_item_loses_field_only_when_last_duplicate_is_removed(spark, tmp_path):
    tables = Tables()
    first_row_id = tables.term("Q1", "label", "otter")
    second_row_id = tables.term("Q1", "label", "otter")
    tables.edit("delete", first_row_id, datetime(2024, 3, 1))
    tables.edit("update", second_row_id, datetime(2024, 3, 2), "Q2", "label", "moved")
    tables.edit("insert", first_row_id, datetime(2024, 3, 5), "Q3", "label", "put back")
    tables.edit("insert", 99, datetime(2024, 3, 6, 8), "Q4", "label", "short-lived")
    tables.edit("delete", 99, datetime(2024, 3, 6, 8))
    data_dir = tables.write(tmp_path)

    trend_df = daily_completeness_trend(spark, data_dir).filter("term_type = 'label'")
    assert_rows_equal(
        trend_df.selectExpr("day(edit_date)", "items", "net_change"),
        [(1, 1, 0), (2, 1, 0), (5, 2, 1), (6, 2, 0)],
    )
    assert_rows_equal(
        completeness_change_after_edits(spark, data_dir), [("en", "label", 1, 2, 2, 1)]
    )


def test_deduplication_is_idempotent(spark, awkward_dir, tmp_path):
    deduplicated_df = term_table_deduplication(spark, awkward_dir).drop("copies")
    deduplicated_df.write.parquet(str(tmp_path / "entity_terms.parquet"))
    assert_rows_equal(
        term_table_deduplication(spark, str(tmp_path)),
        deduplicated_df.selectExpr("*", "1"),
    )
