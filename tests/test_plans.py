"""Tests for the physical plan properties that let jobs scale to 1000x the data volume."""

import re

import pytest
from pyspark.sql import functions as F

from lacuna.jobs import discover_jobs
from lacuna.operators import narrowing
from lacuna.operators.facts import term_facts
from lacuna.operators.patterns import instances_of, filter_to_entities
from lacuna.plans.extracts.bilingual import build_listed_entity_extract
from lacuna.plans.quality import lookalikes
from lacuna.sources.tables import load_graph, read_table
from lacuna.vocabulary import COMMONS, P_DIFFERENT_FROM
from lacuna.workspace import materialize
from tests.builders import Tables
from tests.comparison import assert_rows_equal, get_physical_plan

JOBS = discover_jobs()


def parse_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_term_scan_pushes_down_filters(spark, sample_dir):
    plan = get_physical_plan(JOBS["english_term_scan"](spark, sample_dir))
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    assert (
        "EqualTo(term_language,en)" in pushed_filters
        and "EqualTo(term_entity_type,item)" in pushed_filters
    )
    assert "In(term_type" in pushed_filters
    assert "term_search_key" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("taxon_presence_flags", 1),
        ("taxon_field_completeness", 2),
        ("taxon_completeness_combinations", 3),
        ("labelled_taxon_count", 2),
        ("searchable_text", 1),
    ],
)
def test_fact_jobs_use_one_scan_per_table_one_large_shuffle_and_no_join(
    spark, sample_dir, name, shuffles
):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert parse_plan_operators(plan).count("Exchange") == shuffles
    assert parse_plan_operators(plan).count("Scan") == 2 and "Join" not in plan
    assert "EqualTo(term_language,en)" in plan and "term_search_key" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "taxon_completeness_by_language",
        "commons_completeness_by_language",
        "language_pair_overlap",
        "resolved_link_labels",
        "daily_completeness_trend",
        "saved_extract_read",
    ],
)
def test_totals_and_pairs_avoid_cross_joins_and_python_udfs(spark, sample_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython",
        get_physical_plan(JOBS[name](spark, sample_dir)),
    )


def test_sampling_is_applied_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(JOBS["sampled_taxon_completeness"](spark, sample_dir))
    assert re.search(r"Condition : .*xxhash64\(term_full_entity_id", plan)


def test_terms_are_prefiltered_by_entity_before_first_shuffle(
    spark, sample_dir, as_if_large
):
    graph = load_graph(spark, sample_dir)
    terms_df = term_facts(graph.terms, "en")
    members_df = instances_of(graph.statements, COMMONS)
    filtered_df = filter_to_entities(terms_df, members_df)
    operators = re.findall(
        r"- (\w+)", get_physical_plan(filtered_df).split("Scan parquet")[0]
    )
    assert operators[::-1].index("BroadcastHashJoin") < operators[::-1].index(
        "Exchange"
    )
    assert_rows_equal(filtered_df, terms_df.join(members_df, "entity").distinct())
    assert (
        narrowing.bloom_prefilter(terms_df, members_df, "entity").distinct().count()
        < 1.05 * filtered_df.count()
    )


def test_overloaded_bloom_filter_has_no_false_negatives(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(narrowing, "FILTER_WORDS", 16)
    filtered_df = narrowing.bloom_prefilter(
        spark.range(3_000), spark.range(0, 3_000, 6), "id"
    )
    assert filtered_df.filter("id % 6 = 0").count() == 500 < filtered_df.count() < 3_000


def test_single_entity_fan_out_is_spread_across_all_partitions(spark, tmp_path):
    tables = Tables()
    tables.item(
        "Q1", COMMONS, label="otter", groups=[f"Q{100 + i}" for i in range(100)]
    )
    tables.add("review_list", 1, "Q1")
    for i in range(100):
        tables.term(f"Q{100 + i}", "label", "group")
        tables.term("Q1", "description", f"description {i}")
        tables.term("Q1", "alias", f"alias {i}")
        tables.statement("Q1", P_DIFFERENT_FROM, f"Q{200 + i}")
    data_dir = tables.write(tmp_path)
    extract_df = build_listed_entity_extract(
        load_graph(spark, data_dir), read_table(spark, data_dir, "review_list"), ["en"]
    )
    for df in (extract_df, JOBS["commons_flat_extract"](spark, data_dir)):
        partition_sizes = [
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert (
            sum(partition_sizes) == 1_000_000
            and len(partition_sizes) == 8
            and max(partition_sizes) < 250_000
        )


def test_materialized_rows_scale_linearly_with_labels_and_descriptions(
    spark, tmp_path, monkeypatch
):
    tables, materialized_dfs = Tables(), []
    for i in range(1_000):
        for entity, label_prefix, description_prefix in [
            "1ax",
            "2ay",
            "3bx",
            "4by",
            "5cp",
            "6cq",
        ]:
            tables.term(f"Q{entity}", "label", f"{label_prefix}{i}")
            tables.term(f"Q{entity}", "description", f"{description_prefix}{i}")
    tables.item("Q7", COMMONS, label="a5", description="x6")

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(lookalikes, "materialize", materialize_spy)
    clashes_df = JOBS["label_description_clashes"](spark, tables.write(tmp_path))
    assert_rows_equal(
        clashes_df, [("en", "a5", "x6", entity, 2, "Q1") for entity in ("Q1", "Q7")]
    )
    assert sum(df.count() for df in materialized_dfs) < 2 * len(
        tables.rows["entity_terms"]
    )
