"""Compare estimates with exact results."""

from collections import defaultdict
from itertools import combinations
from math import sqrt

import pytest

from lacuna.plans.estimates.overviews import (
    approx_language_reach,
    sampled_taxon_completeness,
)
from lacuna.plans.search import findability
from lacuna.plans.search.findability import search_findability
from tests.awkward import build_edge_case_tables
from tests.builders import Tables
from tests.comparison import assert_rows_equal, run_query
from tests.traffic import run_with_row_metrics

TRUE_PROPORTIONS_SQL = """
    SELECT unnest(['label', 'description', 'alias', 'common_name']),
           unnest([avg(has_label::INT), avg(has_description::INT), avg(has_alias::INT), avg(has_common_name::INT)])
    FROM taxon_flags
"""

# One row per entity in search rank order, with tokens from its names, full text, label and description.
SEARCH_DOCUMENTS_SQL = r"""
    WITH texts AS (
        SELECT entity, term_type, text, CASE WHEN NOT isnan(term_weight) THEN term_weight ELSE 0 END AS weight
        FROM item_terms WHERE language = 'en' AND term_type IN ('label', 'description', 'alias')
        UNION ALL
        SELECT subject, NULL, value, NULL FROM entity_statements
        WHERE value_type IN ('string', 'external-id') AND coalesce(language, 'en') = 'en'
    )
    SELECT entity, count(term_type) > 0 AS has_terms,
           [regexp_extract_all(lower(coalesce(t, '')), '[\pL\pM\p{Nd}]+') FOR t IN [
               string_agg(text, ' ') FILTER (term_type <> 'description'), string_agg(text, ' '),
               min(text) FILTER (term_type = 'label'), min(text) FILTER (term_type = 'description')]]
    FROM texts t
    GROUP BY entity
    ORDER BY (SELECT count(DISTINCT s.entity) FROM stated s
              WHERE s.value_type = 'item' AND s.value = t.entity AND s.entity <> t.entity) DESC,
             coalesce(max(weight), 0) DESC, entity
"""


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = run_query(
        data_dir,
        """SELECT language, term_type, count(*), count(DISTINCT entity), count(DISTINCT text)
           FROM item_terms WHERE term_type IS NOT NULL GROUP BY ALL""",
    )
    for estimate, exact in zip(
        sorted(approx_language_reach(spark, data_dir).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)


def test_ten_percent_sample_proportions_are_within_sampling_error(spark, sample_dir):
    ((taxon_count,),), true_proportions = run_query(
        sample_dir, "SELECT count(*) FROM all_taxons"
    ), dict(run_query(sample_dir, TRUE_PROPORTIONS_SQL))
    rows = sampled_taxon_completeness(spark, sample_dir).collect()
    assert {row.field for row in rows} == true_proportions.keys()
    for row in rows:
        assert row.taxons == taxon_count
        assert row.sampled == pytest.approx(
            taxon_count / 10, abs=1.2 * sqrt(taxon_count)
        )
        assert row.share == pytest.approx(
            true_proportions[row.field], abs=2 / sqrt(row.sampled)
        )


def test_full_sample_returns_exact_proportions_and_empty_sample_returns_null(
    spark, awkward_dir
):
    full_sample_df = sampled_taxon_completeness(spark, awkward_dir, fraction=1.0)
    assert_rows_equal(
        full_sample_df.select("field", "share"),
        run_query(awkward_dir, TRUE_PROPORTIONS_SQL),
    )
    empty_sample_df = sampled_taxon_completeness(spark, awkward_dir, fraction=0.0)
    assert_rows_equal(empty_sample_df.select("sampled", "share"), [(0, None)] * 4)


def test_sampling_ignores_row_order_and_duplicates(spark, awkward_dir, tmp_path):
    tables = build_edge_case_tables()
    tables.rows["entity_statements"] = tables.rows["entity_statements"][::-1] * 2
    input_dirs = (awkward_dir, tables.write(tmp_path))
    assert_rows_equal(
        *(
            sampled_taxon_completeness(spark, input_dir, fraction=0.5)
            for input_dir in input_dirs
        )
    )


def brute_force_search_ranks(data_dir: str) -> dict[str, int | None]:
    """Compute each item's search rank by matching its query against all higher-ranked entities."""
    ranks, inverted_index = {}, defaultdict(set)
    for (
        entity,
        has_terms,
        (name_tokens, text_tokens, label_tokens, description_tokens),
    ) in run_query(data_dir, SEARCH_DOCUMENTS_SQL):
        postings = [inverted_index["name", token] for token in label_tokens] + [
            inverted_index["text", token] for token in description_tokens
        ]
        if has_terms:
            ranks[entity] = 1 + len(set.intersection(*postings)) if postings else None
        for key in [("name", token) for token in name_tokens] + [
            ("text", token) for token in text_tokens
        ]:
            inverted_index[key].add(entity)
    return ranks


def test_search_ranks_match_brute_force(spark, data_dir):
    expected = [
        (entity, rank, rank is None or rank > 10)
        for entity, rank in brute_force_search_ranks(data_dir).items()
    ]
    assert_rows_equal(
        search_findability(spark, data_dir).select("entity", "place", "hard_to_reach"),
        expected,
    )


def test_candidate_matching_only_two_rarest_tokens_does_not_affect_rank(
    spark, tmp_path
):
    tables = Tables()
    labels = [
        "hairy nosed wombat",
        "hairy nosed otter",
        "sea otter",
        "river otter",
        "hairy nosed river otter",
        "otter",
    ]
    for i, label in enumerate(labels, start=1):
        tables.term(f"Q{i}", "label", label)
    result_df = search_findability(spark, tables.write(tmp_path)).select(
        "entity", "place", "matches"
    )
    assert_rows_equal(
        result_df,
        [
            ("Q1", 1, 1),
            ("Q2", 1, 2),
            ("Q3", 1, 1),
            ("Q4", 1, 2),
            ("Q5", 1, 1),
            ("Q6", 5, 5),
        ],
    )


def test_candidates_missing_a_token_are_not_shuffled(spark, tmp_path, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = Tables()
    labels = list(combinations("abcdefghijklm", 5))
    for i, label in enumerate(labels):
        tables.term(f"Q{i}", "label", " ".join(label))
    rows, shuffled_row_count = run_with_row_metrics(
        spark, search_findability, tables.write(tmp_path)
    )
    assert [(row.place, row.matches) for row in rows] == [(1, 1)] * len(labels)
    assert len(labels) < shuffled_row_count < 100 * len(labels)


@pytest.mark.parametrize("max_words", [0, 4])
def test_search_ranks_for_long_documents_match_brute_force(
    spark, awkward_dir, monkeypatch, max_words
):
    monkeypatch.setattr(findability, "MAX_WORDS_IN_ROW", max_words)
    result_df = search_findability(spark, awkward_dir).select("entity", "place")
    assert_rows_equal(result_df, brute_force_search_ranks(awkward_dir).items())
