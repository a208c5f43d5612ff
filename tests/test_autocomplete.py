"""Tests that autocomplete results are independent of block boundaries and that prefixes are not shuffled."""

import random

import pytest

from lacuna.plans.search import autocomplete
from lacuna.plans.search.autocomplete import autocomplete_reach
from lacuna.specs import spec_sql
from tests.builders import Tables
from tests.comparison import assert_matches_sql, assert_rows_equal, connect
from tests.traffic import run_with_row_metrics


def test_names_with_long_common_prefix_are_not_shuffled_once_per_prefix(
    spark, tmp_path
):
    tables, num_names = Tables(), 1_000
    for i in range(num_names):
        tables.term(
            f"Q{i}", "label", f"{'lesser spotted ' * 5}otter {i}", term_weight=i % 7
        )
    data_dir = tables.write(tmp_path)
    rows, shuffled_row_count = run_with_row_metrics(spark, autocomplete_reach, data_dir)
    with connect(data_dir) as connection:
        assert_rows_equal(
            rows, connection.execute(spec_sql(autocomplete_reach)).fetchall()
        )
    assert num_names < shuffled_row_count < 30 * num_names


@pytest.mark.parametrize("names_per_block", [1, 7, 100])
def test_results_are_independent_of_block_size(
    spark, tmp_path, monkeypatch, as_if_large, names_per_block
):
    monkeypatch.setattr(autocomplete, "NAMES_PER_BLOCK", names_per_block)
    tables, rng = Tables(), random.Random(0)
    for _ in range(1_500):
        name = rng.choice(["", "", "a" * 62]) + "".join(
            rng.choices("aaaé🦦", k=rng.randint(1, 6))
        )
        language = rng.choice(["en", "es"])
        tables.term(
            f"Q{rng.randrange(120)}",
            "alias",
            name,
            language,
            term_weight=rng.randrange(-9, 9),
        )
    data_dir = tables.write(tmp_path)
    assert_matches_sql(
        autocomplete_reach(spark, data_dir), spec_sql(autocomplete_reach), data_dir
    )


def test_item_outranked_by_homonyms_is_reachable_via_shorter_name(spark, tmp_path):
    tables = Tables()
    for entity, name, weight in [
        ("Q1", "rays", 3),
        ("Q2", "rays", 2),
        ("Q3", "rays", 1),
        ("Q3", "ray", 1),
    ]:
        tables.term(entity, "alias", name, term_weight=weight)
    reach_df = autocomplete_reach(spark, tables.write(tmp_path), shown=2).drop(
        "language"
    )
    assert_rows_equal(
        reach_df,
        [
            ("Q1", "rays", 1, 1),
            ("Q2", "rays", 1, None),
            ("Q3", "rays", 3, 3),
            ("Q3", "ray", 3, 3),
        ],
    )
