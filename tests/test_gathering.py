"""Test that only uniform groups are dropped, hot keys are salted, and singleton groups are not reshuffled."""

from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from lacuna.operators.gathering import (
    PARTITION_COLUMNS,
    drop_uniform_groups,
    repartition_with_salt,
)
from lacuna.plans.quality.lookalikes import near_name_pairs
from lacuna.plans.quality.terms import conflicting_terms
from lacuna.plans.search.competition import ambiguous_names
from tests.builders import Tables
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.traffic import run_with_row_metrics

SIZE = 1_000


@pytest.fixture(params=["whole keys", "split keys"])
def either_plan(request):
    if request.param == "split keys":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def unrelated_items() -> Tables:
    """Build items with one synthetic label each, such that no two labels are similar."""
    tables = Tables()
    for i in range(SIZE):
        tables.term(f"Q{SIZE + i}", "label", sha1(str(i).encode()).hexdigest())
    return tables


def test_drops_uniform_groups_with_single_shuffle(spark):
    mixed_rows = [
        ("a", "x", 1),
        ("a", "x", 1),
        ("a", "x", 2),
        ("a", "x", None),
        (None, None, 1),
        (None, None, 2),
    ]
    uniform_rows = [
        ("a", "y", 3),
        ("a", None, 4),
        ("b", "x", 1),
        ("b", "x", 1),
        ("c", "x", 1),
        ("c", "x", None),
    ]
    df = spark.createDataFrame(
        mixed_rows + uniform_rows, "key string, kind string, value int"
    )
    result_df = drop_uniform_groups(
        repartition_with_salt(df, ["key"]), "value", by=["kind"]
    ).drop(*PARTITION_COLUMNS)
    assert get_physical_plan(result_df).count(") Exchange") == 1
    assert_rows_equal(result_df, mixed_rows)


def test_hot_key_is_salted_across_all_partitions_without_losing_rows(
    spark, as_if_large
):
    df = spark.range(SIZE).select(
        "id", F.lit("hot").alias("key"), (F.col("id") == 0).alias("value")
    )
    result_df = drop_uniform_groups(repartition_with_salt(df.cache(), ["key"]), "value")
    partition_sizes = [
        size for _, size in result_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == SIZE
        and len(partition_sizes) == 8
        and max(partition_sizes) < SIZE / 4
    )


def test_unmatched_names_are_not_shuffled_once_per_character(
    spark, tmp_path, configure, unrelated_items
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    unrelated_items.term("Q1", "label", "otter")
    unrelated_items.term("Q2", "label", "otters")
    rows, shuffled_row_count = run_with_row_metrics(
        spark, near_name_pairs, unrelated_items.write(tmp_path)
    )
    assert_rows_equal(rows, [("en", "otter", "otters", 1, 1, 0)])
    assert SIZE < shuffled_row_count < 8 * SIZE


def test_near_name_pairs_counts_distinct_items_and_skips_invalid_terms(
    spark, tmp_path, either_plan
):
    tables = Tables()
    for entity, text in [
        ("Q1", "Otter"),
        ("Q1", "otters"),
        ("Q2", "OTTER"),
        ("Q3", "utter"),
        ("Q4", "otte"),
    ] * 6:
        tables.term(entity, "alias", text)
    for entity, text, language in [
        (None, "other", "en"),
        ("Q5", "other", None),
        ("Q5", "other", "es"),
    ]:
        tables.term(entity, "label", text, language)
    for text in (None, "", "otters", "otters"):
        tables.term("Q6", "label", text, term_row_id=1)
    expected = [("en", "otter", "otters", 2, 2, 1), ("en", "otter", "utter", 2, 1, 0)]
    assert_rows_equal(near_name_pairs(spark, tables.write(tmp_path)), expected)


def test_non_conflicting_terms_are_shuffled_once(spark, tmp_path, unrelated_items):
    unrelated_items.term("Q1", "label", "otter")
    unrelated_items.term("Q1", "label", "mink")
    rows, shuffled_row_count = run_with_row_metrics(
        spark, conflicting_terms, unrelated_items.write(tmp_path)
    )
    assert_rows_equal(rows, [("Q1", "en", "label", 2, 2, "otter", "mink")])
    assert SIZE < shuffled_row_count < 1.2 * SIZE


def test_conflicting_terms_counts_duplicates_and_skips_invalid_terms(
    spark, tmp_path, either_plan
):
    tables = Tables()
    for text in ["Otter", *["otter"] * 30, None, ""]:
        tables.term("Q1", "label", text)
        tables.term("Q1", "description", "genus")
        tables.term("Q1", "label", text, None)
        tables.term(None, "label", text)
    for row_id, text in [(2, "mink"), (2, "mink"), (1, "mink ")]:
        tables.term("Q2", "label", text, term_row_id=row_id)
    for text in ("ray", "ray", None, ""):
        tables.term("Q3", "label", text)
    expected = [
        ("Q1", "en", "label", 2, 31, "Otter", "otter"),
        ("Q2", "en", "label", 2, 3, "mink ", "mink"),
    ]
    assert_rows_equal(conflicting_terms(spark, tables.write(tmp_path)), expected)


def test_unambiguous_names_are_shuffled_once(spark, tmp_path, unrelated_items):
    unrelated_items.term("Q1", "label", "otter")
    unrelated_items.term("Q2", "alias", "Otter")
    rows, shuffled_row_count = run_with_row_metrics(
        spark, ambiguous_names, unrelated_items.write(tmp_path)
    )
    assert_rows_equal(rows, [("en", "otter", 2, 1, 1, "Q1")])
    assert SIZE < shuffled_row_count < 1.2 * SIZE


def test_ambiguous_names_counts_distinct_items_and_skips_invalid_terms(
    spark, tmp_path, either_plan
):
    tables = Tables()
    for text in [*["Ray"] * 30, None, ""]:
        for entity, language in [
            ("Q9", "en"),
            ("Q10", "en"),
            (None, "en"),
            ("Q1", None),
            ("Q2", None),
            ("Q3", "es"),
        ]:
            tables.term(entity, "alias", text, language)
    for entity, text in [
        ("Q9", "ray"),
        ("Q9", "ray"),
        ("Q4", "mink"),
        ("Q4", "Mink"),
        (None, "mink"),
    ]:
        tables.term(entity, "label", text, term_row_id=1)
    assert_rows_equal(
        ambiguous_names(spark, tables.write(tmp_path)), [("en", "ray", 2, 1, 1, "Q10")]
    )
