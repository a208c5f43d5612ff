"""Tests that skew-aware operators match their plain Spark equivalents and produce balanced partitions."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lacuna.operators import skew
from lacuna.operators.ordering import (
    with_group_row_numbers,
    with_position,
    with_rank_by_count,
)
from tests.comparison import assert_rows_equal

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame of 1,000 rows, about half of which have the key "hot"."""
    rng = Random(1)
    keys = ["hot"] * 100 + ["warm"] * 10 + [f"cold{i}" for i in range(90)]
    data = [
        (rng.choice(keys), rng.choice("ab"), rng.randint(0, 5), serial)
        for serial in range(1000)
    ]
    return spark.createDataFrame(
        data, "key string, kind string, score int, serial int"
    ).cache()


@pytest.fixture(scope="module")
def lookup(spark):
    data = [("hot", 1), ("hot", 2), ("cold1", 3), ("unused", 4), (None, 5)]
    return spark.createDataFrame(data, "key string, payload int").cache()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(rows, lookup, how):
    with_nulls_df = rows.withColumn("key", F.when(F.col("serial") >= 50, F.col("key")))
    assert_rows_equal(
        skew.salted_join(with_nulls_df, lookup, ["key"], how),
        with_nulls_df.join(lookup, "key", how),
    )


def test_salted_join_matches_keys_beyond_hot_key_limit(rows, lookup, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    lookup = lookup.replace("unused", "warm")
    assert_rows_equal(skew.salted_join(rows, lookup, ["key"]), rows.join(lookup, "key"))


def test_hot_key_is_spread_across_all_partitions(rows, lookup):
    joined_df = skew.salted_join(rows, lookup, ["key"], "left_semi")
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 4


def test_salted_join_rejects_full_join_and_mismatched_key_types(rows, lookup):
    with pytest.raises(ValueError, match="full join"):
        skew.salted_join(rows, lookup, ["key"], "full")
    with pytest.raises(ValueError, match="same types"):
        skew.salted_join(
            rows, lookup.withColumn("score", F.col("payload").cast("bigint")), ["score"]
        )


def test_hot_key_sizes_are_estimated_from_sample(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_PART", 20_000)
    keys_df = spark.range(3_000_000).select(
        F.greatest("id", F.lit(1_000_000)).alias("key")
    )
    assert {
        num_salts: len(hashes)
        for num_salts, hashes in skew.find_hot_keys(keys_df, ["key"]).items()
    } == {64: 1}


def test_group_sizes_match_window_aggregation(rows):
    window = Window.partitionBy("key")
    expected_df = rows.select(
        "*", F.count("*").over(window).alias("n"), F.min("serial").over(window)
    ).filter("n >= 5")
    assert_rows_equal(
        skew.with_group_size(
            rows, ["key"], "n", F.min("serial").alias("first"), at_least=5
        ),
        expected_df,
    )


def test_positions_match_global_row_number(rows):
    order_by = [F.desc("score"), "serial"]
    assert_rows_equal(
        with_position(rows, order_by),
        rows.select("*", F.row_number().over(Window.orderBy(*order_by))),
    )


def test_nested_group_row_numbers_match_window_functions(rows):
    order_by = [F.desc("score"), "serial"]
    key_window = Window.partitionBy("key")
    kind_window = Window.partitionBy("key", "kind")
    expected_cols = {
        "position": F.row_number().over(Window.orderBy("key", "kind", *order_by)),
        "key_place": F.row_number().over(key_window.orderBy("kind", *order_by)),
        "key_rows": F.count("*").over(key_window),
        "kind_place": F.row_number().over(kind_window.orderBy(*order_by)),
        "kind_rows": F.count("*").over(kind_window),
    }
    numbered_df = with_group_row_numbers(rows, ["key", "kind"], order_by, position=True)
    assert_rows_equal(
        numbered_df.select(*rows.columns, *expected_cols),
        rows.withColumns(expected_cols),
    )


def test_ties_share_a_rank(rows):
    expected_df = rows.select("*", F.rank().over(Window.orderBy(F.desc("score"))))
    assert_rows_equal(with_rank_by_count(rows, "score", "rank"), expected_df)
