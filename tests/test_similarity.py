"""Tests that similarity searches match a brute-force comparison of all pairs."""

from fractions import Fraction
from itertools import combinations
from os.path import commonprefix
from random import Random

import pytest

from lacuna.operators.edit_distance import BLOCK_LENGTH, find_one_edit_pairs
from lacuna.operators.set_similarity import find_similar_sets
from lacuna.workspace import materialize
from tests.comparison import assert_rows_equal


def one_edit_apart(left: str, right: str) -> bool:
    prefix_length = len(commonprefix([left, right]))
    left = left[prefix_length:]
    right = right[prefix_length:]
    return left[1:] == right[1:] or left[1:] == right or left == right[1:]


def test_finds_one_edit_pairs_at_any_position_and_name_length(spark):
    rng, alphabet = Random(4), "abé🌿"
    names = {"".join(rng.choices(alphabet, k=rng.randint(0, 5))) for _ in range(200)}
    for length in (
        BLOCK_LENGTH - 1,
        BLOCK_LENGTH,
        BLOCK_LENGTH + 1,
        2 * BLOCK_LENGTH,
        4000,
    ):
        name = "".join(rng.choices(alphabet, k=length))
        names.add(name)
        for edit_position in (
            0,
            BLOCK_LENGTH - 1,
            BLOCK_LENGTH,
            BLOCK_LENGTH + 1,
            length - 1,
            length,
        ):
            head = name[:edit_position]
            tail = name[edit_position:]
            names |= {
                head + "x" + tail,
                head + "x" + tail[1:],
                head + tail[1:],
                head + tail[1::-1] + tail[2:],
            }
    rows = [("en", name) for name in names] + [("es", "ab")]

    pairs_df = find_one_edit_pairs(
        materialize(spark.createDataFrame(rows, "language string, name string"))
    )

    expected = [
        ("en", *pair)
        for pair in combinations(sorted(names), 2)
        if one_edit_apart(*pair)
    ]
    assert_rows_equal(pairs_df.select("language", "name_a", "name_b"), expected)


def test_finds_one_edit_pairs_with_skewed_prefixes_and_suffixes(spark, as_if_large):
    names = {
        name
        for i in range(120)
        for name in (f"sea otter {i}", f"{i} sea otter", str(i))
    }
    rows = [("en", name) for name in names] + [
        ("en", None),
        (None, "sea otter 1"),
        (None, "sea otter 2"),
    ]

    pairs_df = find_one_edit_pairs(
        materialize(spark.createDataFrame(rows, "language string, name string"))
    )

    expected = [
        ("en", *pair)
        for pair in combinations(sorted(names), 2)
        if one_edit_apart(*pair)
    ]
    assert_rows_equal(pairs_df.select("language", "name_a", "name_b"), expected)


@pytest.mark.parametrize("threshold", ["0.4", "0.7"])
def test_finds_all_set_pairs_meeting_jaccard_threshold(spark, as_if_large, threshold):
    rng, sets = Random(5), {}
    for group in range(25):
        base_members = set(rng.sample(range(60), rng.randint(1, 14))) | {-1}
        for variant in range(5):
            sampled_members = {member for member in base_members if rng.random() < 0.9}
            sets[f"s{group}.{variant}"] = sampled_members | set(
                rng.sample(range(400), rng.randint(0, 2))
            )
    sets |= {"seven": set(range(500, 507)), "ten": set(range(500, 510))}
    rows = [(set_id, member) for set_id, members in sets.items() for member in members]

    pairs_df = find_similar_sets(
        spark.createDataFrame(rows * 2, "set_id string, member int"),
        float(threshold),
        min_size=4,
    )

    expected = []
    for left, right in combinations(
        sorted(set_id for set_id in sets if len(sets[set_id]) >= 4), 2
    ):
        intersection_size = len(sets[left] & sets[right])
        union_size = len(sets[left] | sets[right])
        if Fraction(intersection_size, union_size) >= Fraction(threshold):
            expected.append(
                (left, right, intersection_size, intersection_size / union_size)
            )
    assert ("seven", "ten", 7, 0.7) in expected
    assert_rows_equal(pairs_df, expected)
