"""Table-driven tests for column expressions."""

from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from lacuna.functions import aggregates, identifiers, markup, numbers, presence, text

LINK = '<a href="https://kg.example/entity/Q1">Q1</a>'
BULLET_LIST_TEMPLATE = '<ul style = "padding-left: 0;">{}</ul>'
RECORDS_SCHEMA = "array<struct<item:string,label:string>>"


def evaluate(spark, function, input_type: str, inputs: list) -> list:
    df = spark.createDataFrame([(value,) for value in inputs], f"value {input_type}")
    return [result for (result,) in df.select(function(F.col("value"))).collect()]


@pytest.mark.parametrize(
    "function, input_type, cases",
    [
        (
            text.empty_to_null,
            "string",
            [("", None), (" ", " "), ("NA", "NA"), (None, None)],
        ),
        (
            text.split_list,
            "string",
            [
                ("a, b,c", ["a", "b,c"]),
                ("a, , b, ", ["a", "b"]),
                ("", []),
                (None, None),
            ],
        ),
        (
            text.words,
            "string",
            [
                ("Sea-Otter's 2", ["sea", "otter", "s", "2"]),
                ("O\u0301_Я🌿", ["o\u0301", "я"]),
            ],
        ),
        (
            text.search_key,
            "string",
            [("  Sea  Otter ", "sea  otter"), ("\tÉ\u00a0", "\té\u00a0")],
        ),
        (
            identifiers.entity_id,
            "string",
            [("http://x/Q1/Q23", "Q23"), ("_:b1", None), ("Q1\n", None), ("", None)],
        ),
        (
            identifiers.is_item_id,
            "string",
            [("Q12", True), ("Q12\n", False), ("Q", False), ("Q١", False)],
        ),
        (
            identifiers.null_placeholder_label,
            "string",
            [("Q1", None), ("Q10 enzyme", None), ("Quail", "Quail")],
        ),
        (numbers.group_digits, "bigint", [(0, "0"), (1234567, "1,234,567")]),
        (
            numbers.compact_number,
            "bigint",
            [
                (0, "0"),
                (950, "950"),
                (1000, "1K"),
                (1005, "1.01K"),
                (10_500, "10.5K"),
                (100_000, "100K"),
            ]
            + [
                (999_994, "999.99K"),
                (999_995, "1M"),
                (2_480_000_000, "2.48B"),
                (5 * 10**15, "5000T"),
            ],
        ),
        (
            presence.count_present,
            "array<string>",
            [(None, 0), ([], 0), ([None], 0), (["", None, "a"], 2)],
        ),
        (
            markup.escape_html,
            "string",
            [('<a b="&lt;">', "&lt;a b=&quot;&amp;lt;&quot;&gt;")],
        ),
        (markup.entity_link, "string", [("Q1", LINK), (None, "")]),
        (
            markup.list_markup,
            "array<string>",
            [
                (None, "—"),
                ([], "—"),
                ([None, None], "—"),
                (["a", None], BULLET_LIST_TEMPLATE.format("<li>a</li><li>NA</li>")),
            ],
        ),
        (
            markup.value_or_list,
            "array<string>",
            [
                ([], "—"),
                ([None], "—"),
                (["a"], "a"),
                (["a", "b"], BULLET_LIST_TEMPLATE.format("<li>a</li><li>b</li>")),
            ],
        ),
        (
            markup.records_markup,
            RECORDS_SCHEMA,
            [
                ([], "—"),
                ([(None, None)], "—"),
                ([("Q1", "x")], f"<table><tr><td>{LINK}</td><td>x</td></tr></table>"),
            ],
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_column_expression_returns_expected_values(spark, function, input_type, cases):
    inputs, expected = zip(*cases)
    assert evaluate(spark, function, input_type, inputs) == list(expected)


@pytest.mark.parametrize(
    "input_type, absent, present",
    [
        ("string", [None], ["", "NA"]),
        ("array<string>", [None, [], [None]], [[None, "a"]]),
        (RECORDS_SCHEMA, [None, [], [(None, "label")]], [[("Q1", None)]]),
    ],
)
def test_is_present_handles_all_missing_value_representations(
    spark, input_type, absent, present
):
    data_type = DataType.fromDDL(input_type)
    actual = evaluate(
        spark,
        lambda value: presence.is_present(value, data_type),
        input_type,
        absent + present,
    )
    assert actual == [False] * len(absent) + [True] * len(present)


def test_strict_placeholder_check_preserves_real_labels(spark):
    actual = evaluate(
        spark,
        lambda label: identifiers.null_placeholder_label(label, F.lit("Q10")),
        "string",
        ["Q10", "Q10 enzyme"],
    )
    assert actual == [None, "Q10 enzyme"]


def test_recode_returns_null_for_unknown_codes(spark):
    names = evaluate(
        spark,
        lambda code: text.recode(code, {"en": "English"}),
        "string",
        ["en", "EN", None],
    )
    assert names == ["English", None, None]


@pytest.mark.parametrize("digits", [0, 1, 2, 3])
def test_format_percent_rounds_half_up(spark, digits):
    cases = [
        (count, total) for total in (3, 16, 64, 1600, 8000) for count in (0, 1, 2, 3)
    ] + [(10**17, 3 * 10**17)]
    step = Decimal(1).scaleb(-digits)
    expected = [
        f"{(Decimal(100 * count) / total).quantize(step, ROUND_HALF_UP)}%"
        for count, total in cases
    ]

    def format_as_percent(pair):
        return numbers.format_percent(pair["count"], pair["total"], digits)

    assert evaluate(
        spark, format_as_percent, "struct<count:bigint,total:bigint>", [*cases, (0, 0)]
    ) == [*expected, None]


def test_collection_aggregates_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(
        [(4, "b"), (2, None), (3, "B"), (1, "b"), (5, "")], "at int, value string"
    )
    position, value = F.col("at"), F.col("value")
    aggregated_df = df.repartition(3).agg(
        aggregates.sorted_set(value),
        aggregates.concat_distinct(value),
        aggregates.collect_ordered(value, position),
        aggregates.collect_distinct_structs(
            id=value, note=F.when(position == 3, "third")
        ),
    )
    assert list(aggregated_df.first()) == [
        ["", "B", "b"],
        ", B, b",
        ["b", None, "B", "b", ""],
        [("", None), ("B", "third"), ("b", None)],
    ]
