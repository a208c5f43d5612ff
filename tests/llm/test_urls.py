"""Tests for URL rules against hand-written verdicts and brute-force rule matching."""

import re
from collections import Counter
from fnmatch import fnmatchcase
from random import Random

import duckdb
from hypothesis import given
from hypothesis import strategies as st

from lacuna.llm.jobs import NON_PROSE_RULES, SITE_RULES, page_verdicts
from lacuna.llm.urls import (
    ALLOW,
    BLOCK,
    index_by_rarest_token,
    apply_url_rules,
    site_rule,
    wildcard_rule,
)
from lacuna.sources.tables import table_path
from lacuna.specs import spec_path
from tests.comparison import assert_rows_equal, get_physical_plan
from tests.llm.corpus import documents

PAGES_SCHEMA = "page_id long, url string"

# Maps each synthetic URL to its expected (host, path, rule, verdict).
EXPECTED_URL_RESULTS = {
    "https://example.com/en/a": ("example.com", "/en/a", "example.com/en/", BLOCK),
    "https://WWW.Example.COM/en/A?x=/y#z": (
        "www.example.com",
        "/en/A",
        "www.example.com/en/",
        ALLOW,
    ),
    "https://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "https://myexample.com/en/": ("myexample.com", "/en/", "com/", ALLOW),
    "https://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
    "https://example.com/en?/": ("example.com", "/en", "com/", ALLOW),
    "https://example.com/cart/1": ("example.com", "/cart/1", "com/", ALLOW),
    "https://example.org/Cart/1": ("example.org", "/Cart/1", "*/cart/*", BLOCK),
    "https://example.com": ("example.com", "", None, ALLOW),
    "https://example.net:80/es/": ("example.net:80", "/es/", None, ALLOW),
    "https://example.org?to=http://a.net/es/": ("example.org", "", None, ALLOW),
    "https://example.org/a.net/es/": ("example.org", "/a.net/es/", None, ALLOW),
    "://É\nx.NET/fr/\n": ("É\nx.net", "/fr/\n", "net/fr/", BLOCK),
    "x://net/es/" + "a/" * 50_000: ("net", "/es/" + "a/" * 50_000, "net/es/", BLOCK),
    "example.net/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


def test_applies_longest_matching_rule_to_edge_case_and_duplicate_rows(spark):
    pages_df = documents(
        spark, [(None, url) for url in EXPECTED_URL_RESULTS] * 2, PAGES_SCHEMA
    )
    result_df = apply_url_rules(pages_df, SITE_RULES + NON_PROSE_RULES).select(
        "url", "host", "path", "rule", "verdict", "score"
    )
    assert_rows_equal(
        result_df,
        [(url, *expected, "extra") for url, expected in EXPECTED_URL_RESULTS.items()]
        * 2,
    )


def test_handles_tied_rules_empty_rule_list_and_empty_input(spark):
    pages_df = documents(spark, [(1, "http://a.example/")], PAGES_SCHEMA)
    tied_rules = [site_rule(ALLOW, "A.example"), site_rule(BLOCK, "a.example")]
    assert apply_url_rules(pages_df, tied_rules).first().verdict == BLOCK
    assert apply_url_rules(pages_df, [], default=BLOCK).first().verdict == BLOCK
    assert (
        apply_url_rules(documents(spark, [], PAGES_SCHEMA), tied_rules).collect() == []
    )


def test_rules_are_indexed_by_rarest_complete_token():
    rules = [site_rule(BLOCK, "ads.example.com/en/new"), wildcard_rule(BLOCK, "*rare*")]
    assert index_by_rarest_token(rules, Counter(ads=5, example=9, com=9, en=3)) == {
        "en": [0],
        "": [1],
    }


@given(st.text("ab/*", max_size=7), st.text("abA/", max_size=9))
def test_wildcard_rule_agrees_with_fnmatch_and_requires_all_tokens(pattern, url):
    rule = wildcard_rule(BLOCK, pattern)
    is_match = bool(re.match(rule.expression, url))
    assert is_match == fnmatchcase(url.lower(), pattern)
    assert not is_match or set(rule.tokens) <= set(url.lower().split("/"))


def test_indexed_matching_agrees_with_brute_force(spark):
    rng = Random(0)

    def join_random_tokens(separator: str, max_tokens: int) -> str:
        return separator.join(
            rng.choices(
                ["a", "b", "ab", "b-1", "example", "x9"], k=rng.randint(1, max_tokens)
            )
        )

    rules = [
        site_rule(
            rng.choice([ALLOW, BLOCK]),
            f"{join_random_tokens('.', 3)}/{join_random_tokens('/', 2)}",
        )
        for _ in range(300)
    ]
    rules += [
        wildcard_rule(BLOCK, f"*{join_random_tokens(rng.choice('/.*'), 4)}/*")
        for _ in range(30)
    ]
    urls = [
        f"{join_random_tokens('.', 4)}/{join_random_tokens('/', 3)}"
        for _ in range(1_000)
    ]
    ranked_rules = sorted(
        rules, key=lambda rule: (-rule.priority, rule.verdict != BLOCK, rule.name)
    )
    expected = [
        next(
            (rule.name for rule in ranked_rules if re.match(rule.expression, url)), None
        )
        for url in urls
    ]
    pages_df = documents(
        spark, enumerate(f"https://{url}" for url in urls), PAGES_SCHEMA
    )
    assert_rows_equal(
        apply_url_rules(pages_df, rules).select("page_id", "rule"), enumerate(expected)
    )
    assert len(set(expected)) > 50


def test_page_verdicts_matches_sql_spec_without_shuffling_or_reading_html(
    spark, sample_dir
):
    result_df = page_verdicts(spark, sample_dir)
    with duckdb.connect() as connection:
        connection.read_parquet(table_path(sample_dir, "pages")).create_view("pages")
        assert_rows_equal(
            result_df,
            connection.execute(spec_path(page_verdicts).read_text()).fetchall(),
        )
    assert "Exchange" not in get_physical_plan(
        result_df
    ) and "html" not in get_physical_plan(result_df)
