"""Job tests on small synthetic inputs with hand-computed results, covering ties, nulls and duplicates."""

import pytest

from lacuna.jobs import discover_jobs
from lacuna.vocabulary import (
    COMMONS,
    ENTITY_URL,
    P_COMMON_NAME,
    P_DIFFERENT_FROM,
    P_SCIENTIFIC_NAME,
    P_SUBCLASS_OF,
    TAXON,
)
from tests.builders import Tables
from tests.comparison import assert_rows_equal

JOBS = discover_jobs()


@pytest.fixture
def tables() -> Tables:
    return Tables()


@pytest.fixture
def run(spark, tables, tmp_path):
    """Return a function that runs a job by name on the rows added to ``tables``."""
    return lambda name, **options: JOBS[name](
        spark, tables.write(tmp_path / name), **options
    )


def add_terms(tables: Tables, term_type: str, *rows: tuple) -> None:
    for entity, *text_and_language in rows:
        tables.term(entity, term_type, *text_and_language)


def add_common_names(tables: Tables, entity: str, *names_and_languages: tuple) -> None:
    for name, language in names_and_languages:
        tables.statement(entity, P_COMMON_NAME, name, "string", language)


def test_clash_requires_distinct_items_with_same_label_description_and_language(
    tables, run
):
    for entity in ("Q9", "Q10", "Q10"):
        tables.item(entity, TAXON, label="otter", description="genus")
    tables.item("Q1", TAXON, label="Otter", description="genus")
    tables.item("Q2", TAXON, label="otter")
    tables.term("Q2", "description", "genus", "es")
    for entity in ("Q3", "Q3", None):
        tables.term(entity, "label", "mink")
        tables.term(entity, "description", "genus")
    assert_rows_equal(
        run("label_description_clashes"),
        [("en", "otter", "genus", id_, 2, "Q10") for id_ in ("Q9", "Q10")],
    )


def test_link_in_either_direction_disambiguates_homonyms(tables, run):
    add_terms(
        tables,
        "label",
        ("Q1", "Ray"),
        ("Q1", "ray"),
        ("Q2", "RAY"),
        ("Q3", "ray"),
        ("Q4", "ray "),
    )
    tables.term("Q5", "alias", "ray")
    for source, target in [
        ("Q1", "Q2"),
        ("Q2", "Q1"),
        ("Q3", "Q1"),
        ("Q3", "Q3"),
        ("Q2", None),
    ]:
        tables.statement(source, P_DIFFERENT_FROM, target)
    tables.statement("Q2", P_DIFFERENT_FROM, "Q3", best_rank=False)
    assert_rows_equal(
        run("unlinked_homonyms"), [("Q2", "ray", 2, 1), ("Q3", "ray", 2, 1)]
    )


def test_selects_most_frequent_new_name_from_linked_commons(tables, run):
    tables.item("Q1", TAXON, label="Lutra", common_name="otter")
    tables.item("Q2", TAXON)
    tables.item("Q3", TAXON, alias="beast")
    groups_by_label = {
        "otter": "Q1",
        "Q10 kind": "Q1 Q2",
        "water dog": "Q1 Q1 Q2",
        "beast": "Q1 Q2 Q3 Q999",
    }
    for i, (label, groups) in enumerate(
        [*groups_by_label.items(), ("water dog", "Q1")], start=20
    ):
        tables.item(f"Q{i}", COMMONS, label=label, groups=groups.split())
    expected = [
        ("Q1", 5, 2, "water dog", True),
        ("Q2", 3, 2, "beast", False),
        ("Q3", 1, 0, None, False),
    ]
    assert_rows_equal(run("taxon_names_via_commons"), expected)


def test_fallback_chain_stops_at_cycle_or_after_unknown_code(tables, run):
    for code, fallback in {
        "en": None,
        "es": "de",
        "de": "es",
        "nn": "nb",
        "fo": "nn",
    }.items():
        tables.add("language_codes", code, code, fallback)
    for entity in ("Q1", "Q2", "Q3"):
        tables.item(entity, TAXON)
    add_terms(
        tables,
        "label",
        ("Q1", "a", "es"),
        ("Q1", "b", "es"),
        ("Q2", "c", "nb"),
        ("Q3", "", "en"),
        ("Q4", "d"),
    )
    expected = [
        ("en", 0, 0, 3),
        ("es", 1, 0, 2),
        ("de", 0, 1, 2),
        ("nn", 0, 1, 2),
        ("fo", 0, 1, 2),
    ]
    assert_rows_equal(run("fallback_label_coverage"), expected)


def test_label_source_language_is_ranked_by_item_count_then_code(tables, run):
    add_terms(
        tables, "label", ("Q1", "b", "fr"), ("Q1", "B", "fr"), *[("Q1", "x", "de")] * 5
    )
    add_terms(
        tables,
        "label",
        ("Q2", "c", "fr"),
        ("Q2", "c"),
        ("Q3", "d", "en-gb"),
        ("Q3", "e", "EN"),
        ("Q3", ""),
    )
    add_terms(tables, "description", ("Q3", "genus"), ("Q4", "genus"))
    assert_rows_equal(
        run("english_label_gaps"),
        [("Q1", 2, "fr", "B", False), ("Q3", 2, "EN", "e", True)],
    )


def test_taxon_with_any_vernacular_label_is_not_scientific_only(tables, run):
    for entity, name in [
        ("Q1", "Lutra"),
        ("Q1", "Lontra"),
        ("Q2", "Meles"),
        ("Q3", ""),
    ]:
        tables.item(entity, TAXON)
        tables.statement(entity, P_SCIENTIFIC_NAME, name, "string")
    add_terms(
        tables,
        "label",
        ("Q1", "LUTRA"),
        ("Q1", "lontra"),
        ("Q2", "Meles"),
        ("Q2", "badger"),
        ("Q3", "mink"),
    )
    add_terms(tables, "label", ("Q1", "Lutra ", "es"), ("Q4", "no taxon", "de"))
    assert_rows_equal(
        run("scientific_name_labels"), [("en", 3, 1, 1, 1), ("es", 1, 0, 0, 1)]
    )


def test_label_rank_includes_aliases_and_treats_missing_weight_as_zero(tables, run):
    terms = [
        ("Q1", "alias", 0.5),
        ("Q9", "label", None),
        ("Q10", "label", float("nan")),
        ("Q2", "label", -1.0),
    ]
    for entity, term_type, weight in [
        *terms,
        ("Q3", "label", -2.0),
        ("Q3", "alias", 0.9),
    ]:
        tables.term(
            entity,
            term_type,
            "Ray" if term_type == "label" else "ray",
            term_weight=weight,
        )
    ranks = {"Q3": 1, "Q10": 3, "Q9": 4, "Q2": 5}
    assert_rows_equal(
        run("own_label_rank"),
        [(entity, "ray", 4, rank, True) for entity, rank in ranks.items()],
    )


def test_autocomplete_matches_any_item_name_and_ranks_exact_matches_first(tables, run):
    long_name = "x" * 600
    names = [
        ("Q1", "Rays", 3),
        ("Q2", "ray", 1),
        ("Q2", "rat", 2),
        ("Q3", "RAY", 1),
        ("Q10", "ray", 1),
    ]
    names += [
        ("Q4", f"{long_name}ab", 0),
        ("Q5", f"{long_name}🦦b", 0),
        ("Q5", "é", None),
        ("Q5", "É", float("nan")),
    ]
    for entity, name, weight in names:
        tables.term(entity, "alias", name, term_weight=weight)
    tables.term("Q3", "label", "ray", "es")
    expected = [
        ("Q1", "rays", 1, 1),
        ("Q2", "ray", 1, 3),
        ("Q2", "rat", 1, 3),
        ("Q10", "ray", 3, None),
    ]
    expected += [
        ("Q3", "ray", None, None),
        ("Q4", f"{long_name}ab", 1, 1),
        ("Q5", f"{long_name}🦦b", 1, 601),
    ]
    expected += [("Q5", "é", 1, 1), ("Q3", "ray", 1, 1)]
    assert_rows_equal(run("autocomplete_reach", shown=2).drop("language"), expected)


def test_alias_listing_shows_entity_and_language_once_per_group(tables, run):
    tables.item("Q9", TAXON, alias="z")
    tables.item("Q10", TAXON, alias="a")
    add_terms(
        tables,
        "alias",
        ("Q10", "a"),
        ("Q10", "B"),
        ("Q10", "a", "es"),
        ("Q10", "c", "de"),
        ("Q11", "d"),
    )
    assert_rows_equal(
        run("alias_listing_runs"),
        [
            (1, "Q10", "en", "B", "Q10", "English", 3, 2),
            (2, "Q10", "en", "a", None, None, 3, 2),
            (3, "Q10", "es", "a", None, "Spanish", 3, 1),
            (4, "Q9", "en", "z", "Q9", "English", 1, 1),
        ],
    )


def test_class_sizes_count_distinct_members_with_cycles_and_classes_as_members(
    tables, run
):
    for subclass, superclass in [
        ("Q1", "Q2"),
        ("Q2", "Q1"),
        ("Q2", "Q3"),
        ("Q4", "Q3"),
        ("Q5", "Q5"),
        ("Q3", None),
    ]:
        tables.statement(subclass, P_SUBCLASS_OF, superclass)
    for class_id in ("Q1", "Q1", "Q4"):
        tables.item("Q20", class_id, label="otter")
    tables.item("Q21", "Q2")
    tables.item("Q1", "Q6")
    sizes = [
        ("Q1", 1, 2, 1),
        ("Q2", 1, 2, 1),
        ("Q3", 0, 2, 1),
        ("Q4", 1, 1, 1),
        ("Q6", 1, 1, 0),
    ]
    assert_rows_equal(run("class_sizes_with_subclasses"), sizes)
    assert_rows_equal(
        run("hierarchy_loops").drop("property"),
        [("Q1", "Q1", 2), ("Q2", "Q1", 2), ("Q5", "Q5", 1)],
    )


def test_association_rule_thresholds_are_inclusive_and_smallest_property_breaks_ties(
    tables, run
):
    for i in range(20):
        properties = ["P9", "P9", "P10", *(["P1"] * (i < 14)), *(["P2"] * (i >= 7))]
        for prop in properties:
            tables.statement(f"Q{i}", prop, "Q99")
    tables.statement("Q19", "P1", None)
    assert_rows_equal(
        run("missing_property_suggestions"),
        [(f"Q{n}", "P1", "P10", 14, 0.7) for n in range(14, 20)],
    )


def test_conflicting_bindings_resolve_to_min_text(tables, run):
    q1_url, q9_url, q10_url = (ENTITY_URL + id_ for id_ in ("Q1", "Q9", "Q10"))
    tables.add(
        "commons_bindings", q1_url, "Q1", "", q9_url, "nine", "_:b1", "blank", "b, a"
    )
    tables.add(
        "commons_bindings", q1_url, "ray", "fish", q9_url, "Q9", None, None, "a, , c "
    )
    tables.add("commons_bindings", q1_url, "skate", None, q10_url, "", "", None, None)
    tables.add("commons_bindings", q9_url, "Q9", None, None, "stray", q1_url, "ray", "")
    tables.add("commons_bindings", "Q2x", "lost", None, None, None, None, None, None)
    assert_rows_equal(
        run("commons_profiles_from_bindings"),
        [
            ("Q1", "ray", "fish", ["a", "b", "c "], [("Q10", None), ("Q9", "Q9")], []),
            ("Q9", None, None, [], [], [("Q1", "ray")]),
        ],
    )
    assert_rows_equal(
        run("bindings_field_rates").select("with_value", "total", "prop"),
        [(1, 2, "50.0%")] * 5,
    )


def test_load_validation_counts_rows_per_failed_check_including_duplicates(tables, run):
    tables.term("Q1", "label", " ", term_entity_id=1)
    tables.term("Q1", None, "", term_entity_id=2)
    tables.term("P1", "label", None, term_entity_id=1, term_entity_type="property")
    for value in ("Q1", "q1", "Q1\n", "", None):
        existing_id = tables.statement("Q1", "P31", value, best_rank=False)
    tables.statement("Q1", "P1843", "otter", "string")
    for statement_id, value in [(existing_id, None), ("unknown", ""), ("unknown", "")]:
        tables.add("statement_qualifiers", statement_id, "P642", value)
    expected = {
        ("entity_terms", 3): {"missing_field": 1, "no_text": 2, "id_mismatch": 1},
        ("entity_statements", 6): {"no_value": 2, "bad_item_id": 2, "untagged_name": 1},
        ("statement_qualifiers", 3): {"no_value": 3, "orphan": 2},
    }
    rows = [
        (table, *check_result, total)
        for (table, total), checks in expected.items()
        for check_result in checks.items()
    ]
    assert_rows_equal(run("graph_load_validation"), rows)


def test_name_is_reported_once_per_defect(tables, run):
    # These names are intentionally malformed.
    defects_by_name = {
        " <i>ray</i>": ["stray_space", "markup"],
        "sea  ray": ["stray_space"],
        "sea\N{NO-BREAK SPACE}ray": ["odd_white_space"],
        "r\N{CYRILLIC SMALL LETTER A}y": ["mixed_scripts"],
        "raye\N{COMBINING ACUTE ACCENT}": ["separate_accent"],
        "rayé скат, 1 < 2 & 3": [],
    }
    add_terms(tables, "label", *[("Q1", text) for text in defects_by_name] * 2)
    tables.term("Q1", "description", " not a name ")
    expected = [
        (text, defect)
        for text, defects in defects_by_name.items()
        for defect in defects
    ]
    assert_rows_equal(run("name_text_defects").select("text", "defect"), expected)


def test_gap_worklist_includes_all_incomplete_taxons(tables, run):
    tables.item("Q1", TAXON, label="a", description="b", alias="c", common_name="d")
    tables.item("Q2", TAXON, label="", description="b", common_name="d")
    tables.item("Q3", TAXON, label="a", description="b")
    expected = [
        ("Q2", True, 2, "alias(es), label"),
        ("Q3", False, 2, "alias(es), taxon common name(s)"),
    ]
    assert_rows_equal(run("taxon_gap_worklist"), expected)


def test_relative_completeness_weights_properties_by_frequency_in_class(tables, run):
    for entity, class_id in [
        ("Q1", TAXON),
        ("Q2", TAXON),
        ("Q3", TAXON),
        ("Q4", COMMONS),
    ]:
        tables.item(entity, class_id)
    for entity, prop, value in [
        ("Q1", "P1", "Q8"),
        ("Q1", "P1", "Q9"),
        ("Q1", "P2", "Q9"),
        ("Q2", "P1", "Q9"),
    ]:
        tables.statement(entity, prop, value)
    tables.statement("Q3", "P1", None)
    scores_df = run("relative_item_completeness").drop("class_id")
    assert_rows_equal(
        scores_df, [("Q1", 2, 1.0), ("Q2", 1, 2 / 3), ("Q3", 0, 0.0), ("Q4", 0, None)]
    )


def test_export_combinations_break_frequency_ties_by_name(tables, run):
    tables.lines(
        "rollup_lines",
        *["Q1\tlabel\tLutra\tNULL\totter"] * 2,
        "Q2\talias\tunused\tbrock\tNA",
    )
    tables.lines("rollup_lines", "Q3\talias\tunused\t\t")
    assert_rows_equal(
        run("export_completeness_combinations"),
        [
            (1, 1, "alias(es)", 1, 2, "50.000%"),
            (2, 2, "label, taxon common name(s)", 1, 2, "50.000%"),
        ],
    )


def test_term_profiles_keep_min_text_and_distinct_unsplit_aliases(tables, run):
    add_terms(
        tables,
        "label",
        ("Q1", "otter"),
        ("Q1", "Otter"),
        ("Q2", ""),
        ("Q2", "mink", None),
        (None, "mink"),
    )
    add_terms(tables, "alias", ("Q1", "b, c"), ("Q1", "a"), ("Q1", "a"))
    tables.term("Q1", "description", "nutria", "es")
    tables.term("P1", "label", "rank", term_entity_type="property")
    expected = [
        ("Q1", "en", "Otter", None, ["a", "b, c"]),
        ("Q1", "es", None, "nutria", []),
    ]
    assert_rows_equal(run("multilingual_term_profiles"), expected)


def test_common_names_extract_deduplicates_without_normalizing(tables, run):
    tables.item("Q1", TAXON, common_name="otter")
    tables.item("Q2", COMMONS, common_name="mink")
    names = ["otter", "Otter", " otter", "NA", 'sea\t"otter"']
    add_common_names(
        tables,
        "Q1",
        *((name, "en") for name in [*names, "", None]),
        ("utter", "en-gb"),
        ("lutra", None),
    )
    tables.statement("Q1", P_COMMON_NAME, "water dog", "string", "en", best_rank=False)
    assert_rows_equal(
        run("taxon_common_names_extract"), [("Q1", name) for name in names]
    )


def test_union_does_not_deduplicate_across_extracts(tables, run):
    tables.item("Q1", TAXON, common_name="otter", alias="otter", label="Lutra")
    tables.item("Q2", COMMONS, common_name="mink", alias="mink")
    add_common_names(tables, "Q1", ("otter", "en"), ("nutria", "es"), ("lutra", None))
    names = [
        (1, "taxon_common_names", "Q1", *name, None)
        for name in [("en", "otter"), ("es", "nutria")]
    ]
    assert_rows_equal(
        run("tagged_extracts_union"),
        [*names, (2, "aliases", "Q1", "en", None, "otter")],
    )


def test_combinations_include_taxons_with_all_fields_missing(tables, run):
    for entity in ("Q1", "Q1", "Q2"):
        tables.item(entity, TAXON, label="Lutra", common_name="otter")
    tables.item("Q3", TAXON, description="genus", alias="mink")
    tables.item("Q4", TAXON, label="")
    tables.term("Q4", "label", "nutria", "es")
    expected = [
        (True, False, False, True, 2, 0.5),
        (False, True, True, False, 1, 0.25),
        (*[False] * 4, 1, 0.25),
    ]
    assert_rows_equal(run("whole_class_combinations"), expected)


def test_empty_population_yields_row_with_null_ratios(tables, run):
    tables.item("Q1", TAXON, alias="otter", label="Lutra")
    tables.item("Q1", TAXON, common_name="otter", label="Lutra lutra")
    tables.item("Q2", TAXON, common_name="mink")
    expected = [
        ("sample", 2, 1, 0, 0.5, 0.0),
        ("rest", 0, 0, 0, None, None),
        ("all", 2, 1, 0, 0.5, 0.0),
    ]
    assert_rows_equal(run("taxon_sample_bias"), expected)


def test_completeness_counts_item_in_each_class_and_language(tables, run):
    tables.item("Q1", "Q7", label="otter", description="genus", alias="Lutra")
    tables.item("Q1", "Q8", label="Otter")
    tables.item("Q2", "Q7")
    tables.item("Q3", "Q9")
    tables.item("Q4", None, label="mink")
    tables.term("Q2", "alias", "nutria", "es")
    expected = [
        ("Q7", "en", 2, 1, 1, 1, 1, 0.5),
        ("Q7", "es", 2, 0, 0, 1, 0, 0.0),
        ("Q8", "en", 1, 1, 1, 1, 1, 1.0),
    ]
    assert_rows_equal(run("completeness_by_class_and_language"), expected)


def test_property_coverage_counts_distinct_members_with_non_null_best_rank_values(
    tables, run
):
    for entity, class_id in [("Q1", "Q7"), ("Q1", "Q7"), ("Q1", "Q8"), ("Q2", "Q7")]:
        tables.item(entity, class_id)
    for entity, value in [("Q1", "Q5"), ("Q1", "Q6"), ("Q2", None), ("Q3", "Q5")]:
        tables.statement(entity, "P2", value)
    tables.statement("Q2", "P2", "Q5", best_rank=False)
    assert_rows_equal(
        run("property_coverage_by_class"),
        [("Q7", "P2", 2, 1, 0.5), ("Q8", "P2", 1, 1, 1.0)],
    )


def test_qualifier_coverage_includes_statements_of_any_rank_or_value(tables, run):
    current_id = tables.statement("Q1", "P2", "Q5")
    superseded_id = tables.statement("Q1", "P2", None, best_rank=False)
    unqualified_id = tables.statement("Q2", "P2", "Q5")
    tables.statement("Q3", "P2", "Q5")
    tables.rows["entity_statements"] *= 2
    for statement_id, value in [
        (current_id, "a"),
        (current_id, "a"),
        (current_id, "b"),
        (superseded_id, "A"),
        (unqualified_id, None),
    ]:
        tables.add("statement_qualifiers", statement_id, "P3", value)
    tables.add("statement_qualifiers", "S0", "P3", "c")
    assert_rows_equal(run("qualifier_coverage"), [("P2", "P3", 4, 2, 0.5, 1, 3)])


def test_unlabelled_targets_with_equal_in_degree_share_priority(tables, run):
    tables.item("Q1", COMMONS, groups=["Q7", "Q9"])
    for source, target in [
        ("Q1", "Q7"),
        ("Q2", "Q7"),
        ("Q8", "Q8"),
        ("Q2", "Q8"),
        ("Q2", None),
    ]:
        tables.statement(source, "P2", target)
    tables.statement("Q3", "P2", "Q9", best_rank=False)
    tables.statement("Q3", "P3", "Q9", "string")
    add_terms(tables, "label", (COMMONS, "commons"), ("Q7", "nutria", "es"), ("Q8", ""))
    assert_rows_equal(
        run("unlabelled_link_targets"), [("Q7", 2, 1), ("Q8", 2, 1), ("Q9", 1, 3)]
    )


def test_common_name_matches_only_label_or_alias_in_same_language(tables, run):
    tables.item("Q1", TAXON, label="OTTER", alias="Éland", description="water dog")
    english_names = ["otter", "éland", "water dog", "Water Dog", "otter "]
    add_common_names(
        tables,
        "Q1",
        *((name, "en") for name in english_names),
        ("Otter", "de"),
        ("lutra", None),
    )
    expected = [
        ("en", "water dog", "Water Dog", True),
        ("en", "otter ", "otter ", True),
    ]
    expected += [("de", "otter", "Otter", False)]
    assert_rows_equal(
        run("common_names_missing_from_terms"), [("Q1", *row) for row in expected]
    )


def test_language_histogram_includes_zero_bucket_for_unlabelled_items(tables, run):
    tables.item("Q1", TAXON, label="otter")
    tables.item("Q1", COMMONS, label="Otter")
    tables.item("Q2", TAXON, alias="mink")
    add_terms(tables, "label", ("Q1", "nutria", "es"), ("Q2", "mink", None))
    expected = [(TAXON, 0, 1, 2, 1.0), (TAXON, 2, 1, 1, 0.5), (COMMONS, 2, 1, 1, 1.0)]
    assert_rows_equal(run("label_language_histogram"), expected)


def test_one_way_links_report_reason_for_missing_reverse_link(tables, run):
    for target in ("Q1", "Q2", "Q3", "Q4", "Q5", "Q5", None):
        tables.statement("Q1", P_DIFFERENT_FROM, target)
    tables.statement("Q2", P_DIFFERENT_FROM, "Q1")
    tables.statement("Q3", P_DIFFERENT_FROM, "Q1", best_rank=False)
    tables.statement("Q4", "P2", None, best_rank=False)
    expected = [
        ("Q1", "Q3", "superseded"),
        ("Q1", "Q4", "missing"),
        ("Q1", "Q5", "unknown_target"),
    ]
    assert_rows_equal(run("one_way_different_from"), expected)


def test_placeholder_label_is_classified_as_id_only_on_full_match(tables, run):
    kinds = {
        "Q1": "own_id",
        "Q01": "other_id",
        "Q1 ": "prefix_only",
        "Q2\n": "prefix_only",
        "Q10 kind": "prefix_only",
    }
    add_terms(
        tables,
        "label",
        *(("Q1", label) for label in [*kinds, "Q1", "q1", " Q1", "Q", "Q٣"]),
    )
    tables.term("Q2", "alias", "Q2")
    assert_rows_equal(
        run("placeholder_labels"),
        [("Q1", "en", label, kind) for label, kind in kinds.items()],
    )


def test_term_conflict_requires_distinct_texts_and_orders_them_by_row_id(tables, run):
    add_terms(
        tables,
        "label",
        ("Q1", "otter"),
        ("Q1", "otter"),
        ("Q1", "Otter"),
        ("Q1", ""),
        ("Q1", "nutria", "es"),
    )
    add_terms(tables, "description", ("Q1", "genus"), ("Q1", "genus"))
    add_terms(tables, "alias", ("Q1", "Lutra"), ("Q1", "water dog"))
    assert_rows_equal(
        run("conflicting_terms"), [("Q1", "en", "label", 2, 3, "otter", "Otter")]
    )


def test_search_key_normalization_only_trims_spaces_and_lowercases(tables, run):
    texts_and_keys = [
        (" Sea  Otter ", "sea  otter"),
        ("  ", "x"),
        (None, "x"),
        ("Mink", None),
        ("Mink", ""),
    ]
    texts_and_keys += [("Éland", "eland"), ("ray\t", "ray")]
    for row_id, (text, key) in enumerate(texts_and_keys):
        tables.term(
            None,
            "label",
            text,
            None,
            term_row_id=row_id,
            term_search_key=key,
            term_entity_type="property",
        )
    missing = [(3, None, "mink", "missing"), (4, "", "mink", "missing")]
    assert_rows_equal(
        run("search_key_audit"),
        [*missing, (5, "eland", "éland", "stale"), (6, "ray", "ray\t", "stale")],
    )


def test_alias_reconciliation_covers_only_staged_entities(tables, run):
    staged_rows = [
        ("Q1", "a"),
        ("Q1", "a"),
        ("Q2", "a"),
        ("Q2", "b"),
        ("Q3", "a"),
        ("Q4", "a"),
    ]
    for row in [
        *staged_rows,
        ("Q5", ""),
        ("Q5", None),
        (None, "a"),
        ("entity", "alias"),
    ]:
        tables.add("staged_aliases", *row)
    add_terms(
        tables,
        "alias",
        ("Q1", "a"),
        ("Q1", "b", "es"),
        ("Q2", "a"),
        ("Q2", "a"),
        ("Q3", "A"),
        ("Q5", "a"),
    )
    expected = [("Q1", 1, 0, 0, "same"), ("Q2", 1, 1, 0, "overlap")]
    expected += [("Q3", 0, 1, 1, "disjoint"), ("Q4", 0, 1, 0, "disjoint")]
    assert_rows_equal(run("alias_source_reconciliation"), expected)


def test_item_with_same_label_and_alias_counts_as_labelled(tables, run):
    add_terms(tables, "label", ("Q9", "Ray"), ("Q2", "ray", "es"), ("Q3", "mink"))
    add_terms(
        tables,
        "alias",
        ("Q9", "ray"),
        ("Q10", "RAY"),
        ("Q10", "ray"),
        ("Q3", "Mink"),
        ("Q4", "ray "),
    )
    tables.term("Q1", "description", "ray")
    assert_rows_equal(run("ambiguous_names"), [("en", "ray", 2, 1, 1, "Q10")])


def test_word_index_counts_repeated_words_but_deduplicates_terms(tables, run):
    add_terms(
        tables,
        "label",
        ("Q1", "Lutra lutra"),
        ("Q1", "Lutra lutra"),
        ("Q3", "lutra", "es"),
        ("Q3", "?"),
    )
    tables.term("Q1", "alias", "LUTRA-2")
    tables.term("Q2", "description", "lutra_café")
    expected = [
        ("lutra", "Q1", 3, 0, 2),
        ("lutra", "Q2", 0, 1, 2),
        ("2", "Q1", 1, 0, 1),
        ("café", "Q2", 0, 1, 1),
    ]
    assert_rows_equal(run("search_word_index"), expected)


def test_clusters_use_undirected_links_and_lexicographically_smallest_id(tables, run):
    for source, target in [
        ("Q9", "Q2"),
        ("Q2", "Q9"),
        ("Q10", "Q2"),
        ("Q2", "Q2"),
        ("Q5", "Q5"),
        ("Q6", None),
    ]:
        tables.statement(source, P_DIFFERENT_FROM, target)
    tables.statement("Q9", P_DIFFERENT_FROM, "Q1", best_rank=False)
    assert_rows_equal(
        run("different_from_clusters"),
        [("Q9", "Q10", 3, 1), ("Q2", "Q10", 3, 2), ("Q10", "Q10", 3, 1)],
    )


def test_similar_pairs_require_min_name_count_and_jaccard_similarity(tables, run):
    names = {
        "Q9": "abcdefghij",
        "Q10": "ABCDEFGg",
        "Q2": "efghij",
        "Q3": "xyz",
        "Q4": "xyz",
    }
    add_terms(
        tables,
        "alias",
        *((entity, letter) for entity, letters in names.items() for letter in letters),
    )
    add_terms(tables, "label", *(("Q5", letter, "es") for letter in names["Q9"]))
    assert_rows_equal(run("similar_item_pairs"), [("Q10", "Q9", 7, 0.7)])


def test_stock_description_requires_one_percent_of_rows_including_duplicates(
    tables, run
):
    texts = [*["genus"] * 197, "Genus", "Genus", "river", "", None]
    add_terms(
        tables, "description", *(("Q1", text) for text in texts), ("Q1", "river", "es")
    )
    expected = [
        ("en", "genus", 197, 200),
        ("en", "Genus", 2, 200),
        ("es", "river", 1, 1),
    ]
    assert_rows_equal(run("approx_stock_descriptions"), expected)


def test_quantiles_count_distinct_terms_and_include_members_without_terms(tables, run):
    for entity in ("Q1", "Q2"):
        tables.item(entity, "Q7")
    for class_id in ("Q7", "Q7", "Q8"):
        tables.item("Q3", class_id, label="otter", alias="otter")
    add_terms(tables, "label", ("Q3", "otter", "es"), ("Q1", ""))
    tables.term("Q2", None, "mink")
    assert_rows_equal(
        run("approx_terms_per_item_quantiles"), [("Q7", 3, 0, 3, 3), ("Q8", 1, 3, 3, 3)]
    )
