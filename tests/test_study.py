"""Tests for the completeness study, using a graph small enough to verify by hand."""

import datetime
import inspect

import pytest
from pyspark.sql import DataFrameWriter

from lacuna.operators.patterns import create_entity_df
from lacuna.plans.extracts.bilingual import bilingual_extract
from lacuna.plans.extracts.commons import commons_flat_extract, commons_profiles
from lacuna.plans.extracts.taxons import taxon_aliases_extract, taxon_profiles
from lacuna.plans.listings.bilingual import bilingual_summary
from lacuna.plans.listings.profiles import commons_listing, taxon_listing
from lacuna.plans.search.indexing import qualified_statement_search, statement_keywords
from lacuna.plans.study import commons, taxons
from lacuna.plans.study.report import study_report_from_snapshots, write_report
from lacuna.plans.study.run import completeness_study_run
from lacuna.specs import spec_sql
from lacuna.vocabulary import COMMONS, TAXON
from tests.awkward import build_edge_case_tables
from tests.builders import Tables
from tests.comparison import assert_matches_sql, assert_rows_equal, read_output_lines


def link(entity: str) -> str:
    return f'<a href="https://kg.example/entity/{entity}">{entity}</a>'


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    tables = Tables()
    tables.item(
        "Q1",
        TAXON,
        label="Lutra <1>",
        description="genus",
        alias="Lutra, 1762",
        common_name="otter",
    )
    tables.term("Q1", "alias", "NA")
    tables.term("Q1", "label", "nutrias", "es")
    tables.item("Q2", TAXON, common_name="stoat")
    tables.item("Q10", TAXON, label="Meles", alias="badgers")
    tables.item("Q4", TAXON, label="Martes")
    tables.item("Q5", TAXON)
    tables.term("Q5", "alias", "other variant", "en-gb")
    tables.term("Q5", "label", "not an item", term_entity_type="property")
    tables.statement("Q6", "P31", TAXON, best_rank=False)
    tables.term("Q6", "alias", "no longer a taxon")

    tables.item(
        "Q20",
        COMMONS,
        groups=["Q1"],
        label="otter",
        description="animal",
        alias="water dog",
    )
    tables.term("Q20", "label", "nutria", "es")
    tables.add(
        "statement_qualifiers",
        tables.statement("Q20", "P31", "Q99", best_rank=False),
        "P642",
        "Q2",
    )
    tables.statement("Q20", "P1889", "Q21")
    tables.statement("Q20", "P1889", "Q4")
    tables.item("Q21", COMMONS, label="Q10 enzyme")
    tables.term(COMMONS, "label", "named group")
    tables.term(COMMONS, "label", "grupo", "es")
    for position, entity in enumerate(["Q20", "Q2", "Q10"], start=1):
        tables.add("review_list", position, entity)
    return tables.write(tmp_path_factory.mktemp("study"))


def test_profiles_preserve_values_and_include_taxons_without_terms(spark, data_dir):
    assert_rows_equal(
        taxon_profiles(spark, data_dir),
        [
            ("Q1", "genus", ["Lutra <1>"], ["Lutra, 1762", "NA"], ["otter"]),
            ("Q2", None, [], [], ["stoat"]),
            ("Q10", None, ["Meles"], ["badgers"], []),
        ],
    )


def test_extract_overwrites_previous_output(spark, data_dir, tmp_path):
    taxon_aliases_extract(spark, data_dir, output_dir=str(tmp_path))
    taxon_aliases_extract(spark, data_dir, language="en-gb", output_dir=str(tmp_path))
    assert read_output_lines(tmp_path / "taxon_aliases") == [
        "entity\talias",
        "Q5\tother variant",
    ]


def test_combinations_are_ordered_by_frequency_and_then_name(spark, data_dir):
    assert [
        tuple(row)
        for row in taxons.taxon_completeness_combinations(spark, data_dir).collect()
    ] == [
        (1, 4, "alias(es), description, label, taxon common name(s)", 1, 3, "33.333%"),
        (2, 2, "alias(es), label", 1, 3, "33.333%"),
        (3, 1, "taxon common name(s)", 1, 3, "33.333%"),
    ]


def test_missingness_denominator_defaults_to_incomplete_taxons(spark, data_dir):
    def get_proportions(**options):
        return taxons.taxon_missingness_combinations(spark, data_dir, **options).select(
            "n_fields", "prop"
        )

    assert_rows_equal(get_proportions(), [(2, "50.000%"), (3, "50.000%")])
    assert_rows_equal(
        get_proportions(include_complete=True),
        [(0, "33.333%"), (2, "33.333%"), (3, "33.333%")],
    )


def test_population_coverage_compares_sample_to_entire_class(spark, data_dir):
    coverage_df = taxons.taxon_population_coverage(spark, data_dir, as_of="2024-03-01")
    assert_rows_equal(
        coverage_df,
        [(5, 3, 2, 2, "3", "60.00%", "40.000%", "40.000%", datetime.date(2024, 3, 1))],
    )


def test_class_and_language_are_configurable(spark, data_dir):
    assert_rows_equal(taxons.labelled_taxon_count(spark, data_dir), [(5, 3, 2, 0.6)])
    assert_rows_equal(
        taxons.labelled_taxon_count(spark, data_dir, class_id=COMMONS, language="es"),
        [(2, 1, 1, 0.5)],
    )


def test_id_like_label_is_dropped_for_item_but_kept_for_linked_items(spark, data_dir):
    groups = [("Q1", "Lutra <1>"), ("Q2", "Q2")]
    different_from = [("Q21", "Q10 enzyme"), ("Q4", "Martes")]
    assert_rows_equal(
        commons_profiles(spark, data_dir),
        [
            ("Q20", "otter", "animal", ["water dog"], groups, different_from),
            ("Q21", None, None, [], [], []),
        ],
    )


def test_flat_extract_contains_cross_product_of_groups_and_links(spark, data_dir):
    flat_df = commons_flat_extract(spark, data_dir).select(
        "item", "group_item", "different_from"
    )
    pairs = [
        ("Q20", group, linked_item)
        for group in ("Q1", "Q2")
        for linked_item in ("Q21", "Q4")
    ]
    assert_rows_equal(flat_df, [*pairs, ("Q21", None, None)])


def test_item_without_fields_counts_in_rates_but_not_in_combinations(spark, data_dir):
    assert_rows_equal(
        commons.commons_field_rates(spark, data_dir).select("total", "prop"),
        [(2, "50.0%")] * 5,
    )
    richness_df = commons.commons_combinations_by_richness(spark, data_dir)
    assert_rows_equal(
        richness_df.select("n_fields", "total", "prop"), [(5, 1, "100.00%")]
    )


def test_bilingual_extract_includes_only_items_and_groups_labelled_in_row_language(
    spark, data_dir, tmp_path
):
    bilingual_extract(spark, data_dir, output_dir=str(tmp_path))
    assert [
        line.split("\t")
        for line in read_output_lines(tmp_path / "bilingual_extract")[1:]
    ] == [
        [
            "1",
            "Q20",
            "otter",
            "en",
            "animal",
            COMMONS,
            "named group",
            "NA",
            "water dog",
            "Q1",
            "Lutra <1>",
        ],
        [
            "1",
            "Q20",
            "nutria",
            "es",
            "NA",
            COMMONS,
            "named group",
            "NA",
            "NA",
            "Q1",
            "nutrias",
        ],
        ["3", "Q10", "Meles", "en", "NA", TAXON, TAXON, "NA", "badgers", "NA", "NA"],
    ]


def test_summary_deduplicates_names_and_lists_one_alias_per_input_line(spark, tmp_path):
    tables = Tables()
    for name, alias in [("otter", "b"), ("Otter", "b"), ("otter", "NA"), ("NA", "a<")]:
        tables.lines(
            "extract_lines", f"1\tQ1\tLutra\ten\tNA\tQ9\tNA\t{name}\t{alias}\tNA\tNA"
        )
    aliases_html = '<ul style = "padding-left: 0;"><li>b</li><li>b</li><li>NA</li><li>a&lt;</li></ul>'
    assert_rows_equal(
        bilingual_summary(spark, tables.write(tmp_path), escape=True),
        [
            (
                link("Q1"),
                "English",
                "Lutra",
                "—",
                f"NA ({link('Q9')})",
                "—",
                "otter, Otter, —",
                aliases_html,
            )
        ],
    )


def test_listings_sort_ids_lexicographically(spark, data_dir):
    listing_df = taxon_listing(spark, data_dir).select("position", "item_shown")
    assert_rows_equal(
        listing_df,
        [
            (1, f"— ({link('Q2')})"),
            (2, f"Meles ({link('Q10')})"),
            (3, f"Lutra <1> ({link('Q1')})"),
        ],
    )


def test_listings_can_escape_html_in_nested_fields(spark, data_dir):
    groups_html = (
        commons_listing(spark, data_dir, escape=True)
        .filter("item = 'Q20'")
        .first()
        .groups
    )
    assert f"<td>{link('Q1')}</td><td>Lutra &lt;1&gt;</td>" in groups_html


def test_search_requires_qualifier_on_matching_statement(spark, data_dir):
    def search_entities(qualifier):
        return {
            row.entity
            for row in qualified_statement_search(
                spark, data_dir, qualifier=qualifier
            ).collect()
        }

    assert (
        search_entities(("P642", "Q1")),
        search_entities(("P642", "Q2")),
        search_entities(None),
    ) == ({"Q20"}, set(), {"Q20", "Q21"})


def test_qualified_statement_produces_plain_and_qualified_keywords(spark, data_dir):
    keywords = (
        statement_keywords(spark, data_dir).filter("entity = 'Q20'").first().keywords
    )
    assert keywords[2:] == [
        f"P31={COMMONS}",
        f"P31={COMMONS}[P642=Q1]",
        "P31=Q99",
        "P31=Q99[P642=Q2]",
    ]


def test_study_resumes_from_completed_stages_only_when_settings_match(
    spark, data_dir, tmp_path, monkeypatch
):
    def list_part_files(stage: str) -> set:
        return set((tmp_path / "study" / stage).glob("part-*"))

    first_run_rows = completeness_study_run(
        spark, data_dir, output_dir=str(tmp_path)
    ).collect()
    assert ("taxons", "label", 2, 3, 5) in first_run_rows and (
        "commons",
        "of_qualifier",
        1,
        2,
        2,
    ) in first_run_rows
    completed_files = list_part_files("taxon_aliases") | list_part_files(
        "taxon_profiles"
    )
    # Simulate partial output from a run that was interrupted while writing these stages.
    for stage in ("commons_profiles", "headline_counts"):
        next((tmp_path / "study" / stage).glob("_FINISHED_*")).unlink()
        list_part_files(stage).pop().write_bytes(b"cut off")

    assert_rows_equal(
        completeness_study_run(spark, data_dir, output_dir=str(tmp_path)),
        first_run_rows,
    )
    assert (
        list_part_files("taxon_aliases") | list_part_files("taxon_profiles")
        == completed_files
    )

    with monkeypatch.context() as patch:
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda *_: pytest.fail("a finished study wrote a table"),
        )
        assert_rows_equal(
            completeness_study_run(spark, data_dir, output_dir=str(tmp_path)),
            first_run_rows,
        )

    en_gb_rows = completeness_study_run(
        spark, data_dir, output_dir=str(tmp_path), language="en-gb"
    ).collect()
    assert ("taxons", "alias", 1, 1, 5) in en_gb_rows


def test_listings_filter_by_ids_before_numbering_rows(spark, data_dir):
    ids = ["Q1", "Q10", "Q10", "Q21", "q2", "Q999"]
    assert_rows_equal(
        taxon_listing(spark, data_dir, ids=ids).select("position", "entity"),
        [(1, "Q10"), (2, "Q1")],
    )
    assert_rows_equal(
        commons_listing(spark, data_dir, ids=ids).select("position", "item"),
        [(1, "Q21")],
    )


def test_report_reuses_study_snapshots_and_rebuilds_without_source_graph(
    spark, data_dir, tmp_path
):
    graph_dir = tmp_path / "graph"
    study_dir = tmp_path / "study"
    graph_dir.symlink_to(data_dir)
    completeness_study_run(spark, str(graph_dir), output_dir=str(tmp_path))
    snapshot_files = set(study_dir.glob("*/part-*"))
    report_rows = study_report_from_snapshots(
        spark, str(graph_dir), ids=["Q1", "Q2"], output_dir=str(tmp_path)
    ).collect()
    assert (
        "taxon_population_coverage",
        "sampled",
        None,
        3,
        5,
        "60.00%",
        None,
    ) in report_rows
    assert set(study_dir.glob("*/part-*")) == snapshot_files

    graph_dir.unlink()
    tables = write_report(str(study_dir), create_entity_df(spark, ["Q10"]))
    assert len(tables) == len(list((study_dir / "report").iterdir())) == 8
    assert_rows_equal(
        tables["taxon_listing"], taxon_listing(spark, data_dir, ids=["Q10"])
    )
    for job in (
        taxons.taxon_population_coverage,
        taxons.taxon_field_completeness,
        commons.commons_field_rates,
    ):
        assert_matches_sql(tables[job.__name__], spec_sql(job), data_dir)


@pytest.mark.parametrize(
    "job",
    [
        completeness_study_run,
        bilingual_extract,
        commons_flat_extract,
        taxon_profiles,
        taxons.taxon_presence_flags,
        commons.commons_presence_flags,
    ],
)
def test_default_property_ids_can_be_overridden(spark, awkward_dir, tmp_path, job):
    tables = build_edge_case_tables()
    property_map = {
        "P1843": "P1889",
        "P1889": "P1843",
        "P642": "P7006",
        "P7006": "P642",
    }
    for table in ("entity_statements", "statement_qualifiers"):
        rows = tables.rows[table]
        rows[:] = [
            row | {"property": property_map.get(row["property"], row["property"])}
            for row in rows
        ]
    options = {
        "common_name_property": "P1889",
        "different_from_property": "P1843",
        "of_qualifier": "P7006",
    }
    options = {
        name: value
        for name, value in options.items()
        if name in inspect.signature(job).parameters
    }
    assert_matches_sql(
        job(spark, tables.write(tmp_path), **options), spec_sql(job), awkward_dir
    )
