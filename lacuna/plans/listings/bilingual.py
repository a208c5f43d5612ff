"""Listings that show English and Spanish side by side."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.aggregates import collect_ordered, make_struct
from lacuna.functions.markup import (
    entity_link,
    escape_html,
    format_label_with_link,
    list_markup,
    fill_null_with_dash,
)
from lacuna.functions.text import LIST_SEPARATOR, recode
from lacuna.operators.ordering import with_group_row_numbers
from lacuna.operators.reshaping import map_text_columns
from lacuna.operators.skew import salted_join
from lacuna.plans.extracts.taxons import class_aliases
from lacuna.plans.ingest.saved_files import saved_extract_read
from lacuna.sources.tables import read_statements, read_terms
from lacuna.vocabulary import LANGUAGE_NAMES, TAXON
from lacuna.workspace import materialize


def bilingual_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    language_names: Mapping[str, str] = LANGUAGE_NAMES,
    escape: bool = False,
) -> DataFrame:
    """Aggregate saved extract lines that differ only in common name and alias into display rows.

    Common names are deduplicated and aliases are listed once per line, both in line order.
    Duplicate names and groups without aliases are dropped before their respective arrays are collected.
    """
    extracts = saved_extract_read(spark, data_dir)
    if escape:
        extracts = map_text_columns(extracts, escape_html)
    name = fill_null_with_dash(F.col("taxon_common_name")).alias("name")
    line_no = F.col("line_no")
    lines = materialize(
        extracts.select(
            _build_display_record(language_names).alias("shown"), line_no, name, "alias"
        )
    )
    display_rows = (
        lines.groupBy("shown", "name")
        .agg(F.min(line_no).alias("line_no"), F.count("alias").alias("n_aliases"))
        .groupBy("shown")
        .agg(
            collect_ordered(F.col("name"), line_no).alias("names"),
            (F.sum("n_aliases") > 0).alias("has_alias"),
        )
    )
    aliases = (
        salted_join(
            lines,
            display_rows.filter("has_alias").select("shown"),
            ["shown"],
            "left_semi",
        )
        .groupBy("shown")
        .agg(collect_ordered(F.col("alias"), line_no).alias("aliases"))
    )
    return display_rows.join(aliases, "shown", "left").select(
        "shown.*",
        F.array_join("names", LIST_SEPARATOR).alias("taxon_common_names"),
        list_markup(F.col("aliases")).alias("aliases"),
    )


def alias_listing_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language_names: Mapping[str, str] = LANGUAGE_NAMES,
) -> DataFrame:
    """List all taxon aliases in order, showing each entity or language only on the first row of its group.

    ``entity_rows`` and ``language_rows`` are the group sizes, used as row spans for merged cells.
    """
    terms = read_terms(spark, data_dir)
    statements = read_statements(spark, data_dir)
    aliases = class_aliases(terms, statements, class_id, list(language_names))
    return with_group_row_numbers(
        aliases, ["entity", "language"], ["alias"], position=True
    ).select(
        "position",
        *aliases.columns,
        F.when(F.col("entity_place") == 1, F.col("entity")).alias("entity_shown"),
        F.when(
            F.col("language_place") == 1, recode(F.col("language"), language_names)
        ).alias("language_shown"),
        "entity_rows",
        "language_rows",
    )


def _build_display_record(language_names: Mapping[str, str]) -> Column:
    group = F.col("group_item")
    group_label = F.col("group_label")
    return make_struct(
        entity=entity_link(F.col("entity")),
        language=recode(F.col("language"), language_names),
        label=F.col("label"),
        description=fill_null_with_dash(F.col("description")),
        instance_of=format_label_with_link(
            F.col("instance_of_label"), F.col("instance_of")
        ),
        group_item=fill_null_with_dash(
            F.when(
                group.isNotNull() | group_label.isNotNull(),
                format_label_with_link(group_label, group),
            )
        ),
    )
