"""Detailed extract of listed entities for comparison across languages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.facts import (
    COMMON_NAME,
    GROUP,
    MEMBER,
    TAXON_FIELDS,
    as_facts,
    common_name_facts,
    group_facts,
    member_facts,
    term_facts,
)
from lacuna.operators.narrowing import bloom_prefilter
from lacuna.operators.patterns import (
    match,
    filter_to_entities,
    find_high_fanout_entities,
)
from lacuna.operators.reshaping import union_by_name
from lacuna.operators.skew import salted_join
from lacuna.sources.delimited import write_tsv
from lacuna.sources.tables import Graph, load_graph, read_table
from lacuna.vocabulary import (
    ALIAS,
    DESCRIPTION,
    ENGLISH,
    LABEL,
    P_COMMON_NAME,
    P_OF,
    SPANISH,
)
from lacuna.workspace import materialize, output_path

EXTRACT_COLUMNS = (
    "example",
    "entity",
    "label",
    "language",
    "description",
    "instance_of",
    "instance_of_label",
    "taxon_common_name",
    "alias",
    "group_item",
    "group_label",
)


def bilingual_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    languages: Sequence[str] = (ENGLISH, SPANISH),
    common_name_property: str = P_COMMON_NAME,
    of_qualifier: str = P_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the per-language facts of the listed entities as sorted TSV files.

    Comparing languages shows why an item is found in one but not in another. Nulls are written
    as NA in the files; the returned DataFrame distinguishes nulls from the literal string NA.
    """
    graph = load_graph(spark, data_dir)
    review_list = read_table(spark, data_dir, "review_list")
    extract = materialize(
        build_listed_entity_extract(
            graph, review_list, languages, common_name_property, of_qualifier
        )
    )
    sort_columns = map(
        F.asc_nulls_last, ["example", "language", "entity", "taxon_common_name"]
    )
    write_tsv(
        extract.orderBy(*sort_columns),
        output_path(spark, output_dir, "bilingual_extract"),
    )
    return extract


def build_listed_entity_extract(
    graph: Graph,
    entity_list: DataFrame,
    languages: Sequence[str],
    common_name_property: str = P_COMMON_NAME,
    of_qualifier: str = P_OF,
) -> DataFrame:
    """Return ``EXTRACT_COLUMNS`` for the ``list_pos, entity`` rows of ``entity_list``.

    An entity must have a class and a label in the row's language. Descriptions, common names, aliases
    and labelled groups in that language are optional; multiple values produce one row per combination.
    The class label is always in the first of ``languages``.
    """
    entities = entity_list.select("entity").distinct()
    facts = materialize(
        _get_listed_entity_facts(
            graph, entities, languages, common_name_property, of_qualifier
        )
    )

    def select_field(field: str, **columns_by_alias: str) -> DataFrame:
        columns = [
            F.col(column).alias(alias) for alias, column in columns_by_alias.items()
        ]
        return facts.filter(F.col("field") == field).select(
            "entity", "language", *columns
        )

    class_label = F.min(F.when(F.col("language") == languages[0], F.col("label")))
    classes = (
        select_field(MEMBER, instance_of="value", label="value_label")
        .groupBy("entity", "instance_of")
        .agg(F.coalesce(class_label, "instance_of").alias("instance_of_label"))
    )
    optional_dfs = [
        select_field(DESCRIPTION, description="value"),
        select_field(COMMON_NAME, taxon_common_name="value"),
        select_field(ALIAS, alias="value"),
        select_field(GROUP, group_item="value", group_label="value_label"),
    ]
    examples = entity_list.select(F.col("list_pos").alias("example"), "entity")
    high_fanout = find_high_fanout_entities(
        union_by_name(facts, as_facts(examples, "example")),
        [*TAXON_FIELDS, GROUP, MEMBER, "example"],
    )
    entity_details = match(
        select_field(LABEL, label="value"), optional=optional_dfs, prolific=high_fanout
    )
    return match(
        entity_details, required=[classes, examples], prolific=high_fanout
    ).select(*EXTRACT_COLUMNS)


def _get_listed_entity_facts(
    graph: Graph,
    entities: DataFrame,
    languages: Sequence[str],
    common_name_property: str,
    of_qualifier: str,
) -> DataFrame:
    """Return the entities' distinct facts. Each link has one row per target label, stored in ``value_label``."""
    terms, statements, _ = graph
    texts = union_by_name(
        term_facts(terms, languages),
        common_name_facts(statements, languages, common_name_property),
    )
    links = union_by_name(
        member_facts(statements), group_facts(graph, of_qualifier)
    ).drop("language")
    texts = filter_to_entities(texts, entities)
    links = materialize(filter_to_entities(links, entities))
    labels = (
        term_facts(terms, languages, LABEL)
        .drop("field")
        .toDF("value", "language", "value_label")
    )
    return union_by_name(
        texts,
        salted_join(
            links, bloom_prefilter(labels, links, "value").distinct(), ["value"], "left"
        ),
    )
