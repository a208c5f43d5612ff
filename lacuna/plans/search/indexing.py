"""Search index contents: statement keywords, searchable text and an inverted word index."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.functions.aggregates import sorted_set
from lacuna.functions.text import words
from lacuna.operators.facts import searchable_facts, term_facts
from lacuna.operators.keywords import (
    plain_keywords,
    qualifier_suffixes,
    qualify_keywords,
)
from lacuna.operators.labels import preferred_labels
from lacuna.operators.patterns import matching_statements
from lacuna.operators.reshaping import union_by_name
from lacuna.operators.skew import with_group_size
from lacuna.sources.snapshots import write_snapshot
from lacuna.sources.tables import (
    load_graph,
    read_qualifiers,
    read_statements,
    read_terms,
)
from lacuna.vocabulary import COMMONS, DESCRIPTION, ENGLISH, P_INSTANCE_OF, P_OF
from lacuna.workspace import materialize, output_path


def statement_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each entity's keywords: one per searchable statement, plus one per qualifier on it.

    Statements of any rank are included if their value is an item, text or an external ID.
    """
    base_keywords = plain_keywords(read_statements(spark, data_dir))
    keywords = union_by_name(
        base_keywords,
        qualify_keywords(
            base_keywords, qualifier_suffixes(read_qualifiers(spark, data_dir))
        ),
    )
    keywords_by_entity = keywords.groupBy("entity").agg(
        sorted_set("keyword").alias("keywords")
    )
    return keywords_by_entity.withColumn("n_keywords", F.size("keywords"))


def qualified_statement_search(
    spark: SparkSession,
    data_dir: str,
    *,
    prop: str = P_INSTANCE_OF,
    value: str = COMMONS,
    qualifier: Sequence[str] | None = (P_OF, "Q7"),
    language: str = ENGLISH,
) -> DataFrame:
    """Find entities with a matching statement of any rank and the given qualifier on the same statement.

    ``qualifier`` is a (property, value) pair, or None to match on the statement only.
    """
    graph = load_graph(spark, data_dir)
    matches = (
        matching_statements(graph, prop, value, qualifier)
        .groupBy("entity")
        .agg(F.count("*").alias("matches"))
    )
    labelled = matches.join(
        preferred_labels(graph.terms, [language], wanted=matches), "entity", "left"
    )
    return labelled.select("entity", "label", "matches")


def searchable_text(
    spark: SparkSession, data_dir: str, *, language: str = ENGLISH
) -> DataFrame:
    """Collect all searchable text values for each entity.

    Text search can match an entity only on these values, regardless of its links.
    """
    facts = searchable_facts(
        read_terms(spark, data_dir), read_statements(spark, data_dir), language
    )
    return (
        facts.groupBy("entity")
        .agg(sorted_set("value").alias("texts"))
        .withColumn("n_texts", F.size("texts"))
    )


def search_word_index(
    spark: SparkSession,
    data_dir: str,
    *,
    language: str = ENGLISH,
    output_dir: str | None = None,
) -> DataFrame:
    """Write an inverted index with name and description occurrence counts for each word and item.

    ``word_items`` is the number of items containing the word. Postings are stored as rows rather than
    arrays, so high-frequency words do not produce oversized records.
    """
    is_description = F.col("field") == DESCRIPTION
    postings = (
        term_facts(read_terms(spark, data_dir), language)
        .distinct()
        .withColumn("word", F.explode(words(F.col("value"))))
        .groupBy("word", "entity")
        .agg(
            F.count_if(~is_description).alias("in_labels"),
            F.count_if(is_description).alias("in_descriptions"),
        )
    )
    index = with_group_size(materialize(postings), ["word"], "word_items")
    return write_snapshot(index, output_path(spark, output_dir, "word_index"))
