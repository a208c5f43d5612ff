"""Build statement keywords, the tokens a search index uses to find entities by their statements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.vocabulary import SEARCHABLE_VALUE_TYPES


def plain_keywords(statements: DataFrame) -> DataFrame:
    """Return ``statement_id, entity, keyword`` with keywords such as ``P31=Q5``, keeping duplicates."""
    searchable = statements.filter(
        F.col("value_type").isin(*SEARCHABLE_VALUE_TYPES) & (F.col("value") != "")
    )
    keyword = F.concat_ws("=", "property", "value")
    return searchable.select(
        "statement_id", F.col("subject").alias("entity"), keyword.alias("keyword")
    )


def qualifier_suffixes(qualifiers: DataFrame) -> DataFrame:
    """Return ``statement_id, suffix`` with suffixes such as ``[P642=Q7]``, keeping duplicates."""
    suffix = F.concat(F.lit("["), "property", F.lit("="), "value", F.lit("]"))
    return qualifiers.filter(F.col("value") != "").select(
        "statement_id", suffix.alias("suffix")
    )


def qualify_keywords(keywords: DataFrame, suffixes: DataFrame) -> DataFrame:
    """The plain keywords extended by each suffix of their statement, as in ``P31=Q5[P642=Q7]``, once each."""
    matched = keywords.distinct().join(suffixes.distinct(), "statement_id")
    return matched.select(
        "statement_id", "entity", F.concat("keyword", "suffix").alias("keyword")
    )
