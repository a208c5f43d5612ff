"""Check which entities have labels and resolve ids to human-readable labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lacuna.operators.narrowing import bloom_prefilter
from lacuna.operators.patterns import item_terms
from lacuna.operators.sets import entity_patterns
from lacuna.operators.skew import HotKeys, salted_join
from lacuna.vocabulary import LABEL


def labelled_entities(terms: DataFrame, language: str) -> DataFrame:
    """Return each distinct ``entity`` that has a label in the given language."""
    return item_terms(terms, language, LABEL).select("entity").distinct()


def with_label_flag(entities: DataFrame, terms: DataFrame, language: str) -> DataFrame:
    """Add a non-null ``has_label`` flag to a table with one row per ``entity``."""
    labelled = labelled_entities(terms, language).withColumn("has_label", F.lit(True))
    return entities.join(labelled, "entity", "left").fillna({"has_label": False})


def label_languages(terms: DataFrame) -> DataFrame:
    """Return ``entity, pattern`` for each labelled item, where ``pattern`` lists its label languages, sorted."""
    return entity_patterns(item_terms(terms, term_types=LABEL), "language")


def preferred_labels(
    terms: DataFrame, languages: Sequence[str], *, wanted: DataFrame | None = None
) -> DataFrame:
    """Return ``entity, label, language`` with each entity's smallest label in the first available of ``languages``.

    If ``wanted`` entities are given, a Bloom filter drops most other entities' labels before the shuffle.
    """
    labels = item_terms(terms, languages, LABEL)
    if wanted is not None:
        labels = bloom_prefilter(labels, wanted, "entity")
    language_rank = F.array_position(F.lit(list(languages)), F.col("language"))
    best_label = F.min(
        F.struct(language_rank, F.col("text").alias("label"), "language")
    ).alias("best")
    per_entity = labels.groupBy("entity").agg(best_label)
    return per_entity.select("entity", "best.label", "best.language")


def with_label(
    df: DataFrame, column: str, labels: DataFrame, *, hot: HotKeys | None = None
) -> DataFrame:
    """Look up a column's ids in ``preferred_labels`` using a ``salted_join`` that keeps each row exactly once.

    If there is no label, ``<column>_label`` falls back to the id and ``<column>_language`` is null.
    """
    label_column = f"{column}_label"
    labelled = salted_join(
        df,
        labels.toDF(column, label_column, f"{column}_language"),
        [column],
        "left",
        hot=hot,
    )
    return labelled.select(
        *df.columns,
        F.coalesce(label_column, column).alias(label_column),
        f"{column}_language",
    )
