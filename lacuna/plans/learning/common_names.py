"""Predict which taxons have a common name, based on how well they are otherwise documented."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna.operators.facts import COMMON_NAME, MEMBER, has, aggregate_per_member
from lacuna.operators.patterns import (
    is_common_name,
    item_terms,
    search_weight,
    stated_values,
    has_property_value,
)
from lacuna.operators.reshaping import union_by_name
from lacuna.plans.learning.holdout import is_held_out
from lacuna.sources.tables import read_statements, read_terms
from lacuna.vocabulary import ENGLISH, P_COMMON_NAME, P_INSTANCE_OF, TAXON, TERM_TYPES
from lacuna.workspace import materialize


def common_name_propensity(
    spark: SparkSession,
    data_dir: str,
    *,
    class_id: str = TAXON,
    language: str = ENGLISH
) -> DataFrame:
    """Score each taxon's probability of having a common name; a high score without one suggests it is missing.

    Fits a logistic regression on the taxons that are not ``held_out``. Common names in all languages
    are excluded from the features.
    """
    taxons = _build_features(
        read_terms(spark, data_dir),
        read_statements(spark, data_dir),
        class_id,
        language,
    )
    taxons = materialize(taxons.withColumn("held_out", is_held_out(F.col("entity"))))
    is_training = ~F.col("held_out")
    outcome = F.col("has_common_name").cast("double")
    (base_rate,) = taxons.filter(is_training).agg(F.avg(outcome)).first()

    if base_rate in (None, 0, 1):
        # Training needs both positive and negative examples, so fall back to a constant score.
        scored = taxons
        score = F.lit(0.5 if base_rate is None else base_rate)
    else:
        examples = taxons.withColumn("features", array_to_vector(F.col("features")))
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(
            examples.filter(is_training).withColumn("label", outcome)
        )
        scored = model.transform(examples)
        score = vector_to_array(F.col("probability"))[1]
    return scored.select("entity", "has_common_name", "held_out", score.alias("score"))


def _build_features(
    terms: DataFrame, statements: DataFrame, class_id: str, language: str
) -> DataFrame:
    """Return ``entity, has_common_name, features`` for every member of the class."""
    statement_facts = stated_values(statements).select(
        "entity",
        F.when(has_property_value(P_INSTANCE_OF, class_id), MEMBER)
        .when(is_common_name(language), COMMON_NAME)
        .alias("field"),
        F.nullif("property", F.lit(P_COMMON_NAME)).alias("property"),
        "value_type",
    )
    facts = union_by_name(
        statement_facts, item_terms(terms).withColumnRenamed("term_type", "field")
    )
    features = [
        _log_distinct_count(F.col("property")),
        _log_distinct_count(
            F.when(F.col("value_type") == "external-id", F.col("property"))
        ),
        F.tanh(search_weight()),
    ]
    for term_type in TERM_TYPES:
        is_term_type = F.col("field") == term_type
        features.append(_log_distinct_count(F.when(is_term_type, F.col("language"))))
        features.append(
            F.bool_or(is_term_type & (F.col("language") == language)).cast("double")
        )
    return aggregate_per_member(
        facts, has(COMMON_NAME), F.array(*features).alias("features")
    )


def _log_distinct_count(column: Column) -> Column:
    """Aggregate to ``log1p`` of the distinct count. Assumes low cardinality, as with languages and properties."""
    return F.log1p(F.size(F.collect_set(column)))
