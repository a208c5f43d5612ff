"""Association rules between properties."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.operators.patterns import stated_values
from lacuna.operators.sets import count_cooccurrences, entity_patterns, count_patterns
from lacuna.sources.tables import read_statements
from lacuna.workspace import broadcast_if_small, materialize


def missing_property_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    min_support: int = 10,
    min_confidence: float = 0.7
) -> DataFrame:
    """Suggest missing properties that frequently co-occur with an entity's existing properties.

    Each suggestion includes its highest-confidence rule. Support is the number of entities with both
    properties, and confidence is support divided by the number of entities with the antecedent.
    """
    entities = materialize(
        entity_patterns(stated_values(read_statements(spark, data_dir)), "property")
    )
    rules = _rules(entities).filter(
        (F.col("support") >= min_support) & (F.col("confidence") >= min_confidence)
    )
    best_rule = F.min_by(
        F.struct("because_of", "support", "confidence"),
        F.struct(-F.col("confidence"), "because_of"),
    )
    return (
        entities.withColumn("because_of", F.explode("pattern"))
        .join(broadcast_if_small(rules), "because_of")
        .filter(~F.array_contains("pattern", F.col("suggested_property")))
        .groupBy("entity", "suggested_property")
        .agg(best_rule.alias("rule"))
        .select("entity", "suggested_property", "rule.*")
    )


def _rules(entities: DataFrame) -> DataFrame:
    pairs = count_cooccurrences(count_patterns(entities)).toDF(
        "because_of", "suggested_property", "support"
    )
    # A property's self-pair always has the highest support, so the max is the antecedent's entity count.
    confidence = F.col("support") / F.max("support").over(
        Window.partitionBy("because_of")
    )
    return pairs.withColumn("confidence", confidence).filter(
        F.col("because_of") != F.col("suggested_property")
    )
