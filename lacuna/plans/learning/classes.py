"""Predict an item's class from its features (the ``clue`` column): description words, properties and links.

The model is a table of evidence weights per feature and class. It is trained by counting and applied
with a join, so the number of features and classes is limited only by cluster capacity.

A frequent feature gives weak evidence for many classes. Joining all of them to every entity with that
feature would produce entities x classes rows, so classes that cannot score highest are pruned first.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lacuna.functions.aggregates import make_struct
from lacuna.functions.text import words
from lacuna.operators.ordering import with_group_row_numbers
from lacuna.operators.patterns import item_terms, stated_values
from lacuna.operators.reshaping import union_by_name
from lacuna.operators.skew import find_hot_keys, salted_join
from lacuna.plans.learning.holdout import is_held_out
from lacuna.sources.tables import read_statements, read_terms
from lacuna.vocabulary import DESCRIPTION, P_INSTANCE_OF
from lacuna.workspace import broadcast_if_small, materialize

# Pseudocount added to each feature's total, so that a rare feature never has a precision of 1.
SMOOTHING = 2

# Number of classes read per feature in the first pass, and its multiplier for each subsequent pass.
_FIRST_PASS, _GROWTH = 4, 8


def missing_class_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a class for every entity that has none, and for held-out entities to measure accuracy.

    Entities with multiple classes are excluded. Those with no informative features get the most frequent class.
    """
    terms = read_terms(spark, data_dir)
    statements = read_statements(spark, data_dir)
    is_training = F.col("known_class").isNotNull() & ~is_held_out(F.col("entity"))
    entities = materialize(_known_classes(statements))
    training = entities.filter(is_training)
    targets = entities.filter(~is_training)
    class_id = F.col("known_class").alias("class_id")
    priors = broadcast_if_small(
        training.groupBy(class_id).agg((F.count("*") / training.count()).alias("prior"))
    )
    facts = materialize(
        _extract_fact_features(terms, statements).join(entities, "entity")
    )
    feature = F.explode("clues").alias("clue")

    model = materialize(
        _train(facts.filter(is_training).select(feature, class_id), priors)
    )
    predictions = _predict(facts.filter(~is_training).select("entity", feature), model)
    default_prediction = priors.agg(_argmax_class(F.col("prior"))).scalar()
    prediction = F.coalesce("prediction", default_prediction).alias("prediction")
    predicted = targets.join(predictions, "entity", "left").select(
        "entity", "known_class", prediction
    )
    return predicted.select("entity", "known_class", "prediction.*")


def _known_classes(statements: DataFrame) -> DataFrame:
    """Return ``entity, known_class`` for subjects with at most one class; ``known_class`` is null if none."""
    stated_class = F.when(
        (F.col("property") == P_INSTANCE_OF) & F.col("best_rank"), F.col("value")
    )
    by_entity = statements.groupBy(F.col("subject").alias("entity"))
    min_max_classes = by_entity.agg(
        F.min(stated_class).alias("known_class"),
        F.max(stated_class).alias("last_class"),
    )
    return min_max_classes.filter(
        F.col("known_class").eqNullSafe(F.col("last_class"))
    ).drop("last_class")


def _extract_fact_features(terms: DataFrame, statements: DataFrame) -> DataFrame:
    """Return ``entity, clues``: hashed features per distinct description and statement, excluding class membership."""
    word_features = F.transform(
        words(F.col("text")), lambda word: F.xxhash64("language", word)
    )
    description_features = item_terms(terms, term_types=DESCRIPTION).select(
        "entity", F.array_distinct(word_features)
    )
    property_hash = F.xxhash64("property")
    link_hash = F.xxhash64("property", "value")
    hashes = F.when(
        F.col("value_type") == "item", F.array(property_hash, link_hash)
    ).otherwise(F.array(property_hash))
    statement_features = (
        stated_values(statements)
        .filter(F.col("property") != P_INSTANCE_OF)
        .select("entity", hashes)
    )
    return (
        description_features.union(statement_features)
        .toDF("entity", "clues")
        .distinct()
    )


def _train(examples: DataFrame, priors: DataFrame) -> DataFrame:
    """Return ``clue, class_id, prior, evidence``, where evidence is ``log((1 - prior) / (1 - precision))``."""
    counts = materialize(
        examples.groupBy("clue", "class_id").agg(F.count("*").alias("hits"))
    )
    totals = counts.groupBy("clue").agg((F.sum("hits") + SMOOTHING).alias("seen"))
    precision = F.col("hits") / F.col("seen")
    prior = F.col("prior")
    feature_stats = counts.join(totals, "clue").join(priors, "class_id")
    # Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
    evidence = (F.log1p(-prior) - F.log1p(-precision)).cast("decimal(8, 6)")
    return feature_stats.filter(precision > prior).select(
        "clue", "class_id", "prior", evidence.alias("evidence")
    )


def _predict(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``entity, prediction``. Confidence is the class's share of all evidence plus priors, which sum to 1.

    A feature can support any number of classes, so each distinct set of informative features is scored only once.
    """
    hot_keys = find_hot_keys(features, ["clue"])
    informative = salted_join(
        features.distinct(),
        model.select("clue").distinct(),
        ["clue"],
        "left_semi",
        hot=hot_keys,
    )
    informative = materialize(informative)
    set_hash = make_struct(low=F.bit_xor("clue"), high=F.bit_xor(F.xxhash64("clue")))
    feature_sets = materialize(
        informative.groupBy("entity").agg(set_hash.alias("clue_set"))
    )
    distinct_sets = informative.join(
        feature_sets.groupBy("clue_set").agg(F.min("entity").alias("entity")), "entity"
    )
    distinct_sets = materialize(distinct_sets.drop("entity"))
    candidates = materialize(
        distinct_sets.join(_contenders(distinct_sets, model), "clue_set")
    )
    class_scores = (
        salted_join(candidates, model, ["clue", "class_id"])
        .groupBy("clue_set", "class_id", "prior", "total")
        .agg(F.sum("evidence").alias("evidence"))
    )
    best = _argmax_class(F.col("evidence") + F.col("prior"))
    confidence = F.least(best["confidence"] / (F.max("total") + 1), F.lit(1.0))
    predictions = class_scores.groupBy("clue_set").agg(
        best.withField("confidence", confidence).alias("prediction")
    )
    return salted_join(feature_sets, predictions, ["clue_set"]).drop("clue_set")


def _contenders(features: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``clue_set, class_id, total`` for every class that could have or tie a feature set's top score.

    ``total`` is the set's evidence summed over all classes. Each feature's classes are read in descending
    score order. A set is reprocessed at greater depth while an unread class could still match its top score.
    """
    ranked = materialize(
        with_group_row_numbers(
            model, ["clue"], [F.desc(F.col("evidence") + F.col("prior")), "class_id"]
        )
    )
    resolved_dfs, depth = [], _FIRST_PASS
    while not resolved_dfs or not features.isEmpty():
        candidates = materialize(
            _prune_candidate_classes(
                salted_join(
                    features, _get_top_classes_per_feature(ranked, depth), ["clue"]
                )
            )
        )
        resolved_dfs.append(candidates.filter(F.isnotnull("class_id")))
        unresolved = candidates.filter(F.isnull("class_id"))
        features = materialize(features.join(unresolved, "clue_set", "left_semi"))
        depth = depth * _GROWTH
    return union_by_name(*resolved_dfs)


def _get_top_classes_per_feature(ranked: DataFrame, depth: int) -> DataFrame:
    """Return the top ``depth`` classes per feature, plus a null-class row with an upper bound for the rest.

    ``unread`` is the feature's maximum evidence for any of the remaining classes.
    """
    class_id = F.when(F.col("clue_place") <= depth, F.col("class_id")).alias("class_id")
    top_classes = ranked.groupBy("clue", class_id).agg(
        F.max("prior").alias("prior"),
        F.max("evidence").alias("evidence"),
        F.sum("evidence").alias("total"),
    )
    return top_classes.withColumn("unread", _truncated_evidence_bound("clue"))


def _prune_candidate_classes(feature_evidence: DataFrame) -> DataFrame:
    """Keep the classes whose score upper bound is at least the best lower bound in their feature set.

    If the null class qualifies, the set is unresolved and only its null-class row is kept.
    """
    sums = (F.sum(column).alias(column) for column in ("evidence", "unread", "total"))
    scores = feature_evidence.groupBy("clue_set", "class_id").agg(
        F.max("prior").alias("prior"), *sums
    )
    set_window = Window.partitionBy("clue_set")
    has_class = F.isnotnull("class_id")
    lower_bound = F.col("evidence") + F.col("prior")
    upper_bound = (
        F.col("evidence")
        + (_truncated_evidence_bound("clue_set") - F.col("unread"))
        + F.col("prior")
    )
    best_lower_bound = F.max(F.when(has_class, lower_bound)).over(set_window)
    is_unresolved = (
        F.max(F.when(~has_class, lower_bound)).over(set_window) >= best_lower_bound
    )
    is_candidate = F.when(is_unresolved, ~has_class).otherwise(
        upper_bound >= best_lower_bound
    )
    flagged = scores.select(
        "clue_set",
        "class_id",
        F.sum("total").over(set_window).alias("total"),
        is_candidate.alias("stays"),
    )
    return flagged.filter("stays").drop("stays")


def _truncated_evidence_bound(partition_key: str) -> Column:
    """Return the null class's evidence within each window partition, or zero if it has no null class."""
    return F.max(F.when(F.isnull("class_id"), F.col("evidence")).otherwise(0)).over(
        Window.partitionBy(partition_key)
    )


def _argmax_class(score: Column) -> Column:
    """Aggregate to the highest-scoring ``predicted_class, confidence``, breaking ties by smallest class id."""
    prediction = make_struct(predicted_class=F.col("class_id"), confidence=score)
    return F.min_by(prediction, F.struct(-score, "class_id"))
