"""Test models for holdout accuracy, target leakage and handling of degenerate input."""

import random
from collections import Counter, defaultdict

import pytest

from lacuna.plans.learning import classes as class_model
from lacuna.plans.learning.classes import missing_class_prediction
from lacuna.plans.learning.common_names import common_name_propensity
from lacuna.plans.learning.language_clusters import language_coverage_clusters
from lacuna.vocabulary import P_COMMON_NAME, P_INSTANCE_OF, TAXON
from tests.awkward import build_edge_case_tables
from tests.builders import Tables
from tests.comparison import assert_rows_equal, run_query
from tests.traffic import run_with_row_metrics

HOLDOUT_ID_SUFFIXES = ("0", "5")


def test_class_prediction_outperforms_majority_class_baseline(spark, sample_dir):
    classes_by_entity = dict(
        run_query(
            sample_dir, "SELECT entity, list(class_id) FROM memberships GROUP BY entity"
        )
    )
    subjects = {
        subject
        for (subject,) in run_query(sample_dir, "SELECT subject FROM entity_statements")
    }
    known_classes = {
        entity: class_ids[0]
        for entity, class_ids in classes_by_entity.items()
        if len(class_ids) == 1
    }
    holdout_classes = {
        entity: class_id
        for entity, class_id in known_classes.items()
        if entity.endswith(HOLDOUT_ID_SUFFIXES)
    }
    train_class_counts = Counter(
        class_id
        for entity, class_id in known_classes.items()
        if entity not in holdout_classes
    )

    rows = missing_class_prediction(spark, sample_dir).collect()

    assert_rows_equal(
        [row[:2] for row in rows],
        (holdout_classes | dict.fromkeys(subjects - classes_by_entity.keys())).items(),
    )
    assert all(
        row.predicted_class in train_class_counts and 0 <= row.confidence <= 1
        for row in rows
    )
    error_count = sum(
        row.predicted_class != row.known_class for row in rows if row.known_class
    )
    assert error_count <= 0.4 * sum(
        class_id != max(train_class_counts, key=train_class_counts.get)
        for class_id in holdout_classes.values()
    )


def test_holdout_classes_do_not_affect_predictions(spark, awkward_dir, tmp_path):
    tables = build_edge_case_tables()
    tables.rows["entity_statements"] = [
        (
            row | {"value": f"{row['value']}9"}
            if row["property"] == P_INSTANCE_OF
            and row["value"]
            and row["subject"].endswith(HOLDOUT_ID_SUFFIXES)
            else row
        )
        for row in reversed(tables.rows["entity_statements"])
    ]
    input_dirs = (awkward_dir, tables.write(tmp_path))
    assert_rows_equal(
        *(
            missing_class_prediction(spark, input_dir).drop("known_class")
            for input_dir in input_dirs
        )
    )


def test_empty_training_set_returns_null_prediction_and_neutral_score(spark, tmp_path):
    tables = Tables()
    tables.item("Q10", TAXON, description="species")
    data_dir = tables.write(tmp_path)
    assert_rows_equal(
        missing_class_prediction(spark, data_dir), [("Q10", TAXON, None, None)]
    )
    assert_rows_equal(
        common_name_propensity(spark, data_dir), [("Q10", False, True, 0.5)]
    )


def test_propensity_holdout_auc_meets_threshold(spark, sample_dir):
    rows = common_name_propensity(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        run_query(sample_dir, "SELECT entity, has_common_name FROM taxon_flags"),
    )
    assert all(
        0 <= row.score <= 1 and row.held_out == row.entity.endswith(HOLDOUT_ID_SUFFIXES)
        for row in rows
    )
    positive_scores = [
        row.score for row in rows if row.held_out and row.has_common_name
    ]
    negative_scores = [
        row.score for row in rows if row.held_out and not row.has_common_name
    ]
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert concordant_pairs / (len(positive_scores) * len(negative_scores)) >= 0.62


def test_holdout_common_names_do_not_affect_scores(spark, awkward_dir, tmp_path):
    tables = build_edge_case_tables()
    tables.rows["entity_statements"] = [
        row
        for row in tables.rows["entity_statements"] * 2
        if not (
            row["property"] == P_COMMON_NAME
            and row["subject"].endswith(HOLDOUT_ID_SUFFIXES)
        )
    ]
    scores_with_names, scores_without_names = (
        dict(
            common_name_propensity(spark, input_dir).select("entity", "score").collect()
        )
        for input_dir in (awkward_dir, tables.write(tmp_path))
    )
    assert scores_without_names == pytest.approx(scores_with_names, abs=1e-9)


def spread(patterns: list[list[str]]) -> float:
    """Return the sum of squared distances from binary language vectors to their centroid."""
    counts = Counter(language for pattern in patterns for language in pattern)
    return sum(count - count**2 / len(patterns) for count in counts.values())


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_cluster_explained_variance_meets_threshold(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    patterns = dict(
        run_query(
            data_dir,
            "SELECT entity, list_sort(list(DISTINCT language)) FROM item_labels GROUP BY 1",
        )
    )
    rows = language_coverage_clusters(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(entity, len(pattern)) for entity, pattern in patterns.items()],
    )
    patterns_by_cluster = defaultdict(list)
    cluster_by_pattern = {}
    for row in rows:
        patterns_by_cluster[row.cluster].append(patterns[row.entity])
        assert (
            cluster_by_pattern.setdefault(tuple(patterns[row.entity]), row.cluster)
            == row.cluster
        )
    assert patterns_by_cluster.keys() <= set(range(8))
    assert sum(map(spread, patterns_by_cluster.values())) <= 0.85 * spread(
        list(patterns.values())
    )


def test_models_handle_single_pattern_and_single_class_input(spark, tmp_path):
    tables = Tables()
    for entity in ("Q1", "Q2", "Q5"):
        tables.item(
            entity, TAXON, label="otter", description="species", common_name="otter"
        )
    data_dir = tables.write(tmp_path)
    assert_rows_equal(
        language_coverage_clusters(spark, data_dir).select("cluster"), [(0,)] * 3
    )
    assert_rows_equal(
        common_name_propensity(spark, data_dir).select("score"), [(1.0,)] * 3
    )
    assert_rows_equal(
        missing_class_prediction(spark, data_dir), [("Q5", TAXON, TAXON, 1.0)]
    )


@pytest.mark.parametrize(
    "job",
    [missing_class_prediction, common_name_propensity, language_coverage_clusters],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_weak_features_combine_to_predict_minority_class(spark, tmp_path):
    tables = Tables()
    for i in range(100):
        tables.item(f"Q{i}1", TAXON, description="species")
    # Each token occurs in 13 classes, so P(class | token) is below 0.1 for all of them.
    for i, description in enumerate(["old"] * 12 + ["tool"] * 12 + ["old tool"]):
        tables.item(f"Q{i}2", f"Q{900 + i}", description=description)
    tables.item("Q5", "Q924", description="old tool")
    assert (
        missing_class_prediction(spark, tables.write(tmp_path)).first().predicted_class
        == "Q924"
    )


def test_token_shared_by_many_classes_does_not_cause_join_explosion(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables, size = Tables(), 800
    for i in range(size):
        tables.item(f"Q{i}1", TAXON, description="species")
        for entity in (f"Q{i}2", f"Q{i}5"):
            tables.item(entity, f"Q{i}9", description=f"tool kind{i}")
    rows, shuffled_row_count = run_with_row_metrics(
        spark, missing_class_prediction, tables.write(tmp_path)
    )
    assert len(rows) == size and all(
        row.predicted_class == row.known_class for row in rows
    )
    assert size < shuffled_row_count < 200 * size


def test_candidate_pruning_preserves_predictions_and_confidence(
    spark, tmp_path, monkeypatch
):
    tables, rng = Tables(), random.Random(0)
    for i in range(600):
        tables.item(f"Q9{i:03}1", TAXON, description="species")
        description = " ".join(
            f"word{rng.randrange(25)}" for _ in range(rng.randint(1, 6))
        )
        tables.item(f"Q{i}", f"Q{7000 + rng.randrange(90)}", description=description)
    for i in range(40):
        tables.item(f"Q8{i:03}1", f"Q{6000 + i}", description="tie")
    tables.item("Q80005", "Q6000", description="tie")
    data_dir = tables.write(tmp_path)
    pruned_predictions = missing_class_prediction(spark, data_dir).collect()
    assert ("Q80005", "Q6000", "Q6000") in [row[:3] for row in pruned_predictions]

    def get_unpruned_candidates(features_df, model_df):
        evidence_df = features_df.join(model_df, "clue")
        totals_df = (
            evidence_df.groupBy("clue_set").sum("evidence").toDF("clue_set", "total")
        )
        return (
            evidence_df.select("clue_set", "class_id")
            .distinct()
            .join(totals_df, "clue_set")
        )

    monkeypatch.setattr(class_model, "_contenders", get_unpruned_candidates)
    assert sorted(pruned_predictions) == sorted(
        missing_class_prediction(spark, data_dir).collect()
    )
