"""Tests for the churn classifier, cross-validation, the logistic baseline and listener segmentation."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from lapsewatch.models.baseline import INTERCEPT, LogisticBaseline
from lapsewatch.models.classifier import ChurnModel, build_churn_pipeline
from lapsewatch.models.features import FeatureEncoder
from lapsewatch.models.segments import STYLE_INPUTS, ListenerSegments
from lapsewatch.models.validation import TrainingSet, fit_final_model, mean_auc
from lapsewatch.plans.experiments import logistic_baseline
from lapsewatch.plans.features import encode_categories
from lapsewatch.plans.listening import listener_segments
from lapsewatch.plans.training import read_training_set
from lapsewatch.settings import ModelSettings
from lapsewatch.sources.tables import SchemaError, create_small_dataframe
from lapsewatch.statements import load_statement
from tests.support import assert_same_rows, pairwise_auc, run_sql, write_tables

SMALL_MODEL_SETTINGS = ModelSettings(n_estimators=3)


@pytest.fixture(scope="module")
def training(spark, sample_dir):
    return read_training_set(spark, sample_dir, SMALL_MODEL_SETTINGS)


@pytest.fixture(scope="module")
def model(training):
    return training.fit()


@pytest.fixture(scope="module")
def model_path(model, training, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model"))
    model.save(path, training.rows)
    return path


def test_model_has_twenty_inputs_and_thirty_features(spark, model, model_path):
    assert len(model.inputs) == 20 and len(model.encoder.feature_names) == 30
    assert set(model.encoder.levels) == {
        "city",
        "gender",
        "registered_via",
        "age_group",
    }
    example = spark.read.parquet(f"{model_path}/input_example.parquet")
    assert dict(example.dtypes) == model.inputs and example.count() == 1


def test_reloaded_model_reproduces_scores_on_a_subset(
    spark, model, model_path, training
):
    original_scores = model.score(training.rows, "msno", "bd").collect()
    reloaded_scores = ChurnModel.load(spark, model_path).score(
        training.rows.filter("bd = 0").repartition(3), "msno", "bd"
    )
    assert Counter(reloaded_scores.collect()) == Counter(
        row for row in original_scores if row.bd == 0
    )


def test_estimator_round_trips_as_standard_spark_pipeline(model, training, tmp_path):
    build_churn_pipeline(SMALL_MODEL_SETTINGS).fit(training.rows).save(
        str(tmp_path / "fitted")
    )
    probabilities = (
        PipelineModel.load(str(tmp_path / "fitted"))
        .transform(training.rows)
        .select("msno", "probability")
    )
    scores = [(row.msno, float(row.probability[1])) for row in probabilities.collect()]
    assert_same_rows(model.score(training.rows, "msno").drop("prediction"), scores)


def test_fit_is_independent_of_input_partitioning_and_order(model, training):
    reordered_df = (
        training.rows.drop("fold").repartition(5).sortWithinPartitions("total_payment")
    )
    refitted_model = TrainingSet.of(reordered_df, SMALL_MODEL_SETTINGS).fit()
    assert_same_rows(
        refitted_model.score(training.rows, "msno"), model.score(training.rows, "msno")
    )


def test_unseen_levels_and_nulls_are_scored(model, training):
    null_double = F.lit(None).cast("double")
    overrides = {
        "city": F.lit("new town"),
        "gender": F.lit(None).cast("string"),
        "bd": null_double,
        "total_payment": null_double,
    }
    scores = model.score(training.rows.withColumns(overrides), "msno").collect()
    assert len(scores) == training.size
    assert all(
        0 < row.score < 1 and row.prediction == (row.score > 0.5) for row in scores
    )


def test_scoring_rejects_schema_mismatch(model, training):
    with pytest.raises(SchemaError, match="city is absent.*bd is int, expected double"):
        model.score(training.rows.drop("city").withColumn("bd", F.lit(30)), "msno")


def test_load_requires_fully_saved_model(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no finished model"):
        ChurnModel.load(spark, str(tmp_path))


def test_final_loss_matches_log_loss_of_scores(model, training):
    scores = model.score(training.rows, "is_churn").collect()
    log_loss = -np.mean(
        [math.log(row.score if row.is_churn else 1 - row.score) for row in scores]
    )
    losses = model.loss_by_tree(training.rows)
    assert len(losses) == 3 and losses[-1] == pytest.approx(log_loss)


def test_categories_are_unordered(spark):
    df = spark.range(600).selectExpr(
        "string(id) AS msno", "string(id % 10) AS city", "id % 2 AS is_churn"
    )
    stump = ChurnModel.fit(df, ModelSettings(n_estimators=1, num_leaves=2))
    assert (
        pairwise_auc(
            (row.score, row.is_churn) for row in stump.score(df, "is_churn").collect()
        )
        == 1
    )


def test_model_encoding_matches_category_dictionary_at_high_cardinality(
    spark, tmp_path
):
    labels = [{"msno": f"u{n}", "is_churn": n % 300 % 7 % 2} for n in range(600)]
    members = [{"msno": f"u{n}", "city": str(n % 300)} for n in range(600)]
    data_dir = write_tables(tmp_path, train=labels, members=members)
    training = read_training_set(
        spark, data_dir, ModelSettings(n_estimators=1, num_leaves=2)
    )
    model = training.fit()
    dictionary = encode_categories(spark, data_dir)
    codes = [
        (name, level, code)
        for name, levels in model.encoder.levels.items()
        for code, level in enumerate(levels)
    ]
    assert len(model.encoder.levels["city"]) == 300
    assert_same_rows(dictionary.select("feature", "level", "code"), codes)
    assert (
        pairwise_auc(
            (row.score, row.is_churn)
            for row in model.score(training.rows, "is_churn").collect()
        )
        == 1
    )


def test_encoder_allows_unique_levels_but_rejects_columns_over_max_levels(
    spark, monkeypatch
):
    df = spark.range(3).selectExpr(
        "id % 2 AS is_churn", "nullif(string(id), '2') AS device", "'1' AS city"
    )
    assert ChurnModel.fit(df, SMALL_MODEL_SETTINGS).encoder.levels == {
        "device": ["0", "1", "unknown"],
        "city": ["1"],
    }
    monkeypatch.setattr("lapsewatch.models.features.MAX_LEVELS", 2)
    with pytest.raises(ValueError, match=r"\['device'\] have more than 2 levels"):
        FeatureEncoder().fit(df)


def test_final_model_without_folds_matches_training_set_fit(model, training):
    final_model = fit_final_model(training.rows.drop("fold"), SMALL_MODEL_SETTINGS)
    assert_same_rows(
        final_model.score(training.rows, "msno"), model.score(training.rows, "msno")
    )


def test_training_partitioning_is_independent_of_cluster_size(spark, monkeypatch):
    monkeypatch.setattr("lapsewatch.models.validation.ROWS_PER_TASK", 50)
    master = spark.range(1000).selectExpr(
        "string(id % 700) AS msno", "id % 2 AS is_churn"
    )
    partitioned_dfs = []
    for cores in (2, 64):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        partitioned_dfs.append(
            TrainingSet.of(master.repartition(cores), SMALL_MODEL_SETTINGS).rows.select(
                "*", F.spark_partition_id()
            )
        )
    assert (
        partitioned_dfs[0].collect() == partitioned_dfs[1].collect()
        and partitioned_dfs[0].rdd.getNumPartitions() == 20
    )


def test_cross_validation_handles_fewer_rows_than_folds(spark):
    rows = [("a", 0, "x"), (None, 0, "y"), ("c", 1, None), ("d", 9, "x")]
    master = create_small_dataframe(spark, rows, "msno string, y int, city string")
    training = TrainingSet.of(
        master, replace(SMALL_MODEL_SETTINGS, n_estimators=1, label="y")
    )
    assert (training.size, training.set_aside) == (3, 1)
    assert training.cross_validate() == [None] * 5
    with pytest.raises(ValueError, match="at least two rows"):
        TrainingSet.of(master.filter("y > 0"), training.settings)


def test_mean_auc_is_unweighted_and_skips_undefined_values():
    assert mean_auc([0.5, None, 1.0]) == 0.75 and mean_auc([None]) is None


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_baseline_matches_newtons_method_solution(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    _, rows = run_sql(
        "SELECT msno, is_churn, bd, days_since_last_transaction, avg_plan_days, cancel_rate, promo_ratio, "
        "completion_rate, greatest(secs_trend_ratio, 0), ln(1 + active_days_second_half) "
        f"FROM ({load_statement('derive_features')}) WHERE is_churn IN (0, 1)",
        data_dir,
    )
    y = np.array([row[1] for row in rows])
    x = np.array([row[2:] for row in rows])
    x = np.column_stack([(x - x.mean(axis=0)) / x.std(axis=0, ddof=1), np.ones(len(y))])
    weights = np.zeros(9)
    ridge = np.diag([0.01] * 8 + [0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights -= np.linalg.solve(
            (x.T * p * (1 - p)) @ x / len(y) + ridge,
            x.T @ (p - y) / len(y) + ridge @ weights,
        )

    scored = logistic_baseline(spark, data_dir, str(tmp_path)).collect()
    assert_same_rows([row[:2] for row in scored], [row[:2] for row in rows])
    assert sorted(row.score for row in scored) == pytest.approx(sorted(p), abs=1e-10)
    saved_weights = {
        row.input: row.weight
        for row in spark.read.parquet(f"{tmp_path}/coefficients.parquet").collect()
    }
    assert len(saved_weights) == 9 and saved_weights[INTERCEPT] == pytest.approx(
        weights[-1], abs=1e-9
    )


@pytest.mark.parametrize("label", [0, 1])
def test_baseline_predicts_label_for_single_class_data(spark, label):
    df = spark.range(5).selectExpr(
        "string(id) AS msno", f"{label} AS is_churn", "id AS x", "0.1D AS constant"
    )
    assert {row.score for row in LogisticBaseline.fit(df).score(df).collect()} == {
        label
    }


@pytest.mark.parametrize("tables", ["sample_dir", "tiny_dir", "awkward_dir"])
def test_segment_clustering_converges(spark, request, tmp_path, tables):
    data_dir = request.getfixturevalue(tables)
    rows = listener_segments(spark, data_dir, str(tmp_path)).collect()
    features_sql = (
        "SELECT msno, ln(active_days), active_days_second_half / active_days, "
        "greatest(0, least(1, total_songs_100_percent / (total_songs_played + 1e-6))), "
        "greatest(0, least(1, total_unique_songs / (total_songs_played + 1e-6))) "
        f"FROM ({load_statement('usage_rollup')}) WHERE active_days > 0 AND total_songs_played > 0"
    )
    assert_same_rows([row[:5] for row in rows], run_sql(features_sql, data_dir)[1])

    points, segments = np.array([row[1:5] for row in rows]), np.array(
        [row.segment for row in rows]
    )
    points /= points.std(axis=0, ddof=1)
    assert set(segments) == set(range(6))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(6)]
    )
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == segments
    ).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.55 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert spark.read.parquet(f"{tmp_path}/segment_centres.parquet").count() == 24


@pytest.mark.parametrize("different", [1, 3, 6])
def test_segment_count_matches_distinct_point_count_up_to_k(spark, different):
    log_days_expr = f"if(id < {different}, pow(10, -id), 1)"
    features = spark.range(300).selectExpr(
        f"{log_days_expr} AS log_days",
        *(f"0.1D AS {name}" for name in STYLE_INPUTS[1:]),
    )
    assignments = (
        ListenerSegments.fit(features)
        .assign(features)
        .select("log_days", "segment")
        .distinct()
        .collect()
    )
    assert sorted(row.segment for row in assignments) == list(range(different))
