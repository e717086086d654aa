"""Tests for the held-out performance and saved artifacts of the training and scoring jobs."""

import inspect
import math
import statistics
from collections import Counter, defaultdict
from datetime import date

import pytest

from lapsewatch.jobs import JOBS
from lapsewatch.models.classifier import ChurnModel
from lapsewatch.models.registry import ModelRegistry
from lapsewatch.operators.master import join_measures
from lapsewatch.plans import experiments, training
from lapsewatch.plans.features import read_measures
from lapsewatch.settings import ModelSettings
from lapsewatch.sources.tables import MissingTableError, read_table
from lapsewatch.statements import load_statement
from lapsewatch.streaming.scoring import stream_score_subscribers
from tests.support import (
    assert_same_rows,
    rows_to_dicts,
    pairwise_auc,
    run_sql,
    write_tables,
)

TEN_TREE_SETTINGS = ModelSettings(n_estimators=10)
SINGLE_TREE_SETTINGS = ModelSettings(n_estimators=1, num_leaves=4, min_leaf_rows=2)


def labelled_auc(scores, data_dir):
    labels_by_msno = defaultdict(list)
    for msno, label in run_sql("SELECT * FROM train", data_dir)[1]:
        labels_by_msno[msno].append(label)
    return pairwise_auc(
        (row.score, label) for row in scores for label in labels_by_msno[row.msno]
    )


@pytest.fixture(scope="module")
def out_of_fold(spark, sample_dir):
    return training.out_of_fold_scores(
        spark, sample_dir, settings=TEN_TREE_SETTINGS
    ).collect()


def test_model_jobs_default_to_1000_trees():
    job_params = [inspect.signature(job).parameters for job in JOBS.values()]
    assert [
        params["settings"].default.n_estimators
        for params in job_params
        if "settings" in params
    ] == [1000] * 16


def test_each_fold_is_scored_with_median_age_of_training_folds(sample_dir, out_of_fold):
    labelled_sql = f"SELECT msno, is_churn, bd FROM ({load_statement('master_features')}) WHERE is_churn IN (0, 1)"
    assert_same_rows(
        [row[:3] for row in out_of_fold], run_sql(labelled_sql, sample_dir)[1]
    )
    for fold in range(1, 6):
        train_ages = [
            row.bd
            for row in out_of_fold
            if row.fold != fold and row.bd and 10 <= row.bd <= 90
        ]
        assert {row.median_age for row in out_of_fold if row.fold == fold} == {
            statistics.median(train_ages)
        }


def test_held_out_ages_do_not_leak_into_median(spark, tmp_path):
    ages = {f"u{n}": 10 + 1.5**n for n in range(10)}
    data_dir = write_tables(
        tmp_path,
        train=[
            {"msno": msno, "is_churn": index % 2} for index, msno in enumerate(ages)
        ],
        members=rows_to_dicts("msno bd", *ages.items()),
    )
    rows = training.out_of_fold_scores(spark, data_dir, SINGLE_TREE_SETTINGS).collect()
    assert len({row.median_age for row in rows}) > 1
    for row in rows:
        assert row.median_age == statistics.median(
            other.bd for other in rows if other.fold != row.fold
        )


def test_training_logs_out_of_fold_aucs_and_promotes_model(
    spark, sample_dir, tmp_path, out_of_fold
):
    run_records = training.train_churn_model(
        spark, sample_dir, str(tmp_path), TEN_TREE_SETTINGS
    ).collect()
    logged_values = {row.name: row.text or row.number for row in run_records}
    aucs = [
        pairwise_auc((row.score, row.is_churn) for row in out_of_fold if row.fold == n)
        for n in range(1, 6)
    ]
    assert len(run_records) == len(logged_values) == 16 and logged_values[
        "input_rows"
    ] == len(out_of_fold)
    assert [logged_values[f"fold_{fold}_auc"] for fold in range(1, 6)] == pytest.approx(
        aucs
    )
    assert (
        logged_values["mean_auc"] == pytest.approx(statistics.mean(aucs))
        and 0.72 < logged_values["mean_auc"] < 0.98
    )

    registry = ModelRegistry(spark, str(tmp_path))
    history_count = (
        read_table(spark, sample_dir, "run_records")
        .drop("logged_at")
        .dropna(subset="number")
        .count()
    )
    assert registry.records().dropna(subset="number").count() == history_count + 13
    assert registry.production_run() == run_records[0].run_id
    assert (
        registry.production_model().trees.getNumTrees == logged_values["n_estimators"]
    )

    diagnostics = {
        (row.section, row.name): row.value
        for row in registry.diagnostics(run_records[0].run_id).collect()
    }
    confusion_cells = [
        "true_negatives",
        "false_negatives",
        "false_positives",
        "true_positives",
    ]
    expected = {
        ("importance", row[0]): row[1]
        for row in registry.production_model().importances(spark).collect()
    }
    for section in ("all", *(f"fold_{fold}" for fold in range(1, 6))):
        rows = [row for row in out_of_fold if section in ("all", f"fold_{row.fold}")]
        counts = Counter(2 * (row.score > 0.5) + row.is_churn for row in rows)
        expected |= {
            (section, cell): counts[index] for index, cell in enumerate(confusion_cells)
        }
        expected[section, "precision"] = counts[3] / (counts[2] + counts[3])
        expected[section, "auc"] = logged_values.get(
            f"{section}_auc", logged_values["mean_auc"]
        )
    assert len(diagnostics) == 66 and diagnostics == pytest.approx(expected)


def test_validation_report_matches_out_of_fold_metrics(spark, sample_dir, out_of_fold):
    expected = []
    for fold in range(1, 6):
        pairs = [(row.score, row.is_churn) for row in out_of_fold if row.fold == fold]
        confusion = Counter((score > 0.5, label) for score, label in pairs)
        tp = confusion[True, 1]
        fp = confusion[True, 0]
        fn = confusion[False, 1]
        tn = confusion[False, 0]
        brier = statistics.mean((score - label) ** 2 for score, label in pairs)
        log_loss = -statistics.mean(
            math.log(score if label else 1 - score) for score, label in pairs
        )
        precision_recall = tp / (tp + fp), tp / (tp + fn)
        expected.append(
            (
                fold,
                pairwise_auc(pairs),
                tp,
                fp,
                fn,
                tn,
                *precision_recall,
                brier,
                log_loss,
            )
        )
    assert_same_rows(
        experiments.validation_report(spark, sample_dir, settings=TEN_TREE_SETTINGS),
        expected,
    )


def test_batch_scores_cover_all_members_and_rank_churners_first(spark, sample_dir):
    scores = training.batch_score(
        spark, sample_dir, settings=TEN_TREE_SETTINGS
    ).collect()
    _, members = run_sql("SELECT msno FROM members WHERE msno IS NOT NULL", sample_dir)
    assert_same_rows([row[:1] for row in scores], members)
    assert labelled_auc(scores, sample_dir) > 0.78


def test_streaming_scores_match_batch_scores(spark, awkward_dir, tmp_path):
    streamed_df = stream_score_subscribers(
        spark, awkward_dir, str(tmp_path), SINGLE_TREE_SETTINGS
    )
    updates_df = (
        read_table(spark, awkward_dir, "member_updates")
        .filter("msno IS NOT NULL AND NOT is_deleted")
        .distinct()
    )
    features_df = join_measures(updates_df, read_measures(spark, awkward_dir))
    assert_same_rows(
        streamed_df,
        ChurnModel.load(spark, f"{tmp_path}/model").score(
            features_df, "update_id", "msno"
        ),
    )


def test_streaming_scores_rank_churners_first(spark, large_dir):
    assert (
        labelled_auc(
            stream_score_subscribers(
                spark, large_dir, settings=TEN_TREE_SETTINGS
            ).collect(),
            large_dir,
        )
        >= 0.72
    )


def test_explanations_return_ranked_reasons_with_positive_contributions(
    spark, awkward_dir
):
    reasons = training.explain_scores(
        spark, awkward_dir, settings=SINGLE_TREE_SETTINGS
    ).collect()
    assert reasons and len({(row.msno, row.reason_rank) for row in reasons}) == len(
        reasons
    )
    assert all(
        row.score > 0.5 and row.contribution > 0 and 1 <= row.reason_rank <= 3
        for row in reasons
    )


def test_payment_recency_is_among_the_most_important_features(spark, sample_dir):
    rows = (
        experiments.feature_importance(spark, sample_dir, TEN_TREE_SETTINGS)
        .orderBy("importance_rank")
        .collect()
    )
    assert [row.importance_rank for row in rows] == list(range(1, 31))
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.feature))
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert "days_since_last_transaction" in [row.feature for row in rows[:10]]


def test_permutation_importance_ranks_payment_features_above_profile_features(
    spark, sample_dir
):
    rows = experiments.permutation_importance(
        spark, sample_dir, TEN_TREE_SETTINGS
    ).collect()
    groups = {row.feature_group: row for row in rows}
    assert {name: row.column_count for name, row in groups.items()} == {
        "profile": 5,
        "payments": 6,
        "listening": 9,
    }
    assert 0.72 < groups["profile"].baseline_auc < 0.98
    assert groups["payments"].auc_drop > groups["profile"].auc_drop


def test_loss_decreases_with_more_trees(spark, sample_dir):
    curve = sorted(
        experiments.boosting_curve(
            spark, sample_dir, settings=TEN_TREE_SETTINGS
        ).collect()
    )
    [best] = [row for row in curve if row.is_best]
    assert [row.trees for row in curve] == list(
        range(1, TEN_TREE_SETTINGS.n_estimators + 1)
    )
    assert (
        best.validation_loss
        == min(row.validation_loss for row in curve)
        < curve[0].validation_loss
    )
    assert curve[-1].train_loss < curve[0].train_loss


@pytest.fixture
def separable(tmp_path):
    """Return a function that writes a dataset where city perfectly predicts churn, with the given past scores."""

    def write_dataset(past_scores=()):
        labels = [{"msno": f"u{n}", "is_churn": n % 2} for n in range(40)]
        members = [{"msno": f"u{n}", "city": str(n % 2)} for n in range(40)]
        return write_tables(
            tmp_path / "data", train=labels, members=members, past_scores=past_scores
        )

    return write_dataset


def test_previous_run_diagnostics_persist_and_load_without_refitting(
    spark, separable, tmp_path, monkeypatch
):
    settings = ModelSettings(n_estimators=1, num_leaves=2, min_leaf_rows=2, folds=2)
    first_run = training.saved_run_diagnostics(
        spark, separable(), str(tmp_path), settings
    ).collect()
    second_run = training.saved_run_diagnostics(
        spark, separable(), str(tmp_path), settings
    ).collect()
    monkeypatch.delattr(ChurnModel, "fit")
    monkeypatch.delattr(ChurnModel, "score")
    registry = ModelRegistry(spark, str(tmp_path))
    assert (
        first_run[0].run_id != second_run[0].run_id
        and (first_run[0].run_id, "all", "true_positives", 20) in first_run
    )
    assert_same_rows(registry.diagnostics(first_run[0].run_id), first_run)
    with pytest.raises(MissingTableError, match="unknown has no stored diagnostics"):
        registry.diagnostics("unknown")


def test_each_experiment_overrides_only_its_own_settings(spark, sample_dir, tmp_path):
    rows = experiments.run_experiments(
        spark, sample_dir, str(tmp_path), ModelSettings(n_estimators=2)
    ).collect()
    assert [(row.experiment, *row[2:6], row.feature_count) for row in rows] == [
        ("base", 1, 1, 0, 5, 30),
        ("rows", 0.5, 1, 0, 5, 30),
        ("features", 1, 0.5, 0, 5, 30),
        ("lean", 1, 1, 0.01, 3, 27),
    ]
    assert len({row.mean_auc for row in rows}) == 4 and all(
        0.72 < row.mean_auc < 0.98 for row in rows
    )
    assert rows[0].lowest_gain < 0.01 <= rows[3].lowest_gain
    assert {path.name for path in (tmp_path / "models").iterdir()} == {
        row.run_id for row in rows
    }


@pytest.mark.parametrize(
    "changes",
    [{"row_share": 0.5}, {"row_fraction": 0}, {"folds": "3"}, {"min_split_gain": -1}],
)
def test_invalid_settings_fail_before_any_experiment_runs(spark, tmp_path, changes):
    with pytest.raises(ValueError, match=next(iter(changes))):
        experiments.run_experiments(
            spark, str(tmp_path), experiments={"fine": {}, "mistaken": changes}
        )


def test_tuning_logs_every_grid_point_and_saves_simplest_model_on_tie(
    spark, separable, tmp_path
):
    settings = ModelSettings(n_estimators=1, min_leaf_rows=2, folds=2)
    results_df = experiments.tune_boosted_trees(
        spark, separable(), str(tmp_path), settings
    )
    param_grid = [
        (learning_rate, num_leaves)
        for learning_rate in (0.05, 0.1)
        for num_leaves in (8, 32)
    ]
    assert_same_rows(
        results_df,
        [(*params, 40, 1, 1, 1, params == (0.05, 8)) for params in param_grid],
    )
    registry = ModelRegistry(spark, str(tmp_path))
    assert registry.records().select("run_id").distinct().count() == 4
    [model_path] = (tmp_path / "models").iterdir()
    assert ChurnModel.load(spark, str(model_path)).trees.getMaxDepth() == 3


@pytest.mark.parametrize(
    ("champion_scores", "expected"),
    [
        ([], (None, 0, None, None, True)),
        (
            [("u0", 0.1), ("u0", 0.9), ("u1", 0.5), ("u2", 0.2)],
            ("new", 3, 0.5, 1, True),
        ),
        ([("u0", 0.1), ("u1", 0.5)], ("new", 2, 1, 1, False)),
        ([("u0", 0.1), (None, 0.5)], ("new", 1, None, None, False)),
    ],
)
def test_challenger_is_promoted_only_if_it_beats_champion_or_none_exists(
    spark, separable, tmp_path, champion_scores, expected
):
    runs = [("new", date(2024, 3, 2)), ("older", date(2024, 3, 1))]
    scores = rows_to_dicts(
        "msno score run_id scored_on",
        *((*score, *run) for score in champion_scores for run in runs),
    )
    settings = ModelSettings(n_estimators=1, num_leaves=2, min_leaf_rows=2, folds=2)
    assert_same_rows(
        training.retrain_and_promote(spark, separable(scores), str(tmp_path), settings),
        [expected],
    )
    registry = ModelRegistry(spark, str(tmp_path))
    assert (registry.production_run() is not None) == expected[-1]
    assert registry.records().filter("name = 'promoted'").first().number == expected[-1]


@pytest.mark.parametrize(
    "tables", ["sample_dir", "large_dir", "awkward_dir", "empty_dir"]
)
def test_backtest_training_month_is_three_months_before_test_month(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    expected_sql = f"""
        WITH months AS (SELECT month_start, count(*) AS n, sum(is_churn)::BIGINT AS churners
                        FROM ({load_statement("lapse_labels")}) LEFT JOIN members USING (msno) GROUP BY ALL)
        SELECT test.month_start, (test.month_start - INTERVAL 3 MONTH)::DATE, coalesce(fit.n, 0), test.n, test.churners
        FROM months test LEFT JOIN months fit ON fit.month_start = test.month_start - INTERVAL 3 MONTH
        ORDER BY 1 DESC LIMIT 3"""
    settings = (
        TEN_TREE_SETTINGS
        if tables in ("sample_dir", "large_dir")
        else SINGLE_TREE_SETTINGS
    )
    rows = experiments.temporal_backtest(spark, data_dir, settings).collect()
    assert_same_rows([row[:5] for row in rows], run_sql(expected_sql, data_dir)[1])
    if tables == "sample_dir":
        assert 0.55 < statistics.mean(row.auc for row in rows) < 0.95
    if tables == "large_dir":
        assert all(0.55 < row.auc < 0.95 for row in rows)
