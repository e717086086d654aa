"""Churn model experiments: hyperparameter tuning, feature importance, a baseline model and backtesting."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.models.baseline import LogisticBaseline, select_baseline_inputs
from lapsewatch.models.classifier import ChurnModel, read_tree_nodes
from lapsewatch.models.explanation import group_permutation_auc
from lapsewatch.models.registry import ModelRegistry, Run, new_run_id
from lapsewatch.models.validation import TrainingSet, fit_final_model
from lapsewatch.operators import master
from lapsewatch.operators.auc import compute_auc
from lapsewatch.operators.diagnostics import scorecard
from lapsewatch.operators.folds import split_fold
from lapsewatch.operators.memberships import monthly_labels
from lapsewatch.operators.scores import count_classes
from lapsewatch.plans.features import derive_features
from lapsewatch.plans.training import (
    prepare_training,
    read_training_set,
    validate_and_save,
)
from lapsewatch.session import map_concurrently
from lapsewatch.settings import EXPERIMENTS, ModelSettings
from lapsewatch.sources.storage import checkpoint, new_scratch_path
from lapsewatch.sources.tables import (
    read_tables,
    create_small_dataframe,
    table_path,
    write_table,
)

HELD_OUT_FOLD = 1
FEATURE_GROUPS = {
    "profile": master.PROFILE_COLUMN_NAMES,
    "payments": master.PAYMENT_MEASURES,
    "listening": master.USAGE_MEASURES,
}

# A month's labels are only known once its renewal window has closed, so training lags by three months.
BACKTEST_LAG_MONTHS = 3

# Settings recorded for experiments in addition to those recorded for every run.
REPORTED_SETTINGS = ("row_fraction", "feature_fraction", "min_split_gain", "folds")
RECORDED_SETTINGS = (*REPORTED_SETTINGS, "max_bins", "min_leaf_rows", "label")


def validation_report(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Cross-validate and report each fold's AUC, confusion matrix, precision, recall and probability losses."""
    scored = read_training_set(spark, data_dir, settings).out_of_fold(settings.label)
    return scorecard(count_classes(scored, ["fold", "score"], settings.label), ["fold"])


def feature_importance(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Rank the final model's features by their share of the split gain."""
    return read_training_set(spark, data_dir, settings).fit().importances(spark)


def permutation_importance(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Compute permutation importance of the profile, payment and listening feature groups on held-out rows."""
    training_set = read_training_set(spark, data_dir, settings)
    model = training_set.fit(without=HELD_OUT_FOLD)
    held_out = split_fold(training_set.rows, HELD_OUT_FOLD)[1]
    return group_permutation_auc(
        model, held_out, FEATURE_GROUPS, settings.random_state, settings.label
    )


def boosting_curve(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Report training and validation loss after each boosting iteration, to choose the number of trees."""
    training_set = read_training_set(spark, data_dir, settings)
    model = training_set.fit(without=HELD_OUT_FOLD)
    train_losses, val_losses = map_concurrently(
        spark, model.loss_by_tree, split_fold(training_set.rows, HELD_OUT_FOLD)
    )
    best_index = val_losses.index(min(val_losses))
    rows = [
        (index + 1, *losses, index == best_index)
        for index, losses in enumerate(zip(train_losses, val_losses))
    ]
    return create_small_dataframe(
        spark,
        rows,
        "trees int, train_loss double, validation_loss double, is_best boolean",
    )


def tune_boosted_trees(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
    leaf_counts: Sequence[int] = (8, 32),
    learning_rates: Sequence[float] = (0.05, 0.1),
) -> DataFrame:
    """Run a cross-validated grid search on shared folds, record each run, then refit and save the best model.

    Ties are broken by fewer leaves, then by lower learning rate.
    """
    registry = ModelRegistry(spark, output_dir or new_scratch_path(spark, "tuning"))
    training_set = read_training_set(spark, data_dir, settings)

    def run_trial(params: tuple[int, float]) -> Run:
        trial_settings = replace(
            settings, num_leaves=params[0], learning_rate=params[1]
        )
        return Run(
            new_run_id(),
            trial_settings,
            training_set.size,
            training_set.cross_validate(trial_settings),
        )

    runs = map_concurrently(
        spark,
        run_trial,
        product(sorted(leaf_counts), sorted(learning_rates)),
        threads=2,
    )
    best_run = max(runs, key=lambda run: -1 if run.mean_auc is None else run.mean_auc)
    training_set.refit(registry.model_path(best_run.run_id), best_run.settings)
    registry.record(*runs)

    rows = []
    for run in runs:
        aucs = [auc for auc in run.fold_aucs if auc is not None]
        summary = run.mean_auc, min(aucs, default=None), max(aucs, default=None)
        rows.append(
            (
                run.settings.learning_rate,
                run.settings.num_leaves,
                run.input_rows,
                *summary,
                run is best_run,
            )
        )
    return create_small_dataframe(
        spark,
        rows,
        "learning_rate double, max_leaves int, input_rows bigint, mean_auc double, min_auc double, "
        "max_auc double, is_best boolean",
    )


def run_experiments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
    experiments: Mapping[str, Mapping[str, object]] = EXPERIMENTS,
) -> DataFrame:
    """Train, save and record one run per experiment, then compare the persisted results.

    ``experiments`` maps each name to its model setting overrides. All overrides are validated before the first run,
    and no model is promoted to production.
    """
    experiment_settings = {
        name: settings.changed(overrides) for name, overrides in experiments.items()
    }
    master_path, registry = prepare_training(spark, data_dir, output_dir)

    def run_experiment(name: str) -> Run:
        run_settings = experiment_settings[name]
        params = {
            setting: getattr(run_settings, setting) for setting in RECORDED_SETTINGS
        }
        params.update(
            experiment=name, unused_columns=",".join(run_settings.unused_columns)
        )
        return validate_and_save(
            TrainingSet.of(spark.read.parquet(master_path), run_settings),
            registry,
            **params,
        )[0]

    def load_run_summary(run: Run) -> tuple:
        entries = registry.records().filter(F.col("run_id") == run.run_id).collect()
        record = {
            row.name: row.number if row.text is None else row.text for row in entries
        }
        path = registry.model_path(run.run_id)
        lowest_gain = (
            read_tree_nodes(spark, path)
            .filter(F.col("leftChild") >= 0)
            .agg(F.min("gain"))
            .first()[0]
        )
        features = ChurnModel.load(spark, path).encoder.feature_names
        reported_values = (record[name] for name in (*REPORTED_SETTINGS, "input_rows"))
        return (
            record["experiment"],
            run.run_id,
            *reported_values,
            len(features),
            lowest_gain,
            record["mean_auc"],
        )

    runs = []
    for name in experiment_settings:
        runs.append(run_experiment(name))
        registry.record(runs[-1])
    return create_small_dataframe(
        spark,
        map_concurrently(spark, load_run_summary, runs),
        "experiment string, run_id string, row_fraction double, feature_fraction double, min_split_gain double, "
        "folds int, input_rows bigint, feature_count int, lowest_gain double, mean_auc double",
    )


def logistic_baseline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a ridge logistic regression on eight features, save its coefficients and score the labelled rows."""
    features = select_baseline_inputs(
        derive_features(spark, data_dir).filter(master.has_label())
    )
    model = LogisticBaseline.fit(features)
    write_table(
        model.coefficients(spark),
        table_path(output_dir or new_scratch_path(spark, "baseline"), "coefficients"),
    )
    return model.score(features).select("msno", master.LABEL, "score")


def temporal_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: ModelSettings = ModelSettings(),
    test_months: int = 3,
) -> DataFrame:
    """Run an out-of-time backtest on point-in-time features to detect leakage that cross-validation misses.

    Labels come from lapsed memberships. Each of the latest closed months is scored by a model fitted on an
    earlier month, and each month's features are computed as of the day before it starts.
    """
    members, payments, logs = read_tables(
        spark, data_dir, "members", "payments", "user_logs"
    )
    schema = "test_month date, train_month date, train_rows bigint, test_rows bigint, test_churners bigint, auc double"
    labels = checkpoint(
        monthly_labels(payments).select("msno", master.LABEL, "month_start")
    )
    latest_months = (
        labels.select("month_start")
        .distinct()
        .orderBy(F.desc("month_start"))
        .limit(test_months)
    )
    splits = [
        tuple(row)
        for row in latest_months.select(
            "*", F.add_months("month_start", -BACKTEST_LAG_MONTHS)
        ).collect()
    ]
    if not splits:
        return create_small_dataframe(spark, [], schema)

    months = {month for split in splits for month in split}
    measures = master.measures_as_of(
        payments, logs, [month - timedelta(days=1) for month in months]
    )
    backtest_labels = labels.filter(F.col("month_start").isin(*months)).withColumn(
        "as_of", F.date_sub("month_start", 1)
    )
    examples = checkpoint(
        master.master_table(backtest_labels, members, measures, ["msno", "as_of"]).drop(
            "as_of"
        )
    )
    count_rows = count_classes(examples, ["month_start"]).collect()
    class_counts = {
        row.month_start: (row.positives, row.negatives) for row in count_rows
    }

    def evaluate_split(split: tuple[date, date]) -> tuple:
        test_counts, train_counts = (class_counts.get(month, (0, 0)) for month in split)
        auc = None
        if all(test_counts + train_counts):
            test_df, train_df = (
                examples.filter(F.col("month_start") == m).drop("month_start")
                for m in split
            )
            model = fit_final_model(train_df, settings)
            auc = compute_auc(model.score(test_df, master.LABEL), []).first().auc
        return *split, sum(train_counts), sum(test_counts), test_counts[0], auc

    return create_small_dataframe(
        spark, map_concurrently(spark, evaluate_split, splits), schema
    )
