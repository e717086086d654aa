"""Jobs that train the churn model, promote it to production and run batch scoring."""

import logging
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.models.classifier import ChurnModel
from lapsewatch.models.explanation import top_reasons
from lapsewatch.models.registry import ModelRegistry, Run, new_run_id
from lapsewatch.models.validation import TrainingSet, fit_final_model
from lapsewatch.operators.auc import compute_auc
from lapsewatch.operators.diagnostics import scorecard
from lapsewatch.operators.folds import assign_folds
from lapsewatch.operators.joins import skew_join
from lapsewatch.operators.master import LABEL, join_measures, has_label
from lapsewatch.operators.scores import count_classes, highest_scores
from lapsewatch.plans.features import master_features, plan_master, read_measures
from lapsewatch.session import run_concurrently
from lapsewatch.settings import ModelSettings
from lapsewatch.sources.storage import checkpoint, new_scratch_path
from lapsewatch.sources.tables import (
    read_table,
    require_finished,
    create_small_dataframe,
    table_path,
    write_table,
)

log = logging.getLogger(__name__)


def read_training_set(
    spark: SparkSession, data_dir: str, settings: ModelSettings
) -> TrainingSet:
    """Build the master table and assign its labelled rows to cross-validation folds."""
    return TrainingSet.of(checkpoint(plan_master(spark, data_dir)), settings)


def validate_and_save(
    training_set: TrainingSet,
    registry: ModelRegistry,
    *keep: str,
    **params: float | str,
) -> tuple[Run, DataFrame]:
    """Cross-validate and refit concurrently, and save the model with its diagnostics under a new run id.

    Return the run, not yet recorded, and the out-of-fold scores with the label and the ``keep`` columns.
    """
    run_id = new_run_id()
    label = training_set.settings.label
    refit = partial(training_set.refit, registry.model_path(run_id))
    oof_scores, model = run_concurrently(
        registry.spark, partial(training_set.out_of_fold, *keep, label), refit
    )
    fold_metrics = {
        row.fold: row
        for row in scorecard(
            count_classes(oof_scores, ["fold", "score"], label), ["fold"]
        ).collect()
    }
    aucs = [
        fold_metrics[fold].auc if fold in fold_metrics else None
        for fold in training_set.folds
    ]
    run = Run(run_id, training_set.settings, training_set.size, aucs, params)
    log.info("Fold AUCs: %s; mean: %s.", aucs, run.mean_auc)
    registry.save_diagnostics(run, fold_metrics, model)
    return run, oof_scores


def train(master_path: str, registry: ModelRegistry, settings: ModelSettings) -> Run:
    """Cross-validate on the stored master table, refit on all labelled rows, then save, record and promote the run."""
    require_finished(registry.spark, master_path, made_by="features")
    run, _ = validate_and_save(
        TrainingSet.of(registry.spark.read.parquet(master_path), settings), registry
    )
    registry.record(run)
    registry.promote(run.run_id)
    return run


def prepare_training(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[str, ModelRegistry]:
    """Write the master table and a copy of the run history. Return the table's path and the registry."""
    registry = ModelRegistry(spark, output_dir or new_scratch_path(spark, "training"))
    run_concurrently(
        spark,
        partial(master_features, spark, data_dir, registry.folder),
        partial(registry.start_from, read_table(spark, data_dir, "run_records")),
    )
    return table_path(registry.folder, "master_features"), registry


def save_final_model(
    spark: SparkSession, data_dir: str, model_path: str, settings: ModelSettings
) -> DataFrame:
    """Fit on all labelled rows and save the model to ``model_path``. Return the checkpointed measures for scoring."""
    measures = checkpoint(read_measures(spark, data_dir))
    master = checkpoint(plan_master(spark, data_dir, measures))
    fit_final_model(master, settings).save(
        model_path, master.filter(has_label(settings.label))
    )
    return measures


def build_scoring_inputs(
    spark: SparkSession, data_dir: str, measures: DataFrame, extra_columns: bool = False
) -> DataFrame:
    """Join each member profile that has a non-null ``msno`` to that subscriber's measures."""
    return join_measures(
        read_table(spark, data_dir, "members", extra_columns).dropna(subset="msno"),
        measures,
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 42
) -> DataFrame:
    """Randomly assign the labelled rows to stratified cross-validation folds."""
    labels = (
        read_table(spark, data_dir, "train")
        .filter(has_label())
        .select("msno", F.col(LABEL).cast("long"))
    )
    return assign_folds(labels, folds, seed).drop("position")


def out_of_fold_scores(
    spark: SparkSession, data_dir: str, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Score every labelled row with a model fitted only on the other folds, including its median age imputation."""
    training_set = read_training_set(spark, data_dir, settings)
    oof_scores = training_set.out_of_fold("msno", LABEL, "bd")
    training_set.fold_aucs(oof_scores)
    return oof_scores


def train_churn_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Cross-validate the classifier, refit and save it, and return the record added to the run history."""
    return train(*prepare_training(spark, data_dir, output_dir), settings).record(spark)


def saved_run_diagnostics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train, then read back the AUC, precision, confusion matrix and feature importances saved with the run."""
    master_path, registry = prepare_training(spark, data_dir, output_dir)
    return registry.diagnostics(train(master_path, registry, settings).run_id)


def batch_score(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Fit and save the model, then reload it to predict every member's churn probability and class."""
    output_dir = output_dir or new_scratch_path(spark, "scoring")
    measures = save_final_model(spark, data_dir, f"{output_dir}/model", settings)
    scores = ChurnModel.load(spark, f"{output_dir}/model").score(
        build_scoring_inputs(spark, data_dir, measures), "msno"
    )
    return write_table(scores, table_path(output_dir, "scores"))


def explain_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Return the three features that most increase each high-risk member's log-odds of churn."""
    model_path = f"{output_dir or new_scratch_path(spark, 'scoring')}/model"
    measures = save_final_model(spark, data_dir, model_path, settings)
    return top_reasons(model_path, build_scoring_inputs(spark, data_dir, measures))


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train a challenger, and promote it only if it beats the champion's AUC or there is no champion.

    The champion is the model that scored most recently. The two are compared on the same subscribers, using
    out-of-fold scores for the challenger.
    """
    registry = ModelRegistry(spark, output_dir or new_scratch_path(spark, "training"))
    past_scores = read_table(spark, data_dir, "past_scores").filter(
        F.col("score").between(0.0, 1.0)
    )
    champion_run_id = past_scores.agg(
        F.max(F.struct("scored_on", "run_id"))["run_id"]
    ).first()[0]

    run, oof_scores = validate_and_save(
        read_training_set(spark, data_dir, settings), registry, "msno"
    )
    comparison = _compare_to_champion(
        oof_scores, past_scores.filter(F.col("run_id") == champion_run_id)
    )
    champion_auc = comparison["champion_auc"]
    challenger_auc = comparison["challenger_auc"]
    promoted = champion_run_id is None or (
        champion_auc is not None and challenger_auc > champion_auc
    )

    registry.record(
        replace(
            run,
            params={"champion_run_id": champion_run_id},
            metrics={**comparison, "promoted": int(promoted)},
        )
    )
    if promoted:
        registry.promote(run.run_id)
    log.info(
        "Run %s %s.",
        run.run_id,
        "is now in production" if promoted else "was not promoted",
    )
    return create_small_dataframe(
        spark,
        [(champion_run_id, *comparison.values(), promoted)],
        "champion_run_id string, compared_rows bigint, champion_auc double, challenger_auc double, promoted boolean",
    )


def _compare_to_champion(
    challenger_scores: DataFrame, champion_scores: DataFrame
) -> dict[str, float | None]:
    champion_max_scores = highest_scores(champion_scores).select(
        "msno", F.col("score").alias("champion")
    )
    joined_scores = skew_join(
        challenger_scores.withColumnRenamed("score", "challenger"),
        champion_max_scores,
        ["msno"],
    )
    auc_rows = compute_auc(
        joined_scores.unpivot(LABEL, ["champion", "challenger"], "model", "score"),
        ["model"],
    ).collect()
    comparison = {"compared_rows": 0, "champion_auc": None, "challenger_auc": None}
    for row in auc_rows:
        comparison.update(
            {
                "compared_rows": row.positives + row.negatives,
                f"{row.model}_auc": row.auc,
            }
        )
    return comparison
