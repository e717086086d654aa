"""Jobs that evaluate recorded model runs using ``past_scores``, the labels and ``run_records``."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import auc, comparison, diagnostics
from lapsewatch.operators.bootstrap import bootstrap_auc
from lapsewatch.operators.isotonic import calibrate, fit_isotonic
from lapsewatch.operators.scores import (
    highest_scores,
    join_scores_to_labels,
    count_classes_by_run,
)
from lapsewatch.sources.storage import new_scratch_path
from lapsewatch.sources.tables import read_table, read_tables, table_path, write_table

RUN_KEYS = ("run_id",)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact area under the ROC curve."""
    return auc.exact_auc(_read_class_counts(spark, data_dir), RUN_KEYS)


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each run's AUC from bounded-size score summaries, without sorting the scores."""
    return auc.summarised_auc(_read_labelled_scores(spark, data_dir), RUN_KEYS)


def bootstrap_auc_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each run's AUC from 200 bootstrap resamples."""
    return bootstrap_auc(_read_class_counts(spark, data_dir))


def auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's AUC by city, sign-up channel and gender to find where it underperforms."""
    return auc.segment_auc(
        *read_tables(spark, data_dir, "past_scores", "train", "members")
    )


def auc_difference_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a paired test of the AUC difference between runs on the same subscribers, with a standard error."""
    return comparison.paired_auc_test(
        *read_tables(spark, data_dir, "past_scores", "train")
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's full ROC and precision-recall curves."""
    return diagnostics.roc_points(_read_class_counts(spark, data_dir), RUN_KEYS)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's predictions by actual and predicted class."""
    return diagnostics.confusion_counts(
        _read_labelled_scores(spark, data_dir), RUN_KEYS
    )


def precision_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 at thresholds from 5% to 95%, to choose a cutoff for targeting offers."""
    return diagnostics.threshold_table(_read_labelled_scores(spark, data_dir), RUN_KEYS)


def lift_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churner counts and lift per risk decile, for campaign sizing."""
    return diagnostics.decile_lift(_read_class_counts(spark, data_dir), RUN_KEYS)


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted churn probability with the observed churn rate."""
    return diagnostics.calibration_bins(
        _read_labelled_scores(spark, data_dir), RUN_KEYS
    )


def isotonic_calibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an isotonic mapping from scores to observed churn probabilities for each run."""
    path = table_path(
        output_dir or new_scratch_path(spark, "calibration"), "calibration"
    )
    return write_table(fit_isotonic(_read_class_counts(spark, data_dir)), path)


def calibrated_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert each run's scores to calibrated churn probabilities for both labelled and unlabelled subscribers."""
    scores = highest_scores(read_table(spark, data_dir, "past_scores"))
    return calibrate(scores, isotonic_calibration(spark, data_dir, output_dir))


def risk_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure model drift as subscriber transitions between risk bands across consecutive scoring runs."""
    return comparison.band_migration(read_table(spark, data_dir, "past_scores"))


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the recorded training runs by mean validation AUC and list their settings."""
    return comparison.run_leaderboard(read_table(spark, data_dir, "run_records"))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_scores_to_labels(*read_tables(spark, data_dir, "past_scores", "train"))


def _read_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_classes_by_run(*read_tables(spark, data_dir, "past_scores", "train"))
