"""Stratified cross-validation that retains out-of-fold scores. Spark's ``CrossValidator`` supports neither."""

import logging
import math
from collections.abc import Iterable
from dataclasses import dataclass
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.models.classifier import ChurnModel, get_excluded_columns
from lapsewatch.models.features import count_profiles
from lapsewatch.operators.auc import compute_auc
from lapsewatch.operators.folds import assign_folds, shuffle_rows, split_fold
from lapsewatch.operators.joins import union_by_name
from lapsewatch.operators.master import has_label
from lapsewatch.session import map_concurrently
from lapsewatch.settings import ModelSettings
from lapsewatch.sources.storage import checkpoint

log = logging.getLogger(__name__)

# Sentinel fold number that matches no rows, so holding it out trains on the full dataset.
NO_FOLD = 0

# Each task sends a full set of histograms per tree level, so the overhead of small tasks outweighs the parallelism.
ROWS_PER_TASK = 250_000


def num_training_partitions(row_count: int) -> int:
    """Return the partition count. It must depend only on the data, as split candidates are sampled per partition."""
    return max(2, math.ceil(row_count / ROWS_PER_TASK))


def count_labelled(master: DataFrame, label_col: str) -> tuple[int, int]:
    """Return the number of rows labelled 0 or 1 and the number of excluded rows."""
    labelled_count, total_count = master.agg(
        F.count_if(has_label(label_col)), F.count("*")
    ).first()
    log.info(
        "Training on %d rows; %d with other labels are set aside.",
        labelled_count,
        total_count - labelled_count,
    )
    if labelled_count < 2:
        raise ValueError(
            f"Training needs at least two rows labelled 0 or 1, but found {labelled_count}."
        )
    return labelled_count, total_count - labelled_count


def fit_final_model(master: DataFrame, settings: ModelSettings) -> ChurnModel:
    """Fit on all labelled rows of a materialised master table. Gives the same model as a refit, without using folds."""
    num_partitions = num_training_partitions(count_labelled(master, settings.label)[0])
    labelled = master.filter(has_label(settings.label))
    shuffled = shuffle_rows(
        labelled, settings.random_state, num_partitions, F.col(settings.label)
    )
    return ChurnModel.fit(
        shuffled, settings, labelled.drop(*get_excluded_columns(settings))
    )


@dataclass(frozen=True)
class TrainingSet:
    """Labelled master rows with a ``fold`` column and per-fold profile counts, checkpointed once for all fits."""

    rows: DataFrame
    profiles: DataFrame
    size: int
    set_aside: int
    settings: ModelSettings

    @classmethod
    def of(cls, master: DataFrame, settings: ModelSettings) -> "TrainingSet":
        """Build a training set by filtering a materialised master table to labels 0 and 1 and assigning folds.

        Fitted models are independent of the master table's row order and partitioning, and of the cluster size.
        """
        labelled_count, excluded_count = count_labelled(master, settings.label)
        labelled = master.filter(has_label(settings.label))
        with_folds = assign_folds(
            labelled,
            settings.folds,
            settings.random_state,
            settings.label,
            num_training_partitions(labelled_count),
        )
        rows = with_folds.drop("position")
        profiles = count_profiles(
            rows.drop(*set(get_excluded_columns(settings)) - {"fold"}), "fold"
        )
        return cls(rows, checkpoint(profiles), labelled_count, excluded_count, settings)

    @property
    def folds(self) -> range:
        """The 1-based fold numbers."""
        return range(1, self.settings.folds + 1)

    def fit(
        self, without: int = NO_FOLD, settings: ModelSettings | None = None
    ) -> ChurnModel:
        """Fit a new model, holding out the fold given by ``without``."""
        rows, profiles = (
            split_fold(df, without)[0] for df in (self.rows, self.profiles)
        )
        return ChurnModel.fit(rows, settings or self.settings, profiles)

    def out_of_fold(
        self, *keep_cols: str, settings: ModelSettings | None = None
    ) -> DataFrame:
        """Return ``keep_cols``, ``fold``, and the out-of-fold ``median_age`` and ``score`` for each row.

        Folds are fitted concurrently because each fit is a long sequence of short Spark jobs.
        """

        def score_fold(fold: int) -> DataFrame:
            model = self.fit(fold, settings)
            held_out = split_fold(self.rows, fold)[1].withColumn(
                "median_age", F.lit(model.deriver.median_age)
            )
            return checkpoint(
                model.score(held_out, *keep_cols, "fold", "median_age").drop(
                    "prediction"
                )
            )

        return union_by_name(
            map_concurrently(self.rows.sparkSession, score_fold, self.folds)
        )

    def fold_aucs(self, scored: DataFrame) -> list[float | None]:
        """Log and return each fold's exact AUC from out-of-fold scores, or None for a fold that is missing a class."""
        auc_by_fold = {
            row.fold: row.auc
            for row in compute_auc(scored, ["fold"], self.settings.label).collect()
        }
        aucs = [auc_by_fold.get(fold) for fold in self.folds]
        log.info("Fold AUCs: %s; mean: %s.", aucs, mean_auc(aucs))
        return aucs

    def cross_validate(
        self, settings: ModelSettings | None = None
    ) -> list[float | None]:
        """Run cross-validation and return the exact AUC of each held-out fold."""
        return self.fold_aucs(self.out_of_fold(self.settings.label, settings=settings))

    def refit(self, path: str, settings: ModelSettings | None = None) -> ChurnModel:
        """Fit on all rows and save the model."""
        model = self.fit(settings=settings)
        model.save(path, self.rows)
        return model


def mean_auc(fold_aucs: Iterable[float | None]) -> float | None:
    """Return the unweighted mean AUC, ignoring folds without one."""
    valid_aucs = [auc for auc in fold_aucs if auc is not None]
    return fmean(valid_aucs) if valid_aucs else None
