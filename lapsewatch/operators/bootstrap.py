"""Bootstrap confidence intervals for the AUC.

Uses the Poisson bootstrap: each score-label pair gets a Poisson(1) weight, so a count of n pairs gets a
Poisson(n) weight. Scores are sorted once. Each task then draws all resamples for its slice as NumPy arrays
and emits three aggregates per resample, which avoids shuffling replicated data.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.auc import auc_from_wins, merge_score_ranges
from lapsewatch.operators.ordering import SLICE, assign_range_slices
from lapsewatch.operators.scores import CLASS_COUNTS

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def bootstrap_auc(
    score_counts: DataFrame,
    resamples: int = 200,
    seed: int = 42,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute the exact AUC and a percentile confidence interval for each ``run_id`` that has both classes.

    Random draws depend only on the seed, run and score, so they are deterministic across partitionings and retries.
    """
    slice_totals = (
        assign_range_slices(score_counts, ["run_id", "score"])
        .sortWithinPartitions("run_id", "score")
        .withColumn("key", F.xxhash64(F.lit(seed), "run_id", "score"))
        .mapInPandas(
            partial(_resample_slice, resamples=resamples),
            f"run_id string, {SLICE} int, resample int, positives double, negatives double, wins double",
        )
    )
    aucs = auc_from_wins(
        merge_score_ranges(slice_totals, ["run_id", "resample"], SLICE)
    )
    is_original = F.col("resample") == 0
    tail_prob = (1 - confidence) / 2
    resampled_auc = F.when(~is_original, F.col("auc"))
    intervals = aucs.groupBy("run_id").agg(
        F.max(F.when(is_original, F.col("positives") + F.col("negatives")))
        .cast("long")
        .alias("pairs"),
        F.max(F.when(is_original, F.col("auc"))).alias("auc"),
        F.percentile(resampled_auc, tail_prob).alias("auc_low"),
        F.percentile(resampled_auc, 1 - tail_prob).alias("auc_high"),
    )
    return intervals.where(F.col("auc").isNotNull())


def _resample_slice(
    batches: Iterator[pd.DataFrame], resamples: int
) -> Iterator[pd.DataFrame]:
    """Aggregate score-sorted class counts to one row per run, slice and resample. Resample 0 is the original data."""
    slice_totals = {}
    for batch in batches:
        for group_key, rows in batch.groupby(["run_id", SLICE], sort=False):
            uniforms = np.hsplit(
                _draw_uniform(rows["key"].to_numpy(), 2 * resamples), 2
            )
            positives, negatives = (
                np.column_stack(
                    [rows[name], _draw_poisson(rows[name].to_numpy(), class_uniforms)]
                )
                for name, class_uniforms in zip(CLASS_COUNTS, uniforms)
            )
            totals = slice_totals.setdefault(group_key, np.zeros((3, resamples + 1)))
            negatives_below = totals[1] + negatives.cumsum(axis=0) - negatives / 2
            totals += [
                positives.sum(axis=0),
                negatives.sum(axis=0),
                (positives * negatives_below).sum(axis=0),
            ]
    for (run_id, slice_id), totals in slice_totals.items():
        columns = dict(zip((*CLASS_COUNTS, "wins"), totals))
        yield pd.DataFrame(
            {
                "run_id": run_id,
                SLICE: slice_id,
                "resample": range(resamples + 1),
                **columns,
            }
        )


def _draw_uniform(keys: np.ndarray, count: int) -> np.ndarray:
    """Draw ``count`` uniform samples in [0, 1) per key, using SplitMix64 seeded with the key."""
    state = (
        keys.astype(np.uint64)[:, None]
        + np.arange(1, count + 1, dtype=np.uint64) * 0x9E3779B97F4A7C15
    )
    state = (state ^ (state >> 30)) * 0xBF58476D1CE4E5B9
    state = (state ^ (state >> 27)) * 0x94D049BB133111EB
    return ((state ^ (state >> 31)) >> 11) * 2.0**-53


def _draw_poisson(means: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
    """Convert each row of uniform samples to Poisson draws with that row's mean, using inverse transform sampling."""
    draws = np.zeros(uniforms.shape)
    for mean in np.unique(means[means > 0]):
        half_width = int(10 * np.sqrt(mean)) + 10
        support = np.arange(max(0, mean - half_width), mean + half_width)
        log_mass = np.concatenate([[0.0], np.log(mean / support[1:]).cumsum()])
        cumulative = np.exp(log_mass - log_mass.max()).cumsum()
        row_mask = means == mean
        draws[row_mask] = support[
            np.searchsorted(cumulative / cumulative[-1], uniforms[row_mask])
        ]
    return draws
