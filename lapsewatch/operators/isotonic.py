"""Isotonic calibration of all runs in one job.

The pool adjacent violators algorithm (PAVA) gives the same result for any merge order, so it is applied in stages:
within each score range slice, across neighbouring slices, and across the whole run. Pool rates are strictly
increasing ratios of integer counts, so n samples produce at most about n^(2/3) pools.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.operators.joins import skew_join, union_by_name
from lapsewatch.operators.ordering import (
    SLICE,
    repartition_by_slice,
    running_totals,
    assign_range_slices,
)
from lapsewatch.sources.storage import checkpoint

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICES_PER_MERGE = 64

_POOL_COLUMNS = ["run_id", "score", "first_slice", "last_slice", "pairs", "churners"]


def fit_isotonic(score_counts: DataFrame) -> DataFrame:
    """Fit an isotonic regression per ``run_id``, mapping each score to a non-decreasing ``calibrated`` churn rate."""
    counts = score_counts.selectExpr(
        "run_id", "score", "positives + negatives AS pairs", "positives AS churners"
    )
    sliced = checkpoint(assign_range_slices(counts, ["run_id", "score"]))

    initial_pools = sliced.withColumns(
        {"first_slice": F.col(SLICE), "last_slice": F.col(SLICE)}
    )
    pools = _pool_partitions(initial_pools.withColumnRenamed(SLICE, "part"))
    for partition_key in (F.floor(F.col("first_slice") / SLICES_PER_MERGE), F.lit(0)):
        pools = _pool_partitions(
            pools.withColumn("part", partition_key).repartition("run_id", "part")
        )

    # Replicate each pool to every slice it overlaps, sort it ahead of its scores and forward-fill its rate.
    steps = pools.select(
        "run_id",
        "score",
        F.explode(F.sequence("first_slice", "last_slice")).alias(SLICE),
        (F.col("churners") / F.col("pairs")).alias("calibrated"),
    )
    fill_window = Window.partitionBy("run_id", SLICE).orderBy(
        "score", F.asc_nulls_last("calibrated")
    )
    combined = repartition_by_slice(union_by_name([sliced, steps]))
    filled = combined.withColumn("calibrated", F.max("calibrated").over(fill_window))
    return filled.where(F.col("pairs").isNotNull()).drop(SLICE)


def calibrate(scores: DataFrame, calibration_map: DataFrame) -> DataFrame:
    """Add ``calibrated`` to rows with ``run_id`` and ``score``, using a mapping from :func:`fit_isotonic`.

    The mapping is a step function: each score uses the step at or below it, or the first step if there is none.
    Runs without a mapping get null. A cumulative step count over distinct scores avoids a range join.
    """
    steps = calibration_map.groupBy("run_id", "calibrated").agg(
        F.min("score").alias("score")
    )
    by_score = union_by_name([steps, scores.select("run_id", "score")]).groupBy(
        "run_id", "score"
    )
    step_counts = running_totals(
        by_score.agg(F.count("calibrated").alias("steps")),
        ["run_id"],
        ["score"],
        ["steps"],
    )
    score_steps = step_counts.select(
        "run_id", "score", F.greatest("steps_through", F.lit(1)).alias("step")
    )
    step_number = (
        F.row_number().over(Window.partitionBy("run_id").orderBy("score")).cast("long")
    )
    lookup = skew_join(
        score_steps,
        steps.select("run_id", step_number.alias("step"), "calibrated"),
        ["run_id", "step"],
    )
    return skew_join(scores, lookup, ["run_id", "score"], "left").select(
        *scores.columns, "calibrated"
    )


def _pool_partitions(pools: DataFrame) -> DataFrame:
    """Apply PAVA to each (``run_id``, ``part``) group. A group's rows must already be in the same partition."""
    sorted_pools = pools.select("part", *_POOL_COLUMNS).sortWithinPartitions(
        "run_id", "score"
    )
    return sorted_pools.mapInPandas(
        _pool_adjacent_violators, sorted_pools.drop("part").schema
    )


def _pool_adjacent_violators(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply PAVA per batch to limit memory use, then across batches. Each pool keeps its minimum score."""
    if batch_pools := [
        _merge_violating_pools(batch) for batch in batches if len(batch)
    ]:
        yield _merge_violating_pools(pd.concat(batch_pools))[_POOL_COLUMNS]


def _merge_violating_pools(pools: pd.DataFrame) -> pd.DataFrame:
    keys = pools[["run_id", "part"]]
    is_group_start = keys.ne(keys.shift()).any(axis=1).to_numpy()
    starts = find_pool_starts(
        pools["pairs"].to_numpy(), pools["churners"].to_numpy(), is_group_start
    )
    return pools.iloc[starts].assign(
        last_slice=np.maximum.reduceat(pools["last_slice"].to_numpy(), starts),
        **{
            name: np.add.reduceat(pools[name].to_numpy(), starts)
            for name in ("pairs", "churners")
        },
    )


def find_pool_starts(
    sample_counts: np.ndarray, churner_counts: np.ndarray, is_group_start: np.ndarray
) -> np.ndarray:
    """Return the start index of each pool, without merging across groups.

    Each vectorised pass merges all non-increasing sequences at once. This converges slowly when a high-weight pool
    absorbs a long increasing sequence one neighbour per pass, so a single stack-based pass merges the last violators.
    """
    cum_samples, cum_churners = (
        np.concatenate([[0], np.cumsum(counts)])
        for counts in (sample_counts, churner_counts)
    )
    is_group_boundary = np.append(is_group_start, True)
    bounds = np.arange(len(sample_counts) + 1)
    while True:
        is_increasing = (
            np.diff(np.diff(cum_churners[bounds]) / np.diff(cum_samples[bounds])) > 0
        )
        keep_mask = is_group_boundary[bounds] | np.concatenate(
            [[True], is_increasing, [True]]
        )
        bounds = bounds[keep_mask]
        if keep_mask.all():
            return bounds[:-1]
        if keep_mask.mean() > 0.99:
            break

    def churn_rate(start: int, end: int) -> float:
        return (cum_churners[end] - cum_churners[start]) / (
            cum_samples[end] - cum_samples[start]
        )

    stack = [0]
    for end in bounds[1:]:
        while not is_group_boundary[stack[-1]] and churn_rate(
            stack[-2], stack[-1]
        ) >= churn_rate(stack[-1], end):
            stack.pop()
        stack.append(end)
    return np.array(stack[:-1])
