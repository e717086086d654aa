"""Prepare recorded churn scores for evaluation and campaigns.

Evaluation uses class counts: one row per group and distinct ``score``, with its number of ``positives``
and ``negatives``. Duplicate keys on either side of a join become products of counts, so neither a
common score nor a heavily duplicated id causes join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import sum_columns
from lapsewatch.operators.joins import skew_join
from lapsewatch.operators.master import LABEL, has_label

CLASS_COUNTS = ("positives", "negatives")


def filter_valid_scores(scores: DataFrame) -> DataFrame:
    """Return rows with a non-null subscriber id and a score in [0, 1]."""
    return scores.filter(F.col("msno").isNotNull() & F.col("score").between(0.0, 1.0))


def highest_scores(scores: DataFrame) -> DataFrame:
    """Return the highest valid ``score`` per subscriber and run."""
    return (
        filter_valid_scores(scores)
        .groupBy("msno", "run_id")
        .agg(F.max("score").alias("score"))
    )


def get_latest_scores(scores: DataFrame) -> DataFrame:
    """Return the latest valid ``score`` per subscriber, breaking same-day ties by highest score."""
    latest = F.max(F.struct("scored_on", "score"))
    return (
        filter_valid_scores(scores).groupBy("msno").agg(latest["score"].alias("score"))
    )


def count_classes(df: DataFrame, keys: Sequence[str], label: str = LABEL) -> DataFrame:
    """Count positive and negative rows per key. Pass ``score`` as the last key to get class counts for evaluation."""
    is_positive = F.col(label) == 1
    counts = F.count_if(is_positive).alias("positives"), F.count_if(~is_positive).alias(
        "negatives"
    )
    return df.filter(has_label(label)).groupBy(*keys).agg(*counts)


def join_scores_to_labels(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Join each valid score to its subscriber's label counts, dropping unlabelled subscribers."""
    return skew_join(
        filter_valid_scores(scores), count_classes(labels, ["msno"]), ["msno"]
    )


def count_classes_by_run(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute class counts per ``run_id`` and ``score`` over all score-label pairs of each subscriber."""
    return (
        join_scores_to_labels(scores, labels)
        .groupBy("run_id", "score")
        .agg(*sum_columns(*CLASS_COUNTS))
    )
