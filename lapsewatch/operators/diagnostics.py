"""Evaluation curves and metrics for a binary classifier.

All functions take ``score``, ``positives`` and ``negatives`` columns. Those that rank scores require one row per
group and score; the others only aggregate, so they accept duplicate scores.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import sum_columns, total
from lapsewatch.functions.risk import HIGH_RISK, predicted_class
from lapsewatch.operators.auc import exact_auc
from lapsewatch.operators.ordering import running_totals
from lapsewatch.operators.scores import CLASS_COUNTS

THRESHOLD_PERCENTS = tuple(range(5, 100, 5))
MIN_PROBABILITY = 1e-15


def roc_points(score_counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the ROC and precision-recall curves, with one point per distinct score."""
    true_positives = F.col("positives_through")
    false_positives = F.col("negatives_through")
    return running_totals(score_counts, groups, [F.desc("score")], CLASS_COUNTS).select(
        *groups,
        F.col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, "positives_total").alias("tpr"),
        F.try_divide(false_positives, "negatives_total").alias("fpr"),
        (true_positives / (true_positives + false_positives)).alias("precision"),
    )


def confusion_counts(
    score_counts: DataFrame, groups: Sequence[str], threshold: float = HIGH_RISK
) -> DataFrame:
    """Return all four cells of the confusion matrix, including those with a zero count."""
    prediction = predicted_class(F.col("score"), threshold)
    cells = []
    for actual, name in enumerate(("negatives", "positives")):
        for predicted in (0, 1):
            cell_count = total(F.when(prediction == predicted, F.col(name)))
            cells.append(
                F.struct(
                    F.lit(actual).cast("long").alias("actual"),
                    F.lit(predicted).cast("long").alias("predicted"),
                    cell_count.alias("pairs"),
                    F.try_divide(cell_count, F.sum(name)).alias("share_of_actual"),
                )
            )
    return (
        score_counts.groupBy(*groups)
        .agg(F.array(*cells).alias("cells"))
        .select(*groups, F.inline("cells"))
    )


def threshold_table(
    score_counts: DataFrame,
    groups: Sequence[str],
    percents: Sequence[int] = THRESHOLD_PERCENTS,
) -> DataFrame:
    """Compute precision, recall and F1 at each threshold, and flag the threshold with the best F1."""
    score = F.col("score")
    highest_exceeded = F.coalesce(
        *(F.when(score > p / 100, p) for p in sorted(percents, reverse=True))
    )
    buckets = score_counts.groupBy(*groups, highest_exceeded.alias("passed")).agg(
        *sum_columns(*CLASS_COUNTS)
    )

    is_flagged = F.col("passed") >= F.col("threshold_percent")
    counts = (
        buckets.withColumn("threshold_percent", F.explode(F.lit(list(percents))))
        .groupBy(*groups, "threshold_percent")
        .agg(
            total(F.when(is_flagged, F.col("positives") + F.col("negatives"))).alias(
                "flagged"
            ),
            total(F.when(is_flagged, F.col("positives"))).alias("true_positives"),
            F.sum("positives").alias("churners"),
        )
    )
    true_positives = F.col("true_positives")
    metrics = counts.withColumns(
        {
            "precision": F.try_divide(true_positives, "flagged"),
            "recall": F.try_divide(true_positives, "churners"),
            "f1": F.try_divide(
                2 * true_positives, F.col("flagged") + F.col("churners")
            ),
        }
    )
    rank_window = Window.partitionBy(*groups).orderBy(
        F.desc_nulls_last("f1"), "threshold_percent"
    )
    return metrics.withColumn("is_best", F.row_number().over(rank_window) == 1).drop(
        "churners"
    )


def decile_lift(score_counts: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute churner counts, lift and cumulative gain per decile, highest risk first. Tied scores share a decile."""
    with_totals = score_counts.withColumn(
        "pairs", F.col("positives") + F.col("negatives")
    )
    deciles = (
        running_totals(with_totals, groups, [F.desc("score")], ["pairs"])
        .groupBy(
            *groups,
            F.expr("int(1 + 10 * (pairs_through - pairs) div pairs_total)").alias(
                "decile"
            ),
        )
        .agg(
            *sum_columns("pairs"),
            F.sum("positives").alias("churners"),
            F.min("score").alias("min_score"),
        )
    )
    group_window = Window.partitionBy(*groups)
    total_churners = F.sum("churners").over(group_window)
    base_rate = total_churners / F.sum("pairs").over(group_window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(F.col("churners") / F.col("pairs"), base_rate),
            "captured_share": F.try_divide(
                F.sum("churners").over(group_window.orderBy("decile")), total_churners
            ),
        }
    )


def calibration_bins(
    score_counts: DataFrame, groups: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed churn rate, Brier score and log loss per equal-width score bin."""
    score = F.col("score")
    sample_count = F.col("positives") + F.col("negatives")
    numerators = {
        "mean_score": score * sample_count,
        "churn_rate": F.col("positives"),
        **_summed_losses(),
    }
    score_bin = F.least(F.floor(score * num_bins), F.lit(num_bins - 1)).cast("int")
    return score_counts.groupBy(*groups, score_bin.alias("score_bin")).agg(
        F.sum(sample_count).alias("pairs"),
        *(
            (F.sum(value) / F.sum(sample_count)).alias(name)
            for name, value in numerators.items()
        ),
    )


def scorecard(
    score_counts: DataFrame, groups: Sequence[str], threshold: float = HIGH_RISK
) -> DataFrame:
    """Return one row per group with the AUC, confusion matrix, precision, recall, Brier score and log loss."""
    prediction = predicted_class(F.col("score"), threshold)
    positives = F.col("positives")
    negatives = F.col("negatives")
    cells = {
        "true_positives": prediction * positives,
        "false_positives": prediction * negatives,
        "false_negatives": (1 - prediction) * positives,
        "true_negatives": (1 - prediction) * negatives,
    }
    losses = _summed_losses()
    return exact_auc(
        score_counts.withColumns(cells | losses), groups, also_sum=[*cells, *losses]
    ).select(
        *groups,
        "auc",
        *cells,
        F.try_divide(
            "true_positives", F.col("true_positives") + F.col("false_positives")
        ).alias("precision"),
        F.try_divide("true_positives", positives).alias("recall"),
        *((F.col(name) / (positives + negatives)).alias(name) for name in losses),
    )


def _summed_losses() -> dict[str, Column]:
    """Return Brier and log loss expressions, summed over the samples that each row represents."""
    score = F.col("score")
    positives = F.col("positives")
    negatives = F.col("negatives")
    positive_loss, negative_loss = (
        -F.log(F.greatest(p, F.lit(MIN_PROBABILITY))) for p in (score, 1 - score)
    )
    return {
        "brier": positives * (1 - score) ** 2 + negatives * score**2,
        "log_loss": positives * positive_loss + negatives * negative_loss,
    }
