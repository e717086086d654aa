"""Area under the ROC curve (AUC): the probability that a churner outranks a non-churner, with ties counted as 0.5."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import sum_columns, total
from lapsewatch.functions.profiles import MISSING_LEVEL, category_level
from lapsewatch.operators.joins import skew_join
from lapsewatch.operators.master import LABEL
from lapsewatch.operators.ordering import (
    SLICE,
    repartition_by_slice,
    assign_range_slices,
)
from lapsewatch.operators.scores import (
    CLASS_COUNTS,
    count_classes,
    join_scores_to_labels,
)
from lapsewatch.operators.sketches import (
    QUANTILE_SUMMARY_POINTS,
    build_quantile_summaries,
)

SEGMENT_DIMENSIONS = ("city", "registered_via", "gender")


def merge_score_ranges(
    score_ranges: DataFrame,
    groups: Sequence[str],
    order_col: str,
    also_sum: Sequence[str] = (),
) -> DataFrame:
    """Merge adjacent score ranges into one row per group.

    Each range has ``positives``, ``negatives`` and ``wins`` (its Mann-Whitney U statistic). Merging adds
    the pairs in which a range's positives outrank the negatives of all preceding ranges.
    """
    running_window = (
        Window.partitionBy(*groups)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    negatives_below = (
        F.sum("negatives").over(running_window) - F.col("negatives")
    ).cast("double")
    with_wins = score_ranges.withColumn(
        "wins", F.col("wins") + F.col("positives") * negatives_below
    )
    return with_wins.groupBy(*groups).agg(
        *sum_columns(*CLASS_COUNTS, *also_sum, "wins")
    )


def auc_from_wins(df: DataFrame) -> DataFrame:
    """Replace ``wins`` with ``auc``, which is null if a class is absent."""
    return df.withColumn("auc", F.try_divide("wins", _pair_count())).drop("wins")


def exact_auc(
    tallies: DataFrame, groups: Sequence[str], also_sum: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's class totals and exact ``auc`` from per-score class counts.

    Scores are aggregated within range slices and then across slices, so no task has to process a whole group.
    """
    sliced = repartition_by_slice(
        assign_range_slices(tallies, [*groups, "score"])
    ).withColumn("wins", _pair_count() / 2)
    slice_totals = merge_score_ranges(sliced, [*groups, SLICE], "score", also_sum)
    return auc_from_wins(merge_score_ranges(slice_totals, groups, SLICE, also_sum))


def compute_auc(
    scored: DataFrame, groups: Sequence[str], label_col: str = LABEL
) -> DataFrame:
    """Compute each group's exact AUC from rows with a ``score`` and a label."""
    return exact_auc(count_classes(scored, [*groups, "score"], label_col), groups)


def segment_auc(
    scores: DataFrame,
    labels: DataFrame,
    members: DataFrame,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Compute the mean score and exact AUC per run, profile dimension and level."""
    levels = [category_level(name).alias(name) for name in dimensions]
    profiles = members.groupBy("msno", *levels).agg(F.count("*").alias("copies"))
    joined = skew_join(
        join_scores_to_labels(scores, labels), profiles, ["msno"], "left"
    )
    joined = joined.fillna({"copies": 1, **dict.fromkeys(dimensions, MISSING_LEVEL)})

    groups = ["run_id", "dimension", "level"]
    sample_count = F.col("positives") + F.col("negatives")
    score_counts = (
        joined.unpivot(
            ["run_id", "score", "copies", *CLASS_COUNTS],
            list(dimensions),
            "dimension",
            "level",
        )
        .groupBy(*groups, "score")
        .agg(
            *(F.sum(F.col(name) * F.col("copies")).alias(name) for name in CLASS_COUNTS)
        )
        .withColumn("score_sum", F.col("score") * sample_count)
    )
    aucs = exact_auc(score_counts, groups, also_sum=["score_sum"])
    return aucs.select(
        *groups,
        *CLASS_COUNTS,
        (F.col("score_sum") / sample_count).alias("mean_score"),
        "auc",
    )


def summarised_auc(counted: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute exact class counts and an approximate AUC (within 0.0012) from bounded-size quantile summaries.

    ``counted`` has ``score``, ``positives`` and ``negatives`` columns; scores may repeat. Quantiles adapt to
    the data, so the error bound holds for any score distribution. Spark's summaries do not support weights, so
    each count is decomposed into powers of two, with one summary for each power that occurs.
    """
    weighted = counted.unpivot(
        [*groups, "score"], list(CLASS_COUNTS), "class", "n"
    ).filter(F.col("n") > 0)
    bits = weighted.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.length(F.bin("n")) - 1))
    )
    summary_points = build_quantile_summaries(
        bits.filter(F.getbit("n", "bit") == 1), [*groups, "class", "bit"], "score"
    )
    weight = F.expr("shiftleft(weight, bit)")
    score_counts = summary_points.groupBy(*groups, "score").agg(
        *(
            total(F.when(F.col("class") == name, weight)).alias(name)
            for name in CLASS_COUNTS
        )
    )
    aucs = exact_auc(score_counts, groups)
    return aucs.withColumns(
        {name: F.expr(f"{name} div {QUANTILE_SUMMARY_POINTS}") for name in CLASS_COUNTS}
    )


def _pair_count() -> Column:
    return F.col("positives").cast("double") * F.col("negatives")
