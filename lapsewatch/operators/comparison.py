"""Model run comparisons: paired AUC tests, risk band migration and leaderboards."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import finite, total
from lapsewatch.functions.risk import risk_band
from lapsewatch.operators.joins import (
    broadcast_hot_keys_join,
    lookup_join,
    union_by_name,
)
from lapsewatch.operators.master import LABEL, has_label
from lapsewatch.operators.ordering import running_totals
from lapsewatch.operators.scores import (
    CLASS_COUNTS,
    highest_scores,
    filter_valid_scores,
)
from lapsewatch.sources.storage import checkpoint

COMPARED_PARAMETERS = ("n_estimators", "learning_rate", "num_leaves", "input_rows")
RUNS_PER_GROUP = 12

_RUN_COLUMNS = ("run_a", "run_b")


def paired_auc_test(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """For each pair of runs, compute both AUCs on their shared subscribers and the standard error of the difference.

    The standard error follows DeLong, DeLong and Clarke-Pearson (1988). A subscriber's *placement value* is the
    fraction of the opposite class that a run ranks correctly against them. It is derived from cumulative class
    counts, which avoids pairwise comparison of subscribers.

    Run pairs are processed in batches to bound the checkpointed rows per subscriber regardless of the number of
    runs. Run IDs are collected to the driver, and the result has one row per pair of runs.
    """
    outcomes = (
        labels.filter(has_label())
        .groupBy("msno")
        .agg(F.max(LABEL).cast("int").alias(LABEL))
    )
    max_scores = checkpoint(highest_scores(scores).join(outcomes, "msno"))
    run_ids = sorted(
        row.run_id for row in max_scores.select("run_id").dropna().distinct().collect()
    )
    run_groups = [
        run_ids[start : start + RUNS_PER_GROUP]
        for start in range(0, max(len(run_ids), 1), RUNS_PER_GROUP)
    ]
    return union_by_name(
        checkpoint(_delong(checkpoint(_count_score_pairs(max_scores, runs_a, runs_b))))
        for runs_a, runs_b in combinations_with_replacement(run_groups, 2)
    )


def band_migration(scores: DataFrame) -> DataFrame:
    """Count subscriber transitions between risk bands across consecutive scoring runs."""
    runs = (
        filter_valid_scores(scores)
        .groupBy("run_id")
        .agg(F.min("scored_on").alias("started"))
    )
    run_window = Window.orderBy("started", "run_id")
    adjacent_runs = runs.select(
        "run_id",
        F.lag("run_id").over(run_window).alias("previous"),
        F.lead("run_id").over(run_window).alias("next"),
    )
    # Emit each score twice: as the new score of the incoming transition and the old score of the outgoing one.
    transition_scores = lookup_join(
        filter_valid_scores(scores), adjacent_runs, ["run_id"]
    ).selectExpr(
        "msno",
        "stack(2, previous, run_id, NULL, score, run_id, next, score, NULL) AS (from_run, to_run, old, new)",
    )
    old_band, new_band = (
        F.when(F.max(name).isNull(), "none").otherwise(risk_band(F.max(name)))
        for name in ("old", "new")
    )
    transitions = (
        transition_scores.dropna(subset=["from_run", "to_run"])
        .groupBy("msno", "from_run", "to_run")
        .agg(old_band.alias("from_band"), new_band.alias("to_band"))
        .groupBy("from_run", "to_run", "from_band", "to_band")
        .agg(F.count("*").alias("subscribers"))
    )
    from_band_window = Window.partitionBy("from_run", "to_run", "from_band")
    return transitions.withColumn(
        "share", F.col("subscribers") / F.sum("subscribers").over(from_band_window)
    )


def run_leaderboard(records: DataFrame, folds: int = 5) -> DataFrame:
    """Return tracked runs and their parameters, ranked by mean fold AUC. Unfinished runs have a null rank.

    If a parameter or metric was logged more than once, the latest value is used.
    """
    value = finite("number")

    def get_latest_value(kind: str, name: str):
        is_match = (F.col("kind") == kind) & (F.col("name") == name) & value.isNotNull()
        return F.max(F.when(is_match, F.struct("logged_at", "number")))["number"]

    fold_aucs = F.array(
        *(
            get_latest_value("metric", f"fold_{fold}_auc")
            for fold in range(1, folds + 1)
        )
    )
    runs = records.groupBy("run_id").agg(
        *(get_latest_value("param", name).alias(name) for name in COMPARED_PARAMETERS),
        F.array_compact(fold_aucs).alias("aucs"),
    )
    is_finished = F.size("aucs") == folds
    summaries = runs.withColumns(
        {
            "folds": F.size("aucs"),
            "mean_auc": F.when(
                is_finished,
                F.aggregate("aucs", F.lit(0.0), lambda acc, x: acc + x) / folds,
            ),
            "auc_spread": F.when(
                is_finished, F.array_max("aucs") - F.array_min("aucs")
            ),
        }
    )
    # An unpartitioned window is safe here: there is one row per training run, regardless of data volume.
    rank_window = Window.orderBy(F.round("mean_auc", 12).desc_nulls_last())
    return summaries.withColumn(
        "auc_rank", F.when(is_finished, F.rank().over(rank_window).cast("long"))
    ).drop("aucs")


def _count_score_pairs(
    max_scores: DataFrame, firsts: list[str], seconds: list[str]
) -> DataFrame:
    """Count ``subscribers`` by run pair, label and score pair, pairing run IDs from ``firsts`` and ``seconds``."""
    scores_a, scores_b = (
        max_scores.filter(F.col("run_id").isin(run_ids)).withColumnsRenamed(
            {"run_id": f"run_{side}", "score": f"score_{side}"}
        )
        for side, run_ids in zip("ab", (firsts, seconds))
    )
    paired_scores = scores_a.join(scores_b, ["msno", LABEL]).filter(
        F.col("run_a") < F.col("run_b")
    )
    return paired_scores.groupBy(*_RUN_COLUMNS, LABEL, "score_a", "score_b").agg(
        F.count("*").alias("subscribers")
    )


def _delong(pair_counts: DataFrame) -> DataFrame:
    """Compute AUCs and the DeLong standard error. Placement counts are doubled so sums and squares stay exact integers."""
    weight = F.col("subscribers")
    is_churner = F.col(LABEL) == 1
    class_filters = {"positives": is_churner, "negatives": ~is_churner}
    class_totals = [
        total(F.when(in_class, weight)).alias(name)
        for name, in_class in class_filters.items()
    ]
    unpivoted = pair_counts.unpivot(
        [*_RUN_COLUMNS, LABEL, "subscribers"], ["score_a", "score_b"], "side", "score"
    )
    score_counts = unpivoted.groupBy(*_RUN_COLUMNS, "side", "score").agg(
        *class_totals, F.count("*").alias("uses")
    )
    doubled_placements = F.expr(
        "array(2 * (positives_total - positives_through) + positives, 2 * negatives_through - negatives)"
    )
    cumulative = running_totals(
        score_counts, [*_RUN_COLUMNS, "side"], ["score"], CLASS_COUNTS
    )
    placements = checkpoint(
        cumulative.select(
            *_RUN_COLUMNS, "side", "score", "uses", doubled_placements.alias("halves")
        )
    )

    with_placements = pair_counts
    for side in "ab":
        side_placements = placements.filter(F.col("side") == f"score_{side}").drop(
            "side"
        )
        side_placements = side_placements.withColumnsRenamed(
            {"score": f"score_{side}", "halves": side}
        )
        with_placements = broadcast_hot_keys_join(
            with_placements, side_placements, [*_RUN_COLUMNS, f"score_{side}"], "uses"
        )
        with_placements = with_placements.withColumn(
            side, F.get(side, F.col(LABEL)).cast("decimal(12, 0)")
        )

    def variance_of_mean(in_class: Column) -> Column:
        diff = F.col("a") - F.col("b")
        n, sum_diff, sum_sq_diff = (
            F.sum(F.when(in_class, weight * x)) for x in (1, diff, diff * diff)
        )
        quotient = F.call_function("div", sum_diff, n)
        remainder = sum_diff % n
        n_other = total(F.when(~in_class, weight))
        sum_sq_dev = (sum_sq_diff - quotient * (sum_diff + remainder)).cast(
            "double"
        ) - remainder.cast("double") ** 2 / n
        return F.when(
            (n > 1) & (n_other > 0), sum_sq_dev / (n - 1) / n / (2 * n_other) ** 2
        )

    denominator = (
        2.0 * total(F.when(is_churner, weight)) * total(F.when(~is_churner, weight))
    )
    aucs = (
        F.try_divide(
            F.sum(F.when(is_churner, weight * F.col(side))), denominator
        ).alias(f"auc_{side}")
        for side in "ab"
    )
    std_error = F.sqrt(variance_of_mean(is_churner) + variance_of_mean(~is_churner))
    return with_placements.groupBy(*_RUN_COLUMNS).agg(
        *class_totals, *aucs, std_error.alias("std_error")
    )
