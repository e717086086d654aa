"""Feature profiling before training: distributions, redundancy, label leakage and drift."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.activity import LOG_NUMERIC_COLUMNS
from lapsewatch.functions.cleaning import (
    clip,
    finite,
    evaluate_once,
    parse_yyyymmdd,
    sum_columns,
)
from lapsewatch.functions.dates import trend_cutoff
from lapsewatch.operators.auc import exact_auc
from lapsewatch.operators.joins import broadcast_hot_keys_join
from lapsewatch.operators.master import LABEL, has_label
from lapsewatch.operators.medians import group_medians
from lapsewatch.operators.ordering import running_totals, with_row_ids
from lapsewatch.operators.rollups import latest_day
from lapsewatch.operators.scores import count_classes
from lapsewatch.sources.storage import checkpoint
from lapsewatch.sources.tables import create_small_dataframe

# Floating-point sums vary slightly between runs, so values equal to this many decimals are treated as ties.
TIE_DECIMALS = 6
DRIFT_BINS = 10
MIN_BIN_SHARE = 1e-4


def describe_by_class(master: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute counts, range, mean, exact median and standard deviation per feature and label class."""
    numeric_features = master.select(
        LABEL, *(F.col(name).cast("double") for name in features)
    )
    values = numeric_features.unpivot(LABEL, None, "feature", "value")
    stats = values.groupBy("feature", LABEL).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("value").isNull()).alias("null_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )
    summary = stats.join(
        group_medians(values, ["feature", LABEL], "value"), ["feature", LABEL], "left"
    )
    return summary.select(
        *stats.columns[:-1], F.col("median").alias("median_value"), "stddev_value"
    )


def single_feature_auc(master: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the univariate AUC of each feature. A ``strength`` near 1 suggests label leakage."""
    values = _round_labelled_rows(master, [LABEL, *features]).unpivot(
        LABEL, None, "feature", "score"
    )
    class_counts = count_classes(values, ["feature", "score"]).withColumn(
        "distinct_values", F.lit(1)
    )
    auc_scores = exact_auc(class_counts, ["feature"], also_sum=["distinct_values"])
    strength = F.greatest("auc", 1 - F.col("auc")).alias("strength")
    results = _left_join_results(features, "feature", auc_scores).fillna(
        0, "distinct_values"
    )
    return results.select("feature", "distinct_values", "auc", strength)


def correlations(master: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson and exact Spearman correlations over the labelled rows."""
    variables = sorted(variables)
    labelled = with_row_ids(_round_labelled_rows(master, variables))
    values_and_ranks = labelled.withColumn("method", F.lit("pearson")).unionByName(
        _mid_ranks(labelled, variables).withColumn("method", F.lit("spearman"))
    )
    vectors = values_and_ranks.select("method", F.array(*variables).alias("vector"))
    covariance_rows = (
        vectors.select("*", F.posexplode("vector").alias("a", "value"))
        .groupBy("method", "a")
        .agg(
            (F.min("value") < F.max("value")).alias("varies"),
            F.array(
                *(
                    F.covar_pop("value", F.get("vector", b))
                    for b in range(len(variables))
                )
            ).alias("cells"),
        )
    )
    # The covariance matrix has a fixed size, so windows can look up each cell's two variances on the diagonal.
    variance = F.max(
        F.when((F.col("a") == F.col("b")) & F.col("varies"), F.col("covariance"))
    )
    stddev_a, stddev_b = (
        F.sqrt(variance.over(Window.partitionBy("method", axis))) for axis in "ab"
    )
    coefficients = (
        covariance_rows.select(
            "method", "a", "varies", F.posexplode("cells").alias("b", "covariance")
        )
        .withColumn(
            "r", clip(F.try_divide("covariance", stddev_a * stddev_b), -1.0, 1.0)
        )
        .groupBy("a", "b")
        .agg(
            *(
                F.max(F.when(F.col("method") == m, F.col("r"))).alias(m)
                for m in ("pearson", "spearman")
            )
        )
    )
    pairs = [
        (a, b, variables[a], variables[b])
        for b in range(len(variables))
        for a in range(b)
    ]
    pairs_df = create_small_dataframe(
        master.sparkSession, pairs, "a int, b int, feature_a string, feature_b string"
    )
    return pairs_df.join(coefficients, ["a", "b"], "left").drop("a", "b")


def listening_drift(
    logs: DataFrame, columns: Sequence[str] = LOG_NUMERIC_COLUMNS
) -> DataFrame:
    """Measure drift in each log column between rows before the trend cutoff and rows on or after it."""
    day = parse_yyyymmdd("date")
    return distribution_shift(logs, day >= trend_cutoff(latest_day(logs, day)), columns)


def distribution_shift(
    df: DataFrame, is_second: Column, columns: Sequence[str]
) -> DataFrame:
    """Compare the distribution of each column's finite values between two samples.

    ``ks`` is the exact Kolmogorov-Smirnov distance. ``psi`` is the population stability index over the first
    sample's deciles. Rows where ``is_second`` is null are excluded from both samples.
    """
    value_counts = (
        df.select(
            evaluate_once(is_second).alias("second"),
            *(finite(name).cast("double").alias(name) for name in columns),
        )
        .unpivot("second", None, "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .agg(
            F.count_if(~F.col("second")).alias("first_count"),
            F.count_if("second").alias("second_count"),
        )
    )
    count_cols = ("first_count", "second_count")
    first_cdf, second_cdf = (
        F.try_divide(f"{name}_through", f"{name}_total") for name in count_cols
    )
    # Derive each value's decile bin from the number of first-sample values below it.
    bin_index = F.expr(
        f"{DRIFT_BINS} * (first_count_through - first_count) div nullif(first_count_total, 0)"
    )
    bins = (
        running_totals(value_counts, ["column_name"], ["value"], count_cols)
        .groupBy("column_name", F.least(bin_index, F.lit(DRIFT_BINS - 1)))
        .agg(
            *sum_columns(*count_cols),
            *(
                F.try_divide(F.sum(name), F.max(f"{name}_total")).alias(f"{name}_share")
                for name in count_cols
            ),
            F.max(F.abs(first_cdf - second_cdf)).alias("ks"),
        )
    )
    first, second = (
        clip(F.col(f"{name}_share"), MIN_BIN_SHARE, 1.0) for name in count_cols
    )
    drift = bins.groupBy("column_name").agg(
        *sum_columns(*count_cols),
        F.max("ks").alias("ks"),
        F.sum((second - first) * F.log(second / first)).alias("psi"),
    )
    return _left_join_results(columns, "column_name", drift).fillna(0, list(count_cols))


def _round_labelled_rows(master: DataFrame, columns: Sequence[str]) -> DataFrame:
    rounded_cols = (
        F.round(name, TIE_DECIMALS).cast("double").alias(name) for name in columns
    )
    return master.filter(has_label()).select(*rounded_cols)


def _mid_ranks(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """Replace each value with its rank within its column, assigning ties their average rank.

    Hot keys are broadcast-joined and combined map-side per row ID; only rare values are shuffled individually.
    """
    values = df.unpivot("row_id", list(variables), "variable", "value")
    value_counts = values.groupBy("variable", "value").agg(F.count("*").alias("n"))
    ranks = running_totals(value_counts, ["variable"], ["value"], ["n"]).selectExpr(
        "variable", "value", "n", "n_through - (n - 1) / 2 AS rank"
    )
    ranked = broadcast_hot_keys_join(
        values, checkpoint(ranks), ["variable", "value"], "n"
    ).groupBy("row_id")
    return ranked.agg(
        *(
            F.max(F.when(F.col("variable") == name, F.col("rank"))).alias(name)
            for name in variables
        )
    )


def _left_join_results(
    names: Sequence[str], join_key: str, results: DataFrame
) -> DataFrame:
    """Left join ``results`` onto ``names`` so that names without a result still get a row."""
    names_df = create_small_dataframe(
        results.sparkSession, [(name,) for name in names], f"{join_key} string"
    )
    return names_df.join(results, join_key, "left")
