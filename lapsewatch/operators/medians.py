"""Distributed exact medians. Spark's built-in median collects all of a group's distinct values in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.ordering import running_totals

HISTOGRAM_BINS = 4096


def group_medians(df: DataFrame, group_cols: Sequence[str], column: str) -> DataFrame:
    """Compute the interpolated ``median`` per group, omitting groups with only null values."""
    value_counts = (
        df.filter(F.col(column).isNotNull())
        .groupBy(*group_cols, column)
        .agg(F.count("*").alias("n"))
    )
    ranked = running_totals(value_counts, group_cols, [column], ["n"])
    running_count = F.col("n_through")
    group_size = F.col("n_total")
    is_middle_value = (2 * running_count >= group_size) & (
        2 * (running_count - F.col("n")) <= group_size
    )
    return (
        ranked.filter(is_middle_value)
        .groupBy(*group_cols)
        .agg(F.avg(column).alias("median"))
    )


def median_in_range(
    df: DataFrame, column: str, low: float, high: float, weight_col: str | None = None
) -> float | None:
    """Return the interpolated median of the values in ``[low, high]``, or None if there are none.

    The first pass collects a fixed-size histogram. If the median falls in a bin with multiple distinct
    values, that bin is searched recursively; this is never needed for small integers such as ages.
    ``weight_col`` optionally names a column of frequency weights.
    """
    values = df.select(column, weight_col or F.lit(1)).toDF("value", "n")
    middle_values = _order_statistics(values, low, high, None)
    return sum(middle_values) / len(middle_values) if middle_values else None


def _order_statistics(
    values: DataFrame, low: float, high: float, ranks: list[int] | None
) -> list[float]:
    """Return the values at zero-based ``ranks`` within ``[low, high]``, or the middle two if ``ranks`` is None."""
    value = F.col("value")
    bins = (
        values.filter(value.between(low, high))
        .groupBy(
            F.floor((value - low) / ((high - low) or 1.0) * HISTOGRAM_BINS).alias("bin")
        )
        .agg(
            F.sum("n").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
        )
        .collect()
    )
    if ranks is None:
        total_count = sum(row.n for row in bins)
        ranks = [(total_count - 1) // 2, total_count // 2]
    results, offset = [], 0
    for row in sorted(bins):
        bin_ranks = [rank - offset for rank in ranks if offset <= rank < offset + row.n]
        if row.low == row.high:
            results += [row.low] * len(bin_ranks)
        elif bin_ranks:
            results += _order_statistics(values, row.low, row.high, bin_ranks)
        offset += row.n
    return results
