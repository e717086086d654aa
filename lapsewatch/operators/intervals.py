"""Merge overlapping or nearby date intervals per subscriber (gaps and islands)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def merge_intervals(intervals: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge intervals (``msno``, ``start_date``, ``end_date``) that are at most ``max_gap_days`` apart.

    Each merged interval has a 1-based ``number`` and a count of source intervals in ``pieces``. Pre-aggregate the
    input to a few rows per subscriber and day, so that the date range bounds the size of each window partition.
    """
    subscriber_window = Window.partitionBy("msno").orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        subscriber_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_interval = F.coalesce(
        F.datediff("start_date", prev_max_end) > max_gap_days, F.lit(True)
    )
    return (
        intervals.withColumn("opens", is_new_interval)
        .withColumn("number", F.count_if("opens").over(subscriber_window).cast("int"))
        .groupBy("msno", "number")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.count("*").alias("pieces"),
        )
    )
