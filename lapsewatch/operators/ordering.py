"""Exact ranks and running totals for groups that are too large for one task.

A window partitioned by a low-cardinality key such as model run, city or class sorts each group in one task.
This module instead range-partitions rows into slices of similar size. Windows run within each slice, and only
per-slice totals are shared between slices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.cleaning import sum_columns
from lapsewatch.sources.storage import checkpoint

SLICE = "_slice"


def assign_range_slices(df: DataFrame, order_cols: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_cols`` and add a non-decreasing slice ID. Equal sort keys share a slice.

    Range boundaries are sampled, so checkpoint the result before using it in multiple branches of a plan.
    """
    return df.repartitionByRange(*order_cols).withColumn(SLICE, F.spark_partition_id())


def repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Repartition by slice ID for windowing. Hash partitioning would put several slices in one task."""
    num_partitions = int(sliced.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sliced.repartitionById(num_partitions, SLICE)


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add each weight's inclusive running sum (``<weight>_through``) and total (``<weight>_total``) per group.

    Rows must be unique on ``group_cols`` and ``order_cols``. Pre-aggregate ties into a weight, which also
    prevents a very frequent value from skewing one slice.
    """
    sliced = checkpoint(assign_range_slices(df, [*group_cols, *order_cols]))
    join_key = F.struct(SLICE, *group_cols).alias("_part")

    group_window = Window.partitionBy(*group_cols).orderBy(SLICE)
    preceding_frame = group_window.rowsBetween(Window.unboundedPreceding, -1)
    group_frame = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Only the first and last group in a slice can span multiple slices, so at most two rows per slice
    # are broadcast, regardless of the number of groups.
    offsets = (
        sliced.groupBy(SLICE, *group_cols)
        .agg(*sum_columns(*weight_cols))
        .select(
            join_key,
            F.count("*").over(group_frame).alias("_slices"),
            *(
                F.sum(name).over(preceding_frame).alias(f"_earlier_{name}")
                for name in weight_cols
            ),
            *(
                (F.sum(name).over(group_frame) - F.col(name)).alias(f"_other_{name}")
                for name in weight_cols
            ),
        )
        .filter(F.col("_slices") > 1)
    )

    slice_window = Window.partitionBy(SLICE, *group_cols).orderBy(*order_cols)
    running_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    slice_frame = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = [
        (F.sum(name).over(frame) + F.coalesce(f"_{prefix}_{name}", F.lit(0))).alias(
            f"{name}_{suffix}"
        )
        for name in weight_cols
        for frame, prefix, suffix in (
            (running_frame, "earlier", "through"),
            (slice_frame, "other", "total"),
        )
    ]
    partitioned = repartition_by_slice(sliced).select("*", join_key)
    return partitioned.join(F.broadcast(offsets), "_part", "left").select(
        *df.columns, *totals
    )


def with_positions(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a one-based row number per group (``position``) and ``group_size``. The ordering must have no ties."""
    ranked = running_totals(
        df.withColumn("_one", F.lit(1)), group_cols, order_cols, ["_one"]
    )
    return ranked.withColumnsRenamed(
        {"_one_through": "position", "_one_total": "group_size"}
    ).drop("_one")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a ``row_id`` that is unique even across duplicate rows, unless the column already exists.

    The generated IDs are checkpointed so that they stay stable across retries.
    """
    if "row_id" in df.columns:
        return df
    return checkpoint(df.withColumn("row_id", F.monotonically_increasing_id()))
