"""Deterministic row shuffling and stratified fold assignment for cross-validation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.master import LABEL
from lapsewatch.sources.storage import checkpoint

# Duplicate rows are shuffled in batches of this size to avoid skew, even if one row makes up a third of the table.
ROWS_PER_BATCH = 1_000

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


def shuffle_rows(
    df: DataFrame,
    seed: int,
    num_partitions: int | None = None,
    stratum: Column | None = None,
) -> DataFrame:
    """Shuffle rows into ``num_partitions`` partitions, each sorted by ``stratum`` and then in random order.

    The shuffle key is a seeded hash of the row's values, so the result is independent of input order and partitioning.
    Doubles are cast to float before hashing because floating-point sums differ in their last digits between runs.
    """
    num_partitions = num_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hash_inputs = ", ".join(
        f"isnull(`{name}`), {'float' * (dtype == 'double')}(`{name}`)"
        for name, dtype in df.dtypes
    )
    batch_start = F.col("_first")
    num_copies = F.col("_copies")
    return (
        df.groupBy(*df.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(ROWS_PER_BATCH))),
        )
        .withColumn("_lot", F.expr(f"xxhash64({seed}L, _first, {hash_inputs})"))
        .repartitionById(
            num_partitions, F.pmod("_lot", F.lit(num_partitions)).cast("int")
        )
        .sortWithinPartitions(*([] if stratum is None else [stratum]), "_lot")
        .withColumn(
            "_first",
            F.explode(
                F.sequence(
                    batch_start, F.least(batch_start + ROWS_PER_BATCH, num_copies) - 1
                )
            ),
        )
        .select(*df.columns)
    )


def with_shuffled_positions(
    df: DataFrame,
    seed: int,
    num_partitions: int | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Shuffle and checkpoint the rows, adding a 1-based ``position``. Rows matching ``last`` are numbered last."""
    is_last = F.lit(False) if last is None else last.eqNullSafe(True)
    row_id = F.col("position")
    shuffled = shuffle_rows(df, seed, num_partitions, is_last)
    checkpointed = checkpoint(
        shuffled.withColumn("position", F.monotonically_increasing_id())
    )

    # IDs are consecutive within each (partition, stratum) block, so each block only needs an offset.
    block_id = (2 * F.shiftright(row_id, _ROW_BITS) + is_last.cast("int")).cast("int")
    block_stats = (
        checkpointed.groupBy(is_last, block_id)
        .agg(F.min(row_id), F.count("*"))
        .collect()
    )
    offsets, position = {}, 1
    for _, index, min_id, row_count in sorted(block_stats):
        offsets[index], position = position - min_id, position + row_count
    offset_array = F.lit(
        [offsets.get(index, 0) for index in range(max(offsets, default=0) + 1)]
    )
    return checkpointed.withColumn("position", row_id + F.get(offset_array, block_id))


def assign_folds(
    df: DataFrame,
    num_folds: int = 5,
    seed: int = 42,
    label_col: str = LABEL,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based stratified ``fold``, and the shuffled ``position`` it derives from, to rows labelled 0 or 1.

    Rows are shuffled within each class, ordered by class and assigned to folds round-robin. Fold sizes
    therefore differ by at most one row, both per class and overall.
    """
    shuffled = with_shuffled_positions(
        df, seed, num_partitions, last=F.col(label_col) == 1
    )
    return shuffled.withColumn(
        "fold", ((F.col("position") - 1) % num_folds + 1).cast("int")
    )


def split_fold(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets for the given fold."""
    return df.filter(F.col("fold") != fold), df.filter(F.col("fold") == fold)
