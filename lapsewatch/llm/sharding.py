"""Partition a corpus into balanced shards along a Hilbert curve over its metadata.

Each dimension is quantised into equi-depth bins, documents are sorted by the Hilbert index of their grid cell, and
the result is split into contiguous ranges. The curve preserves locality, so each range covers a compact region, and a
filter on any of the dimensions can skip most shards.

A hash breaks ties within a cell, so a heavily skewed cell is split like any other range. Shard boundaries are
computed on a narrow projection of the metadata; the documents themselves are shuffled once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lapsewatch.llm.frames import (
    floor_div,
    record,
    get_shuffle_partitions,
    unique_column_name,
)
from lapsewatch.operators.ordering import running_totals
from lapsewatch.session import map_concurrently
from lapsewatch.sources.storage import checkpoint

SHARDS = 40
DIMENSIONS = ("lang", "source", "n_chars")
BALANCE_MODES = ("rows", "bytes")
# Per-document storage overhead, in addition to the text.
RECORD_BYTES = 16

_MAX_CURVE_BITS = 32


def stored_size() -> Column:
    """Return a document's size within a shard, in bytes."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_BYTES


def assign_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    law: str = "bytes",
    dimensions: Sequence[str] = DIMENSIONS,
    bits: int = 6,
) -> DataFrame:
    """Add each document's ``shard`` and ``slot``, its zero-based position within the shard in Hilbert order.

    ``law`` is the balance mode. With ``rows``, shard row counts differ by at most one. With ``bytes``, shard sizes
    differ from the mean by less than the largest document. Documents are never split, so one larger than a shard can
    leave an adjacent shard empty.

    Dimensions may be of any orderable type, and each gets ``2 ** bits`` bins. Nulls sort first, and null text counts
    as zero bytes. Duplicate rows get adjacent slots. The result is independent of input order and partitioning, and
    empty input gives empty output.
    """
    if (
        law not in BALANCE_MODES
        or shards < 1
        or not 0 < bits * len(dimensions) <= _MAX_CURVE_BITS
    ):
        raise ValueError(
            f"Expected a law of {BALANCE_MODES}, at least one shard, and up to {_MAX_CURVE_BITS} bits in all."
        )
    metadata_col = unique_column_name(docs)
    metadata = F.col(metadata_col)
    axes = {f"axis_{i}": F.col(dimension) for i, dimension in enumerate(dimensions)}
    weight = stored_size() if law == "bytes" else F.lit(1).cast("long")
    annotated_df = docs.withColumn(
        metadata_col, record(**axes, weight=weight, lot=F.xxhash64("doc_id", "text"))
    )
    metadata_df = checkpoint(annotated_df.select(metadata_col))

    def quantise_axis(axis: str) -> Column:
        bins = _compute_equi_depth_bins(
            metadata_df, metadata[axis], F.lit(1), 1 << bits
        )
        return F.get(
            F.lit([bin_row.part for bin_row in bins]), _bin_index(bins, metadata[axis])
        )

    hash_bits = 63 - bits * len(axes)
    curve_index = hilbert_index(
        map_concurrently(docs.sparkSession, quantise_axis, axes), bits
    )
    sort_key = F.shiftleft(curve_index, hash_bits) + F.shiftrightunsigned(
        metadata["lot"], 64 - hash_bits
    )
    key_struct = record(key=sort_key, weight=metadata["weight"])
    keys_df = checkpoint(metadata_df.select(key_struct.alias(metadata_col)))
    key_ranges = _compute_equi_depth_bins(
        keys_df, metadata["key"], metadata["weight"], get_shuffle_partitions(docs)
    )

    shard_offsets = dict(
        _assign_shard_positions(keys_df, metadata_col, key_ranges, shards)
        .groupBy(metadata["shard"])
        .agg(F.min(metadata["position"]))
        .collect()
    )
    shard_offset = F.get(
        F.lit([shard_offsets.get(shard, 0) for shard in range(shards)]),
        metadata["shard"],
    )
    sharded_df = _assign_shard_positions(
        annotated_df.withColumn(metadata_col, key_struct),
        metadata_col,
        key_ranges,
        shards,
    )
    return sharded_df.withColumns(
        {"shard": metadata["shard"], "slot": metadata["position"] - shard_offset}
    ).drop(metadata_col)


def write_shards(
    sharded_df: DataFrame, path: str, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Write Parquet partitioned by shard to a new ``path``; return each shard's size and min/max per dimension.

    The Parquet statistics hold the same min/max values, so data skipping works without the returned DataFrame.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    agg_funcs = {"min": F.min, "max": F.max}
    range_aggs = [
        agg_func(dimension).alias(f"{stat}_{dimension}")
        for dimension in dimensions
        for stat, agg_func in agg_funcs.items()
    ]
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
    return written_df.groupBy("shard").agg(
        F.count("*").alias("rows"), F.sum(stored_size()).alias("bytes"), *range_aggs
    )


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Compute a point's Hilbert index on a grid with ``2 ** bits`` cells per axis (Skilling, 2004).

    Bits are processed from most to least significant, one axis at a time. Each adds a Gray-coded digit to the index,
    and inverts or swaps the lower bits to keep the curve continuous between sub-cubes.
    """
    num_axes = len(coordinates)

    def process_bit(state: Column, step: Column) -> Column:
        point = state["point"]
        axis = step % num_axes
        level = (bits - 1 - floor_div(step, num_axes)).cast("int")
        bit = F.getbit(point[axis], level)
        lower_mask = F.call_function("shiftleft", F.lit(1).cast("long"), level) - 1
        xor_mask = F.when(bit == 1, lower_mask).otherwise(
            point[0].bitwiseXOR(point[axis]).bitwiseAND(lower_mask)
        )

        def transform_coordinate(value: Column, i: Column) -> Column:
            return F.when(
                (i == 0) | ((i == axis) & (bit == 0)), value.bitwiseXOR(xor_mask)
            ).otherwise(value)

        return record(
            point=F.transform(point, transform_coordinate),
            index=state["index"] * 2 + (state["index"] + bit) % 2,
        )

    initial_state = record(
        point=F.array(*coordinates).cast("array<long>"), index=F.lit(0).cast("long")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(num_axes * bits - 1)), initial_state, process_bit
    )["index"]


def _weight_bucket(weight: Column, total: Column | int, num_buckets: int) -> Column:
    """Map a cumulative weight to one of ``num_buckets`` equal-width buckets, using decimals to avoid overflow."""
    return floor_div(weight.cast("decimal(20, 0)") * num_buckets, total).cast("int")


def _compute_equi_depth_bins(
    df: DataFrame, value: Column, weight: Column, num_bins: int
) -> list[Row]:
    """Split the sorted values into at most ``num_bins`` bins of roughly equal weight, keeping equal values together.

    Each bin has a ``part`` number, ``lowest`` value, ``rows`` count and total ``weight``. Returns at least one bin.
    """
    values_df = df.groupBy(value.alias("value")).agg(
        F.count("*").alias("rows"), F.sum(weight).alias("weight")
    )
    totals_df = running_totals(values_df, [], ["value"], ["weight"])
    midpoint_bucket = _weight_bucket(
        2 * F.col("weight_through") - F.col("weight"),
        2 * F.col("weight_total"),
        num_bins,
    )
    bins_df = totals_df.groupBy(midpoint_bucket.alias("part")).agg(
        F.min("value").alias("lowest"),
        F.sum("rows").alias("rows"),
        F.sum("weight").alias("weight"),
    )
    return sorted(bins_df.collect()) or [Row(part=0, lowest=None, rows=0, weight=1)]


def _bin_index(bins: list[Row], value: Column) -> Column:
    """Find the index of the bin containing a value by binary search. Null maps to the first bin."""
    if len(bins) == 1:
        return F.lit(0)
    bounds = F.lit([bin_row.lowest for bin_row in bins])
    strides = F.lit([1 << power for power in reversed(range(len(bins).bit_length()))])
    return F.aggregate(
        strides,
        F.lit(0),
        lambda low, stride: F.when(
            F.get(bounds, low + stride) <= value, low + stride
        ).otherwise(low),
    )


def _assign_shard_positions(
    df: DataFrame, metadata_col: str, key_ranges: list[Row], shards: int
) -> DataFrame:
    """Replace ``key`` and ``weight`` in ``metadata_col`` with ``position`` and ``shard``, one key range per task."""
    metadata = F.col(metadata_col)
    partition_col = unique_column_name(df, "_slice")
    row_offsets, weight_offsets = [0], [0]
    for key_range in key_ranges:
        row_offsets.append(row_offsets[-1] + key_range.rows)
        weight_offsets.append(weight_offsets[-1] + key_range.weight)

    running_window = (
        Window.partitionBy(partition_col)
        .orderBy(metadata["key"], metadata["weight"])
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = (
        F.get(F.lit(row_offsets), partition_col) + F.count("*").over(running_window) - 1
    )
    preceding_weight = (
        F.get(F.lit(weight_offsets), partition_col)
        + F.sum(metadata["weight"]).over(running_window)
        - metadata["weight"]
    )
    partitioned_df = df.withColumn(
        partition_col, _bin_index(key_ranges, metadata["key"])
    ).repartitionById(len(key_ranges), partition_col)
    shard = _weight_bucket(preceding_weight, weight_offsets[-1], shards)
    return partitioned_df.withColumn(
        metadata_col, record(position=position, shard=shard)
    ).drop(partition_col)
