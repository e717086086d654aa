"""DataFrame join and union helpers."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.sources.storage import checkpoint

MAX_BROADCAST_ROWS = 100_000
ROWS_PER_SALT = 100_000
FILTER_WORDS = 1 << 18


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that stays eligible for adaptive query execution (AQE) skew handling.

    AQE splits a skewed partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A preceding aggregation or a second join on the same keys prevents this.
    Adding a hash of the keys as an extra join key, then dropping it, restores both conditions.
    """
    key_hash = F.xxhash64(*keys)
    joined = left.withColumn("_hash", key_hash).join(
        right.withColumn("_hash", key_hash), ["_hash", *keys], how
    )
    return joined.drop("_hash")


def lookup_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join to a lookup table, broadcasting it if its row count allows and using a shuffle join otherwise."""
    lookup = checkpoint(lookup)
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(keys))
    return skew_join(rows, lookup, keys)


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``rows`` to the keys in ``lookup``, plus a few false-positive keys, without shuffling ``rows``.

    The lookup keys are broadcast as a Bloom filter of at most ``FILTER_WORDS`` 64-bit words, regardless of cardinality.
    """
    word_index = F.pmod(F.xxhash64(*keys), F.lit(FILTER_WORDS))
    bit_positions = (
        F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(64)).cast("int")
        for seed in range(3)
    )
    bit_1, bit_2, bit_3 = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    bitmask = bit_1.bitwiseOR(bit_2).bitwiseOR(bit_3)
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    all_bits_set = F.col("_bits").bitwiseAND(bitmask) == bitmask
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & all_bits_set,
        "left_semi",
    )


def fan_out_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a salted left join to handle skew on the right side, which AQE cannot split.

    For each hot key, right rows are distributed across salts and left rows are replicated to every salt. Salt counts
    are broadcast only for the most frequent keys; any other key has less than 1 / ``MAX_BROADCAST_ROWS`` of the rows.
    """
    key_counts = (
        right.filter(F.col(key).isNotNull())
        .groupBy(F.xxhash64(key).alias("_crowded"))
        .count()
    )
    hot_keys = key_counts.select(
        "_crowded", F.ceil(F.col("count") / ROWS_PER_SALT).alias("_salts")
    ).filter("_salts > 1")
    salt_counts = F.broadcast(
        hot_keys.orderBy(F.desc("_salts"), "_crowded").limit(MAX_BROADCAST_ROWS)
    )
    tagged_left, tagged_right = (
        df.join(salt_counts, F.xxhash64(key) == F.col("_crowded"), "left")
        for df in (left, right)
    )

    num_salts = F.coalesce("_salts", F.lit(1))
    replicated_left = tagged_left.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_crowded")
    # A retried task may receive rows in a different order. Sort to keep salts deterministic and avoid losing rows.
    sorted_right = tagged_right.sortWithinPartitions(*right.columns)
    salted_right = sorted_right.withColumns(
        {
            "_salt": F.pmod(F.monotonically_increasing_id(), num_salts),
            "_matched": F.lit(True),
        }
    )
    joined = skew_join(
        replicated_left, salted_right.drop("_crowded", "_salts"), [key, "_salt"], "left"
    )
    return joined.filter(F.col("_matched") | F.col("_salts").isNull()).drop(
        "_salt", "_salts", "_matched"
    )


def broadcast_hot_keys_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], frequency_col: str
) -> DataFrame:
    """Join to a materialised lookup table with one row per key in ``rows`` and its frequency in ``frequency_col``.

    The most frequent keys use a broadcast join, so only rows with infrequent keys are shuffled.
    """
    hot_lookup = lookup.orderBy(F.desc(frequency_col), *keys).limit(MAX_BROADCAST_ROWS)
    cold_rows = rows.join(
        F.broadcast(hot_lookup.select(*keys)), list(keys), "left_anti"
    )
    return (
        rows.join(F.broadcast(hot_lookup), list(keys))
        .unionByName(cold_rows.join(lookup, list(keys)))
        .drop(frequency_col)
    )


def union_by_name(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), frames)
