"""Tests for the DataFrame helpers that mitigate data skew."""

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm.frames import (
    replicate_rows,
    get_shuffle_partitions,
    salted_join,
    with_group_aggregates,
)


def largest_partition_fraction(df):
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.fixture
def one_group(spark):
    return spark.range(20_000).withColumn("key", (F.col("id") == 0).cast("int"))


def test_replicate_rows_assigns_each_copy_a_unique_index(spark):
    copy_counts = [None, -1, 0, 1, 2, 3, 4, 5, 15, 16, 17, 1_000]
    df = spark.createDataFrame(list(enumerate(copy_counts)), "key int, copies long")
    replicated_df = replicate_rows(df, "key", F.col("copies"), "number").select(
        "key", "number"
    )
    expected = [
        (key, copy_index)
        for key, copies in enumerate(copy_counts)
        for copy_index in range(copies or 0)
    ]
    assert sorted(map(tuple, replicated_df.collect())) == expected
    assert replicate_rows(df.limit(0), "key", F.col("copies"), "number").isEmpty()


def test_replicate_rows_balances_copies_across_partitions(spark):
    replicated_df = replicate_rows(
        spark.range(1_000_000, 1_000_001), "id", F.col("id"), "number"
    )
    assert largest_partition_fraction(replicated_df) < 1.5 / get_shuffle_partitions(
        replicated_df
    )


def test_replicate_rows_supports_counts_above_array_size_limit(spark):
    replicated_df = replicate_rows(
        spark.range(1 << 34, (1 << 34) + 1), "id", F.col("id"), "number"
    )
    assert 0 <= replicated_df.first().number < 1 << 34


def test_with_group_aggregates_spreads_hot_key_across_partitions(
    as_if_large, one_group
):
    aggregated_df = with_group_aggregates(one_group, "key", "id", members=F.count("*"))
    assert set(
        map(tuple, aggregated_df.select("key", "members").distinct().collect())
    ) == {(0, 19_999), (1, 1)}
    assert largest_partition_fraction(aggregated_df) < 0.5


def test_salted_join_spreads_hot_key_across_partitions(spark, as_if_large, one_group):
    joined_df = salted_join(
        one_group,
        spark.createDataFrame([(0, "hot")], "key int, name string"),
        "key",
        "id",
        "left",
    )
    assert dict(joined_df.groupBy("name").count().collect()) == {"hot": 19_999, None: 1}
    assert largest_partition_fraction(joined_df) < 0.5
