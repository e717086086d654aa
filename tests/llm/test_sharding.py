"""Tests for Hilbert-curve sharding. Texts not read from the sample tables are synthetic."""

import zlib
from collections import defaultdict
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm.queries import read_corpus_table, shard_layout
from lapsewatch.llm.sharding import assign_shards, hilbert_index, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, sql_settings


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, axes, bits):
    coordinates = [
        F.shiftright("id", axis * bits) % (1 << bits) for axis in range(axes)
    ]
    path = sorted(
        spark.range(1 << axes * bits)
        .select(hilbert_index(coordinates, bits), F.array(*coordinates))
        .collect()
    )
    assert [index for index, _ in path] == list(range(1 << axes * bits))
    assert all(
        sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1
        for (_, cell), (_, next_cell) in pairwise(path)
    )


def test_sample_shards_have_equal_row_counts_regardless_of_partitioning(
    spark, sample_dir
):
    rows = shard_layout(spark, sample_dir).collect()
    texts = [
        (row.doc_id, row.text.encode())
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 16, zlib.crc32(text)) for doc_id, text in texts],
    )
    assert {
        shard: len(shard_rows) for shard, shard_rows in group_by_shard(rows).items()
    } == dict.fromkeys(range(40), 25)
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(shard_layout(spark, sample_dir), rows)


def test_sample_shards_have_balanced_byte_sizes(spark, sample_dir):
    rows = shard_layout(spark, sample_dir, law="bytes").collect()
    sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(rows).values()
    ]
    assert sizes == pytest.approx(
        [sum(sizes) / 40] * 40, abs=max(row.size for row in rows)
    )


def test_edge_case_and_duplicate_rows_are_sharded_evenly(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(9, "same", "en", "web", 4)] * 30,
        *[(None,)] * 6,
        (10, random_text(1, 200_000), "de"),
    ]
    sharded = assign_shards(
        with_clashing_columns(table(spark, "documents", rows), "shard", "_slice"),
        7,
        "rows",
    )
    assert sorted(map(len, group_by_shard(sharded.collect()).values())) == [
        6,
        6,
        6,
        6,
        7,
        7,
        7,
    ]
    assert_columns_preserved(sharded, "_slice")


def test_filter_on_any_dimension_prunes_most_shards(spark, tmp_path):
    points = product("abcdefgh", "stuvwxyz", [10**power for power in range(8)])
    docs = table(
        spark,
        "documents",
        [(doc_id, "text", *point) for doc_id, point in enumerate(points)],
    )
    manifest = write_shards(
        assign_shards(docs, shards=64), str(tmp_path / "shards")
    ).collect()
    assert [row.rows for row in manifest] == [8] * 64
    for column, value in (("lang", "c"), ("source", "z"), ("n_chars", 1000)):
        assert (
            sum(
                row[f"min_{column}"] <= value <= row[f"max_{column}"]
                for row in manifest
            )
            == 16
        )


def test_handles_tiny_inputs_and_rejects_invalid_arguments(spark):
    assert assign_shards(documents(spark, [])).collect() == []
    assert assign_shards(documents(spark, [None])).select(
        "shard", "slot"
    ).collect() == [(0, 0)]
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), law="key")
