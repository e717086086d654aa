"""Tests for source mixing. Texts not read from the sample tables are synthetic."""

from collections import Counter

import pytest

from lapsewatch.llm.mixing import MixSettings, assign_cyclic_weights, mix_sources
from lapsewatch.llm.queries import read_corpus_table, source_mix
from lapsewatch.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    assert_columns_preserved,
    documents,
    random_text,
    table,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows, sql_settings

WEIGHTS_SCHEMA = "source string, weight double"


def compute_expected_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    targets = {}
    budget = 1.5 * sum(source_sizes.values())
    while True:
        scale = (budget - sum(targets.values())) / sum(uncapped_weights.values())
        over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if weight * scale > 2 * source_sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * source_sizes[source]
            del uncapped_weights[source]


def assert_meets_targets(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents").collect()
    source_by_doc_id = {row.doc_id: row.source for row in docs}
    source_sizes = Counter()
    sampled_words = Counter()
    doc_sizes = [
        (row.doc_id, len((row.text or "").encode().split()), row.source) for row in docs
    ]
    for _, size, source in doc_sizes:
        source_sizes[source] += size
    targets = compute_expected_targets(source_sizes)

    mix = source_mix(spark, data_dir)
    assert_no_python_udfs(mix)
    rows = mix.collect()
    expected = [
        (doc_id, size, source_sizes[source], float(targets[source]))
        for doc_id, size, source in doc_sizes
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[source_by_doc_id[row.doc_id]] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, rel=0.01, abs=1)
    return rows


def test_sample_meets_targets_regardless_of_partitioning(spark, sample_dir):
    rows = assert_meets_targets(spark, sample_dir)
    with sql_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(source_mix(spark, sample_dir), rows)


def test_meets_targets_with_edge_case_rows_and_skewed_sources(spark, tmp_path):
    rows = [
        (doc_id, random_text(doc_id, 200), None, "Z" if doc_id % 4 else "é")
        for doc_id in range(100, 500)
    ]
    rows += [(doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(50, "just three words", None, "a")] * 3 + [
        (51, None, None, ""),
        (None, random_text(1, 50_000), None, "😀"),
    ]
    assert_meets_targets(spark, write_corpus(spark, tmp_path, documents=rows))


@pytest.fixture(scope="module")
def small_mix(spark):
    rows = [
        (doc_id, random_text(doc_id, 5 + doc_id % 11), None, "abcd"[doc_id % 4])
        for doc_id in range(440)
    ]
    weights = create_small_dataframe(
        spark,
        [("a", 53.0), ("b", 24.0), ("c", 23.0), ("d", None), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    docs = with_clashing_columns(
        table(spark, "documents", rows), "size", "lane", "block", "offset"
    )
    return mix_sources(
        docs, weights, MixSettings(budget=0.7, shards=4, block_words=110)
    )


def test_shard_quotas_follow_sainte_lague_apportionment(small_mix):
    weights = {"a": 53, "b": 24, "c": 23}
    allocated = Counter()
    quotas = Counter()
    for block_index in range(28):
        next_source = max(
            weights, key=lambda source: weights[source] / (2 * allocated[source] + 1)
        )
        allocated[next_source] += 1
        quotas[block_index // 7, next_source] += 1
    assert [quotas[0, source] for source in "abc"] == [3, 2, 2]
    assert_same_rows(
        small_mix.quotas(), [(*key, n_blocks) for key, n_blocks in quotas.items()]
    )
    block_sizes = small_mix.pieces().groupBy("source", "block").sum("n_words").collect()
    assert [row[2] for row in block_sizes] == [110] * 28


def test_whole_documents_are_repeated_evenly_and_unchanged(small_mix):
    mixed = small_mix.documents()
    assert_columns_preserved(mixed, "size", "lane", "block", "offset")
    rows = mixed.collect()
    copy_counts = Counter(row.doc_id for row in rows)
    assert [
        {copy_counts[doc_id] for doc_id in range(start, 440, 4)} for start in range(4)
    ] == [{1, 2}, {0, 1}, {0, 1}, {0}]
    assert all(row.text == random_text(row.doc_id, 5 + row.doc_id % 11) for row in rows)
    assert sum(
        len(row.text.split()) for row in rows if row.source == "a"
    ) == pytest.approx(15 * 110, abs=15)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_produces_empty_mix(spark, texts):
    docs = documents(spark, texts)
    mix = mix_sources(docs, assign_cyclic_weights(docs, [1]))
    assert [row.taken for row in mix.usage().collect()] == [0] * len(
        texts
    ) and mix.documents().isEmpty()
