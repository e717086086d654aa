"""Tests for each stage of the corpus pipeline. The injected documents are synthetic."""

import pytest

import corpus_pipeline
from lapsewatch.llm.queries import read_corpus_table
from lapsewatch.sources.tables import write_table
from tests.llm.corpus import (
    assert_columns_preserved,
    table,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows

INTERNAL_COLUMN_NAMES = ("score", "size", "kept", "n_words", "contaminated")


def test_each_stage_handles_injected_documents(spark, tiny_dir, tmp_path):
    sample = read_corpus_table(spark, tiny_dir, "documents")
    english_rows = sample.filter("lang = 'en'").collect()
    words = sorted(
        {word for row in english_rows for word in row.text.split() if word.isalpha()}
    )
    unique_texts = [" ".join(words[start::13]) for start in range(3)]
    benchmark_text = read_corpus_table(spark, tiny_dir, "benchmark").first().text
    injected_texts = {
        1000: None,
        1001: "",
        1002: "яблоко груша слива вишня " * 20,
        1003: unique_texts[0],
        1004: f"{unique_texts[0]} and a tail",
        1005: f"{unique_texts[1]} {benchmark_text}",
        1006: " ".join(words * 20),
        None: unique_texts[2],
    }
    injected_df = table(
        spark, "documents", [*injected_texts.items(), (1003, unique_texts[0])]
    )
    docs = with_clashing_columns(sample.union(injected_df), *INTERNAL_COLUMN_NAMES)
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, tiny_dir), str(tmp_path / name))
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        assert_columns_preserved(docs, *INTERNAL_COLUMN_NAMES)
        ids_by_stage[name] = sorted((row.doc_id for row in docs.collect()), key=str)

    def get_remaining_injected_ids(stage_name):
        return [
            doc_id for doc_id in ids_by_stage[stage_name] if doc_id in injected_texts
        ]

    assert get_remaining_injected_ids("language_id") == [
        1003,
        1003,
        1004,
        1005,
        1006,
        None,
    ]
    assert len(ids_by_stage["language_id"]) >= 0.97 * sample.count() + 6
    assert get_remaining_injected_ids("near_dedup") == [1003, 1005, 1006, None]
    assert get_remaining_injected_ids("decontamination") == [1003, 1006, None]
    assert set(ids_by_stage["mixing"]) <= set(ids_by_stage["decontamination"]) and len(
        ids_by_stage["mixing"]
    ) > len(ids_by_stage["decontamination"])
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]


def test_empty_corpus_produces_no_shards(spark, tmp_path):
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, documents=[], benchmark=[])
    )
    assert result.isEmpty() and result.columns[-2:] == ["shard", "slot"]


def test_cli_writes_shards_and_manifest_and_refuses_to_overwrite(
    spark, tiny_dir, tmp_path
):
    arguments = ["--data", tiny_dir, "--output", str(tmp_path)]
    corpus_pipeline.main(arguments)
    shards, manifest = (
        spark.read.parquet(str(tmp_path / name))
        for name in ("shards", "manifest.parquet")
    )
    assert manifest.count() > 1
    assert_same_rows(manifest.select("shard", "rows"), shards.groupBy("shard").count())
    with pytest.raises(SystemExit):
        corpus_pipeline.main(arguments)
