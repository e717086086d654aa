"""Tests for benchmark decontamination. All documents and benchmark items are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import decontamination
from lapsewatch.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    redact_contaminated_spans,
)
from lapsewatch.llm.queries import benchmark_overlap
from lapsewatch.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_matches_statement,
    assert_columns_preserved,
    documents,
    random_text,
    table,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows

QUESTION = "which of the twelve moons of planet nine is made of green cheese"
WORDS = QUESTION.split()
BENCHMARK_ITEMS = [
    (2, QUESTION),
    *[(10, f"so {QUESTION}")] * 2,
    (3, "Café 42!"),
    (4, "?!"),
    (5, None),
    (None, "zzz"),
]
TEXTS = [
    f"😀 Quiz: {QUESTION.upper().replace(' ', ', ')}? No.",
    " ".join(WORDS[:9]),
    " ".join(WORDS[9:]),
    "café\n42 and CAFÉ 42 and café 42",
    "zzz",
    f"{random_text(1, 60_000)} {' '.join(WORDS[2:12])}",
    *EDGE_CASE_TEXTS,
]


def test_sample_matches_reference_sql(spark, tiny_dir):
    overlap = benchmark_overlap(spark, tiny_dir)
    assert overlap.filter("contaminated").count() > 0
    assert_matches_statement(overlap, "benchmark_overlap", tiny_dir)


@pytest.mark.parametrize("items", [BENCHMARK_ITEMS, []])
def test_edge_case_and_duplicate_rows_match_reference_sql(spark, tmp_path, items):
    short_texts = [text for text in TEXTS if len(text or "") < 1000]
    rows = [
        *enumerate(short_texts),
        (0, TEXTS[0]),
        (0, "another text"),
        (None, TEXTS[3]),
    ]
    data_dir = write_corpus(spark, tmp_path, documents=rows, benchmark=items)
    assert_matches_statement(
        benchmark_overlap(spark, data_dir), "benchmark_overlap", data_dir
    )


def test_finds_expected_matches_and_spans(spark):
    results = (
        find_contamination(
            documents(spark, TEXTS), table(spark, "benchmark", BENCHMARK_ITEMS)
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_words, row.n_hit, row.item_ids) for row in results[:6]] == [
        (16, 13, ["10", "2"]),
        (9, 0, []),
        (4, 0, []),
        (8, 4, ["3"]),
        (1, 1, []),
        (60_010, 10, ["10", "2"]),
    ]
    assert [TEXTS[3][slice(*span)] for span in results[3].spans] == [
        "café\n42",
        "café 42",
    ]
    assert not any(row.contaminated or row.spans for row in results[6:])


def test_chunked_benchmark_broadcast_matches_single_broadcast(spark):
    docs = documents(spark, TEXTS)
    benchmark = table(spark, "benchmark", BENCHMARK_ITEMS)
    assert_same_rows(
        find_contamination(docs, benchmark, max_index_bytes=400),
        find_contamination(docs, benchmark),
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        Words, "hashes", lambda words: np.zeros(len(words.owner), np.uint64)
    )
    index = decontamination._build_index(
        pa.table({"window": ["a b", "c d"], "item_id": ["1", "2"]})
    )
    _, hits, item_ids = decontamination._find_matches([b"x y z", b"b c d"], index)
    assert [[hit["word"] for hit in row] for row in hits.to_pylist()] == [
        [],
        [1, 2],
    ] and item_ids == [[], ["2"]]


def test_redact_and_drop_affect_only_contaminated_content(spark):
    docs = with_clashing_columns(documents(spark, TEXTS), "spans", "contaminated")
    benchmark = table(spark, "benchmark", BENCHMARK_ITEMS)
    redacted_df = redact_contaminated_spans(docs, benchmark, filler="…")
    filtered_df = drop_contaminated(docs, benchmark)
    texts = [row.text for row in redacted_df.orderBy("doc_id").collect()]
    assert texts == [
        "😀 Quiz: …? No.",
        *TEXTS[1:3],
        "… and CAFÉ 42 and …",
        "…",
        f"{random_text(1, 60_000)} …",
        *EDGE_CASE_TEXTS,
    ]
    assert {row.doc_id for row in filtered_df.collect()} == set(range(len(TEXTS))) - {
        0,
        3,
        4,
        5,
    }
    assert redacted_df.columns == filtered_df.columns == docs.columns
    assert_columns_preserved(filtered_df, "spans", "contaminated")
    assert_columns_preserved(find_contamination(docs, benchmark))


def test_empty_input_returns_no_rows(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, "benchmark", BENCHMARK_ITEMS)
        ).collect()
        == []
    )
