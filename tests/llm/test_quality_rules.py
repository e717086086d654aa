"""Tests for the quality rules. All texts are synthetic, and some are deliberately low quality."""

import base64
import random
import re
from collections import Counter

import pytest

from lapsewatch.llm.quality_rules import (
    CompressionBand,
    QualityRules,
    apply_quality_rules,
)
from lapsewatch.llm.queries import quality_verdicts, read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def compute_expected_counts(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def random_base64_text(n_words):
    return " ".join(
        base64.b64encode(random.Random(seed).randbytes(45)).decode()
        for seed in range(n_words)
    )


def test_sample_matches_brute_force_and_keeps_high_quality_documents(spark, sample_dir):
    result_df = quality_verdicts(spark, sample_dir)
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    assert_same_rows(
        result_df.select(COUNT_COLUMNS),
        [compute_expected_counts(row.doc_id, row.text) for row in docs],
    )
    high_quality_df = result_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).filter("quality = 1")
    assert (
        high_quality_df.filter("kept").count() > 300
        and high_quality_df.filter("kept = base_failed").isEmpty()
    )


def test_edge_case_texts_match_brute_force(spark):
    threshold_text = "x " * 25 + random_text(2, 25)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a a a a",
        "a b\n\n \n \na b\na b\r\n<|>",
        threshold_text,
        f"x {threshold_text}",
    ]
    texts.append(f"p q r {random_text(3, 200_000)} p q r")
    result_df = apply_quality_rules(
        with_clashing_columns(documents(spark, texts), "n_words", "ratio", "KEPT")
    )
    assert_same_rows(
        result_df.select(COUNT_COLUMNS),
        [compute_expected_counts(*row) for row in enumerate(texts)],
    )
    assert_columns_preserved(result_df)
    assert not any(row.kept for row in result_df.collect() if row.base_failed)


def test_compression_rules_reject_texts_that_pass_count_rules(spark):
    repetitive_text = " ".join(
        f"download-our-free-catalogue-number-{i}" for i in range(400)
    )
    texts = [
        random_text(4, 60),
        random_text(5, 3000),
        repetitive_text,
        random_base64_text(200),
        f"{random_base64_text(250)} {repetitive_text}",
    ]
    rows = apply_quality_rules(documents(spark, texts)).orderBy("doc_id").collect()
    assert not any(row.base_failed for row in rows)
    assert [row.reason for row in rows] == [
        None,
        None,
        "repetitive",
        "incompressible",
        "bad_chunks",
    ]
    assert [row.kept for row in rows] == [True, True, False, False, False]


def test_compression_thresholds_depend_on_text_length(spark):
    rules = QualityRules(
        bands=(CompressionBand(0, 0.0, 9.0), CompressionBand(1000, 0.0, 0.1))
    )
    result_df = apply_quality_rules(
        documents(spark, [random_text(6, 400)[:999], random_text(6, 400)[:1000]]), rules
    ).orderBy("doc_id")
    assert [row.kept for row in result_df.collect()] == [True, False]
    with pytest.raises(ValueError):
        QualityRules(bands=(CompressionBand(10, 0.0, 1.0),))


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(documents(spark, [])).collect() == []
