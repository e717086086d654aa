"""Tests for near-duplicate detection against brute force. Texts not read from the sample tables are synthetic."""

import random

import numpy as np
import pytest

from lapsewatch.llm import frames
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from lapsewatch.llm.queries import duplicate_groups, read_corpus_table
from lapsewatch.llm.superminhash import EMPTY_SLOT, compute_signatures
from lapsewatch.llm.words import GOLDEN_GAMMA, mix64
from lapsewatch.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    table,
    with_clashing_columns,
)
from tests.support import assert_same_rows, sql_settings


def brute_force_near_duplicates(rows, settings):
    width = settings.shingle_words
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        - {()}
        for words in tokenized
    ]
    labels = list(range(len(rows)))
    for i, left in enumerate(shingle_sets):
        for j, right in enumerate(shingle_sets[:i]):
            overlap = len(left & right)
            if overlap and 100 * overlap >= settings.percent * (
                len(left) + len(right) - overlap
            ):
                labels = [
                    labels[i] if label == labels[j] else label for label in labels
                ]
    min_id_by_label = {}
    for label, doc_id in sorted(
        (label, row[0]) for label, row in zip(labels, rows) if row[0] is not None
    ):
        min_id_by_label.setdefault(label, doc_id)
    return [
        (
            doc_id,
            len(shingles),
            min_id_by_label.get(label),
            doc_id == min_id_by_label.get(label),
        )
        for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels)
    ]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(3)}"
    return " ".join(words)


def test_signatures_match_full_permutation_reference():
    slots, sizes = 24, [0, 1, 3, 30, 400]
    elements = mix64(np.arange(sum(sizes), dtype=np.uint64))
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    expected = np.full((len(sizes), slots), EMPTY_SLOT)
    for element, set_id in zip(elements, set_ids):
        permutation = list(range(slots))
        for rank, bits in enumerate(
            mix64(
                element + np.arange(1, slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
            ).tolist()
        ):
            swap_index = rank + ((bits >> 32) * (slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            expected[set_id, permutation[rank]] = min(
                expected[set_id, permutation[rank]], (rank << 32) + bits % (1 << 32)
            )
    assert np.array_equal(
        compute_signatures(elements, set_ids, len(sizes), slots), expected
    )


def test_signatures_estimate_jaccard_with_lower_variance_than_minhash():
    trials, slots = 2000, 128
    elements = mix64(np.arange(trials * 40, dtype=np.uint64)).reshape(trials, 40)
    set_ids = np.repeat(range(trials), 30)
    left, right = (
        compute_signatures(subset.ravel(), set_ids, trials, slots)
        for subset in (elements[:, :30], elements[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert (
        estimates.mean() == pytest.approx(0.5, abs=0.003)
        and estimates.var() < 0.6 * 0.25 / slots
    )


def test_sample_matches_brute_force(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(
        duplicate_groups(spark, sample_dir),
        brute_force_near_duplicates(rows, SimilaritySettings(3, 85)),
    )


def test_edge_cases_match_brute_force_and_deduplicate_to_one_row_per_group(spark):
    long_text = random_text(1, 150_000)
    words = [f"w{i}" for i in range(24)]
    threshold_texts = [" ".join(words[:24]), " ".join(words[:20]), " ".join(words[5:])]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two\twords ",
        "İß éà x y 😀 𝒳z",
        long_text,
        apply_random_edits(long_text, 1, 50),
        *threshold_texts,
    ]
    rows = [
        *enumerate(texts),
        (3, "one"),
        (3, "not the same"),
        (None, "ONE"),
        (None, "nameless"),
        (None, "Nameless"),
    ]
    docs = with_clashing_columns(table(spark, "documents", rows), "node", "keeper")
    assert_same_rows(
        group_near_duplicates(docs),
        brute_force_near_duplicates(rows, SimilaritySettings()),
    )

    deduplicated_df = drop_near_duplicates(docs)
    expected_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:3],
        texts[17],
        long_text,
        threshold_texts[0],
        threshold_texts[2],
        "not the same",
        "nameless",
    ]
    assert sorted(
        repr(row.text).lower() for row in deduplicated_df.collect()
    ) == sorted(repr(text).lower() for text in expected_texts)
    assert deduplicated_df.columns == docs.columns
    assert_columns_preserved(deduplicated_df, "node", "keeper")


def test_oversized_lsh_buckets_do_not_miss_duplicates(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", 0)
    base = random_text(2, 100)
    boilerplate = random_text(3, 90)
    variants = [apply_random_edits(base, seed, 3) for seed in range(60)]
    texts = [
        *variants,
        *(apply_random_edits(text, seed + 99, 2) for seed, text in enumerate(variants)),
    ]
    texts += [apply_random_edits(variants[0], seed, 1) for seed in range(60)]
    texts += [
        f"{boilerplate} {random_text(seed, 8 + seed % 40)}" for seed in range(100, 200)
    ]
    settings = SimilaritySettings(3, 85, band_slots=2, block_texts=6)
    expected = brute_force_near_duplicates(list(enumerate(texts)), settings)
    assert 50 < len({row[2] for row in expected}) < 200
    assert_same_rows(group_near_duplicates(documents(spark, texts), settings), expected)


def test_connected_components_merges_chains_and_stars_across_partitions(spark):
    edges = (
        [(node, node + 1) for node in range(299)]
        + [(-1, node) for node in range(1000, 1300)]
        + [(500, 500)]
    )
    random.Random(0).shuffle(edges)
    with sql_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        assignments = connected_components(
            create_small_dataframe(spark, edges, "left long, right long"), 100
        ).collect()
    components = {
        frozenset(node for node, label in assignments if label == group)
        for group in {row.group for row in assignments}
    }
    assert components == {
        frozenset(range(300)),
        frozenset([-1, *range(1000, 1300)]),
        frozenset([500]),
    }
    assert len(assignments) == 602


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
