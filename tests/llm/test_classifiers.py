"""Tests for the quality and language classifiers. Texts not read from the sample tables are synthetic."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapsewatch.llm.language import (
    LANGUAGE_SETTINGS,
    LanguageModel,
    drop_rejected,
    fit_language_model,
    identify_language,
)
from lapsewatch.llm.quality_model import fit_quality_model, score_quality
from lapsewatch.llm.queries import (
    predicted_languages,
    quality_scores,
    read_corpus_table,
)
from lapsewatch.llm.subwords import (
    SubwordSettings,
    fit_sgd,
    sample_examples,
    sample_features,
    feature_means,
    hash_features,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    documents,
    random_text,
    table,
    with_clashing_columns,
    write_corpus,
)
from tests.support import assert_same_rows

ALPHABETS = {"aa": "aeioustnr", "bb": "aeiklmpvy", "cc": "äöüeszwgh"}
FAST_SETTINGS = replace(LANGUAGE_SETTINGS, steps=300)


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (0, random_text(seed, 5 + seed, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(80)
    ]
    invalid_rows = [(1, None, "aa"), (2, "123", "digits"), (None, "no label", None)]
    return fit_language_model(
        table(spark, "documents", [*rows, *rows[:5], *invalid_rows]), FAST_SETTINGS
    )


def test_quality_model_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = read_corpus_table(spark, sample_dir, "labels").collect()
    scores = {row.doc_id: row for row in quality_scores(spark, sample_dir).collect()}
    for quality in (0, 1):
        held_out = [
            scores[row.doc_id]
            for row in labels
            if row.quality == quality and scores[row.doc_id].held_out
        ]
        assert np.mean([row.predicted == quality for row in held_out]) >= 0.9

    flipped_labels = [
        (row.doc_id, row.quality ^ scores[row.doc_id].held_out) for row in labels
    ]
    docs = [
        row[:2] for row in read_corpus_table(spark, sample_dir, "documents").collect()
    ]
    data_dir = write_corpus(
        spark, tmp_path, documents=docs[::-1], labels=flipped_labels
    )
    assert_same_rows(quality_scores(spark, data_dir), scores.values())


def test_quality_model_handles_edge_case_rows(spark):
    texts = [
        *(random_text(seed, 40) for seed in range(30)),
        *(random_text(seed, 40).replace(" ", "$$ ") for seed in range(30)),
    ]
    labels = [
        *((doc_id, int(doc_id < 30)) for doc_id in range(60)),
        (0, 1),
        (1, 0),
        (2, None),
        (3, 7),
        (None, 1),
    ]
    docs = with_clashing_columns(documents(spark, texts), "label", "quality")
    model = fit_quality_model(
        docs, table(spark, "labels", labels), SubwordSettings(steps=300)
    )

    text_with_noisy_suffix = (
        f"{random_text(98, 20_000)} {random_text(99, 200_000).replace(' ', '$$ ')}"
    )
    edge_case_df = with_clashing_columns(
        documents(
            spark, [*EDGE_CASE_TEXTS, random_text(97, 99), text_with_noisy_suffix]
        ),
        "score",
    )
    scored = score_quality(edge_case_df, model).orderBy("doc_id")
    rows = scored.collect()
    assert all(0 <= row.score <= 1 for row in rows) and rows[0].score == rows[1].score
    assert [row.predicted for row in rows[-2:]] == [1, 0]
    assert_columns_preserved(scored)


def test_quality_score_is_one_half_without_training_labels(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(docs, table(spark, "labels", []))
    assert {row.score for row in score_quality(docs, model).collect()} == {0.5}
    assert score_quality(documents(spark, []), model).collect() == []


def test_language_model_is_accurate_and_calibrated_on_holdout(spark, sample_dir):
    docs = read_corpus_table(spark, sample_dir, "documents")
    rows = (
        predicted_languages(spark, sample_dir)
        .join(docs, "doc_id")
        .filter("held_out")
        .collect()
    )
    accuracy = np.mean([row.lang == row.lang_pred for row in rows])
    assert accuracy >= 0.98 and np.mean([row.score for row in rows]) == pytest.approx(
        accuracy, abs=0.03
    )
    assert np.mean([row.rejected for row in rows]) <= 0.02


def test_rejects_unknown_scripts_and_texts_without_letters(spark, language_model):
    mostly_cc_text = f"{random_text(1, 5_000, ALPHABETS['aa'])} {random_text(2, 200_000, ALPHABETS['cc'])}"
    texts = [
        random_text(500, 30, ALPHABETS["bb"]).upper(),
        mostly_cc_text,
        random_text(3, 60, "абвгдежзик"),
        None,
        "",
        "12 !! 😀",
    ]
    docs = with_clashing_columns(documents(spark, texts), "score", "rejected")
    rows = identify_language(docs, language_model).orderBy("doc_id").collect()
    assert language_model.languages == ("aa", "bb", "cc")
    assert [(row.lang_pred, row.rejected) for row in rows[:2]] == [
        ("bb", False),
        ("cc", False),
    ]
    assert rows[2].rejected and rows[2].lang_pred in ALPHABETS
    assert {(row.lang_pred, row.score, row.rejected) for row in rows[3:]} == {
        ("und", 0.0, True)
    }

    accepted_df = drop_rejected(docs, language_model)
    assert accepted_df.columns == docs.columns and {
        row.doc_id for row in accepted_df.collect()
    } == {0, 1}
    assert_columns_preserved(accepted_df, "score", "rejected")


def test_save_and_load_preserves_predictions(spark, language_model, tmp_path):
    language_model.save(spark, str(tmp_path))
    reloaded = LanguageModel.load(spark, str(tmp_path))
    docs = documents(spark, [*EDGE_CASE_TEXTS, random_text(1, 20, "абвгд")])
    assert reloaded.classifier.settings == FAST_SETTINGS
    assert_same_rows(
        identify_language(docs, reloaded), identify_language(docs, language_model)
    )


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, []))
    predictions_df = identify_language(documents(spark, ["some words", None]), model)
    assert_same_rows(
        predictions_df.select("lang_pred", "score", "rejected"),
        [("und", 0.0, False), ("und", 0.0, True)],
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_training_sample_size_is_bounded(spark):
    labelled = documents(
        spark, [random_text(seed, 10 * seed) for seed in range(50)]
    ).withColumn("label", F.lit(1))
    features, labels = sample_examples(
        labelled, SubwordSettings(max_examples=7, draws=16)
    )
    assert features.shape == (7, 16) and labels == [1] * 7


@pytest.mark.parametrize("classes", [2, 12])
def test_scoring_tables_match_mean_embedding_logits(classes):
    settings = SubwordSettings(bucket_bits=8, draws=8, steps=50)
    rng = np.random.default_rng(0)
    model = fit_sgd(
        rng.integers(256, size=(40, 8)),
        rng.integers(classes, size=40),
        classes,
        settings,
    )
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    buckets_per_text = [
        np.concatenate([buckets for buckets, _ in hash_features([text], settings)])
        for text in texts
    ]
    tables, output_weights = model.scoring_tables()
    expected = [
        model.embeddings[buckets].mean(axis=0) @ model.weights
        for buckets in buckets_per_text
    ]
    assert np.allclose(
        feature_means(texts, tables, settings)[0] @ output_weights, expected, atol=1e-6
    )


def test_large_text_is_fully_processed_with_bounded_memory():
    settings = SubwordSettings(draws=4096)
    texts = [b"aaa " * 2_000_000 + b"zzz " * 6_000_000, b"aaa aaa"]
    suffix_feature_mask = np.zeros((1, 1 << settings.bucket_bits), np.float32)
    for text, mask_value in ((b"zzz zzz", 1), (b"aaa aaa", 0)):
        for buckets, _ in hash_features([text], settings):
            suffix_feature_mask[0, buckets] = mask_value

    tracemalloc.start()
    (means, _), sampled_buckets = feature_means(
        texts, suffix_feature_mask, settings
    ), sample_features(texts, settings)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()

    # Each word has six features; only the repeated-word bigram is shared by the "aaa" prefix and "zzz" suffix.
    assert means[:, 0] == pytest.approx([0.75 * 5 / 6, 0], abs=1e-4)
    assert suffix_feature_mask[0, sampled_buckets].mean(axis=1) == pytest.approx(
        means[:, 0], abs=0.03
    )
    assert peak_bytes < len(texts[0])
