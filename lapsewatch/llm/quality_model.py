"""Train a document quality classifier on labelled examples and use it to score a corpus."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.frames import expand_struct
from lapsewatch.llm.subwords import (
    SubwordModel,
    SubwordSettings,
    fit_sgd,
    sample_examples,
    feature_means,
    hash_uniform,
    softmax,
)
from lapsewatch.llm.texts import map_texts

THRESHOLD = 0.3


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: SubwordSettings = SubwordSettings()
) -> SubwordModel:
    """Train a binary classifier on the documents that ``labels`` (``doc_id``, ``quality``) marks as 0 or 1.

    A seeded sample of at most ``settings.max_examples`` labels is broadcast-joined to the documents. Labels that are
    null, have another value or match no document are ignored. Duplicate labels and texts count once, and a text
    with both labels counts for both classes. With no training examples, the model scores every text 0.5.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    distinct_labels = valid_labels.select(
        "doc_id", F.col("quality").cast("int").alias("label")
    ).distinct()
    sample_key = hash_uniform("doc_id", settings.seed)
    candidates = distinct_labels.filter(
        sample_key * distinct_labels.count() <= settings.max_examples
    )
    sample = candidates.orderBy(sample_key, "label").limit(settings.max_examples)
    features, targets = sample_examples(
        docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), settings
    )
    return fit_sgd(features, np.array(targets, np.int64), 2, settings)


def score_quality(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability of label 1, and ``predicted``, which is 1 if the score is at least ``threshold``.

    The score depends only on the full, untruncated ``text``, so duplicate rows get the same score. A null text is
    scored as an empty string, and empty input gives empty output.
    """
    (tables, output_weights), bias, settings = (
        model.scoring_tables(),
        model.bias,
        model.settings,
    )
    broadcast_tables = docs.sparkSession.sparkContext.broadcast(tables)

    def score_batch(texts: list[bytes]) -> list:
        means, _ = feature_means(texts, broadcast_tables.value, settings)
        return [softmax(means @ output_weights + bias)[:, 1]]

    scored = expand_struct(docs, map_texts("text", score_batch, "score double"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
