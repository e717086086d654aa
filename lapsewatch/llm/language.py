"""Identify the language of documents and reject those that cannot be classified confidently.

The classifier's raw probabilities are overconfident on short texts and do not account for unseen languages.
A holdout set is therefore used to calibrate two things: a temperature that depends on the number of features, and
the minimum share of known features below which a text is treated as out of distribution.
"""

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.frames import unique_column_name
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
from lapsewatch.sources.storage import checkpoint, read_text, write_text

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.5
MAX_LANGUAGES = 1_000
LANGUAGE_SETTINGS = SubwordSettings(
    char_grams=(1, 2, 3, 4),
    word_pairs=False,
    lower_case=True,
    dimensions=16,
    steps=1_000,
)

CALIBRATION_SHARE = 0.15
# A language with fewer labelled documents than this needs them all for training.
MIN_ROWS_FOR_HOLDOUT = 20
# The most frequent hash buckets, which together cover this share of the training features, count as known.
KNOWN_FEATURE_MASS = 0.9


@dataclass(frozen=True)
class Calibration:
    """Logits are multiplied by up to ``sharpness``, and by half of that for a text of ``half_evidence`` features."""

    sharpness: float = 1.0
    half_evidence: float = 0.0
    min_familiarity: float = 0.0

    def probabilities(
        self, logits: np.ndarray, feature_counts: np.ndarray
    ) -> np.ndarray:
        """Return calibrated probabilities from each text's logits and feature count."""
        return softmax(
            logits
            * (self.sharpness * feature_counts / (feature_counts + self.half_evidence))[
                :, None
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with its labels, a mask of known hash buckets, and its calibration."""

    languages: tuple[str, ...]
    classifier: SubwordModel
    familiar: np.ndarray
    calibration: Calibration = Calibration()

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        self.classifier.save(spark, path)
        state = {
            "languages": self.languages,
            "familiar": np.flatnonzero(self.familiar).tolist(),
        }
        write_text(
            spark,
            f"{path}/languages.json",
            json.dumps({**state, "calibration": asdict(self.calibration)}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a saved model."""
        classifier = SubwordModel.load(spark, path)
        state = json.loads(read_text(spark, f"{path}/languages.json"))
        known_mask = np.zeros(len(classifier.embeddings), np.float32)
        known_mask[state["familiar"]] = 1
        return cls(
            tuple(state["languages"]),
            classifier,
            known_mask,
            Calibration(**state["calibration"]),
        )


def fit_language_model(
    docs: DataFrame, settings: SubwordSettings = LANGUAGE_SETTINGS
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using a seeded stratified sample that gives every language an equal share.

    Training and calibration each use at most ``settings.max_examples`` documents. Rows without a language or without a
    letter are ignored, and duplicate texts count once. More than ``MAX_LANGUAGES`` languages raise a ``ValueError``.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "text", F.col("lang").cast("string").alias("label")
    )
    counts = labelled.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    class_size = F.create_map(*(F.lit(value) for row in counts for value in row)).cast(
        "map<string, long>"
    )[F.col("label")]
    is_sampled = (
        hash_uniform("text", settings.seed) * class_size * len(counts)
        <= settings.max_examples
    )
    sample = checkpoint(labelled.filter(is_sampled & _has_letter()).distinct())
    is_holdout = (hash_uniform("text", settings.seed + 2) < CALIBRATION_SHARE) & (
        class_size >= MIN_ROWS_FOR_HOLDOUT
    )

    features, labels = sample_examples(sample.filter(~is_holdout), settings)
    languages, targets = np.unique(np.array(labels, object), return_inverse=True)
    classifier = fit_sgd(features, targets, max(len(languages), 1), settings)
    model = LanguageModel(
        tuple(languages), classifier, _find_known_buckets(features, settings)
    )
    return replace(
        model,
        calibration=_calibrate(
            sample.filter(is_holdout & F.col("label").isin(*languages)), model
        ),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    A document is rejected if its score is below ``min_confidence`` or too few of its features are known; ``lang_pred``
    is still the most likely language, with ties broken alphabetically. A text that is null or has no letter is
    ``und``, scores 0 and is rejected. A model with no languages predicts ``und`` with score 0 for every text, and does
    not reject texts with letters. Predictions depend only on the full ``text``, so duplicate rows get the same result.
    Empty input gives empty output.
    """
    score_batch = _make_batch_scorer(docs.sparkSession, model)
    calibration = model.calibration
    languages = np.array(model.languages or [UNDETERMINED], object)

    def predict(texts: list[bytes]) -> tuple:
        logits, feature_counts, known_share = score_batch(texts)
        probabilities = calibration.probabilities(logits, feature_counts)
        score = probabilities.max(axis=1)
        is_uncertain = (score < min_confidence) | (
            known_share < calibration.min_familiarity
        )
        return languages[probabilities.argmax(axis=1)], score, is_uncertain

    temp_col = unique_column_name(docs)
    prediction = F.col(temp_col)
    has_letter = _has_letter()
    scored = docs.withColumn(
        temp_col,
        map_texts("text", predict, "language string, score double, doubtful boolean"),
    )
    return scored.withColumns(
        {
            "lang_pred": F.when(has_letter, prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "score": F.when(
                has_letter & F.lit(bool(model.languages)), prediction["score"]
            ).otherwise(0.0),
            "rejected": ~has_letter | prediction["doubtful"],
        }
    ).drop(temp_col)


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Return the documents that ``identify_language`` does not reject, unchanged."""
    scored = identify_language(
        docs.select("text", F.struct("*").alias("row")), model, min_confidence
    )
    return scored.filter(~F.col("rejected")).select("row.*")


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _find_known_buckets(features: np.ndarray, settings: SubwordSettings) -> np.ndarray:
    counts = np.zeros(1 << settings.bucket_bits, np.int64)
    for example in features:
        np.add.at(counts, example, 1)
    counts_desc = np.sort(counts)[::-1]
    min_count = counts_desc[
        np.searchsorted(np.cumsum(counts_desc), KNOWN_FEATURE_MASS * features.size)
    ]
    return (counts >= min_count).astype(np.float32)


def _make_batch_scorer(
    spark: SparkSession, model: LanguageModel
) -> Callable[[list[bytes]], tuple]:
    """Build an executor-side function that returns each text's logits, feature count and share of known features."""
    tables, output_weights = model.classifier.scoring_tables()
    bias = model.classifier.bias
    settings = model.classifier.settings
    broadcast_tables = spark.sparkContext.broadcast(np.vstack([tables, model.familiar]))

    def score_batch(texts: list[bytes]) -> tuple:
        means, feature_counts = feature_means(texts, broadcast_tables.value, settings)
        return means[:, :-1] @ output_weights + bias, feature_counts, means[:, -1]

    return score_batch


def _calibrate(holdout: DataFrame, model: LanguageModel) -> Calibration:
    """Fit the temperature by log loss, and set the minimum known-feature share to half the holdout's 1st percentile."""
    score_batch = _make_batch_scorer(holdout.sparkSession, model)
    settings = model.classifier.settings

    def score_as_arrays(texts: list[bytes]) -> list:
        return [np.column_stack(score_batch(texts)).tolist()]

    sample_key = hash_uniform("text", settings.seed + 1).alias("lot")
    scored = holdout.select(
        sample_key,
        "label",
        map_texts("text", score_as_arrays, "seen array<double>")["seen"].alias("seen"),
    )
    rows = scored.orderBy("lot", "label").limit(settings.max_examples).collect()
    if not rows:
        return Calibration()
    outputs = np.array([row.seen for row in rows])
    logits = outputs[:, :-2]
    feature_counts = outputs[:, -2]
    known_share = outputs[:, -1]
    # Label smoothing by one pseudo-example keeps the temperature finite when no example is misclassified.
    one_hot = np.eye(len(model.languages))[
        [model.languages.index(row.label) for row in rows]
    ]
    targets = (one_hot * len(rows) + 1 / len(model.languages)) / (len(rows) + 1)

    def log_loss(calibration: Calibration) -> float:
        return -np.sum(
            targets * np.log(calibration.probabilities(logits, feature_counts) + 1e-300)
        )

    min_known_share = float(np.quantile(known_share, 0.01)) / 2
    grid = product(np.geomspace(0.1, 10, 41).tolist(), (16.0, 64.0, 256.0, 1024.0))
    return min(
        (
            Calibration(sharpness, half_evidence, min_known_share)
            for sharpness, half_evidence in grid
        ),
        key=log_loss,
    )
