"""A text classifier on averaged subword embeddings, based on Joulin et al., "Bag of Tricks" (2017).

Words, word bigrams and character n-grams are hashed into an embedding table. A text is represented by the mean of its
feature embeddings, which a linear layer with softmax maps to class probabilities.

Executors sample the training examples and score full texts. Only gradient descent runs on the driver, on at most
``max_examples`` rows of ``draws`` features each, regardless of corpus size or text length.
Long texts are processed in chunks to bound the size of each task's arrays. Features never span chunk boundaries.
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.llm.texts import map_texts, pieces
from lapsewatch.llm.words import GOLDEN_GAMMA, Words
from lapsewatch.sources.storage import read_text, write_text
from lapsewatch.sources.tables import table_path

_END_OF_TEXT = b" \x03"
# Fetch examples in batches, since Spark holds several copies of a result while transferring it to the driver.
_FETCH_BATCHES = 16


@dataclass(frozen=True)
class SubwordSettings:
    """Feature extraction settings, model size and training hyperparameters.

    ``draws`` features are sampled uniformly from each training text; their mean estimates the text's mean embedding.
    """

    char_grams: tuple[int, ...] = (3,)
    word_pairs: bool = True
    lower_case: bool = False
    bucket_bits: int = 18
    dimensions: int = 8
    max_examples: int = 16_000
    draws: int = 512
    steps: int = 2_000
    batch_size: int = 16
    learning_rate: float = 0.2
    seed: int = 42


@dataclass(frozen=True)
class SubwordModel:
    """Learned ``embeddings`` (buckets by dimensions), ``weights`` (dimensions by classes) and ``bias``."""

    settings: SubwordSettings
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new directory: first the embeddings as Parquet, then the remaining state as ``model.json``."""
        vectors = pa.FixedSizeListArray.from_arrays(
            self.embeddings.ravel(), self.settings.dimensions
        )
        table = pa.table(
            {
                "bucket": np.arange(len(vectors)),
                "vector": vectors.cast(pa.list_(pa.float32())),
            }
        )
        spark.createDataFrame(table.filter(self.embeddings.any(axis=1))).write.parquet(
            table_path(path, "embeddings")
        )
        state = {
            "settings": asdict(self.settings),
            "weights": self.weights.tolist(),
            "bias": self.bias.tolist(),
        }
        write_text(spark, f"{path}/model.json", json.dumps(state))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SubwordModel":
        """Load a saved model."""
        state = json.loads(read_text(spark, f"{path}/model.json"))
        settings = SubwordSettings(
            **state["settings"] | {"char_grams": tuple(state["settings"]["char_grams"])}
        )
        table = spark.read.parquet(table_path(path, "embeddings")).toArrow()
        embeddings = np.zeros(
            (1 << settings.bucket_bits, settings.dimensions), np.float32
        )
        vectors = table["vector"].combine_chunks().flatten().to_numpy()
        embeddings[table["bucket"].to_numpy()] = vectors.reshape(
            -1, settings.dimensions
        )
        return cls(
            settings,
            embeddings,
            *(np.array(state[name], np.float32) for name in ("weights", "bias")),
        )

    def scoring_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the lookup tables to average over a text's features, and the matrix projecting the means to logits.

        Averaging is linear, so with few classes the output layer is applied to the table instead of to the mean.
        """
        dimensions, num_classes = self.weights.shape
        if num_classes < dimensions:
            return self.weights.T @ self.embeddings.T, np.eye(num_classes)
        return np.ascontiguousarray(self.embeddings.T), self.weights


def hash_features(
    texts: list[bytes], settings: SubwordSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the concatenated hash buckets of all texts and the offsets delimiting each text.

    Texts are padded, so even an empty text has features of every type, and none extends into an adjacent text.
    """

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - settings.bucket_bits)).view(np.int64)

    decoded = [text.decode(errors="replace") for text in texts]
    if settings.lower_case:
        decoded = [text.lower() for text in decoded]
        texts = [text.encode() for text in decoded]

    max_ngram_size = max(settings.char_grams)
    code_points = np.frombuffer(
        (" " * max_ngram_size).join(["", *decoded, ""]).encode("utf-32-le"), np.uint32
    )
    offsets = np.cumsum([0, *(len(text) + max_ngram_size for text in decoded)])
    rolling_hashes = np.full(offsets[-1], GOLDEN_GAMMA)
    for length in range(1, max_ngram_size + 1):
        rolling_hashes += code_points[length - 1 :][: len(rolling_hashes)]
        rolling_hashes *= GOLDEN_GAMMA
        if length in settings.char_grams:
            yield to_buckets(rolling_hashes), offsets

    words = Words([text + _END_OF_TEXT for text in texts])
    hashes = words.hashes()
    yield to_buckets(hashes), words.first
    if settings.word_pairs:
        # Hash bigrams by difference, so all pairs of identical words share an embedding and repetition is learnable.
        yield to_buckets((hashes - np.roll(hashes, 1)) * GOLDEN_GAMMA), words.first


def feature_means(
    texts: list[bytes], tables: np.ndarray, settings: SubwordSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean of each lookup table over each text's features, and the feature count per text."""
    sums = np.zeros((len(texts), len(tables)))
    counts = np.zeros(len(texts), np.int64)
    for text_indices, chunks in pieces(texts):
        for buckets, offsets in hash_features(chunks, settings):
            counts[text_indices] += np.diff(offsets)
            sums[text_indices] += np.column_stack(
                [np.add.reduceat(table.take(buckets), offsets[:-1]) for table in tables]
            )
    return sums / counts[:, None], counts


def sample_features(texts: list[bytes], settings: SubwordSettings) -> np.ndarray:
    """Reservoir-sample ``draws`` buckets per text, weighting each chunk by its share of the features seen so far."""
    rng = np.random.default_rng(settings.seed)
    samples = np.empty((len(texts), settings.draws), np.int32)
    seen_counts = np.zeros(len(texts), np.int64)
    for text_indices, chunks in pieces(texts):
        uniform_draws = rng.random(settings.draws)
        buckets_by_type = [
            np.split(buckets, offsets[1:-1])
            for buckets, offsets in hash_features(chunks, settings)
        ]
        for text_index, chunk_buckets in zip(
            text_indices, map(np.concatenate, zip(*buckets_by_type))
        ):
            seen_counts[text_index] += len(chunk_buckets)
            sample_indices = (uniform_draws * seen_counts[text_index]).astype(np.int64)
            np.copyto(
                samples[text_index],
                chunk_buckets.take(sample_indices, mode="clip"),
                where=sample_indices < len(chunk_buckets),
            )
    return samples


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to class probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def hash_uniform(value: Column | str, seed: int) -> Column:
    """Hash a value to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), value), 11) / float(1 << 53)


def sample_examples(
    labelled_df: DataFrame, settings: SubwordSettings
) -> tuple[np.ndarray, list]:
    """Sample features and labels from up to ``max_examples`` distinct (``text``, ``label``) rows, in a seeded order."""

    def sample_block(texts: list[bytes]) -> list:
        return [[buckets.tobytes() for buckets in sample_features(texts, settings)]]

    sampled_features = map_texts("text", sample_block, "drawn binary")["drawn"].alias(
        "drawn"
    )
    examples_df = labelled_df.select(
        hash_uniform("text", settings.seed + 1).alias("lot"), "label", sampled_features
    ).distinct()
    sampled_df = examples_df.orderBy("lot", "label").limit(settings.max_examples)
    indexed_df = sampled_df.select(
        F.row_number().over(Window.orderBy("lot", "label")) - 1, "label", "drawn"
    )
    features = np.empty((settings.max_examples, settings.draws), np.int32)
    labels = {}
    for index, label, buckets in indexed_df.repartition(
        _FETCH_BATCHES
    ).toLocalIterator():
        features[index], labels[index] = np.frombuffer(buckets, np.int32), label
    return features[: len(labels)], [labels[index] for index in range(len(labels))]


def fit_sgd(
    features: np.ndarray,
    targets: np.ndarray,
    num_classes: int,
    settings: SubwordSettings,
) -> SubwordModel:
    """Minimise cross-entropy by mini-batch stochastic gradient descent with linear learning rate decay.

    With no training examples, the model predicts a uniform distribution over the classes.
    """
    rng = np.random.default_rng(settings.seed)
    dimensions = settings.dimensions
    embeddings = np.zeros((1 << settings.bucket_bits, dimensions), np.float32)
    weights = rng.normal(0, dimensions**-0.5, (dimensions, num_classes)).astype(
        np.float32
    )
    bias = np.zeros(num_classes, np.float32)
    for step in range(settings.steps if len(targets) else 0):
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        batch = rng.integers(len(targets), size=settings.batch_size)
        buckets = features[batch].astype(np.int64)
        hidden = np.einsum("tfd->td", embeddings.take(buckets, axis=0)) / settings.draws
        error = softmax(hidden @ weights + bias)
        error[np.arange(len(batch)), targets[batch]] -= 1
        error *= learning_rate / len(batch)
        # Apply the full gradient of the mean to each embedding; scaling by 1 / ``draws`` would make updates too small.
        updates = np.repeat(error @ weights.T, settings.draws, axis=0)
        flat_indices = buckets[..., None] * dimensions + np.arange(dimensions)
        np.subtract.at(embeddings.ravel(), flat_indices.ravel(), updates.ravel())
        weights -= hidden.T @ error
        bias -= error.sum(axis=0)
    return SubwordModel(settings, embeddings, weights, bias)
