"""A document quality classifier based on supervised subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. Each document's embeddings are
mean-pooled, and a softmax layer gives the probability of label 1. Both layers are trained by stochastic gradient
descent on a bounded sample of the labelled documents. Scoring uses each document's full text and needs no shuffle.
"""

import io
from dataclasses import dataclass
from itertools import accumulate, chain, repeat
from typing import Self
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashgauge.functions.chance import DEFAULT_SEED, random_bits
from crashgauge.llm.columns import text_or_empty
from crashgauge.llm.workers import apply_row_udf
from crashgauge.sources.folders import read_bytes, write_bytes
from crashgauge.sources.tables import scratch_table

THRESHOLD = 0.7
BUCKET_BITS = 18
CHARACTER_GRAMS = range(2, 5)

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# All repeated-word bigrams share one embedding, so repetition is detected even for words not seen in training.
_REPEATED_WORD_HASH = np.uint32(0x5BD1E995)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_rows`` and ``max_bytes`` (of text) cap the sample, which must fit in driver memory."""

    max_rows: int = 10_000
    max_bytes: int = 16 * 2**20
    dimensions: int = 8
    updates: int = 10_000
    learning_rate: float = 0.2
    seed: int = DEFAULT_SEED


DEFAULT_TRAINING_CONFIG = TrainingConfig()


def feature_buckets(text: str) -> np.ndarray:
    """Return the hash bucket of each word, word bigram and character n-gram. Empty text still yields one bucket."""
    word_hashes = np.fromiter(map(crc32, text.encode().split()), np.uint32)
    hashes = [
        word_hashes,
        np.where(
            word_hashes[:-1] == word_hashes[1:],
            _REPEATED_WORD_HASH,
            word_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[1:],
        ),
    ]
    ngram_hashes = code_points = np.frombuffer(
        f" {text} ".encode("utf-32-le"), np.uint32
    )
    for length in range(2, CHARACTER_GRAMS.stop):
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + code_points[length - 1 :]
        if length in CHARACTER_GRAMS:
            hashes.append(ngram_hashes)
    buckets = np.concatenate(hashes)
    buckets *= _HASH_MULTIPLIER
    buckets >>= 32 - BUCKET_BITS
    return buckets


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()


@dataclass(frozen=True)
class QualityModel:
    """Classifier weights: one embedding per hash bucket, and the output layer for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    trained_rows: int

    def score(self, text: Column) -> Column:
        """Return the probability of label 1, treating null as empty text. A model trained on no rows returns 1."""
        if not self.trained_rows:
            return F.lit(1.0)
        # The output layer is linear, so per-bucket logits can be computed once, before mean pooling.
        logits = np.ascontiguousarray(self.output @ self.embeddings.T)

        def predict_proba(value: str | None) -> float:
            return float(
                _softmax(
                    logits.take(feature_buckets(value or ""), axis=1).mean(
                        axis=1, dtype=float
                    )
                )[1]
            )

        return apply_row_udf(predict_proba, "double", text)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new NumPy archive."""
        buffer = io.BytesIO()
        np.savez(buffer, **vars(self))
        write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model from a NumPy archive."""
        archive = np.load(io.BytesIO(read_bytes(spark, path)))
        return cls(
            archive["embeddings"], archive["output"], int(archive["trained_rows"])
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> list[tuple[str, int]]:
    """Sample untruncated ``(text, label)`` pairs in seeded random order, up to the row and byte limits."""
    sampled_labels = scratch_table(
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(F.col("label").cast("int")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .withColumn("draw", random_bits("quality sample", config.seed, ["doc_id"]))
        .orderBy("draw", "doc_id")
        .limit(config.max_rows)
    )
    texts = scratch_table(
        docs.select("doc_id", text_or_empty().alias("text"))
        .filter(F.octet_length("text") <= config.max_bytes)
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.min("text").alias("text"))
    )
    sizes = sorted(texts.select("draw", F.octet_length("text")).collect())
    num_examples = sum(
        total <= config.max_bytes for total in accumulate(size for _, size in sizes)
    )
    if not num_examples:
        return []
    return [
        (text, label)
        for _, label, text in sorted(
            texts.filter(F.col("draw") <= sizes[num_examples - 1][0]).collect()
        )
    ]


def _fit_sgd(examples: list[tuple[str, int]], config: TrainingConfig) -> QualityModel:
    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((2**BUCKET_BITS, config.dimensions), np.float32)
    output_weights = rng.normal(
        scale=config.dimensions**-0.5, size=(2, config.dimensions)
    ).astype(np.float32)

    encoded_examples = []
    for text, label in examples:
        buckets, counts = np.unique(feature_buckets(text), return_counts=True)
        encoded_examples.append(
            (buckets, (counts / counts.sum()).astype(np.float32), label)
        )

    lr_schedule = np.linspace(
        config.learning_rate,
        0,
        config.updates if encoded_examples else 0,
        endpoint=False,
    )
    shuffled_indices = chain.from_iterable(
        map(rng.permutation, repeat(len(encoded_examples)))
    )
    for lr, index in zip(lr_schedule.tolist(), shuffled_indices, strict=False):
        buckets, frequencies, label = encoded_examples[index]
        vectors = embeddings.take(buckets, axis=0)
        doc_embedding = frequencies @ vectors
        error = _softmax(output_weights @ doc_embedding)
        error[label] -= 1
        # Divide by the sum of squared frequencies so the mean embedding's step size is independent of document length.
        embeddings[buckets] = vectors - np.outer(
            frequencies / (frequencies @ frequencies), lr * error @ output_weights
        )
        output_weights -= np.outer(
            lr * error, doc_embedding / (1 + doc_embedding @ doc_embedding)
        )
    return QualityModel(embeddings, output_weights, len(encoded_examples))


def fit_quality(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = DEFAULT_TRAINING_CONFIG
) -> QualityModel:
    """Train the classifier on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    Other labels, null labels and labels with no matching document are ignored. Duplicate ids are deduplicated to
    their minimum label and minimum text. The result does not depend on input partitioning.
    """
    return _fit_sgd(_sample_training_examples(docs, labels, config), config)


def with_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, based only on the text, and ``predicted`` (1 if ``score >= threshold``, otherwise 0)."""
    scored = docs.withColumn("score", model.score(text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, unchanged."""
    return docs.filter(model.score(text_or_empty()) >= threshold)
