"""A text classifier on averaged subword embeddings (Joulin et al., "Bag of tricks", 2017).

Words, word bigrams and character n-grams are hashed into one embedding table. A text's vector is
the average of their embeddings, and a softmax layer turns it into the probability of each label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulbook.llm.batches import (
    HASH_MULTIPLIER,
    hash_words,
    release_memory,
    map_text_batches,
)
from haulbook.llm.expressions import to_valid_text

NGRAM_LENGTHS = (2, 3, 4)

_SLICE_BYTES = 256 << 10


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and size limits for the labelled training sample.

    Training runs for ``epochs`` epochs, or longer if needed to reach ``steps`` steps.
    """

    max_examples: int = 6_000
    max_bytes: int = 24 << 20
    bucket_bits: int = 19
    dimensions: int = 8
    epochs: int = 3
    steps: int = 20_000
    rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, and the softmax layer for labels 0 and 1."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
) -> QualityModel:
    """Fit the model by stochastic gradient descent on a bounded sample of the labelled texts.

    The sample is the first ``max_examples`` labelled documents in hash order, limited to the whole
    texts that fit in ``max_bytes``, so it is independent of partitioning. Null keys, labels other
    than 0 and 1, and keys with conflicting labels are excluded, and rows are deduplicated. With no
    training examples, the model scores every text 0.5.
    """
    model = _fit_sgd(
        _collect_labelled_sample(documents, labels, config, key, text, label), config
    )
    release_memory()
    return model


def _fit_sgd(sample: pa.Table, config: TrainingConfig) -> QualityModel:
    texts = sample["text"].combine_chunks()
    bags = [
        _to_bag_of_features(texts[i : i + 1], config.bucket_bits)
        for i in range(len(texts))
    ]
    targets = np.eye(2, dtype=np.float32)[sample["label"].to_numpy()]

    rng = np.random.default_rng(config.seed)
    embeddings = np.zeros((1 << config.bucket_bits, config.dimensions), np.float32)
    embedding_rows = embeddings.view(f"V{embeddings[0].nbytes}")
    output = rng.normal(size=(config.dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    num_steps = max(config.steps, config.epochs * len(bags))
    for step in range(num_steps if bags else 0):
        if step % len(bags) == 0:
            order = rng.permutation(len(bags))
        example_index = order[step % len(bags)]
        buckets, weights = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        hidden = weights @ vectors
        learning_rate = config.rate * (1 - step / num_steps)
        error = learning_rate * (
            targets[example_index] - _softmax(hidden @ output + bias)
        )
        vectors += np.dot(weights[:, None], (output @ error)[None])
        embedding_rows.put(buckets, vectors.view(embedding_rows.dtype))
        output += np.outer(hidden, error)
        bias += error
    return QualityModel(embeddings, output, bias)


def score_quality(df: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1 given the whole text, without a shuffle.

    A null text is scored as an empty string, whose vector is zero, so only the bias contributes.
    Duplicate rows are kept, other columns pass through, and an existing ``score`` is replaced. Long
    texts are not truncated, and an empty input returns no rows.
    """
    # The softmax depends only on the difference of its two logits. That is linear in the text's
    # vector, so it can be precomputed per bucket before averaging.
    margins = model.embeddings @ (model.output[:, 1] - model.output[:, 0])
    broadcast_margins = df.sparkSession.sparkContext.broadcast(margins)
    bias = model.bias.astype(np.float64)
    bucket_bits = len(model.embeddings).bit_length() - 1

    def score_batch(texts: pa.Array) -> list:
        logits = np.tile(bias, (len(texts), 1))
        for buckets, counts, weight in _extract_hashed_features(texts, bucket_bits):
            non_empty = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[non_empty]
            totals = np.add.reduceat(broadcast_margins.value.take(buckets), starts)
            logits[non_empty, 1] += weight * totals / counts[non_empty]
        return [_softmax(logits)[:, 1].copy()]

    return map_text_batches(df, text, lambda: score_batch, "score double", _SLICE_BYTES)


def _collect_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    config: TrainingConfig,
    key: str,
    text: str,
    label: str,
) -> pa.Table:
    sampled_labels = (
        labels.select(
            F.col(key).alias("key"), F.col(label).try_cast("double").alias("label")
        )
        .filter(F.col("key").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.avg("label").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(documents.select(F.col(key).alias("key")).distinct(), "key", "semi")
        .withColumn("draw", F.xxhash64("key", F.lit(config.seed)))
        .orderBy("draw", "key")
        .limit(config.max_examples)
    )
    sort_columns = ("draw", "key", "text")
    examples = (
        documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
        .join(F.broadcast(sampled_labels), "key")
        .withColumn("text", to_valid_text("text"))
        .distinct()
        .orderBy(*sort_columns)
        .limit(config.max_examples)
        .filter(F.octet_length("text") <= config.max_bytes)
        .withColumn(
            "filled", F.sum(F.octet_length("text")).over(Window.orderBy(*sort_columns))
        )
        .filter(F.col("filled") <= config.max_bytes)
    )
    return (
        examples.orderBy(*sort_columns)
        .select("text", F.col("label").cast("int"))
        .toArrow()
    )


def _extract_hashed_features(
    texts: pa.Array, bucket_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield each feature type's hash buckets, feature count per text, and weight in the average.

    Words, word bigrams and character n-grams each get a third of the weight, even though character
    n-grams are far more numerous.
    """

    def to_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - bucket_bits)).view(np.int64)

    word_hashes, text_indices = hash_words(texts)
    counts = np.bincount(text_indices, minlength=len(texts))
    yield to_buckets(word_hashes), counts, 1 / 3
    # A bigram's hash is the difference of its word hashes, so any word repeated twice in a row
    # lands in the same bucket.
    yield to_buckets(
        np.diff(word_hashes)[text_indices[1:] == text_indices[:-1]]
    ), np.maximum(counts - 1, 0), 1 / 3

    # Left-pad each text so that an n-gram starting in one text never includes the next's content.
    padding = " " * (max(NGRAM_LENGTHS) - 1)
    padded_texts = [f"{padding}{text} " if text else "" for text in texts.to_pylist()]
    code_points = np.frombuffer(
        ("".join(padded_texts) + padding).encode("utf-32-le"), np.uint32
    )
    counts = np.array([len(text) for text in padded_texts])
    ngram_hashes = np.zeros(counts.sum(), np.uint64)
    for length in range(1, max(NGRAM_LENGTHS) + 1):
        ngram_hashes += code_points[length - 1 :][: len(ngram_hashes)]
        ngram_hashes *= HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            yield to_buckets(ngram_hashes), counts, 1 / 3 / len(NGRAM_LENGTHS)


def _to_bag_of_features(
    text: pa.Array, bucket_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hash buckets of a single text and the weight of each in its average."""
    feature_groups = [
        (np.sort(buckets), weight)
        for buckets, _, weight in _extract_hashed_features(text, bucket_bits)
    ]
    buckets = np.concatenate([group for group, _ in feature_groups])
    weights = np.concatenate(
        [np.full(len(group), weight) / len(group) for group, weight in feature_groups]
    )
    order = buckets.argsort(kind="stable")
    run_starts = np.flatnonzero(np.diff(buckets[order], prepend=-1))
    bucket_weights = np.add.reduceat(weights[order], run_starts)
    return buckets[order[run_starts]].astype(np.int32), bucket_weights.astype(
        np.float32
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
