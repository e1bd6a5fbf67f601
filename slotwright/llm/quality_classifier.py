"""Quality classifier: logistic regression over hashed word n-grams, trained with FTRL-Proximal.

Features are n-grams of lowercased words (including runs of punctuation) and n-grams of word shapes, which
generalize to unseen words. Counts are normalized by text length. Training rows are partitioned into shards of
bounded size, each shard is fitted independently with FTRL (McMahan et al. 2013), and Spark averages the shard
weights (McDonald et al. 2009). L1 regularization keeps the weights sparse.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slotwright.llm.arrays import (
    flatten_bytes,
    split_words,
    segment_sums,
    text_batch_slices,
)
from slotwright.llm.tasks import TEXT_BATCH_BYTES, map_texts, with_fields
from slotwright.llm.training import MAX_TRAINING_ROWS, sample_labelled_documents
from slotwright.scale.shipping import ship_package

SHARD_ROWS = 2_000
SHARD_BYTES = 16 << 20
# Added to the word count when normalizing, so very short texts cannot provide strong evidence.
SMOOTHING_WORDS = 5
# Character class per byte: 0 for whitespace and control characters, 2 for punctuation, 1 otherwise.
WORD_CLASSES = np.uint8(np.arange(256) > 32)
WORD_CLASSES[list(string.punctuation.encode())] = 2
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class FeatureHasher:
    """Hashes n-grams of up to ``ngram_words`` words into ``2**hash_bits`` slots, with an extra slot for the bias."""

    ngram_words: int = 2
    hash_bits: int = 20

    @property
    def bias(self) -> int:
        return 1 << self.hash_bits

    def slots(self, texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
        """Return the slots of the n-grams ending at each word (one array per n-gram type) and the text offsets."""
        words, offsets = split_words(*flatten_bytes(texts), WORD_CLASSES)
        encoded = words.dictionary_encode()
        vocab = encoded.dictionary.cast(pa.string())
        word_ids = encoded.indices.to_numpy()
        lowercased = (
            pc.utf8_lower(vocab).cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        hashes = np.fromiter(map(xxh64_intdigest, lowercased), np.uint64)[word_ids]
        shape_checks = (
            pc.utf8_is_alnum,
            pc.utf8_is_alpha,
            pc.utf8_is_lower,
            pc.utf8_is_upper,
            pc.utf8_is_title,
        )
        shapes = sum(
            check(vocab).cast(pa.uint64()).to_numpy() << np.uint64(bit)
            for bit, check in enumerate(shape_checks, 2)
        )

        def lag(values: np.ndarray) -> np.ndarray:
            shifted = np.append(np.uint64(0), values)
            shifted[offsets] = 0
            return shifted[:-1]

        slots = []
        for symbols in (
            hashes,
            shapes[word_ids] + (hashes == lag(hashes)) + np.uint64(1),
        ):
            ngrams = np.zeros(len(symbols), np.uint64)
            for _ in range(self.ngram_words):
                ngrams = (lag(ngrams) + symbols) * _MULTIPLIER
                slots.append((ngrams >> np.uint64(64 - self.hash_bits)).view(np.int64))
        return slots, offsets

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse feature vector for each text as ``(indices, values)``."""
        for batch_slice in text_batch_slices(texts, TEXT_BATCH_BYTES):
            slots, offsets = self.slots(texts[batch_slice])
            for start, end in zip(offsets, offsets[1:]):
                indices, counts = np.unique(
                    np.concatenate([ngram_slots[start:end] for ngram_slots in slots]),
                    return_counts=True,
                )
                yield np.append(indices, self.bias), np.append(
                    counts / (end - start + SMOOTHING_WORDS), 1.0
                )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with learning rate ``alpha / (beta + sqrt(sum of squared gradients))``.

    ``l1`` and ``l2`` are the regularization strengths, and ``updates`` is the minimum number of steps per shard.
    """

    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 0.02
    l2: float = 0.0001
    updates: int = 8_000

    def fit(
        self, vectors: list[tuple[np.ndarray, np.ndarray]], labels: list[int], size: int
    ) -> np.ndarray:
        """Train for ``updates`` steps or one epoch, whichever is longer, and return the weights."""
        z, grad_sq_sum = np.zeros(size), np.zeros(size)
        for (slots, values), label in islice(
            cycle(zip(vectors, labels)), max(self.updates, len(labels))
        ):
            old_z, old_sq_sum = z[slots], grad_sq_sum[slots]
            weights = self._weights(old_z, old_sq_sum)
            gradient = (_logistic((weights * values).sum()) - label) * values
            grad_sq_sum[slots] = new_sq_sum = old_sq_sum + gradient**2
            z[slots] = (
                old_z
                + gradient
                - (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / self.alpha * weights
            )
        return self._weights(z, grad_sq_sum)

    def _weights(self, z: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(grad_sq_sum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityClassifier:
    """Sparse logistic regression model, stored as its nonzero weights and their slots."""

    features: FeatureHasher
    slots: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> dict:
        slots, offsets = self.features.slots(texts)
        dot_products = segment_sums(
            sum(self._by_slot[ngram_slots] for ngram_slots in slots), offsets
        ) / (np.diff(offsets) + SMOOTHING_WORDS)
        return {"score": _logistic(dot_products + self._by_slot[self.features.bias])}

    @cached_property
    def _by_slot(self) -> np.ndarray:
        weights = np.zeros(self.features.bias + 1, np.float32)
        weights[self.slots] = self.weights
        return weights


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    features: FeatureHasher = FeatureHasher(),
    learner: Ftrl = Ftrl(),
) -> QualityClassifier:
    """Train on at most ``max_rows`` labelled documents, sampled by ``sample_labelled_documents``.

    The result is independent of input order and partitioning. If there are no labels, all weights are 0.
    """
    sample = sample_labelled_documents(docs, labels, label, max_rows)
    n_rows, total_bytes = sample.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    n_shards = max(
        1, math.ceil(n_rows / SHARD_ROWS), math.ceil((total_bytes or 0) / SHARD_BYTES)
    )

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("draw")
        vectors = list(features.vectors(shard["text"].combine_chunks()))
        weights = learner.fit(vectors, shard["label"].to_pylist(), features.bias + 1)
        return pa.table(
            {
                "slot": np.flatnonzero(weights),
                "weight": weights[weights != 0] * len(shard) / n_rows,
            }
        )

    ship_package(docs.sparkSession)
    sharded = sample.withColumn("shard", F.pmod("draw", F.lit(n_shards))).repartition(
        4 * n_shards, "shard"
    )
    avg_weights = (
        sharded.groupBy("shard")
        .applyInArrow(fit_shard, "slot long, weight double")
        .groupBy("slot")
        .sum("weight")
    )
    return QualityClassifier(
        features, *(column.to_numpy() for column in avg_weights.toArrow().columns)
    )


def score_quality(docs: DataFrame, classifier: QualityClassifier) -> DataFrame:
    """Add or overwrite ``score``, the predicted probability of label 1, without a shuffle.

    Null and empty texts are scored using only the bias, and long texts are never truncated. All rows are
    preserved, including duplicates and null ids. A classifier trained without labels scores every row 0.5.
    """
    spark = docs.sparkSession
    classifier_bc = spark.sparkContext.broadcast(classifier)
    return with_fields(
        docs,
        map_texts(
            spark,
            "text",
            lambda texts: classifier_bc.value.predict(texts),
            "score double",
        ),
    )


def _logistic(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)
