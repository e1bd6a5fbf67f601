"""Language identification using character language models.

Spark counts the character n-grams of all labelled documents to fit one Kneser-Ney model per language. Each
text is assigned the language with the lowest cross-entropy in bits per character. It is rejected if that
value exceeds the language's threshold, which is calibrated on held-out documents.

N-grams are never pruned. Models too large for one broadcast are materialized and applied block by block.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.functions.numbers import clamp
from slotwright.llm.arrays import segment_sums, text_batch_slices
from slotwright.llm.joins import join_skewed_groups, anti_join
from slotwright.llm.kneser_ney import CharacterModel, ngram_hashes
from slotwright.llm.model_blocks import ModelBlocks, ModelPart
from slotwright.llm.tasks import map_batches, map_texts, text_or_empty, with_fields
from slotwright.storage.scratch import IterationState, materialize

UNDETERMINED = "und"
PREDICTION = "lang_pred string, score double, rejected boolean, entropy double, runner_up double, n_scored long"
TEXT_BATCH_BYTES = 2 << 20
MAX_NGRAMS = 4_000_000
# One fold is held out of the initial fit for calibration.
CALIBRATION_FOLDS = 10
# Bounds on the ratio of foreign to in-language cross-entropy. Quotations leak other languages into each
# model, which would otherwise lower the threshold enough to reject texts that contain a quotation.
FOREIGN_RATIOS = (2.25, 4.0)


@dataclass(frozen=True)
class Calibration:
    """Held-out bits per character: in-language mean and standard deviation, and the mean under a foreign model."""

    mean: float = math.inf
    spread: float = 0.0
    foreign: float = math.inf
    typical_length: float = 1.0

    def limit(self, lengths: np.ndarray, tolerance: float) -> np.ndarray:
        """Return the rejection threshold for each text length.

        The threshold is the midpoint of the in-language and foreign means, but at least ``tolerance``
        standard deviations above the in-language mean. That margin widens for short texts.
        """
        margin = (
            tolerance
            * self.spread
            * np.sqrt(np.maximum(1, self.typical_length / lengths))
        )
        return np.maximum((self.mean + self.foreign) / 2, self.mean + margin)


@dataclass(frozen=True)
class LanguageIdentifier:
    """Classifier with one model per language. Uncalibrated languages have no rejection threshold."""

    order: int
    models: dict[str, CharacterModel] | ModelBlocks
    calibrations: dict[str, Calibration] = field(default_factory=dict)
    tolerance: float = 4.0

    def predict(self, texts: pa.Array) -> dict:
        """Return the ``PREDICTION`` fields. ``ModelBlocks`` can only be read on the driver."""
        blocks = self.models if isinstance(self.models, ModelBlocks) else [self.models]
        languages, costs = [], []
        for block in blocks:
            block_costs, sizes = _compute_text_costs(texts, block.values(), self.order)
            languages += block
            costs.append(block_costs)
        return _predict_from_costs(
            languages,
            np.vstack(costs),
            sizes,
            _has_letter(texts),
            self.calibrations,
            self.tolerance,
        )


def train_language_identifier(
    docs: DataFrame,
    order: int = 4,
    max_ngrams: int = MAX_NGRAMS,
    tolerance: float = 4.0,
) -> LanguageIdentifier:
    """Train on the full ``text`` of every row with a non-null ``lang``. Rows are not deduplicated.

    ``max_ngrams`` caps the size of each broadcast without affecting results: larger models are materialized
    and read in blocks of that size. See ``Calibration.limit`` for ``tolerance``.
    """
    if not 2 <= order <= 6:
        raise ValueError(f"the order must lie between 2 and 6, not {order}")
    if max_ngrams < 1:
        raise ValueError(f"a block must hold at least one n-gram, not {max_ngrams}")
    # Assign folds by text hash so duplicates of a calibration text cannot leak into the initial fit.
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_FOLDS)) == 0
    labelled_docs = (
        docs.select("lang", text_or_empty())
        .dropna()
        .withColumn("set_aside", is_holdout)
    )
    counts = _count_ngrams(labelled_docs, order)
    initial_identifier = LanguageIdentifier(
        order, _fit(counts, "first_count", order, max_ngrams)
    )
    calibrations = _calibrate(labelled_docs.filter("set_aside"), initial_identifier)
    return LanguageIdentifier(
        order, _fit(counts, "count", order, max_ngrams), calibrations, tolerance
    )


def identify_language(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred``, its ``score`` from 0 to 1, ``rejected`` and the underlying metrics.

    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. Any other text gets
    the most likely language, even if rejected, with ties broken by name. If the identifier has no languages,
    it is labelled ``und`` and not rejected. Texts are never truncated. All rows are preserved, including
    duplicates and null ids, and the new columns overwrite existing columns with the same names.

    Models that fit in one broadcast need no shuffle. Materialized models scan the texts once per block and
    join the predictions back to the input.
    """
    if not isinstance(identifier.models, ModelBlocks):
        return with_fields(docs, _prediction_column(docs.sparkSession, identifier))
    predictions = _predict_in_blocks(docs, identifier)
    # Nest the input columns in a struct to avoid name collisions with the prediction columns.
    joined = join_skewed_groups(
        docs.select(_text_key(), F.struct("*").alias("row")),
        predictions,
        "key",
        "copies",
    )
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns |= {name: F.col(name) for name in predictions.drop("key", "copies").columns}
    return joined.select(*[column.alias(name) for name, column in columns.items()])


def drop_unidentified(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Filter out the rows that ``identify_language`` rejects, leaving the rest unchanged."""
    if isinstance(identifier.models, ModelBlocks):
        return anti_join(
            docs,
            _predict_in_blocks(docs, identifier).filter("rejected").select("key"),
            _text_key(),
        )
    return docs.filter(~_prediction_column(docs.sparkSession, identifier)["rejected"])


def _prediction_column(spark: SparkSession, identifier: LanguageIdentifier) -> Column:
    identifier_bc = spark.sparkContext.broadcast(identifier)
    return map_texts(
        spark,
        "text",
        lambda texts: identifier_bc.value.predict(texts),
        PREDICTION,
        TEXT_BATCH_BYTES,
    )


def _predict_in_blocks(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Materialize one row per distinct text with its ``key``, row count (``copies``) and ``PREDICTION`` fields."""
    calibrations = identifier.calibrations
    tolerance = identifier.tolerance
    languages = []

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            costs = (
                batch["costs"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), len(languages))
                .T
            )
            sizes, has_letter = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("size", "has_letter")
            )
            predictions = _predict_from_costs(
                languages, costs, sizes, has_letter, calibrations, tolerance
            )
            yield {"key": batch["key"], "copies": batch["copies"], **predictions}

    def build_predictions(docs: DataFrame) -> DataFrame:
        block_costs = []
        for block_id, block in enumerate(identifier.models):
            block_costs.append(
                _compute_block_costs(docs, block, identifier.order).withColumn(
                    "block", F.lit(block_id)
                )
            )
            languages.extend(block)
        text_costs = (
            reduce(DataFrame.union, block_costs)
            .groupBy("key", "size", "has_letter", "block")
            .agg(F.first("costs").alias("costs"), F.count("*").alias("copies"))
            .groupBy("key", "size", "has_letter", "copies")
            .agg(
                F.flatten(
                    F.sort_array(F.collect_list(F.struct("block", "costs")))["costs"]
                ).alias("costs")
            )
        )
        return map_batches(
            text_costs, predict_batches, f"key string, copies long, {PREDICTION}"
        )

    return IterationState().apply(docs, build_predictions)


def _compute_block_costs(
    docs: DataFrame, block: dict[str, ModelPart], order: int
) -> DataFrame:
    """Materialize each text's cost under each model part in the block, then destroy the block's broadcast."""
    parts_bc = docs.sparkSession.sparkContext.broadcast(list(block.values()))

    def score_texts(texts: pa.Array) -> dict:
        costs, sizes = _compute_text_costs(texts, parts_bc.value, order)
        text_costs = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(costs), costs.T.ravel()
        )
        return {"size": sizes, "has_letter": _has_letter(texts), "costs": text_costs}

    try:
        schema = "size long, has_letter boolean, costs array<double>"
        scores = map_texts(
            docs.sparkSession, "text", score_texts, schema, TEXT_BATCH_BYTES
        )
        return materialize(
            with_fields(docs.select(_text_key(), "text"), scores).drop("text")
        )
    finally:
        parts_bc.destroy()


def _text_key() -> Column:
    return F.sha2(text_or_empty(), 256).alias("key")


def _has_letter(texts: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)


def _compute_text_costs(
    texts: pa.Array, models: Collection[CharacterModel | ModelPart], order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a (models, texts) matrix of costs in bits, and the number of scored characters per text."""
    hashes, offsets = ngram_hashes(texts, order)
    encoded = pa.array(hashes).dictionary_encode()
    unique_hashes = encoded.dictionary.to_numpy()
    indices = encoded.indices.to_numpy().astype(np.intp)
    costs = np.zeros((len(models), len(texts)))
    for row, model in zip(costs, models):
        row[:] = segment_sums(model.costs(unique_hashes).take(indices), offsets)
    return costs, np.diff(offsets)


def _predict_from_costs(
    languages: list[str],
    costs: np.ndarray,
    sizes: np.ndarray,
    has_letter: np.ndarray,
    calibrations: dict[str, Calibration],
    tolerance: float,
) -> dict:
    """Compute the ``PREDICTION`` fields. ``languages`` labels the rows of ``costs``, which are summed per language."""
    names = sorted(set(languages)) or [UNDETERMINED]
    lengths = np.maximum(1, sizes)
    totals = {name: np.zeros(len(sizes)) for name in names}
    for name, row in zip(languages, costs):
        totals[name] += row
    entropies = np.array(list(totals.values())) / lengths

    best_index = entropies.argmin(axis=0)
    min_entropy = entropies.min(axis=0)
    thresholds = np.array(
        [
            calibrations.get(name, Calibration()).limit(lengths, tolerance)
            for name in names
        ]
    )
    threshold = thresholds[best_index, np.arange(len(sizes))]
    # The threshold acts as an "unknown language" class. Characters aren't independent, so scale by sqrt(length).
    odds = np.exp2(
        np.minimum(
            (min_entropy - np.vstack([entropies, threshold])) * np.sqrt(lengths), 512
        )
    )
    return {
        "lang_pred": pa.array([*names, UNDETERMINED]).take(
            np.where(has_letter, best_index, len(names))
        ),
        "score": np.where(has_letter & bool(languages), 1 / odds.sum(axis=0), 0.0),
        "rejected": ~has_letter | (min_entropy > threshold),
        "entropy": pa.array(min_entropy, mask=~(has_letter & bool(languages))),
        "runner_up": (
            np.sort(entropies, axis=0)[1] if len(names) > 1 else pa.nulls(len(sizes))
        ),
        "n_scored": sizes,
    }


def _count_ngrams(labelled_docs: DataFrame, order: int) -> DataFrame:
    def count_batch_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            indexed = pa.table(batch.select(["lang", "set_aside"])).append_column(
                "row", [np.arange(len(batch))]
            )
            groups = indexed.group_by(
                ["lang", "set_aside"], use_threads=False
            ).aggregate([("row", "list")])
            for group in groups.to_pylist():
                texts = batch["text"].take(group.pop("row_list"))
                for batch_slice in text_batch_slices(texts, TEXT_BATCH_BYTES):
                    ngrams, counts = pc.value_counts(
                        ngram_hashes(texts[batch_slice], order)[0].view(np.int64)
                    ).flatten()
                    keys = {
                        name: pa.repeat(value, len(ngrams))
                        for name, value in group.items()
                    }
                    yield {**keys, "ngram": ngrams, "count": counts}

    partial_counts = map_batches(
        labelled_docs,
        count_batch_ngrams,
        "lang string, set_aside boolean, ngram long, count long",
    )
    train_count = F.sum(F.when(F.col("set_aside"), 0).otherwise(F.col("count"))).alias(
        "first_count"
    )
    return materialize(
        partial_counts.groupBy("lang", "ngram").agg(
            F.sum("count").alias("count"), train_count
        )
    )


def _fit(
    counts: DataFrame, count_col: str, order: int, max_ngrams: int
) -> dict[str, CharacterModel] | ModelBlocks:
    counts = counts.select("lang", "ngram", F.col(count_col).alias("count")).filter(
        "count > 0"
    )
    if counts.count() > max_ngrams:
        return ModelBlocks.estimate(counts, order, max_ngrams)
    count_table = counts.toArrow()
    models = {}
    for lang in sorted(count_table["lang"].unique().to_pylist()):
        lang_counts = count_table.filter(pc.field("lang") == lang)
        models[lang] = CharacterModel(
            lang_counts["ngram"].to_numpy().view(np.uint64),
            lang_counts["count"].to_numpy(),
            order,
        )
    return models


def _calibrate(
    holdout_docs: DataFrame, identifier: LanguageIdentifier
) -> dict[str, Calibration]:
    # Group by this expression because filtering on it would score every text twice.
    correct_lang = F.when(
        (F.col("lang_pred") == F.col("lang")) & F.col("entropy").isNotNull(),
        F.col("lang"),
    )
    stats = (
        identify_language(holdout_docs, identifier)
        .groupBy(correct_lang)
        .agg(
            F.avg("entropy"),
            F.stddev_pop("entropy"),
            F.avg(
                clamp(
                    F.col("runner_up"),
                    *[ratio * F.col("entropy") for ratio in FOREIGN_RATIOS],
                )
            ),
            1 / F.avg(1 / F.greatest("n_scored", F.lit(1))),
        )
    )
    return {
        lang: Calibration(*(round(x, 6) for x in values))
        for lang, *values in stats.collect()
        if lang is not None
    }
