"""Score toxicity with a weighted lexicon, which can be extended to other languages from labelled documents.

A text's density is its weighted match count per hundred words, and its score is ``1 - exp(-density)``, a
noisy-OR over the matches. Training selects the words and prefixes associated with toxic documents and fits
their weights under that model. Terms share the credit for each toxic document they occur in, and are
penalized for each non-toxic one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.llm.arrays import text_batch_slices
from slotwright.llm.lexicon import ENGLISH, Lexicon, normalize_words
from slotwright.llm.tasks import map_batches, map_texts, with_fields
from slotwright.llm.training import MAX_TRAINING_ROWS, sample_labelled_documents

# Added to each text's word count, so that one mild word doesn't give a short text a high score.
SMOOTHING_WORDS = 100
STEM_LENGTHS = range(4, 9)
MAX_TERM_LENGTH = 40
MAX_TERMS = 2_000
# A candidate term's minimum toxic document count, and its minimum toxic to non-toxic frequency ratio.
MIN_SUPPORT = 2
MIN_LIFT = 8
# The initial weight of a significantly toxic word, and the log-likelihood ratio at which half of it applies.
INITIAL_WORD_WEIGHT = 1.2
SIGNIFICANCE_THRESHOLD = 7.0
COUNT_BATCH_BYTES = 4 << 20

# Fit hyperparameters: the iteration count, the baseline density with no matches, the base regularization,
# the prior strength per unit of initial weight, and the range of learned weights.
FIT_ITERATIONS = 100
BACKGROUND_RATE = 0.01
PENALTY = 0.3
PRIOR_STRENGTH = 5.0
MIN_WEIGHT, MAX_WEIGHT = 0.15, 3.0


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH) -> DataFrame:
    """Add ``score`` (0 to 1) and ``matches`` (the count of each matched term) without a shuffle.

    Null or empty texts score 0, and long texts are not truncated. All rows are returned, including duplicates
    and null ids. The new columns replace existing columns with the same names.
    """
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(lexicon)

    def score_texts(texts: pa.Array) -> dict:
        weights = broadcast_lexicon.value.weights
        matches = [broadcast_lexicon.value.match(text) for text in texts.to_pylist()]
        densities = [
            _density(sum(weights[term] * n for term, n in counts.items()), n_words)
            for counts, n_words in matches
        ]
        return {
            "score": [1 - math.exp(-density) for density in densities],
            "matches": [counts for counts, _ in matches],
        }

    return with_fields(
        docs,
        map_texts(
            docs.sparkSession,
            "text",
            score_texts,
            "score double, matches map<string, long>",
        ),
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    given: Lexicon = ENGLISH,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = MAX_TERMS,
) -> Lexicon:
    """Refit the weights of the ``given`` lexicon and add up to ``max_terms`` terms to it.

    Trains on at most ``max_rows`` labelled documents, selected by ``sample_labelled_documents``. Duplicate
    texts count once. If there are no labels, the given lexicon is unchanged.
    """
    sample = sample_labelled_documents(docs, labels, label, max_rows)
    initial_weights = {**_select_candidate_terms(sample, max_terms), **given.weights}
    densities = _compute_term_densities(
        sample, Lexicon(initial_weights, given.exceptions)
    ).toArrow()
    weights = (
        _fit_weights(densities, np.array(list(initial_weights.values())))
        .round(6)
        .tolist()
    )
    return Lexicon(
        {
            term: weight
            for term, weight in zip(initial_weights, weights)
            if weight >= MIN_WEIGHT
        },
        given.exceptions,
    )


def _density(weight: float, n_words: int) -> float:
    return 100 * weight / (n_words + SMOOTHING_WORDS)


def _select_candidate_terms(sample: DataFrame, max_terms: int) -> dict[str, float]:
    """Select the words and stems most significantly associated with toxic documents.

    Returns an initial weight for each term. Stems start at 0, so their weight comes entirely from the fit.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for span in text_batch_slices(batch["text"], COUNT_BATCH_BYTES):
                clean, toxic = Counter(), Counter()
                for text, label in zip(
                    batch["text"][span].to_pylist(), batch["label"][span].to_pylist()
                ):
                    (toxic if label else clean).update(set(normalize_words(text)))
                words = [
                    word
                    for word in clean.keys() | toxic.keys()
                    if len(word) <= MAX_TERM_LENGTH
                ]
                yield {
                    "word": words,
                    "toxic": [toxic[w] for w in words],
                    "clean": [clean[w] for w in words],
                }

    text_bytes = F.octet_length("text")
    base_rate = sample.agg(
        F.try_divide(F.sum(text_bytes * F.col("label")), F.sum(text_bytes))
    ).first()[0]
    if not base_rate or base_rate == 1:
        return {}
    word = F.col("word")
    toxic = F.col("toxic")
    clean = F.col("clean")
    totals = F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    stems = [
        F.when(F.length(word) >= length, F.concat(word.substr(1, length), F.lit("*")))
        for length in STEM_LENGTHS
    ]
    is_stem = F.col("term").endswith("*")
    rate = toxic / (toxic + clean)
    llr = toxic * F.log(rate / base_rate) + F.when(
        clean > 0, clean * F.log((1 - rate) / (1 - base_rate))
    ).otherwise(0)
    top_terms = (
        map_batches(
            sample.select("text", "label"),
            count_words,
            "word string, toxic long, clean long",
        )
        .groupBy("word")
        .agg(*totals)
        .select(
            F.explode(F.array_compact(F.array(word, *stems))).alias("term"),
            "toxic",
            "clean",
        )
        .groupBy("term")
        .agg(*totals, F.count_if(toxic > 0).alias("forms"))
        .filter(
            (toxic >= MIN_SUPPORT)
            & (toxic / base_rate >= MIN_LIFT * clean / (1 - base_rate))
        )
        .filter(~is_stem | (F.col("forms") > 1))
        .orderBy(llr.desc(), "term")
        .limit(max_terms)
    )
    initial_weight = F.when(is_stem, 0.0).otherwise(
        INITIAL_WORD_WEIGHT * rate / (1 + F.exp(SIGNIFICANCE_THRESHOLD - llr))
    )
    return dict(top_terms.select("term", initial_weight).collect())


def _compute_term_densities(sample: DataFrame, candidates: Lexicon) -> DataFrame:
    """Compute each term's density per toxic document. Non-toxic documents are summed under a null ``document``."""
    broadcast_lexicon = sample.sparkSession.sparkContext.broadcast(candidates)

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        term_ids = {
            term: term_id
            for term_id, term in enumerate(broadcast_lexicon.value.weights)
        }
        for batch in batches:
            columns = {"document": [], "term": [], "density": []}
            for text, label, text_hash in zip(
                batch["text"], batch["label"].to_pylist(), batch["draw"].to_pylist()
            ):
                counts, n_words = broadcast_lexicon.value.match(text.as_py())
                columns["document"] += [text_hash if label else None] * len(counts)
                columns["term"] += [term_ids[term] for term in counts]
                columns["density"] += [
                    _density(count, n_words) for count in counts.values()
                ]
            yield columns

    matches = map_batches(
        sample, match_terms, "document long, term int, density double"
    )
    return matches.groupBy("document", "term").agg(F.sum("density").alias("density"))


def _fit_weights(densities: pa.Table, initial_weights: np.ndarray) -> np.ndarray:
    """Fit MAP weights by multiplicative updates, using each term's toxic attribution over its non-toxic density."""
    clean = densities.filter(densities["document"].is_null())
    toxic = densities.drop_null()
    clean_density = np.bincount(
        clean["term"].to_numpy(), clean["density"].to_numpy(), len(initial_weights)
    )
    doc_indices = np.unique(toxic["document"].to_numpy(), return_inverse=True)[1]
    term_ids = toxic["term"].to_numpy()
    density = toxic["density"].to_numpy()
    prior = PENALTY + PRIOR_STRENGTH * initial_weights

    weights = np.where(initial_weights > 0, initial_weights, MIN_WEIGHT)
    for _ in range(FIT_ITERATIONS):
        doc_density = BACKGROUND_RATE + np.bincount(
            doc_indices, weights[term_ids] * density
        )
        gradient = np.exp(-doc_density) / -np.expm1(-doc_density)
        attribution = weights * np.bincount(
            term_ids, density * gradient[doc_indices], len(initial_weights)
        )
        target = (attribution + prior * initial_weights) / (clean_density + prior)
        weights = np.minimum(
            np.sqrt(weights * target), np.maximum(initial_weights, MAX_WEIGHT)
        )
    return weights
