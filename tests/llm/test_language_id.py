"""Tests for language identification, using synthetic languages."""

from __future__ import annotations

import math
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from slotwright.llm import queries
from slotwright.llm.kneser_ney import CharacterModel, ngram_hashes
from slotwright.llm.language_id import (
    drop_unidentified,
    identify_language,
    train_language_identifier,
)
from tests.helpers import index_by_key, collect_rows
from tests.llm.brute_force import assign_fold
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

KNOWN_LANGUAGES = ["ka", "sch", "ru"]
TRAINING_ROWS = [
    (n, generate_text(n, 80, KNOWN_LANGUAGES[n % 3]), KNOWN_LANGUAGES[n % 3])
    for n in range(300)
]


@pytest.fixture(scope="module")
def identifier(spark):
    return train_language_identifier(table(spark, TRAINING_ROWS))


def train_character_model(text: str, order: int) -> CharacterModel:
    return CharacterModel(
        *np.unique(ngram_hashes(pa.array([text]), order)[0], return_counts=True), order
    )


def reference_ngram_probability(
    ngram: str, counts: Counter, uniform_prob: float
) -> float:
    if not ngram:
        return uniform_prob
    lower_order_prob = reference_ngram_probability(
        ngram[1:], Counter(observed[1:] for observed in counts), uniform_prob
    )
    context_counts = [
        count for observed, count in counts.items() if observed[:-1] == ngram[:-1]
    ]
    count_of_counts = Counter(counts.values())
    discount = min(
        max(
            count_of_counts[1] / max(1, count_of_counts[1] + 2 * count_of_counts[2]),
            0.1,
        ),
        0.9,
    )
    return (
        (
            max(counts[ngram] - discount, 0)
            + discount * len(context_counts) * lower_order_prob
        )
        / sum(context_counts)
        if context_counts
        else lower_order_prob
    )


def test_costs_match_interpolated_kneser_ney():
    def extract_trigrams(text: str) -> list[str]:
        return [f"  {text} "[start : start + 3] for start in range(len(text) + 1)]

    train_text = "the cat sat on the mat and the rat ate that"
    test_text = "that quiz ate a hat"
    hashes, offsets = ngram_hashes(
        pa.array(["", "x1", "That, QUIZ 42 ate\na hat!?"]), 3
    )
    assert np.diff(offsets).tolist() == [0, 2, len(test_text) + 1]
    expected = [
        -math.log2(
            reference_ngram_probability(
                ngram, Counter(extract_trigrams(train_text)), 2**-21
            )
        )
        for ngram in extract_trigrams(test_text)
    ]
    assert train_character_model(train_text, 3).costs(
        hashes[2:]
    ).tolist() == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("context", ["kan", "zzz", "zka"])
def test_conditional_probabilities_sum_to_one(context):
    prefix = ngram_hashes(pa.array([context]), 4)[0][2] << np.uint64(16)
    costs = train_character_model(generate_text(0, 500), 4).costs(
        prefix | np.arange(2**16, dtype=np.uint64)
    )
    assert np.exp2(-costs).sum() == pytest.approx(1, rel=1e-5)


def test_identifies_known_languages_and_rejects_unknown(spark, identifier):
    known_rows = [
        (
            n,
            generate_text(1000 + n, 5 + 3 * n, KNOWN_LANGUAGES[n % 3]),
            KNOWN_LANGUAGES[n % 3],
        )
        for n in range(60)
    ]
    unknown_rows = [
        (-1, generate_text(1, 50, "el")),
        (-2, "The quick brown fox jumps over the lazy dog."),
        (-3, "qxzj wvvf " * 9),
    ]
    for row in collect_rows(
        identify_language(table(spark, known_rows + unknown_rows), identifier)
    ):
        assert row["lang_pred"] in KNOWN_LANGUAGES
        assert row["rejected"] == (row["lang"] is None) == (row["score"] < 0.5)
        assert row["lang"] in (None, row["lang_pred"])


def test_accepts_text_with_quotation_in_another_language(spark):
    def make_mixed_language_row(n: int, num_quoted_words: int) -> tuple:
        return (
            n,
            f"{generate_text(n, 80, KNOWN_LANGUAGES[n % 2])} {generate_text(n, num_quoted_words, KNOWN_LANGUAGES[1 - n % 2])}",
            KNOWN_LANGUAGES[n % 2],
        )

    model = train_language_identifier(
        table(spark, [make_mixed_language_row(n, 6) for n in range(400)])
    )
    predictions = collect_rows(
        identify_language(
            table(spark, [make_mixed_language_row(n, 40) for n in range(400, 420)]),
            model,
        )
    )
    assert all(
        row["lang_pred"] == row["lang"] and not row["rejected"] for row in predictions
    )


@pytest.mark.parametrize(("order", "max_ngrams"), [(4, 900), (3, 700)])
def test_results_are_independent_of_max_ngrams(spark, order, max_ngrams):
    unseen_rows = [
        (500 + n, generate_text(999 + n, 20, lang))
        for n, lang in enumerate([*KNOWN_LANGUAGES, "el"])
    ]
    docs = add_conflicting_columns(
        table(
            spark, [*make_edge_case_rows(2000), *unseen_rows, *[unseen_rows[0]] * 150]
        ),
        "score copies size",
    )
    default_model = train_language_identifier(table(spark, TRAINING_ROWS), order)
    sharded_model = train_language_identifier(
        table(spark, TRAINING_ROWS), order, max_ngrams
    )
    expected, actual = (
        collect_rows(identify_language(docs, model).orderBy("doc_id", "text"))
        for model in (default_model, sharded_model)
    )
    assert actual == [pytest.approx(row, abs=1e-9) for row in expected] and list(
        actual[0]
    ) == list(expected[0])
    assert Counter(drop_unidentified(docs, sharded_model).collect()) == Counter(
        drop_unidentified(docs, default_model).collect()
    )


def test_model_blocks_respect_size_limit_and_cover_all_ngrams(spark, identifier):
    sharded_model = train_language_identifier(
        table(spark, TRAINING_ROWS), max_ngrams=900
    )
    block_sizes = [
        sum(len(keys) for shard in block.values() for keys, _ in shard.terms.values())
        for block in sharded_model.models
    ]
    levels = [level for model in identifier.models.values() for level in model.levels]
    assert max(block_sizes) <= 900 and sum(block_sizes) == sum(
        len(level.ngrams) + len(level.contexts) for level in levels
    )
    assert (
        sharded_model.predict(
            pa.array([generate_text(999, 20, lang) for lang in KNOWN_LANGUAGES])
        )["lang_pred"].to_pylist()
        == KNOWN_LANGUAGES
    )


def test_handles_edge_case_rows(spark):
    docs = add_conflicting_columns(
        table(spark, make_edge_case_rows()), "lang_pred score rejected set_aside count"
    )
    predictions = collect_rows(identify_language(docs, train_language_identifier(docs)))
    assert len(predictions) == len(make_edge_case_rows(1))
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert (
                row["lang_pred"] == "ka"
                and 0 <= row["score"] <= 1
                and not (row["lang"] and row["rejected"])
            )
        else:
            assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, True)


def test_handles_empty_input(spark, identifier):
    assert identify_language(table(spark, []), identifier).isEmpty()
    [row] = collect_rows(
        identify_language(
            table(spark, [(1, "text")]), train_language_identifier(table(spark, []))
        )
    )
    assert (row["lang_pred"], row["score"], row["rejected"]) == ("und", 0, False)


def test_held_out_accuracy_on_sample_data(spark, larger_dir):
    predictions = index_by_key(
        collect_rows(queries.document_languages(spark, larger_dir)), ["doc_id"]
    )
    rows = [
        row | predictions[row["doc_id"],]
        for row in read_sample_rows(larger_dir, "documents")
    ]
    assert all(row["held_out"] == (assign_fold(row["doc_id"], 4) == 2) for row in rows)
    assert (
        fmean(
            row["lang_pred"] == row["lang"] and not row["rejected"]
            for row in rows
            if row["held_out"]
        )
        >= 0.98
    )
