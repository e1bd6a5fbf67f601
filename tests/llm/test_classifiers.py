"""Tests for the quality classifier and the toxicity lexicon. The toxic and low-quality texts are synthetic."""

from __future__ import annotations

import math
import random
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest

from slotwright.llm import quality_classifier, queries
from slotwright.llm.lexicon import ENGLISH, Lexicon
from slotwright.llm.quality_classifier import (
    FeatureHasher,
    Ftrl,
    QualityClassifier,
    score_quality,
    train_quality_classifier,
)
from slotwright.llm.toxicity import learn_lexicon, score_toxicity
from slotwright.llm.training import sample_labelled_documents
from tests.helpers import index_by_key, collect_rows
from tests.llm.brute_force import assign_fold
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EDGE_CASE_LABELS = [
    (0, 0, 1),
    (1, 1, 0),
    (100, 1, 0),
    (100, 0, 1),
    (101, None, None),
    (None, 1, 1),
    (102, 1, 0),
    (999, 0, 0),
]


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds", "threshold"),
    [
        (queries.quality_scores, "quality", 0, 5, 0.3),
        (queries.toxicity_scores, "toxic", 1, 3, 0.7),
    ],
)
def test_held_out_accuracy_on_sample_data(
    spark, larger_dir, query, label, fold, folds, threshold
):
    scored = index_by_key(collect_rows(query(spark, larger_dir)), ["doc_id"])
    assert len(scored) == len(read_sample_rows(larger_dir, "documents"))
    for row in scored.values():
        assert row["held_out"] == (assign_fold(row["doc_id"], folds) == fold)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    labelled_rows = [
        (row[label], scored[row["doc_id"],])
        for row in read_sample_rows(larger_dir, "labels")
    ]
    for target_class in (0, 1):
        assert (
            fmean(
                row["predicted"] == target_class
                for true_label, row in labelled_rows
                if true_label == target_class and row["held_out"]
            )
            >= 0.8
        )


def test_training_sample_is_bounded_and_deduplicated_by_text(spark):
    docs = table(spark, make_edge_case_rows(10))
    labels = table(spark, EDGE_CASE_LABELS, LABELS_SCHEMA)
    sample = collect_rows(sample_labelled_documents(docs, labels, "toxic", 100))
    assert sorted((row["text"], row["label"]) for row in sample) == sorted(
        [("", 1), (generate_text(0), 1), (generate_text(2), 0)]
    )
    assert sample_labelled_documents(docs, labels, "toxic", 1).count() == 1


def test_ftrl_matches_published_update_rule():
    rng = random.Random(0)
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0.3, l2=0.1, updates=0)
    examples = [
        ({index: rng.random() for index in rng.sample(range(12), 3)}, rng.randrange(2))
        for _ in range(60)
    ]
    z, n = [0.0] * 12, [0.0] * 12

    def compute_weight(index: int) -> float:
        return -math.copysign(max(0, abs(z[index]) - 0.3), z[index]) / (
            (1 + math.sqrt(n[index])) / 0.5 + 0.1
        )

    for features, label in examples:
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(
                        compute_weight(index) * value
                        for index, value in features.items()
                    )
                )
            )
            - label
        )
        for index, value in features.items():
            gradient = error * value
            z[index] += gradient - (
                math.sqrt(n[index] + gradient**2) - math.sqrt(n[index])
            ) / 0.5 * compute_weight(index)
            n[index] += gradient**2
    vectors = [
        (np.array(list(features)), np.array(list(features.values())))
        for features, _ in examples
    ]
    weights = optimizer.fit(vectors, [label for _, label in examples], 12)
    assert weights.tolist() == pytest.approx(list(map(compute_weight, range(12))))
    assert 0 in weights


def test_batch_scores_match_sigmoid_of_per_text_dot_product():
    hasher = FeatureHasher(ngram_words=3, hash_bits=8)
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(1), "", "same same", "same"]
    weights = np.random.default_rng(0).normal(size=hasher.bias + 1)
    scores = QualityClassifier(hasher, np.arange(len(weights)), weights).predict(
        pa.array(texts)
    )["score"]
    vectors = [next(hasher.vectors(pa.array([text]))) for text in texts]
    assert scores == pytest.approx(
        [1 / (1 + math.exp(-weights[indices] @ values)) for indices, values in vectors],
        abs=1e-6,
    )


def test_sharded_training_learns_word_order_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "SHARD_ROWS", 40)
    rows = [
        (n, generate_text(n, 30) + (" buy now x" if n % 2 else " now buy x") * 4)
        for n in range(200)
    ]
    labels = table(spark, [(n, n % 2) for n in range(120)], LABELS_SCHEMA)
    model, repartitioned_model = (
        train_quality_classifier(table(spark, rows, partitions=num_partitions), labels)
        for num_partitions in (1, 5)
    )
    assert dict(zip(model.slots, model.weights)) == pytest.approx(
        dict(zip(repartitioned_model.slots, repartitioned_model.weights))
    )
    scored = collect_rows(score_quality(table(spark, rows[120:]), model))
    assert all(round(row["score"]) == row["doc_id"] % 2 for row in scored)


@pytest.mark.parametrize(
    ("train", "score", "unlearned"),
    [
        (train_quality_classifier, score_quality, 0.5),
        (learn_lexicon, score_toxicity, 0),
    ],
)
def test_handles_edge_case_rows_and_empty_input(spark, train, score, unlearned):
    docs = add_conflicting_columns(
        table(spark, make_edge_case_rows()), "score label quality toxic matches draw"
    )
    empty_df = table(spark, [])
    model = train(
        docs,
        add_conflicting_columns(
            table(spark, EDGE_CASE_LABELS, LABELS_SCHEMA), "text label"
        ),
    )
    scored = collect_rows(score(docs, model))
    assert len(scored) == len(make_edge_case_rows(1)) and all(
        0 <= row["score"] <= 1 for row in scored
    )
    assert len({row["score"] for row in scored if not row["text"]}) == 1
    assert score(empty_df, model).isEmpty()
    assert {
        row["score"]
        for row in collect_rows(
            score(docs, train(empty_df, table(spark, [], LABELS_SCHEMA)))
        )
    } == {unlearned}


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You IDIOTS, such trash trash!", {"idiot*": 1, "trash": 2}),
        (
            "1d10t 1o$er tr@sh stup1d###",
            {"idiot*": 1, "loser": 1, "trash": 1, "stupid": 1},
        ),
        (
            "mоrοn ｓｃｕｍ cl\u200bown loser$$$",
            {"moron*": 1, "scum": 1, "clown": 1, "loser": 1},
        ),
        ("An oxymoron comes closer to the scumble.", {}),
        ("Take out the trash, trash! The tr4sh-can is idiot-proof.", {"trash": 1}),
    ],
)
def test_lexicon_matches_obfuscated_terms_and_respects_exceptions(text, terms):
    assert ENGLISH.match(text)[0] == terms


def test_toxicity_score_is_normalized_by_text_length(spark):
    docs = table(
        spark,
        [
            (num_words, f"{generate_text(0, num_words)} stupid idiot")
            for num_words in (8, 898)
        ],
    )
    scores = {row["doc_id"]: row["score"] for row in collect_rows(score_toxicity(docs))}
    assert scores == pytest.approx(
        {8: 1 - math.exp(-250 / 110), 898: 1 - math.exp(-250 / 1000)}
    )


def test_lexicon_learned_without_seed_terms_matches_unseen_word_forms(spark):
    toxic_phrases = [
        f" грубо{generate_text(n, 1, 'ru')} злюка грубо{generate_text(-n - 999, 1, 'ru')}"
        for n in range(400)
    ]
    docs = table(
        spark,
        [
            (n, generate_text(n, 80, "ru") + toxic_phrases[n] * (n % 8 == 0))
            for n in range(400)
        ],
    )
    labels = table(spark, [(n, 1, int(n % 8 == 0)) for n in range(300)], LABELS_SCHEMA)
    lexicon = learn_lexicon(docs, labels, given=Lexicon({}))
    scored = collect_rows(score_toxicity(docs.filter("doc_id >= 300"), lexicon))
    assert all((row["score"] >= 0.7) == (row["doc_id"] % 8 == 0) for row in scored)
    assert lexicon.match("грубожщф")[0]


def test_lexicon_drops_seed_term_seen_only_in_non_toxic_documents(spark):
    docs = table(spark, [(n, f"{generate_text(n, 30)} trash") for n in range(200)])
    assert (
        "trash"
        not in learn_lexicon(
            docs, table(spark, [(n, 1, 0) for n in range(200)], LABELS_SCHEMA)
        ).weights
    )
