from __future__ import annotations

import random

import pytest

from slotwright.llm import queries
from slotwright.llm.quality_rules import fit_prior, evaluate_documents
from tests.helpers import assert_same_rows, index_by_key, collect_rows
from tests.llm.brute_force import compute_quality_metrics
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

COLUMNS = ["doc_id", *compute_quality_metrics("")]


def test_metrics_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(1)
    repetitive_rows = [
        (
            500 + num_words,
            " ".join(rng.choices(["a", "b", "a\n"], [6, 2, 1], k=num_words)),
        )
        for num_words in range(6, 70)
    ]
    rows = [*make_edge_case_rows(), *repetitive_rows]
    actual = collect_rows(
        evaluate_documents(
            add_conflicting_columns(
                table(spark, rows), "host n_words kept failed_rules host_rate"
            )
        )
    )
    assert_same_rows(
        actual,
        [{"doc_id": row[0], **compute_quality_metrics(row[1])} for row in rows],
        COLUMNS,
    )
    assert not any(row["kept"] for row in actual if row["base_failed"])


def test_metrics_match_brute_force_on_sample_data(spark, sample_dir):
    result_df = queries.host_quality_verdicts(spark, sample_dir)
    expected = [
        row | compute_quality_metrics(row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert_same_rows(collect_rows(result_df), expected, COLUMNS)


def test_host_verdict_determines_which_documents_are_kept(spark):
    counts_by_host = {
        "https://WWW.Spam.example/a?b": (5, 45),
        "good.example": (199, 1),
        "mixed": (40, 10),
        "tiny": (0, 1),
    }
    counts_by_host |= {f"usual{i}": (18 - i % 3, 2 + i % 3) for i in range(20)}
    doc_specs = [
        (host, is_spam)
        for host, (num_clean, num_spam) in counts_by_host.items()
        for is_spam in [False] * num_clean + [True] * num_spam
    ]
    rows = [
        (n, generate_text(n, 30).replace(" ", " | " if is_spam else " "), None, host)
        for n, (host, is_spam) in enumerate(doc_specs)
    ]
    result_df = evaluate_documents(table(spark, rows)).selectExpr(
        "host", "n_symbols > 0 AS junk", "host_verdict", "kept"
    )
    actual = index_by_key(collect_rows(result_df.distinct()), ["host", "junk"])
    expected = {
        ("spam.example", False): ("blocked", False),
        ("good.example", True): ("trusted", True),
        ("mixed", False): ("watched", True),
        ("mixed", True): ("watched", False),
        ("tiny", True): ("watched", False),
    }
    assert {
        key: (actual[key]["host_verdict"], actual[key]["kept"]) for key in expected
    } == expected


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(2)
    hosts = [(rng.randint(1, 80), rng.betavariate(2, 8)) for _ in range(4000)]
    counts = [
        (num_docs, sum(rng.random() < failure_rate for _ in range(num_docs)))
        for num_docs, failure_rate in hosts
    ]
    prior = fit_prior(table(spark, counts, "host_documents long, host_failures long"))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.15)


def test_handles_empty_input(spark):
    assert evaluate_documents(table(spark, [])).isEmpty()
