from __future__ import annotations

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest

from slotwright.llm import decontamination, queries
from slotwright.llm.decontamination import (
    Windows,
    drop_contaminated,
    find_contamination,
)
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.brute_force import compute_contamination
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"
COLUMNS = ["doc_id", "n_words", "n_hit", "item_ids", "contaminated"]


def assert_matches_brute_force(
    spark, rows: list[tuple], items: list[tuple], size: int = 13, **kwargs
) -> None:
    docs = add_conflicting_columns(
        table(spark, rows), "n_words spans item_id digest contaminated"
    )
    result_df = find_contamination(
        docs,
        add_conflicting_columns(table(spark, items, ITEMS_SCHEMA), "doc_id"),
        size,
        **kwargs,
    )
    expected = [
        {"doc_id": row[0], **compute_contamination(row[1], items, size)} for row in rows
    ]
    assert_same_rows(collect_rows(result_df), expected, COLUMNS)
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count("EvalPython")
        <= 1
    )


@pytest.mark.parametrize("block_bytes", [10**6, 500])
def test_handles_edge_case_documents_and_benchmark_items(spark, block_bytes):
    passage = generate_text(900, 30).split()
    items = [
        (2, " ".join(passage)),
        (10, " ".join(passage[5:25])),
        (10, generate_text(1)),
        (None, generate_text(2)),
        (4, None),
    ]
    items += [
        (5, "?!"),
        (6, "ONE"),
        (7, "two-words"),
        (7, "two-words"),
        (8, "ÉCOLE école"),
        (9, "école école"),
    ]
    overlap_rows = [
        (300 + size, f"{generate_text(size)} {'; '.join(passage[3:][:size]).upper()}")
        for size in (12, 13, 14, 27)
    ]
    threshold_rows = [
        (400 + size, f"{' '.join(passage[:13])} {generate_text(size, size)}")
        for size in (247, 248)
    ]
    assert_matches_brute_force(
        spark,
        [*make_edge_case_rows(60_000), *overlap_rows, *threshold_rows],
        items,
        block_bytes=block_bytes,
    )


@pytest.mark.parametrize("size", [2, 5, 13])
def test_handles_small_vocabulary(spark, size):
    rng = random.Random(size)
    texts = [
        " ".join(rng.choices("ab", [4, 1], k=rng.randrange(40))) for _ in range(160)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts[:150])), list(enumerate(texts[150:])), size
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, "a b")]), ([(1, "a b"), (2, None)], []), ([], [])]
)
def test_handles_empty_input(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)


@pytest.mark.parametrize("block_bytes", [10**6, 1])
def test_drops_document_when_combined_item_overlap_exceeds_threshold(
    spark, block_bytes
):
    docs = table(
        spark,
        [
            (1, f"a b {generate_text(1, 70)} c d"),
            (2, f"a b {generate_text(2, 70)}"),
            (3, None),
        ],
    )
    clean_df = drop_contaminated(
        docs,
        table(spark, [(1, "a b"), (2, "c d")], ITEMS_SCHEMA),
        block_bytes=block_bytes,
    )
    assert sorted(row.doc_id for row in clean_df.collect()) == [2, 3]


@pytest.mark.parametrize("block_bytes", [10**6, 1])
def test_keeps_clean_document_sharing_id_with_contaminated_document(spark, block_bytes):
    docs = table(spark, [(1, "a b"), (1, "clean"), (None, "c d"), (None, "fine")])
    clean_df = drop_contaminated(
        docs,
        table(spark, [(1, "a b"), (2, "c d")], ITEMS_SCHEMA),
        block_bytes=block_bytes,
    )
    assert sorted(row.text for row in clean_df.collect()) == ["clean", "fine"]


def test_large_benchmark_is_joined_without_collecting_to_driver(spark, monkeypatch):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abc", [4, 1, 1], k=n % 40)) for n in range(170)]
    docs = table(spark, list(enumerate(texts[:160])))
    items = table(spark, list(enumerate(texts[162:])), ITEMS_SCHEMA)
    expected = find_contamination(docs, items, 5).orderBy("doc_id").collect()
    monkeypatch.setattr(
        decontamination, "Windows", lambda *_: pytest.fail("the benchmark was fetched")
    )
    assert (
        find_contamination(docs, items, 5, block_bytes=20).orderBy("doc_id").collect()
        == expected
    )


def test_spans_report_word_offsets_of_matches(spark):
    result_df = find_contamination(
        table(spark, [(1, "x a b c d y z c d e")]),
        table(spark, [(1, "a b c d e")], ITEMS_SCHEMA),
        3,
    )
    assert result_df.first().spans == [(1, 5), (7, 10)]


def test_prefix_is_least_frequent_shingle_in_corpus():
    windows = Windows(pa.table({"item_id": ["1"], "text": ["a b c d e f"]}), 13)
    [(_, rare_shingle)] = windows.shingles_in(windows.read(pa.array(["c d e"]))[0])
    prefixes = windows.prefixes(np.where(windows.shingles == rare_shingle, 3, 1000))
    assert (prefixes.keys.tolist(), prefixes.offsets.tolist()) == (
        rare_shingle.tolist(),
        [2],
    )


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    items = [
        (row["item_id"], row["text"])
        for row in read_sample_rows(sample_dir, "benchmark")
    ]
    expected = [
        row | compute_contamination(row["text"], items)
        for row in read_sample_rows(sample_dir, "documents")
    ]
    for row in expected:
        row["n_items"] = len(row["item_ids"])
        row["items_sha256"] = hashlib.sha256(
            ",".join(row["item_ids"]).encode()
        ).hexdigest()
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_same_rows(collect_rows(result_df), expected, result_df.columns)
    assert any(row["contaminated"] for row in expected)
