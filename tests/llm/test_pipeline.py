from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from slotwright.llm import joins
from slotwright.llm.joins import document_key, join_skewed_groups, anti_join
from slotwright.storage.scratch import materialize
from tests.helpers import changed_settings, collect_rows
from tests.llm.brute_force import pack_token_ids, token_ids
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    table,
    add_conflicting_columns,
)

CLEAN_ROWS = [
    (n, generate_text(n, 120, lang), lang, f"host{n % 5}")
    for n, lang in enumerate(["ka", "sch"] * 60)
]
# Synthetic documents, keyed by the stage expected to drop them.
BAD_ROWS_BY_STAGE = {
    "quality_rules": [
        (200, "too short", "ka", "host0"),
        (201, "ka ki ku " * 40, "ka", "host1"),
    ],
    "language_id": [(202, generate_text(202, 120, "el"), None, "host2")],
    "simhash_near_dedup": [
        (203, CLEAN_ROWS[4][1], "ka", "host3"),
        (204, CLEAN_ROWS[6][1].title(), "ka", "host4"),
    ],
    "benchmark_decontamination": [
        (205, f"{generate_text(205, 100)} {generate_text(999, 30)}", "ka", "host0")
    ],
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    table(spark, [*CLEAN_ROWS, *sum(BAD_ROWS_BY_STAGE.values(), [])]).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    table(
        spark, [(1, generate_text(999, 30))], "item_id long, text string"
    ).write.parquet(f"{corpus_dir}/benchmark.parquet")
    return corpus_dir


def test_each_filter_drops_exactly_the_expected_rows(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, data_dir))
        assert filtered_df.schema == docs.schema
        assert sorted(filtered_df.collect() + BAD_ROWS_BY_STAGE[name]) == sorted(
            docs.collect()
        )
        docs = filtered_df


def test_documents_with_duplicate_or_null_ids_are_filtered_independently(
    spark, data_dir
):
    rows = [
        (7 if doc_id % 2 else None, *rest)
        for doc_id, *rest in [*CLEAN_ROWS, *sum(BAD_ROWS_BY_STAGE.values(), [])]
    ]
    docs = table(spark, rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    assert sorted(row.text.lower() for row in docs.collect()) == sorted(
        row[1] for row in CLEAN_ROWS
    )


@pytest.mark.parametrize("limit", [0, joins.MAX_BROADCAST_BYTES])
def test_anti_join_drops_same_rows_with_broadcast_or_shuffle(spark, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    expected = [(None, "b"), (None, "b"), ("x", "b"), ("y", "a"), ("y", None)]
    excluded_rows = [(None, "a"), (None, None), ("x", "a"), ("x", "a")]
    docs, excluded_df = (
        table(spark, rows, "doc_id string, text string")
        for rows in (expected + excluded_rows, excluded_rows)
    )
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert Counter(
            anti_join(
                docs, excluded_df.select(document_key()), document_key()
            ).collect()
        ) == Counter(expected)


def test_pipeline_packs_exactly_the_clean_documents(spark, data_dir):
    packed = {}
    for segment in collect_rows(corpus_pipeline.run(spark, data_dir).orderBy("start")):
        packed[segment["doc_id"]] = (
            packed.get(segment["doc_id"], b"") + segment["token_ids"]
        )
    assert packed == {
        row[0]: pack_token_ids([*token_ids(row[1], "word_bpe_49k.json"), 1])
        for row in CLEAN_ROWS
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, data_dir, name, stage
):
    assert stage(spark, table(spark, []), data_dir).isEmpty()
    conflicting_columns = "kept host rejected score fingerprint component_id leads rows contaminated n_words start"
    docs = add_conflicting_columns(
        table(spark, make_edge_case_rows(30_000)), conflicting_columns
    )
    result_df = stage(spark, docs, data_dir)
    rows = result_df.collect()
    assert {77, 103, None} <= {row.doc_id for row in rows}
    if name in BAD_ROWS_BY_STAGE:
        assert result_df.columns == docs.columns
        assert Counter(rows) <= Counter(docs.collect())


def test_skewed_join_keeps_hot_key_spread_across_partitions(spark):
    skewed_df = spark.range(9000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS host"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with changed_settings(spark, settings):
        joined_df = join_skewed_groups(
            skewed_df, skewed_df.groupBy("host").count(), "host", "count"
        )
        actual = collect_rows(joined_df.selectExpr("*", "spark_partition_id() AS task"))
    assert sorted((row["id"], row["count"]) for row in actual) == [
        (n, 1 if n % 3 else 3000) for n in range(9000)
    ]
    assert len({row["task"] for row in actual if row["host"] == 0}) == 6
