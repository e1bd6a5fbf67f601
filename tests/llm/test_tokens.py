"""Tokenizing, the Simple-8b code, token files and packing."""

from __future__ import annotations

import json
import random
import zlib
from collections import Counter
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from slotwright.errors import InputError
from slotwright.llm import queries, simple8b, tokenizing
from slotwright.llm.packing import pack_documents, explode_sequences
from slotwright.llm.simple8b import Simple8b
from slotwright.llm.token_files import Shard, read_token_files, write_token_files
from slotwright.llm.tokenizing import Encoder, read_tokenizer
from tests.helpers import assert_same_rows, changed_settings, collect_rows
from tests.llm.brute_force import pack_token_ids, token_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = [
    *"   \n\t\r'.!<aBé1中Σİ😀\xa0\u2003\u3000\x85\x1c\0\u0301\u0338",
    "'s",
    "ll",
    "<|endoftext|>",
]


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, bounds = encoder.encode(pa.array(texts))
    return [ids[start:end].tolist() for start, end in pairwise(bounds)]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_remembered_chunks_give_the_ids_of_the_uncut_text(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_CHUNKS", 300)
    encoder = Encoder(read_tokenizer(name))
    rng = random.Random(0)
    assert encoder.cuts_texts
    for seed in range(4):
        texts = [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
            for _ in range(4000)
        ]
        texts += [
            *EDGE_CASE_TEXTS[1:],
            generate_text(seed, 3000, "sch"),
            generate_text(seed, 300, "ru"),
        ]
        assert encode_texts(encoder, texts) == [token_ids(text, name) for text in texts]


def test_a_tokenizer_that_splits_otherwise_gets_whole_texts():
    definition = json.dumps(
        json.loads(read_tokenizer(BYTES))
        | {"normalizer": {"type": "Prepend", "prepend": "x"}}
    )
    assert encode_texts(Encoder(definition), ["a b c"]) == [
        Tokenizer.from_str(definition).encode("a b c").ids
    ]


def test_words_are_laid_out_as_simple_8b():
    values = np.array([0] * 240 + [1] * 60 + [5, 6, 2**19] + [2**32 - 1], np.uint32)
    words, bounds = simple8b.pack(values, np.array([0, len(values)]))
    assert words.tolist() == [
        0,
        2 << 60 | 2**60 - 1,
        13 << 60 | 2**59 | 6 << 20 | 5,
        15 << 60 | 2**32 - 1,
    ]
    assert bounds.tolist() == [0, 4]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 300))),
    st.integers(1, 700),
    st.integers(1, 32),
)
def test_any_ids_come_back_from_all_blocks_and_from_the_last_alone(
    stretches, block_ids, escape_bits
):
    rng = random.Random(0)
    code = Simple8b(block_ids, escape_bits)
    ids = [
        rng.choice([2**bits - 1, rng.getrandbits(bits)])
        for bits, size in stretches
        for _ in range(size)
    ]
    words, bounds = code.encode(np.array(ids, np.uint32))
    assert code.decode(words, bounds, len(ids)).tolist() == ids
    if last := ids[(len(bounds) - 2) * block_ids :]:
        assert (
            code.decode(
                words[bounds[-2] :], bounds[-2:] - bounds[-2], len(last)
            ).tolist()
            == last
        )


def test_odd_rows_come_back_from_token_files_in_order(spark, tmp_path):
    rows = make_edge_case_rows()
    folder = tmp_path / "token files"
    docs = add_conflicting_columns(table(spark, rows), "start n_tokens name")
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(docs, str(folder), read_tokenizer(BYTES), 7)
    rows.sort(key=lambda row: (row[0] is not None, row[0], row[1] or ""))
    ids = [[*token_ids(row[1], BYTES), 7] for row in rows]
    expected = [
        {
            "doc_id": row[0],
            "start": start,
            "n_tokens": len(own),
            "token_ids": pack_token_ids(own),
        }
        for row, own, start in zip(rows, ids, accumulate(map(len, ids), initial=0))
    ]
    # As if an executor had been lost in mid-write.
    (folder / ".part-00000000.s8b-unfinished").write_bytes(b"half")
    assert_same_rows(collect_rows(read_token_files(spark, str(folder))), expected)

    shards = sorted(folder.glob("part-*"))
    assert len(shards) > 1 and sum(
        shard.stat().st_size for shard in shards
    ) < 2.2 * sum(map(len, ids))
    assert Shard(pa.OSFile(str(shards[0]))).ids(5, 60).tolist() == ids[0][5:60]
    with pytest.raises(InputError):
        Shard(pa.BufferReader(shards[0].read_bytes()[:-1]))


def test_full_shards_are_closed_and_rows_without_an_id_spread_over_tasks(
    spark, tmp_path
):
    texts = sorted(generate_text(number, 20) for number in range(200))
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
    }
    with changed_settings(spark, settings):
        docs = table(spark, [(None, text) for text in texts])
        write_token_files(docs, str(tmp_path), read_tokenizer(BYTES), 0, shard_ids=500)
    shards_by_task = Counter(
        shard.name.split("-")[1] for shard in tmp_path.glob("part-*")
    )
    assert len(shards_by_task) > 1 and max(shards_by_task.values()) > 1
    found = sorted(
        collect_rows(read_token_files(spark, str(tmp_path))),
        key=lambda row: row["start"],
    )
    assert [row["token_ids"] for row in found] == [
        pack_token_ids([*token_ids(text, BYTES), 0]) for text in texts
    ]
    assert [row["start"] for row in found] == list(
        accumulate((row["n_tokens"] for row in found[:-1]), initial=0)
    )


def test_token_folders_are_read_only_when_finished_and_never_overwritten(
    spark, tmp_path
):
    with pytest.raises(InputError):
        read_token_files(spark, str(tmp_path))
    write_token_files(table(spark, []), str(tmp_path), read_tokenizer(BYTES), 0)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(table(spark, []), str(tmp_path), read_tokenizer(BYTES), 0)


def test_the_index_of_the_sample(spark, sample_dir):
    ids = {
        row["doc_id"]: [*token_ids(row["text"], BYTES), 0]
        for row in read_sample_rows(sample_dir, "documents")
    }
    starts = accumulate((len(ids[doc_id]) for doc_id in sorted(ids)), initial=0)
    expected = [
        {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids[doc_id]),
            "ids_crc32": zlib.crc32(pack_token_ids(ids[doc_id])),
        }
        for doc_id, start in zip(sorted(ids), starts)
    ]
    assert_same_rows(
        collect_rows(queries.token_file_index(spark, sample_dir)), expected
    )


@pytest.mark.parametrize(("length", "long_words"), [(2048, 200_000), (7, 50), (1, 5)])
def test_packed_sequences_hold_every_id_once_and_in_order(spark, length, long_words):
    rows = make_edge_case_rows(long_words)
    docs = add_conflicting_columns(
        table(spark, rows), "sequence_id offset start length part token_ids"
    )
    pieces = collect_rows(
        explode_sequences(
            pack_documents(docs, read_tokenizer(WORDS), 1, length)
        ).orderBy("sequence_id", "offset")
    )
    documents, position = [], 0
    for piece in pieces:
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, length)
        assert (
            piece["offset"] + piece["length"] <= length
            and len(piece["token_ids"]) == 4 * piece["length"]
        )
        position += piece["length"]
        if piece["start"] == 0:
            documents.append((piece["doc_id"], piece["doc_tokens"], bytearray()))
        doc_id, doc_tokens, ids = documents[-1]
        assert (piece["doc_id"], piece["doc_tokens"], 4 * piece["start"]) == (
            doc_id,
            doc_tokens,
            len(ids),
        )
        ids += piece["token_ids"]
    expected = [
        (row[0], len(own := [*token_ids(row[1], WORDS), 1]), pack_token_ids(own))
        for row in rows
    ]
    assert Counter(
        (doc_id, size, bytes(ids)) for doc_id, size, ids in documents
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("documents", "last"),
    [(0, None), (8, [1] * 8), (11, [1, 1, 1, *[9] * 5]), (12, [1] * 4)],
)
def test_the_last_sequence_is_padded_unless_its_length_is_a_power_of_two(
    spark, documents, last
):
    docs = table(spark, [(number, None) for number in range(documents)])
    sequences = pack_documents(
        docs, read_tokenizer(WORDS), end_id=1, length=8, pad_id=9
    ).orderBy("sequence_id")
    assert [row["token_ids"] for row in collect_rows(sequences)][-1:] == (
        [pack_token_ids(last)] if last else []
    )


def test_the_pieces_of_the_sample(spark, sample_dir):
    ids = {
        row["doc_id"]: [*token_ids(row["text"], WORDS), 1]
        for row in read_sample_rows(sample_dir, "documents")
    }
    pieces = collect_rows(queries.packed_pieces(spark, sample_dir))
    assert sum(piece["length"] for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        assert piece["ids_crc32"] == zlib.crc32(
            pack_token_ids(ids[piece["doc_id"]][piece["start"] :][: piece["length"]])
        )
