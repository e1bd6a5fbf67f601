"""Tests for writing and reading WARC archives. All pages and corrupt records are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from datetime import datetime, timezone

import pytest
from pyspark.errors import PythonException

from slotwright.llm import joins, queries, warc_format
from slotwright.llm.warc import WarcLayout, list_pages, read_warc, write_warc
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
    "status",
]
NOON = datetime(2025, 3, 12, 12, tzinfo=timezone.utc)


def expected_listing(pages: list[tuple], min_revisit_bytes: int = 0) -> list[dict]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    latest_ids = {
        payloads[page_id]: page_id
        for page_id in sorted(payloads, key=lambda x: (x is not None, x))
    }
    revisit_targets = {
        page_id: latest_ids[payload]
        for page_id, payload in payloads.items()
        if latest_ids[payload] != page_id and len(payload) >= min_revisit_bytes
    }
    return [
        {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "revisit" if page_id in revisit_targets else "response",
            "refers_to": revisit_targets.get(page_id),
            "status": "ok",
        }
        for page_id, payload in payloads.items()
    ]


def serialise_records(name: str, block: bytes, **extra_headers: str) -> list[bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "WARC-Date": "2025",
        "WARC-Target-URI": "u",
    }
    return list(
        warc_format.serialise(
            {**headers, "Content-Type": "application/http", **extra_headers}, block, 100
        )
    )


@pytest.mark.parametrize(
    ("layout", "broadcast"),
    [(WarcLayout(), 10**6), (WarcLayout(64, 7, min_revisit_bytes=1), 0)],
)
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, layout, broadcast):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000, "ru"),
        "0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ]
    pages = [
        (page_id, "http://a.example/ä b\r\nPage-ID: 9", text)
        for page_id, text in enumerate(texts)
    ]
    pages += [
        *[(100 + i, None, "copy") for i in range(150)],
        (None, "u", "copy"),
        pages[3],
        pages[-2],
    ]
    output_dir = f"{tmp_path}/web ärchives"
    write_warc(
        add_conflicting_columns(
            table(spark, pages, PAGES_SCHEMA), "payload digest record_id response"
        ),
        output_dir,
        NOON,
        layout,
    )

    records_df = read_warc(spark, output_dir)
    assert_same_rows(
        collect_rows(list_pages(records_df)),
        expected_listing(pages, layout.min_revisit_bytes),
        COLUMNS,
    )
    responses = collect_rows(records_df.filter("record_type = 'response'"))
    assert {row["payload"].decode() for row in responses} == {
        html or "" for _, _, html in pages
    }
    assert max(row["n_segments"] for row in responses) > 5


def test_reassembles_and_validates_segments_across_files(spark, tmp_path):
    payload = random.Random(0).randbytes(1500)
    block = warc_format.build_chunked_response(payload, 64)
    names = ["whole", "no first", "no middle", "no last", "too short", "two versions"]
    complete, missing_first, missing_middle, missing_last, too_short, conflicting = (
        serialise_records(name, block) for name in names
    )
    raw_records = [
        *[*complete, complete[2]],
        *missing_first[1:],
        *missing_middle[:3] + missing_middle[4:],
        *missing_last[:-1],
        *[
            record.replace(b"Total-Length: ", b"Total-Length: 1")
            for record in too_short
        ],
        *[*conflicting, serialise_records("two versions", block[::-1])[1]],
        *serialise_records("cut", block[:-9]),
        *serialise_records(
            "changed", block, **{"WARC-Payload-Digest": f"sha1:{'A' * 32}"}
        ),
        *serialise_records(
            "orphan", b"", **{"WARC-Type": "revisit", "WARC-Refers-To": "gone"}
        ),
    ]
    random.Random(1).shuffle(raw_records)
    (tmp_path / "a.warc").write_bytes(b"".join(raw_records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(map(gzip.compress, raw_records[1::2]))
    )

    records_df = read_warc(spark, str(tmp_path))
    assert [row["payload"] for row in collect_rows(records_df) if row["payload"]] == [
        payload
    ]
    assert dict(list_pages(records_df).select("record_id", "status").collect()) == {
        "whole": "ok",
        **dict.fromkeys(["no first", "no middle", "no last"], "missing_segment"),
        "too short": "wrong_length",
        "two versions": "conflicting_segments",
        "cut": "bad_framing",
        "changed": "wrong_digest",
        "orphan": "missing_response",
    }


@pytest.mark.parametrize(
    ("body", "payload"),
    [
        (
            b"2;name=value\r\nab\r\nA \r\n0123\r\n6789\r\n000\r\nTrailer: x\r\n\r\n",
            b"ab0123\r\n6789",
        ),
        (b"1\na\n0\n\n", b"a"),
        (b"ffffffffffffffff\r\nab\r\n0\r\n\r\n", None),
        (b"2\r\nab\r\n", None),
        (b"zz\r\n", None),
    ],
)
def test_chunked_framing(body, payload):
    assert (
        warc_format.extract_response_payload(
            b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n" + body
        )
        == payload
    )
    assert (
        warc_format.extract_response_payload(b"HTTP/1.1 200 OK\r\n\r\n" + body) == body
    )


def test_truncated_file_raises_error(spark, tmp_path):
    (tmp_path / "a.warc").write_bytes(serialise_records("cut", b"x" * 50)[0][:-20])
    with pytest.raises(PythonException, match="cut short"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_round_trips(spark, tmp_path):
    write_warc(table(spark, [], PAGES_SCHEMA), str(tmp_path), NOON)
    assert list_pages(read_warc(spark, str(tmp_path))).isEmpty()


def test_archived_pages_match_reference_on_sample_data(spark, sample_dir):
    pages = [tuple(row.values()) for row in read_sample_rows(sample_dir, "pages")]
    assert_same_rows(
        collect_rows(queries.archived_pages(spark, sample_dir)),
        expected_listing(pages),
        COLUMNS,
    )
