"""Write and read WARC archives, using revisit records for duplicate payloads and segments for large ones.

Each task streams its own files. Unsegmented records are decoded by the task that reads them. Only segments are
shuffled: they are grouped by origin record id, sorted and validated before decoding, so they can be spread
across files in any order.
"""

from __future__ import annotations

import base64
import gzip
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.llm import task_files, warc_format
from slotwright.llm.arrays import text_batch_slices
from slotwright.llm.joins import join_skewed_groups, anti_join
from slotwright.llm.tasks import TEXT_BATCH_BYTES, map_batches
from slotwright.scale.joins import join_lookup
from slotwright.storage import files
from slotwright.storage.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"
URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="

HEADER_SCHEMA = "record_id string, record_type string, page_id long, url string, refers_to_id string, payload_digest string"
SEGMENT_SCHEMA = f"head struct<{HEADER_SCHEMA}, is_http boolean>, origin_id string, number long, total_length long, block binary"
RECORD_SCHEMA = f"{HEADER_SCHEMA}, n_segments long, status string, payload binary"


@dataclass(frozen=True)
class WarcLayout:
    """Options for writing WARC archives.

    Attributes:
        segment_bytes: Maximum block size per record. Larger blocks are split into continuation records.
        chunk_bytes: Chunk size for the payload's HTTP chunked transfer encoding.
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller payloads are always written in full.
        compression_level: Compression level of each record's gzip member.
    """

    segment_bytes: int = 32 << 10
    chunk_bytes: int = 8 << 10
    min_revisit_bytes: int = 0
    compression_level: int = 1


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    layout: WarcLayout = WarcLayout(),
) -> None:
    """Write one record per page to a new directory, with the UTF-8 encoded ``html`` as the payload.

    Among pages with identical payloads, the largest ``page_id`` (then ``url``) becomes the response and the rest
    become revisits. Null HTML is written as empty, large pages are segmented, and a null url is written as
    ``about:blank``. A null id is omitted from the headers and sorts lowest. Duplicate rows are each written
    with the same record id. Other columns are ignored, and empty input produces no archive files.
    """
    spark = pages.sparkSession
    target = task_files.create_output_folder(spark, output_dir)
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload")
    records = (
        pages.select(
            F.col("page_id").cast("long"),
            F.coalesce("url", F.lit(NO_URL)).alias("url"),
            payload,
        )
        .withColumn("digest", F.unhex(F.sha1("payload")))
        .withColumn("record_id", _record_id())
    )
    revisits = _find_revisits(
        records.filter(F.length("payload") >= layout.min_revisit_bytes).drop("payload")
    )
    responses = (
        records
        if revisits.isEmpty()
        else anti_join(records, revisits.select("record_id"), F.col("record_id"))
    )
    date = f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        rows = _batches_to_rows(batches, "payload")
        if first_row := next(rows, None):
            filename = task_files.part_name(".warc.gz")
            with task_files.creating(target, filename) as stream:
                for row in chain([first_row], rows):
                    for record in _serialise_row(row, date, layout):
                        stream.write(
                            gzip.compress(record, layout.compression_level, mtime=0)
                        )
            yield {"name": [filename]}

    map_batches(
        responses.unionByName(revisits, allowMissingColumns=True),
        write_partition,
        "name string",
    ).collect()
    files.write_text(spark, f"{output_dir}/_SUCCESS", "")


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's ``.warc`` and ``.warc.gz`` files into one row per record, reassembling segments.

    ``payload`` is the dechunked body of an HTTP message, or the raw block for other records. It is null for
    revisits and when ``status`` is not ``ok``. The error statuses are ``missing_segment``, ``wrong_length``,
    ``conflicting_segments``, ``bad_framing`` and ``wrong_digest``. Identical segments are deduplicated.
    An invalid or truncated archive fails the job.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    paths = reader.load(input_dir).select("path")

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        records = (
            record for record in _read_segments(batches) if record["number"] is None
        )
        return _rows_to_batches(
            (_decode_record(record["head"], record["block"]) for record in records),
            "payload",
        )

    def read_segmented(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return _rows_to_batches(
            (
                record
                for record in _read_segments(batches)
                if record["number"] is not None
            ),
            "block",
        )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        return _rows_to_batches(
            (_decode_record(**row) for row in _batches_to_rows(batches, "block")),
            "payload",
        )

    reassembled = map_batches(
        reassemble(map_batches(paths, read_segmented, SEGMENT_SCHEMA)),
        decode,
        RECORD_SCHEMA,
    )
    return map_batches(paths, read_unsegmented, RECORD_SCHEMA).unionByName(reassembled)


def reassemble(segments: DataFrame) -> DataFrame:
    """Merge segments into one row per origin: the first ``head``, concatenated ``block``, ``n_segments`` and ``status``.

    Each group holds a single record, so its size is bounded by that of the output row.
    """
    parts = F.col("parts")
    segment_numbers = F.col("parts.number")
    expected_length = F.element_at(parts, -1)["total_length"]
    actual_length = F.aggregate(
        parts, F.lit(0).cast("long"), lambda acc, part: acc + F.length(part["block"])
    )
    status = (
        F.when(
            F.size(F.array_distinct(segment_numbers)) < F.size(parts),
            "conflicting_segments",
        )
        .when(
            (segment_numbers[0] != 1)
            | (F.array_max(segment_numbers) != F.size(parts))
            | expected_length.isNull(),
            "missing_segment",
        )
        .when(actual_length != expected_length, "wrong_length")
        .otherwise("ok")
    )
    # Only string arrays can be concatenated in one step. The casts preserve the underlying bytes.
    block = F.concat_ws("", F.col("parts.block").cast("array<string>")).cast("binary")
    return (
        segments.groupBy("origin_id")
        .agg(
            F.sort_array(
                F.collect_set(F.struct("number", "total_length", "head", "block"))
            ).alias("parts")
        )
        .withColumns(
            {
                "head": parts[0]["head"],
                "block": block,
                "n_segments": F.size(parts),
                "status": status,
            }
        )
        .drop("origin_id", "parts")
    )


def list_pages(records: DataFrame) -> DataFrame:
    """Return one row per distinct response or revisit, with the size and digest of the full payload.

    A revisit inherits both from the response it references, and ``refers_to`` holds that response's ``page_id``.
    If the response is missing, the status is ``missing_response``. A record without its first segment is listed
    as a ``continuation``.
    """
    is_revisit = F.col("record_type") == "revisit"
    pages = records.filter(
        F.col("record_type").isin("response", "revisit", "continuation")
    )
    metadata = pages.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
        "payload"
    )
    deduplicated = materialize(metadata.distinct())
    responses = deduplicated.filter(~is_revisit)
    inherited_cols = ["payload_bytes", "payload_digest", "status"]
    originals = responses.select("record_id", "page_id", *inherited_cols).toDF(
        "refers_to_id", "refers_to", *inherited_cols
    )
    revisits = join_lookup(
        deduplicated.filter(is_revisit).drop(*inherited_cols),
        originals,
        ["refers_to_id"],
    )
    return responses.unionByName(
        revisits.fillna({"status": "missing_response"}), allowMissingColumns=True
    )


def _record_id() -> Column:
    """Build a deterministic, name-based UUID, so that a retried task writes the same records."""
    name_hash = F.md5(
        F.concat_ws(
            " ",
            F.hex("digest"),
            F.coalesce(F.col("page_id").cast("string"), F.lit("")),
            "url",
        )
    )
    return F.regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(metadata: DataFrame) -> DataFrame:
    metadata = materialize(metadata)
    response = F.max(F.struct("page_id", "url", "record_id")).alias("response")
    duplicate_digests = materialize(
        metadata.groupBy("digest")
        .agg(response, F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    pages = join_skewed_groups(metadata, duplicate_digests, "digest", "pages")
    return materialize(
        pages.filter(F.col("record_id") != F.col("response.record_id")).drop("pages")
    )


def _serialise_row(row: dict, date: str, layout: WarcLayout) -> Iterator[bytes]:
    response = row["response"]
    headers = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["url"], URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['digest']).decode()}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http;msgtype=response",
    }
    if not response:
        block = warc_format.build_chunked_response(row["payload"], layout.chunk_bytes)
        return warc_format.serialise(headers, block, layout.segment_bytes)
    headers |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": response["record_id"],
        "WARC-Refers-To-Target-URI": quote(response["url"], URL_PUNCTUATION),
        "WARC-Refers-To-Date": date,
    }
    return warc_format.serialise(headers, warc_format.HTTP_HEAD, layout.segment_bytes)


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with task_files.open_stream(quote(path, "/:@")) as stream:
            for headers, block in warc_format.parse(
                io.BufferedReader(stream, task_files.BUFFER_BYTES), path
            ):
                origin_id = headers.get("warc-segment-origin-id") or headers.get(
                    "warc-record-id"
                )
                algorithm, _, digest = headers.get("warc-payload-digest", "").partition(
                    ":"
                )
                head = {
                    "record_id": origin_id,
                    "record_type": headers.get("warc-type"),
                    "page_id": _parse_int(headers.get("page-id", "")),
                    "url": headers.get("warc-target-uri"),
                    "refers_to_id": headers.get("warc-refers-to"),
                    "payload_digest": (
                        digest.upper()
                        if algorithm.lower() == "sha1" and len(digest) == 32
                        else None
                    ),
                    "is_http": headers.get("content-type", "").startswith(
                        "application/http"
                    ),
                }
                yield {
                    "head": head,
                    "origin_id": origin_id,
                    "number": _parse_int(headers.get("warc-segment-number", "")),
                    "total_length": _parse_int(
                        headers.get("warc-segment-total-length", "")
                    ),
                    "block": block,
                }


def _decode_record(
    head: dict, block: bytes, n_segments: int = 1, status: str = "ok"
) -> dict:
    record = {**head, "n_segments": n_segments, "status": status, "payload": None}
    if status != "ok" or head["record_type"] == "revisit":
        return record
    payload = warc_format.extract_response_payload(block) if head["is_http"] else block
    if payload is None:
        return record | {"status": "bad_framing"}
    digest = warc_format.compute_digest(payload)
    if head["payload_digest"] not in (None, digest):
        return record | {"status": "wrong_digest"}
    return record | {"payload": payload, "payload_digest": digest}


def _parse_int(text: str) -> int | None:
    return int(text) if text.removeprefix("-").isdecimal() else None


def _batches_to_rows(
    batches: Iterator[pa.RecordBatch], payload_col: str
) -> Iterator[dict]:
    for batch in batches:
        for span in text_batch_slices(batch[payload_col], TEXT_BATCH_BYTES):
            yield from batch[span].to_pylist()


def _rows_to_batches(rows: Iterable[dict], payload_col: str) -> Iterator[dict]:
    """Group rows into size-bounded columnar batches; ``payload_col`` names the one large column."""
    buffer, buffer_bytes = [], 0
    for row in chain(rows, [None]):
        if buffer and (
            row is None or buffer_bytes >= TEXT_BATCH_BYTES or len(buffer) >= 4096
        ):
            yield {
                name: [buffered_row[name] for buffered_row in buffer]
                for name in buffer[0]
            }
            buffer, buffer_bytes = [], 0
        if row:
            buffer.append(row)
            buffer_bytes += len(row[payload_col] or b"")
