"""Pack documents into fixed-length training sequences by concatenating and splitting them.

The first pass tokenizes each partition and writes its token ids in chunks, each with its offset within the
partition. Prefix sums over the partition totals convert these to global offsets. The second pass splits each
chunk at multiples of the sequence length. Only the partial sequences at either end of a chunk are shuffled,
to be merged with fragments from other chunks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotwright.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    parent_indices,
    batch_slices,
)
from slotwright.llm.tasks import map_batches, text_or_empty
from slotwright.llm.tokenizing import ID_TYPE, encode_documents
from slotwright.storage.scratch import scratch_path

CHUNK_TOKENS = 1 << 18
CHUNK_SCHEMA = "part int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, token_ids binary"
# Each chunk is a large row, so keep row groups small and check their size after every row.
CHUNK_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}
BOUNDARY_FIELDS = ["doc_id", "start", "length", "doc_tokens", "offset"]
BOUNDARIES_TYPE = (
    f"array<struct<{', '.join(f'{name} long' for name in BOUNDARY_FIELDS)}>>"
)
FRAGMENT_SCHEMA = (
    f"sequence_id long, n_tokens long, token_ids binary, boundaries {BOUNDARIES_TYPE}"
)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per packed sequence: zero-based ``sequence_id``, ``n_tokens``, ``token_ids`` and ``boundaries``.

    ``token_ids`` holds little-endian unsigned 32-bit integers. Only the last sequence can be short; it is
    padded with ``pad_id`` unless its ``n_tokens`` is a power of two. Each boundary record describes a document
    segment: its ``start`` in the document, its ``length``, the document's token count (``doc_tokens``) and
    its ``offset`` in the sequence.

    Documents are concatenated in input order, each terminated by ``end_id``, and may span multiple sequences.
    A null or empty text yields only ``end_id``. Rows are not deduplicated, null ids are preserved, and other
    columns are ignored. Empty input produces no sequences.
    """
    if length < 1:
        raise ValueError(f"a sequence must hold at least one token, not {length}")
    chunks = _materialize_chunks(docs, tokenizer, end_id)
    # This collects one total per first-pass task, regardless of the number of documents.
    partition_totals = dict(
        sorted(chunks.groupBy("part").agg(F.sum("n_tokens")).collect())
    )
    offsets = dict(
        zip(
            partition_totals, sizes_to_offsets(list(partition_totals.values())).tolist()
        )
    )

    full_sequences = map_batches(
        chunks,
        partial(_split_into_fragments, offsets=offsets, length=length, full=True),
        FRAGMENT_SCHEMA,
    )
    fragments = map_batches(
        chunks,
        partial(_split_into_fragments, offsets=offsets, length=length, full=False),
        FRAGMENT_SCHEMA,
    )
    n_tokens = F.col("n_tokens")
    token_ids = F.col("token_ids")
    padded = F.rpad(
        token_ids,
        length * ID_TYPE.itemsize,
        F.lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
    )
    merged = _joined(fragments).withColumn(
        "token_ids", F.when(F.bit_count(n_tokens) == 1, token_ids).otherwise(padded)
    )
    return full_sequences.unionByName(merged)


def explode_sequences(sequences: DataFrame) -> DataFrame:
    """Return one row per boundary record, with its ``sequence_id``, slice of ``token_ids`` and ``ids_crc32``."""

    def with_token_ids(segment):
        token_ids = F.substring(
            "token_ids",
            segment["offset"] * ID_TYPE.itemsize + 1,
            segment["length"] * ID_TYPE.itemsize,
        )
        return segment.withField("token_ids", token_ids)

    checksum = F.crc32("token_ids").alias("ids_crc32")
    segments = sequences.select(
        "sequence_id", F.inline(F.transform("boundaries", with_token_ids))
    )
    return segments.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _materialize_chunks(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    spark = docs.sparkSession
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer)

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        batch_offset = 0
        for doc_ids, token_ids, doc_offsets in encode_documents(
            batches, tokenizer_bc.value, end_id
        ):
            doc_indices = np.array(
                [
                    0,
                    *(
                        batch_slice.stop
                        for batch_slice in batch_slices(doc_offsets, CHUNK_TOKENS)
                    ),
                ],
                np.int32,
            )
            chunk_offsets = doc_offsets[doc_indices]
            yield {
                "part": np.full(
                    len(chunk_offsets) - 1, TaskContext.get().partitionId()
                ),
                "before": batch_offset + chunk_offsets[:-1],
                "n_tokens": np.diff(chunk_offsets),
                "doc_ids": pa.ListArray.from_arrays(doc_indices, doc_ids),
                "lengths": pa.ListArray.from_arrays(doc_indices, np.diff(doc_offsets)),
                "token_ids": to_binary_array(
                    token_ids.astype(ID_TYPE, copy=False), chunk_offsets
                ),
            }
            batch_offset += len(token_ids)

    path = scratch_path(spark, "strips")
    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    map_batches(texts, build_chunks, CHUNK_SCHEMA).write.options(
        **CHUNK_WRITE_OPTIONS
    ).parquet(path)
    return spark.read.schema(CHUNK_SCHEMA).parquet(path)


def _split_into_fragments(
    batches: Iterator[pa.RecordBatch], offsets: dict[int, int], length: int, full: bool
) -> Iterator[dict]:
    """Split chunks at sequence boundaries. Yield the full sequences if ``full``, otherwise the partial ones."""
    for batch in batches:
        for chunk in batch.to_struct_array():
            chunk_start = offsets[chunk["part"].as_py()] + chunk["before"].as_py()
            doc_lengths = chunk["lengths"].values.to_numpy()
            doc_offsets = chunk_start + sizes_to_offsets(doc_lengths)
            fragment_offsets = np.union1d(
                doc_offsets[[0, -1]],
                np.arange(chunk_start + -chunk_start % length, doc_offsets[-1], length),
            )
            segment_offsets = np.union1d(doc_offsets, fragment_offsets)
            starts = segment_offsets[:-1]
            doc_indices = parent_indices(doc_offsets, starts)
            doc_ids = chunk["doc_ids"].values.take(doc_indices)
            boundaries = pa.StructArray.from_arrays(
                [
                    doc_ids,
                    starts - doc_offsets[doc_indices],
                    np.diff(segment_offsets),
                    doc_lengths[doc_indices],
                    starts % length,
                ],
                BOUNDARY_FIELDS,
            )
            token_ids = np.frombuffer(chunk["token_ids"].as_buffer(), ID_TYPE)
            selected = np.flatnonzero((np.diff(fragment_offsets) == length) == full)
            yield {
                "sequence_id": fragment_offsets[selected] // length,
                "n_tokens": np.diff(fragment_offsets)[selected],
                "token_ids": to_binary_array(
                    token_ids, fragment_offsets - chunk_start
                ).take(selected),
                "boundaries": pa.ListArray.from_arrays(
                    np.searchsorted(segment_offsets, fragment_offsets), boundaries
                ).take(selected),
            }


def _joined(fragments: DataFrame) -> DataFrame:
    """Concatenate each sequence's fragments in offset order. Group size is bounded by the sequence length."""
    fragment = F.struct(F.col("boundaries")[0]["offset"], "token_ids", "boundaries")
    return (
        fragments.groupBy("sequence_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sort_array(F.collect_list(fragment)).alias("fragments"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.aggregate(
                "fragments.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.flatten("fragments.boundaries").alias("boundaries"),
        )
    )
