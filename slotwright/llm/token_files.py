"""Read and write a tokenized corpus as Simple-8b files, sorted by ascending ``doc_id``.

The output folder contains size-bounded shards and a ``manifest.json``, written once all shards are complete,
that lists them in order with their token counts. All numbers in a shard are little-endian:

    words        uint64  the encoded token ids of all documents, concatenated
    blocks       int64   the word offset of each block, plus the end offset of the last
    documents    int64   the token offset of each document, plus the end offset of the last
    doc_ids      int64   one per document
    has_id       uint8   one per document, 0 for a null id
    trailer      the word, block and document counts, the two codec parameters, and the magic bytes
"""

from __future__ import annotations

import json
import struct
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotwright.errors import InputError
from slotwright.llm import task_files
from slotwright.llm.arrays import to_binary_array, sizes_to_offsets, batch_slices
from slotwright.llm.simple8b import WORD_TYPE, Simple8b
from slotwright.llm.tasks import map_batches, text_or_empty
from slotwright.llm.tokenizing import ID_TYPE, EncodedBatch, encode_documents
from slotwright.storage import files

MAGIC = b"S8BTOK01"
TRAILER = struct.Struct("<3Q2I8s")
INDEX_TYPE = np.dtype("<i8")
MANIFEST = "manifest.json"
READ_IDS = 1 << 19
# A task rolls over to a new shard after this many tokens or documents to bound its in-memory index.
SHARD_IDS = 1 << 28
SHARD_DOCUMENTS = 1 << 22
# Length of the text prefix in the range partitioning key, which spreads skewed or null ids across tasks.
RANGE_CHARACTERS = 64


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int,
    codec: Simple8b = Simple8b(),
    shard_ids: int = SHARD_IDS,
) -> None:
    """Tokenize each full text with the ``tokenizer`` definition, append ``end_id``, and write to a new folder.

    Null or empty text produces only ``end_id``. All rows are written, including duplicates, sorted by id
    (nulls first) and then by text. Other columns are ignored. Empty input produces a manifest with no
    shards. Shards roll over at a document boundary soon after reaching ``shard_ids`` tokens.
    """
    spark = docs.sparkSession
    output_uri = task_files.create_output_folder(spark, folder)
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        encoded_batches = encode_documents(batches, broadcast_tokenizer.value, end_id)
        for shard_index, first_batch in enumerate(encoded_batches):
            name = task_files.part_name(f"-{shard_index:06d}.s8b")
            with task_files.creating(output_uri, name) as stream:
                n_tokens = write_shard(
                    stream,
                    _take_shard_batches(
                        chain([first_batch], encoded_batches), shard_ids
                    ),
                    codec,
                )
            yield {"name": [name], "n_tokens": [n_tokens]}

    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    partitioned_df = texts_df.repartitionByRange(
        "doc_id", F.substring("text", 1, RANGE_CHARACTERS)
    )
    shards = map_batches(
        partitioned_df.sortWithinPartitions("doc_id", "text"),
        write_partition,
        "name string, n_tokens long",
    ).collect()
    manifest = {
        "end_id": end_id,
        "shards": [shard.asDict() for shard in sorted(shards)],
    }
    files.write_text(spark, f"{folder}/.{MANIFEST}", json.dumps(manifest))
    files.rename(spark, f"{folder}/.{MANIFEST}", f"{folder}/{MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids`` for each document.

    ``token_ids`` holds little-endian unsigned 32-bit integers. Each shard is decoded in a separate task.
    """
    if not files.exists(spark, f"{folder}/{MANIFEST}"):
        raise InputError(f"{folder} holds no finished token files")
    shards = json.loads(files.read_text(spark, f"{folder}/{MANIFEST}"))["shards"]
    input_uri = task_files.folder_uri(spark, folder)
    shard_offsets = sizes_to_offsets([shard["n_tokens"] for shard in shards])

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for shard_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            with task_files.open_file(
                f"{input_uri}/{shards[shard_index]['name']}"
            ) as file:
                shard = Shard(file)
                for batch_slice in batch_slices(shard.bounds, READ_IDS):
                    offsets = shard.bounds[batch_slice.start : batch_slice.stop + 1]
                    yield {
                        "doc_id": shard.doc_ids[batch_slice],
                        "start": shard_offsets[shard_index] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": to_binary_array(
                            shard.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                        ),
                    }

    shard_indices_df = spark.range(len(shards), numPartitions=max(1, len(shards)))
    return map_batches(
        shard_indices_df,
        read_partition,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )


def write_shard(
    stream: pa.NativeFile, encoded_batches: Iterable[EncodedBatch], codec: Simple8b
) -> int:
    """Stream batches of encoded documents to a shard and return the number of tokens written."""
    block_word_counts = []
    doc_lengths = []
    doc_id_chunks = []

    def write_blocks(token_ids: np.ndarray) -> None:
        words, word_offsets = codec.encode(token_ids)
        stream.write(words)
        block_word_counts.append(np.diff(word_offsets))

    buffer = np.zeros(0, ID_TYPE)
    for batch_doc_ids, token_ids, offsets in encoded_batches:
        # Copy the ids, since a slice would keep its whole batch, including the texts, in memory.
        doc_id_chunks.append(pa.concat_arrays([batch_doc_ids]))
        doc_lengths.append(np.diff(offsets))
        buffer = np.concatenate([buffer, token_ids])
        full_blocks, buffer = np.split(
            buffer, [len(buffer) - len(buffer) % codec.block_ids]
        )
        write_blocks(full_blocks)
    write_blocks(buffer)

    block_offsets = sizes_to_offsets(np.concatenate(block_word_counts))
    doc_offsets = sizes_to_offsets(np.concatenate(doc_lengths))
    doc_ids = pa.concat_arrays(doc_id_chunks)
    stream.write(
        np.concatenate(
            [block_offsets, doc_offsets, doc_ids.fill_null(0).to_numpy()]
        ).astype(INDEX_TYPE)
    )
    stream.write(doc_ids.is_valid().cast(pa.uint8()).to_numpy())
    stream.write(
        TRAILER.pack(
            block_offsets[-1],
            len(block_offsets) - 1,
            len(doc_ids),
            codec.block_ids,
            codec.escape_bits,
            MAGIC,
        )
    )
    return int(doc_offsets[-1])


def _take_shard_batches(
    encoded_batches: Iterable[EncodedBatch], shard_ids: int
) -> Iterator[EncodedBatch]:
    n_tokens = n_documents = 0
    for batch in encoded_batches:
        yield batch
        n_tokens = n_tokens + len(batch.ids)
        n_documents = n_documents + len(batch.doc_ids)
        if n_tokens >= shard_ids or n_documents >= SHARD_DOCUMENTS:
            return


class Shard:
    """Random-access reader for one token file. ``bounds`` holds the token offsets of the documents in ``doc_ids``."""

    def __init__(self, file: pa.NativeFile) -> None:
        trailer = file.read_at(TRAILER.size, max(0, file.size() - TRAILER.size))
        if len(trailer) < TRAILER.size or not trailer.endswith(MAGIC):
            raise InputError("not a token file, or cut short")
        n_words, n_blocks, n_docs, block_size, escape_bits, _ = TRAILER.unpack(trailer)
        footer = file.read_at(
            file.size() - n_words * WORD_TYPE.itemsize, n_words * WORD_TYPE.itemsize
        )
        index = np.frombuffer(footer, INDEX_TYPE, n_blocks + 2 * n_docs + 2)
        self._blocks, self.bounds, doc_ids = np.split(
            index, [n_blocks + 1, n_blocks + n_docs + 2]
        )
        self.doc_ids = pa.array(
            doc_ids, mask=np.frombuffer(footer, np.uint8, n_docs, index.nbytes) == 0
        )
        self._file = file
        self._code = Simple8b(block_size, escape_bits)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids at offsets ``[start, end)``, reading only the blocks that contain them."""
        block_size = self._code.block_ids
        start_block = start // block_size
        end_block = -(-end // block_size)
        offsets = self._blocks[start_block : end_block + 1]
        data = self._file.read_at(
            (offsets[-1] - offsets[0]) * WORD_TYPE.itemsize,
            offsets[0] * WORD_TYPE.itemsize,
        )
        n_tokens = (
            min(end_block * block_size, self.bounds[-1]) - start_block * block_size
        )
        token_ids = self._code.decode(
            np.frombuffer(data, WORD_TYPE), offsets - offsets[0], n_tokens
        )
        return token_ids[
            start - start_block * block_size : end - start_block * block_size
        ].astype(ID_TYPE, copy=False)
