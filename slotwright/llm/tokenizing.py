"""Tokenize full texts using a ``tokenizers`` file.

Words repeat heavily in a corpus, so each task splits its texts into roughly word-sized chunks, encodes only
the uncached chunks, and gathers the token ids. Texts are split only at known pre-tokenizer boundaries, so the
ids match those of the unsplit text. Tokenizers with unknown boundaries receive the texts unsplit.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from slotwright.llm.arrays import (
    to_binary_array,
    classify_bytes,
    flatten_bytes,
    text_batch_slices,
)

ID_TYPE = np.dtype("<u4")
TEXT_BATCH_BYTES = 2 << 20
LIBRARY_CALL_BYTES = 8 << 10
REMEMBERED_CHUNKS = 200_000
MAX_CACHED_CHUNK_BYTES = 64
# The representation of a space in byte-level vocabularies.
SPACE_TOKEN = "Ġ"

# Normalizers and pre-tokenizers, in tokenizer file format, that never depend on context outside a chunk.
LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOCAL_PRE_TOKENIZERS = [
    {**_BYTE_LEVEL, "use_regex": True},
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORDS},
                "behavior": "Removed",
                "invert": True,
            },
            {**_BYTE_LEVEL, "use_regex": False},
        ],
    },
]

# Byte classes used to find split points. Classes >= SOLID always start a non-whitespace character;
# the UTF-8 lead bytes C2 and E1 to E3 are excluded because they can start a whitespace character.
OTHER, BLANK, SOLID, LETTER, PUNCTUATION = range(5)
BYTE_CLASSES = np.full(256, OTHER, np.uint8)
BYTE_CLASSES[list(b" \n")] = BLANK
BYTE_CLASSES[[*string.digits.encode(), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = SOLID
BYTE_CLASSES[list(string.ascii_letters.encode())] = LETTER
BYTE_CLASSES[list(string.punctuation.encode())] = PUNCTUATION


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer definition, by default from ``TOKENIZER_DIR``. Only the driver needs the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


class EncodedBatch(NamedTuple):
    """The concatenated token ids of consecutive documents, with each document's offsets."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def encode_documents(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int
) -> Iterator[EncodedBatch]:
    """Encode batches of ``doc_id`` and ``text``, preserving their order.

    ``end_id`` is appended to each document. Special token strings are encoded as ordinary text, so a document
    cannot inject special tokens.
    """
    for batch in batches:
        encoder = _worker_encoder(definition)
        for span in text_batch_slices(batch["text"], TEXT_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"][span])
            yield EncodedBatch(
                batch["doc_id"][span],
                np.insert(ids, offsets[1:], end_id),
                offsets + np.arange(len(offsets)),
            )


class Encoder:
    """A tokenizer that caches the token ids of its most frequent chunks."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self.cuts_texts = _is_local(config)

        # A vocabulary marks word boundaries with either a suffix on the last token or a space on the first.
        self._suffix = config["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._is_marked = np.zeros(max(vocabulary.values()) + 1, bool)
        for token, token_id in vocabulary.items():
            self._is_marked[token_id] = (
                token.endswith(self._suffix)
                if self._suffix
                else token.startswith(SPACE_TOKEN)
            )

        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets."""
        if not self.cuts_texts:
            ids = pa.concat_arrays(
                [
                    self._each(texts[span])
                    for span in text_batch_slices(texts, LIBRARY_CALL_BYTES)
                ]
            )
            return ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        data, offsets = flatten_bytes(texts)
        split_points = _find_split_points(data, offsets)
        ids = self._look_up(to_binary_array(data, split_points))
        return ids.values.to_numpy(), ids.offsets.to_numpy()[
            np.searchsorted(split_points, offsets)
        ].astype(np.int64)

    def _look_up(self, chunks: pa.Array) -> pa.ListArray:
        n_cached = len(self._chunks)
        # Dictionary codes are assigned in order of first appearance, so cached chunks keep their codes.
        encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        codes = encoded.indices[n_cached:]
        ids = pa.concat_arrays(
            [self._ids, self._new(encoded.dictionary[n_cached:].cast(pa.string()))]
        )

        counts = np.bincount(codes.to_numpy(), minlength=len(ids))
        counts[:n_cached] += self._uses
        retained = np.flatnonzero(
            pc.binary_length(encoded.dictionary).to_numpy() <= MAX_CACHED_CHUNK_BYTES
        )
        if len(retained) > REMEMBERED_CHUNKS:
            retained = np.sort(
                retained[
                    np.argpartition(counts[retained], -REMEMBERED_CHUNKS)[
                        -REMEMBERED_CHUNKS:
                    ]
                ]
            )
        self._chunks, self._ids, self._uses = (
            encoded.dictionary.take(retained),
            ids.take(retained),
            counts[retained],
        )
        return ids.take(codes)

    def _new(self, chunks: pa.Array) -> pa.ListArray:
        """Encode uncached chunks. Most are plain words, which encode twice as fast when concatenated."""
        is_word = pc.match_substring_regex(chunks, r"^ \pL+$").to_numpy(
            zero_copy_only=False
        )
        parts = [
            encode(texts[span])
            for texts, encode in (
                (chunks.filter(is_word), self._together),
                (chunks.filter(~is_word), self._each),
            )
            for span in text_batch_slices(texts, LIBRARY_CALL_BYTES)
        ]
        indices = (
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )
        return pa.concat_arrays([self._ids[:0], *parts]).take(indices)

    def _each(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _together(self, words: pa.Array) -> pa.ListArray:
        ids = self._each(pa.array([str(flatten_bytes(words)[0], "utf-8")])).values
        boundaries = np.flatnonzero(self._is_marked[ids.to_numpy()])
        if len(boundaries) != len(words):
            return self._each(words)
        return pa.ListArray.from_arrays(
            (
                np.append(0, boundaries + 1)
                if self._suffix
                else np.append(boundaries, len(ids))
            ),
            ids,
        )


@lru_cache(maxsize=1)
def _worker_encoder(definition: str) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _is_local(config: dict) -> bool:
    normalizer = config.get("normalizer") or {"normalizers": []}
    return (
        config.get("pre_tokenizer") in LOCAL_PRE_TOKENIZERS
        and all(
            step in LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and (
            config["pre_tokenizer"]["type"] == "Sequence"
            or not config.get("normalizer")
        )
        and all(token["special"] for token in config.get("added_tokens", []))
        and config["model"].get("type") == "BPE"
        and not config["model"].get("dropout")
    )


def _find_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find split points between texts, before a space or newline preceding a word, and between a letter and punctuation."""
    classes = classify_bytes(data, BYTE_CLASSES)
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[:-2] = (classes[:-1] == BLANK) & (classes[1:] >= SOLID)
    # A text's trailing whitespace does not belong to the next text's first word.
    split_mask[offsets - 1] = False
    split_mask[1:-1] |= (classes[:-1] == LETTER) & (classes[1:] == PUNCTUATION)
    split_mask[offsets] = True
    return np.flatnonzero(split_mask)
