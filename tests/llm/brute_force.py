"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import struct
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer
from xxhash import xxh64

from slotwright.llm.tokenizing import read_tokenizer
from tests.brute_force import find_components


def compute_quality_metrics(text: str | None) -> dict:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def token_ids(text: str | None, tokenizer_name: str) -> list[int]:
    return (
        _load_reference_tokenizer(tokenizer_name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def pack_token_ids(token_ids: list[int]) -> bytes:
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def assign_fold(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def simhash(text: str | None, size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", _ascii_lower(text))
    shingles = [
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = [xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(fingerprints, max_distance: int) -> dict[int, int]:
    """Map each fingerprint to the smallest in its component, linking pairs within Hamming distance `max_distance`."""
    nodes = set(fingerprints)
    edges = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return find_components([*edges, *zip(nodes, nodes)])


def compute_contamination(
    text: str | None, benchmark_items: list[tuple], size: int = 13
) -> dict:
    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in benchmark_items:
        words = _extract_normalized_words(item_text)
        for start in range(max(len(words) - size + 1, bool(words))):
            item_ids_by_ngram[words[start : start + size]].add(item_id)
    words, matched_positions, matched_item_ids = (
        _extract_normalized_words(text),
        set(),
        set(),
    )
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if words[start : start + length] in item_ids_by_ngram:
                matched_positions.update(range(start, start + length))
                matched_item_ids |= item_ids_by_ngram[words[start : start + length]]
    return {
        "n_words": len(words),
        "n_hit": len(matched_positions),
        "item_ids": sorted(str(item_id) for item_id in matched_item_ids - {None}),
        "contaminated": bool(matched_positions)
        and 20 * len(matched_positions) >= len(words),
    }


def _ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def _extract_normalized_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text)))


@cache
def _load_reference_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(read_tokenizer(name))
    tokenizer.encode_special_tokens = True
    return tokenizer
