"""Benchmark contamination detection using a prefix-filtered set join (Chaudhuri et al. 2006; Xiao et al. 2008).

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency. A document
can only contain a window if it contains all of its shingles, so the rarest shingle alone is a sufficient
prefix. Joining document shingles with these prefixes produces candidates, which must pass length and
position filters (the window has to fit around the shingle) and are then verified word by word.

The strategy depends on the benchmark size. A benchmark that fits in one block is broadcast: the corpus is
scanned twice, once to count shingles and once to join, and its texts are never shuffled. For a larger
benchmark, the windows, frequencies and prefixes are DataFrames that Spark joins with the document shingles.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwright.functions.numbers import or_zero, sum_or_zero
from slotwright.llm.arrays import (
    sizes_to_offsets,
    expand_ranges,
    lookup_sorted,
    flatten_bytes,
    parent_indices,
    batch_slices,
    split_words,
    text_batch_slices,
)
from slotwright.llm.joins import document_key, join_skewed_groups, anti_join
from slotwright.llm.tasks import map_batches, map_texts, text_or_empty, with_fields
from slotwright.scale.joins import join_lookup
from slotwright.storage.scratch import IterationState, materialize

SHINGLE_WORDS = 3
BLOCK_BYTES = 8 << 20
BUCKETS = 1 << 16
TEXT_BATCH_BYTES = 2 << 20
CANDIDATE_BATCH_SIZE = 1 << 20
MATCHES = (
    "n_words long, spans array<struct<start long, end long>>, item_ids array<string>"
)
# Word characters are ASCII letters, ASCII digits and all non-ASCII characters.
WORD_BYTES = np.isin(
    np.arange(256), [*(string.ascii_letters + string.digits).encode(), *range(128, 256)]
)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``spans``, ``item_ids``, ``n_hit`` and ``contaminated`` for each input row.

    A window is ``window_words`` consecutive words of a benchmark ``text``, or the whole text if it is shorter.
    Matching is ASCII case-insensitive. ``spans`` holds the word position ranges covering all matched windows,
    ``n_hit`` is the number of words in those spans, and ``item_ids`` lists the matched items as sorted strings.
    A document is contaminated if it has a match and its spans cover at least ``min_percent`` of its words.

    Null and empty texts in either input have zero words, and long texts are not truncated. Duplicate documents
    and null document IDs are preserved. Item IDs are deduplicated; an item with a null ID still matches but is
    omitted from ``item_ids``. Other columns are ignored. An empty benchmark produces no matches.
    """
    items, size = _get_items_and_size(benchmark, window_words)
    if size <= block_bytes:
        matches = with_fields(
            docs.select("doc_id", "text"), _build_matcher(docs, items, window_words)
        ).drop("text")
        matches = matches.withColumn(
            "item_ids", F.sort_array(F.array_distinct(F.array_compact("item_ids")))
        )
    else:
        doc_keys = docs.select("doc_id", document_key().alias("key"))
        matches = join_skewed_groups(
            doc_keys, _match_by_join(docs, items, window_words), "key", "copies"
        ).drop("key", "copies")
    return matches.withColumn(
        "n_hit", _count_covered_positions(F.col("spans"))
    ).withColumn(
        "contaminated", _is_contaminated(F.col("n_hit"), F.col("n_words"), min_percent)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated and return the rest unchanged.

    This is a plain filter if the benchmark fits in one block, and an anti join otherwise. In both cases,
    rows with duplicate or null IDs are evaluated independently.
    """
    items, size = _get_items_and_size(benchmark, window_words)
    if size <= block_bytes:
        matches = _build_matcher(docs, items, window_words)
        return docs.filter(
            ~_is_contaminated(
                _count_covered_positions(matches["spans"]),
                matches["n_words"],
                min_percent,
            )
        )
    is_contaminated = _is_contaminated(
        _count_covered_positions(F.col("spans")), F.col("n_words"), min_percent
    )
    contaminated = _match_by_join(docs, items, window_words).filter(is_contaminated)
    return anti_join(docs, contaminated.select("key"), document_key())


class Windows:
    """Deduplicated windows of benchmark items. Words are encoded as integer IDs, with 0 for out-of-vocabulary."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        words, text_offsets = _tokenize(items["text"].combine_chunks())
        self.vocabulary = words.unique()
        self.words = self._numbers(words)

        word_counts = np.diff(text_offsets)
        item_idx, starts = expand_ranges(
            text_offsets[:-1],
            np.maximum(word_counts - window_words + 1, word_counts > 0),
        )
        lengths = np.minimum(word_counts, window_words)[item_idx]
        padded_windows = np.zeros((len(starts), window_words), np.int32)
        for offset in range(window_words):
            padded_windows[lengths > offset, offset] = self.words[
                starts[lengths > offset] + offset
            ]
        _, first_idx, window_idx = np.unique(
            padded_windows.view(f"V{4 * window_words}").ravel(), True, True
        )
        self.starts = starts[first_idx]
        self.lengths = lengths[first_idx]

        self.item_ids = items["item_id"].combine_chunks()
        self.items = item_idx[np.argsort(window_idx, kind="stable")]
        self.item_bounds = sizes_to_offsets(np.bincount(window_idx))
        self.shingle_sizes = np.unique(np.minimum(self.lengths, SHINGLE_WORDS)).tolist()
        self.shingles = reduce(
            np.union1d,
            (hashes for _, _, hashes in self._own_shingles()),
            np.zeros(0, np.uint64),
        )

    def read(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize texts into a flat array of word IDs, and return it with each text's offsets."""
        words, text_offsets = _tokenize(texts)
        return self._numbers(words), text_offsets

    def shingles_in(
        self, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each shingle size, yield the positions and hashes of shingles with no out-of-vocabulary words."""
        in_vocab = np.append(word_ids > 0, np.zeros(SHINGLE_WORDS, bool))
        for size in self.shingle_sizes:
            positions = np.flatnonzero(
                reduce(
                    np.logical_and, (in_vocab[i:][: len(word_ids)] for i in range(size))
                )
            )
            yield positions, _hash_shingles(word_ids, positions, size)

    def prefixes(self, frequencies: np.ndarray) -> PrefixIndex:
        """Index each window by its rarest shingle, given the corpus frequency of each entry in ``shingles``."""
        min_freq = np.full(len(self.starts), np.iinfo(np.int64).max)
        keys = np.zeros(len(min_freq), np.uint64)
        offsets = np.zeros(len(min_freq), np.int32)
        for window_idx, offset, hashes in self._own_shingles():
            freq = frequencies[np.searchsorted(self.shingles, hashes)]
            is_rarer = freq < min_freq[window_idx]
            update_idx = window_idx[is_rarer]
            min_freq[update_idx], keys[update_idx], offsets[update_idx] = (
                freq[is_rarer],
                hashes[is_rarer],
                offset,
            )
        order = np.argsort(keys)
        unique_keys, counts = np.unique(keys, return_counts=True)
        return PrefixIndex(unique_keys, sizes_to_offsets(counts), order, offsets[order])

    def _own_shingles(self) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        sizes = np.minimum(self.lengths, SHINGLE_WORDS)
        for size in self.shingle_sizes:
            for offset in range(self.lengths[sizes == size].max() - size + 1):
                window_idx = np.flatnonzero(
                    (sizes == size) & (offset + size <= self.lengths)
                )
                yield window_idx, offset, _hash_shingles(
                    self.words, self.starts[window_idx] + offset, size
                )

    def _numbers(self, words: pa.Array) -> np.ndarray:
        return pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1


@dataclass(frozen=True)
class PrefixIndex:
    """Inverted index from prefix shingle hash to windows, with the shingle's offset in each window."""

    keys: np.ndarray
    bounds: np.ndarray
    windows: np.ndarray
    offsets: np.ndarray


def _get_items_and_size(
    benchmark: DataFrame, window_words: int
) -> tuple[DataFrame, int]:
    """Return the deduplicated benchmark items and their total size in bytes."""
    if window_words < 1:
        raise ValueError(f"a window must hold at least one word, not {window_words}")
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty()
    ).distinct()
    return (
        items,
        items.agg(
            sum_or_zero(F.octet_length(F.concat_ws(" ", *items.columns)))
        ).first()[0],
    )


def _build_matcher(docs: DataFrame, items: DataFrame, window_words: int) -> Column:
    """Broadcast a small benchmark, count its shingles in the corpus, and return a column of each text's matches."""
    sc = docs.sparkSession.sparkContext
    windows = Windows(items.toArrow(), window_words)
    windows_bc = sc.broadcast(windows)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(len(windows_bc.value.shingles), np.int64)
        for batch in batches:
            for text_slice in text_batch_slices(batch["text"], TEXT_BATCH_BYTES):
                for _, hashes in windows_bc.value.shingles_in(
                    windows_bc.value.read(batch["text"][text_slice])[0]
                ):
                    np.add.at(
                        counts, lookup_sorted(windows_bc.value.shingles, hashes)[1], 1
                    )
        yield {"shingle": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(
        docs.select(text_or_empty()), count_shingles, "shingle long, count long"
    )
    shingle_idx, counts = (
        col.to_numpy()
        for col in partial_counts.groupBy("shingle").sum("count").toArrow().columns
    )
    frequencies = np.zeros(len(windows.shingles), np.int64)
    frequencies[shingle_idx] = counts
    prefixes_bc = sc.broadcast(windows.prefixes(frequencies))

    def match_batch(texts: pa.Array) -> dict:
        return _match_texts(texts, windows_bc.value, prefixes_bc.value)

    return map_texts(docs.sparkSession, "text", match_batch, MATCHES, TEXT_BATCH_BYTES)


def _find_occurrences(
    word_ids: np.ndarray,
    text_offsets: np.ndarray,
    windows: Windows,
    prefixes: PrefixIndex,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start positions and window indices of all exact window matches in ``word_ids``."""
    for positions, hashes in windows.shingles_in(word_ids):
        found, key_idx = lookup_sorted(prefixes.keys, hashes)
        positions = positions[found]
        entry_starts = prefixes.bounds[key_idx]
        entry_counts = prefixes.bounds[key_idx + 1] - entry_starts
        for batch in batch_slices(sizes_to_offsets(entry_counts), CANDIDATE_BATCH_SIZE):
            probe_idx, entry_idx = expand_ranges(
                entry_starts[batch], entry_counts[batch]
            )
            position = positions[batch][probe_idx]
            window_idx = prefixes.windows[entry_idx]
            text_idx = parent_indices(text_offsets, position)
            start = position - prefixes.offsets[entry_idx]
            in_bounds = (start >= text_offsets[text_idx]) & (
                windows.lengths[window_idx] <= text_offsets[text_idx + 1] - start
            )
            start = start[in_bounds]
            window_idx = window_idx[in_bounds]
            for i in range(windows.lengths[window_idx].max(initial=0)):
                offset = np.minimum(i, windows.lengths[window_idx] - 1)
                is_match = (
                    word_ids[start + offset]
                    == windows.words[windows.starts[window_idx] + offset]
                )
                start = start[is_match]
                window_idx = window_idx[is_match]
            yield start, window_idx


def _match_texts(texts: pa.Array, windows: Windows, prefixes: PrefixIndex) -> dict:
    word_ids, text_offsets = windows.read(texts)
    n_windows = max(1, len(windows.starts))
    n_items = max(1, len(windows.item_ids))
    max_end_by_start = np.zeros(len(word_ids), np.int64)
    text_item_keys = np.zeros(0, np.int64)
    for start, window_idx in _find_occurrences(
        word_ids, text_offsets, windows, prefixes
    ):
        np.maximum.at(max_end_by_start, start, start + windows.lengths[window_idx])
        text_idx, window_idx = np.divmod(
            np.unique(parent_indices(text_offsets, start) * n_windows + window_idx),
            n_windows,
        )
        entry_starts = windows.item_bounds[window_idx]
        entry_counts = (
            windows.item_bounds[window_idx + 1] - windows.item_bounds[window_idx]
        )
        for batch in batch_slices(sizes_to_offsets(entry_counts), CANDIDATE_BATCH_SIZE):
            pair_idx, entry_idx = expand_ranges(
                entry_starts[batch], entry_counts[batch]
            )
            text_item_keys = np.union1d(
                text_item_keys,
                text_idx[batch][pair_idx] * n_items + windows.items[entry_idx],
            )

    starts = np.flatnonzero(max_end_by_start)
    ends = np.maximum.accumulate(max_end_by_start[starts])
    is_span_start = starts >= np.append(0, ends)[:-1]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    text_starts = text_offsets[parent_indices(text_offsets, starts)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    text_idx, item_idx = np.divmod(text_item_keys, n_items)
    item_offsets = np.searchsorted(text_idx, np.arange(len(text_offsets)))
    return {
        "n_words": np.diff(text_offsets),
        "spans": pa.ListArray.from_arrays(np.searchsorted(starts, text_offsets), spans),
        "item_ids": pa.ListArray.from_arrays(
            item_offsets, windows.item_ids.take(item_idx)
        ),
    }


def _match_by_join(docs: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    """Return one materialized row per distinct document, with its ``key``, ``copies`` count and ``MATCHES`` fields."""

    def compute_matches(docs: DataFrame) -> DataFrame:
        tokenized_docs = materialize(
            docs.groupBy(document_key().alias("key"), "text")
            .agg(F.count("*").alias("copies"))
            .select("key", "copies", _words_column())
        )
        starts_sql = f"sequence(1, greatest(1, size(words) - {window_words - 1}))"
        passages_sql = f"transform({starts_sql}, start -> array_join(slice(words, start, {window_words}), ' '))"
        windows = items.select("item_id", _words_column()).selectExpr(
            "item_id", f"explode({passages_sql}) AS passage"
        )
        windows = materialize(windows.filter("passage != ''").distinct())
        passages = windows.select("passage").distinct()
        hits = materialize(
            join_lookup(
                _find_candidates(tokenized_docs, passages),
                passages,
                ["passage"],
                "inner",
            )
        )
        matched_items = (
            hits.select("key", "passage").distinct().join(windows, "passage")
        )
        item_ids = matched_items.groupBy("key").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        return (
            tokenized_docs.selectExpr("key", "copies", "bigint(size(words)) AS n_words")
            .join(_merge_spans(hits), "key", "left")
            .join(item_ids, "key", "left")
            .withColumns(
                {name: F.coalesce(name, F.array()) for name in ("spans", "item_ids")}
            )
        )

    return IterationState().apply(docs, compute_matches)


def _find_candidates(tokenized_docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Return a candidate ``passage`` with its ``start`` and ``end`` for each prefix match where the window fits."""
    windows = passages.withColumn("words", F.split("passage", " ")).withColumn(
        "length", F.size("words")
    )
    windows = windows.withColumn("width", F.least("length", F.lit(SHINGLE_WORDS)))
    widths = [width for (width,) in windows.select("width").distinct().collect()] or [
        SHINGLE_WORDS
    ]
    shingles = _explode_shingles(
        tokenized_docs.withColumn("width", F.explode(F.lit(widths))), "key"
    )
    rarest_shingle = F.min(
        F.struct(or_zero("count"), F.col("position").alias("lead"), "shingle")
    ).alias("rarest")
    prefixes = (
        join_lookup(
            _explode_shingles(windows, "passage", "length"),
            shingles.groupBy("shingle").count(),
            ["shingle"],
        )
        .groupBy("passage", "length")
        .agg(rarest_shingle)
        .select("rarest.shingle", "rarest.lead", "length")
        .distinct()
    )
    candidate_ranges = (
        shingles.join(prefixes, "shingle")
        .filter("position >= lead")
        .groupBy("key")
        .agg(F.expr("collect_set(struct(position - lead AS start, length)) AS places"))
    )
    in_bounds_sql = "filter(places, p -> p.start + p.length <= size(words))"
    span_sql = "bigint(p.start) AS start, bigint(p.start + p.length) AS end"
    candidate_sql = f"struct({span_sql}, array_join(slice(words, p.start + 1, p.length), ' ') AS passage)"
    return tokenized_docs.join(candidate_ranges, "key").selectExpr(
        "key", f"inline(transform({in_bounds_sql}, p -> {candidate_sql}))"
    )


def _explode_shingles(rows: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode ``words`` into one row per shingle of ``width`` words, with its ``position`` and hash."""
    hashes_sql = "transform(sequence(1, size(words) - width + 1), start -> xxhash64(slice(words, start, width)))"
    return rows.selectExpr(
        *keep_cols,
        f"posexplode(if(size(words) >= width, {hashes_sql}, NULL)) AS (position, shingle)",
    )


def _merge_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping hits into a sorted ``spans`` array for each document."""
    window_spec_sql = (
        "PARTITION BY key ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        hits.selectExpr(
            "key",
            "start",
            "end",
            f"start >= max(end) OVER ({window_spec_sql} 1 PRECEDING) AS opens",
        )
        .selectExpr(
            "*", f"count_if(opens) OVER ({window_spec_sql} CURRENT ROW) AS span"
        )
        .groupBy("key", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    )


def _words_column() -> Column:
    """Return a column expression that splits ``text`` into the same words as ``_tokenize``."""
    lowercase_text = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.array_remove(
        F.split(lowercase_text, r"[\p{ASCII}&&[^a-z0-9]]+"), ""
    ).alias("words")


def _is_contaminated(n_hit: Column, n_words: Column, min_percent: int) -> Column:
    return 100 * n_hit >= F.greatest(min_percent * n_words, F.lit(1))


def _count_covered_positions(spans: Column) -> Column:
    """Count the distinct positions covered by ``spans``, which must be sorted."""

    def make_state(count: Column, end: Column) -> Column:
        return F.struct(
            count.cast("long").alias("count"), end.cast("long").alias("end")
        )

    def add_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        return make_state(
            acc["count"] + end - F.greatest(acc["end"], span["start"]), end
        )

    return F.aggregate(spans, make_state(F.lit(0), F.lit(0)), add_span)["count"]


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(*flatten_bytes(pc.ascii_lower(texts)), WORD_BYTES)


def _hash_shingles(
    word_ids: np.ndarray, positions: np.ndarray, size: int
) -> np.ndarray:
    hashes = np.zeros(len(positions), np.uint64)
    for offset in range(size):
        hashes = (hashes + word_ids[positions + offset].astype(np.uint64)) * _MULTIPLIER
    return hashes
