"""Near-duplicate detection with SimHash (Charikar 2002), using Golay-code fuzzy hashing to generate candidates.

Fingerprints are deduplicated first, so exact duplicates add no matching work. The 64 bits are split into three
segments in cyclic order. For any two bit errors, some segment has none and the next has at most one. Each
fingerprint is therefore indexed under three blocking keys, each a segment plus the codeword of the next, and
probes the keys of all codewords reachable with one bit error. Candidate pairs are verified by Hamming distance.

Hot keys are excluded from the join. Their fingerprints are linked through shared midpoints in Hamming space,
which is equally exact and generates a fixed number of rows per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from slotwright.llm import golay
from slotwright.llm.joins import document_key, join_skewed_groups, anti_join
from slotwright.llm.tasks import map_batches, map_texts
from slotwright.scale.components import connected_components
from slotwright.scale.joins import join_lookup
from slotwright.storage.scratch import materialize

BITS = 64
SEED = 42
# Bit offset and width of each segment.
SEGMENTS = [(0, 21), (21, 21), (42, 22)]
MAX_DISTANCE = 4
HOT_KEY_THRESHOLD = 32


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (signed) and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the smallest id
    in the connected component. Blocking keys with more than ``hot_key_threshold`` fingerprints are treated as
    hot keys; the threshold affects performance but never the result.

    Texts without words, including nulls, have fingerprint 0 and are linked normally. Texts are never
    truncated, and duplicate rows are preserved. ``component_id`` is null only if every id in the component
    is null. Other columns are ignored. Empty input produces empty output.
    """
    components_df = _assign_components(
        docs, F.col("doc_id"), shingle_words, max_distance, hot_key_threshold
    )
    return components_df.toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, preserving all columns.

    Rows with duplicate or null ids are distinguished by text, so no component is lost. A row with a null id
    is kept only if every id in its component is null. Ties are broken by row content, not row order.
    """
    key = document_key()
    duplicate_keys_df = materialize(
        _assign_components(docs, key, shingle_words, max_distance, HOT_KEY_THRESHOLD)
        .groupBy("key")
        .agg(
            F.bool_or(F.col("key") == F.col("leader")).alias("leads"),
            F.count("*").alias("rows"),
        )
        .filter(~F.col("leads") | (F.col("rows") > 1))
    )
    unique_df = anti_join(docs, duplicate_keys_df.select("key"), key)
    tied_keys_df = duplicate_keys_df.filter("leads").select("key")
    if tied_keys_df.isEmpty():
        return unique_df
    tied_rows_df = docs.select(key.alias("key"), F.struct("*").alias("row")).join(
        tied_keys_df, "key", "left_semi"
    )
    deduplicated_df = tied_rows_df.groupBy("key").agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
    return unique_df.union(deduplicated_df.select("row.*"))


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int,
    hot_key_threshold: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return enough ``(node, neighbour)`` edges to connect every pair of fingerprints within ``max_distance``."""
    schema = "key long, fingerprint long"
    index_df = map_batches(
        fingerprints_df, partial(_generate_blocking_keys, max_distance=0), schema
    )
    probes_df = map_batches(
        fingerprints_df,
        partial(_generate_blocking_keys, max_distance=max_distance),
        schema,
    )
    hot_keys_df = materialize(
        index_df.groupBy("key")
        .count()
        .filter(F.col("count") > hot_key_threshold)
        .select("key")
    )

    node = F.col("node")
    neighbour = F.col("neighbour")
    verified_edges_df = (
        index_df.join(hot_keys_df, "key", "left_anti")
        .toDF("key", "node")
        .join(probes_df.toDF("key", "neighbour"), "key")
        .filter(
            (node < neighbour)
            & (F.bit_count(node.bitwiseXOR(neighbour)) <= max_distance)
        )
        .drop("key")
    )
    hot_fingerprints_df = (
        probes_df.join(hot_keys_df, "key", "left_semi").select("fingerprint").distinct()
    )
    return verified_edges_df.unionByName(
        _link_by_midpoints(hot_fingerprints_df, max_distance)
    )


def fingerprint(text: bytes, size: int) -> int:
    """Compute the unsigned SimHash over shingles of ``size`` words. Shorter texts form a single shingle."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(min(size, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big")


def _assign_components(
    docs: DataFrame,
    key: Column,
    shingle_words: int,
    max_distance: int,
    hot_key_threshold: int,
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``leader`` (the smallest key in its component)."""
    if shingle_words < 1 or not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"a shingle needs a word, and the distance must lie between 0 and {MAX_DISTANCE}"
        )
    hash_struct = map_texts(
        docs.sparkSession,
        "text",
        partial(_compute_fingerprints, size=shingle_words),
        "fingerprint long",
    )
    hashed_df = materialize(
        docs.select(key.alias("key"), hash_struct["fingerprint"].alias("fingerprint"))
    )
    agg_exprs = F.min("key").alias("first_key"), F.count("*").alias("copies")
    fingerprints_df = materialize(hashed_df.groupBy("fingerprint").agg(*agg_exprs))

    edges_df = link_fingerprints(
        fingerprints_df.select("fingerprint"), max_distance, hot_key_threshold
    )
    components_df = connected_components(edges_df).withColumnRenamed(
        "node", "fingerprint"
    )
    linked_df = materialize(components_df.join(fingerprints_df, "fingerprint"))
    leaders_df = linked_df.groupBy("component").agg(F.min("first_key").alias("leader"))
    leader_lookup_df = join_lookup(linked_df, leaders_df, ["component"]).select(
        "fingerprint", "leader"
    )
    fingerprint_groups_df = materialize(
        fingerprints_df.join(leader_lookup_df, "fingerprint", "left")
    )
    return join_skewed_groups(
        hashed_df, fingerprint_groups_df, "fingerprint", "copies"
    ).select("key", "fingerprint", F.coalesce("leader", "first_key").alias("leader"))


def _compute_fingerprints(texts: pa.Array, size: int) -> dict:
    unsigned_fingerprints = [
        fingerprint(text, size) for text in texts.cast(pa.binary()).to_pylist()
    ]
    return {"fingerprint": np.array(unsigned_fingerprints, np.uint64).view(np.int64)}


def _generate_blocking_keys(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[dict]:
    """Yield blocking keys that match at least one index key of every fingerprint within ``max_distance``.

    Of three segments in cyclic order, one has at most a third of the bit errors and, together with the next
    segment, at most two thirds (Qin and Xiao 2018).
    """
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        segments = [
            fingerprints >> offset & (1 << width) - 1 for offset, width in SEGMENTS
        ]
        for segment_index, (_, width) in enumerate(SEGMENTS):
            for flip_mask in golay.bit_flip_masks(width, max_distance // 3):
                radius = (
                    golay.COVERING_RADIUS
                    + 2 * max_distance // 3
                    - flip_mask.bit_count()
                )
                row_indices, codewords = golay.nearby_codewords(
                    segments[(segment_index + 1) % len(segments)], radius
                )
                key_prefix = (
                    segment_index << golay.WORD_BITS
                    | segments[segment_index][row_indices] ^ flip_mask
                )
                yield {
                    "key": key_prefix << golay.INDEX_BITS | codewords,
                    "fingerprint": fingerprints[row_indices],
                }


def _link_by_midpoints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints that share a Hamming midpoint to one hub fingerprint instead of pairwise.

    Every close pair shares a midpoint, whose neighbourhood is bounded: 65 fingerprints for ``max_distance=2``.
    """
    masks = np.array(golay.bit_flip_masks(BITS, -(-max_distance // 2)), np.uint64).view(
        np.int64
    )
    mask_array = F.from_json(F.lit(str(masks.tolist())), "array<long>")
    fingerprint_col = F.col("fingerprint")
    flip_mask = F.col("step")
    midpoint_window = Window.partitionBy(fingerprint_col.bitwiseXOR(flip_mask))
    hub = F.min(
        F.when(F.bit_count(flip_mask) <= max_distance // 2, fingerprint_col)
    ).over(midpoint_window)
    edges_df = fingerprints_df.withColumn("step", F.explode(mask_array)).select(
        hub.alias("node"), fingerprint_col.alias("neighbour")
    )
    return edges_df.filter(F.col("node") != F.col("neighbour"))
