from __future__ import annotations

import random

import numpy as np
import pytest

from slotwright.llm import golay, queries
from slotwright.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)
from tests.brute_force import find_components
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.brute_force import find_connected_components, simhash
from tests.llm.corpora import (
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
)


def signed(fingerprint: int) -> int:
    return (fingerprint + 2**63) % 2**64 - 2**63


def expected_components(documents: list[tuple], format_fingerprint) -> list[dict]:
    hashed_docs = [(doc_id, simhash(text)) for doc_id, text, *_ in documents]
    components = find_connected_components(
        [fingerprint for _, fingerprint in hashed_docs], 2
    )
    min_id_by_component = {
        components[doc_hash]: doc_id
        for doc_id, doc_hash in sorted(
            (row for row in hashed_docs if row[0] is not None), reverse=True
        )
    }
    return [
        {
            "doc_id": n,
            "fingerprint": format_fingerprint(doc_hash),
            "component_id": min_id_by_component.get(components[doc_hash]),
        }
        for n, doc_hash in hashed_docs
    ]


def test_golay_decoding_is_unique_and_radius_four_covers_neighbour_codewords():
    words = np.random.default_rng(0).integers(2**23, size=3000)
    assert golay.nearby_codewords(words, 3)[0].tolist() == list(range(3000))
    word_indices, codeword_indices = golay.nearby_codewords(words, 4)
    assert set(np.bincount(word_indices)) == {1, 6}
    for bit in range(23):
        assert set(zip(*golay.nearby_codewords(words ^ 1 << bit, 3))) <= set(
            zip(word_indices, codeword_indices)
        )


@pytest.mark.parametrize(
    ("distance", "crowded_key"), [(1, 2), (2, 0), (2, 3), (2, 10_000), (3, 3), (4, 20)]
)
def test_edges_respect_hamming_distance_and_components_match_brute_force(
    spark, distance, crowded_key
):
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(400)]
    neighbours = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        for centre in centres
    ]
    dense_cluster = [
        centres[0]
        ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(1, 5)))
        for _ in range(200)
    ]
    fingerprints = set(map(signed, centres + neighbours + dense_cluster))
    fingerprints_df = table(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_fingerprints(fingerprints_df, distance, crowded_key).collect()
    assert all(((a ^ b) % 2**64).bit_count() <= distance for a, b in edges)
    assert find_components(
        [*edges, *zip(fingerprints, fingerprints)]
    ) == find_connected_components(fingerprints, distance)


def test_handles_edge_case_rows_with_exact_and_near_duplicates(spark):
    exact_duplicates = [(1000 + n, generate_text(7, 200)) for n in range(150)]
    near_duplicates = [
        (2000 + n, f"{generate_text(7, 200)} {generate_text(n, n % 9)}")
        for n in range(100)
    ]
    rows = [*make_edge_case_rows(60_000), *exact_duplicates, *near_duplicates]
    result_df = find_near_duplicates(
        add_conflicting_columns(
            table(spark, rows), "fingerprint component_id copies node"
        )
    )
    assert_same_rows(collect_rows(result_df), expected_components(rows, signed))


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        (5, generate_text(1)),
        (3, generate_text(1).upper()),
        (None, generate_text(2)),
        (None, generate_text(2)),
        (8, generate_text(3)),
        (8, generate_text(3)),
    ]
    deduplicated_rows = (
        drop_near_duplicates(table(spark, [*rows, (9, None), (10, " ")]))
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(map(tuple, deduplicated_rows), key=str) == [
        rows[1],
        rows[4],
        (9, None),
        rows[2],
    ]


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    documents = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    actual = collect_rows(queries.simhash_components(spark, sample_dir))
    assert_same_rows(actual, expected_components(documents, "{:016x}".format))


def test_handles_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).isEmpty()
