"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pytest
import xxhash

from docklake.llm.queries import compute_simhash_groups
from docklake.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    WORD_PATTERN,
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, configured, create_df

ASCII_LOWER = {
    code_point: code_point + 32 for code_point in range(ord("A"), ord("Z") + 1)
}


def reference_simhash(text: str | None) -> int:
    words = WORD_PATTERN.findall((text or "").translate(ASCII_LOWER))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def signed(fingerprint: int) -> int:
    return fingerprint - (fingerprint >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def find_connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def brute_force_pairs(nodes, max_distance: int) -> list[tuple]:
    return [
        (left, right)
        for left in nodes
        for right in nodes
        if hamming_distance(left, right) <= max_distance
    ]


def reference_duplicate_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    nodes = {fingerprint for _, fingerprint in fingerprints}
    groups = find_connected_components(nodes, brute_force_pairs(nodes, 4))
    ids_by_group = {
        group: [
            doc_id
            for doc_id, fingerprint in fingerprints
            if fingerprint in group and doc_id is not None
        ]
        for group in groups.values()
    }
    return [
        (doc_id, fingerprint, min(ids_by_group[groups[fingerprint]], default=None))
        for doc_id, fingerprint in fingerprints
    ]


@pytest.mark.parametrize(
    ("max_distance", "bucket_variants"),
    [(4, 2**21), (4, 9_000), (3, 2**21), (0, 2**21), (2, 3)],
)
def test_connected_components_match_brute_force(spark, max_distance, bucket_variants):
    rng = Random(max_distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(4))]
    for _ in range(150):
        bits_to_flip = rng.sample(
            rng.choice([range(64), range(52, 64), range(12)]), rng.randint(1, 6)
        )
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in bits_to_flip)
        )
    nodes = set(map(signed, fingerprints))
    input_df = create_df(spark, [(node,) for node in nodes], "fingerprint long")
    edges = link_fingerprints(input_df, max_distance, bucket_variants).collect()
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, brute_force_pairs(nodes, max_distance)
    )


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Return edge cases, exact duplicates and a chain of one-word edits whose first and last texts are dissimilar."""
    words = generate_text(Random(1), 400).split()
    edit_chain = []
    for step in range(40):
        words[step * 10] = "changed"
        edit_chain.append((200 - step, " ".join(words)))
    duplicates = [(300 + n, "A COPY of  many words") for n in range(30)]
    return [*edge_case_rows(), *edit_chain, *duplicates, (None, "a copy of many words")]


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONF], ids=["broadcast", "shuffled"]
)
def test_groups_edge_cases_and_transitive_near_duplicates(spark, rows, settings):
    expected = [
        (doc_id, signed(fingerprint), component)
        for doc_id, fingerprint, component in reference_duplicate_groups(rows)
    ]
    assert any(
        left[2] == right[2] and hamming_distance(left[1], right[1]) > 4
        for left in expected
        for right in expected
    )
    with configured(spark, settings):
        assert_same_rows(
            find_near_duplicate_groups(
                create_documents_df(spark, rows, ["fingerprint", "leader"])
            ),
            expected,
        )


def test_deduplication_keeps_exactly_one_row_per_group(spark, rows):
    input_df = create_documents_df(spark, rows, ["fingerprint", "leader", "document"])
    deduplicated_df = drop_near_duplicates(input_df)
    canonical_rows = {
        row
        for row, (doc_id, _, component) in zip(rows, reference_duplicate_groups(rows))
        if doc_id == component
    }
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), canonical_rows)


def test_sample_data_matches_reference_groups(spark, sample):
    expected = reference_duplicate_groups(
        read_table_rows(sample, "documents", "doc_id", "text")
    )
    assert_same_rows(
        compute_simhash_groups(spark, sample),
        [
            (doc_id, f"{fingerprint:016x}", component)
            for doc_id, fingerprint, component in expected
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(create_documents_df(spark, [])).isEmpty()
