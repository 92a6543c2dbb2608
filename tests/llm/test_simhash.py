"""Tests for SimHash clustering against brute-force pairwise fingerprint comparison."""

import random

import pytest

from ridemill.llm.components import connected_components
from ridemill.llm.jobs import group_similar_documents
from ridemill.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from ridemill.operators.frames import literal_frame
from ridemill.schemas import LONG, build_schema
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.making import documents, make_edge_case_rows, read_stored_rows


def to_signed_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def expected_clusters(rows: list[tuple]) -> list[tuple]:
    hashed_docs = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    components = brute_force.find_hamming_components({fp for _, fp in hashed_docs}, 3)
    docs_with_id = [(doc_id, fp) for doc_id, fp in hashed_docs if doc_id is not None]
    return [
        (n, fp, min(m for m, other_fp in docs_with_id if other_fp in components[fp]))
        for n, fp in hashed_docs
    ]


@pytest.mark.parametrize("radius", [1, 2, 3, 4])
def test_fingerprint_links_match_brute_force_hamming_components(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for fp in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(100))]:
        for num_flips in (0, radius, radius + 1, rng.randint(1, radius), radius):
            fp ^= sum(1 << bit for bit in rng.sample(range(64), num_flips))
            fingerprints.add(to_signed_int64(fp))
    fingerprints |= {rng.getrandbits(9) << 20 for _ in range(100)}
    fingerprints_df = literal_frame(
        spark, zip(fingerprints), build_schema(fingerprint=LONG)
    )
    components = {value: {value} for value in fingerprints}
    for high, low in link_fingerprints(fingerprints_df, radius).collect():
        components |= dict.fromkeys(
            merged := components[high] | components[low], merged
        )
    assert components == brute_force.find_hamming_components(fingerprints, radius)


def test_connected_components_on_path_and_star_graphs(spark, nothing_is_small):
    nodes = random.Random(0).sample(range(-900, 900), 500)
    path, star = nodes[:60], nodes[60:]
    edges = [*zip(path, path[1:]), *((star[0], node) for node in star[1:])]
    edges_df = literal_frame(
        spark, map(sorted, edges), build_schema(low=LONG, high=LONG)
    )
    expected = [
        (node, min(component))
        for component in (path, star)
        for node in component
        if node > min(component)
    ]
    assert_same_rows(connected_components(edges_df), expected)


def test_sample_matches_brute_force(spark, sample):
    rows = expected_clusters(read_stored_rows(sample, "documents", "doc_id", "text"))
    expected = [(doc_id, f"{fp:016x}", cluster_id) for doc_id, fp, cluster_id in rows]
    assert_same_rows(group_similar_documents(spark, sample), expected)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    expected = [
        (doc_id, to_signed_int64(fp), cluster_id)
        for doc_id, fp, cluster_id in expected_clusters(rows)
    ]
    assert_same_rows(group_near_duplicates(documents(spark, rows)), expected)


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(spark):
    input_df = documents(spark, make_edge_case_rows())
    deduplicated_rows = collect_sorted_rows(drop_near_duplicates(input_df))
    assert len(deduplicated_rows) == len(
        {fp for _, fp, _ in expected_clusters(make_edge_case_rows())}
    )
    assert [row[0] for row in deduplicated_rows] == [-(2**63), 1, 4, 5, 5, 6, 7]
    assert set(deduplicated_rows) <= set(collect_sorted_rows(input_df))
