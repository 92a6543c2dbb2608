"""Tests for similarity digests: feature selection against brute force, and similarity scores."""

import base64
import math
from collections import Counter

import numpy as np
import pytest

from ridemill.llm import fingerprints
from ridemill.llm.fingerprints import (
    fingerprint_documents,
    fingerprint_similarity,
    rank_entropies,
)
from ridemill.operators.frames import literal_frame
from ridemill.schemas import STRING, build_schema
from tests.comparing import collect_sorted_rows
from tests.llm.making import DOCUMENTS_SCHEMA, documents, make_edge_case_rows, make_text


def compute_scaled_entropy(window: bytes) -> float:
    return -sum(n / 64 * math.log2(n / 64) for n in Counter(window).values()) / 6 * 1000


def test_rolling_entropy_matches_per_window_entropy():
    data = make_text(200, 0).encode() + bytes(100) + bytes(range(256))
    expected = [compute_scaled_entropy(data[i : i + 64]) for i in range(len(data) - 63)]
    entropies = fingerprints._window_entropies(np.frombuffer(data, np.uint8))
    assert entropies == pytest.approx(expected, abs=1.01)


def test_selects_features_that_meet_popularity_threshold(spark):
    text = make_text(900, 1)
    ranks = rank_entropies(documents(spark, [(1, text), (2, None), (3, "short")]))
    entropies = fingerprints._window_entropies(
        np.frombuffer(text.encode(), np.uint8)
    ).tolist()
    frequency = Counter(entropies)
    assert [
        frequency[entropy] for entropy in sorted(frequency, key=ranks.item)
    ] == sorted(frequency.values())

    selection_windows = (
        range(max(0, i), min(i + 64, len(entropies)))
        for i in range(-63, len(entropies))
    )
    popularity = Counter(
        min(window, key=lambda i: ranks[entropies[i]]) for window in selection_windows
    )
    doc_indices, hashes = fingerprints._extract_features(
        ["", text, make_text(50, 2), text], ranks
    )
    assert (doc_indices == 1).sum() == sum(count >= 16 for count in popularity.values())
    assert hashes[doc_indices == 1].tolist() == hashes[doc_indices == 3].tolist()


def test_similarity_reflects_shared_content(spark):
    text = make_text(4000, 3)
    unrelated_text = make_text(4000, 4)
    midpoint = len(text) // 2
    variants = [
        text,
        text[:4000],
        text[:midpoint] + unrelated_text[midpoint:],
        unrelated_text,
        "tiny",
        "",
    ]
    rows = [(doc_id, text, variant) for doc_id, variant in enumerate(variants)]
    input_df = literal_frame(
        spark, rows, build_schema(DOCUMENTS_SCHEMA, changed=STRING)
    )
    fingerprinted_df = fingerprint_documents(input_df, new="changed")
    reverse_similarity = fingerprint_similarity("new_fingerprint", "fingerprint")
    actual_rows = collect_sorted_rows(
        fingerprinted_df.select("doc_id", "near_new", reverse_similarity, "fingerprint")
    )
    _, scores, reverse_scores, digests = zip(*actual_rows)
    assert scores == reverse_scores
    assert scores == pytest.approx([1, 0.95, 0.5, 0, 0, 0], abs=0.07)
    assert len(base64.b64decode(digests[0])) in (3 * 256, 4 * 256)


def test_handles_edge_cases_and_empty_input(spark):
    actual_rows = collect_sorted_rows(
        fingerprint_documents(documents(spark, make_edge_case_rows()), same="text")
    )
    assert Counter(row[0] for row in actual_rows) == Counter(
        doc_id for doc_id, _ in make_edge_case_rows()
    )
    assert {row[-1] for row in actual_rows} == {1}
    pairs = {(text, digest) for _, text, _, digest, *_ in actual_rows}
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
    assert dict(pairs)[""] == ""
    assert fingerprint_documents(documents(spark, [])).collect() == []
