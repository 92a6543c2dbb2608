"""Tests for passage deduplication against brute-force text comparison of all windows."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from ridemill.llm import substrings
from ridemill.llm.jobs import dedupe_passages
from ridemill.llm.substrings import remove_duplicate_passages
from ridemill.llm.words import BASE, rolling_hashes
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.making import documents, make_edge_case_rows, make_text, read_stored_rows


def make_small_vocabulary_rows() -> list[tuple]:
    rng = random.Random(0)
    fragments = ["a ", "A ", "b\n", "b \t", "é\u00a0a\v"]
    return [
        (rng.randrange(99), "".join(rng.choices(fragments, k=n % 25)))
        for n in range(120)
    ]


def test_rolling_hash_matches_polynomial_hash_of_each_window():
    values = np.random.default_rng(0).integers(0, 2**64, 30, np.uint64)
    powers = [pow(BASE, -n, 2**64) for n in range(7)]
    expected = [
        sum(int(v) * p for v, p in zip(values[n:], powers)) % 2**64 for n in range(24)
    ]
    assert rolling_hashes(values, 7).tolist() == expected


@pytest.mark.parametrize(
    ("rows", "length"),
    [(make_small_vocabulary_rows(), 5), (make_edge_case_rows(), 50), ([], 50)],
    ids=["ties", "odd", "none"],
)
def test_retained_words_match_brute_force(spark, rows, length):
    result_rows = remove_duplicate_passages(documents(spark, rows), length).collect()
    actual = [
        (row.doc_id, row.n_words, brute_force.split(row.text)) for row in result_rows
    ]
    assert sorted(actual, key=str) == sorted(
        brute_force.deduplicate_substrings(rows, length), key=str
    )


def test_merges_removed_intervals_and_preserves_whitespace(spark):
    rows = [(1, "a b c d . a b c"), (2, " x\n\na b c d  y\tb c d a b c")]
    assert collect_sorted_rows(
        remove_duplicate_passages(documents(spark, rows), 3)
    ) == [
        (1, "a b c d . a b c", 8, 0, []),
        (2, " x\n\ny\t", 12, 10, [{"start": 1, "end": 5}, {"start": 6, "end": 12}]),
    ]


@pytest.mark.parametrize("at_once", [2000, 1])
def test_window_shared_by_all_documents_does_not_skew_buckets(at_once):
    batch = pa.record_batch({"doc_id": range(2000), "version": [0] * 2000})
    texts = [make_text(50, 0)] * at_once
    cache = substrings._RecentWindowCache()
    bucket_sizes = Counter()
    for start in range(0, 2000, at_once):
        packed_windows = substrings._emit_windows(
            texts, batch.slice(start, at_once), 50, 20, cache
        )
        bucket_sizes.update(
            dict(zip(packed_windows["bucket"], map(len, packed_windows["records"])))
        )
    assert max(bucket_sizes.values()) < bucket_sizes.total() / 10


def test_packed_windows_are_independent_of_row_order_within_partition(spark):
    forward_result, reversed_result = (
        substrings._build_packed_windows(
            documents(spark, rows).coalesce(1), 5, 20
        ).collect()
        for rows in (make_small_vocabulary_rows(), make_small_vocabulary_rows()[::-1])
    )
    assert forward_result == reversed_result


def test_texts_sharing_a_doc_id_aggregate_windows_separately(spark, nothing_is_small):
    old_passage = make_text(50, "old")
    new_passage = make_text(50, "new")
    rows = [(0, old_passage), *((n, make_text(50, n)) for n in range(1, 300))]
    rows += [
        (300, f"{make_text(50, n)} | {old_passage} | {new_passage}")
        for n in range(1, 300)
    ]
    input_df = documents(spark, rows)
    duplicates_df = substrings.find_duplicate_windows(input_df)
    assert (
        collect_sorted_rows(duplicates_df.selectExpr("doc_id", "size(hashes)"))
        == [(300, 2)] * 299
    )
    trimmed_df = remove_duplicate_passages(input_df).filter("n_removed > 0")
    assert (
        collect_sorted_rows(trimmed_df.select("text"))
        == [(f"| | {new_passage}",)] * 299
    )


def test_matches_brute_force_with_window_cache_hits_and_evictions(spark):
    rng = random.Random(0)
    passages = [make_text(60, n) for n in range(3000)]
    rows = [
        (rng.randrange(400), " ".join(rng.choices(passages, k=9))) for _ in range(600)
    ]
    result_rows = remove_duplicate_passages(
        documents(spark, rows).coalesce(1)
    ).collect()
    actual = [
        (row.doc_id, row.n_words, brute_force.split(row.text)) for row in result_rows
    ]
    assert sorted(actual) == sorted(brute_force.deduplicate_substrings(rows, 50))


def test_duplicate_rows_aggregate_windows_once(spark):
    rows = [(1, make_text(60, 0)), *[(2, make_text(60, 0))] * 500]
    duplicates_df = substrings.find_duplicate_windows(documents(spark, rows))
    assert collect_sorted_rows(duplicates_df.selectExpr("doc_id", "size(hashes)")) == [
        (2, 11)
    ]


def test_sample_matches_brute_force(spark, sample):
    rows = read_stored_rows(sample, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained),
            sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, n_words, retained in brute_force.deduplicate_substrings(rows, 50)
    ]
    assert_same_rows(dedupe_passages(spark, sample).drop("removed"), expected)
