"""Test that spaced seeds find the same benchmark overlaps as a brute-force search."""

import random
import re
from itertools import combinations

import pytest

from ridemill.llm import decontamination
from ridemill.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from ridemill.llm.jobs import find_benchmark_leaks
from ridemill.operators.frames import literal_frame
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.brute_force import find_overlap_positions
from tests.llm.making import (
    BENCHMARK_SCHEMA,
    documents,
    make_edge_case_rows,
    make_text,
    read_stored_rows,
    words,
)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="masks miss an overlap"):
        OverlapRule(masks=("11111111", "1111010111"))


@pytest.mark.parametrize("filter_bits", [2**28, 64])
def test_overlaps_match_brute_force_even_with_saturated_filter(
    spark, monkeypatch, filter_bits
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_BITS", filter_bits)
    rng = random.Random(0)
    items = [words(40, "long"), words(15, "exact"), words(9, "short")]
    cases = [
        (items[1], replaced_positions)
        for replaced_positions in combinations(range(15), 2)
    ]
    for item in items * 40:
        excerpt = item[rng.choice([0, 0, 1, 5]) : rng.choice([12, 13, 20, 40])]
        cases.append((excerpt, rng.sample(range(len(excerpt)), rng.randint(0, 4))))
    texts = []
    for case_id, (excerpt, replaced_positions) in enumerate(cases):
        passage = ", ".join(
            "other" if i in replaced_positions else w.upper()
            for i, w in enumerate(excerpt)
        )
        texts.append(
            f"{make_text(case_id % 3 * 4, case_id)} {passage}\n{make_text(case_id % 2, -case_id)}"
        )

    benchmark = literal_frame(spark, enumerate(map(" ".join, items)), BENCHMARK_SCHEMA)
    actual_rows = sorted(
        find_contamination(documents(spark, enumerate(texts)), benchmark).collect()
    )
    for row, text in zip(actual_rows, texts, strict=True):
        overlaps = [
            find_overlap_positions(text, " ".join(item), 13, 2) for item in items
        ]
        assert row.item_ids == [
            item_id for item_id, positions in enumerate(overlaps) if positions
        ]
        assert [i for span in row.spans for i in range(*span)] == sorted(
            set().union(*overlaps)
        )
        assert (row.contaminated, row.n_overlap_words) == (
            any(overlaps),
            sum(map(len, overlaps)),
        )
    assert all(row.contaminated for row in actual_rows[:105])


def test_flags_sample_documents_containing_a_benchmark_item(spark, sample):
    def normalise_text(text: str) -> str:
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalise_text(text)
        for (text,) in read_stored_rows(sample, "benchmark", "text")
    ]
    texts = [
        (doc_id, normalise_text(text))
        for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text")
    ]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    assert_same_rows(
        find_benchmark_leaks(spark, sample).select("doc_id", "contaminated"), expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, nothing_is_small):
    input_df = documents(spark, make_edge_case_rows())
    item = dict(make_edge_case_rows())[4]
    benchmark = literal_frame(
        spark, [(None, item), (1, None), (2, ""), (3, "x")] * 2, BENCHMARK_SCHEMA
    )
    actual_df = find_contamination(input_df, benchmark).select("doc_id", "contaminated")
    assert_same_rows(
        actual_df,
        [(doc_id, item in (text or "")) for doc_id, text in make_edge_case_rows()],
    )
    clean_rows = [
        row for row in collect_sorted_rows(input_df) if item not in (row[1] or "")
    ]
    assert collect_sorted_rows(drop_contaminated(input_df, benchmark)) == clean_rows


def test_handles_empty_tables(spark):
    rows = [(1, make_text(20, 0))]
    empty_benchmark, benchmark = (
        literal_frame(spark, items, BENCHMARK_SCHEMA) for items in ([], rows)
    )
    assert collect_sorted_rows(
        find_contamination(documents(spark, rows), empty_benchmark)
    ) == [(1, False, [], [], 0)]
    assert find_contamination(documents(spark, []), benchmark).collect() == []
