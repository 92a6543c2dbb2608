"""Tests for the edit-distance join and line deduplication against a brute-force reference."""

import random
import re
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from ridemill.llm import edit_join, shuffling
from ridemill.llm.edit_join import (
    bounded_edit_distance,
    find_earliest_similar_lines,
    find_similar_line_pairs,
)
from ridemill.llm.lines import remove_duplicate_lines
from ridemill.operators.frames import literal_frame
from ridemill.schemas import LONG, STRING, build_schema
from ridemill.sources.workspace import stage
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.brute_force import edit_distance
from tests.llm.making import documents, make_edge_case_rows, make_text


def make_near_duplicate_lines(
    seed: int, lengths: list[int], lines_per_length: int
) -> list[str]:
    """For each length, generate variants of a base line with up to three random edits each."""
    rng, lines = random.Random(seed), []
    for length in lengths:
        base = "".join(rng.choices("ab é🙂", k=length))
        for line in [base] * lines_per_length:
            for _ in range(rng.randint(0, 3)):
                pos = rng.choice([0, len(line), rng.randint(0, len(line))])
                line = (
                    line[:pos]
                    + rng.choice(["", "a", "🙂"])
                    + line[pos + rng.randint(0, 1) :]
                )
            lines.append(line)
    return lines


def test_bit_parallel_edit_distance_matches_brute_force_on_short_strings(spark):
    strings = [
        "".join(letters) for n in range(6) for letters in product("a🙂", repeat=n)
    ]
    pairs = list(product(strings, repeat=2))
    pairs_df = literal_frame(spark, pairs, build_schema(one=STRING, other=STRING))
    chars_df = pairs_df.withColumns(
        {"a": F.split("one", ""), "b": F.split("other", "")}
    )
    result_df = chars_df.select(
        "one", "other", *(bounded_edit_distance("a", "b", k) for k in (0, 2, 4))
    )
    assert_same_rows(
        result_df, [(*p, *(edit_distance(*p, k) for k in (0, 2, 4))) for p in pairs]
    )


@pytest.mark.parametrize(
    ("max_edits", "crowd_limit", "lengths"),
    [
        (1, 999, [1, 16, 64]),
        (2, 999, [0, 3, 17, 32, 63, 257]),
        (3, 999, [5, 18, 128]),
        (2, 8, [9]),
    ],
)
def test_join_finds_all_pairs_with_and_without_skew_splitting(
    spark, max_edits, crowd_limit, lengths
):
    lines = list(
        enumerate(sorted(set(make_near_duplicate_lines(max_edits, lengths, 40))))
    )
    lines_df = literal_frame(spark, lines, build_schema(line_id=LONG, line=STRING))
    result_df = find_similar_line_pairs(lines_df, max_edits, crowd_limit)
    pairs = [
        (m, n, edit_distance(a, b, max_edits))
        for (m, a), (n, b) in combinations(lines, 2)
    ]
    assert_same_rows(
        result_df.selectExpr(
            "least(one_id, other_id)", "greatest(one_id, other_id)", "distance"
        ),
        [pair for pair in pairs if pair[2] is not None],
    )


@pytest.mark.parametrize(
    ("crowd_limit", "lengths"), [(999, [0, 3, 17, 32, 63, 257]), (8, [9])]
)
def test_matches_each_line_to_earliest_similar_line(spark, crowd_limit, lengths):
    lines = sorted(set(make_near_duplicate_lines(7, lengths, 50)))
    random.Random(1).shuffle(lines)
    expected = {}
    for (m, a), (n, b) in combinations(enumerate(lines), 2):
        if (distance := edit_distance(a, b, 2)) is not None:
            expected.setdefault(n, (n, m, distance))
    lines_df = literal_frame(
        spark, enumerate([*lines, None]), build_schema(line_id=LONG, line=STRING)
    )
    assert_same_rows(
        find_earliest_similar_lines(lines_df, 2, crowd_limit), list(expected.values())
    )


def test_near_duplicates_avoid_quadratic_comparisons(spark, monkeypatch):
    base = make_text(12, "crowd")
    pair_counts = []
    original_distances = edit_join._distances

    def spy_distances(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_distances(pairs_df, *args)

    monkeypatch.setattr(edit_join, "_distances", spy_distances)
    variants = [
        base[:pos] + digit + base[pos + 1 :]
        for pos in range(len(base))
        for digit in "01234567"
    ]
    # The first line shares a segment with most variants but is too many edits from all of them.
    lines = [base[:-20] + "?" * 20, *variants]
    lines_df = literal_frame(
        spark, enumerate(lines), build_schema(line_id=LONG, line=STRING)
    )
    result_df = find_earliest_similar_lines(lines_df, 2).select("line_id", "source")
    assert_same_rows(result_df, [(n, 1) for n in range(2, len(lines))])
    assert sum(pair_counts) <= 5 * len(lines)


def test_removes_duplicates_of_earlier_lines(spark, nothing_is_small):
    lines = make_near_duplicate_lines(5, [0, 4, 20, 21, 64, 300], 30)
    random.Random(0).shuffle(lines)

    def is_duplicate(line: str, earlier: str) -> bool:
        return (
            edit_distance(line, earlier, 2 * (min(len(line), len(earlier)) >= 20))
            is not None
        )

    keep_mask = [
        not (a.strip() and any(is_duplicate(a, b) for b in lines[:n]))
        for n, a in enumerate(lines)
    ]
    starts = range(0, len(lines), 6)
    rows = [(n, "\n".join(lines[n : n + 6])) for n in reversed(starts)]
    retained_by_doc = {
        n: [lines[m] for m in range(n, n + 6) if keep_mask[m]] for n in starts
    }
    assert_same_rows(
        remove_duplicate_lines(documents(spark, rows)).drop("removed", "original"),
        [
            (n, "\n".join(doc_lines), 6, 6 - len(doc_lines))
            for n, doc_lines in retained_by_doc.items()
        ],
    )


def test_removals_record_source_and_plans_avoid_python_udfs(spark, monkeypatch, capsys):
    monkeypatch.setattr(
        shuffling, "stage", lambda df, name: df.explain() or stage(df, name)
    )
    rows = [
        (1, "Title\nSign up for our letters"),
        (2, "Sign up for your letters!\n\nTitle"),
    ]
    result_df = remove_duplicate_lines(documents(spark, rows))
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    removals_df = result_df.select("doc_id", F.inline("removed"))
    assert collect_sorted_rows(removals_df) == [(2, 0, 1, 1, 2), (2, 2, 1, 0, 0)]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    shared_text = dict(rows).get(4)
    expected = [
        (
            doc_id,
            (
                text.removesuffix(shared_text).removesuffix("\n")
                if (doc_id or 0) > 4
                else text
            ),
        )
        for doc_id, text in rows
    ]
    result_df = remove_duplicate_lines(documents(spark, rows))
    assert_same_rows(result_df.select("doc_id", "text"), expected)
