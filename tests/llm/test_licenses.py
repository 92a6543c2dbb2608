"""Test that license scans detect exact and modified texts and distinguish similar licenses."""

import random
import textwrap

import numpy as np
import pytest

from ridemill.llm.jobs import list_licenses
from ridemill.llm.license_texts import TEMPLATES
from ridemill.llm.licenses import align, scan_licenses, winnow
from tests.comparing import assert_same_rows
from tests.llm.making import documents, make_edge_case_rows, make_text, read_stored_rows


def collect_license_matches(spark, texts: list[str]) -> list[list[tuple]]:
    rows = sorted(scan_licenses(documents(spark, enumerate(texts))).collect())
    return [
        [
            (match.license, match.coverage, text[match.start : match.end])
            for match in row.matches
        ]
        for row, text in zip(rows, texts, strict=True)
    ]


def test_winnowing_selects_minimum_hash_per_window():
    hashes = np.random.default_rng(0).integers(0, 9, 200)
    assert set(winnow(hashes, 4)) == {
        i + hashes[i : i + 4].argmin() for i in range(197)
    }


@pytest.mark.parametrize("band", [2, 40])
def test_alignment_score_matches_smith_waterman_reference(band):
    for seed in range(40):
        template, words = np.random.default_rng(seed).integers(0, 4, (2, 20))
        scores = {}
        for i, template_word in enumerate(template):
            for j in range(max(0, i + 1 - band), min(len(words), i + 2 + band)):
                diagonal_score = scores.get((i - 1, j - 1), 0) + (
                    2 if words[j] == template_word else -1
                )
                scores[i, j] = max(
                    0,
                    diagonal_score,
                    scores.get((i - 1, j), 0) - 1,
                    scores.get((i, j - 1), 0) - 1,
                )
        assert align(template, words, 1, band)[0] == max(scores.values())


def test_each_template_matches_only_its_own_license(spark):
    texts = [
        f"é🙂 {make_text(40, i)}\n{template.text}\n{make_text(9, i)}"
        for i, template in enumerate(TEMPLATES)
    ]
    expected = [
        [(template.license, 1, template.text.strip("."))] for template in TEMPLATES
    ]
    assert collect_license_matches(spark, texts) == expected


def test_detects_modified_license_in_comment_and_reports_coverage(spark):
    words = TEMPLATES[0].text.replace("/", " ").split()
    modified_words = list(words)
    edit_positions = sorted(
        random.Random(0).sample(range(5, len(words) - 5, 4), 18), reverse=True
    )
    for i, position in enumerate(edit_positions):
        modified_words[position : position + 1] = [
            [],
            ["xyz"],
            ["xyz", words[position]],
        ][i % 3]
    comment = textwrap.indent(textwrap.fill(" ".join(modified_words).swapcase()), " * ")
    (match,), truncated_text_matches = collect_license_matches(
        spark, [f"/*\n{comment}\n */", " ".join(words[:80])]
    )
    assert match == ("MIT", pytest.approx(1 - 12 / len(words)), comment[3:-1])
    assert truncated_text_matches == []


def test_matches_every_occurrence_and_ignores_unknown_licenses(spark):
    texts = [
        "All rights reserved. " * 30,
        "Released under the Acme License.",
        "rights reserved",
    ]
    assert [len(matches) for matches in collect_license_matches(spark, texts)] == [
        30,
        0,
        0,
    ]


def test_repeated_common_phrase_does_not_match(spark):
    texts = ["of the software " * 60_000, "licensed under the " * 60_000]
    assert collect_license_matches(spark, texts) == [[], []]


def test_detects_all_notices_in_sample(spark, sample):
    notices = {
        "All-Rights-Reserved": "All rights reserved.",
        "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
        "GPL-3.0": "licensed under the GNU General Public License, version 3.",
        "MIT": "Released under the MIT License.",
    }
    licenses_by_doc = dict(
        list_licenses(spark, sample).select("doc_id", "licenses").collect()
    )
    for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text"):
        assert licenses_by_doc[doc_id] == [
            name for name, notice in notices.items() if notice in text
        ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    assert_same_rows(
        scan_licenses(documents(spark, rows)),
        [(doc_id, [], 0.0, []) for doc_id, _ in rows],
    )
