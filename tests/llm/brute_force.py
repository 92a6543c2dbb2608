"""Brute-force reference implementations of the corpus operators, favouring clarity over speed."""

import re
from collections.abc import Sequence
from functools import cache

from xxhash import xxh64_intdigest


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def deduplicate_substrings(
    rows: Sequence[tuple], length: int
) -> list[tuple[int | None, int, list[str]]]:
    """Return each row's ID, word count, and words left after removing n-grams seen under a lower ID."""

    def extract_ngrams(doc_id: int | None, text: str | None) -> list[tuple[int, str]]:
        words = split(text) if doc_id is not None else []
        return [
            (i, " ".join(words[i : i + length])) for i in range(len(words) - length + 1)
        ]

    min_id_by_ngram = {}
    for doc_id, text in rows:
        for _, ngram in extract_ngrams(doc_id, text):
            min_id_by_ngram[ngram] = min(doc_id, min_id_by_ngram.get(ngram, doc_id))
    results = []
    for doc_id, text in rows:
        duplicate_starts = [
            i
            for i, ngram in extract_ngrams(doc_id, text)
            if min_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            i for start in duplicate_starts for i in range(start, start + length)
        }
        words = split(text)
        results.append(
            (
                doc_id,
                len(words),
                [w for i, w in enumerate(words) if i not in removed_positions],
            )
        )
    return results


@cache
def simhash(text: str | None) -> int:
    words = split(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    bits = (
        "1" if 2 * column.count("1") > len(hashes) else "0" for column in zip(*hashes)
    )
    return int("0" + "".join(bits), 2)


def find_hamming_components(
    fingerprints: set[int], radius: int
) -> dict[int, frozenset[int]]:
    """Map fingerprints to connected components, linking pairs within Hamming distance ``radius``."""
    unvisited, components = set(fingerprints), {}
    while unvisited:
        component = [unvisited.pop()]
        for current in component:
            neighbours = {
                other
                for other in unvisited
                if ((current ^ other) % 2**64).bit_count() <= radius
            }
            unvisited -= neighbours
            component += neighbours
        components |= dict.fromkeys(component, frozenset(component))
    return components


def edit_distance(left: str, right: str, max_edits: int) -> int | None:
    """Return the Levenshtein distance by recursive search, or None if it exceeds ``max_edits``."""

    def is_within_distance(a: str, b: str, edits: int) -> bool:
        if edits == 0 or a == b:
            return a == b
        while a[:1] == b[:1]:
            a, b = a[1:], b[1:]
        return any(
            is_within_distance(*suffixes, edits - 1)
            for suffixes in ((a[1:], b), (a, b[1:]), (a[1:], b[1:]))
        )

    return next(
        (
            edits
            for edits in range(max_edits + 1)
            if is_within_distance(left, right, edits)
        ),
        None,
    )


def find_overlap_positions(
    text: str, item: str, min_matches: int, max_substitutions: int
) -> set[int]:
    """Return the word positions in ``text`` covered by an overlap with a benchmark item."""
    text_words, item_words = (
        re.findall(r"[^\W_]+", value.casefold()) for value in (text, item)
    )
    min_matches = min(min_matches, len(item_words))
    covered = set()
    for offset in range(-len(item_words), len(text_words)):
        match_positions = [
            i
            for i, w in enumerate(item_words, offset)
            if 0 <= i < len(text_words) and text_words[i] == w
        ]
        for first, last in zip(match_positions, match_positions[min_matches - 1 :]):
            if last - first + 1 <= min_matches + max_substitutions:
                covered.update(range(first, last + 1))
    return covered
