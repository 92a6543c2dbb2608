"""Detect license texts and notices, even when reworded, rewrapped or inside comments.

Templates are winnowed (Schleimer et al., 2003) into a small inverted index of word-bigram hashes
that is shipped to every task. Where enough of a template's fingerprints occur along one diagonal
of a document, a banded local alignment gives the span and coverage of the match.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame

from ridemill.llm.arrays import sliding_minimum
from ridemill.llm.batches import make_text_udf
from ridemill.llm.corpus import document_id, text_or_empty
from ridemill.llm.license_texts import TEMPLATES, Template
from ridemill.llm.words import rolling_hashes, split_words

MIN_COVERAGE = 0.8
# Keep the minimum of every three bigram hashes, so any four consecutive words have a fingerprint.
GRAM_WORDS, WINNOW_WINDOW = 2, 3
# Maximum number of words a match may drift from its first fingerprint's diagonal.
ALIGNMENT_BAND = 32
MATCH_SCORE, MISMATCH_COST, GAP_COST = 2, 1, 1
# Templates are shipped to every task, so their total word count is capped.
MAX_TEMPLATE_WORDS = 2_000_000


class _IndexedTemplate(NamedTuple):
    license: str
    words: np.ndarray
    key_words: frozenset[int]
    min_fingerprints: float


class _TemplateIndex(NamedTuple):
    wordings: list[_IndexedTemplate]
    postings: dict[int, list[tuple[int, int]]]
    sorted_hashes: np.ndarray


class _Match(NamedTuple):
    score: int
    first: int
    last: int
    license: str
    coverage: float


def _word_hashes(text: str) -> np.ndarray:
    return split_words([text], folded=True).hashes()


def winnow(hashes: np.ndarray, window: int = WINNOW_WINDOW) -> np.ndarray:
    """Return the distinct positions of the minimum hash in each sliding ``window``."""
    order = np.argsort(hashes, kind="stable")
    return np.unique(
        order[sliding_minimum(np.argsort(order), min(window, len(hashes)))]
    )


def _build_index(templates: Sequence[Template], min_coverage: float) -> _TemplateIndex:
    # A changed word invalidates every n-gram that contains it; allow for twice the expected loss.
    min_hit_ratio = 1 - 2 * GRAM_WORDS * (1 - min_coverage)
    entries, postings = [], defaultdict(list)
    for template_id, template in enumerate(templates):
        words = _word_hashes(template.text)
        if len(words) < GRAM_WORDS:
            raise ValueError(
                f"a template for {template.license} has under {GRAM_WORDS} words"
            )
        ngrams = rolling_hashes(words, GRAM_WORDS)
        positions = winnow(ngrams).tolist()
        for position in positions:
            postings[int(ngrams[position])].append((template_id, position))
        key_words = frozenset(_word_hashes(template.key_words).tolist())
        entries.append(
            _IndexedTemplate(
                template.license, words, key_words, min_hit_ratio * len(positions)
            )
        )
    if not 0 < sum(len(entry.words) for entry in entries) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have between 1 and {MAX_TEMPLATE_WORDS} words"
        )
    return _TemplateIndex(
        entries, dict(postings), np.array(sorted(postings), np.uint64)
    )


def align(
    template: np.ndarray, words: np.ndarray, diagonal: int, band: int
) -> tuple[int, list]:
    """Return the score and matched word positions of the best banded local alignment.

    Row ``i`` of the score matrix covers words ``i + diagonal - band`` to ``i + diagonal + band``.
    Ties go to the alignment that ends first.
    """
    columns = np.arange(2 * band + 1)
    positions = np.arange(len(template))[:, None] + diagonal - band + columns
    in_bounds = (positions >= 0) & (positions < len(words))
    is_match = in_bounds & (words.take(positions, mode="clip") == template[:, None])
    gains = np.where(is_match, MATCH_SCORE, -MISMATCH_COST)
    gap_costs = GAP_COST * columns
    scores = np.zeros((len(template) + 1, len(columns) + 1), np.int64)
    for prev_row, row, gain in zip(scores, scores[1:], gains):
        best = np.maximum(np.maximum(prev_row[:-1] + gain, prev_row[1:] - GAP_COST), 0)
        row[:-1] = np.maximum.accumulate(best + gap_costs) - gap_costs
    row, column = min(np.argwhere(scores == scores.max()).tolist(), key=sum)
    matched = []
    while score := scores[row, column]:
        if score == scores[row - 1, column] + gains[row - 1, column]:
            row -= 1
            if is_match[row, column]:
                matched.append(int(positions[row, column]))
        elif score == scores[row - 1, column + 1] - GAP_COST:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return int(scores.max()), matched[::-1]


def _match_template(
    template: _IndexedTemplate,
    words: np.ndarray,
    hits: list[tuple[int, int]],
    min_coverage: float,
) -> Iterator[_Match]:
    """Yield a template's matches in one text. ``hits`` are sorted (text, template) positions."""
    text_positions, template_positions = np.array(hits).T
    diagonals = text_positions - template_positions
    length = len(template.words)
    band = min(ALIGNMENT_BAND, length // 2)
    min_start, seen_diagonals = 0, set()
    for i, (text_pos, diagonal) in enumerate(
        zip(text_positions.tolist(), diagonals.tolist())
    ):
        if text_pos < min_start or diagonal in seen_diagonals:
            continue
        seen_diagonals.add(diagonal)
        start = max(min_start, diagonal - band)
        stop = diagonal + length + band
        nearby = slice(i, np.searchsorted(text_positions, stop))
        in_band = template_positions[nearby][abs(diagonals[nearby] - diagonal) <= band]
        if len(set(in_band.tolist())) < template.min_fingerprints:
            continue
        region = words[start:stop]
        if not template.key_words.issubset(region.tolist()):
            continue
        score, matched = align(template.words, region, diagonal - start, band)
        coverage = len(matched) / length
        if coverage >= min_coverage and template.key_words.issubset(
            region[matched].tolist()
        ):
            min_start = start + matched[-1] + 1
            yield _Match(
                score,
                start + matched[0],
                start + matched[-1],
                template.license,
                coverage,
            )


def _resolve_overlapping_matches(matches: list[_Match], n_words: int) -> list[_Match]:
    covered, selected = np.zeros(n_words, bool), []
    for match in sorted(matches, key=lambda m: (-m.score, -m.coverage, *m[1:])):
        if not covered[match.first : match.last + 1].any():
            covered[match.first : match.last + 1] = True
            selected.append(match)
    return sorted(selected, key=lambda m: m.first)


def _find_matches(
    words: np.ndarray,
    positions_by_ngram: dict[int, list[int]],
    index: _TemplateIndex,
    min_coverage: float,
) -> Iterator[_Match]:
    """Yield all matches in one text, skipping templates with too few hits or missing keywords."""
    hits_by_template = defaultdict(list)
    vocabulary = set(words.tolist())
    for ngram, text_positions in positions_by_ngram.items():
        for template_id, template_pos in index.postings[ngram]:
            hits_by_template[template_id].append((text_positions, template_pos))
    for template_id, ngram_hits in hits_by_template.items():
        template = index.wordings[template_id]
        if (
            len(ngram_hits) >= template.min_fingerprints
            and template.key_words <= vocabulary
        ):
            hits = sorted(
                (pos, template_pos)
                for text_positions, template_pos in ngram_hits
                for pos in text_positions
            )
            yield from _match_template(template, words, hits, min_coverage)


def _scan_texts(
    texts: list[str], index: _TemplateIndex, min_coverage: float
) -> list[list[tuple]]:
    words = split_words(texts, folded=True)
    hashes = words.hashes()
    ngrams = rolling_hashes(hashes, GRAM_WORDS)
    nearest = index.sorted_hashes.take(
        np.searchsorted(index.sorted_hashes, ngrams), mode="clip"
    )
    positions = np.flatnonzero(nearest == ngrams)
    hits = defaultdict(lambda: defaultdict(list))
    for position, text_index in zip(
        positions, np.searchsorted(words.bounds, positions, "right") - 1
    ):
        hits[text_index][int(ngrams[position])].append(
            int(position - words.bounds[text_index])
        )
    results = [[] for _ in texts]
    for text_index, positions_by_ngram in hits.items():
        text_slice = slice(*words.bounds[text_index : text_index + 2])
        matches = list(
            _find_matches(hashes[text_slice], positions_by_ngram, index, min_coverage)
        )
        results[text_index] = [
            (
                m.license,
                m.coverage,
                words.starts[text_slice][m.first],
                words.ends[text_slice][m.last],
            )
            for m in _resolve_overlapping_matches(
                matches, text_slice.stop - text_slice.start
            )
        ]
    return results


def license_matches(
    text: Column | str,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> Column:
    """Return a text's matches in order, each with ``license``, ``coverage``, ``start`` and ``end``.

    Offsets are in code points. Matching ignores case and punctuation, and coverage is the fraction
    of template words matched. Where matches overlap, only the best alignment is kept, with ties
    broken by license name.
    """
    if not 0 < min_coverage <= 1:
        raise ValueError("min_coverage must be above 0 and at most 1")
    scan = partial(
        _scan_texts,
        index=_build_index(templates, min_coverage),
        min_coverage=min_coverage,
    )
    match_schema = "struct<license string, coverage double, start long, end long>"
    return make_text_udf(scan, f"array<{match_schema}>")(text)


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return each row's ``doc_id``, distinct ``licenses``, maximum ``coverage`` and ``matches``.

    Requires no shuffle. Texts with no match, including null or empty ones, get empty arrays and a
    coverage of 0.
    """
    matches = license_matches(text_or_empty(), templates, min_coverage).alias("matches")
    return documents.select(document_id(), matches).selectExpr(
        "doc_id",
        "array_sort(array_distinct(matches.license)) AS licenses",
        "coalesce(array_max(matches.coverage), 0D) AS coverage",
        "matches",
    )
