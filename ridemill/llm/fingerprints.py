"""Similarity digests that store a text's least probable byte windows in a chain of Bloom filters.

Based on Roussev, "Data Fingerprinting with Similarity Digests" (2010). Each 64-byte window is
ranked by how rare its entropy is in the corpus. A window that outranks its neighbours often enough
is a *feature*. Selection depends only on nearby bytes, so texts that share a passage also share
its features.
"""

import base64
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ridemill.llm.arrays import find_runs, mix64, sliding_minimum
from ridemill.llm.batches import Columns, make_arrow_udf, map_texts, make_text_udf
from ridemill.llm.corpus import document_id, text_or_empty

WINDOW_BYTES = 64
# Entropy is scaled to 0..1000. Windows at or below the floor (e.g. byte runs) are uninformative.
ENTROPY_LEVELS, ENTROPY_FLOOR = 1001, 100
# A feature is the rarest window in at least 16 of the 64-window neighbourhoods that contain it.
NEIGHBOURHOOD, POPULARITY = 64, 16
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5
# Overlap only counts once it is this many standard deviations above that of unrelated filters.
NOISE_MARGIN = 4

_UNRANKED = ENTROPY_LEVELS
# n * log2(n) for each possible byte count in a window, in fixed point so that sums are exact.
_COUNTS = np.arange(WINDOW_BYTES + 1)
_ENTROPY_TERMS = np.rint(_COUNTS * np.log2(np.maximum(_COUNTS, 1)) * 4096).astype(
    np.int32
)


def _window_entropies(data: np.ndarray) -> np.ndarray:
    """Compute each window's entropy level incrementally from the bytes entering and leaving it."""
    equal_before, equal_after = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        equal = (data[distance:] == data[:-distance]).view(np.uint8)
        equal_before[distance:] += equal
        equal_after[:-distance] += equal
    term_deltas = np.diff(_ENTROPY_TERMS)
    window_deltas = term_deltas.take(equal_before)
    window_deltas[WINDOW_BYTES:] -= term_deltas.take(equal_after[:-WINDOW_BYTES])
    term_sums = np.cumsum(window_deltas, dtype=np.int32)[WINDOW_BYTES - 1 :]
    return (_ENTROPY_TERMS[-1] - term_sums) * (ENTROPY_LEVELS - 1) // _ENTROPY_TERMS[-1]


def _build_window_buffer(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated text bytes, each text's start offset and each window's entropy.

    Texts are ``NEIGHBOURHOOD`` bytes apart. Windows not fully inside one text get zero entropy.
    """
    encoded = [text.encode() for text in texts]
    data = np.frombuffer(bytes(NEIGHBOURHOOD).join([b"", *encoded, b""]), np.uint8)
    starts = np.cumsum(
        [NEIGHBOURHOOD, *(len(text) + NEIGHBOURHOOD for text in encoded)]
    )
    entropies = _window_entropies(data)
    for start in starts.tolist():
        entropies[max(0, start - NEIGHBOURHOOD - WINDOW_BYTES + 1) : start] = 0
    return data, starts, entropies


def rank_entropies(documents: DataFrame) -> np.ndarray:
    """Rank entropy levels by frequency across all document windows; the rarest has rank 0.

    Fingerprints are only comparable if built with the same ranks, so reuse these for later batches.
    """

    def count_entropy_levels(texts: list[str], _: pa.RecordBatch) -> Columns:
        counts = np.bincount(_build_window_buffer(texts)[2])
        return {"level": np.flatnonzero(counts), "windows": counts[counts > 0]}

    level_counts = map_texts(
        documents.select(text_or_empty()),
        count_entropy_levels,
        "level long, windows long",
    )
    frequency = np.zeros(ENTROPY_LEVELS, np.int64)
    for level, n_windows in level_counts.groupBy("level").sum("windows").collect():
        frequency[level] = n_windows
    ranks = np.argsort(np.argsort(frequency, kind="stable"))
    ranks[: ENTROPY_FLOOR + 1] = _UNRANKED
    return ranks


def _extract_features(
    texts: list[str], ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each text's distinct features, in order of appearance."""
    data, starts, entropies = _build_window_buffer(texts)
    rank_keys = (ranks << 32).take(entropies) | np.arange(len(entropies))
    minima = sliding_minimum(rank_keys, NEIGHBOURHOOD)
    run_starts, run_lengths = find_runs(minima)
    selected = minima[run_starts[run_lengths >= POPULARITY]]
    offsets = selected[selected >> 32 != _UNRANKED] & 0xFFFFFFFF
    hashes = np.zeros(len(offsets), np.uint64)
    for lane in sliding_window_view(data, WINDOW_BYTES)[offsets].view("<u8").T:
        hashes = mix64(hashes ^ lane)
    text_indices = np.searchsorted(starts, offsets, "right") - 1
    unique_indices = np.sort(
        np.unique(hashes + text_indices.astype(np.uint64), return_index=True)[1]
    )
    return text_indices[unique_indices], hashes[unique_indices]


def _compute_digests(texts: list[str], ranks: np.ndarray) -> list[str]:
    text_indices, hashes = _extract_features(texts, ranks)
    featureless = [
        i for i in np.setdiff1d(np.arange(len(texts)), text_indices) if texts[i]
    ]
    text_hashes = np.array(
        [xxh64_intdigest(texts[i].encode()) for i in featureless], np.uint64
    )
    insert_at = np.searchsorted(text_indices, featureless)
    text_indices, hashes = np.insert(text_indices, insert_at, featureless), np.insert(
        hashes, insert_at, text_hashes
    )

    counts = np.bincount(text_indices, minlength=len(texts))
    chain_bounds = np.concatenate([[0], np.cumsum(-(-counts // FEATURES_PER_FILTER))])
    feature_indices = (
        np.arange(len(text_indices)) - (np.cumsum(counts) - counts)[text_indices]
    )
    filter_indices = chain_bounds[text_indices] + feature_indices // FEATURES_PER_FILTER
    bits = np.zeros((chain_bounds[-1], FILTER_BITS), bool)
    for _ in range(BITS_PER_FEATURE):
        hashes, bit_indices = np.divmod(hashes, FILTER_BITS)
        bits[filter_indices, bit_indices] = True
    filters = np.packbits(bits, axis=1)
    return [
        base64.b64encode(filters[a:b].tobytes()).decode()
        for a, b in zip(chain_bounds, chain_bounds[1:])
    ]


def fingerprint(text: Column | str, ranks: np.ndarray) -> Column:
    """Return a text's base64-encoded Bloom filter chain, about 4% of the size of a long text.

    A text too short or repetitive to have features is hashed whole as a single feature. Null or
    empty text gives an empty fingerprint. Identical texts have identical fingerprints.
    """
    return make_text_udf(partial(_compute_digests, ranks=ranks), "string")(text)


def _decode_bloom_filters(digest: str) -> tuple[np.ndarray, np.ndarray]:
    filters = np.frombuffer(base64.b64decode(digest), np.uint64).reshape(
        -1, FILTER_BITS // 64
    )
    return filters, np.bitwise_count(filters).sum(axis=1, dtype=float)


def _containment_score(one: str | None, other: str | None) -> float:
    if not one or not other or one == other:
        return float((one or "") == (other or ""))
    chains = map(_decode_bloom_filters, sorted([one, other]))
    (smaller, smaller_bits), (larger, larger_bits) = sorted(
        chains, key=lambda chain: chain[1].sum()
    )
    fill_ratio = larger_bits / FILTER_BITS
    matched_bits = 0.0
    for bloom_filter, set_bits in zip(smaller, smaller_bits):
        overlap = np.bitwise_count(larger & bloom_filter).sum(axis=1)
        variance = (
            set_bits * (1 - set_bits / FILTER_BITS) * fill_ratio * (1 - fill_ratio)
        )
        noise = set_bits * fill_ratio + NOISE_MARGIN * np.sqrt(variance)
        max_overlap = np.minimum(set_bits, larger_bits)
        matched_bits += max(
            0.0,
            (
                max_overlap * (overlap - noise) / np.maximum(max_overlap - noise, 1)
            ).max(),
        )
    return min(1.0, matched_bits / smaller_bits.sum())


def fingerprint_similarity(one: Column | str, other: Column | str) -> Column:
    """Score the containment of the smaller fingerprint in the larger, from 0 to 1.

    Each filter of the smaller one is scored by its best bit overlap, scaled so that chance gives 0
    and full containment 1. The score is symmetric. Equal fingerprints score 1, even if empty; an
    empty or null fingerprint scores 0 against a non-empty one.
    """

    def score_pairs(left: pa.Array, right: pa.Array) -> list[float]:
        return list(map(_containment_score, left.to_pylist(), right.to_pylist()))

    return make_arrow_udf(score_pairs, "double")(one, other)


def fingerprint_documents(
    documents: DataFrame, ranks: np.ndarray | None = None, **versions: str
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``fingerprint``; ranks default to those of ``documents``.

    ``versions`` maps names to other text columns to compare against. ``draft="old_text"`` adds
    ``draft_text``, ``draft_fingerprint`` and the similarity score ``near_draft``.
    """
    ranks = rank_entropies(documents) if ranks is None else ranks
    version_cols = (
        F.col(column).alias(f"{name}_text") for name, column in versions.items()
    )
    digests = {
        f"{name}_fingerprint": fingerprint(f"{name}_text", ranks) for name in versions
    }
    scores = {
        f"near_{name}": fingerprint_similarity("fingerprint", f"{name}_fingerprint")
        for name in versions
    }
    return (
        documents.select(document_id(), text_or_empty(), *version_cols)
        .withColumns({"fingerprint": fingerprint("text", ranks), **digests})
        .withColumns(scores)
    )
