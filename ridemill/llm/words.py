"""Vectorised word splitting and n-gram hashing for batches of texts."""

import sys
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from xxhash import xxh64_intdigest

WHITE_SPACE = " \t\n\v\f\r"
# Large odd multipliers with well-mixed bits; each defines a separate polynomial hash.
BASE = 0x9E3779B97F4A7C15
OTHER_BASE = 0xD1342543DE82EF95


class WordBatch(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``.

    ``codes`` index the ``vocabulary``; ``starts`` and ``ends`` are code point offsets into each
    word's source text.
    """

    vocabulary: list[str]
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        vocab_hashes = map(xxh64_intdigest, map(str.encode, self.vocabulary))
        return np.fromiter(vocab_hashes, np.uint64, len(self.vocabulary))[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within one text."""
        text_ends = np.repeat(self.bounds[1:], np.diff(self.bounds))
        return np.flatnonzero(np.arange(length, len(text_ends) + length) <= text_ends)


@cache
def _word_character_mask(folded: bool) -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    if folded:
        return np.char.isalnum(code_points.view("U1"))
    return ~np.isin(code_points, [ord(space) for space in WHITE_SPACE])


def split_words(texts: list[str], folded: bool = False) -> WordBatch:
    """Split texts into words on ASCII whitespace.

    If ``folded``, words are instead case-folded runs of letters and digits.
    """
    joined = f" {' '.join(texts)} "
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    in_word = _word_character_mask(folded).take(code_points)
    edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]

    # Dictionary-encode in Arrow so that Python handles each distinct word only once.
    offsets = np.concatenate([[0], np.cumsum(ends - starts) * code_points.itemsize])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(code_points[in_word])]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    word_index_by_code = np.empty(len(encoded.dictionary), np.intp)
    word_index_by_code[codes] = np.arange(len(codes))
    spans = map(
        slice, starts[word_index_by_code].tolist(), ends[word_index_by_code].tolist()
    )
    vocabulary = map(joined.__getitem__, spans)

    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    bounds = np.searchsorted(starts, text_starts)
    text_offsets = np.repeat(text_starts[:-1], np.diff(bounds))
    vocabulary = list(map(str.casefold, vocabulary) if folded else vocabulary)
    return WordBatch(
        vocabulary, codes, starts - text_offsets, ends - text_offsets, bounds
    )


def rolling_hashes(hashes: np.ndarray, length: int, base: int = BASE) -> np.ndarray:
    """Compute the Rabin-Karp hash, modulo 2**64, of each window of ``length`` values.

    Each hash is a difference of two prefix sums, so the cost does not depend on the window length.
    """
    num_windows = len(hashes) - length + 1
    if num_windows <= 0:
        return np.empty(0, np.uint64)
    inverse_powers = np.cumprod(np.full(len(hashes), pow(base, -1, 2**64), np.uint64))
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * inverse_powers, out=sums[1:])
    return (sums[length:] - sums[:num_windows]) * np.cumprod(
        np.full(num_windows, base, np.uint64)
    )
