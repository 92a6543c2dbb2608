"""Tests that sequence packing preserves all tokens, respects capacity and needs little padding."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridemill.llm import tokens
from ridemill.llm.jobs import pack_sequences
from ridemill.llm.packing import (
    SequenceCapacity,
    assemble_sequences,
    pack_best_fit,
    pack_documents,
)
from tests.comparing import assert_same_rows
from tests.llm.making import documents, make_edge_case_rows, make_text, read_stored_rows

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR must name the folder of vocabularies",
)


def expected_pieces(rows: list[tuple], max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_file())
    pieces = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(ids) % max_length or max_length, len(ids), max_length)]
        for piece_index, (start, piece_ids) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            pieces.append(
                (doc_id, piece_index, start, len(piece_ids), piece_ids.tobytes())
            )
    return pieces


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_rank_based_bpe_matches_reference_tokenizer(name):
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{name}")
    rng = random.Random(0)
    encode = tokens._build_encoder(tokenizer.to_str())
    fragments = [
        *"  \n\n\t\r\x1c\x85\u00a0\u2028\u180e'.,1éЖω×語🙂",
        "the",
        "'s",
        "ll",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    for text, ids in zip(texts, encode(texts), strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected, repr(text)
        assert encode([text]) == [ids]


def test_encoder_matches_reference_tokenizer_on_unicode_and_long_runs():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_file())
    assert tokens._extract_merge_ranks(tokenizer)
    encode = tokens._build_encoder(tokenizer.to_str())
    # The first four Unicode planes contain all letters, digits and whitespace.
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    unicode_text = "".join(f"  {chr(code_point)}'s" for code_point in code_points)
    for text in (unicode_text, f"a b{' ' * 1_100_000}c", "ab" * 100_000):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encode([text])[0], "<u4").tolist() == expected


@pytest.mark.parametrize(
    "capacity", [SequenceCapacity(128), SequenceCapacity(128, 4, 0.5, (1, 0.5, 2))]
)
def test_best_fit_minimizes_residual_capacity(capacity):
    lengths = np.sort(np.random.default_rng(0).geometric(0.03, 400).clip(max=128))[::-1]
    limits = np.array([128, capacity.documents, capacity.attention * 128**2])
    bins = []
    for length, sequence_id, offset in zip(lengths, *pack_best_fit(lengths, capacity)):
        candidates = (np.array([*bin_lengths, length]) for bin_lengths in bins)
        residuals = [
            1 - np.array([sizes.sum(), len(sizes), sizes @ sizes]) / limits
            for sizes in candidates
        ]
        feasible = [
            (slack**2 @ capacity.weights, n)
            for n, slack in enumerate(residuals)
            if min(slack) >= 0
        ]
        if not feasible:
            bins.append([])
        assert sequence_id == min(feasible, default=(0, len(bins) - 1))[1]
        assert offset == sum(bins[sequence_id])
        bins[sequence_id].append(length)


def test_packs_sample_losslessly_with_high_utilization(spark, sample):
    result = pack_sequences(spark, sample).toArrow()
    pieces = expected_pieces(
        read_stored_rows(sample, "documents", "doc_id", "text"), 2048
    )
    assert_same_rows(
        result.select(range(5)), [(*row, zlib.crc32(ids)) for *row, ids in pieces]
    )
    sequence_lengths = defaultdict(int)
    for piece in result.sort_by("offset").to_pylist():
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert max(sequence_lengths.values()) == 2048
    assert sum(sequence_lengths.values()) >= 0.99 * 2048 * len(sequence_lengths)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_edge_case_rows_round_trip_across_shards(spark, rows):
    pieces_df = pack_documents(
        documents(spark, rows), capacity=SequenceCapacity(100), pieces_per_shard=500
    )
    result = pieces_df.toArrow()
    assert_same_rows(result.select(range(5)), expected_pieces(rows, 100))
    sequences = dict(
        assemble_sequences(pieces_df).select("sequence_id", "ids").collect()
    )
    for piece in result.to_pylist():
        assert sequences[piece["sequence_id"]].startswith(
            piece["ids"], 4 * piece["offset"]
        )
    assert sum(map(len, sequences.values())) == 4 * sum(result["length"].to_pylist())


def test_duplicate_rows_are_balanced_across_shards_regardless_of_partitioning(spark):
    rows = [(n, make_text(5, n)) for n in range(1500)] + [
        (7, make_text(5, 7)),
        (None, None),
    ] * 1250
    input_df = documents(spark, rows)
    result = pack_documents(input_df, pieces_per_shard=200).toArrow()
    assert_same_rows(result.select(range(5)), expected_pieces(rows, 2048))
    assert max(Counter(result["sequence_id"].to_numpy() >> 32).values()) < 300
    repacked_df = pack_documents(input_df.repartition(5), pieces_per_shard=200)
    assert_same_rows(
        repacked_df, [tuple(piece.values()) for piece in result.to_pylist()]
    )
