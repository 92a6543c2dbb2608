"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: tokens, documents and attention cost (the sum of squared
document lengths). Pieces are placed longest first, each into the sequence that stays within all
three limits and is left with the smallest weighted residual norm.

Pieces are hash-partitioned into shards of bounded size, which are packed independently. Each shard
has the same length distribution as the corpus, so the overhead is about one partially filled
sequence in two thousand. Duplicate rows are tokenized once, then salted with a copy number so that
they distribute evenly across shards.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.llm.batches import Columns, map_groups
from ridemill.llm.corpus import row_sizes, split_unique_and_duplicated
from ridemill.llm.tokens import (
    PIECE_SCHEMA,
    default_tokenizer_file,
    tokenize_into_pieces,
)

PIECES_PER_SHARD = 10_000
# Maximum number of copies of a piece to generate in one chunk.
_COPIES_PER_CHUNK = 1_000
_PLACEMENT_SCHEMA = f"{PIECE_SCHEMA}, sequence_id long, offset long"


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the weights that penalize unused capacity in each dimension.

    ``attention`` is a fraction of the cost of a single document that fills the sequence. Lower it
    to balance training steps; a piece that exceeds the limit by itself gets its own sequence.
    """

    tokens: int = 2048
    documents: int = 256
    attention: float = 1.0
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6)

    def __post_init__(self):
        if (
            min(self.tokens, self.documents, self.attention) <= 0
            or min(self.weights) < 0
        ):
            raise ValueError("capacities must be positive, and weights not negative")


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces of the given lengths in order and return their sequence indices and offsets."""
    limits = np.array(
        [capacity.tokens, capacity.documents, capacity.attention * capacity.tokens**2]
    )
    weights = np.array(capacity.weights) / limits**2
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    sequences, offsets = np.empty((2, len(lengths)), np.int64)
    # Pieces longer than half a sequence come first and cannot share one, so they skip the search.
    n_open = int(np.cumprod(2 * lengths > capacity.tokens).sum())
    for i, length in enumerate(lengths.tolist()):
        demand = np.array([length, 1, length**2])
        target = i
        if i >= n_open:
            candidates = np.flatnonzero(remaining[0, :n_open] >= length)
            residuals = remaining[:, candidates] - demand[:, None]
            norms = np.where(
                (residuals >= 0).all(axis=0), weights @ residuals**2, np.inf
            )
            if np.isfinite(norms).any():
                target = candidates[norms.argmin()]
            else:
                target, n_open = n_open, n_open + 1
        sequences[i], offsets[i] = target, capacity.tokens - remaining[0, target]
        remaining[:, target] -= demand
    return sequences, offsets


def _pack_shard(shard: pa.Table, capacity: SequenceCapacity) -> Columns:
    # A total ordering keeps the result deterministic if the shard is recomputed.
    tie_breakers = [(name, "ascending") for name in ("doc_id", "piece", "start", "ids")]
    shard = shard.sort_by([("length", "descending"), *tie_breakers])
    sequences, offsets = pack_best_fit(shard["length"].to_numpy(), capacity)
    sequence_ids = shard["shard"].to_numpy() << 32 | sequences
    return dict(
        zip(shard.column_names, shard.columns), sequence_id=sequence_ids, offset=offsets
    )


def _explode_copies(pieces: DataFrame) -> DataFrame:
    """Explode each piece into ``copies`` rows, numbered by ``copy``, across all partitions."""
    chunk_starts = F.expr(f"explode(sequence(0, copies - 1, {_COPIES_PER_CHUNK}))")
    copy_numbers = F.expr(
        f"explode(sequence(first, least(first + {_COPIES_PER_CHUNK}, copies) - 1))"
    )
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = pieces.withColumn("first", chunk_starts).repartition(
        n_partitions, "doc_id", "ids", "first"
    )
    return chunks.withColumn("copy", copy_numbers).drop("first", "copies")


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: SequenceCapacity = SequenceCapacity(),
    eos_token_id: int = 0,
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and assign it to a sequence.

    Only documents longer than a sequence are split, into a shorter first piece followed by full
    sequences. Returns one row per piece, with ``doc_id``, the ``piece`` index, its ``start`` in the
    document, its ``length``, its token ``ids`` (unsigned 32-bit, little-endian), and its assigned
    ``sequence_id`` and ``offset``. Null or empty text produces only the EOS token. Every row is
    packed, including duplicates and rows with a null id. Ties go to the earliest opened sequence.
    """
    sizes = row_sizes(documents)
    # No token is shorter than a byte, so this bounds the number of pieces without tokenizing.
    max_pieces = sizes.selectExpr(
        f"sum(copies * (n_bytes div {capacity.tokens} + 1))"
    ).first()[0]
    n_shards = -(-(max_pieces or 1) // pieces_per_shard)
    tokenize_args = (
        tokenizer_file or default_tokenizer_file(),
        eos_token_id,
        capacity.tokens,
    )
    unique_rows, duplicated_rows = split_unique_and_duplicated(documents, sizes)
    pieces = tokenize_into_pieces(unique_rows, *tokenize_args).withColumn(
        "copy", F.lit(0)
    )
    pieces = pieces.union(
        _explode_copies(tokenize_into_pieces(duplicated_rows, *tokenize_args, "copies"))
    )
    shard = F.pmod(F.xxhash64("doc_id", "piece", "ids", "copy"), n_shards)
    pieces = pieces.withColumn("shard", shard).drop("copy")
    return map_groups(
        pieces, "shard", partial(_pack_shard, capacity=capacity), _PLACEMENT_SCHEMA
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``lengths``.

    A trainer needs the piece lengths to mask attention across document boundaries.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
        )
    )
