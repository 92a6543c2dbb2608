"""Detect benchmark contamination in training documents using spaced seeds.

A *seed* is the hash of the words that a fixed mask selects from a text window, so substituting a
word at a position the mask skips does not change it. Benchmark and document seeds are joined, and
each match is verified by comparing the surrounding words. Each seed row includes the hashes of
those words, so no text is shuffled, and a size-bounded Bloom filter prunes nearly all seeds that
are absent from the benchmark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.llm.batches import Columns, map_texts
from ridemill.llm.corpus import (
    row_key,
    prefilter_documents,
    text_or_empty,
    join_findings,
)
from ridemill.llm.shuffling import settle
from ridemill.llm.words import BASE, split_words

# The Bloom filter grows with the benchmark, up to 32 MB. Beyond that only false positives increase.
FILTER_BITS_PER_SEED, MAX_FILTER_BITS = 256, 2**28
# Each bit shift derives one Bloom filter position from a seed.
_PROBES = (36, 22, 8)
_SEED_SCHEMA = "owner {}, seed long, position long, n_words long, context array<int>"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``min_words`` aligned matches with up to ``substitutions`` mismatches.

    A mask has a 1 for each word it hashes. Masks that could miss an overlap raise ``ValueError``.
    """

    min_words: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11111111", "1111010111", "111001100111")

    def __post_init__(self):
        masks = [int(mask, 2) for mask in self.masks]
        for pattern in self._layouts():
            shifted_masks = (
                mask << shift for mask in masks for shift in range(len(pattern))
            )
            if all(mask & ~int(pattern, 2) for mask in shifted_masks):
                raise ValueError(
                    f"the masks miss an overlap whose equal words are {pattern}"
                )

    def _layouts(self) -> Iterator[str]:
        for num_substitutions in range(self.substitutions + 1):
            span = self.min_words + num_substitutions
            for mismatches in combinations(range(1, span - 1), num_substitutions):
                yield "".join(
                    "0" if position in mismatches else "1" for position in range(span)
                )

    @property
    def context(self) -> range:
        """Word offsets, relative to a seed's start, that an overlap containing it can cover."""
        span = self.min_words + self.substitutions
        return range(min(map(len, self.masks)) - span, span)


def _probe_bloom_filter(seeds: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds whose Bloom filter bits are all set."""
    indices = None
    for shift in _PROBES:
        position = (seeds >> shift).view(np.int64) & (8 * len(bits) - 1)
        hits = np.flatnonzero(
            bits.take(position >> 3) >> (position.astype(np.uint8) & 7) & 1
        )
        seeds = seeds[hits]
        indices = hits if indices is None else indices[hits]
    return indices


def _emit_seeds(
    texts: list[str],
    rows: pa.RecordBatch,
    rule: OverlapRule,
    known: Broadcast | None = None,
) -> Columns:
    """Return each text's seeds with their context word hashes, null-padded at text boundaries."""
    words = split_words(texts, folded=True)
    hashes = words.hashes()
    seed_arrays = []
    for mask_index, mask in enumerate(rule.masks):
        seeds = np.full(max(0, len(hashes) - len(mask) + 1), mask_index, np.uint64)
        for offset in (offset for offset, flag in enumerate(mask) if flag == "1"):
            seeds += hashes[offset : offset + len(seeds)]
            seeds *= np.uint64(BASE)
        starts = (
            np.arange(len(seeds))
            if known is None
            else _probe_bloom_filter(seeds, known.value)
        )
        row_idx = np.searchsorted(words.bounds, starts, "right") - 1
        in_bounds = starts + len(mask) <= words.bounds[row_idx + 1]
        seed_arrays.append(
            np.stack([starts, row_idx, seeds[starts].view(np.int64)])[:, in_bounds]
        )
    starts, row_idx, seeds = np.concatenate(seed_arrays, axis=1)
    text_starts = words.bounds[row_idx]
    text_ends = words.bounds[row_idx + 1]
    windows = starts[:, None] + np.array(rule.context)
    is_null = (windows < text_starts[:, None]) | (windows >= text_ends[:, None])
    context = pa.array(
        hashes.take(windows.ravel(), mode="clip").astype("i4"), mask=is_null.ravel()
    )
    return {
        "owner": rows["owner"].take(row_idx),
        "seed": seeds,
        "position": starts - text_starts,
        "n_words": text_ends - text_starts,
        "context": pa.ListArray.from_arrays(
            np.arange(len(starts) + 1) * windows.shape[1], context
        ),
    }


def _benchmark_seeds(benchmark: DataFrame, rule: OverlapRule) -> DataFrame:
    """Return deduplicated benchmark seeds, keeping the smallest item id for shared passages."""
    items = benchmark.select(
        F.col("item_id").cast("long").alias("owner"), text_or_empty()
    )
    required_matches = (
        F.least("n_words", F.lit(rule.min_words)).cast("int").alias("needed")
    )
    return (
        map_texts(items, partial(_emit_seeds, rule=rule), _SEED_SCHEMA.format("long"))
        .groupBy("seed", F.col("context").alias("item_context"), required_matches)
        .agg(F.min("owner").alias("item_id"))
    )


def _build_bloom_filter(seeds: DataFrame) -> Broadcast:
    n_bits = min(
        MAX_FILTER_BITS, 1 << (FILTER_BITS_PER_SEED * (seeds.count() + 1)).bit_length()
    )
    positions = ", ".join(
        f"shiftrightunsigned(seed, {shift}) & {n_bits - 1}" for shift in _PROBES
    )
    nonzero_words = (
        seeds.selectExpr(f"explode(array({positions})) AS position")
        .groupBy(F.expr("int(position div 64) AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(position % 64))) AS bits"))
        .toArrow()
    )
    bits = np.zeros(n_bits // 64, "<i8")
    bits[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bits.view(np.uint8))


def _find_verified_overlaps(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Verify seed matches and return ``row_key``, ``item_id``, ``start``, ``end`` per overlap."""
    benchmark_seeds = settle(_benchmark_seeds(benchmark, rule), "benchmark-seeds")
    texts = documents.select(row_key().alias("owner"), text_or_empty())
    emit = partial(_emit_seeds, rule=rule, known=_build_bloom_filter(benchmark_seeds))
    seeds = map_texts(
        texts, emit, _SEED_SCHEMA.format(texts.schema["owner"].dataType.simpleString())
    )
    matches = f"filter(sequence(0, {len(rule.context) - 1}), n -> context[n] = item_context[n])"
    context_start = f"position + {rule.context.start}"
    spans = f"""transform(equal, (first, n) -> named_struct(
        'start', {context_start} + first, 'end', {context_start} + get(equal, n + needed - 1) + 1))"""
    overlaps = (
        f"filter({spans}, one -> one.end - one.start <= needed + {rule.substitutions})"
    )
    return (
        seeds.join(benchmark_seeds, "seed")
        .withColumn("equal", F.expr(matches))
        .selectExpr("owner AS row_key", "item_id", f"inline({overlaps})")
    )


def _find_contaminated_spans(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return each contaminated ``row_key`` with its ``item_ids`` and merged ``spans``."""
    merged_spans = """aggregate(stretches, slice(stretches, 1, 1), (spans, next) -> if(
        next.start > element_at(spans, -1).end,
        array_append(spans, next),
        array_append(slice(spans, 1, size(spans) - 1), named_struct(
            'start', element_at(spans, -1).start,
            'end', greatest(element_at(spans, -1).end, next.end)))))"""
    contaminated_df = (
        _find_verified_overlaps(documents, benchmark, rule)
        .groupBy("row_key")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.sort_array(F.collect_set(F.struct("start", "end"))).alias("stretches"),
        )
        .selectExpr("row_key", "item_ids", f"{merged_spans} AS spans")
    )
    return settle(contaminated_df, "leaks")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Flag each row that overlaps an item in ``benchmark`` (``item_id``, ``text``).

    Words are case-insensitive alphanumeric sequences. An item shorter than ``rule.min_words`` must
    match in full; null items and items shorter than every mask are ignored. Items that share an
    identical passage are reported under the smallest of their ids.

    Returns ``doc_id``, ``contaminated``, ``item_ids``, the maximal ``spans`` as word offsets
    (end exclusive) and their total ``n_overlap_words``. Each row is evaluated on its own text,
    regardless of its id. If the benchmark is empty, no rows are flagged.
    """
    keys = documents.select(row_key())
    return keys.join(
        _find_contaminated_spans(documents, benchmark, rule), "row_key", "left"
    ).selectExpr(
        "row_key.doc_id",
        "spans IS NOT NULL AS contaminated",
        "coalesce(item_ids, array()) AS item_ids",
        "coalesce(spans, array()) AS spans",
        "coalesce(aggregate(spans, 0L, (n, one) -> n + one.end - one.start), 0) AS n_overlap_words",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    contaminated_keys = _find_contaminated_spans(documents, benchmark, rule).select(
        "row_key"
    )
    candidate_df, clean_df = prefilter_documents(documents, contaminated_keys)
    return (
        join_findings(candidate_df, contaminated_keys, "left_anti")
        .select("original.*")
        .union(clean_df)
    )
