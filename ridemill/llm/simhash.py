"""Near-duplicate document detection using SimHash and meet-in-the-middle Hamming ball hashing.

Two fingerprints within a Hamming radius share a variant that is about half the radius from each.
Each distinct fingerprint emits its variants, and shuffling by variant co-locates all near-duplicate
pairs. Unlike an LSH band, a variant cannot become a hot key: only the few thousand neighbouring
fingerprints can emit it, regardless of how many documents are similar.
"""

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ridemill.llm.arrays import minimum_by_key, find_runs
from ridemill.llm.batches import Columns, map_batches, make_text_udf
from ridemill.llm.components import connected_components
from ridemill.llm.corpus import row_key, text_or_empty, join_findings
from ridemill.llm.shuffling import (
    PACKED_RECORDS_SCHEMA,
    bucket_count,
    join_lookup,
    map_buckets,
    settle,
    pack_by_bucket,
)
from ridemill.llm.words import BASE

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
# A variant is shuffled as a key (the variant times an odd number, which is invertible) and the
# index of the mask that recovers its fingerprint.
_VARIANT_DTYPE = np.dtype([("key", "u8"), ("mask", "u4")])
_TO_KEY = np.uint64(BASE)
_FROM_KEY = np.uint64(pow(BASE, -1, 2**BITS))
_VARIANTS_PER_CHUNK = 2_000_000


def _compute_simhash(text: str, shingle_words: int) -> int:
    # On bytes, lower() and split() only recognize ASCII letters and ASCII whitespace.
    words = text.encode().lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(SEED)), ">u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), signed=True
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Text with fewer than ``shingle_words``
    words forms a single shingle, and text with no words has a fingerprint of zero.
    """

    def compute_fingerprints(texts: list[str]) -> list[int]:
        return [_compute_simhash(value, shingle_words) for value in texts]

    return make_text_udf(compute_fingerprints, "long")(text)


@cache
def _build_hamming_masks(radius: int) -> tuple[np.ndarray, int]:
    """Return all masks with up to ``ceil(radius / 2)`` bits set, and the size of the inner ball.

    The inner ball consists of the leading masks with up to ``floor(radius / 2)`` bits set.
    """
    masks = [
        sum(1 << bit for bit in bits)
        for flips in range((radius + 1) // 2 + 1)
        for bits in combinations(range(BITS), flips)
    ]
    return np.array(masks, np.uint64), sum(
        comb(BITS, flips) for flips in range(radius // 2 + 1)
    )


def _emit_variants(
    batch: pa.RecordBatch, radius: int, buckets: int
) -> Iterator[Columns]:
    """Emit variants within half the radius and, for an odd radius, those needed one bit further.

    Of ``2k + 1`` differing bits, one of the two fingerprints has at least ``k + 1`` set. Masks of
    ``k + 1`` bits therefore only need to clear bits, which prunes three quarters of the variants.
    """
    masks, n_inner = _build_hamming_masks(radius)
    fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
    chunk_size = max(1, _VARIANTS_PER_CHUNK // len(masks))
    for start in range(0, len(fingerprints), chunk_size):
        chunk = fingerprints[start : start + chunk_size]
        should_emit = (~chunk[:, None] & masks) == 0
        should_emit[:, :n_inner] = True
        row_indices, mask_indices = np.nonzero(should_emit)
        keys = (chunk[row_indices] ^ masks[mask_indices]) * _TO_KEY
        # Sort the keys so their leading bytes compress well, regardless of the bucket count.
        order = np.argsort(keys)
        variants = np.empty(len(row_indices), _VARIANT_DTYPE)
        variants["key"], variants["mask"] = keys[order], mask_indices[order]
        yield pack_by_bucket(variants, variants["key"], buckets)


def _pair_colliding_variants(variants: np.ndarray, radius: int) -> Columns:
    """Pair fingerprints that share a variant with a centre chosen from that variant's inner ball.

    The centre is within the radius of all the others, so this star graph gives the same connected
    components as emitting all pairs.
    """
    masks, n_inner = _build_hamming_masks(radius)
    order = np.argsort(variants["key"])
    _, run_lengths = find_runs(variants["key"][order])
    collisions = variants[order[np.repeat(run_lengths > 1, run_lengths)]]
    fingerprints = (collisions["key"] * _FROM_KEY) ^ masks[collisions["mask"]]
    nodes, node_indices = np.unique(fingerprints.view(np.int64), return_inverse=True)
    sentinel = len(nodes)
    centre_indices = minimum_by_key(
        collisions["key"],
        np.where(collisions["mask"] < n_inner, node_indices, sentinel),
    )
    has_edge = (centre_indices != sentinel) & (centre_indices != node_indices)
    endpoints = nodes[node_indices[has_edge]], nodes[centre_indices[has_edge]]
    return {"high": np.maximum(*endpoints), "low": np.minimum(*endpoints)}


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges (``high``, ``low``) linking fingerprints within ``max_distance`` bits.

    The input must be unique on ``fingerprint`` and is read twice. Each fingerprint emits about 570
    variants at distance 3, and 7,000 at distance 5.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be between 0 and 6")
    spark = fingerprints.sparkSession
    masks, n_inner = _build_hamming_masks(max_distance)
    variants_per_fingerprint = n_inner + (
        (len(masks) - n_inner) >> (max_distance + 1) // 2
    )
    buckets = bucket_count(spark, fingerprints.count() * variants_per_fingerprint)
    emit = partial(_emit_variants, radius=max_distance, buckets=buckets)
    # Fingerprints are tiny but fan out into many variants, so file splits would give too few tasks.
    repartitioned = fingerprints.select("fingerprint").repartition(buckets // 2)
    packed_variants = map_batches(repartitioned, emit, PACKED_RECORDS_SCHEMA)
    find_pairs = partial(_pair_colliding_variants, radius=max_distance)
    pairs = map_buckets(
        packed_variants, _VARIANT_DTYPE, find_pairs, "high long, low long"
    ).distinct()
    return pairs.filter(F.expr("bit_count(high ^ low)") <= max_distance)


def _assign_components(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    hashed_rows = settle(documents.select(row_key(), fingerprint), "simhashes")
    first_id = F.min("row_key.doc_id").alias("first_id")
    distinct_fingerprints = settle(
        hashed_rows.groupBy("fingerprint").agg(first_id), "simhashes"
    )
    roots = connected_components(link_fingerprints(distinct_fingerprints, max_distance))
    with_roots = join_lookup(
        distinct_fingerprints,
        roots.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = join_lookup(with_roots, component_ids, "root").select(
        "fingerprint", "component_id"
    )
    return join_lookup(hashed_rows, component_lookup, "fingerprint")


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    The component id is the smallest ``doc_id`` reachable through edges of at most ``max_distance``
    bits. Null and empty texts have a fingerprint of zero and are linked like any other. Rows with
    a null id are also linked; if all ids in a component are null, so is its ``component_id``.
    """
    components = _assign_components(documents, shingle_words, max_distance)
    return components.select("row_key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    If several rows have that document's id and text, only one is kept.
    """
    components = _assign_components(documents, shingle_words, max_distance)
    canonical_keys = components.filter("row_key.doc_id <=> component_id").select(
        "row_key"
    )
    canonical_rows = join_findings(
        documents, settle(canonical_keys, "first-copies"), "left_semi"
    )
    copy_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        canonical_rows.withColumn("copy", copy_number)
        .filter("copy = 1")
        .select("original.*")
    )
