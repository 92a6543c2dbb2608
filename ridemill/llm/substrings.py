"""Deduplicate passages across documents using Rabin-Karp hashes of sliding word windows.

Each window's hash and document id are shuffled to a bucket, where the window is marked as a
duplicate in every document but the first. Each document's duplicate windows are then merged into
maximal intervals and removed.

The bucket is chosen by a second, independent hash, and the bucket count scales with the corpus. Two
different windows collide only if both hashes match, which affects about one window in 10**13
regardless of corpus size.

Results are keyed by id and *version* (a hash of the text), so that no list grows with the number
of texts that share an id.
"""

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.llm.arrays import minimum_by_key, find_runs, mix64
from ridemill.llm.batches import Columns, map_texts, make_text_udf
from ridemill.llm.corpus import (
    document_id,
    row_sizes,
    split_unique_and_duplicated,
    text_or_empty,
)
from ridemill.llm.shuffling import (
    PACKED_RECORDS_SCHEMA,
    bucket_count,
    join_lookup,
    map_buckets,
    settle,
    pack_by_bucket,
)
from ridemill.llm.words import OTHER_BASE, rolling_hashes, split_words

WINDOW_WORDS = 50
_BYTES_PER_WORD = 6
# A task classifies each window as a candidate first occurrence in the corpus, a confirmed duplicate,
# or a tie that takes the result of the same window in another text with the same id.
_CLAIM, _REPEAT, _TIED = np.arange(3, dtype=np.uint8)
_WINDOW_DTYPE = np.dtype(
    [("hash", "u8"), ("doc_id", "i8"), ("version", "i4"), ("role", "u1")]
)
# Each task caches 2**_RECENT_BITS windows, at 16 bytes each.
_RECENT_BITS = 20
_FINDINGS_SCHEMA = "doc_id long, version int, is_tied boolean, hashes array<long>"
_REMOVAL_RESULT_SCHEMA = "struct<text string, n_words long, n_removed long, removed array<struct<start long, end long>>>"


class _RecentWindowCache:
    """Per-task cache of recent windows. Eviction adds candidates but never misses a duplicate."""

    @cached_property
    def _slots(self) -> np.ndarray:
        return np.full((2**_RECENT_BITS, 2), np.iinfo(np.int64).max)

    def least_ids(self, hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Cache the given windows and return the smallest known document id for each."""
        slot_indices = (hashes >> (64 - _RECENT_BITS)).view(np.int64)
        keys = hashes.view(np.int64)
        cached_keys, cached_ids = self._slots.take(slot_indices, axis=0).T
        min_ids = np.where(
            cached_keys == keys, np.minimum(cached_ids, doc_ids), doc_ids
        )
        self._slots[slot_indices] = np.column_stack([keys, min_ids])
        return min_ids


def _select_document_versions(documents: DataFrame) -> DataFrame:
    return documents.select(
        document_id(), F.hash(text_or_empty()).alias("version"), text_or_empty()
    )


def _hash_document_keys(doc_ids: np.ndarray, versions: np.ndarray) -> np.ndarray:
    return mix64(mix64(doc_ids.view(np.uint64)) ^ versions.astype(np.uint64))


def _emit_windows(
    texts: list[str],
    rows: pa.RecordBatch,
    length: int,
    buckets: int,
    recent: _RecentWindowCache,
) -> Columns:
    """Hash and bucket the windows of a batch of documents, which must be sorted by ascending id.

    Only a task's first occurrence of a window can be the first in the corpus, so only that one is
    partitioned by window hash. The rest are partitioned by document key, so a passage shared by a
    third of all documents does not skew one bucket.
    """
    words = split_words(texts)
    word_hashes = words.hashes()
    starts = words.window_starts(length)
    word_doc_indices = words.owners()
    doc_ids = rows["doc_id"].to_numpy()
    versions = rows["version"].to_numpy()
    hashes = rolling_hashes(word_hashes, length)[starts]
    first_starts = minimum_by_key(hashes, starts)
    doc_indices = word_doc_indices[starts]
    first_doc_indices = word_doc_indices[first_starts]
    is_duplicate = doc_ids[doc_indices] > recent.least_ids(
        hashes, doc_ids[first_doc_indices]
    )
    roles = np.where(
        is_duplicate, _REPEAT, np.where(starts == first_starts, _CLAIM, _TIED)
    )
    secondary_hashes = rolling_hashes(word_hashes, length, OTHER_BASE)[starts]
    partition_hashes = np.where(
        roles == _CLAIM,
        secondary_hashes,
        _hash_document_keys(doc_ids, versions)[doc_indices],
    )
    emit_indices = np.flatnonzero(
        (starts == first_starts) | (doc_indices != first_doc_indices)
    )
    windows = np.empty(len(emit_indices), _WINDOW_DTYPE)
    windows["hash"], windows["role"] = hashes[emit_indices], roles[emit_indices]
    windows["doc_id"], windows["version"] = (
        doc_ids[doc_indices[emit_indices]],
        versions[doc_indices[emit_indices]],
    )
    return pack_by_bucket(windows, partition_hashes[emit_indices], buckets)


def _build_packed_windows(documents: DataFrame, length: int, buckets: int) -> DataFrame:
    # A window's bucket depends on the preceding rows. Sort them so that a task retried after
    # executor loss sends each window to the same bucket as before.
    sorted_documents = _select_document_versions(documents).sortWithinPartitions(
        "doc_id", "version", "text"
    )
    emit = partial(
        _emit_windows, length=length, buckets=buckets, recent=_RecentWindowCache()
    )
    return map_texts(sorted_documents, emit, PACKED_RECORDS_SCHEMA)


def _filter_duplicate_windows(windows: np.ndarray, buckets: int) -> Columns:
    """Drop a bucket's confirmed first occurrences and rebucket the rest by document key."""
    hashes = windows["hash"]
    doc_ids = windows["doc_id"]
    duplicates = windows[
        (windows["role"] != _CLAIM) | (doc_ids > minimum_by_key(hashes, doc_ids))
    ]
    return pack_by_bucket(
        duplicates,
        _hash_document_keys(duplicates["doc_id"], duplicates["version"]),
        buckets,
    )


def _group_windows_by_text(windows: np.ndarray) -> Columns:
    keys = {name: windows[name] for name in ("doc_id", "version")}
    keys["is_tied"] = windows["role"] == _TIED
    order = np.lexsort(list(keys.values()))
    starts = np.unique(
        np.concatenate([find_runs(key[order])[0] for key in keys.values()])
    )
    hashes = windows["hash"][order].view(np.int64)
    hash_lists = pa.ListArray.from_arrays(np.append(starts, len(hashes)), hashes)
    return {name: key[order[starts]] for name, key in keys.items()} | {
        "hashes": hash_lists
    }


def _resolve_ties(confirmed: DataFrame, tied: DataFrame) -> DataFrame:
    """Add the tied windows that were confirmed as duplicates in another text with the same id."""

    def explode_windows(findings: DataFrame) -> DataFrame:
        exploded = findings.select(
            "doc_id", "version", F.explode("hashes").alias("hash")
        )
        return exploded.select("version", F.struct("doc_id", "hash").alias("window"))

    same_id_findings = join_lookup(
        confirmed, tied.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    confirmed_windows = explode_windows(same_id_findings).select("window").distinct()
    return (
        join_lookup(explode_windows(tied), confirmed_windows, "window", "left_semi")
        .select("window.doc_id", "version", F.array("window.hash").alias("hashes"))
        .unionByName(confirmed)
        .groupBy("doc_id", "version")
        .agg(F.flatten(F.collect_list("hashes")).alias("hashes"))
    )


def find_duplicate_windows(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return, per ``doc_id`` and ``version``, the window ``hashes`` also seen under a smaller id."""
    texts = documents.select(document_id(), text_or_empty()).filter(
        "doc_id IS NOT NULL"
    )
    sizes = row_sizes(texts)
    n_bytes = sizes.groupBy().sum("n_bytes").first()[0] or 0
    buckets = bucket_count(documents.sparkSession, n_bytes // _BYTES_PER_WORD)
    # Hash identical rows only once, since all their duplicate windows would land in one bucket.
    unique_rows, duplicated_rows = split_unique_and_duplicated(texts, sizes)
    packed_windows = _build_packed_windows(
        unique_rows.union(duplicated_rows.drop("copies")), window_words, buckets
    )
    packed_duplicates = map_buckets(
        packed_windows,
        _WINDOW_DTYPE,
        partial(_filter_duplicate_windows, buckets=buckets),
        PACKED_RECORDS_SCHEMA,
    )
    findings = settle(
        map_buckets(
            packed_duplicates, _WINDOW_DTYPE, _group_windows_by_text, _FINDINGS_SCHEMA
        ),
        "repeated-windows",
    )
    confirmed = findings.filter("NOT is_tied").drop("is_tied")
    tied = findings.filter("is_tied")
    return (
        confirmed
        if tied.isEmpty()
        else settle(_resolve_ties(confirmed, tied), "repeated-windows")
    )


def _merge_intervals(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows and return start and exclusive end word indices."""
    gaps = np.flatnonzero(np.diff(starts) > length)
    return (
        np.append(starts[:1], starts[gaps + 1]),
        np.append(starts[gaps], starts[-1:]) + length,
    )


def _remove_windows(texts: list[str], repeated: pa.Array, length: int) -> list[tuple]:
    # On bytes, split() only recognizes ASCII whitespace.
    results = [(text, len(text.encode().split()), 0, []) for text in texts]
    affected_indices = [
        i for i in np.flatnonzero(repeated.is_valid()) if results[i][1] >= length
    ]
    words = split_words([texts[i] for i in affected_indices])
    hashes = rolling_hashes(words.hashes(), length).view(np.int64)
    for i, doc_start, doc_end in zip(affected_indices, words.bounds, words.bounds[1:]):
        is_duplicate = np.isin(
            hashes[doc_start : doc_end - length + 1], repeated[i].values.to_numpy()
        )
        starts, ends = _merge_intervals(np.flatnonzero(is_duplicate), length)
        # Each removed interval includes the whitespace after its last word.
        offsets = np.append(words.starts[doc_start:doc_end], len(texts[i]))
        retained_spans = zip([0, *offsets[ends]], [*offsets[starts], offsets[-1]])
        remaining_text = "".join(texts[i][start:end] for start, end in retained_spans)
        results[i] = (
            remaining_text,
            doc_end - doc_start,
            (ends - starts).sum(),
            list(zip(starts, ends)),
        )
    return results


def remove_duplicate_passages(
    documents: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Matching runs against
    the input, so the first document keeps a passage, including any repeats within that document.

    Returns each row's ``doc_id``, remaining ``text``, ``n_words``, ``n_removed`` and the
    ``removed`` intervals of word indices (end exclusive). Null text is returned as an empty string.
    Texts shorter than a window and rows with a null id are not compared and pass through unchanged.
    Rows with the same id are not deduplicated against each other.
    """
    if window_words < 1:
        raise ValueError("window_words must be positive")
    remove_windows_udf = make_text_udf(
        partial(_remove_windows, length=window_words), _REMOVAL_RESULT_SCHEMA
    )
    return (
        _select_document_versions(documents)
        .join(
            find_duplicate_windows(documents, window_words),
            ["doc_id", "version"],
            "left",
        )
        .select("doc_id", remove_windows_udf("text", "hashes").alias("cut"))
        .select("doc_id", "cut.*")
    )
