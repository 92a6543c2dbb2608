"""Score toxicity by comparing compression under toxic and ordinary Zstandard dictionaries.

Nearly all of a toxic document is ordinary prose, so dictionaries trained on whole documents mostly
learn its language and topic. The windows are therefore single words, and the toxic dictionary is
trained on the windows that distinguish toxic documents. Compression then also generalises to
variants of those words that appear in no labelled document.

A window's score is the fraction of the possible size reduction that the toxic dictionary achieves
over the ordinary one. A text's features are, for each threshold, the maximum number of windows in
any passage that reach it. The feature weights are fitted on out-of-fold documents.
"""

from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.llm.batches import Columns, map_texts, make_text_udf, while_in_use
from ridemill.llm.corpus import document_id, text_or_empty
from ridemill.llm.shuffling import join_lookup, settle
from ridemill.llm.words import rolling_hashes, split_words
from ridemill.operators.frames import broadcast_if_small
from ridemill.session import run_concurrently

REJECT_THRESHOLD = 0.7
MAX_TRAINING_DOCUMENTS = 20_000
THRESHOLDS = (0.25, 0.4, 0.55, 0.7)
PASSAGE_WORDS = 200
FOLDS = 3
# Per-dictionary limits on the number of distinct training windows and the size in bytes.
DICTIONARY_WINDOWS = 20_000
DICTIONARY_BYTES = 256 * 1024
# Counts are also aggregated by a word prefix of this length, so that rare inflections count.
STEM_LETTERS = 4
# Minimum share of occurrences in toxic documents, and minimum significance, for a toxic window.
TOXIC_SHARE, MIN_LOG_LIKELIHOOD = 0.8, 12

# Matches shorter than six bytes are mostly chance; the search is deep enough to find all others.
_ZSTD_PARAMETERS = {
    "min_match": 6,
    "search_log": 6,
    "hash_log": 18,
    "chain_log": 18,
    "window_log": 19,
}
# Zstandard does not search a frame's last bytes for matches, and stores tiny frames uncompressed.
_PADDING = bytes(24)
_WINDOW_CACHE_SIZE = 300_000


class CompressionDictionaries(NamedTuple):
    """The contents of the two Zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes


class ToxicityModel(NamedTuple):
    """Dictionaries and logistic regression weights for the intercept, length and each threshold."""

    dictionaries: CompressionDictionaries
    weights: tuple[float, ...]


def _encode_window(word: str) -> bytes:
    return f"<<{word}>>".encode()


def _train_dictionary(words: Sequence[str]) -> bytes:
    samples = [_encode_window(word) for word in words]
    try:
        # Pass the samples twice so that each appears intact in one of the trainer's long segments.
        trained = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples * 2, k=4096, d=8, split_point=1.0, dict_id=1
        )
    except zstandard.ZstdError:
        # Too few samples to train on, so use them as a raw content dictionary.
        return b"".join(samples)
    return trained.as_bytes()


def _make_compressed_size_fn(dictionary: bytes) -> Callable[[bytes], int]:
    compress = zstandard.ZstdCompressor(
        dict_data=zstandard.ZstdCompressionDict(dictionary + b"\xff" * 16),
        compression_params=zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY, **_ZSTD_PARAMETERS
        ),
    ).compress
    return lambda window: len(compress(b" " + window + _PADDING))


@while_in_use
def _make_word_scorer(
    dictionaries: CompressionDictionaries, remembered: int
) -> Callable[[str], float]:
    ordinary_size_fn, toxic_size_fn = map(_make_compressed_size_fn, dictionaries)
    probe = _encode_window("anything")
    best_size = _make_compressed_size_fn(probe)(probe)
    overhead = _make_compressed_size_fn(b"")(probe) - len(probe)

    @lru_cache(maxsize=remembered)
    def score_word(word: str) -> float:
        window = _encode_window(word)
        toxic_size = toxic_size_fn(window)
        if toxic_size >= len(window) + overhead:
            return 0.0
        ordinary_size = ordinary_size_fn(window)
        # Two bytes of smoothing dampen single-byte savings, which are rounding noise.
        return (ordinary_size - toxic_size) / (max(ordinary_size - best_size, 0) + 2)

    return score_word


def _extract_features(
    texts: list[str], dictionaries: CompressionDictionaries, remembered: int = 0
) -> np.ndarray:
    words = split_words(texts, folded=True)
    vocab_scores = np.fromiter(
        map(_make_word_scorer(dictionaries, remembered), words.vocabulary), float
    )
    word_scores = vocab_scores[words.codes]
    text_indices = words.owners()
    max_counts = np.zeros((len(THRESHOLDS), len(texts)))
    for counts, threshold in zip(max_counts, THRESHOLDS):
        hits = np.flatnonzero(word_scores >= threshold)
        passage_ends = np.minimum(
            hits + PASSAGE_WORDS, words.bounds[text_indices[hits] + 1]
        )
        hits_per_passage = np.searchsorted(hits, passage_ends) - np.arange(len(hits))
        np.maximum.at(counts, text_indices[hits], hits_per_passage)
    num_passages = np.diff(words.bounds) / PASSAGE_WORDS
    return np.column_stack(
        [np.ones(len(texts)), np.log1p(num_passages), *np.log1p(max_counts)]
    )


def _emit_word_contexts(texts: list[str], rows: pa.RecordBatch) -> Columns:
    """Emit each word with a hash of its surrounding trigram, used to deduplicate repeated text."""
    words = split_words(texts, folded=True)
    text_indices = words.owners()
    return {
        "word": pa.array(words.vocabulary, pa.string()).take(words.codes),
        "context": rolling_hashes(np.pad(words.hashes(), 1), 3).view(np.int64),
        "toxic": rows["toxic"].take(text_indices),
        "fold": rows["fold"].take(text_indices),
    }


def _count_word_occurrences(examples: DataFrame) -> DataFrame:
    """Count deduplicated ``toxic`` and ``ordinary`` occurrences per ``word``.

    Both columns are arrays: one count excluding each fold, followed by the count over all folds.
    """
    occurrences = map_texts(
        examples,
        _emit_word_contexts,
        "word string, context long, toxic boolean, fold int",
    )
    deduplicated = occurrences.groupBy("word", "context", "toxic").agg(
        F.min("fold").alias("fold")
    )
    counts = (
        F.array(
            *(F.count_if(has_label & (F.col("fold") != n)) for n in range(FOLDS + 1))
        ).alias(label)
        for label, has_label in (
            ("toxic", F.col("toxic")),
            ("ordinary", ~F.col("toxic")),
        )
    )
    return deduplicated.groupBy("word").agg(*counts)


def _is_toxic_indicator(toxic_col: str, ordinary_col: str, base_rate: float) -> Column:
    """Check that the toxic share of occurrences is high and significantly above ``base_rate``."""
    share = F.try_divide(toxic_col, F.col(toxic_col) + F.col(ordinary_col))
    log_likelihood_ratio = F.col(toxic_col) * (
        F.log(share) - log(base_rate)
    ) + F.coalesce(
        F.col(ordinary_col) * (F.log(1 - share) - log(1 - base_rate)), F.lit(0)
    )
    return (share >= max(TOXIC_SHARE, base_rate)) & (
        log_likelihood_ratio >= MIN_LOG_LIKELIHOOD
    )


def _train_dictionaries(counts: DataFrame, left_out: int) -> CompressionDictionaries:
    words = counts.select(
        "word",
        F.substring("word", 1, STEM_LETTERS).alias("stem"),
        *(
            F.col(label)[left_out].alias(label)
            for label in CompressionDictionaries._fields
        ),
    )
    num_ordinary, num_toxic = (
        total or 0
        for total in words.groupBy().sum(*CompressionDictionaries._fields).first()
    )
    base_rate = (num_toxic + 1) / (num_toxic + num_ordinary + 2)
    stems = (
        words.groupBy("stem")
        .sum("toxic", "ordinary")
        .toDF("stem", "all_toxic", "all_ordinary")
    )
    toxic_words = join_lookup(words, stems, "stem").filter(
        _is_toxic_indicator("toxic", "ordinary", base_rate)
        | _is_toxic_indicator("all_toxic", "all_ordinary", base_rate)
        & F.expr("toxic > ordinary")
    )

    def train(candidates: DataFrame, label: str) -> bytes:
        top_words = (
            candidates.orderBy(F.desc(label), "word")
            .limit(DICTIONARY_WINDOWS)
            .toArrow()
        )
        return _train_dictionary(top_words["word"].to_pylist())

    ordinary_words = words.filter("ordinary >= toxic")
    return CompressionDictionaries(
        train(ordinary_words, "ordinary"), train(toxic_words, "toxic")
    )


def _out_of_fold_features(
    texts: list[str], folds: pa.Array, trained: list[CompressionDictionaries]
) -> list:
    """Extract each text's features using the dictionaries trained with its fold held out."""
    features = np.empty((len(texts), 2 + len(THRESHOLDS)))
    for fold, dictionaries in enumerate(trained):
        fold_indices = np.flatnonzero(folds.to_numpy() == fold)
        features[fold_indices] = _extract_features(
            [texts[i] for i in fold_indices], dictionaries
        )
    return features.tolist()


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.1
) -> tuple[float, ...]:
    """Fit L2-regularised logistic regression, using a fixed Hessian bound to avoid overshooting."""
    step = np.linalg.inv(features.T @ features / 4 + ridge * np.eye(features.shape[1]))
    weights = np.zeros(features.shape[1])
    for _ in range(2000):
        weights += step @ (
            features.T @ (labels - _sigmoid(features @ weights)) - ridge * weights
        )
    return tuple(weights.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def train_toxicity(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Fit a model on at most ``max_documents`` labelled documents, sampled by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``. Null labels and labels with no matching document are
    ignored. A document with several labels is toxic if any of them is. A model trained without
    toxic examples rejects nothing.
    """
    doc_labels = labels.groupBy(document_id()).agg(
        F.expr("max(boolean(toxic)) AS toxic")
    )
    matched = doc_labels.dropna().join(
        documents.select(document_id()), "doc_id", "left_semi"
    )
    sampled = matched.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)
    examples = (
        documents.select(document_id(), text_or_empty())
        .join(broadcast_if_small(sampled, max_documents), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select("text", "toxic", F.pmod(F.hash("text"), FOLDS).alias("fold"))
    )
    examples = settle(examples, "toxicity-examples")
    counts = settle(_count_word_occurrences(examples), "word-uses")
    training_jobs = (
        partial(_train_dictionaries, counts, fold) for fold in range(FOLDS + 1)
    )
    *fold_dicts, final_dicts = run_concurrently(documents.sparkSession, training_jobs)
    feature_udf = make_text_udf(
        partial(_out_of_fold_features, trained=fold_dicts), "array<double>"
    )
    feature_rows = sorted(
        examples.select(feature_udf("text", "fold"), "toxic").collect()
    )
    features = np.array([row[0] for row in feature_rows]).reshape(
        -1, 2 + len(THRESHOLDS)
    )
    return ToxicityModel(
        final_dicts,
        _fit_logistic_regression(features, np.array([row[1] for row in feature_rows])),
    )


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic. Null and empty texts score as non-toxic."""

    def score_batch(texts: list[str]) -> np.ndarray:
        features = _extract_features(texts, model.dictionaries, _WINDOW_CACHE_SIZE)
        return _sigmoid((features * model.weights).sum(axis=1))

    return make_text_udf(score_batch, "double")(text)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Score each row from its text alone, returning ``doc_id``, ``score`` and ``rejected``."""
    scored = documents.select(
        document_id(), toxicity(text_or_empty(), model).alias("score")
    )
    return scored.withColumn("rejected", F.col("score") >= threshold)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = REJECT_THRESHOLD
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` rejects. Keeps all columns and needs no shuffle."""
    return documents.filter(toxicity(text_or_empty(), model) < threshold)
