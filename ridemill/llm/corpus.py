"""Corpus table reader and document helpers shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.llm.shuffling import settle
from ridemill.operators.frames import broadcast_if_small
from ridemill.sources.raw import get_input_path

# Size of the Bloom filter in ``prefilter_documents``, in 64-bit words.
_FILTER_WORDS = 2**18


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table."""
    return spark.read.parquet(get_input_path(data_dir, table))


def document_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def row_key() -> Column:
    """Build the ``row_key`` for joining results back to rows, even with null or duplicate ids."""
    return F.struct(
        document_id(), F.xxhash64(text_or_empty()).alias("text_hash")
    ).alias("row_key")


def _pack_with_row_key(documents: DataFrame) -> DataFrame:
    return documents.select(row_key(), F.struct("*").alias("original"))


def join_findings(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join the documents to ``results``, which must have one row per ``row_key``.

    Document columns are nested in the ``original`` struct to avoid name collisions.
    """
    return _pack_with_row_key(documents).join(results, "row_key", how)


def prefilter_documents(
    documents: DataFrame, results: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split documents into possible ``row_key`` matches in ``results`` and definite non-matches.

    Only possible matches need to be shuffled for a join. The split uses a fixed-size, single-hash
    Bloom filter, which saturates at tens of millions of keys. It then prunes less but stays correct.
    """
    position = f"pmod(xxhash64(row_key), {64 * _FILTER_WORDS})"
    word_index = F.expr(f"{position} div 64")
    mask = F.expr(f"shiftleft(1L, int({position} % 64))")
    filter_df = results.groupBy(word_index.alias("word")).agg(
        F.bit_or(mask).alias("bits")
    )
    probe_df = _pack_with_row_key(documents).withColumn("word", word_index)
    probe_df = probe_df.join(
        broadcast_if_small(filter_df, _FILTER_WORDS), "word", "left"
    )
    is_set = F.col("bits").bitwiseAND(mask).eqNullSafe(mask)
    return probe_df.filter(is_set).select("original.*"), probe_df.filter(
        ~is_set
    ).select("original.*")


def row_sizes(documents: DataFrame) -> DataFrame:
    """Return the row count (``copies``) and text size (``n_bytes``) per distinct ``row_key``."""
    grouped = documents.groupBy(
        row_key(), F.octet_length(text_or_empty()).alias("n_bytes")
    )
    return settle(grouped.agg(F.count("*").alias("copies")), "row-sizes")


def split_unique_and_duplicated(
    documents: DataFrame, sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split distinct (``doc_id``, ``text``) rows into two DataFrames, using ``row_sizes`` output.

    The first contains only unique rows and is not shuffled. The second includes all duplicated
    rows with their ``copies`` count, aggregated map-side before the shuffle.
    """
    texts = documents.select(document_id(), text_or_empty())
    duplicates = sizes.filter("copies > 1")
    candidate_df, unique_df = (
        (texts.limit(0), texts)
        if duplicates.isEmpty()
        else prefilter_documents(texts, duplicates)
    )
    return unique_df, candidate_df.groupBy("doc_id", "text").agg(
        F.count("*").alias("copies")
    )
