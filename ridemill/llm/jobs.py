"""Jobs that run each operator on a corpus directory with production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.llm.corpus import read_corpus_table
from ridemill.llm.decontamination import find_contamination
from ridemill.llm.licenses import scan_licenses
from ridemill.llm.lines import remove_duplicate_lines
from ridemill.llm.packing import pack_documents
from ridemill.llm.secret_scan import PLAINTEXT_KINDS, scan_secrets
from ridemill.llm.simhash import group_near_duplicates
from ridemill.llm.substrings import remove_duplicate_passages
from ridemill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from ridemill.llm.urls import Rule, filter_urls, page_outcomes

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def list_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses each document contains or references, with their spans and coverage."""
    return scan_licenses(_read_documents(spark, data_dir))


def dedupe_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages; return each document's removed word count and remaining-text hash."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return remove_duplicate_passages(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "removed",
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id among its near duplicates."""
    groups = group_near_duplicates(_read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def _format_spans(spans: Column) -> Column:
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def list_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and hash plaintext secret spans per document; list all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    return scan_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PLAINTEXT_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*PLAINTEXT_KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
    )


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate earlier ones, and report the removed lines per document."""
    return remove_duplicate_lines(_read_documents(spark, data_dir)).drop("original")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark)


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to the labels of its host's pages."""
    pages, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("pages", "labels")
    )
    return filter_urls(
        pages, page_outcomes(pages, _read_documents(spark, data_dir), labels), URL_RULES
    )


def _is_holdout() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, holding out one third for evaluation."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_holdout())
    return train_toxicity(_read_documents(spark, data_dir), labels)


def rate_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), fit_toxicity_model(spark, data_dir)
    )
    predicted = F.col("rejected").cast("int").alias("predicted")
    return scored.select("doc_id", _is_holdout().alias("held_out"), "score", predicted)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document tokens into training sequences, with a checksum of each chunk's token ids."""
    chunks = pack_documents(_read_documents(spark, data_dir))
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
