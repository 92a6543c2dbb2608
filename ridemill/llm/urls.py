"""Allow or block web pages based on manual rules and host reputation."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.llm.corpus import document_id, text_or_empty
from ridemill.llm.reputation import CONFIDENCE, PUBLIC_SUFFIXES, compute_host_reputation
from ridemill.llm.shuffling import join_lookup
from ridemill.operators.frames import union_all

MAX_BAD_RATE = 0.5
_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """An ``allow`` or ``block`` rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def _extract_host() -> Column:
    host = F.coalesce(F.regexp_extract("url", _URL_PATTERN, 1), F.lit(""))
    return F.translate(host, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()).alias("host")


def _extract_path() -> Column:
    return F.coalesce(F.regexp_extract("url", _URL_PATTERN, 2), F.lit("")).alias("path")


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    best_rule = F.when(
        F.lit(False), F.lit(None).cast("struct<name string, verdict string>")
    )
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), *r), reverse=True):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {rule.verdict}")
        matches = dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(
            rule.path
        )
        name = F.lit(rule.host + rule.path).alias("name")
        best_rule = best_rule.when(
            matches, F.struct(name, F.lit(rule.verdict).alias("verdict"))
        )
    return best_rule


def _content_digest(text: Column) -> Column:
    """Hash only a text's letters and digits, so that formatting does not affect the join key."""
    alphanumeric = F.regexp_replace(text, r"[^\p{L}\p{N}]+", "")
    return F.unhex(F.md5(alphanumeric)).alias("content_key")


def page_outcomes(
    pages: DataFrame, documents: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return ``url`` and ``is_bad`` for each page whose article matches a labelled document.

    Labels belong to documents, which have no reference to their page, so the join key is a content
    hash. Content is bad if any document with that content is labelled toxic or low quality.
    """
    is_bad = F.max(F.greatest(F.col("toxic") == 1, F.col("quality") == 0)).alias(
        "is_bad"
    )
    content_labels = (
        documents.filter(text_or_empty().rlike(r"[\p{L}\p{N}]"))
        .select(document_id(), _content_digest(text_or_empty()))
        .join(labels.select(document_id(), "quality", "toxic"), "doc_id")
        .groupBy("content_key")
        .agg(is_bad)
    )
    body = F.substring_index(F.substring_index("html", "</article>", 1), "</h1>", -1)
    articles = pages.select(
        "url", _content_digest(F.regexp_replace(body, r"<[^<>]*>|&#?\w+;", ""))
    )
    return join_lookup(articles, content_labels, "content_key", "inner").select(
        "url", "is_bad"
    )


def filter_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    confidence: float = CONFIDENCE,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """Allow or block ``pages`` (``page_id``, ``url``), given ``outcomes`` (``url``, ``is_bad``).

    The longest matching rule applies, with block taking precedence on ties. If no rule matches, a
    page is blocked if its host's share of bad pages is above ``max_bad_rate`` with ``confidence``.

    Returns ``page_id``, ``host``, ``path``, the ``rule`` if any, the ``verdict`` and the host's
    reputation. A null URL, or one without ``://``, has an empty host and path. A host without
    outcomes falls back to its domain and suffix. If ``outcomes`` is empty, only rules block pages.
    """
    parsed = pages.select("page_id", _extract_host(), _extract_path())
    host_outcomes = union_all(
        [outcomes.select(_extract_host(), "is_bad"), parsed.select("host")]
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    return (
        join_lookup(
            parsed, compute_host_reputation(host_outcomes, suffixes, confidence), "host"
        )
        .withColumn("rule", _best_matching_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            F.col("rule.name").alias("rule"),
            F.coalesce("rule.verdict", reputation_verdict).alias("verdict"),
            "domain",
            "labelled_pages",
            "bad_rate",
            "bad_rate_bound",
        )
    )
