"""Removing lines that repeat an earlier line exactly or nearly, with built-in functions only.

Lines are shuffled as 128-bit digests and the hashes of their segments. Only the few that share a
segment with a different line are fetched as text for the edit join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.llm.corpus import (
    row_key,
    prefilter_documents,
    text_or_empty,
    join_findings,
)
from ridemill.llm.edit_join import (
    HOT_KEY_THRESHOLD,
    find_earliest_similar_lines,
    with_postings,
)
from ridemill.llm.shuffling import join_lookup, settle

MAX_EDITS = 2
# Two edits turn most short lines into other meaningful ones, so those must match exactly.
MIN_NEAR_LENGTH = 20


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Each line that is not blank, with its ``digest`` and its ``place`` in the corpus's order."""
    numbered = F.posexplode(F.split(text_or_empty(), "\n")).alias("line_no", "line")
    lines = documents.filter("doc_id IS NOT NULL").select(row_key(), "text")
    return (
        lines.select("row_key", numbered)
        .filter(F.btrim("line", F.lit(" \t\v\f\r")) != "")
        .selectExpr(
            "struct(row_key, line_no) AS place",
            "struct(xxhash64(0, line) AS high, xxhash64(1, line) AS low) AS digest",
            "line",
        )
    )


def _distinct_lines(
    occurrences: DataFrame, max_edits: int, min_near_length: int
) -> DataFrame:
    """Each ``digest`` with its ``first`` place, its ``copies`` and the ``keys`` of its postings."""
    keys = F.when(F.length("line") >= min_near_length, F.array_distinct("postings.key"))
    return (
        with_postings(occurrences, max_edits)
        .select("digest", "place", keys.alias("keys"))
        .groupBy("digest")
        .agg(
            F.min("place").alias("first"),
            F.count("*").alias("copies"),
            F.any_value("keys").alias("keys"),
        )
    )


def _find_candidate_lines(different: DataFrame) -> DataFrame:
    """Each ``row_key`` with the ``numbers`` of its lines that share a key with a different line."""
    postings = different.select("first", F.explode("keys").alias("key"))
    shared = postings.groupBy("key").count().filter("count > 1").select("key")
    places = join_lookup(postings, shared, "key", "left_semi").select("first.*")
    return places.groupBy("row_key").agg(F.collect_set("line_no").alias("numbers"))


def _fetch_lines(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted lines, each with its place as ``line_id``."""
    holders, _ = prefilter_documents(documents.select("doc_id", "text"), wanted)
    return (
        join_findings(holders, wanted, "inner")
        .select("row_key", "numbers", F.split("original.text", "\n").alias("lines"))
        .selectExpr("""inline(transform(numbers, n -> named_struct(
                'line_id', struct(row_key, n AS line_no), 'line', lines[n])))""")
        .distinct()
    )


def find_duplicate_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_length: int = MIN_NEAR_LENGTH,
    crowd_limit: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """The ``place`` of each line that repeats an earlier one, its ``source`` and ``distance``.

    The source is the first equal line or, for a line that is the first of its kind, the first
    similar one.
    """
    occurrences = _explode_lines(documents)
    different = settle(
        _distinct_lines(occurrences, max_edits, min_near_length), "lines"
    )
    suspects = settle(
        _fetch_lines(documents, settle(_find_candidate_lines(different), "suspects")),
        "suspects",
    )
    near = find_earliest_similar_lines(suspects, max_edits, crowd_limit)
    copied = different.filter("copies > 1").select(
        "digest", F.col("first").alias("source")
    )
    equal = join_lookup(occurrences.drop("line"), copied, "digest", "inner").filter(
        "place != source"
    )
    return equal.select("place", "source", F.lit(0).alias("distance")).union(near)


def remove_duplicate_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_length: int = MIN_NEAR_LENGTH,
    crowd_limit: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove each line that equals an earlier line of the corpus or is within ``max_edits`` of one.

    Lines end at line feeds, and are ordered by ``doc_id`` and then by position. They are judged on
    the input, whether or not the earlier line stays. Blank lines always stay, and lines of fewer
    than ``min_near_length`` code points match only equal ones.

    Returns each row's ``doc_id``, remaining ``text``, ``n_lines``, ``n_removed``, the ``removed``
    lines with the lines that they repeat, and the ``original`` row as a struct. A null text stays
    null and, like an empty one, has no lines. A row without an id is not compared and stays whole.
    Equal rows take nothing from each other; different texts under one id are ordered by their hash.
    """
    removal = F.struct(
        "place.line_no",
        F.col("source.row_key.doc_id").alias("source_doc_id"),
        F.col("source.line_no").alias("source_line_no"),
        "distance",
    )
    removals = (
        find_duplicate_lines(documents, max_edits, min_near_length, crowd_limit)
        .groupBy("place.row_key")
        .agg(F.sort_array(F.collect_list(removal)).alias("removed"))
    )
    kept = "array_except(sequence(0, size(lines) - 1), removed.line_no)"
    rest = f"array_join(transform({kept}, n -> lines[n]), '\\n')"
    return (
        join_findings(documents, settle(removals, "repeated-lines"))
        .withColumn("lines", F.split("original.text", "\n"))
        .selectExpr(
            "row_key.doc_id",
            f"if(removed IS NULL, original.text, {rest}) AS text",
            "bigint(if(original.text != '', size(lines), 0)) AS n_lines",
            "bigint(coalesce(array_size(removed), 0)) AS n_removed",
            "coalesce(removed, array()) AS removed",
            "original",
        )
    )
