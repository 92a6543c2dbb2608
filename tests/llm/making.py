"""Builders for small test corpora. All words and texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.operators.frames import literal_frame
from ridemill.schemas import INT, LONG, STRING, build_schema

DOCUMENTS_SCHEMA = build_schema(doc_id=LONG, text=STRING)
LABELS_SCHEMA = build_schema(doc_id=LONG, quality=INT, toxic=INT)
BENCHMARK_SCHEMA = build_schema(item_id=LONG, text=STRING)
TOXIC_WORDS = ("grobnak", "zuffwit", "quexling", "vorplug")
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    *(
        "row_key",
        "original",
        "fingerprint",
        "score",
        "spans",
        "matches",
        "hashes",
        "line",
        "lines",
    ),
    *(
        "removed",
        "word",
        "bits",
        "copy",
        "row",
        "toxic",
        "host",
        "rule",
        "ids",
        "odd.name",
    ),
)
_SYLLABLES = [consonant + vowel for consonant in "bdklmnrst" for vowel in "aeioé"]


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def make_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def make_toxic_text(word_count: int, seed: object) -> str:
    """Generate text with three words from ``TOXIC_WORDS`` inserted at random positions."""
    rng = random.Random(str(seed))
    tokens = words(word_count, seed)
    for toxic_word in rng.choices(TOXIC_WORDS, k=3):
        tokens.insert(rng.randrange(len(tokens)), toxic_word)
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, very long text, duplicate rows and IDs, and extreme IDs."""
    shared_text = make_text(70, "shared")
    return [
        (-(2**63), "🙂 \u00a0 Ünï\0code\r\n"),
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (4, shared_text),
        (4, shared_text),
        (5, f"{make_text(10, 5)}\n{shared_text}"),
        (5, make_text(90, "same id")),
        (6, "\n".join(make_text(100, ("long", line)) for line in range(1200))),
        (7, "x" * 100_000),
        (None, shared_text),
        (None, None),
        (2**63 - 1, shared_text),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (ID, text) rows, adding ``CONFLICTING_COLUMNS`` with dummy values."""
    df = literal_frame(spark, rows, DOCUMENTS_SCHEMA).coalesce(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def read_stored_rows(
    data_dir: str | Path, table_name: str, *columns: str
) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))
