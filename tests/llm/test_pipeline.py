"""Tests that each corpus pipeline stage is applied to the previous stage's output."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ridemill.llm.shuffling import settle
from ridemill.operators.frames import literal_frame
from tests.comparing import collect_sorted_rows
from tests.llm.making import (
    BENCHMARK_SCHEMA,
    LABELS_SCHEMA,
    documents,
    make_toxic_text,
    make_text,
)

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ,
    reason="TOKENIZER_DIR must name the folder of vocabularies",
)

ITEM = make_text(30, "item")
FOOTER = make_text(12, "footer")
LABELLED_DOCUMENTS = [
    (n, make_toxic_text(60, n) if n % 4 == 0 else make_text(60, n))
    for n in range(100, 400)
]
SCENARIO_DOCUMENTS = [
    (1, f"{make_text(60, 1)}\n{FOOTER}"),
    (2, f"{make_text(60, 2)}\n{FOOTER}!"),
    (3, make_text(60, 2).replace(" ", "  ")),
    (4, f"{make_text(20, 4)} {ITEM} {make_text(20, -4)}"),
    (5, make_toxic_text(60, 5)),
    (6, None),
    (7, ""),
    (8, make_text(40_000, 8)),
    (8, make_text(40_000, 8)),
    (None, make_text(60, 9)),
]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": documents(
            spark, SCENARIO_DOCUMENTS + LABELLED_DOCUMENTS
        ).withColumn("n_chars", F.length("text")),
        "labels": literal_frame(
            spark,
            [(n, 1, int(n % 4 == 0)) for n, _ in LABELLED_DOCUMENTS],
            LABELS_SCHEMA,
        ),
        "benchmark": literal_frame(spark, [(0, ITEM)], BENCHMARK_SCHEMA),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_removes_only_expected_documents(spark, corpus, monkeypatch):
    stage_outputs = {}
    monkeypatch.setattr(
        corpus_pipeline,
        "settle",
        lambda df, name: stage_outputs.setdefault(name, settle(df, name)),
    )
    corpus_pipeline.run(spark, corpus)
    input_df = spark.read.parquet(f"{corpus}/documents.parquet")
    ids = [
        {n for (n,) in df.select("doc_id").collect()}
        for df in (input_df, *stage_outputs.values())
    ]
    assert {
        name: before - after for name, before, after in zip(stage_outputs, ids, ids[1:])
    } == {
        "toxicity": {5, *range(100, 400, 4)},
        "line_dedup": set(),
        "simhash_dedup": {3, 7},
        "decontamination": {4},
        "packing": set(),
    }
    assert all(df.dtypes == input_df.dtypes for df in list(stage_outputs.values())[:-1])
    decontaminated_df = stage_outputs["decontamination"]
    assert decontaminated_df.count() == len(ids[-1])
    trimmed_df = decontaminated_df.filter("doc_id = 2").select(
        "text", "n_chars", "original"
    )
    assert collect_sorted_rows(trimmed_df) == [
        (make_text(60, 2), len(make_text(60, 2)), "extra")
    ]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, corpus, stage):
    assert stage(spark, settle(documents(spark, []), "none"), corpus).collect() == []
