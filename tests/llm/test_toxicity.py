"""Tests for toxicity scoring on held-out documents. The small corpora use synthetic toxic terms."""

import zlib

import numpy as np
import pytest

from ridemill.llm.jobs import fit_toxicity_model, rate_toxicity
from ridemill.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from ridemill.operators.frames import literal_frame
from tests.comparing import assert_same_rows, collect_sorted_rows
from tests.llm.making import (
    LABELS_SCHEMA,
    documents,
    make_toxic_text,
    make_edge_case_rows,
    make_text,
    read_stored_rows,
)

TEXTS = [
    (n, make_toxic_text(80, n) if n % 5 == 0 else make_text(80, n))
    for n in range(10, 510)
]
TRAINING_LABELS = [
    (n, 1, int(n % 5 == 0)) for n, _ in TEXTS if zlib.crc32(str(n).encode()) % 3 != 1
]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    edge_case_labels = [
        (None, 1, 1),
        (4, None, None),
        (9999, 1, 1),
        *TRAINING_LABELS[:9],
    ]
    labels_df = literal_frame(spark, TRAINING_LABELS + edge_case_labels, LABELS_SCHEMA)
    return train_toxicity(
        documents(spark, TEXTS + TEXTS[:9] + make_edge_case_rows()), labels_df
    )


def test_held_out_scores_meet_auc_recall_and_false_positive_targets(
    spark, large_sample
):
    true_labels = dict(read_stored_rows(large_sample, "labels", "doc_id", "toxic"))
    rows = collect_sorted_rows(rate_toxicity(spark, large_sample))
    assert all(
        is_held_out == (zlib.crc32(str(n).encode()) % 3 == 1)
        for n, is_held_out, _, _ in rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7) for *_, score, predicted in rows
    )
    toxic_scores, non_toxic_scores = (
        np.array(
            [
                score
                for n, is_held_out, score, _ in rows
                if is_held_out and true_labels.get(n) == label
            ]
        )
        for label in (1, 0)
    )
    assert (toxic_scores[:, None] > non_toxic_scores).mean() >= 0.95
    assert (toxic_scores >= 0.7).mean() >= 0.9
    assert (non_toxic_scores >= 0.7).mean() <= 0.005


def test_held_out_labels_and_row_order_do_not_change_the_model(spark, model, tmp_path):
    training_ids = {n for n, _, _ in TRAINING_LABELS}
    flipped_labels = [
        (n, 0, int(n % 5 != 0)) for n, _ in TEXTS if n not in training_ids
    ]
    documents(spark, TEXTS[::-1]).write.parquet(str(tmp_path / "documents.parquet"))
    literal_frame(spark, flipped_labels + TRAINING_LABELS, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert fit_toxicity_model(spark, str(tmp_path)) == model


def test_detects_unseen_word_forms_and_toxicity_at_end_of_long_text(spark, model):
    texts = [
        f"{make_text(70, 'a')} GROBNAKS, zuffwitty quexlingen!",
        f"{make_text(30_000, 'b')} {make_toxic_text(20, 'c')} {make_toxic_text(20, 'd')}",
        make_text(30_000, "b"),
    ]
    scored_df = score_toxicity(documents(spark, enumerate(texts)), model)
    assert collect_sorted_rows(scored_df.drop("score")) == [
        (0, True),
        (1, True),
        (2, False),
    ]


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "none"])
def test_handles_edge_cases_and_empty_input(spark, model, rows):
    input_df = documents(spark, rows)
    assert_same_rows(
        score_toxicity(input_df, model).drop("score"), [(n, False) for n, _ in rows]
    )
    assert collect_sorted_rows(drop_toxic(input_df, model)) == collect_sorted_rows(
        input_df
    )


@pytest.mark.parametrize("labels", [[], [(11, 1, 0)]], ids=["none", "ordinary"])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    input_df = documents(spark, TEXTS[:20])
    degenerate_model = train_toxicity(
        input_df, literal_frame(spark, labels, LABELS_SCHEMA)
    )
    assert drop_toxic(input_df, degenerate_model).count() == 20
