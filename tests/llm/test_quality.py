"""Tests that the model learns to detect a low-quality passage from document-level labels alone."""

import numpy as np
import pyarrow as pa
import pytest

from starforge.llm.passages import PASSAGE_BYTES, Passages
from starforge.llm.quality import (
    QualityModel,
    drop_low_quality,
    score_quality,
    train_quality_model,
    sample_training_documents,
)
from tests.llm.brute_force import documents, generate_prose
from tests.llm.gradients import assert_gradients

LABELS_SCHEMA = "doc_id long, quality int"
# Synthetic low-quality text.
JUNK = " BUY!! NOW$$ " * 40


def make_document_text(doc_id: int, n_words: int = 400) -> str:
    """Generate prose, inserting a junk passage if the document id is even."""
    text = generate_prose(doc_id, n_words)
    offset = doc_id * 97 % len(text)
    return text if doc_id % 2 else text[:offset] + JUNK + text[offset:]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, make_document_text(i)) for i in range(300)] + [
        (1, make_document_text(1)),
        (None, "x"),
        (301, None),
    ]
    labels = [(i, i % 2) for i in range(302)] + [(None, 1), (5, None), (7, 1), (9, 3)]
    return train_quality_model(
        documents(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA), 250
    )


def test_classifies_unseen_documents(spark, model):
    docs = documents(spark, [(i, make_document_text(i)) for i in range(1000, 1100)])
    filtered = drop_low_quality(docs, model, 0.5)
    assert filtered.columns == docs.columns
    assert [row.doc_id for row in filtered.collect()] == list(range(1001, 1100, 2))


def test_attention_detects_junk_at_end_of_long_text(model):
    clean_score, junk_score = model.score(
        pa.array([generate_prose(1, 2500), generate_prose(1, 2500) + JUNK])
    )
    assert junk_score < 0.5 < clean_score


def test_learns_from_long_documents_with_single_junk_passage(spark):
    docs = documents(spark, [(i, make_document_text(i, 8000)) for i in range(120)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], LABELS_SCHEMA)
    unseen = pa.array([make_document_text(i, 8000) for i in range(1000, 1020)])
    scores = train_quality_model(docs, labels).score(unseen)
    assert scores[::2].max() < 0.1
    assert scores[1::2].min() > 0.9


def test_training_sample_respects_row_and_byte_limits_without_truncation(spark):
    docs = documents(spark, [(i, "é" * (50 if i % 2 else 51)) for i in range(400)])
    labels = spark.createDataFrame([(i, 1) for i in range(400)], LABELS_SCHEMA)
    byte_limited_sample = sample_training_documents(docs, labels, 400, 6400).collect()
    assert [row.text for row in byte_limited_sample] == ["é" * 50] * 64
    assert sample_training_documents(docs, labels, 10, 10**6).count() == 10


def test_scores_are_independent_of_batching_and_row_order(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (None, "é😀"),
        (3, generate_prose(3, 400_000)),
        (4, "same"),
        (4, "same"),
    ]
    actual = score_quality(documents(spark, rows), model).collect()
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    batch_scores = model.score(pa.array([text or "" for _, text in rows[::-1]]))[::-1]
    assert [row.score for row in actual] == batch_scores.tolist()
    assert all(0 <= row.score <= 1 for row in actual)


def test_gradients_match_finite_differences():
    texts = [make_document_text(2, 90), make_document_text(3, 150)]
    labels = np.array([0.0, 1.0])
    model = QualityModel()
    passages = Passages([text.encode() for text in texts])
    assert passages.counts.tolist() == [
        -(-len(text) // PASSAGE_BYTES) for text in texts
    ]
    assert_gradients(
        model.weights,
        lambda: model.score(pa.array(texts)),
        lambda: model.gradients(
            passages.features(slice(None)), passages.counts, labels
        ),
        labels,
    )


def test_model_trained_on_empty_tables_returns_neutral_score(spark):
    untrained = train_quality_model(
        documents(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(documents(spark, []), untrained).isEmpty()
    assert (
        score_quality(documents(spark, [(1, "text")]), untrained).first().score == 0.5
    )
