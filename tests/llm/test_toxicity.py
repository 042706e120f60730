"""Tests for toxicity model training and scoring. The toxic terms are synthetic nonsense words."""

import random
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_labelled_examples,
    generate_toxic_text,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tierwise.llm import gru, toxicity
from tierwise.llm.word_inputs import overlapping_windows
from tierwise.operators.frames import create_small_df


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_examples(random.Random(14), 300))
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id"), (900, None), (901, "?!")]
    doc_labels = [
        *enumerate(labels),
        (1, None),
        (2, 7),
        (None, 1),
        (900, 1),
        (901, 1),
        (999, 1),
    ]
    docs = documents(spark, rows)
    doc_labels = create_small_df(spark, doc_labels, LABELS_SCHEMA)
    return toxicity.fit(
        with_conflicting_columns(docs), with_conflicting_columns(doc_labels)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=w.shape)
        for name, w in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    d_logits = rng.normal(size=4)
    gradients, d_inputs = gru.backward(
        weights, gru.forward(weights, inputs, True), d_logits
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[n], gradients[n]) for n in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline = gru.forward(weights, inputs).logits @ d_logits
            values[index] += 1e-7
            numerical_gradient = (
                gru.forward(weights, inputs).logits @ d_logits - baseline
            ) / 1e-7
            values[index] -= 1e-7
            assert gradient[index] == pytest.approx(numerical_gradient, abs=1e-4)


def test_windows_overlap_and_cover_every_word():
    word_counts = np.array([0, 1, 9, 10, 11, 17, 18, 100])
    windows = overlapping_windows(word_counts, width=10, stride=7)
    word_to_text = np.repeat(np.arange(len(word_counts)), word_counts)
    covered = set()
    for text_index, start, length in zip(*windows):
        assert set(word_to_text[start : start + length]) == {text_index}
        assert (
            start == 0 or word_to_text[start - 1] != text_index or start + 2 in covered
        )
        covered.update(range(start, start + length))
    assert covered == set(range(word_counts.sum()))


def test_classifies_held_out_texts_accurately(model):
    texts, labels = zip(*generate_labelled_examples(random.Random(15), 400))
    assert np.mean((model.score(pa.array(texts)) >= 0.3) == labels) > 0.98


def test_detects_toxic_sentence_at_any_position_in_long_text(model):
    rng = random.Random(16)
    clean = generate_text(rng, 50_000)
    toxic = generate_toxic_text(rng)
    scores = model.score(
        pa.array([f"{toxic} {clean}", f"{clean} {toxic} {clean}", f"{clean} {toxic}"])
    )
    assert scores.min() > 0.5 and model.score(pa.array([clean]))[0] < 0.3


def test_scores_all_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(None, generate_toxic_text(random.Random(17)))] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    scored_df = toxicity.score(docs, model)
    assert scored_df.columns == docs.columns and "Exchange" not in get_physical_plan(
        scored_df
    )
    expected = [
        (doc_id, doc_id is None, not (text or "").strip()) for doc_id, text in rows
    ]
    assert_rows_equal(
        scored_df.selectExpr("doc_id", "score >= 0.3", "score = 0"), expected
    )
    assert toxicity.score(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("marks", [[], [(1, 0)]], ids=["no labels", "no toxic example"])
def test_predicts_non_toxic_when_trained_without_positive_labels(spark, marks):
    docs = documents(spark, [(1, "some words"), (2, "other words")])
    model = toxicity.fit(docs, create_small_df(spark, marks, LABELS_SCHEMA))
    assert toxicity.score(docs, model).filter("score < 0.3").count() == 2


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "train", lambda texts, labels, settings: sorted(labels)
    )
    docs = documents(spark, [(n, f"{n % 20:010d}") for n in range(200)])
    labels_df = create_small_df(spark, [(n, n % 2) for n in range(200)], LABELS_SCHEMA)
    assert toxicity.fit(docs, labels_df) == [0] * 10 + [1] * 10
    assert toxicity.fit(docs, labels_df, sample_rows=8) == [0] * 6 + [1] * 2
    assert toxicity.fit(docs, labels_df, sample_bytes=40) == [0, 0, 0, 1]


def test_pickled_model_runs_without_tierwise_installed(model):
    script = (
        "import pickle, sys, pyarrow; sys.modules['tierwise'] = None;"
        "print(pickle.load(sys.stdin.buffer).score(pyarrow.array(['ka lo', '']))[1])"
    )
    payload = cloudpickle.dumps(model)
    output = subprocess.check_output(
        [sys.executable, "-c", script], input=payload, timeout=60
    )
    assert output.strip() == b"0.0"
