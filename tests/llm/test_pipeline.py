"""End-to-end tests for the corpus pipeline stages. All texts and insults are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_labelled_examples,
    generate_toxic_text,
    generate_text,
    with_conflicting_columns,
)
from tierwise.operators.frames import create_small_df

SCHEMA = "doc_id bigint, text string, lang string, source string"


def write_inputs(spark, input_dir, rows, labels):
    docs = create_small_df(spark, rows, SCHEMA).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
    with_conflicting_columns(docs).write.parquet(f"{input_dir}/documents.parquet")
    create_small_df(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{input_dir}/documents.parquet")


def test_each_stage_changes_only_the_expected_rows(spark, tmp_path, monkeypatch):
    rng = random.Random(18)
    texts, labels = zip(*generate_labelled_examples(rng, 300))
    original = generate_text(rng, 200)
    passage = generate_text(rng, 51)
    unique_texts = [generate_text(rng, 80) for _ in "abcd"]
    injected_texts = {
        1000: f"{generate_text(rng, 20_000)} {generate_toxic_text(rng)}",
        1001: original,
        1002: original,
        1003: f"{original} and a little more",
        1004: f"{unique_texts[0]}1{passage}1{unique_texts[1]}",
        1005: f"{unique_texts[2]}2{passage}2{unique_texts[3]}",
        1006: passage,
        None: generate_text(rng, 100),
    }
    texts_by_id = (
        dict(enumerate(texts)) | injected_texts | dict(enumerate(EDGE_CASE_TEXTS, 2000))
    )
    rows = [
        (i, text, None, rng.choice(["a", "a", "b", None]))
        for i, text in texts_by_id.items()
    ]
    docs = write_inputs(spark, tmp_path, [*rows, *rows[:20]], enumerate(labels))
    monkeypatch.setattr(corpus_pipeline, "fresh_folder", lambda *_: str(tmp_path))
    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()

    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_outputs)
    assert all(
        df.filter("NOT n_chars <=> length(text)").isEmpty() for df in stage_outputs
    )
    after_toxicity, after_minhash, after_suffix_dedup, after_mixing = (
        Counter(map(tuple, df.select("doc_id", "text").collect()))
        for df in stage_outputs
    )

    toxic_ids = {1000, *(doc_id for doc_id, label in enumerate(labels) if label)}
    expected = {
        doc_id: text for doc_id, text in texts_by_id.items() if doc_id not in toxic_ids
    }
    assert set(after_toxicity) == set(expected.items())
    del expected[1002], expected[1003]
    assert after_minhash == Counter(expected.items())
    del expected[1006]
    expected |= {
        1004: f"{unique_texts[0]}11{unique_texts[1]}",
        1005: f"{unique_texts[2]}22{unique_texts[3]}",
    }
    assert after_suffix_dedup == Counter(expected.items())
    assert set(after_mixing) < set(after_suffix_dedup) and max(
        after_mixing.values()
    ) in (2, 3)
    assert Counter((row.doc_id, row.decoded) for row in encoded_rows) == {
        (doc_id, text.replace("▁", " ")): count
        for (doc_id, text), count in after_mixing.items()
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None, None)]], ids=["no rows", "no text"]
)
def test_empty_or_null_input_returns_no_rows(spark, tmp_path, rows):
    write_inputs(spark, tmp_path, rows, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
