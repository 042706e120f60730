"""Tests for token counts and SentencePiece IDs against reference tokenizers run on unsplit text."""

import random
from unittest.mock import Mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tierwise.llm import pieces, token_counts
from tierwise.llm.queries import BYTE_BPE, PIECE_BPE
from tierwise.llm.vocabularies import get_tokenizer_path
from tierwise.operators.frames import create_small_df

FRAGMENTS = [
    *" \n\r\t\x00\x1c\x85\xa0\u180e\u2003▁'.,-(1é漢🙂\U0010ffff",
    "  ",
    "the",
    "s",
    "ll",
    "...",
]
edge_case_text = st.lists(st.sampled_from([*FRAGMENTS, "<|endoftext|>", "</s>"])).map(
    "".join
)


@pytest.fixture(scope="module")
def piece_model():
    return SentencePieceProcessor(model_file=str(get_tokenizer_path(PIECE_BPE)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    random_texts = [
        "".join(rng.choices([*FRAGMENTS, "<|endoftext|>"], k=60)) for _ in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, *random_texts, generate_text(rng, 40_000), "x" * 5000]
    return [*enumerate(texts), (None, "no id"), (1, "a shared id"), (1, "a shared id")]


@pytest.mark.parametrize("name", [BYTE_BPE, PIECE_BPE, "word_bpe_49k.json"])
def test_token_counts_match_for_split_and_unsplit_text(spark, rows, piece_model, name):
    if name == PIECE_BPE:
        encode = piece_model.encode
    else:
        encode = Tokenizer.from_file(str(get_tokenizer_path(name))).encode
    docs = with_conflicting_columns(documents(spark, rows))
    counts_df = token_counts.count_tokens(
        docs, get_tokenizer_path(name), batch_bytes=900, part_chars=2
    )
    assert counts_df.columns == docs.columns
    assert "Exchange" not in get_physical_plan(counts_df)
    expected = [(doc_id, len(encode(text or ""))) for doc_id, text in rows]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)


def test_splits_long_text_into_bounded_parts():
    _, boundary = token_counts._load_tokenizer(get_tokenizer_path(BYTE_BPE))
    text = generate_text(random.Random(9), 5000)
    parts = token_counts.split_text(text, boundary, 100)
    assert "".join(parts) == text
    assert max(map(len, parts)) < 120


@pytest.mark.parametrize("block_bytes", [2**25, 2**16])
def test_encode_and_decode_match_sentencepiece(spark, rows, piece_model, block_bytes):
    path = get_tokenizer_path(PIECE_BPE)
    docs = with_conflicting_columns(documents(spark, rows))
    decoded_df = pieces.decode(pieces.encode(docs, path, block_bytes=block_bytes), path)
    expected_ids = [(doc_id, piece_model.encode(text or "")) for doc_id, text in rows]
    assert_rows_equal(
        decoded_df,
        [(doc_id, ids, piece_model.decode(ids)) for doc_id, ids in expected_ids],
    )
    assert "ReusedExchange" in get_physical_plan(decoded_df)


def test_encode_handles_bucket_spanning_multiple_arrow_batches(
    spark, rows, piece_model, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    encoded_df = pieces.encode(
        documents(spark, rows[:200]), get_tokenizer_path(PIECE_BPE), block_bytes=2000
    )
    assert_rows_equal(
        encoded_df,
        [(doc_id, piece_model.encode(text or "")) for doc_id, text in rows[:200]],
    )


def test_segment_bucket_streams_results_and_encodes_each_chunk_once(piece_model):
    requests = [b" the\xff cat\xff", b" dog\xff the\xff", b" cat\xff"]
    batches = (
        pa.record_batch({"to": [-1], "block": [0], "chunks": [chunks]})
        for chunks in requests
    )
    model = Mock(wraps=piece_model)
    responses = pieces._segment_bucket(batches, model)
    next(responses)
    assert model.encode.call_count == 1
    assert len(list(responses)) == 2
    assert [call.args[0] for call in model.encode.call_args_list] == [
        [" the", " cat"],
        [" dog"],
    ]


def test_pieces_do_not_span_chunk_boundaries(piece_model):
    boundary_table = pieces.build_boundary_table(piece_model)
    model_bytes = get_tokenizer_path(PIECE_BPE).read_bytes()
    segmenter = SentencePieceProcessor(model_proto=model_bytes + pieces._NO_NORMALIZER)

    @settings(max_examples=500)
    @given(edge_case_text | st.text())
    def assert_chunked_encoding_matches(text):
        chunks, _ = pieces._split_into_chunks(
            pa.array([text]), piece_model, boundary_table
        )
        ids = [
            piece for chunk in chunks.to_pylist() for piece in segmenter.encode(chunk)
        ]
        assert ids == piece_model.encode(text)

    assert_chunked_encoding_matches()


def test_rejects_model_with_multi_word_pieces(piece_model, monkeypatch):
    monkeypatch.setattr(pieces, "text_pieces", lambda model: [" of the"])
    with pytest.raises(ValueError, match="cross"):
        pieces.build_boundary_table(piece_model)


@pytest.mark.parametrize(
    "blank", [[], [(1, None), (2, "")]], ids=["no rows", "no text"]
)
def test_handles_input_without_text(spark, blank):
    docs = documents(spark, blank)
    path = get_tokenizer_path(PIECE_BPE)
    assert_rows_equal(
        pieces.decode(pieces.encode(docs, path), path), [(i, [], "") for i, _ in blank]
    )
    assert_rows_equal(
        token_counts.count_tokens(docs, path), [(*row, 0) for row in blank]
    )


def test_null_ids_decode_to_empty_string(spark):
    encoded_df = create_small_df(spark, [(None,)], "ids array<int>")
    assert_rows_equal(
        pieces.decode(encoded_df, get_tokenizer_path(PIECE_BPE)), [(None, "")]
    )


def test_encode_is_deterministic_when_tasks_retry_with_reordered_rows(
    spark, rows, piece_model, setting
):
    def reorder_and_fail_first_attempt(batches):
        for batch in batches:
            yield batch.take(
                random.SystemRandom().sample(range(len(batch)), len(batch))
            )
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost on purpose")

    setting("spark.sql.exchange.reuse", "false")
    docs = documents(spark, rows[:200])
    flaky_df = docs.mapInArrow(reorder_and_fail_first_attempt, docs.schema)
    encoded_df = pieces.encode(
        flaky_df, get_tokenizer_path(PIECE_BPE), block_bytes=2000
    )
    assert_rows_equal(
        encoded_df,
        [(doc_id, piece_model.encode(text or "")) for doc_id, text in rows[:200]],
    )


def test_invalid_utf8_is_read_as_replacement_characters(spark, piece_model):
    # The bytes are intentionally invalid UTF-8.
    docs = spark.range(1).selectExpr("id AS doc_id", "string(X'61FF62') AS text")
    path = get_tokenizer_path(PIECE_BPE)
    ids = piece_model.encode("a\ufffdb")
    assert_rows_equal(pieces.encode(docs, path), [(0, ids)])
    assert_rows_equal(
        token_counts.count_tokens(docs, path).select("n_tokens"), [(len(ids),)]
    )
