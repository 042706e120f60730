"""Tests for the corpus queries on sample data, checked against SQL, tokenizers or invariants."""

import hashlib
import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, assert_table_equal, to_tuples
from tests.llm.corpora import generate_text
from tierwise.llm import queries, queries_sql
from tierwise.llm.vocabularies import get_tokenizer_path

QUERIES_WITH_SQL = [
    name.lower() for name in vars(queries_sql) if name.isupper() and name[0] != "_"
]


@pytest.fixture(scope="module")
def texts(data_dir):
    return dict(
        to_tuples(
            pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, data_dir, name):
    with duckdb.connect() as conn:
        for table in ("documents", "embeddings"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").to_view(table)
        expected = conn.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_table_equal(getattr(queries, name)(spark, data_dir), expected)


def test_repeated_passages_returns_remaining_text(spark, tmp_path):
    # Synthetic data. In UTF-8, é and ĩ share their last byte, and ä and ö share their first.
    rng = random.Random(3)
    passage = generate_text(rng, 80)
    unique_text = generate_text(rng, 80)
    short_text = generate_text(rng, 20)
    passage_bytes = len(passage.encode())
    cases = [
        (f"one<{passage}>two", passage_bytes, 1, b"one<>two", "one<>two"),
        (f"[{passage}|{passage}]", 2 * passage_bytes, 2, b"[|]", "[|]"),
        (f"é{passage}ä!", passage_bytes + 2, 1, b"\xc3\xa4!", "é!"),
        (f"ĩ{passage}ö?", passage_bytes + 2, 1, b"\xc4\xb6?", "ĩ?"),
        (passage, passage_bytes, 1, b"", ""),
        *(
            (text, 0, 0, text.encode(), text)
            for text in (unique_text, short_text, short_text, "")
        ),
        (None, 0, 0, b"", None),
    ]
    docs = pa.table({"doc_id": range(len(cases)), "text": [text for text, *_ in cases]})
    pq.write_table(docs, tmp_path / "documents.parquet")
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            n_removed,
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
            remaining_text,
        )
        for doc_id, (text, n_removed, n_spans, kept_bytes, remaining_text) in enumerate(
            cases
        )
    ]
    result_df = queries.repeated_passages(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
        "text",
    ]
    assert_rows_equal(result_df, expected)
    with duckdb.connect() as conn:
        conn.register("documents", docs)
        assert_table_equal(
            result_df, conn.sql(queries_sql.REPEATED_PASSAGES).to_arrow_table()
        )


def test_token_counts(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.BYTE_BPE)))
    encoded = tokenizer.encode_batch([*texts.values()])
    expected = [
        (doc_id, len(text.encode()), len(tokens), len(tokens) > 1024)
        for (doc_id, text), tokens in zip(texts.items(), encoded)
    ]
    assert_rows_equal(queries.document_token_counts(spark, data_dir), expected)


def test_sentencepiece_round_trip_digests(spark, data_dir, texts):
    model = SentencePieceProcessor(
        model_file=str(get_tokenizer_path(queries.PIECE_BPE))
    )
    expected = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(model.decode(ids)))
        for doc_id, ids in zip(texts, model.encode([*texts.values()]))
    ]
    assert_rows_equal(queries.piece_round_trip(spark, data_dir), expected)


def test_toxicity_on_held_out_documents(spark, data_dir, texts):
    scored = queries.toxicity_scores(spark, data_dir).toPandas()
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in texts}
    assert dict(zip(scored.doc_id, scored.held_out)) == held_out
    assert (
        scored.score.between(0, 1).all()
        and (scored.predicted == (scored.score >= 0.3)).all()
    )
    test_set = scored[scored.held_out].merge(
        pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    )
    f1 = (
        2
        * (test_set.predicted & test_set.toxic).sum()
        / (test_set.predicted + test_set.toxic).sum()
    )
    assert f1 > 0.75


def test_source_mix_meets_targets(spark, data_dir, texts):
    usage = queries.source_mix(spark, data_dir).toPandas()
    assert dict(zip(usage.doc_id, usage["size"])) == {
        i: len(t.encode().split()) for i, t in texts.items()
    }
    source_totals = usage.groupby("source").agg({"target": "first", "taken": "sum"})
    assert source_totals.target.sum() == pytest.approx(usage["size"].sum())
    assert source_totals.taken.to_numpy() == pytest.approx(
        source_totals.target.to_numpy(), rel=0.002
    )


def test_shards_are_balanced(spark, data_dir, texts):
    assignments = queries.balanced_shards(spark, data_dir).toPandas()
    checksums = {doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()}
    assert dict(zip(assignments.doc_id, assignments.text_crc32)) == checksums
    shard_sizes = assignments.groupby("shard")["size"].sum()
    assert list(shard_sizes.index) == list(range(16))
    assert (shard_sizes - shard_sizes.mean()).abs().max() <= assignments["size"].max()
