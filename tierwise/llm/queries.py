"""Corpus operators with production settings, each taking a SparkSession and an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import (
    embedding_dedup,
    minhash_dedup,
    mixing,
    pieces,
    pivot_search,
    sharding,
    suffix_dedup,
    token_counts,
    toxicity,
)
from tierwise.llm.inputs import read_documents, read_embeddings, read_labels
from tierwise.llm.shingles import SimilarityConfig
from tierwise.llm.vocabularies import get_tokenizer_path

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
SOURCE_WEIGHTS = (1, 2, 3)
TOXIC_FROM = 0.3


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained with a quarter of the labels held out."""
    docs = read_documents(spark, data_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = toxicity.fit(docs, read_labels(spark, data_dir).filter(~is_held_out))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return toxicity.score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document in up to three epochs, with source weights 1, 2, 3, 1..."""
    docs = read_documents(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).usage()


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and byte-level BPE tokens per document, flagging those over the context length."""
    counts_df = token_counts.count_tokens(
        read_documents(spark, data_dir), get_tokenizer_path(BYTE_BPE)
    )
    over_limit = F.col("n_tokens") > CONTEXT_TOKENS
    return counts_df.select(
        "doc_id", _n_bytes(), "n_tokens", over_limit.alias("over_limit")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size."""
    return sharding.assign_shards(read_documents(spark, data_dir), shards=16).select(
        "doc_id",
        sharding.stored_size(F.col("text")).alias("size"),
        F.crc32(_text_bytes()).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and cluster within its label, at cosine similarity >= 0.93."""
    return embedding_dedup.find_near_duplicates(
        read_embeddings(spark, data_dir), threshold=0.93
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.8 on four-word shingles."""
    config = SimilarityConfig(words=4, threshold=0.8)
    return minhash_dedup.near_duplicates(read_documents(spark, data_dir), config)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and report the result for each document.

    ``n_bytes`` is the original size and ``text`` is the remaining text. The counts and the digest
    are byte-exact. In ``text``, a character is kept or removed along with its first byte so that the
    result is valid UTF-8. Null text stays null.
    """
    repeats_df = suffix_dedup.find_repeats(
        read_documents(spark, data_dir), min_bytes=400
    )
    return repeats_df.select(
        "doc_id",
        _n_bytes(),
        F.expr(
            "aggregate(repeats, 0L, (n, span) -> n + span.stop - span.start) AS n_removed"
        ),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2(
            suffix_dedup.remove_repeated_bytes(F.col("text"), F.col("repeats")), 256
        ).alias("kept_sha256"),
        suffix_dedup.remove_repeated_text(F.col("text"), F.col("repeats")).alias(
            "text"
        ),
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's SentencePiece token ids and their decoded text."""
    docs = read_documents(spark, data_dir)
    return pieces.encode(docs, get_tokenizer_path(PIECE_BPE), decode_too=True).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other quantised embeddings by inner product for each id divisible by 20."""
    vector = pivot_search.quantize(F.col("embedding"), scale=64)
    vectors = read_embeddings(spark, data_dir).select("vec_id", vector.alias("vector"))
    index = pivot_search.build_index(vectors)
    return pivot_search.search(index, vectors.filter("vec_id % 20 = 0"), k=20)


def _text_bytes() -> Column:
    return F.coalesce("text", F.lit("")).cast("binary")


def _n_bytes() -> Column:
    return F.octet_length(_text_bytes()).cast("bigint").alias("n_bytes")
