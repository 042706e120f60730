"""Turn raw documents into training token ids: filter, deduplicate in two passes, mix and tokenize.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. All
but the last preserve the ``documents`` columns and any extra ones, and all accept an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm import minhash_dedup, mixing, pieces, suffix_dedup, toxicity
from tierwise.llm.frames import unpack_row, pack_row
from tierwise.llm.inputs import read_documents, read_labels
from tierwise.llm.queries import PIECE_BPE, SOURCE_WEIGHTS, TOXIC_FROM
from tierwise.llm.shingles import SimilarityConfig
from tierwise.llm.vocabularies import get_tokenizer_path
from tierwise.sources.storage import fresh_folder, escape_glob

# About 50 short words including spaces. Boilerplate phrases and licence lines are shorter.
PASSAGE_BYTES = 250


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop toxic rows. Keep null and empty texts."""
    model = toxicity.fit(read_documents(spark, sf_dir), read_labels(spark, sf_dir))
    scored_df = toxicity.score(docs.select(pack_row(), "text"), model)
    return unpack_row(scored_df.filter(F.col("score") < TOXIC_FROM), {})


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate cluster. Null and blank texts are kept."""
    return minhash_dedup.drop_near_duplicates(
        docs, SimilarityConfig(words=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once, and update ``n_chars``.

    Documents that become empty are dropped. Those without repeats, including null and empty texts,
    are unchanged.
    """
    repeats_df = suffix_dedup.find_repeats(
        docs.select(pack_row(), "doc_id", "text"), PASSAGE_BYTES
    )
    has_no_repeats = F.size("repeats") == 0
    repeats_df = repeats_df.withColumn(
        "rest", suffix_dedup.remove_repeated_text(F.col("row.text"), F.col("repeats"))
    )
    n_chars = F.length("rest").cast(docs.schema["n_chars"].dataType)
    updated_row = (
        F.col("row").withField("text", F.col("rest")).withField("n_chars", n_chars)
    )
    row = F.when(has_no_repeats, F.col("row")).otherwise(updated_row)
    return unpack_row(
        repeats_df.filter(has_no_repeats | (F.col("rest") != "")).withColumn(
            "row", row
        ),
        {},
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, up to three copies each. Drop those without words."""
    return mixing.plan_mix(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids`` and their decoded text. Null and empty texts have no ids."""
    return pieces.encode(docs, get_tokenizer_path(PIECE_BPE), decode_too=True).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids", "decoded"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("minhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, writing each stage's output to shared storage as Parquet."""
    output_dir = fresh_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{output_dir}/{name}"))
    return docs
