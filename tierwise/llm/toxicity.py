"""Toxicity scoring: fit a model on a bounded labelled sample, then score each document in full."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.arrays import balanced_slices, start_offsets
from tierwise.llm.batches import byte_lengths, limit_arrow_batches
from tierwise.llm.frames import quoted_col, checkpoint_and_clean_shuffles
from tierwise.llm.toxicity_model import Hyperparameters, ToxicityModel, train

DEFAULT_SETTINGS = Hyperparameters()

_BATCH_BYTES = 2**21


def fit(
    docs: DataFrame,
    labels: DataFrame,
    settings: Hyperparameters = DEFAULT_SETTINGS,
    *,
    sample_rows: int = 6000,
    sample_bytes: int = 2**24,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on full documents that ``labels`` marks as 1 (toxic) or 0, sampled by text hash.

    The sample is capped at ``sample_rows`` rows and ``sample_bytes`` bytes plus two texts. A quarter
    of each limit is reserved for toxic documents. The text is the model's only input.

    Labels are ignored if they are null, are not 0 or 1, or refer to a null or unknown id. Null and
    empty texts are also ignored. Texts are deduplicated, and conflicting labels resolve to toxic.
    """
    doc_id = quoted_col(id_column).alias("id")
    text = F.make_valid_utf8(quoted_col(text_column))
    texts_df = docs.select(doc_id, F.xxhash64(text).alias("lot"), text.alias("text"))
    sizes_df = texts_df.select(
        "id", "lot", F.octet_length("text").alias("size")
    ).filter("size > 0")
    labels_df = labels.select(
        doc_id, quoted_col(label_column).cast("int").alias("label")
    )
    labelled_df = checkpoint_and_clean_shuffles(
        sizes_df.join(
            labels_df.filter("label IN (0, 1)").distinct().hint("merge"), "id"
        )
        .groupBy("lot", "size")
        .agg(F.max("label").alias("label"))
    )

    def sample_class(label: int, fraction: float) -> pa.Table:
        sorted_df = labelled_df.filter(F.col("label") == label).orderBy("lot")
        candidates = sorted_df.limit(int(sample_rows * fraction)).toArrow()
        return candidates.filter(
            start_offsets(candidates["size"].to_numpy()) < sample_bytes * fraction
        )

    sample_keys_df = docs.sparkSession.createDataFrame(
        pa.concat_tables([sample_class(0, 0.75), sample_class(1, 0.25)])
    )
    sample = (
        texts_df.join(F.broadcast(sample_keys_df), "lot")
        .dropDuplicates(["lot"])
        .toArrow()
        .sort_by("lot")
    )
    return train(sample["text"].combine_chunks(), sample["label"].to_numpy(), settings)


def score(
    docs: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add a ``score`` column in [0, 1] with the maximum toxicity over the text's sliding windows.

    No shuffle is needed. Null texts and texts without words score 0, and identical texts get the
    same score. All rows and columns are preserved; an existing ``score`` column is replaced.
    """
    limit_arrow_batches(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = cloudpickle.loads(broadcast_model.value)
        for texts in batches:
            scores = np.zeros(len(texts))
            for rows in balanced_slices(byte_lengths(texts), _BATCH_BYTES):
                scores[rows] = scorer.score(texts[rows])
            yield pa.array(scores)

    return docs.withColumn(
        "score", toxicity(F.make_valid_utf8(quoted_col(text_column)))
    )
