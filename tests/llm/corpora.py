"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.operators.frames import create_small_df

LABELS_SCHEMA = "doc_id bigint, toxic int"
SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "sa", "vö", "né", "dor", "pe", "qui", "ash"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "  two  words ",
    "It's 12,345.67 €, isn't it?\n\n\nYes.\r\n",
    "nul\x00byte and no\u00a0break, thin\u2009space and\u180e more\u200b \ufeff end\x1c \x85 x",
    "漢字だけの文章です。🙂🙃 ﬁ é",
    "<|endoftext|> <s>inside</s> <unk> a▁marker ▁▁ <|endoftext|>\n",
    "gap" + " " * 40 + "end",
]

# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMN_NAMES = (
    "id row key size group shard slot part block count label score text_hash repeats n_tokens ids"
    " start weight target kept a.b"
).split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random text that shares no long substring with other generated texts."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def generate_toxic_text(rng: random.Random) -> str:
    """Generate a toxic sentence, using nonsense words as insults."""
    return " ".join(
        f"{generate_text(rng, 4)} {rng.choice(['grux', 'Blorg'])}{generate_text(rng, 1)}!"
        for _ in "abc"
    )


def generate_labelled_examples(
    rng: random.Random, count: int
) -> Iterator[tuple[str, int]]:
    """Yield (text, label) pairs, about 20% of them toxic."""
    for _ in range(count):
        is_toxic = rng.random() < 0.2
        prefix, suffix = (generate_text(rng, rng.randrange(150)) for _ in range(2))
        yield f"{prefix} {generate_toxic_text(rng) if is_toxic else ''} {suffix}", int(
            is_toxic
        )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return create_small_df(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each conflicting name that is not already in ``df``."""
    return df.withColumns(
        {
            name: F.lit("x")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, by naive relabelling."""
    labels = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
