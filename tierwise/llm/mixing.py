"""Mix sources to target weights with Sainte-Lague apportionment, using only DataFrame operations.

1. Compute a target word count for each source from its weight.
2. Concatenate each source's documents in seeded random order, once per allowed epoch, and split the
   resulting word stream into fixed-size blocks.
3. Apportion a fixed number of seats (output positions of one block each). A source's k-th claim
   (0-based) has the quotient ``target / (2k + 1)``, and the highest quotients get the seats.
   Consecutive seats form a shard. Every prefix of the seats is also a valid apportionment, so each
   shard has the target proportions.
4. Fill each source's seats by seeded sampling of its blocks, exhausting one epoch before the next.

All rankings and running totals are range-partitioned, so a skewed source is spread across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.frames import quoted_col, unpack_row, pack_row
from tierwise.operators.joins import null_safe_join, lookup, measure
from tierwise.operators.ranking import (
    nulls_last,
    with_global_row_number,
    with_running_totals,
)
from tierwise.sources.storage import checkpoint

# The block size is reduced if the mix would have fewer blocks, which keeps small mixes accurate.
MIN_BLOCKS = 2**15

_DOCUMENT = ["source", "doc_id", "text_hash"]


@dataclass(frozen=True)
class MixPlan:
    """A source mixing plan, backed by narrow tables checkpointed to shared storage."""

    layout: DataFrame
    """One row per document: ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``."""
    blocks: DataFrame
    """One row per sampled block: ``shard``, ``seat``, ``source`` and ``block``."""
    block_words: int
    max_epochs: int
    rows: DataFrame
    """The packed input rows with their join keys. Only ``documents`` reads them again."""

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self.blocks.groupBy("shard", "source").agg(F.count("*").alias("blocks"))

    def excerpts(self) -> DataFrame:
        """Return each seat's document excerpts, as ``first_word`` (0-based) and ``words`` (length)."""
        return self._taken_excerpts().select(
            "shard", "seat", "source", "doc_id", "epoch", "first_word", "words"
        )

    def usage(self) -> DataFrame:
        """Return the number of words sampled from each input row (``taken``), including repeats."""
        join_keys = ["source", "start", "size"]
        sampled_words = (
            self._taken_excerpts()
            .groupBy(*join_keys)
            .agg(F.sum("words").alias("taken"))
        )
        usage_df = null_safe_join(
            self.layout, sampled_words.hint("merge"), join_keys, "left"
        ).fillna(0, ["taken"])
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole input rows, emitting a row each time its middle word is sampled.

        Rows with the same id, source and text are represented by one of them.
        """
        contains_midpoint = "size div 2 BETWEEN first_word AND first_word + words - 1"
        # A struct join key is null-safe, and the texts only need to be shuffled once.
        join_key = F.struct(*_DOCUMENT).alias("document")
        sample_counts = (
            self._taken_excerpts().filter(contains_midpoint).groupBy(join_key).count()
        )
        unique_rows = self.rows.select(join_key, "row").dropDuplicates(["document"])
        sampled_rows = unique_rows.join(sample_counts.hint("merge"), "document")
        return unpack_row(
            sampled_rows.select("row", F.explode(F.sequence(F.lit(1), "count"))), {}
        )

    def _taken_excerpts(self) -> DataFrame:
        excerpts = _split_at_block_boundaries(
            self.layout, self.block_words, self.max_epochs
        )
        return null_safe_join(
            excerpts, self.blocks.hint("merge"), ["source", "block"], "inner"
        )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "bigint"
    )


def assign_round_robin_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_column: str = "source"
) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(quoted_col(source_column).alias("source")).distinct()
    weight = F.lit([float(w) for w in weight_cycle])[
        ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    ]
    ranked = with_global_row_number(sources, [nulls_last("source")], "place")
    return ranked.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 4096,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, in shards of ``shard_blocks`` blocks.

    ``weights`` has ``source`` and ``weight`` columns; sources without a positive weight are not
    sampled. No word is sampled more than ``max_epochs`` times, and a source's shortfall is
    redistributed to the others by weight. The plan is deterministic for the given rows and seed,
    regardless of partitioning.

    Null sources and ids are treated as ordinary values. Null and blank texts have size 0 and are
    never sampled. Duplicate rows count separately. Ties between quotients are broken by source,
    nulls last. Empty input produces an empty mix, and other columns do not affect the plan.
    """
    if share < 0 or min(max_epochs, block_words, shard_blocks) < 1:
        raise ValueError(
            "share must not be negative, and epochs, blocks and shards not below 1"
        )
    text = quoted_col(text_column)
    key_columns = [
        quoted_col(source_column).alias("source"),
        quoted_col(id_column).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
    ]
    doc_sizes = checkpoint(docs.select(*key_columns, word_count(text).alias("size")))
    targets = checkpoint(compute_source_targets(doc_sizes, weights, share, max_epochs))
    target_words = targets.agg(F.sum("target")).first()[0] or 0
    block_words = max(1, min(block_words, round(target_words) // MIN_BLOCKS))

    with_sort_key = doc_sizes.withColumn(
        "lot", F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    )
    doc_offsets = with_running_totals(
        with_sort_key, ["source"], ["lot", "doc_id", "text_hash"], {"stop": "size"}
    )
    doc_offsets = doc_offsets.select(*_DOCUMENT, "size", F.expr("stop - size AS start"))
    layout = checkpoint(lookup(doc_offsets, measure(targets), ["source"]))

    candidate_blocks = _split_at_block_boundaries(
        layout, block_words, max_epochs
    ).filter("opens_block")
    claims = candidate_blocks.select("source", "target", F.col("block").alias("claim"))
    seats = apportion_blocks(
        claims, round(round(target_words) / block_words), shard_blocks
    )
    sampled_blocks = _sample_blocks(candidate_blocks, block_words, max_epochs, seed)
    blocks = null_safe_join(
        seats, sampled_blocks.hint("merge"), ["source", "claim"], "inner"
    )
    blocks = checkpoint(blocks.select("shard", "seat", "source", "block"))
    return MixPlan(
        layout, blocks, block_words, max_epochs, docs.select(pack_row(), *key_columns)
    )


def compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``source_size`` and its ``target``, ``min(cap, level * weight)``.

    The level is found by water-filling. Sources reach their caps in order of ``cap / weight``.
    Assuming that only the sources before a given one are capped yields a lower bound on the level,
    which is exact when the assumption holds. The maximum of these bounds therefore equals the
    result of iteratively redistributing the excess.
    """
    weights = weights.filter("weight > 0 AND weight < double('inf')")
    weights = weights.groupBy("source").agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = null_safe_join(sources, weights, ["source"], "left").fillna(0, ["weight"])
    cap = F.when(F.col("weight") > 0, F.col("source_size") * max_epochs).otherwise(0)
    sources = checkpoint(sources.withColumn("cap", cap))
    total_words, total_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )

    weighted_sources = sources.filter("weight > 0").withColumn(
        "fills_at", F.expr("cap / weight")
    )
    cumulative = with_running_totals(
        weighted_sources, [], ["fills_at", "source"], {"caps": "cap", "used": "weight"}
    )
    remaining_words = F.lit(float(share * total_words)) - F.col("caps") + F.col("cap")
    remaining_weight = F.greatest(
        F.lit(total_weight) - F.col("used"), F.lit(0)
    ) + F.col("weight")
    level = cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    target = F.least(F.col("cap").cast("double"), F.col("weight") * level)
    return sources.select("source", "source_size", target.alias("target"))


def apportion_blocks(claims: DataFrame, num_seats: int, shard_blocks: int) -> DataFrame:
    """Assign seats to the claims with the highest quotients and group consecutive seats into shards."""
    quotients = claims.selectExpr(
        "source", "claim", "target / (2 * claim + 1) AS quotient"
    )
    ranked = with_global_row_number(
        quotients, [F.desc("quotient"), nulls_last("source"), "claim"], "place"
    )
    return ranked.filter(F.col("place") <= num_seats).selectExpr(
        "source",
        "claim",
        "place - 1 AS seat",
        f"(place - 1) div {shard_blocks} AS shard",
    )


def _sample_blocks(
    candidate_blocks: DataFrame, block_words: int, max_epochs: int, seed: int
) -> DataFrame:
    """Map each source's claims to its blocks in seeded random order, with any partial block last."""
    with_sort_keys = candidate_blocks.selectExpr(
        "source",
        "block",
        "epoch",
        f"(block + 1) * {block_words} > source_size * {max_epochs} AS short",
        f"xxhash64({seed}, source, block) AS lot",
        "1L AS one",
    )
    ranked = with_running_totals(
        with_sort_keys, ["source"], ["short", "epoch", "lot", "block"], {"drawn": "one"}
    )
    return ranked.selectExpr("source", "block", "drawn - 1 AS claim")


def _split_at_block_boundaries(
    layout: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Split each document, once per epoch, at the block boundaries of its source's word stream."""
    block_range = (
        f"sequence(begin div {block_words}, (begin + size - 1) div {block_words})"
    )
    return (
        layout.filter("size > 0 AND target > 0")
        .selectExpr("*", f"explode(sequence(0, {max_epochs - 1})) AS epoch")
        .selectExpr("*", "epoch * source_size + start AS begin")
        .selectExpr("*", f"explode({block_range}) AS block")
        .selectExpr("*", f"block * {block_words} - begin AS border")
        .selectExpr(
            "*", "border >= 0 AS opens_block", "greatest(border, 0) AS first_word"
        )
        .selectExpr("*", f"least(border + {block_words}, size) - first_word AS words")
    )
