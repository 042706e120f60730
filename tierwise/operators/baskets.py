"""Market basket analysis of product holdings. A row holds a product if its flag equals 1.

Each row's basket is encoded as a bitmask. Rows are pre-aggregated by distinct basket in one pass,
and pair statistics are computed from those counts, which grow far more slowly than the table.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions import sqltext
from tierwise.functions.flags import (
    holdings_bitmask,
    bitmask_to_names,
    bitmask_where,
    join_sorted_names,
)
from tierwise.functions.numeric import index_to_label
from tierwise.operators.frames import with_materialized_column
from tierwise.operators.joins import lookup
from tierwise.sources.storage import checkpoint


def compute_association_rules(df: DataFrame, products: Sequence[str]) -> DataFrame:
    """Compute the row count, confidence and lift for each ordered pair of co-occurring products."""
    return _count_product_pairs(_count_baskets(df, products), products)


def recommend_offers(
    df: DataFrame, products: Sequence[str], offers: Sequence[str]
) -> DataFrame:
    """Add the ``offer`` with the highest ``confidence`` given a held product, ``because_of``.

    A row is eligible only for ``offers`` whose flag is 0 or null. Ties are broken by offer, then by
    held product. Rows with no recommendation are dropped.
    """
    masked_df = with_materialized_column(df, "taken", bitmask_where(offers, "!= 0"))
    baskets_df = _count_baskets(masked_df, products, "taken")
    offer_names = F.expr(sqltext.array(map(sqltext.text, offers)))
    # There is at most one rule per product and offer.
    rules_df = (
        _count_product_pairs(baskets_df, products)
        .selectExpr("product_b AS offer", "product_a AS because_of", "confidence")
        .withColumn(
            "offer_bit", F.array_position(offer_names, F.col("offer")).cast("int") - 1
        )
        .filter("offer_bit >= 0")
    )
    held_product = F.explode(bitmask_to_names(F.col("basket"), products))
    best_offers_df = (
        baskets_df.withColumn("because_of", held_product)
        .join(F.broadcast(rules_df), "because_of")
        .filter("shiftright(taken, offer_bit) & 1 = 0")
        .groupBy("basket", "taken")
        .agg(
            F.expr(
                "min(struct(-confidence AS doubt, offer, because_of, confidence)) AS best"
            )
        )
        .select("basket", "taken", "best.offer", "best.because_of", "best.confidence")
    )
    masked_df = with_materialized_column(
        masked_df, "basket", holdings_bitmask(products)
    )
    return lookup(masked_df, best_offers_df, ["basket", "taken"], "inner").drop(
        "basket", "taken"
    )


def find_frequent_itemsets(
    df: DataFrame, products: Sequence[str], min_support: Fraction, min_rows: int = 2
) -> DataFrame:
    """Find all itemsets of two or more products that meet ``min_support`` and ``min_rows``.

    FP-growth merges identical baskets into prefix trees within each task, so no basket is ever
    expanded into its subsets.

    Returns:
        ``bundle``, ``n_products``, ``holders`` and ``support`` (holders as a fraction of all rows).
    """
    baskets_df = checkpoint(df.select(holdings_bitmask(products).alias("basket")))
    is_multi_item = F.bit_count("basket") >= 2
    n_rows, n_multi_item = baskets_df.agg(
        F.count("*"), F.count_if(is_multi_item)
    ).first()
    min_count = max(min_rows, math.ceil(min_support * n_rows), 1)

    # Spark converts minSupport to a count by rounding up, so subtract 0.5 to keep the count exact.
    fp_growth = FPGrowth(minSupport=(min_count - 0.5) / max(n_multi_item, min_count))
    items_df = baskets_df.filter(is_multi_item).select(
        bitmask_to_names(F.col("basket"), products).alias("items")
    )
    itemsets_df = fp_growth.fit(items_df).freqItemsets.filter(
        f"size(items) >= 2 AND freq >= {min_count}"
    )
    return itemsets_df.select(
        join_sorted_names(F.col("items")).alias("bundle"),
        F.size("items").alias("n_products"),
        F.col("freq").alias("holders"),
        (F.col("freq") / n_rows).alias("support"),
    )


def _count_baskets(
    df: DataFrame, products: Sequence[str], *group_cols: str
) -> DataFrame:
    """Checkpoint each distinct ``basket`` with its row ``count`` and an array of its set ``bits``."""
    counts_df = df.groupBy(
        holdings_bitmask(products).alias("basket"), *group_cols
    ).count()
    bits_sql = (
        f"filter(sequence(0, {len(products) - 1}), bit -> getbit(basket, bit) = 1)"
    )
    return checkpoint(counts_df.withColumn("bits", F.expr(bits_sql)))


def _count_product_pairs(baskets_df: DataFrame, products: Sequence[str]) -> DataFrame:
    """Count co-occurrences in one array per product, exploding to pairs only after aggregation."""
    count_exprs = (
        f"sum(getbit(basket, {bit}) * count)" for bit in range(len(products))
    )
    return (
        baskets_df.withColumn("a", F.explode("bits"))
        .groupBy("a")
        .agg(F.expr(sqltext.array(count_exprs)).alias("with_others"))
        .selectExpr(
            "a", "with_others[a] AS a_rows", "posexplode(with_others) AS (b, both_rows)"
        )
        # The maximum co-occurrence count for b is with itself, which equals its total row count.
        .withColumn("b_rows", F.expr("max(both_rows) OVER (PARTITION BY b)"))
        .filter("a != b AND both_rows > 0")
        .withColumn("all_rows", baskets_df.agg(F.sum("count")).scalar())
        .select(
            index_to_label(F.col("a") + 1, products).alias("product_a"),
            index_to_label(F.col("b") + 1, products).alias("product_b"),
            "both_rows",
            "a_rows",
            "b_rows",
            F.expr("both_rows / a_rows AS confidence"),
            F.expr("both_rows / a_rows / (b_rows / all_rows) AS lift"),
        )
    )
