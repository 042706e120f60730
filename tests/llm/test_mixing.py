"""Tests for source mixing, checked against iterative water-filling and Sainte-Lague apportionment."""

import math
import random
import re
from collections import Counter

import pytest

from tests.compare import assert_rows_equal, assert_table_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)
from tierwise.llm import mixing
from tierwise.operators.frames import create_small_df

SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS = {
    "hot": 1.0,
    "Web": 2.0,
    "rare": 3.0,
    "small": 1.5,
    "blank": 1.0,
    None: 2.0,
    "gone": 9.0,
}
BLOCK, SHARD = 25, 40


def size(text):
    return len((text or "").encode().split())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    sources = (
        ["hot"] * 150
        + ["Web"] * 60
        + [None] * 50
        + ["small"] * 18
        + ["rare", "unweighted"]
    )
    rows = [
        (doc_id, source, generate_text(rng, rng.randint(1, 60)))
        for doc_id, source in enumerate(sources)
    ]
    edge_case_rows = [(None, "Web", text) for text in EDGE_CASE_TEXTS]
    return [
        *rows,
        *edge_case_rows,
        rows[0],
        rows[0],
        (900, "blank", " "),
        (901, "hot", generate_text(rng, 2000)),
    ]


@pytest.fixture(scope="module")
def plan(spark, rows):
    def build_plan(partitions, **options):
        docs = with_conflicting_columns(
            create_small_df(spark, rows, SCHEMA)
        ).repartition(partitions)
        weights_df = create_small_df(
            spark, WEIGHTS.items(), "source string, weight double"
        )
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(mixing, "MIN_BLOCKS", 1)
            return mixing.plan_mix(
                docs, weights_df, block_words=BLOCK, shard_blocks=SHARD, **options
            )

    return build_plan


@pytest.fixture(scope="module")
def mix(plan):
    return plan(partitions=2)


@pytest.fixture(scope="module")
def caps(rows):
    word_caps = Counter()
    for _, source, text in rows:
        word_caps[source] += 3 * size(text)
    return word_caps


@pytest.fixture(scope="module")
def targets(caps):
    capped = {"unweighted": 0.0}
    while True:
        uncapped = [source for source in caps if source not in capped]
        words_per_weight = (caps.total() / 3 - sum(capped.values())) / sum(
            WEIGHTS[source] for source in uncapped
        )
        if not (
            over_cap := {
                s: float(caps[s])
                for s in uncapped
                if words_per_weight * WEIGHTS[s] > caps[s]
            }
        ):
            return capped | {
                source: words_per_weight * WEIGHTS[source] for source in uncapped
            }
        capped |= over_cap


def test_targets_match_iterative_water_filling(mix, targets, caps):
    assert targets["small"] == caps["small"]
    assert_rows_equal(mix.layout.select("source", "target").distinct(), targets.items())


def test_shard_quotas_match_sequential_apportionment(mix, targets, caps):
    allocated, quotas = Counter(), Counter()
    sorted_sources = sorted(targets, key=lambda source: (source is None, source))
    for block_index in range(round(sum(targets.values()) / BLOCK)):
        eligible = (
            source
            for source in sorted_sources
            if allocated[source] < math.ceil(caps[source] / BLOCK)
        )
        selected = max(
            eligible, key=lambda source: targets[source] / (2 * allocated[source] + 1)
        )
        allocated[selected] += 1
        quotas[block_index // SHARD, selected] += 1
    assert_rows_equal(
        mix.quotas(), [(*key, n_blocks) for key, n_blocks in quotas.items()]
    )


def test_blocks_have_equal_size_and_usage_covers_every_row(mix, rows, targets):
    words_per_block = (
        mix.excerpts().groupBy("seat").sum("words").toPandas()["sum(words)"]
    )
    assert words_per_block.max() == BLOCK and (words_per_block < BLOCK).sum() <= 2
    usage = mix.usage().collect()
    assert Counter((r.doc_id, r.size) for r in usage) == Counter(
        (i, size(t)) for i, _, t in rows
    )
    assert all(0 <= row.taken <= 3 * row.size for row in usage)
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target)
            <= BLOCK
        )


def test_sampled_documents_approximate_source_targets(mix, rows, targets):
    mixed_rows = mix.documents().collect()
    assert {row[:3] for row in mixed_rows} <= set(rows) and mixed_rows[0].size == "x"
    assert sum(row.source == "rare" for row in mixed_rows) == 3
    sampled_words = sum(size(row.text) for row in mixed_rows if row.source == "Web")
    assert sampled_words == pytest.approx(targets["Web"], rel=0.1)


def test_sampling_depends_on_seed_but_not_partitioning(mix, plan, many_partitions):
    assert_table_equal(plan(partitions=7).usage(), mix.usage())
    reseeded = plan(partitions=2, seed=1)
    assert_table_equal(reseeded.quotas(), mix.quotas())
    assert reseeded.usage().exceptAll(mix.usage()).count() > 50
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(mix.usage()))


def test_round_robin_weights_use_code_point_order_with_nulls_last(spark):
    docs = create_small_df(
        spark, zip(["b", None, "é", "B", "b", "a10", "a9"]), "source string"
    )
    expected = zip(["B", "a10", "a9", "b", "é", None], [1.0, 2.0, 3.0] * 2)
    assert_rows_equal(mixing.assign_round_robin_weights(docs, (1, 2, 3)), expected)


@pytest.mark.parametrize("blank", [[], [(1, None, None)]], ids=["no rows", "no words"])
def test_empty_or_blank_input(spark, blank):
    docs = create_small_df(spark, blank, SCHEMA)
    mix = mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs, (1, 2)))
    assert_rows_equal(mix.usage(), [(1, 0, 0, 0.0, 0, None)] * len(blank))
