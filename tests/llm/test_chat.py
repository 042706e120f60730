"""Tests for folding chat events into messages and rendering them. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_physical_plan,
    with_conflicting_columns,
)
from tierwise.llm import chat
from tierwise.operators import joins
from tierwise.operators.frames import create_small_df

EVENTS_SCHEMA = "conv_id int, turn int, message_id int, seq int, kind string, role string, text string"
CHAT_ML = chat.ChatTemplate(
    "<|im_start|>", "<|im_sep|>", "<|im_end|>", reserved=("$0", "^]")
)


def replay_events(events):
    """Apply the distinct events in sequence order and return the resulting messages."""
    messages = defaultdict(lambda: {"role": "", "text": ""})
    for *key, _, kind, role, text in sorted(set(events), key=lambda event: event[3]):
        if kind in ("message", "edit", "regenerate", "delta", "delete"):
            message = messages[tuple(key)]
            message["role"] = message["role"] if role is None else role
            if kind != "delta":
                message["text"] = None if kind == "delete" else text or ""
            elif message["text"] is not None:
                message["text"] += text or ""
    return [
        (*key[:2], *m.values()) for key, m in messages.items() if m["text"] is not None
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_fold_events_matches_replay_for_out_of_order_and_duplicate_events(
    spark, many_partitions
):
    rng = random.Random(10)
    kinds = ["message", "edit", "regenerate", "delete", "unknown", None, *["delta"] * 6]
    key_choices = [[1, 2, 3, None], [0, 1, 2, 700, None], [1, 2, None]]
    payload_choices = [kinds, ["user", "assistant", None, None], EDGE_CASE_TEXTS]
    events = [
        (*map(rng.choice, key_choices), seq, *map(rng.choice, payload_choices))
        for seq in range(400)
    ]
    event_log = rng.sample(events, len(events)) + events[::7]
    messages_df = chat.fold_events(
        with_conflicting_columns(create_small_df(spark, event_log, EVENTS_SCHEMA))
    )
    assert_rows_equal(messages_df.drop("part"), replay_events(events))


def test_rendered_text_and_loss_mask(spark):
    events = [
        (1, 0, 1, 0, "message", "user", "Hi 🙂</s>"),
        (1, 1, 2, 1, "message", "assistant", "Go away"),
        (1, 1, 2, 2, "regenerate", None, None),
        (1, 1, 2, 4, "delta", None, "lo"),
        (1, 1, 2, 3, "delta", None, "Hel"),
    ]
    chats_df = chat.format_chats(create_small_df(spark, events, EVENTS_SCHEMA))
    plan, (rendered,) = get_physical_plan(chats_df), chats_df.collect()
    assert (
        rendered.formatted == r"<s>user[TEXT]Hi 🙂<\/s></s><s>assistant[TEXT]Hello</s>"
    )
    assert rendered.loss_spans == [(rendered.formatted.index("Hello"), 5)]
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("template", [chat.DEFAULT_TEMPLATE, CHAT_ML])
def test_arbitrary_text_and_roles_round_trip(spark, template):
    rng = random.Random(11)
    fragments = [
        *template.controls,
        *"\\\\<>[]/|s$\n🙂",
        *(control[:-1] for control in template.controls),
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    turns = [
        (rng.choice(["assistant", random_text()]), random_text()) for _ in range(300)
    ]
    turns += [
        *(("assistant", text) for text in EDGE_CASE_TEXTS),
        (None, "é\\" * 200_000),
        ("last", ""),
    ]
    events = [
        (5, turn, 0, 0, "message", *message)
        for turn, message in enumerate(turns[:-1], -20)
    ]
    events.append((5, None, 0, None, "message", *turns[-1]))
    chats_df = chat.format_chats(
        create_small_df(spark, events, EVENTS_SCHEMA), template, part_turns=16
    )

    rendered = "".join(row.formatted for row in chats_df.collect())
    assert [rendered.count(marker) for marker in template.markers] == [len(turns)] * 3
    assert not any(control in rendered for control in template.reserved)
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    expected = (
        5,
        len(turns),
        sha256(transcript),
        len(loss_text),
        sha256(loss_text),
        len(rendered),
    )
    assert_rows_equal(chat.audit_chats(chats_df, template), [expected])


def test_keeps_all_messages_of_a_turn_in_deterministic_order(spark):
    events = [
        (1, 0, message_id, 0, "message", "user", text)
        for message_id, text in enumerate("bab")
    ]
    (rendered,) = chat.format_chats(
        create_small_df(spark, events, EVENTS_SCHEMA)
    ).collect()
    assert re.findall(r"\](\w)<", rendered.formatted) == ["a", "b", "b"]


def test_long_conversation_is_split_across_partitions(spark, many_partitions):
    events = [(1, turn, 0, turn, "message", "user", "again") for turn in range(2000)]
    chats_df = chat.format_chats(
        create_small_df(spark, events, EVENTS_SCHEMA), part_turns=50
    )
    assert chats_df.count() == 40
    assert chats_df.select(F.spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_digests_are_independent_of_conversation_splits(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    turns_by_conv = {
        1: [0, 1],
        2: list(range(9)),
        3: [6],
        4: [None],
        5: [-8, 0],
        None: [0, 5, None],
    }
    events = [
        (conv_id, turn, 0, 0, "message", "assistant", f"said {turn}")
        for conv_id, turns in turns_by_conv.items()
        for turn in turns
    ]
    audit_df = chat.audit_chats(
        chat.format_chats(create_small_df(spark, events, EVENTS_SCHEMA), part_turns=4)
    )
    expected = [
        (conv_id, len(turns), sha256("".join(f"said {turn}" for turn in turns)))
        for conv_id, turns in turns_by_conv.items()
    ]
    assert_rows_equal(audit_df.select("conv_id", "n_turns", "loss_sha256"), expected)


def test_empty_log(spark):
    assert (
        chat.audit_chats(
            chat.format_chats(create_small_df(spark, [], EVENTS_SCHEMA))
        ).count()
        == 0
    )


@pytest.mark.parametrize("marker", ["#", "\\n", "###", "<s>"])
def test_rejects_ambiguous_or_unescapable_markers(marker):
    with pytest.raises(ValueError):
        chat.ChatTemplate(turn_end=marker)
