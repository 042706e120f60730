"""Convert chat logs to training text with a loss mask, using only DataFrame operations.

A log is a table of events: ``conv_id``, ``turn`` (the message's position in the conversation),
``message_id``, ``seq`` (the event's position in the log), ``kind``, ``role`` and ``text``.

| Kind | Effect on its message |
| --- | --- |
| ``message`` | Creates it, with a role and initial text |
| ``delta`` | Appends streamed text |
| ``edit`` | Replaces the text |
| ``regenerate`` | Discards the current response; its text and later deltas form the new one |
| ``delete`` | Deletes it, until a ``message``, ``edit`` or ``regenerate`` restores it |

The log is shuffled once, by conversation. Conversations are split into parts with a fixed number of
turns, so an unbounded conversation is never collected in one task or rendered into one value.
"""

import re
from dataclasses import dataclass
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.operators.joins import lookup, measure
from tierwise.sources.storage import checkpoint

_RESET_EVENT_KINDS = ("message", "edit", "regenerate")
_EVENT_KINDS = (*_RESET_EVENT_KINDS, "delta", "delete")
_PART_KEY = ("conv_id", "part")


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``role_end``, text and ``turn_end``.

    Markers and ``reserved`` strings inside a role or text are escaped with a backslash after their
    first character, and existing backslashes are doubled. This prevents text from injecting a turn
    and keeps the escaping reversible.
    """

    turn_start: str = "<s>"
    role_end: str = "[TEXT]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("[INST]", "[/INST]", "<unk>")

    def __post_init__(self) -> None:
        for control in self.controls:
            if len(control) < 2 or "\\" in control:
                raise ValueError(
                    f"{control!r} needs two characters or more, and no backslash"
                )
        if any(first in second for first, second in permutations(self.markers, 2)):
            raise ValueError("no marker may contain another")
        for marker in self.markers:
            suffixes = [marker[start:] for start in range(1, len(marker))]
            if any(
                m.startswith(suffix) or suffix.startswith(m)
                for m in self.markers
                for suffix in suffixes
            ):
                raise ValueError(
                    f"{marker!r} could be formed by a text's end and the next marker"
                )

    @property
    def markers(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape control strings and backslashes in ``text``."""
        control_pattern = "|".join(
            re.escape(control) for control in (*self.controls, "\\")
        )
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in (*self.controls, "\\")})
        )
        return F.regexp_replace(
            text, f"(?=[{first_chars}])(?={control_pattern})(?s:.)", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse ``escape``."""
        return F.regexp_replace(text, r"\\(\\?)", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse rendered text into an array of ``role`` and ``text`` structs."""
        raw_turns = F.filter(
            F.split(formatted, re.escape(self.turn_end)), lambda turn: turn != ""
        )
        role_text_pairs = F.transform(
            raw_turns, lambda turn: F.split(turn, re.escape(self.role_end), 2)
        )
        return F.transform(
            role_text_pairs,
            lambda pair: F.struct(
                self.unescape(F.substr(pair[0], F.lit(len(self.turn_start) + 1))).alias(
                    "role"
                ),
                self.unescape(pair[1]).alias("text"),
            ),
        )

    def loss_text(self, formatted: Column, spans: Column) -> Column:
        """Extract, unescape and concatenate the text covered by the loss mask."""
        span_texts = F.transform(
            spans, lambda span: F.substr(formatted, span.start + 1, span.length)
        )
        return F.array_join(
            F.transform(span_texts, lambda text: self.unescape(text)), ""
        )


DEFAULT_TEMPLATE = ChatTemplate()


def fold_events(events: DataFrame, part_turns: int = 512) -> DataFrame:
    """Replay a log into its final messages: ``conv_id``, ``part``, ``turn``, ``role``, ``text``.

    Events are applied in ``seq`` order, nulls first, with ties broken by kind, role and text.
    Duplicate events are applied once, and events with a null or unknown kind are ignored. Each
    message takes its latest non-null role. Null roles and texts become empty strings. A null
    ``conv_id`` or ``message_id`` is treated as a regular id, and messages with a null turn go into
    a final, null part. Other columns are ignored.
    """
    message_logs = (
        events.filter(F.col("kind").isin(*_EVENT_KINDS))
        .select(
            "conv_id",
            F.expr(f"turn div {part_turns}").alias("part"),
            "turn",
            "message_id",
            F.struct("seq", "kind", "role", "text").alias("event"),
        )
        .repartition(*_PART_KEY)
        .groupBy(*_PART_KEY, "turn", "message_id")
        .agg(F.sort_array(F.collect_set("event")).alias("log"))
    )
    log = F.col("log")

    # Track the start position of the current version, so its deltas are concatenated only once.
    def apply_event(state: Column, position: Column) -> Column:
        event = F.element_at(log, position)
        version_start = F.when(event.kind.isin(*_RESET_EVENT_KINDS), position).when(
            event.kind == "delta", state.since
        )
        return F.struct(
            F.coalesce(event.role, state.role).alias("role"),
            version_start.alias("since"),
        )

    initial_state = F.struct(F.lit(""), F.lit(1)).cast(
        "struct<role: string, since: int>"
    )
    folded = message_logs.withColumn(
        "state",
        F.aggregate(F.sequence(F.lit(1), F.size(log)), initial_state, apply_event),
    )
    text = F.array_join(F.slice(log.text, F.col("state.since"), F.size(log)), "")
    return folded.filter("state.since IS NOT NULL").select(
        *_PART_KEY, "turn", "state.role", text.alias("text")
    )


def render_messages(
    messages: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    loss_role: str = "assistant",
) -> DataFrame:
    """Render folded messages as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Each span holds the zero-based ``start`` and the ``length``, in code points, of the escaped text
    of a ``loss_role`` turn. Messages with the same turn number are all kept, ordered by role and
    text.
    """
    header = F.concat(
        F.lit(template.turn_start),
        template.escape(F.col("role")),
        F.lit(template.role_end),
    )
    turns = messages.select(
        *_PART_KEY,
        F.struct("turn", "role", "text").alias("message"),
        header.alias("head"),
        template.escape(F.col("text")).alias("body"),
    )
    cumulative_window = (
        Window.partitionBy(*_PART_KEY)
        .orderBy("message")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    tail_length = F.length("body") + len(template.turn_end)
    turns_with_spans = turns.select(
        *_PART_KEY,
        F.struct(
            (
                F.sum(F.length("head") + tail_length).over(cumulative_window)
                - tail_length
            )
            .cast("int")
            .alias("start"),
            F.length("body").alias("length"),
        ).alias("span"),
        (F.col("message.role") == loss_role).alias("learned"),
        F.concat("head", "body", F.lit(template.turn_end)).alias("rendered"),
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("span", "learned", "rendered")))
    parts = turns_with_spans.groupBy(*_PART_KEY).agg(sorted_turns.alias("turns"))
    return parts.select(
        *_PART_KEY,
        F.array_join("turns.rendered", "").alias("formatted"),
        F.filter("turns", lambda turn: turn.learned)["span"].alias("loss_spans"),
    )


def format_chats(
    events: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE, part_turns: int = 512
) -> DataFrame:
    """Replay and render an event log. Conversations with no remaining messages are omitted."""
    return render_messages(fold_events(events, part_turns), template)


def audit_chats(
    chats: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse rendered chats and compute checksums of each conversation's turns and loss text.

    A conversation with only part 0 is hashed in the task that rendered it. SHA-256 digests cannot
    be merged across parts, so all other conversations are shuffled again and concatenated first.
    """
    later_parts = chats.filter(~F.col("part").eqNullSafe(0))
    multi_part_ids = measure(checkpoint(later_parts.select("conv_id").distinct()))
    single_part, multi_part = (
        _parse_rendered_chats(lookup(chats, multi_part_ids, ["conv_id"], how), template)
        for how in ("anti", "semi")
    )
    conversations = single_part.drop("part").unionByName(_merge_parts(multi_part))
    return conversations.select(
        "conv_id",
        "n_turns",
        F.sha2("transcript", 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _parse_rendered_chats(chats: DataFrame, template: ChatTemplate) -> DataFrame:
    """Return each part's counts, its ``transcript`` of roles and texts, and its ``loss`` text."""
    formatted = F.col("formatted")
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return chats.withColumn("turns", template.turns(formatted)).select(
        *_PART_KEY,
        F.size("turns").cast("bigint").alias("n_turns"),
        F.length(formatted).cast("bigint").alias("formatted_chars"),
        F.array_join(lines, "").alias("transcript"),
        template.loss_text(formatted, F.col("loss_spans")).alias("loss"),
    )


def _merge_parts(parts: DataFrame) -> DataFrame:
    """Sum each conversation's counts and concatenate its texts in part order, nulls last."""
    part = F.struct(F.isnull("part").alias("unplaced"), "part", "transcript", "loss")
    sorted_parts = F.sort_array(F.collect_list(part))
    return parts.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(
            F.array_join(sorted_parts[name], "").alias(name)
            for name in ("transcript", "loss")
        ),
    )
