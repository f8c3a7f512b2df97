"""Chat formatting: conversations to training text with a loss mask.

A template names the marks around a turn, the roles whose text is trained on, and a
finite-state machine of allowed role changes. Formatting yields one text per
conversation and the spans under the loss mask; marks that occur inside texts are
escaped, and :func:`read_chats` gets the turns back exactly.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Inside texts the opening of a mark, '<' and '|', always has a backslash between them.
# Every such backslash run grows by one when written and shrinks by one when read.
_OPENING = r"<(\\*)\|"
_ESCAPED = r"<\\(\\*)\|"


@dataclass(frozen=True)
class Template:
    """Marks, trained roles and role order. ``order`` maps a state to {role: next state}."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    trained: tuple[str, ...] = ("assistant",)
    first: str = "start"
    final: tuple[str, ...] = ("answered",)
    order: dict[str, dict[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "ready", "user": "asked"},
            "ready": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked"},
        }
    )

    def __post_init__(self) -> None:
        if not (self.start.startswith("<|") and self.end.startswith("<|")):
            raise ValueError("marks must begin with '<|', which texts never contain once escaped")


CHAT = Template()


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _OPENING, r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "<$1|")


def final_state(turns: Column, template: Template) -> Column:
    """State of the role machine after all turns, or 'invalid' once a role was not allowed."""
    steps = [F.lit(x) for state, nexts in template.order.items() for role, to in nexts.items() for x in (f"{state} {role}", to)]
    allowed = F.create_map(*steps)
    return F.aggregate(turns, F.lit(template.first), lambda s, t: F.coalesce(F.try_element_at(allowed, F.concat_ws(" ", s, t["role"])), F.lit("invalid")))


def format_chats(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans, valid.

    Turns are ordered by turn, then role and text, nulls first. ``segments`` of the template
    are a turn's head, its text and its end; ``loss_spans`` holds (start, length) in code
    points of the texts of trained roles. ``valid`` tells whether the role machine accepts the
    conversation; others are formatted all the same. Null roles and texts count as empty;
    repeated rows are turns of their own.
    """
    turns = (
        conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    )

    def segments(turn: Column) -> Column:
        trained = turn["role"].isin(*template.trained)
        head = F.concat(F.lit(template.start), F.url_encode(turn["role"]), F.lit("\n"))
        parts = ((head, F.lit(False)), (escape(turn["text"]), trained), (F.lit(template.end), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    def place(state: Column, segment: Column) -> Column:
        size = F.char_length(segment["text"]).cast("long")
        span = F.struct(state["at"].alias("start"), size.alias("length"))
        spans = F.when(segment["loss"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct((state["at"] + size).alias("at"), spans.alias("spans"))

    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
    cut = turns.select("conv_id", final_state(F.col("turns"), template).isin(*template.final).alias("valid"), F.flatten(F.transform("turns", segments)).alias("segments"))
    return cut.select(
        "conv_id",
        F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"),
        F.aggregate("segments", begin, place)["spans"].alias("loss_spans"),
        "valid",
    )


def read_chats(formatted: DataFrame, template: Template = CHAT) -> DataFrame:
    """Turns (role, text) and loss texts of formatted conversations, with escapes undone."""
    end = len(template.end)

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = part.substr(F.char_length(role) + 2, F.char_length(part) - F.char_length(role) - 1 - end)
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    parts = F.split("formatted", re.escape(template.start))
    spans = F.transform("loss_spans", lambda s: unescape(F.col("formatted").substr((s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return formatted.withColumn("turns", F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)).withColumn("loss_texts", spans)


def chat_digests(conversations: DataFrame, template: Template = CHAT) -> DataFrame:
    """Sizes and digests of the formatted conversations, as read back from the output.

    conv_id, n_turns, turns_sha256 (role, newline, text, newline of every turn), loss_chars and
    loss_sha256 (all text under the loss mask), formatted_chars, valid.
    """
    back = read_chats(format_chats(conversations, template), template)
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("loss_texts", "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(every, 256).alias("turns_sha256"),
        F.char_length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )
