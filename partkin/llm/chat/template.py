r"""Reversible column expressions for rendering and parsing the chat template.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Every special token begins with ``<|``. Roles and
texts are escaped by inserting a backslash wherever ``<`` and ``|`` are separated by zero or more
backslashes. This prevents content from injecting a turn and leaves all other text unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"

_ROLE_NEWLINE_ESCAPE = "<|newline|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def _header(turn: Column) -> Column:
    role = F.replace(escape(turn["role"]), F.lit("\n"), F.lit(_ROLE_NEWLINE_ESCAPE))
    return F.concat(F.lit(TURN_START), role, F.lit("\n"))


def _render_turn(turn: Column) -> Column:
    return F.concat(_header(turn), escape(turn["text"]), F.lit(TURN_END))


def render(turns: Column) -> Column:
    """Render an array of turns as a single string."""
    return F.array_join(F.transform(turns, _render_turn), "")


def loss_spans(turns: Column) -> Column:
    """Return the ``[start, end)`` code point spans of assistant messages in the rendered text."""

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(_header(turn))
        end = start + F.length(escape(turn["text"]))
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["role"] == LOSS_ROLE, appended).otherwise(acc["spans"])
        return F.struct((end + len(TURN_END)).alias("length"), spans.alias("spans"))

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    return F.aggregate(
        turns, F.struct(F.lit(0).alias("length"), empty_spans.alias("spans")), add_turn
    ).spans


def parse(formatted: Column) -> Column:
    """Parse rendered text back into an array of turns. This is the inverse of ``render``."""

    def parse_turn(body: Column) -> Column:
        header, text = (F.get(F.split(body, "\n", 2), i) for i in (0, 1))
        role = F.replace(header, F.lit(TURN_START), F.lit(""))
        role = F.replace(role, F.lit(_ROLE_NEWLINE_ESCAPE), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_text(formatted: Column, spans: Column) -> Column:
    """Return the text covered by the loss mask, unescaped and concatenated."""
    segments = F.transform(
        spans,
        lambda span: unescape(formatted.substr(span.start + 1, span.end - span.start)),
    )
    return F.array_join(segments, "")
