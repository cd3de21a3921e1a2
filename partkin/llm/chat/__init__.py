"""Format conversations in various layouts as training text with a loss mask."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partkin.llm.chat import template
from partkin.llm.chat.layouts import LAYOUTS, Layout, recognize
from partkin.llm.tasks import make_struct_udf


def format_chats(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add ``fingerprint``, ``layout``, ``turns``, ``formatted`` and ``loss_spans`` to each record.

    ``record`` is a struct or a JSON string whose schema may vary by row. Null fields are treated as
    missing. A record that is null, is invalid JSON or matches no layout keeps its row and
    fingerprint, with nulls in the other outputs; count these by fingerprint to find missing layouts.

    Rows are formatted independently, without truncation, deduplication or a shuffle. Other columns
    are preserved, but those with the output names are overwritten. Empty input gives empty output.
    """
    record = F.col("record")
    if dict(records.dtypes)["record"] != "string":
        record = F.to_json(record)
    record = F.make_valid_utf8(record)
    detect_layout = partial(recognize, layouts=layouts)
    layout_udf = make_struct_udf(
        records.sparkSession, detect_layout, "fingerprint string, layout string"
    )
    detected = layout_udf(record)
    turns = [
        F.when(F.col("layout") == layout.name, layout.read(record))
        for layout in layouts
    ]
    return (
        records.withColumns(
            {name: detected[name] for name in ("fingerprint", "layout")}
        )
        .withColumn("turns", F.coalesce(*turns))
        .withColumn("formatted", template.render(F.col("turns")))
        .withColumn("loss_spans", template.loss_spans(F.col("turns")))
    )


def records_from_turns(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, record)`` rows.

    Each record covers ``turns_per_part`` turn numbers, so a very long conversation is spread over
    many tasks. Concatenating its formatted parts in order, null ``part`` last, gives the full text.

    Null roles and texts become empty strings. Rows with a null turn come last, rows with the same
    turn are ordered by role and text, and duplicates are kept.
    """
    message = F.struct(
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("content"),
    )
    messages = F.array_sort(F.collect_list(message)).alias("messages")
    part = F.floor(F.col("turn") / turns_per_part).alias("part")
    return turns.groupBy("conv_id", part).agg(
        F.to_json(F.struct(messages)).alias("record")
    )
