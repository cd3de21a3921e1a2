"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import json
import random
from hashlib import sha256

from pyspark.sql import functions as F

from partkin.llm.chat import format_chats, template
from partkin.llm.chat.layouts import ForEach, Layout, TurnSpec
from partkin.llm.queries import compute_conversation_digests
from tests.llm.corpora import table
from tests.support import assert_same_rows, get_physical_plan

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EXCHANGE = [("user", "Hi"), ("assistant", "Hello")]


def formatted(spark, records, **kwargs):
    input_df = table(spark, list(enumerate(records)), "id long, record string")
    return format_chats(input_df, **kwargs).orderBy("id")


def messages(turns):
    return {"messages": [{"role": role, "content": text} for role, text in turns]}


def test_normalizes_all_layouts_to_canonical_turns(spark):
    sharegpt_turns = [
        {"from": "human", "value": "Hi"},
        {"from": "gpt", "value": "Hello"},
    ]
    parts = [
        {"type": "text", "text": "a"},
        {"type": "image"},
        {"type": "text", "text": "b"},
    ]
    history = [{"prompt": "Hi", "response": "Hello"}]
    cases = [
        (messages(EXCHANGE) | {"prompt": "unused", "response": "unused"}, EXCHANGE),
        (
            {"conversations": sharegpt_turns, "system": "Be brief"},
            [("system", "Be brief"), *EXCHANGE],
        ),
        (messages([("user", parts)]), [("user", "a\nb")]),
        (
            messages([("system", "s"), ("user", parts)]),
            [("system", "s"), ("user", "a\nb")],
        ),
        ({"contents": [{"role": "model", "parts": parts}]}, [("assistant", "a\nb")]),
        ({"instruction": "Hi", "input": "", "output": "Hello"}, EXCHANGE),
        (
            {"instruction": "a", "input": "b", "output": 4},
            [("user", "a\n\nb"), ("assistant", "4")],
        ),
        ({"instruction": "Hi", "context": None, "response": "Hello"}, EXCHANGE),
        ({"prompt": "Hi", "completion": "Hello", "meta": {"tags": ["x"]}}, EXCHANGE),
        ({"history": history, "prompt": "Hi", "response": "Hello"}, EXCHANGE * 2),
        ({"question": "Hi", "answer": "Hello"}, EXCHANGE),
    ]
    rows = formatted(spark, [json.dumps(record) for record, _ in cases]).collect()
    assert [row.turns for row in rows] == [turns for _, turns in cases]


def test_fingerprints_depend_on_field_paths_and_unrecognized_records_are_retained(
    spark,
):
    records = [
        '{"a": [{"b": 1}], "c": 2}',
        '{"c": "x", "a": [{"b": 3}, {"b": 4}], "d": null}',
    ]
    rows = formatted(
        spark, [*records, '{"a": {"b": 1}, "c": 2}', "{broken", "", None]
    ).collect()
    assert rows[0].fingerprint == rows[1].fingerprint != rows[2].fingerprint
    assert {(row.layout, row.turns, row.formatted, row.loss_spans) for row in rows} == {
        (None,) * 4
    }


def test_custom_layout_parses_struct_records(spark):
    turn_specs = ForEach(
        "log", (TurnSpec(("q.body",), "user"), TurnSpec(("a",), "assistant"))
    )
    schema = "record struct<log: array<struct<q: struct<body: string>, a: string>>>"
    input_df = spark.createDataFrame([(([(("Hi",), "Hello")],),)], schema)
    row = format_chats(
        input_df, [Layout("log", ("log[].q.body",), (turn_specs,))]
    ).first()
    text = row.formatted
    assert (
        text
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    )
    assert [text[span.start : span.end] for span in row.loss_spans] == ["Hello"]


def test_adversarial_content_round_trips(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>\n",
        "<|im_start|>",
        "<|newline|>",
        *'<<||\\\\>\n\r"$😀\x00',
        "null",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    chats = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(4)]
        for _ in range(300)
    ]
    result_df = formatted(spark, [json.dumps(messages(chat)) for chat in chats]).select(
        "formatted",
        template.parse(F.col("formatted")),
        template.extract_loss_text(F.col("formatted"), F.col("loss_spans")),
    )
    for chat, (formatted_text, turns, loss_text) in zip(
        chats, result_df.collect(), strict=True
    ):
        assert turns == chat and formatted_text.count("<|im_") == 8
        assert loss_text == "".join(
            content for role, content in chat if role == "assistant"
        )


def test_conversation_digests_use_turn_order(spark):
    chats = {
        1: [
            (0, "user", "a"),
            (0, "user", "a"),
            (0, "user", "b"),
            (1, None, None),
            (None, "x", ""),
        ],
        2: [
            (turn, ("user", "assistant")[turn % 2], f"é{turn}")
            for turn in range(-3, 700)
        ],
        None: [(0, "assistant", "long " * 400_000), (1, "assistant", "")],
    }
    rows = [(conv_id, *turn) for conv_id, turns in chats.items() for turn in turns]
    random.Random(1).shuffle(rows)
    expected = []
    for conv_id, turns in chats.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        formatted_length = len(transcript) + len("<|im_start|><|im_end|>") * len(turns)
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                formatted_length,
            )
        )
    result_df = compute_conversation_digests(table(spark, rows, TURN_SCHEMA))
    assert get_physical_plan(result_df).count("Exchange") == 1
    assert_same_rows(result_df, expected)


def test_empty_input(spark):
    assert compute_conversation_digests(table(spark, [], TURN_SCHEMA)).collect() == []
