from __future__ import annotations

import sys

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partkin.llm import bpe
from partkin.llm.arrays import concat_bytes
from partkin.llm.pretokenize import find_piece_offsets
from partkin.llm.tables import load_vocabulary
from tests.llm.corpora import documents, make_edge_case_rows
from tests.support import get_physical_plan

PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    reference_encoding = tiktoken.Encoding(
        "plain",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: reference_encoding.encode_ordinary(text or "")


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.text("'' strevmldS1.\n\u00a0\x1c語", max_size=12), max_size=4))
def test_pretokenization_matches_reference_regex(texts):
    data, text_offsets = concat_bytes(pa.array(texts, pa.string()))
    piece_offsets = find_piece_offsets(data, text_offsets).tolist()
    actual = [
        data[start:end].decode() for start, end in zip(piece_offsets, piece_offsets[1:])
    ]
    assert actual == [
        piece for text in texts for piece in regex.findall(PRETOKENIZE_PATTERN, text)
    ]


def test_code_point_classification_matches_tiktoken(vocabulary, expected_ids):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    texts = [f"{chr(code_point)}'s\n\n{chr(code_point)}" for code_point in code_points]
    actual = vocabulary.encode(pa.array(texts))[0].to_pylist()
    assert [text for text, ids in zip(texts, actual) if ids != expected_ids(text)] == []


def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary, expected_ids):
    duplicate_row = (1, "They'll say  it's <|endoftext|> 12345\n\n")
    rows = [
        duplicate_row,
        duplicate_row,
        (None, "ab" * 30_000),
        (2, " " * 5000 + "x"),
        *make_edge_case_rows(),
    ]
    input_df = documents(spark, rows).withColumn("token_ids", F.lit("replaced"))
    encoded_df = bpe.encode(input_df, vocabulary, round_trip=True)
    assert get_physical_plan(encoded_df).count("ArrowEvalPython") == 1
    actual = bpe.decode(
        encoded_df.withColumnRenamed("decoded", "at_once"), vocabulary
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.token_ids == expected_ids(row.text)
        assert row.decoded == row.at_once == (row.text or "").encode()


def test_decodes_token_range_by_offsets(spark, vocabulary):
    encoded_df = bpe.encode(
        documents(spark, [(1, "x"), (2, "déjà vu and more")]), vocabulary
    )
    decoded_df = bpe.decode(
        encoded_df, vocabulary, bpe.tokens_between(F.lit(6), F.lit(13))
    )
    assert [row.decoded for row in decoded_df.collect()] == [b"", b" vu and"]


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    valid_id = vocabulary.ranks[b"a"]
    input_df = spark.createDataFrame(
        [(None,), ([-1, valid_id, None, 10**9],)], "token_ids array<int>"
    )
    assert [row.decoded for row in bpe.decode(input_df, vocabulary).collect()] == [
        b"",
        b"a",
    ]


def test_empty_input(spark, vocabulary):
    assert bpe.encode(documents(spark, []), vocabulary).collect() == []
