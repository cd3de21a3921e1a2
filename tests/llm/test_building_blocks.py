from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partkin.llm import arrays, components
from partkin.llm.arrays import HashIndex, bounded_slices, hash_longs, merge_spans
from partkin.llm.words import WHITESPACE_LOWERCASE_TABLE, Words
from tests.llm.corpora import lowercase_ascii, split_words


def test_chained_hashes_match_spark_xxhash64(spark):
    pairs = [(0, 0), (-1, 2**63 - 1), (-(2**63), 12345)]
    expected_df = spark.createDataFrame(pairs, "a long, b long").select(
        F.xxhash64("a", "b")
    )
    first, second = np.array(pairs).T
    assert hash_longs(second, hash_longs(first)).tolist() == [
        row[0] for row in expected_df.collect()
    ]


def test_word_hashes_match_spark_xxhash64_across_lengths(spark):
    rng = random.Random(0)
    words = [
        "".join(rng.choices(alphabet, k=n))
        for n in range(1, 70)
        for alphabet in ("abc", "aé語")
    ]
    rng.shuffle(words)
    expected_df = spark.createDataFrame(zip(words), "word string").select(
        F.xxhash64("word")
    )
    actual = Words.split(
        pa.array([None, " ".join(words), ""]), WHITESPACE_LOWERCASE_TABLE
    ).hashes()
    assert actual.tolist() == [row[0] for row in expected_df.collect()]
    assert (
        Words.split(pa.array([None, " "]), WHITESPACE_LOWERCASE_TABLE).hashes().tolist()
        == []
    )


def test_short_word_hashing_is_vectorized(monkeypatch):
    calls = []
    for module in (arrays.__name__, Words.__module__):
        monkeypatch.setattr(
            f"{module}.xxh64_intdigest", lambda word, _: calls.append(word) or 0
        )
    text = " ".join(f"word{i}" for i in range(1000))
    assert (
        len(set(Words.split(pa.array([text]), WHITESPACE_LOWERCASE_TABLE).hashes()))
        == 1000
    )
    assert calls == []


longs = st.integers(-20, 20) | st.integers(-(2**63), 2**63 - 1)


@given(st.sets(longs), st.lists(longs))
def test_hash_index_finds_only_indexed_keys_for_any_distribution(keys, other_keys):
    index_by_key = {key: index for index, key in enumerate(sorted(keys))}
    lookup_keys = [*other_keys, *keys, -(2**63), 2**63 - 1]
    actual = HashIndex(np.array(sorted(keys), np.int64)).places(
        np.array(lookup_keys, np.int64)
    )
    assert actual.tolist() == [index_by_key.get(key, -1) for key in lookup_keys]


@given(st.lists(st.none() | st.text("aB é\t\n\x0b\x1c語"), max_size=6))
def test_word_splitting_matches_reference_regex(texts):
    batch = Words.split(pa.array(texts, pa.string()), WHITESPACE_LOWERCASE_TABLE)
    expected = [split_words(lowercase_ascii(text)) for text in texts]
    word_indices = np.arange(len(batch))
    assert batch.counts.tolist() == [len(words) for words in expected]
    assert batch.phrases(word_indices, word_indices + 1) == [
        word.encode() for words in expected for word in words
    ]


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 6))))
def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spans):
    groups, starts, sizes = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_spans(groups, starts, starts + sizes)))
    covered = {
        (group, pos)
        for group, start, size in spans
        for pos in range(start, start + size)
    }
    assert sorted(covered) == [
        (group, pos) for group, start, end in merged for pos in range(start, end)
    ]
    assert not any((group, end) in covered for group, _, end in merged)


def test_bounded_slices_isolates_oversized_element():
    slices = bounded_slices(np.array([2, 2, 9, 1, 3, 1]), 4)
    assert [(s.start, s.stop) for s in slices] == [(0, 2), (2, 3), (3, 5), (5, 6)]


def test_connected_components_span_multiple_edge_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_BLOCK", 60)
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), *((1000, leaf) for leaf in range(900, 1000))]
    random.Random(1).shuffle(edges)
    nodes_df = spark.range(1001).select(
        F.col("id").alias("node"), F.col("id").alias("least_id")
    )
    result_df = components.assign_component_ids(
        nodes_df, spark.createDataFrame(edges, "a long, b long")
    )
    expected = {node: 0 if node < 300 else min(node, 900) for node in range(1001)}
    assert {row.node: row.component_id for row in result_df.collect()} == expected
