from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from partkin.llm import repeat_routes, substrings
from partkin.llm.automaton import Passage, SuffixAutomaton
from tests.llm.corpora import documents, make_edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows


def brute_force_deduplicate(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed_positions.update(range(start, start + window))
            seen.add(ngram)
        retained_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        yield doc_id, retained_words, len(words), len(removed_positions)


def assert_equals_brute_force(spark, rows, window):
    actual = substrings.remove_repeats(documents(spark, rows), window).collect()
    actual = [
        (row.doc_id, split_words(row.text), row.n_words, row.n_removed)
        for row in actual
    ]
    assert_same_rows(actual, list(brute_force_deduplicate(rows, window)))


@given(
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=1, max_size=4), st.data()
)
def test_matching_statistics_match_brute_force(texts, data):
    passages = [
        Passage((n,), 5, [char.encode() for char in text])
        for n, text in enumerate(texts)
    ]
    indexed_ids = data.draw(st.sets(st.sampled_from(range(len(texts)))))
    automaton = SuffixAutomaton.build(passages[n] for n in indexed_ids)
    for n, text in enumerate(texts):
        expected = []
        for end in range(1, len(text) + 1):
            preceding_text = "|".join(
                texts[m] if m < n else text[: end - 1] for m in indexed_ids if m <= n
            )
            expected.append(
                max(
                    end - start
                    for start in range(end + 1)
                    if text[start:end] in preceding_text
                )
            )
        assert automaton.matching_statistics(passages[n]) == expected


def test_removes_injected_duplicate_substrings(spark):
    shared_text = generate_text(1, 60)
    long_text = generate_text(2, 2500)
    rows = [
        (
            n,
            f"{generate_text(100 + n, 40)}\n{shared_text}\n{generate_text(200 + n, 30)}",
        )
        for n in range(10, 40)
    ]
    rows += [
        (3, f"x {' '.join(shared_text.split()[5:25])} y"),
        (50, f"x {' '.join(shared_text.split()[30:49])} y"),
        (51, shared_text.upper()),
        (61, long_text),
        (60, long_text.replace(" ", "\t ")),
        (62, long_text.replace(" w17 ", " edited ")),
        (70, "again " * 21),
        (71, "again " * 3000),
        (72, (generate_text(3, 7) + " ") * 10),
    ]
    assert_equals_brute_force(spark, rows + make_edge_case_rows(), 20)


@pytest.mark.parametrize("window, signs", [(1, 400), (6, 3)])
def test_removes_dense_duplicates_across_many_shards(spark, monkeypatch, window, signs):
    monkeypatch.setattr(repeat_routes, "PASSAGE_WINDOWS", 7)
    monkeypatch.setattr(substrings, "SHARD_BYTES", 200)
    monkeypatch.setattr(substrings, "BUNDLE_BYTES", 100)
    monkeypatch.setattr(substrings, "BROADCAST_TEXT_BYTES", 0)
    rng = random.Random(window)
    vocabulary = [str(token_id) for token_id in range(signs)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(40)]
    assert_equals_brute_force(
        spark, list(zip(rng.sample(range(-50, 50), 45), texts * 2)), window
    )


def test_preserves_whitespace_and_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ta b\nc  y\n\nz a b c\n"),
        (3, "p q r p q r"),
        (3, "p q r p q r"),
        (3, "under one id"),
        (None, "a b c k l m"),
        (0, "k l m"),
    ]
    expected = [
        (1, "a b c", 3, 0),
        (2, " x\ty\n\nz ", 9, 6),
        (3, "p q r ", 6, 3),
        (3, "p q r ", 6, 3),
        (3, "under one id", 3, 0),
        (None, "a b c k l m", 6, 0),
        (0, "k l m", 3, 0),
    ]
    assert_same_rows(substrings.remove_repeats(documents(spark, rows), 3), expected)


def test_empty_input(spark):
    assert substrings.remove_repeats(documents(spark, [])).collect() == []
