from __future__ import annotations

import random
import re

from partkin.llm import positional_index
from partkin.llm.decontamination import measure_contamination, drop_contaminated
from tests.llm.corpora import (
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    table,
)
from tests.support import assert_same_rows


def items(spark, rows):
    return table(spark, rows, "item_id long, text string")


def terms(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def brute_force_contamination(rows, benchmark, window):
    item_ids_by_ngram = {}
    for item_id, text in benchmark:
        words = terms(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + window], set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = terms(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_ids - {None})
        ), bool(hit_positions)


def assert_equals_brute_force(spark, rows, benchmark, window):
    report_df = measure_contamination(
        documents(spark, rows), items(spark, benchmark), window
    )
    assert_same_rows(
        report_df.drop("digest", "n_near"),
        list(brute_force_contamination(rows, benchmark, window)),
    )


def test_detects_injected_benchmark_passages(spark):
    passage = generate_text(1, 30).split()
    benchmark = [
        (9, " ".join(passage)),
        (10, " ".join(passage[:12])),
        (2, "École, two!"),
        (3, "one"),
    ]
    benchmark += [(3, "one"), (4, None), (5, " ?! "), (None, "nul byte")]
    rows = [
        (1, "before " + ", ".join(passage).upper() + " after"),
        (2, " ".join(passage[3:12])),
        (3, " ".join(passage[12:17])),
        (4, " ".join(passage[15:25] + ["gap"] + passage[20:])),
        (5, "École-TWO école two"),
        (5, "École-TWO école two"),
        (5, "another text under the same id"),
        (None, "one"),
        (0, "none"),
    ]
    assert_equals_brute_force(spark, rows + make_edge_case_rows(), benchmark, 10)


def test_dense_matches_across_multiple_segments_and_item_blocks(spark, monkeypatch):
    monkeypatch.setattr(positional_index, "SEGMENT_BYTES", 300)
    monkeypatch.setattr(positional_index, "ITEM_BLOCK_BYTES", 120)
    rng = random.Random(0)

    def generate_rows(count, min_words, max_words_exclusive):
        sizes = rng.choices(range(min_words, max_words_exclusive), k=count)
        return list(enumerate(" ".join(rng.choices("abcd", k=size)) for size in sizes))

    assert_equals_brute_force(
        spark, generate_rows(60, 0, 50), generate_rows(20, 3, 9), 5
    )


def test_item_windows_are_built_on_executors(spark, monkeypatch):
    # Python workers re-import the module, so this only disables window building on the driver.
    monkeypatch.delattr(positional_index._ItemBlock, "of")
    monkeypatch.setattr(positional_index, "ITEM_BLOCK_BYTES", 200)
    rows = [(seed, generate_text(seed, 40)) for seed in range(10)]
    assert_equals_brute_force(
        spark, rows, [(seed, generate_text(seed, 15)) for seed in range(6)], 10
    )


def test_proximity_match_tolerates_inserted_words(spark):
    texts = ["x a b c d x", "a b x c x d", "a x b x c x d", "a c b d", "a b x", "c d"]
    report_df = measure_contamination(
        documents(spark, list(enumerate(texts))), items(spark, [(1, "a b c d")])
    )
    actual = [(row.n_hit, row.n_near) for row in report_df.orderBy("doc_id").collect()]
    assert actual == [(4, 0), (0, 6), (0, 0), (0, 0), (0, 0), (0, 0)]


def test_drop_contaminated_keeps_clean_rows_and_all_columns(spark):
    input_df = documents(
        spark, [(1, "a b"), (2, "b a"), (2, "b a"), (2, "a b c"), (None, None)]
    )
    clean_df = drop_contaminated(input_df, items(spark, [(1, "A B")]))
    assert clean_df.columns == input_df.columns
    assert_same_rows(clean_df.select("doc_id", "text"), [(2, "b a"), (None, None)])


def test_empty_input(spark):
    assert_equals_brute_force(spark, [], [(1, "a b")], 10)
    assert_equals_brute_force(spark, [(1, "a b"), (2, None)], [], 10)
