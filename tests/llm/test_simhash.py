from __future__ import annotations

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from partkin.llm import simhash
from partkin.operators import pairs
from tests.llm.corpora import (
    documents,
    lowercase_ascii,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows


def fingerprint(text):
    words = split_words(lowercase_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def brute_force_duplicates(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    for (doc_id, _), value, label in zip(rows, fingerprints, labels):
        member_ids = [
            row[0]
            for row, other in zip(rows, labels)
            if other == label and row[0] is not None
        ]
        yield doc_id, to_signed_int64(value), min(member_ids, default=None)


def test_clusters_match_brute_force(spark):
    near_duplicates = [
        (100 - step, generate_text(1, 600) + " " + generate_text(2, 3 * step))
        for step in range(40)
    ]
    unrelated = [(200 + seed, generate_text(seed + 10, 50)) for seed in range(30)]
    duplicates = [
        (7, "a b c d"),
        (7, "a b c d"),
        (7, "other text"),
        (None, "A B\nC D"),
        (None, "x"),
    ]
    rows = [*near_duplicates, *unrelated, *duplicates, *make_edge_case_rows()]
    expected = list(brute_force_duplicates(rows))
    assert len({row[1] for row in expected[:40]}) > len(
        {row[2] for row in expected[:40]}
    )
    actual_df = simhash.cluster_by_simhash(documents(spark, rows))
    assert_same_rows(
        actual_df.select("doc_id", "fingerprint", "component_id"), expected
    )


@pytest.mark.parametrize("radius, planned_for", [(0, 10), (2, 10**9), (3, 10)])
def test_range_join_emits_each_pair_once_in_skewed_cells(
    spark, monkeypatch, radius, planned_for
):
    monkeypatch.setattr(pairs, "TILE_SIDE", 32)
    rng = random.Random(radius)
    centre = rng.getrandbits(64)
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), n % 4))
        for n in range(300)
    }
    points_df = spark.createDataFrame(
        [(to_signed_int64(value),) for value in fingerprints], "node long"
    )
    points_df = points_df.withColumn("point", simhash.embed_fingerprint(F.col("node")))
    expected = [
        tuple(sorted((to_signed_int64(a), to_signed_int64(b))))
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= radius
    ]
    masks = simhash.build_grid_masks(planned_for, radius)
    assert_same_rows(simhash.range_join(points_df, radius, masks), expected)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (3, "a b c"),
        (2, "A  B c"),
        (2, "A  B c"),
        (9, None),
        (8, ""),
        (None, "no id"),
    ]
    input_df = documents(spark, rows)
    deduplicated_df = simhash.drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, "A  B c"), (8, ""), (None, "no id")],
    )


def test_empty_input(spark):
    assert simhash.cluster_by_simhash(documents(spark, [])).collect() == []
