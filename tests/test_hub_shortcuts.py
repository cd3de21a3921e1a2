"""Tests that plans avoiding pairwise expansion of large groups match brute-force results."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from partkin.plans import cosearch, similarity, two_hop
from partkin.schemas import RELATED_PARTS, SEARCH_LOG
from tests.support import assert_same_rows, settings, to_tuples, work_done


def generate_random_bridges() -> dict[str, set[str]]:
    rng = random.Random(4)
    bridges = [f"B{n}" for n in range(14)]
    weights = [1 / (n + 1) for n in range(14)]
    return {
        f"P{n}": set(rng.choices(bridges, weights, k=rng.randint(1, 8)))
        for n in range(60)
    }


def make_links_df(spark, bridges_by_part):
    rows = [
        (part, bridge, 1, "MCU", "")
        for part, bridges in bridges_by_part.items()
        for bridge in bridges
    ]
    return spark.createDataFrame(rows, RELATED_PARTS)


def make_hub_links(spark, num_members: int):
    """Link every member to one hub and to a second bridge shared with exactly one other member."""
    id_col = F.col("id")
    bridge = F.explode(F.array(F.lit("HUB"), F.concat(F.lit("B"), F.floor(id_col / 2))))
    links_df = spark.range(num_members).select(
        F.hex(id_col), bridge, F.lit(1), F.lit("MCU"), F.lit("")
    )
    return links_df.toDF(*RELATED_PARTS.names)


@pytest.mark.parametrize("hub_members", [0, 12, 63])
def test_distinct_two_hop_pair_count_matches_brute_force(spark, hub_members):
    bridges_by_part = generate_random_bridges()
    expected = sum(bool(a & b) for a, b in permutations(bridges_by_part.values(), 2))
    memberships_df = two_hop.keyed_memberships(
        make_links_df(spark, bridges_by_part), "MCU"
    ).drop("weight")
    assert to_tuples(two_hop.count_distinct_pairs(memberships_df, hub_members)) == [
        (expected,)
    ]


def test_pair_count_does_not_shuffle_pairs_for_many_hubs(spark):
    num_hubs, hub_size = 200, 3000
    # Each hub shares a third of its members with the next.
    memberships_df = spark.range(num_hubs * hub_size).selectExpr(
        f"hex(id div {hub_size}) bridge", f"hex(id - id div {hub_size} * 1000) part"
    )
    with work_done(spark) as metrics:
        pair_count = two_hop.count_distinct_pairs(memberships_df).first().pairs
    assert (
        pair_count == num_hubs * hub_size * (hub_size - 1) - (num_hubs - 1) * 1000 * 999
    )
    assert 0 < metrics["shuffled"] < 3 * num_hubs * hub_size


def test_labeling_distributes_skewed_pair_across_partitions(spark, salt_eagerly):
    pairs_df = spark.range(0, 4000, 1, 40).selectExpr(
        "'a' part1", "'b' part2", "'1:1' weight"
    )
    equivalences_df = spark.createDataFrame([("A", "B")], "part1 string, part2 string")
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        labeled_df = two_hop.label_two_hop_pairs(pairs_df, equivalences_df).filter(
            "isfff = 'Y'"
        )
        partition_sizes = [
            size
            for _, size in labeled_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 1500


@pytest.mark.parametrize("threshold", [0.2, 0.5, 0.75, 1.0])
def test_similarity_join_matches_brute_force_jaccard(spark, threshold):
    bridge_sets = {
        part: bridges
        for part, bridges in sorted(generate_random_bridges().items())
        if len(bridges) > 1
    }
    scored_pairs = [
        (
            "MCU",
            a,
            b,
            len(bridge_sets[a] & bridge_sets[b]) / len(bridge_sets[a] | bridge_sets[b]),
        )
        for a, b in combinations(bridge_sets, 2)
    ]
    expected = [row for row in scored_pairs if row[3] >= threshold]
    assert expected
    actual_df = similarity.find_similar_parts(
        make_links_df(spark, generate_random_bridges()), threshold
    )
    assert_same_rows(actual_df, expected)


def test_hub_with_ten_billion_pairs_is_not_expanded(spark):
    num_members = 100_000
    links_df = make_hub_links(spark, num_members)
    equivalences_df = spark.createDataFrame(
        [("1", "2"), ("2", "3")], "part1 string, part2 string"
    )
    memberships_df = two_hop.keyed_memberships(links_df, "MCU").drop("weight")
    hub_stats = (
        two_hop.bridge_yield(links_df, equivalences_df).filter("bridge = 'HUB'").first()
    )
    assert (hub_stats.pairs, hub_stats.known_pairs) == (
        num_members * (num_members - 1),
        2,
    )
    assert two_hop.count_distinct_pairs(memberships_df).first().pairs == hub_stats.pairs
    assert (
        two_hop.count_two_hop_matches(links_df, equivalences_df, "MCU").first().matches
        == 3
    )
    assert similarity.find_similar_parts(links_df).count() == num_members // 2


@pytest.mark.parametrize("large_basket", [1, 5, 100])
def test_frequent_itemsets_are_independent_of_large_basket_threshold(
    spark, large_basket
):
    rng = random.Random(5)
    parts = [f"P{n:02}" for n in range(14)]
    start = datetime(2025, 1, 1, tzinfo=timezone.utc)
    rows, visitors_by_itemset = [], defaultdict(set)
    for hour in range(40):
        visitor, ts = f"agent {rng.randint(1, 12)}", start + timedelta(hours=hour)
        basket = sorted(rng.sample(parts, rng.choice([2, 3, 3, 4, 5, 10])))
        rows += [(0, ts, ts, part, "", "", visitor) for part in basket]
        for itemset in [*combinations(basket, 2), *combinations(basket, 3)]:
            visitors_by_itemset[itemset].add(visitor)
    expected = [
        (" ".join(s), len(s), len(visitors))
        for s, visitors in visitors_by_itemset.items()
        if len(visitors) >= 4
    ]
    actual_df = cosearch.frequent_part_sets(
        spark.createDataFrame(rows, SEARCH_LOG), 4, large_basket
    )
    assert_same_rows(actual_df, expected)
