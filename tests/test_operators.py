import random
from itertools import accumulate, permutations

import pytest
from pyspark.sql import functions as F

from partkin.operators import filters, joins, pairs, projections, sequences
from partkin.operators.counting import count_distinct_by, count_distinct_across_members
from partkin.schemas import RELATED_PARTS
from tests.support import assert_same_rows, get_physical_plan, settings, to_tuples

# Disable broadcast joins and lower the AQE thresholds so small inputs are planned like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
}


def max_partition_fraction(df) -> float:
    sizes = [row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_category_filters_use_exact_match(spark):
    cases = [
        ("A", "A"),
        ("A", "a"),
        ("A", "A "),
        ("A", ""),
        ("A", None),
        (None, "A"),
        ("B", "A"),
    ]
    links = spark.createDataFrame(
        [("x", "y", 1, *case) for case in cases], RELATED_PARTS
    )
    assert [
        row[3:] for row in to_tuples(filters.filter_category_pair(links, "A", "A"))
    ] == cases[:1]
    assert [
        row[3:] for row in to_tuples(filters.filter_cross_category(links, "A"))
    ] == cases[1:5]


@pytest.mark.parametrize("category", ["", None])
def test_category_is_required_for_links_and_optional_for_searches(spark, category):
    df = spark.createDataFrame([("A",), (None,)], "category string")
    assert filters.filter_optional_category(df, category).count() == 2
    with pytest.raises(ValueError, match="category2"):
        filters.filter_category_pair(df, "A", category)
    with pytest.raises(ValueError, match="category"):
        filters.filter_cross_category(df, category)


def test_max_weight_filter_is_inclusive(spark):
    df = spark.createDataFrame([(-1,), (100,), (101,), (None,)], "weight int")
    assert to_tuples(filters.filter_max_weight(df, 100)) == [(-1,), (100,)]


def test_projections(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    assert to_tuples(projections.project_by_position(df, [2, 0])) == [(3, 1)]
    assert projections.project_by_name(df, {"c": "z"}).first().asDict() == {"z": 3}
    with pytest.raises(ValueError, match="outside"):
        projections.project_by_position(df, [-1])


def test_exists_join_preserves_left_rows_and_is_directional(spark):
    left = spark.createDataFrame(
        [("a", "b"), ("a", "b"), ("b", "a")], "x string, y string"
    )
    right = spark.createDataFrame(
        [("a", "b"), ("a", "b"), ("c", "d")], "x string, y string"
    )
    expected = [("a", "b", "Y"), ("a", "b", "Y"), ("b", "a", "N")]
    assert_same_rows(joins.exists_join_yn(left, right, ["x", "y"], "flag"), expected)


def test_lookup_join_returns_one_row_per_match_or_default(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    lookup_df = spark.createDataFrame(
        [("a", "X"), ("a", "Y")], "number string, maker string"
    )
    expected = [(1, "a", "X"), (1, "a", "Y"), (2, "b", "#####")]
    assert_same_rows(joins.lookup_join(df, lookup_df, "part", "maker"), expected)


def test_skew_join_matches_int_and_bigint_keys(spark):
    int_df = spark.range(5).select(F.col("id").cast("int"))
    assert joins.skew_join(int_df, spark.range(5), "id").count() == 5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_across_tasks(spark, how):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    df = spark.range(0, 120_000, numPartitions=16).select(
        key, F.md5(F.hex("id")).alias("load")
    )
    aggregated = spark.range(10_000).groupBy((F.col("id") % 5000).alias("key")).count()

    def max_task_fraction(joined):
        by_task = joined.withColumn("task", F.spark_partition_id()).groupBy("task")
        all_columns_hash = F.max(F.hash(*joined.columns))
        return (
            max(row[1] for row in by_task.agg(F.count("*"), all_columns_hash).collect())
            / 120_000
        )

    with settings(spark, LARGE_DATA_CONF):
        assert max_task_fraction(df.join(aggregated, "key", how)) > 0.33
        assert max_task_fraction(joins.skew_join(df, aggregated, "key", how)) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, salt_eagerly, how):
    left = spark.createDataFrame(
        [(key, 1) for key in "ab" * 40 + "cd"], "k string, x int"
    )
    right = spark.createDataFrame(
        [("a", 1), ("a", 2), ("c", 3), ("e", 4)], "k string, y int"
    )
    salted = joins.salted_join(left, right, "k", how)
    assert "_salt" in get_physical_plan(salted)
    assert_same_rows(salted, left.join(right, "k", how))


def test_salted_join_distributes_duplicate_rows_without_aqe(spark, salt_eagerly):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("id")
    df = spark.range(0, 30_000, numPartitions=16).select(key)
    with settings(spark, {**LARGE_DATA_CONF, "spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_fraction(joins.salted_join(df, spark.range(30_000), "id"))
            < 0.1
        )


def test_count_distinct_by_counts_null_as_a_value(spark):
    df = spark.createDataFrame(
        [("k", None), ("k", None), ("k", "v")], "key string, value string"
    )
    assert to_tuples(count_distinct_by(df, "key", "value", "n")) == [("k", 2)]


def test_count_distinct_across_members_counts_shared_elements_once(spark):
    elements = {
        "hub": range(20),
        "tied": range(10, 30),
        "small": [0, 29, 30],
        "inside": [1],
    }
    teams = {
        1: ["tied", "hub", "small"],
        2: ["small", "inside"],
        3: ["inside", "hub", "idle"],
    }
    counts = count_distinct_across_members(
        spark.createDataFrame(
            [(t, m) for t in teams for m in teams[t]], "team int, member string"
        ),
        spark.createDataFrame(
            [(m, n) for m in elements for n in elements[m]], "member string, n int"
        ),
        "member",
    )
    assert_same_rows(
        counts, [(1, "hub", 20, 31), (2, "small", 3, 4), (3, "hub", 20, 20)]
    )


@pytest.mark.parametrize("tile_side", [3, 256])
def test_pairs_within_group_are_complete_with_and_without_tiling(
    spark, monkeypatch, tile_side
):
    monkeypatch.setattr(pairs, "TILE_SIDE", tile_side)
    sizes = {"hub": 20, "three": 3, "four": 4, "alone": 1}
    rows = [(group, n, -n) for group, size in sizes.items() for n in range(size)]
    members = spark.createDataFrame(rows, "team string, member int, extra int")
    expected = [
        (g, a, -a, b, -b)
        for g, n in sizes.items()
        for a, b in permutations(range(n), 2)
    ]
    assert_same_rows(pairs.pairs_within_group(members, "team", "member"), expected)
    unordered_pairs = pairs.pairs_within_group(
        members, "team", "member", both_orders=False
    )
    assert_same_rows(unordered_pairs, [row for row in expected if row[1] < row[3]])


def test_pairs_within_group_splits_large_group_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(pairs, "ROWS_PER_TASK", 200_000)
    members = spark.range(3000).withColumn("team", F.lit("hub"))
    all_pairs = pairs.pairs_within_group(members, "team", "id")
    assert all_pairs.count() == 3000 * 2999
    assert max_partition_fraction(all_pairs) < 0.1


def test_tiled_join_matches_plain_join_with_duplicate_rows(spark, monkeypatch):
    monkeypatch.setattr(pairs, "TILE_SIDE", 4)
    rng = random.Random(1)
    left, right = (
        spark.createDataFrame(
            [(rng.choice(keys), rng.randint(1, 9)) for _ in range(40)],
            f"key string, {name} int",
        )
        for keys, name in (("aaaaaabcd", "x"), ("abbbbbbce", "y"))
    )
    assert_same_rows(pairs.tiled_join(left, right, "key"), left.join(right, "key"))


def test_find_shared_groups_returns_all_common_groups(spark):
    rng = random.Random(2)
    groups = {
        name: set(rng.sample(range(30), size))
        for name, size in zip("abcd", (25, 9, 9, 1))
    }
    memberships = [
        (name, group) for name, group_ids in groups.items() for group in group_ids
    ]
    part_pairs = [*permutations("abcdz", 2), ("b", "b")]
    expected = [
        (a, b, g)
        for a, b in part_pairs
        for g in groups.get(a, set()) & groups.get(b, set())
    ]
    actual = pairs.find_shared_groups(
        spark.createDataFrame(part_pairs, "part1 string, part2 string"),
        spark.createDataFrame(memberships, "part string, team int"),
        "part",
    )
    assert_same_rows(actual, expected)


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1000, numPartitions=4).withColumn("team", F.col("id") % 2)
    top_df = sequences.top_k(df, "team", [F.desc("id")], 2)
    assert "Partial" in get_physical_plan(top_df)
    assert_same_rows(top_df, [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)])


def test_running_totals_support_full_int_range(spark):
    sort_keys = [-(2**31), -65537, -65536, -1, 0, 1, 65535, 65536, 2**31 - 1]
    values = list(range(1, 10))
    df = spark.createDataFrame(list(zip(sort_keys, values)), "at int, value long")
    expected = [(*row, 45) for row in zip(sort_keys, values, accumulate(values))]
    assert_same_rows(sequences.running_totals(df, "at", {"total": "value"}), expected)


def test_global_rank_continues_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked = sequences.global_rank(spark.range(500), [F.desc("id")], "rank")
        assert_same_rows(ranked, [(n, 500 - n) for n in range(500)])


def test_repeat_rows_numbers_copies_across_chunks(spark):
    df = spark.createDataFrame([(1,), (4096,), (9000,)], "n long")
    expected = [(n, copy) for n in (1, 4096, 9000) for copy in range(1, n + 1)]
    assert_same_rows(sequences.repeat_rows(df, "n"), expected)
