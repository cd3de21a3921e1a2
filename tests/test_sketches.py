"""Compare sketch estimates with exact counts, including at sizes where sketches are approximate."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from partkin.plans import sketches
from partkin.queries import sketches as queries
from partkin.schemas import RELATED_PARTS
from tests.support import assert_same_rows, run_sql, to_tuples, write_tables


def assert_close_counts(estimated, exact):
    """Assert that keys match and each count (last column) is within 5% or 2 of the exact value."""
    estimates = {row[:-1]: row[-1] for row in to_tuples(estimated)}
    assert estimates == pytest.approx(
        {row[:-1]: row[-1] for row in exact}, rel=0.05, abs=2
    )
    assert min(estimates.values()) >= 1


def generate_search_log(spark, num_rows: int, part_expr):
    return spark.range(0, num_rows, numPartitions=6).select(
        part_expr.cast("string").alias("part_number"),
        F.lit("MCU").alias("category"),
        F.col("id").cast("string").alias("ct_remote_address"),
        F.lit(None).cast("string").alias("ct_user_agent"),
    )


def test_unique_users_per_part(spark, data_dir):
    sql = "SELECT category, part_key, count(DISTINCT visitor) FROM keyed_searches GROUP BY ALL"
    estimated = queries.approx_unique_users_per_part(spark, data_dir)
    assert_close_counts(estimated, run_sql(data_dir, sql))


def test_high_cardinality_estimates_are_accurate_and_ignore_order_and_duplicates(spark):
    search_log = generate_search_log(spark, 100_000, F.length("id"))
    exact = [("MCU", "1", 10)] + [
        ("MCU", str(n), 9 * 10 ** (n - 1)) for n in range(2, 6)
    ]
    estimated = sketches.approx_unique_users_per_part(search_log.coalesce(1))
    assert_close_counts(estimated, exact)
    duplicated_log = search_log.union(search_log).repartition(7)
    assert_same_rows(sketches.approx_unique_users_per_part(duplicated_log), estimated)


def test_audience_rollup(spark, data_dir):
    sql = """
        WITH dated AS (
            SELECT *, unnest([strftime(search_ts, '%Y-%m'), 'all',
                              year(search_ts) || '-Q' || quarter(search_ts)]) AS period
            FROM searches
        )
        SELECT 'category', category, period, count(DISTINCT visitor) FROM dated GROUP BY ALL
        UNION ALL
        SELECT 'site', '', period, count(DISTINCT visitor) FROM dated GROUP BY ALL
    """
    assert_close_counts(
        queries.approx_audience_rollup(spark, data_dir), run_sql(data_dir, sql)
    )


def test_weight_quantiles(spark, data_dir):
    weights = defaultdict(list)
    sql = "SELECT category1, category2, weight FROM links WHERE weight IS NOT NULL"
    for category1, category2, weight in sorted(run_sql(data_dir, sql)):
        weights[category1, category2].append(weight)
    rows = queries.approx_weight_quantiles(spark, data_dir).collect()
    assert len(rows) == len(weights)
    for row in rows:
        ordered = weights[row.category1, row.category2]
        n = len(ordered)
        assert (row.edge_rows, row.min_weight, row.max_weight) == (
            n,
            ordered[0],
            ordered[-1],
        )
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            allowed = [
                w
                for rank, w in enumerate(ordered, 1)
                if abs(rank - q * n) <= 0.002 * n + 1
            ]
            assert value in allowed


def assert_heavy_hitters(estimated, exact):
    estimated, exact = dict(to_tuples(estimated)), dict(to_tuples(exact))
    total = sum(exact.values())
    assert {part for part, n in exact.items() if n >= 0.001 * total} <= estimated.keys()
    for part, estimate in estimated.items():
        assert exact[part] >= 0.0005 * total >= abs(estimate - exact[part])


def test_most_searched_parts(spark, data_dir):
    sql = "SELECT part_key, count(*) FROM log_rows WHERE part_key <> '' GROUP BY ALL"
    estimated = queries.approx_most_searched_parts(spark, data_dir)
    assert_heavy_hitters(estimated, run_sql(data_dir, sql))


def test_most_searched_parts_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    at_threshold = F.when(row_id % 1000 < 20, F.concat(F.lit("OFTEN"), row_id % 1000))
    part_expr = at_threshold.when(row_id % 2500 == 99, "RARE").otherwise(
        row_id.cast("string")
    )
    search_log = generate_search_log(spark, 600_000, part_expr)
    exact = [(f"OFTEN{n}", 600) for n in range(20)]
    estimated = dict(to_tuples(sketches.most_searched_parts(search_log)))
    assert estimated == pytest.approx(dict(exact), abs=300)


def test_two_hop_reach(spark, data_dir):
    sql = """
        SELECT category, a.member, count(DISTINCT bridge), count(DISTINCT b.member)
        FROM all_bridge_members a JOIN all_bridge_members b USING (category, bridge) GROUP BY ALL
    """
    assert_close_counts(
        queries.approx_two_hop_reach(spark, data_dir), run_sql(data_dir, sql)
    )


def test_two_hop_reach_with_overlapping_hubs(spark):
    rows = [(str(n), "H1", 1, "MCU", "") for n in range(6000)]
    rows += [(str(n), "H2", 1, "MCU", "") for n in range(4000, 10_000)]
    exact = [
        ("MCU", str(n), *((2, 10_000) if 4000 <= n < 6000 else (1, 6000)))
        for n in range(10_000)
    ]
    assert_close_counts(
        sketches.estimate_two_hop_reach(spark.createDataFrame(rows, RELATED_PARTS)),
        exact,
    )


def test_most_searched_parts_is_empty_for_empty_log(spark, tmp_path):
    assert (
        queries.approx_most_searched_parts(spark, write_tables(tmp_path)).collect()
        == []
    )
