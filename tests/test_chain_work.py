"""Check how much data the shortest-path search sends to the driver on a synthetic graph."""

from partkin.graph import chains
from partkin.operators.pairs import canonicalize_pairs
from tests.support import to_tuples, work_done


def test_graph_is_not_collected_on_every_iteration(spark):
    tree_df = spark.range(1, 20_000).selectExpr(
        "md5(hex(id)) part1", "md5(hex(id div 200)) part2"
    )
    chain_df = spark.range(8).selectExpr(
        "if(id = 0, md5('0'), 'T' || id) part1", "'T' || (id + 1) part2"
    )
    query_pairs_df = spark.createDataFrame([("T1", "T8")], "part1 string, part2 string")
    with work_done(spark) as metrics:
        assert to_tuples(
            chains.compute_chain_lengths(
                query_pairs_df, canonicalize_pairs(tree_df.union(chain_df))
            )
        ) == [("T1", "T8", 7)]
    assert 0 < metrics["result_bytes"] < 3_000_000
