"""Check the shuffle and write volume of community detection on synthetic graphs."""

from collections import Counter

from partkin.graph.communities import detect_communities
from partkin.operators.pairs import to_undirected_pairs
from tests.support import settings, work_done


def test_edge_keys_are_not_shuffled_at_every_level(spark):
    clique_size, n_cliques = 20, 150
    pairs_df = spark.range(clique_size * n_cliques).selectExpr(
        "id", f"explode(sequence(id - id % {clique_size}, id)) sibling"
    )
    edges_df = to_undirected_pairs(
        pairs_df.selectExpr("md5(hex(id)) part1", "md5(hex(sibling)) part2")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        rows = detect_communities(edges_df).collect()
    assert Counter((row.degree, row.community_size) for row in rows) == {
        (clique_size - 1, clique_size): clique_size * n_cliques
    }
    assert (
        0
        < metrics["bytes_written"]
        < 450 * n_cliques * clique_size * (clique_size - 1) / 2
    )


def test_empty_graph_has_no_communities(spark):
    actual_df = detect_communities(
        spark.createDataFrame([], "part1 string, part2 string")
    )
    assert actual_df.columns == ["part_key", "degree", "community", "community_size"]
    assert not actual_df.collect()
