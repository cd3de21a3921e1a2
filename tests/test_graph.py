"""Check graph algorithms against plain Python on small graphs with hubs, chains and disconnected components."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from partkin.graph import chains, communities, components, levels, pagerank
from partkin.operators.pairs import symmetrize_pairs
from partkin.queries import graph as queries
from tests.support import (
    assert_same_rows,
    settings,
    run_sql,
    to_tuples,
    work_done,
    write_tables,
)

PAIR_SCHEMA = "part1 string, part2 string"


def tangled_edges() -> list[tuple[str, str]]:
    """Build a sparse random graph with two hubs, an attached chain and a disconnected cycle."""
    rng = random.Random(3)
    parts = [f"P{n}" for n in range(30)]
    chain = ["P0", *[f"C{n}" for n in range(5)]]
    cycle = [f"R{n}" for n in range(7)]
    edges = [rng.sample(parts, 2) for _ in range(20)]
    edges += [(hub, part) for hub in ("H1", "H2") for part in rng.sample(parts, 9)]
    edges += [*zip(chain, chain[1:]), *zip(cycle, cycle[1:] + cycle[:1])]
    return sorted({tuple(sorted(edge)) for edge in edges})


def all_pairs_distances(edges) -> dict[str, dict[str, int]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    distances = {}
    for source in list(neighbours):
        depths, queue = {source: 0}, [source]
        for part in queue:
            for neighbour in neighbours[part] - depths.keys():
                depths[neighbour] = depths[part] + 1
                queue.append(neighbour)
        distances[source] = depths
    return distances


def test_connected_components_converge_in_few_iterations_on_long_chain(
    spark, monkeypatch
):
    merge_steps = []
    original_follow_merges = components.follow_merges

    def spy_follow_merges(merges):
        merge_steps.extend(merges)
        return original_follow_merges(merges)

    monkeypatch.setattr(components, "follow_merges", spy_follow_merges)
    chain = [(f"N{n:04}", f"N{n + 1:04}") for n in range(2000)]
    actual_df = components.connected_components(
        spark.createDataFrame([*chain, ("X", "Y")], PAIR_SCHEMA)
    )
    assert sorted(Counter(row.component for row in actual_df.collect()).values()) == [
        2,
        2001,
    ]
    assert len(merge_steps) <= 16


def many_hubs() -> list[tuple[str, str]]:
    """Build twenty hubs, each with its own leaves, connected through lower-degree parts."""
    leaf_edges = [
        (f"H{hub}", f"L{hub}-{leaf}") for hub in range(20) for leaf in range(6)
    ]
    connector_edges = [(f"H{hub}", f"T{hub % 4}") for hub in range(20)]
    return (
        leaf_edges + connector_edges + [(f"H{hub}", f"U{hub % 5}") for hub in range(20)]
    )


def long_chain() -> list[tuple[str, str]]:
    return [(f"C{n:02}", f"C{n + 1:02}") for n in range(20)]


@pytest.mark.parametrize(
    "graph, hub_degree",
    [(tangled_edges, 99), (tangled_edges, 5), (many_hubs, 5), (long_chain, 5)],
)
def test_chain_lengths_match_bfs_distances(spark, graph, hub_degree):
    edges = graph()
    distances = all_pairs_distances(edges)
    query_pairs = list(combinations(sorted([*distances, "UNKNOWN"]), 2))
    expected = [
        (a, b, distances[a][b]) for a, b in query_pairs if b in distances.get(a, {})
    ]
    input_dfs = (
        spark.createDataFrame(rows, PAIR_SCHEMA) for rows in (query_pairs, edges)
    )
    assert_same_rows(chains.compute_chain_lengths(*input_dfs, hub_degree), expected)


def test_pagerank_is_unchanged_by_hub_sharding(spark):
    arcs = [(a, b, 1 + len(a + b) % 3) for a, b in tangled_edges()]
    parts = {endpoint for arc in arcs for endpoint in arc[:2]}
    out_weights = Counter()
    for source, _, weight in arcs:
        out_weights[source] += weight
    scores = dict.fromkeys(parts, 1 / len(parts))
    for _ in range(4):
        contributions = dict.fromkeys(
            parts, sum(scores[p] for p in parts - set(out_weights)) / len(parts)
        )
        for source, target, weight in arcs:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            part: 0.15 / len(parts) + 0.85 * contributions[part] for part in parts
        }
    arcs_df = spark.createDataFrame(arcs, f"{PAIR_SCHEMA}, weight int")
    assert_same_rows(
        pagerank.pagerank(arcs_df, 4, links_per_shard=2), list(scores.items())
    )


def test_levels_normalize_start_key_and_follow_edge_direction(spark, tmp_path):
    relations = [
        (a, b, None, None, None)
        for a, b in ("ab", "ac", "cd", "bd", "da", "ea", "aa", "d-")
    ]
    actual_df = queries.relation_levels_from_top_part(
        spark, write_tables(tmp_path, related_parts=relations), start=" a-"
    )
    assert_same_rows(
        actual_df, [("A", 0, None), ("B", 1, "A"), ("C", 1, "A"), ("D", 2, "B")]
    )


def test_levels_are_unchanged_by_arc_sharding_and_pruning(spark, monkeypatch):
    monkeypatch.setattr(levels, "ARCS_PER_SHARD", 4)
    chain = [f"T{n}" for n in range(5)]
    edges = [("HUB", f"L{n}") for n in range(30)] + [
        ("L0", "T0"),
        *zip(chain, chain[1:]),
    ]
    arcs_df = symmetrize_pairs(spark.createDataFrame(edges, PAIR_SCHEMA))
    start_df = spark.createDataFrame([("HUB",)], "part_key string")
    actual_df = levels.compute_relation_levels(arcs_df, start_df, prune_after=0)
    assert_same_rows(
        actual_df.drop("via"), list(all_pairs_distances(edges)["HUB"].items())
    )


def test_levels_do_not_reshuffle_arcs_on_every_iteration(spark):
    unreachable_df = spark.range(20_000).selectExpr(
        "hex(id % 100) part1", "hex(id) part2"
    )
    arcs_df = unreachable_df.union(spark.createDataFrame(long_chain()[:7], PAIR_SCHEMA))
    start_df = spark.createDataFrame([("C00",)], "part_key string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), work_done(
        spark
    ) as metrics:
        assert levels.compute_relation_levels(arcs_df, start_df).count() == 8
    assert 0 < metrics["shuffled"] < 3.5 * 20_000


def test_resolves_roots_of_long_merge_chain(spark):
    parent_pointers = [*long_chain(), ("C20", "C19"), ("X", "Y"), ("Y", "Y")]
    roots_df = communities.resolve_roots(
        spark.createDataFrame(parent_pointers, "part_key string, next string")
    )
    assert_same_rows(
        roots_df, [(part, "C19" if part < "X" else "Y") for part, _ in parent_pointers]
    )


def test_cliques_joined_by_one_edge_or_invalid_keys_are_separate_communities(
    spark, tmp_path
):
    cliques = [[f"{prefix}{n}" for n in range(6)] for prefix in "ABC"]
    pairs = [pair for clique in cliques for pair in combinations(clique, 2)] + [
        ("A5", "B5")
    ]
    pairs += [
        ("a-1", "a 0"),
        ("A0", "a0"),
        ("A0", None),
        (None, "C0"),
        ("C0", "--"),
        ("X", "x"),
    ]
    relations = [(*pair, None, None, "") for pair in pairs]
    actual_df = queries.part_communities(
        spark, write_tables(tmp_path, related_parts=relations)
    )
    degrees = {"A5": 6, "B5": 6}
    expected = [
        (part, degrees.get(part, 5), clique[0], 6)
        for clique in cliques
        for part in clique
    ]
    assert_same_rows(actual_df, expected)


def test_communities_have_high_modularity_min_key_labels_and_are_deterministic(
    spark, sample_dir
):
    rows = to_tuples(queries.part_communities(spark, sample_dir))
    arcs = run_sql(sample_dir, "SELECT * FROM neighbours")
    community_by_part = {part: community for part, _, community, _ in rows}
    degrees = Counter(part for part, _ in arcs)
    members = defaultdict(list)
    for part in degrees:
        members[community_by_part[part]].append(part)
    min_key_and_size = {
        label: (min(parts), len(parts)) for label, parts in members.items()
    }
    expected = [
        (part, degree, *min_key_and_size[community_by_part[part]])
        for part, degree in degrees.items()
    ]
    assert_same_rows(rows, expected)

    intra_fraction = sum(
        community_by_part[a] == community_by_part[b] for a, b in arcs
    ) / len(arcs)
    null_model_fraction = sum(
        (sum(map(degrees.get, parts)) / len(arcs)) ** 2 for parts in members.values()
    )
    assert intra_fraction - null_model_fraction > 0.7
    assert_same_rows(queries.part_communities(spark, sample_dir), rows)
