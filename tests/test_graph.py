"""Tests for the graph algorithms, using a pure-Python breadth-first search as the reference."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from firmlake.network.groups import find_communities, partner_communities
from firmlake.operators.graph import communities
from firmlake.operators.graph.components import connected_components, strong_components
from firmlake.operators.graph.paths import find_nearest_source, roots_above
from firmlake.operators.graph.rank import page_rank
from firmlake.register import PARTNERS
from firmlake.session import temporary_settings
from firmlake.sources.batches import BatchTable
from tests.support import (
    assert_same_rows,
    make_df,
    ownership_row,
    person_partner_row,
    run_query,
    collect_sorted_rows,
)


def cycle_edges(nodes):
    return list(pairwise([*nodes, nodes[0]]))


def random_edges(nodes, count):
    rng = random.Random(6)
    return [tuple(rng.sample(nodes, 2)) for _ in range(count)]


LONG_CHAIN = list(pairwise(range(100, 140)))
HUB = [(200, leaf) for leaf in range(201, 230)]
CYCLE_WITH_TAIL = [*cycle_edges(range(300, 308)), (303, 310), (310, 311)]
TWO_CYCLES_BELOW_ROOT = [
    (399, 400),
    *cycle_edges(range(400, 403)),
    (402, 405),
    (405, 410),
    *cycle_edges(range(410, 412)),
]
EDGES = sorted(
    {
        *random_edges(range(25), 36),
        *LONG_CHAIN,
        *HUB,
        *CYCLE_WITH_TAIL,
        *TWO_CYCLES_BELOW_ROOT,
    }
)
SYMMETRIC_EDGES = EDGES + [(target, source) for source, target in EDGES]
NODES = sorted({node for edge in EDGES for node in edge})


def shortest_distances(start, edges):
    distances, frontier = {start: 0}, {start}
    while frontier:
        depth = max(distances.values()) + 1
        frontier = {
            target
            for source, target in edges
            if source in frontier and target not in distances
        }
        distances |= dict.fromkeys(frontier, depth)
    return distances


@pytest.fixture
def edges(spark):
    return make_df(spark, "source int, target int", EDGES)


@pytest.fixture(params=[4, 1000])
def edges_per_piece(spark, request):
    """Yield the number of edges per chunk. The small value simulates a very large graph, where most paths span chunks."""
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}
    ):
        yield request.param


def test_connected_components(spark, edges, edges_per_piece):
    actual = collect_sorted_rows(
        connected_components(
            edges.union(make_df(spark, edges.schema, [(999, 999)])), edges_per_piece
        )
    )
    reachable = {
        node: shortest_distances(node, SYMMETRIC_EDGES) for node in [*NODES, 999]
    }
    assert actual == [
        (node, min(members), len(members)) for node, members in reachable.items()
    ]


def test_long_chain_forms_single_component(spark):
    chain_df = spark.range(200_000, numPartitions=2).selectExpr("id", "id + 1")
    assert collect_sorted_rows(
        connected_components(chain_df).drop("node").distinct()
    ) == [(0, 200_001)]


def test_strong_components(edges, edges_per_piece):
    reachable = {node: shortest_distances(node, EDGES) for node in NODES}
    components = {
        node: [other for other in reachable[node] if node in reachable[other]]
        for node in NODES
    }
    expected = [
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    ]
    assert collect_sorted_rows(strong_components(edges, edges_per_piece)) == expected


def test_roots_above(edges):
    roots = set(NODES) - {target for _, target in EDGES}
    expected = [
        (node, root, depth)
        for root in roots
        for node, depth in shortest_distances(root, EDGES).items()
        if depth
    ]
    assert_same_rows(collect_sorted_rows(roots_above(edges)), expected)


def test_find_nearest_source(spark):
    groups = [[1, 2, 3, 4], [4, 5], [5, 6], [6, 7], [7, 9], [20, 21], [3, 30], [30, 31]]
    sources = [9, 2, 50]
    pairs = [(a, b) for members in groups for a in members for b in members]
    candidates_by_node = defaultdict(list)
    for source in sources:
        for node, hops in shortest_distances(source, pairs).items():
            candidates_by_node[node].append((hops, source))
    memberships_df = make_df(
        spark,
        "circle int, node int",
        [(n, node) for n, nodes in enumerate(groups) for node in nodes],
    )
    result_df = find_nearest_source(
        memberships_df, make_df(spark, "node int", [(source,) for source in sources])
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        [(node, *min(candidates)) for node, candidates in candidates_by_node.items()],
    )


def test_page_rank_matches_reference_power_iteration(edges):
    out_degrees, scores = Counter(source for source, _ in EDGES), dict.fromkeys(
        NODES, 1 / len(NODES)
    )
    for _ in range(5):
        dangling_share = sum(
            score for node, score in scores.items() if node not in out_degrees
        ) / len(NODES)
        contributions = dict.fromkeys(NODES, dangling_share)
        for source, target in EDGES:
            contributions[target] += scores[source] / out_degrees[source]
        scores = {
            node: 0.15 / len(NODES) + 0.85 * contributions[node] for node in NODES
        }
    assert_same_rows(
        collect_sorted_rows(page_rank(edges, iterations=5)), scores.items()
    )


@pytest.mark.parametrize(
    "algorithm", [connected_components, strong_components, roots_above]
)
def test_empty_graph_returns_no_rows(edges, algorithm):
    assert algorithm(edges.limit(0)).isEmpty()


def test_communities_split_group_at_bridge_edges(spark):
    cliques = [
        [f"{clique}{member:07d}" for member in range(6)] for clique in range(1, 5)
    ]
    partners = [
        ownership_row(*pair) for members in cliques for pair in combinations(members, 2)
    ]
    partners += [ownership_row(left[-1], right[0]) for left, right in pairwise(cliques)]
    partners += [
        person_partner_row("99999999", "ANA LIMA", None),
        ownership_row("99999999", "99999999"),
        partners[0],
    ]
    actual = {
        row.cnpj: row
        for row in find_communities(
            make_df(spark, PARTNERS.schema, partners), 1.0
        ).collect()
    }

    assert tuple(actual.pop("99999999")) == (
        "99999999",
        "99999999",
        1,
        "99999999",
        1,
        None,
    )
    assert {cnpj: row.community_id for cnpj, row in actual.items()} == {
        c: group[0] for group in cliques for c in group
    }
    assert {
        (row.group_id, row.group_size, row.community_size) for row in actual.values()
    } == {(cliques[0][0], 24, 6)}
    assert actual[cliques[0][0]].cohesion == pytest.approx(30 / 31)


def test_communities_are_subsets_of_economic_groups(odd_extract, odd_db):
    actual = find_communities(odd_extract.landed(PARTNERS), 1.0).collect()
    assert_same_rows(
        [row[:3] for row in actual], run_query(odd_db, "FROM ${economic_groups}")
    )
    sizes = Counter((row.group_id, row.community_id) for row in actual)
    assert all(
        row.community_size == sizes[row.group_id, row.community_id] for row in actual
    )


def test_largest_group_splits_into_small_cohesive_communities(spark, medium_dir):
    actual = partner_communities(spark, medium_dir).collect()
    max_group_size = max(row.group_size for row in actual)
    members = [row for row in actual if row.group_size == max_group_size]
    assert max(row.community_size for row in members) < max_group_size / 3
    assert fmean(row.cohesion for row in members) > 0.9


def test_bridged_cliques_split_regardless_of_unrelated_components(spark):
    cliques = [[f"{clique}{member:07d}" for member in range(6)] for clique in (1, 2)]
    partners = [
        ownership_row(*pair) for members in cliques for pair in combinations(members, 2)
    ]
    partners += [
        ownership_row(cliques[0][-1], cliques[1][0]),
        *(ownership_row(f"5{pair:07d}", f"6{pair:07d}") for pair in range(2000)),
    ]
    result_df = find_communities(make_df(spark, PARTNERS.schema, partners), 1.0).filter(
        "group_size > 2"
    )
    assert collect_sorted_rows(result_df.select("cnpj", "community_id")) == [
        (cnpj, group[0]) for group in cliques for cnpj in group
    ]


def test_small_group_with_hub_skips_join_based_louvain(spark, monkeypatch):
    cliques = [range(start, start + 6) for start in range(0, 78, 6)]
    edge_list = [pair for members in cliques for pair in combinations(members, 2)]
    edge_list += [(0, members[0]) for members in cliques[1:]]
    monkeypatch.setattr(
        communities, "_move_nodes", lambda *_: pytest.fail("the group fits a task")
    )
    nodes_by_label = defaultdict(list)
    for node, label in collect_sorted_rows(
        communities.louvain_communities(
            make_df(spark, "source int, target int", edge_list)
        )
    ):
        nodes_by_label[label].append(node)
    assert sorted(map(sorted, nodes_by_label.values())) == list(map(list, cliques))


def test_join_based_and_task_local_louvain_find_same_communities(edges):
    join_based, hybrid, task_local = (
        collect_sorted_rows(communities.louvain_communities(edges, 1.0, edge_limit))
        for edge_limit in (0, 40, 1000)
    )
    assert join_based == hybrid == task_local and len(join_based) == len(NODES)


def test_nearest_source_converges_in_few_iterations_on_long_chains_and_cycles(
    spark, monkeypatch
):
    edge_list = [
        *pairwise(range(1000)),
        *cycle_edges(range(2000, 2101)),
        *cycle_edges(range(3000, 3009)),
        (500, 4000),
    ]
    sources = [0, 2000]
    batches, original_append = [], BatchTable.append
    monkeypatch.setattr(
        BatchTable,
        "append",
        lambda table, df: batches.append(df) or original_append(table, df),
    )
    memberships_df = make_df(
        spark,
        "circle int, node int",
        [(n, node) for n, edge in enumerate(edge_list) for node in edge],
    )
    result_df = find_nearest_source(
        memberships_df, make_df(spark, "node int", [(source,) for source in sources])
    )
    expected = [(node, node, 0) for node in range(1000)] + [(4000, 501, 0)]
    assert_same_rows(
        collect_sorted_rows(result_df),
        expected + [(2000 + n, min(n, 101 - n), 2000) for n in range(101)],
    )
    assert len(batches) < 30


def test_high_fan_in_node_propagates_roots_beyond_per_task_limit(spark):
    edge_list = [*((root, -1) for root in range(1200)), (-1, -3), (-2, -3), (-3, -4)]
    leaf_roots = collect_sorted_rows(
        roots_above(make_df(spark, "parent int, child int", edge_list)).filter(
            "node = -4"
        )
    )
    assert leaf_roots == [(-4, -2, 2), *((-4, root, 3) for root in range(1200))]


def test_high_fan_in_node_does_not_cause_partition_skew(spark):
    edge_list = [
        *((root, 0) for root in range(1, 4001)),
        *((0, -leaf) for leaf in range(1, 51)),
    ]
    leaf_roots_df = roots_above(
        make_df(spark, "parent int, child int", edge_list)
    ).filter("node < 0")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(
                leaf_roots_df.groupBy(F.spark_partition_id()).count()
            )
        ]
    assert (
        sum(partition_sizes) == 4000 * 50
        and max(partition_sizes) < sum(partition_sizes) / 2
    )
