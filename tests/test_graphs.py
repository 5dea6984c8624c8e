"""Tests for the graph operators, using breadth-first search as the reference implementation."""

from collections import Counter, defaultdict
from itertools import combinations, islice, pairwise, permutations
from random import Random

import pytest

from seatkeeper import ConvergenceError
from seatkeeper.operators import chains, cycles, scratch
from seatkeeper.operators.chains import find_reachable_terminals
from seatkeeper.operators.communities import propagate_labels
from seatkeeper.operators.components import connected_components
from seatkeeper.operators.cycles import find_cycle_edges
from tests.compare import assert_rows_equal, physical_plan, collect_rows
from tests.tables import make_df


def tangles() -> list[tuple[int, int]]:
    """Return the edges of many small disjoint random graphs, plus two cliques bridged by a node on no cycle."""
    rng = Random(3)
    edges = set()
    for base in range(0, 20_000, 100):
        nodes = range(base, base + rng.randint(2, 12))
        edges |= {
            tuple(rng.sample(nodes, 2))
            for _ in range(int(len(nodes) * rng.uniform(0.6, 1.6)))
        }
    cliques = [permutations(range(base, base + 3), 2) for base in (-10, -20)]
    return sorted(edges.union(*cliques, [(-10, -1), (-1, -20), (-1, -19)]))


def long_ways() -> list[tuple[int, int]]:
    """Return edges for a 1,000-node chain, a path into a cycle, cycles with and without an exit, and two branching chains."""
    node_ids = iter(Random(4).sample(range(10_000), 3000))
    chain, lasso, cycle, cycle_with_exit, comb, skip_chain = (
        list(islice(node_ids, n)) for n in (1000, 200, 64, 201, 200, 301)
    )
    walks = [
        chain,
        [*lasso, lasso[130]],
        [*cycle, cycle[0]],
        [*cycle_with_exit, cycle_with_exit[0], chain[500]],
    ]
    walks += [comb, *zip(comb, node_ids), skip_chain, skip_chain[::2]]
    return [edge for walk in walks for edge in pairwise(walk)]


def shortest_path_lengths(edges) -> dict[int, dict[int, int]]:
    """Return the minimum hop count from each source to every node reachable through at least one edge."""
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    distances_by_source = {}
    for start in list(adjacency):
        distances, frontier, hops = {}, {start}, 0
        while frontier:
            hops += 1
            frontier = {
                target
                for node in frontier
                for target in adjacency[node]
                if target not in distances
            }
            distances |= dict.fromkeys(frontier, hops)
        distances_by_source[start] = distances
    return distances_by_source


def make_edges_df(spark, edges):
    return make_df(spark, edges, source="bigint", target="bigint")


@pytest.fixture
def passes(monkeypatch) -> Counter:
    """Count the tables the iterative operators materialize, the path frontiers among them, and their paths."""
    counter = Counter()
    original_stored = scratch.stored

    def stored_spy(df, **metrics):
        table = original_stored(df, **metrics)
        counter["stored"] += 1
        if df.columns == ["source", "target", "hops"]:
            counter.update(frontiers=1, paths=table.n_rows)
        return table

    for module in (chains, cycles, scratch):
        monkeypatch.setattr(module, "stored", stored_spy)
    return counter


def check_reachable_terminals(spark, edges, nearest=None) -> int:
    distances = shortest_path_lengths(edges)
    expected = []
    for start, hops in distances.items():
        terminals = sorted(
            (node for node in hops if node not in distances),
            key=lambda node: (hops[node], -node),
        )
        expected += [(start, node, hops[node]) for node in terminals[:nearest]]
    flagged_edges = [
        (source, target, int(target not in distances)) for source, target in edges
    ]
    edges_df = make_df(
        spark, flagged_edges, source="bigint", target="bigint", end="bigint"
    ).selectExpr("*", "end = 1 as arrived")
    assert_rows_equal(find_reachable_terminals(edges_df, nearest=nearest), expected)
    return len(expected)


@pytest.mark.parametrize(
    ("graph", "nearest"),
    [(tangles, None), (tangles, 2), (long_ways, None), (long_ways, 2)],
)
def test_finds_shortest_paths_to_terminals_in_bounded_iterations(
    spark, passes, graph, nearest
):
    check_reachable_terminals(spark, graph(), nearest)
    assert 0 < passes["frontiers"] <= 13


def test_branching_chain_materializes_each_path_once(spark, passes):
    edges = [
        (2 * layer + a, 2 * layer + 2 + b)
        for layer in range(48)
        for a in (0, 1)
        for b in (0, 1)
    ]
    n_paths = check_reachable_terminals(spark, edges)
    n_direct_paths = 4
    assert passes["paths"] == n_paths - n_direct_paths
    assert passes["stored"] == passes["frontiers"] + 2


@pytest.mark.parametrize("graph", [tangles, long_ways])
def test_finds_cycle_edges_in_bounded_iterations(spark, passes, graph):
    distances = shortest_path_lengths(graph())
    expected = [
        (source, target)
        for source, target in graph()
        if source in distances.get(target, ())
    ]
    assert_rows_equal(find_cycle_edges(make_edges_df(spark, graph())), expected)
    assert passes["stored"] <= 30


@pytest.mark.parametrize("graph", [tangles, long_ways])
def test_labels_components_with_min_node_id_in_bounded_iterations(spark, passes, graph):
    distances = shortest_path_lengths(
        [*graph(), *((target, source) for source, target in graph())]
    )
    assert_rows_equal(
        connected_components(make_edges_df(spark, graph())).rows,
        [(node, min(distances[node])) for node in distances],
    )
    assert passes["stored"] <= 20


def test_detects_communities_despite_hub_regardless_of_partitioning(spark):
    rng, hub = Random(5), 0
    communities = [range(base, base + 8) for base in range(10, 130, 10)]
    edges = [
        (a, b, rng.randint(1, 4))
        for community in communities
        for a, b in combinations(community, 2)
    ]
    edges += [(hub, node, 5) for community in communities for node in community]
    edges += [(left[0], right[1], 1) for left, right in pairwise(communities)]
    edges_df = make_df(spark, edges, source="bigint", target="bigint", weight="bigint")

    labels = dict(collect_rows(propagate_labels(edges_df).rows))
    assert all(
        len({labels[node] for node in community}) == 1 for community in communities
    )
    assert len({labels[community[0]] for community in communities}) == len(communities)
    assert_rows_equal(propagate_labels(edges_df.repartition(3)).rows, labels.items())
    with pytest.raises(ConvergenceError):
        propagate_labels(edges_df, max_passes=2)


def test_labels_under_broadcast_threshold_are_not_rebroadcast_each_iteration(
    spark, monkeypatch
):
    session, plans = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")

    def stored_spy(df, **metrics):
        if "restless" in metrics:
            plans.append(physical_plan(df))
        return scratch.stored(df, **metrics)

    monkeypatch.setattr("seatkeeper.operators.communities.stored", stored_spy)
    edges_df = session.range(200).selectExpr(
        "id as source", "id + 1 as target", "1L as weight"
    )
    with pytest.raises(ConvergenceError):
        propagate_labels(edges_df, max_passes=1)
    assert [plan.count("ShuffledHashJoin") >= 2 for plan in plans] == [True]
