import random

import pytest
from pyspark.sql.functions import collect_list

from rowtide.operators.graph import connected_components, resolve_chains
from tests import brute_force
from tests.helpers import to_multiset, make_df


def test_resolve_chains_follows_long_and_merging_chains_to_terminal_nodes(spark):
    successors = {node: node + 1 for node in range(70)} | {70: None, 500: None}
    successors |= dict.fromkeys(range(100, 180), 60)

    def traverse_chain(node):
        hops = 1
        while successors[node] is not None:
            node, hops = successors[node], hops + 1
        return -node, hops

    rows = [(node, successor, -node) for node, successor in successors.items()]
    links_df = make_df(spark, rows, "node int, next int, value int")
    resolved_df = resolve_chains(links_df, "node", "next", "value")
    expected = [(node, *traverse_chain(node)) for node in successors]
    assert to_multiset(resolved_df, "node", "final_value", "hops") == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    "broadcast_rows", [0, 1000], ids=["shuffled labels", "broadcast labels"]
)
def test_connected_components_on_path_star_and_random_graphs(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("rowtide.operators.skew.MAX_BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(3)
    path_edges = [(node, node + 1) for node in range(150)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1150)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    edges = [*path_edges, *star_edges, *random_edges, (-1, -1)]
    labels_df = connected_components(make_df(spark, edges, "a bigint, b bigint"))
    components = labels_df.groupBy("component").agg(collect_list("node")).collect()
    assert {
        frozenset(nodes) for _, nodes in components
    } == brute_force.find_connected_components(edges)
    assert all(
        label in nodes and len(nodes) == len(set(nodes)) for label, nodes in components
    )
