"""Tests of graph algorithms against brute force, with small blocks to force cross-block paths."""

import random
import re
from collections import Counter, defaultdict

import pytest

from starmart.operators import graph
from starmart.operators.graph import (
    resolve_chain_ends,
    connected_components,
    find_nearest_sources,
    to_undirected,
)
from tests.compare import collect_rows
from tests.plans import physical_plan


def generate_edges(seed):
    """Return a shuffled path, a hub and random edges, plus a duplicate, self-loop and null node."""
    rng = random.Random(seed)
    path = rng.sample(range(12), 12)
    random_edges = [tuple(rng.sample(range(12, 60), 2)) for _ in range(22)]
    hub_edges = [(60, spoke) for spoke in range(50, 90) if spoke != 60]
    return [
        *zip(path, path[1:]),
        *random_edges,
        *hub_edges,
        random_edges[0],
        (99, 99),
        (None, 3),
    ]


def reference_distances(edges, source):
    neighbors = defaultdict(set)
    for src, dst in edges:
        if None not in (src, dst):
            neighbors[src].add(dst)
            neighbors[dst].add(src)
    distances, frontier, hops = {}, {source}, 0
    while frontier:
        distances.update(dict.fromkeys(frontier, hops))
        frontier, hops = {n for node in frontier for n in neighbors[node]} - set(
            distances
        ), hops + 1
    return distances


def make_edges_df(spark, edges):
    return spark.createDataFrame(edges, "src bigint, dst bigint")


def collect_components(labels_df):
    nodes_by_component = defaultdict(list)
    for node, component in labels_df.collect():
        nodes_by_component[component].append(node)
    assert all(component in nodes for component, nodes in nodes_by_component.items())
    return {tuple(sorted(nodes)) for nodes in nodes_by_component.values()}


@pytest.mark.parametrize("edges_per_block", [9, 1000])
def test_components_match_brute_force(spark, edges_per_block):
    edges = generate_edges(seed=1)
    components = {
        tuple(sorted(reference_distances(edges, node))) for node in range(100)
    }
    labels_df = connected_components(make_edges_df(spark, edges), edges_per_block)
    assert collect_components(labels_df) == {
        nodes for nodes in components if len(nodes) > 1
    }


def test_long_shuffled_path_is_one_component(spark):
    path = random.Random(2).sample(range(3000), 3000)
    labels_df = connected_components(
        make_edges_df(spark, list(zip(path, path[1:]))), edges_per_block=800
    )
    assert collect_components(labels_df) == {tuple(range(3000))}


@pytest.mark.parametrize("edges_per_block", [15, 1000])
def test_nearest_sources_match_brute_force(spark, edges_per_block):
    edges = generate_edges(seed=3)
    layers = {"a": [0, 5, 55, 70, 99], "b": [60], "c": [13, 14, 15, 16]}
    candidates = defaultdict(list)
    for layer, sources in layers.items():
        for source in sources:
            for node, hops in reference_distances(edges, source).items():
                candidates[layer, node].append((hops, source))
    source_rows = [
        (layer, node) for layer, sources in layers.items() for node in sources
    ]
    sources = spark.createDataFrame(source_rows, "layer string, node bigint")
    result_df = find_nearest_sources(
        to_undirected(make_edges_df(spark, edges)), sources, edges_per_block
    )
    assert collect_rows(result_df) == Counter(
        (*key, *min(labels)) for key, labels in candidates.items()
    )


def test_string_node_ids_stay_distinct_and_sort_by_code_point(spark):
    edges = [("😀", "a\0b"), ("～", "a\0b"), ("a\0b", "a\0c"), ("a\0c", "")]
    edges_df = to_undirected(spark.createDataFrame(edges, "src string, dst string"))
    sources_df = spark.createDataFrame([(1, "😀"), (1, "～")], "layer int, node string")
    result_df = (
        find_nearest_sources(edges_df, sources_df).filter("hops > 0").orderBy("hops")
    )
    assert result_df.collect() == [
        (1, "a\0b", 1, "～"),
        (1, "a\0c", 2, "～"),
        (1, "", 3, "～"),
    ]


def test_search_has_no_hop_or_iteration_limit(spark):
    edges_df = to_undirected(spark.range(3000).selectExpr("id AS src", "id + 1 AS dst"))
    sources_df = spark.createDataFrame([("a", 0)], "layer string, node bigint")
    result_df = find_nearest_sources(edges_df, sources_df, edges_per_block=220)
    assert collect_rows(result_df, "node", "hops") == Counter(
        (node, node) for node in range(3001)
    )


def test_graph_is_partitioned_by_connectivity_not_node_order(spark, monkeypatch):
    calls = []
    original_search = graph._search_within_blocks

    def record_call_and_search(*args):
        calls.append(1)
        return original_search(*args)

    monkeypatch.setattr(graph, "_search_within_blocks", record_call_and_search)
    path = random.Random(5).sample(range(200), 200)
    edges_df = to_undirected(make_edges_df(spark, list(zip(path, path[1:]))))
    sources_df = spark.createDataFrame([("a", path[0])], "layer string, node bigint")
    result_df = find_nearest_sources(edges_df, sources_df, edges_per_block=100)
    assert collect_rows(result_df, "hops", "node") == Counter(enumerate(path))
    assert len(calls) < 20


def test_search_does_not_broadcast_nodes_or_labels(spark, monkeypatch):
    plans = []

    def with_plan_capture(materialize):
        def wrapper(df):
            result = materialize(df)
            plans.append(physical_plan(df))
            return result

        return wrapper

    for name in ("checkpoint", "written"):
        monkeypatch.setattr(graph, name, with_plan_capture(getattr(graph, name)))
    edges_df = to_undirected(spark.range(8).selectExpr("id AS src", "id + 1 AS dst"))
    sources_df = spark.createDataFrame([("a", 0)], "layer string, node bigint")
    result_df = find_nearest_sources(edges_df, sources_df, edges_per_block=8)
    assert collect_rows(result_df, "node", "hops") == Counter(
        (node, node) for node in range(9)
    )
    assert not re.search(
        r"BroadcastHashJoin .*\b(node|src|dst|parent)#", "".join(plans)
    )


def test_resolve_chain_ends_handles_long_chains_and_excludes_cycles(spark):
    chain = [(node, node + 1) for node in range(300)]
    cycles = [
        (400, 400),
        (401, 402),
        (402, 401),
        (403, 404),
        (404, 405),
        (405, 403),
        (406, 403),
    ]
    result_df = resolve_chain_ends(
        spark.createDataFrame(chain + cycles, "node int, target int")
    )
    assert collect_rows(result_df) == Counter((node, 300) for node in range(300))
