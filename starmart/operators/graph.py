"""Graph traversals of unbounded depth, implemented as iterative shuffles with reliable checkpoints.

One shuffle per hop would be too expensive for long paths. Connected components and nearest-source
search therefore partition the sorted edge list into bounded-size blocks, and each task traverses
its block locally. Spark joins the results across blocks, and only row counts are collected to the
driver. The edges of a high-degree node can span several blocks. The pandas functions are closures,
so they are serialised with the job.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    xxhash64,
)

from starmart.operators.numbering import add_row_numbers
from starmart.operators.ranking import deduplicate_by_key
from starmart.operators.reshape import stack
from starmart.session import checkpoint, written

EDGES_PER_BLOCK = 200_000

_LABEL_COLUMNS = ["layer", "node", "hops", "source"]
_NO_BLOCK = -1
_PASSES_PER_MERGE = 12


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return distinct (src, dst) edges in both directions, without self-loops or null endpoints."""
    directions = [{"src": "src", "dst": "dst"}, {"src": "dst", "dst": "src"}]
    return stack(edges.where("src != dst"), [], directions).distinct()


def resolve_chain_ends(links: DataFrame) -> DataFrame:
    """Resolve (node, target) links, one per node, to the terminal node of each chain.

    Returns (node, target) for chains that terminate; nodes in or leading into a cycle are dropped.
    Pointer jumping doubles the distance covered in each pass, so n links take about log2(n) passes.
    """
    state = links.select("node", "target", lit(False).alias("ended"))
    prev_resolved_count = 0
    while True:
        successors = state.toDF("target", "next_target", "next_ended")
        next_state = state.join(successors, "target", "left").select(
            "node",
            coalesce("next_target", "target").alias("target"),
            coalesce("next_ended", lit(True)).alias("ended"),
        )
        state = written(next_state)
        resolved_count, node_count = state.agg(count_if("ended"), count("*")).first()
        # Every pass resolves at least one node of each unresolved acyclic chain.
        if resolved_count in (prev_resolved_count, node_count):
            return state.where("ended").select("node", "target")
        prev_resolved_count = resolved_count


def connected_components(
    edges: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return (node, component) for bigint (src, dst) edges. A component's id is one of its nodes.

    Each pass contracts every block-local component to its lowest-hash node and links the local
    components that share a node. Reseeding the hash in every pass shrinks the graph by a constant
    factor regardless of topology (randomised contraction), so the number of passes is logarithmic.
    """
    contractions = []
    while True:
        edges = checkpoint(to_undirected(edges))
        block_count = max(math.ceil(edges.count() / edges_per_block), 1)
        if block_count == 1:
            labels = _components_within_blocks(
                edges.coalesce(1), seed=len(contractions)
            )
            break
        blocks = edges.repartitionByRange(block_count, "src", "dst")
        local_components = written(
            _components_within_blocks(blocks, seed=len(contractions))
        )
        contractions.append(
            checkpoint(
                local_components.groupBy("node").agg(F.min("component").alias("into"))
            )
        )
        edges = (
            local_components.join(contractions[-1], "node")
            .select("component", "into")
            .toDF("src", "dst")
        )
    for contraction in reversed(contractions):
        labels = contraction.join(
            checkpoint(labels).toDF("into", "component"), "into", "left"
        ).select("node", coalesce("component", "into").alias("component"))
    return labels


def find_nearest_sources(
    edges: DataFrame, sources: DataFrame, edges_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Find shortest paths over (src, dst) edges from (layer, node) sources, separately per layer.

    Returns (layer, node, hops, source) for every reachable node, taking the smallest source on
    ties. Each pass searches only the blocks that just received an improved label. A block resumes
    from its previous labels and stores only those that it improves. The number of passes depends
    on how often a shortest path crosses block boundaries, so edges are partitioned by graph
    locality. Nodes and labels use shuffle joins, since a broadcast would collect them again in
    every pass.
    """
    blocks = _assign_edge_blocks(checkpoint(edges), edges_per_block)
    node_blocks = checkpoint(
        blocks.select(col("src").alias("node"), "block").distinct()
    ).hint("merge")
    keys = ["layer", "node"]
    order_by = ["hops", "source"]
    updated_labels = sources.selectExpr(
        *keys, "0 AS hops", "node AS source", f"{_NO_BLOCK}L AS found_in"
    )
    known = updated_labels
    for pass_number in itertools.count(1):
        frontier = (
            updated_labels.join(node_blocks, "node")
            .where("block != found_in")
            .select(*_LABEL_COLUMNS, "block")
        )
        seeds = checkpoint(frontier)
        if seeds.isEmpty():
            return deduplicate_by_key(known.select(*_LABEL_COLUMNS), keys, order_by)
        updated_labels = written(
            _search_within_blocks(seeds, known, blocks).toDF(*known.columns)
        )
        known = known.union(updated_labels)
        if pass_number % _PASSES_PER_MERGE == 0:
            known = written(deduplicate_by_key(known, [*keys, "found_in"], order_by))


def _assign_edge_blocks(edges: DataFrame, edges_per_block: int) -> DataFrame:
    """Assign each edge a ``block`` so that nearby nodes are mostly co-located."""
    if edges.count() <= edges_per_block:
        return edges.selectExpr("src", "dst", "0L AS block")
    hashed_edges = edges.select(
        *(xxhash64(endpoint).alias(endpoint) for endpoint in ("src", "dst"))
    )
    hierarchy = _build_cluster_hierarchy(hashed_edges).hint("merge")
    clustered_edges = edges.join(hierarchy, xxhash64("src") == col("node"), "left")
    numbered_edges = add_row_numbers(
        clustered_edges, ["ancestry", "src", "dst"], "edge_no", first=0
    )
    return numbered_edges.selectExpr(
        "src", "dst", f"edge_no div {edges_per_block} AS block"
    )


def _build_cluster_hierarchy(links: DataFrame) -> DataFrame:
    """Return (node, ancestry), where ancestry lists the node's nested clusters, outermost first.

    Uses star contraction: each node selects the lowest-hash node among itself and its neighbours
    as its centre, and merges into it unless it is a centre itself. The resulting stars are
    clustered recursively, and their number shrinks by a constant factor each round.
    """
    links = written(to_undirected(links))
    if links.isEmpty():
        return links.select(col("src").alias("node"), array("dst").alias("ancestry"))
    min_hash = F.min(least(xxhash64("src"), xxhash64("dst")))
    candidates = links.groupBy(col("src").alias("node")).agg(min_hash.alias("choice"))
    centres = candidates.select(col("choice").alias("centre")).distinct().hint("merge")
    assignments = candidates.join(centres, xxhash64("node") == col("centre"), "left")
    parents = written(
        assignments.select("node", coalesce("centre", "choice").alias("parent"))
    )
    for endpoint in ("src", "dst"):
        joined_df = links.join(parents.toDF(endpoint, "parent").hint("merge"), endpoint)
        links = joined_df.drop(endpoint).withColumnRenamed("parent", endpoint)
    parent_hierarchy = (
        _build_cluster_hierarchy(links).toDF("parent", "ancestry").hint("merge")
    )
    ancestry = array_append(coalesce("ancestry", array()), col("parent"))
    return parents.join(parent_hierarchy, "parent", "left").select(
        "node", ancestry.alias("ancestry")
    )


def _components_within_blocks(blocks: DataFrame, seed: int) -> DataFrame:
    """Label components per partition by union-find, linking roots to their lowest adjacent root."""

    def label_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        endpoints = np.concatenate(
            [np.empty(0, np.int64), *(batch.to_numpy().ravel() for batch in batches)]
        )
        # This hash is collision-free, so nodes can be indexed in ascending hash order.
        _, first_indices, node_indices = np.unique(
            pd.util.hash_array(endpoints + seed), return_index=True, return_inverse=True
        )
        nodes = endpoints[first_indices]
        roots = np.arange(len(first_indices))
        while True:
            min_roots, max_roots = np.sort(roots[node_indices].reshape(-1, 2)).T
            if (min_roots == max_roots).all():
                break
            np.minimum.at(roots, max_roots, min_roots)
            while (roots != roots[roots]).any():
                roots = roots[roots]
        yield pd.DataFrame({"node": nodes, "component": nodes[roots]})

    return blocks.mapInPandas(label_components, "node bigint, component bigint")


def _search_within_blocks(
    seeds: DataFrame, known: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Propagate seed labels per layer and block, returning those that improve its known labels."""

    def propagate_labels(
        key: tuple, labels_pdf: pd.DataFrame, edges_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        node_cols = [
            edges_pdf["src"],
            edges_pdf["dst"],
            labels_pdf["node"],
            labels_pdf["source"],
        ]
        nodes = pd.Index(sorted(set(pd.concat(node_cols).tolist())))
        src_idx, dst_idx, node_idx, source_idx = map(nodes.get_indexer, node_cols)
        adjacency = dst_idx[np.argsort(src_idx)]
        out_degree = np.bincount(src_idx, minlength=len(nodes))
        end_offsets = np.cumsum(out_degree)

        # Encode labels as hops * len(nodes) + source_idx, so they order by distance, then source.
        input_labels = labels_pdf["hops"].to_numpy(np.int64) * len(nodes) + source_idx
        is_known = labels_pdf["is_known"].to_numpy(bool)
        prev_labels = np.full(len(nodes), np.iinfo(np.int64).max)
        np.minimum.at(prev_labels, node_idx[is_known], input_labels[is_known])
        labels = prev_labels.copy()
        np.minimum.at(labels, node_idx, input_labels)
        frontier = np.flatnonzero(labels < prev_labels)
        while len(frontier):
            # Gather each frontier node's slice of the adjacency array.
            fan_out = out_degree[frontier]
            offsets = np.repeat(end_offsets[frontier] - np.cumsum(fan_out), fan_out)
            neighbours = adjacency[offsets + np.arange(len(offsets))]
            candidate_labels = np.repeat(labels[frontier] + len(nodes), fan_out)
            frontier = np.unique(neighbours[candidate_labels < labels[neighbours]])
            np.minimum.at(labels, neighbours, candidate_labels)

        is_improved = labels < prev_labels
        hops, source_idx = np.divmod(labels[is_improved], len(nodes))
        updates = {
            "node": nodes[is_improved],
            "hops": hops,
            "source": nodes[source_idx],
        }
        return pd.DataFrame(updates).assign(layer=key[0], block=key[1])

    keys = ["layer", "block"]
    active_blocks = broadcast(
        seeds.select(*keys).distinct().toDF("edge_layer", "edge_block")
    )
    edges = blocks.join(active_blocks, col("block") == col("edge_block")).drop("block")
    existing_labels = known.toDF(*seeds.columns).join(
        active_blocks.toDF(*keys), keys, "left_semi"
    )
    initial_labels = seeds.withColumn("is_known", lit(False)).unionByName(
        existing_labels.withColumn("is_known", lit(True))
    )
    cogrouped = initial_labels.groupBy(*keys).cogroup(
        edges.groupBy(*active_blocks.columns)
    )
    return cogrouped.applyInPandas(propagate_labels, seeds.schema)
