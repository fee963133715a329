"""Link group members that satisfy a pairwise predicate, without materializing the pairs.

The unit of work is a tile, made up of one or two blocks of a group. For each tile, a task returns
only a spanning forest of the matching pairs. Most groups fit in one block; oversized groups take
two passes. The first links each block internally and to the group's anchor, a member selected by
hash. Members connected to the anchor form the core and need no further comparison with each other.
The second pass compares each block of non-core ("loose") members with every block. No pair that
could merge two components is missed, and large sets of duplicates have linear cost. Only non-core
members are compared with all other members.
"""

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from starmart.llm.tasks import Batches, map_batches, slice_batches
from starmart.operators.joins import join_skewed_groups
from starmart.session import get_bucket_count, checkpoint

# Takes the left and right row indices of candidate pairs and returns the indices of matching pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
TestMaker = Callable[[pa.Table], PairPredicate]

_TILE_KEYS = ("group", "low_block", "high_block")


def link_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_predicate: TestMaker,
    block_weight: int,
) -> DataFrame:
    """Return (src, dst) edges with the same connected components as the within-group matches.

    ``members`` has bigint columns (group, node, weight), and each block has a total weight of about
    ``block_weight``. ``payloads`` has ``node`` and one binary column, which ``make_predicate`` uses
    to build the pair predicate for a batch of tiles. At most one edge is emitted per tile row.
    """
    (payload_column,) = set(payloads.columns) - {"node"}
    groups = checkpoint(
        members.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            _block_count(F.sum("weight"), block_weight).alias("blocks"),
            F.min(xxhash64("node")).alias("anchor"),
        )
        .filter("size > 1")
    )
    is_anchor = xxhash64("node") == col("anchor")
    target_blocks = when(is_anchor, _index_range(col("blocks"))).otherwise(
        array(_assign_block("blocks"))
    )
    tile_assignments = (
        join_skewed_groups(members, groups, ["group"], size="size", spread_by="node")
        .withColumn("block", explode(target_blocks))
        .select(
            *members.columns,
            "block",
            *(col("block").alias(key) for key in _TILE_KEYS[1:]),
            is_anchor.alias("is_anchor"),
            ((col("blocks") > 1) & (col("block") == _assign_block("blocks"))).alias(
                "goes_on"
            ),
        )
    )
    first_pass = checkpoint(
        _link_tiles(tile_assignments.join(payloads, "node"), make_predicate)
        .filter("goes_on OR node != root")
        .withColumn(payload_column, when(col("goes_on"), col(payload_column)))
        .select("group", "node", "weight", "root", "in_core", "goes_on", payload_column)
    )
    edges = first_pass.select("node", "root")
    large_group_members = first_pass.filter("goes_on").drop("root", "goes_on")
    unresolved = checkpoint(_find_unresolved_groups(large_group_members, block_weight))
    if not unresolved.isEmpty():
        second_pass = _link_tiles(
            _tile_unresolved_members(large_group_members, unresolved, payload_column),
            make_predicate,
        )
        edges = edges.union(second_pass.select("node", "root"))
    return edges.filter("node != root").toDF("src", "dst")


def _find_unresolved_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Return groups that have non-core members, with their core and non-core block counts."""

    def count_blocks(condition: Column) -> Column:
        return _block_count(
            F.sum(when(condition, col("weight")).otherwise(0)), block_weight
        )

    return (
        members.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            count_blocks(col("in_core")).alias("core_blocks"),
            count_blocks(~col("in_core")).alias("loose_blocks"),
        )
        .filter("loose_blocks > 0")
    )


def _tile_unresolved_members(
    members: DataFrame, groups: DataFrame, payload_column: str
) -> DataFrame:
    """Reassign members to blocks, non-core first, and pair each non-core block with every block."""
    in_core = col("in_core")
    non_core_blocks = col("loose_blocks")
    block = when(in_core, non_core_blocks + _assign_block("core_blocks")).otherwise(
        _assign_block("loose_blocks")
    )
    partner_blocks = _index_range(
        when(in_core, non_core_blocks).otherwise(non_core_blocks + col("core_blocks"))
    )
    return (
        join_skewed_groups(
            members, groups, ["group"], size="size", spread_by="node", group_bytes=32
        )
        .withColumns({"block": block, "partner": explode(partner_blocks)})
        .select(
            "group",
            least("block", "partner").alias("low_block"),
            greatest("block", "partner").alias("high_block"),
            "block",
            "node",
            lit(False).alias("is_anchor"),
            payload_column,
        )
    )


def _block_count(weight: Column, block_weight: int) -> Column:
    return ceil(weight / block_weight)


def _index_range(stop: Column) -> Column:
    return sequence(lit(0), stop - 1)


def _assign_block(block_count_column: str) -> Column:
    return pmod(xxhash64("node", "group"), greatest(block_count_column, lit(1)))


def _link_tiles(tile_assignments: DataFrame, make_predicate: TestMaker) -> DataFrame:
    """Add each row's component ``root`` and an ``in_core`` flag for rows linked to the anchor."""

    def link_partition(batches: Batches) -> Batches:
        for tiles in _rebatch_by_tile(batches):
            tile_ids = np.cumsum(_tile_starts(tiles)) - 1
            roots = _connect_matching_pairs(tiles, tile_ids, make_predicate(tiles))
            is_anchor = tiles["is_anchor"].to_numpy()
            core_roots = np.zeros(tile_ids[-1] + 1, np.int64)
            core_roots[tile_ids[is_anchor]] = roots[is_anchor]
            in_core = roots == core_roots[tile_ids]
            linked = tiles.append_column("root", [roots]).append_column(
                "in_core", [in_core]
            )
            yield from linked.to_batches()

    schema = (
        StructType(list(tile_assignments.schema))
        .add("root", "long")
        .add("in_core", "boolean")
    )
    # Tiles are small but compute-intensive, so their partitions must not be coalesced by size.
    partitioned_df = tile_assignments.repartition(
        get_bucket_count(tile_assignments.sparkSession), *_TILE_KEYS
    )
    return map_batches(
        partitioned_df.sortWithinPartitions(*_TILE_KEYS), link_partition, schema
    )


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch sorted rows into small tables without splitting any tile."""
    buffered = []
    for batch in slice_batches(batches):
        table = pa.Table.from_batches([*buffered, batch])
        last_tile_start = np.flatnonzero(_tile_starts(table))[-1]
        buffered = table.slice(last_tile_start).to_batches()
        if last_tile_start:
            yield table.slice(0, last_tile_start)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _tile_starts(table: pa.Table) -> np.ndarray:
    keys = np.array([table[name].to_numpy() for name in _TILE_KEYS])
    return np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))


def _connect_matching_pairs(
    tiles: pa.Table, tile_ids: np.ndarray, predicate: PairPredicate
) -> np.ndarray:
    """Compare unconnected rows in each tile at increasing offsets and return each row's root."""
    nodes, node_indices = np.unique(tiles["node"].to_numpy(), return_inverse=True)
    block_ids = tiles["block"].to_numpy()
    is_single_block = tiles["low_block"].to_numpy() == tiles["high_block"].to_numpy()
    tile_ends = np.searchsorted(tile_ids, tile_ids, "right")
    roots = np.arange(len(nodes))
    left = np.arange(len(tile_ids))
    for offset in count(1):
        left = left[left + offset < tile_ends[left]]
        if not len(left):
            return nodes[roots[node_indices]]
        right = left + offset
        should_compare = is_single_block[left] | (block_ids[left] != block_ids[right])
        candidates = left[
            should_compare & (roots[node_indices[left]] != roots[node_indices[right]])
        ]
        matches = candidates[predicate(candidates, candidates + offset)]
        _union_sets(roots, node_indices[matches], node_indices[matches + offset])


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the disjoint sets of each pair in place, with full path compression."""
    while (roots[left] != roots[right]).any():
        min_roots, max_roots = np.sort([roots[left], roots[right]], axis=0)
        np.minimum.at(roots, max_roots, min_roots)
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
