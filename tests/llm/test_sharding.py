"""Test shard balance (bytes, words and rows), group co-location and contiguous slots."""

import random
from collections import Counter, defaultdict

import numpy as np

from starmart.llm.sharding import assign_shards, assign_vectors_to_bins, write_shards
from tests.compare import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    with_colliding_columns,
)


def make_varied_rows(count):
    """Return documents of varying size whose byte and word counts are not proportional."""
    rng = random.Random(9)
    words = (("w" * rng.choice([1, 4, 12]) + " ") for _ in range(count))
    return [
        (n, word * int(rng.lognormvariate(3, 1)) + str(n))
        for n, word in enumerate(words)
    ]


def check_shard_loads(sharded_rows):
    """Assert contiguous slots and co-located groups; return per-shard byte, word and row counts."""
    rows_by_shard = defaultdict(list)
    shards_by_text = defaultdict(set)
    for row in sharded_rows:
        rows_by_shard[row.shard].append(row)
        shards_by_text[row.text or ""].add(row.shard)
    assert all(len(shards) == 1 for shards in shards_by_text.values())
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    texts = [
        [(row.text or "").encode() for row in rows] for rows in rows_by_shard.values()
    ]
    return np.array(
        [
            np.sum([(len(t) + 1, len(t.split()), 1) for t in shard_texts], 0)
            for shard_texts in texts
        ]
    )


def test_assigns_vectors_by_remaining_capacity_per_dimension():
    capacity = np.array([[4.0, 1.0], [1.0, 5.0]])
    assert assign_vectors_to_bins(
        np.array([[0.0, 2.0], [3.0, 0.0], [0.5, 0.0]]), capacity
    ).tolist() == [1, 0, 0]
    assert capacity.tolist() == [[0.5, 1.0], [1.0, 3.0]]


def test_balances_all_metrics_regardless_of_partitioning(spark, many_partitions):
    docs_df = make_documents(spark, make_varied_rows(4000))
    result, repartitioned_result = (
        assign_shards(df, 8, heavy_groups=10, groups_per_lane=1000).collect()
        for df in (docs_df, docs_df.repartition(5))
    )
    loads = check_shard_loads(result)
    assert len(loads) == 8
    assert (np.ptp(loads, axis=0) / loads.mean(axis=0) < [0.01, 0.05, 0.05]).all()
    assert sorted(result) == sorted(repartitioned_result)


def test_balances_bytes_with_skewed_group(spark):
    rows = [*make_varied_rows(2000), *((n, "copy") for n in range(2000, 3000))]
    sizes = check_shard_loads(assign_shards(make_documents(spark, rows), 8).collect())[
        :, 0
    ]
    assert np.ptp(sizes) < 0.02 * sizes.mean()


def test_edge_case_rows_are_sharded_and_written(spark, tmp_path):
    sharded_df = assign_shards(
        with_colliding_columns(make_documents(spark, EDGE_CASE_ROWS)), 3
    )
    result = sharded_df.collect()
    assert Counter(row[:2] for row in result) == Counter(EDGE_CASE_ROWS)
    assert len(check_shard_loads(result)) == 3
    assert_columns_preserved(result, replaced=["shard"])
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=4)
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_rows(stored_df, "text", "shard", "slot") == collect_rows(
        sharded_df, "text", "shard", "slot"
    )
