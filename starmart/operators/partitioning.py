"""Partition sizing by row count.

Spark sizes scans and shuffles by compressed bytes. Count data compresses so well that one split can
hold millions of rows, all of which a sort or high-cardinality aggregation would keep in memory.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, xxhash64

from starmart.operators.joins import split_by_bloom_filter

ROWS_PER_TASK_SETTING = "spark.starmart.rowsPerTask"

_DEFAULT_ROWS_PER_TASK = 500_000
# A key is considered hot if its rows would fill about a fifth of a task.
_PROBES_PER_TASK, _CROWDED_PROBES = 500, 100


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(_DEFAULT_ROWS_PER_TASK)))


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed for ``row_count`` rows, with at least one per core.

    The task size is set by ``spark.starmart.rowsPerTask`` (default 500,000).
    """
    return max(
        math.ceil(row_count / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )


def reduce_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    reduction: Callable[[DataFrame], DataFrame],
    scan: DataFrame | None = None,
) -> DataFrame:
    """Apply a reduction that handles each key independently, keeping task sizes bounded.

    Large tables are repartitioned by key first, so the scan stage neither sorts nor aggregates. Hot
    keys are instead reduced before the shuffle, while still spread across many tasks. They are
    detected by sampling, which affects only the execution path, not the result. If ``rows`` has
    been filtered, pass the unfiltered input as ``scan``, since it is cheaper to count.
    """
    spark = rows.sparkSession
    task_count = get_task_count(spark, (rows if scan is None else scan).count())
    if task_count <= spark.sparkContext.defaultParallelism:
        return reduction(rows)
    key_hash = xxhash64(*keys)
    sample_df = rows.sample(
        min(_PROBES_PER_TASK / get_rows_per_task(spark), 1.0), seed=0
    )
    hot_key_counts = (
        sample_df.groupBy(key_hash).count().filter(col("count") >= _CROWDED_PROBES)
    )
    hot_key_hashes = [value for value, _ in hot_key_counts.collect()]
    if not hot_key_hashes:
        return reduction(rows.repartition(task_count, *keys))
    non_skewed_df = rows.filter(~key_hash.isin(hot_key_hashes)).repartition(
        task_count, *keys
    )
    return reduction(non_skewed_df).union(
        reduction(rows.filter(key_hash.isin(hot_key_hashes)))
    )


def reduce_repeats(
    rows: DataFrame, keys: Sequence[str], reduction: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Like ``reduce_by_key``, for reductions that leave rows with a unique key unchanged.

    Only the key columns are shuffled to find duplicates. Nearly all other rows stay in their input
    partitions, so this suits wide rows that are written next; a downstream sort or aggregation
    would hold whole splits in memory. The input is read several times and must not change between
    reads.
    """

    def find_duplicate_keys(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(count("*").alias("_rows"))
            .filter("_rows > 1")
            .drop("_rows")
        )

    candidates_df, unique_df = split_by_bloom_filter(
        rows, reduce_by_key(rows.select(*keys), keys, find_duplicate_keys)
    )
    return unique_df.unionByName(reduce_by_key(candidates_df, keys, reduction))
