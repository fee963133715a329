"""Consecutive row numbers in sort order, without moving a table or group into one partition."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from starmart.session import checkpoint, get_partition_count


def range_partition_and_sort(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort rows globally across partitions. Columns given by name sort ascending, nulls last.

    Unlike ``orderBy``, this lets a skewed sort key span several partitions by using the source
    partition id as a tiebreaker.
    """
    sort_keys = [
        asc_nulls_last(key) if isinstance(key, str) else key for key in order_by
    ]
    return (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*sort_keys, "_origin")
        .sortWithinPartitions(*sort_keys)
        .drop("_origin")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Add a bigint row number column that starts at ``first`` and follows the given order.

    Rows are range-partitioned, sorted and numbered in parallel. Only one summary row per partition
    is collected, to compute its offset. Every output partition holds consecutive row numbers in
    ascending order.
    """
    id_exprs = {
        "_range": spark_partition_id(),
        output_col: monotonically_increasing_id(),
    }
    # Range boundaries are resampled on each evaluation, so checkpoint before counting rows.
    partitioned_df = checkpoint(
        range_partition_and_sort(df, order_by).withColumns(id_exprs)
    )
    return partitioned_df.withColumn(
        output_col,
        col(output_col) + _partition_offset(partitioned_df, output_col, first),
    ).drop("_range")


def _partition_offset(partitioned_df: DataFrame, id_col: str, first: int) -> Column:
    """Return the offset that converts each partition's local ids to global row numbers."""
    if get_partition_count(partitioned_df) <= 1:
        return lit(first)
    partition_stats = sorted(
        partitioned_df.groupBy("_range").agg(F.min(id_col), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1]["_range"] + 1 if partition_stats else 0)
    for partition_id, min_id, row_count in partition_stats:
        offsets[partition_id] = first - min_id
        first += row_count
    return get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_range")
