"""Shard documents using vector bin packing to balance bytes, tokens and rows together.

Each document group is a vector of these three measures. Groups are assigned, largest first, to the
shard whose remaining capacity has the highest dot product with that vector. A bounded number of
the largest groups is assigned up front. The rest are hash-partitioned into buckets of bounded size
(lanes), which are packed in parallel, each into its share of the remaining capacity.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    pmod,
    regexp_count,
    row_number,
    sha2,
    unhex,
    xxhash64,
)

from starmart.llm.expressions import WORD_PATTERN, null_to_empty
from starmart.llm.rows import restore_columns, stash_columns
from starmart.llm.tasks import ship_package
from starmart.session import get_bucket_count, checkpoint

_MEASURES = ("bytes", "tokens", "rows")
# Bytes take priority. A shard may exceed its byte quota by the _SLACK fraction to balance the rest.
_MEASURE_WEIGHTS = (4.0, 1.0, 1.0)
_SLACK = 0.001


def assign_shards(
    documents: DataFrame,
    shards: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    group_column: str | None = None,
    tokens_column: str | None = None,
    heavy_groups: int = 256,
    groups_per_lane: int = 20_000,
) -> DataFrame:
    """Add a zero-based ``shard`` id and ``slot``, a contiguous zero-based row index per shard.

    Rows with the same ``group_column`` value (the text by default) share a shard. A row's size is
    its UTF-8 text length plus 1, and its token count comes from ``tokens_column`` if given, else
    its word count. Bytes take priority when the three measures cannot all be balanced. The largest
    ``heavy_groups * shards`` groups are assigned before the lanes are packed.

    Null text is treated as empty, null group keys form one group, and null token counts are 0. A
    text or group that exceeds a shard's capacity is not split; the remaining data is balanced
    across the other shards. Ties go to the lowest shard id. Rows with null or duplicate ids get
    distinct slots, and empty input returns no rows. Other columns pass through unless overwritten
    by an output column of the same name.
    """
    if shards < 1:
        raise ValueError("Need at least one shard")
    column_mapping = {
        "id": id_column,
        "text": text_column,
        "group": group_column or text_column,
    }
    df = stash_columns(documents, **column_mapping, tokens=tokens_column or text_column)
    word_count = regexp_count("text", lit(WORD_PATTERN))
    # Salt each group into cells so that row numbering for a large group is spread across tasks.
    df = df.withColumns(
        {
            "group": unhex(sha2(null_to_empty(col("group").cast("string")), 256)),
            "cell": pmod(xxhash64("id"), get_bucket_count(documents.sparkSession)),
            "bytes": octet_length(null_to_empty("text")) + 1,
            "tokens": coalesce("tokens" if tokens_column else word_count, lit(0)).cast(
                "long"
            ),
            "rows": lit(1),
        }
    )
    sum_exprs = [F.sum(measure).alias(measure) for measure in _MEASURES]
    cell_totals = checkpoint(df.groupBy("group", "cell").agg(*sum_exprs))
    group_totals = checkpoint(cell_totals.groupBy("group").agg(*sum_exprs))
    assignments = _assign_groups_to_shards(
        group_totals, shards, heavy_groups * shards, groups_per_lane
    )
    cell_offsets = cell_totals.select(
        "group", "cell", _row_offset(["group"], "cell").alias("in_group")
    )
    assigned_df = df.join(
        cell_offsets.join(assignments, "group").hint("shuffle_hash"), ["group", "cell"]
    )
    index_in_cell = (
        row_number().over(Window.partitionBy("group", "cell").orderBy("id")) - 1
    )
    slot = col("first_slot") + col("in_group") + index_in_cell
    return restore_columns(
        assigned_df, documents, {"shard": col("shard"), "slot": slot}
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard.

    Each shard is written by multiple tasks, and each file is sorted by slot.
    """
    file_index = floor(col("slot") / rows_per_file)
    sorted_df = sharded_df.repartition("shard", file_index).sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def assign_vectors_to_bins(vectors: np.ndarray, capacity: np.ndarray) -> np.ndarray:
    """Return each vector's bin index, subtracting the vector from the bin's ``capacity`` in place.

    Only bins with enough capacity in the first measure are eligible. If there are none, fall back
    to the bins with the most.
    """
    bins = np.empty(len(vectors), np.int32)
    slack = _SLACK * capacity[:, 0].mean()
    for index in np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable"):
        vector = vectors[index]
        fits = capacity[:, 0] >= min(vector[0] - slack, capacity[:, 0].max())
        bins[index] = best_bin = np.where(
            fits, np.maximum(capacity, 0) @ vector, -1
        ).argmax()
        capacity[best_bin] -= vector
    return bins


def _assign_groups_to_shards(
    groups: DataFrame, shards: int, heavy_count: int, lane_size: int
) -> DataFrame:
    """Return each group's shard assignment as (group, shard, first_slot)."""
    group_count, *totals = groups.agg(count("*"), *map(F.sum, _MEASURES)).first()
    totals = np.array([total or 0 for total in totals], float)
    scale = _MEASURE_WEIGHTS / np.maximum(totals, 1)
    squared_norm = sum(
        (col(name) * float(factor)) ** 2 for name, factor in zip(_MEASURES, scale)
    )
    heavy_groups = (
        groups.orderBy(squared_norm.desc(), "group").limit(heavy_count).toArrow()
    )
    capacity = np.tile(totals * scale / shards, (shards, 1))
    heavy_shards = assign_vectors_to_bins(
        _to_measure_vectors(heavy_groups) * scale, capacity
    )
    remaining_capacity = np.maximum(capacity, 0) + np.finfo(float).tiny
    capacity_shares = remaining_capacity / remaining_capacity.sum(axis=0)

    def pack_lane(lane: pa.Table) -> pa.Table:
        lane = lane.sort_by("group")
        shard_ids = lane["shard"].fill_null(-1).to_numpy().copy()
        unassigned = _to_measure_vectors(lane)[shard_ids < 0] * scale
        shard_ids[shard_ids < 0] = assign_vectors_to_bins(
            unassigned, capacity_shares * unassigned.sum(axis=0)
        )
        return lane.select(["group", "lane", "rows"]).append_column(
            "shard", pa.array(shard_ids)
        )

    spark = groups.sparkSession
    ship_package(spark)
    heavy_assignments = spark.createDataFrame(
        pa.table({"group": heavy_groups["group"], "shard": heavy_shards})
    )
    lane_id = pmod(xxhash64("group"), max(math.ceil(group_count / lane_size), 1))
    bucketed_groups = groups.join(
        broadcast(heavy_assignments), "group", "left"
    ).withColumn("lane", lane_id)
    assignments = checkpoint(
        bucketed_groups.groupBy("lane").applyInArrow(
            pack_lane, "group binary, lane long, rows long, shard int"
        )
    )
    lane_offsets = (
        assignments.groupBy("shard", "lane")
        .agg(F.sum("rows").alias("rows"))
        .select("shard", "lane", _row_offset(["shard"], "lane").alias("lane_start"))
    )
    first_slot = col("lane_start") + _row_offset(["shard", "lane"], "group")
    return assignments.join(lane_offsets, ["shard", "lane"]).select(
        "group", "shard", first_slot.alias("first_slot")
    )


def _to_measure_vectors(groups: pa.Table) -> np.ndarray:
    return np.column_stack([groups[measure].to_numpy() for measure in _MEASURES])


def _row_offset(partition_by: Sequence[str], order_by: str) -> Column:
    return F.sum("rows").over(
        Window.partitionBy(*partition_by).orderBy(order_by)
    ) - col("rows")
