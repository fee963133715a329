"""Replay a stored table as a stream to backfill a streaming job's tables."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart.session import scratch_path
from starmart.sources.files import count_files_and_bytes

# Approximate number of micro-batches for a small table, with a few files per batch.
_NUM_BATCHES = 3


def replay(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = ("*",),
    batch_bytes: int = 64 << 30,
) -> DataFrame:
    """Stream every row of a Parquet file or folder, in batches of at most ``batch_bytes``.

    The file source cannot split a file across batches. A table with enough files for balanced
    batches is read in place; otherwise it is first copied to smaller files in the shared folder.
    """
    df, (num_files, total_bytes) = spark.read.parquet(path), count_files_and_bytes(
        spark, path
    )
    if num_files < _NUM_BATCHES**2:
        df = df.select(*columns)
        path = scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / _NUM_BATCHES**2)
        ).parquet(path)
        num_files, total_bytes = count_files_and_bytes(spark, path)
    reader = spark.readStream.schema(df.schema)
    if total_bytes > batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    else:
        reader = reader.option(
            "maxFilesPerTrigger", math.ceil(num_files / _NUM_BATCHES)
        )
    return reader.parquet(path).select(*columns)
