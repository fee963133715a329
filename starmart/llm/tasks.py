"""Helpers for running NumPy and tokenizer code over Arrow batches of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmart.llm.expressions import null_to_empty
from starmart.session import is_local

SLICE_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]

_PACKAGE = Path(__file__).resolve().parents[1]


def encode_utf8(text: Column | str) -> Column:
    """Cast text to binary so that invalid UTF-8 cannot fail a task. Null becomes empty bytes."""
    return null_to_empty(text).cast("binary")


def decode_utf8(values: pa.Array) -> list[str]:
    """Decode UTF-8 values, replacing invalid sequences with U+FFFD."""
    return [value.decode(errors="replace") for value in values.to_pylist()]


def slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Batches:
    """Split batches so that the last column of each holds at most ``limit`` bytes plus one value."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).fill_null(0).to_numpy()
        _, starts = np.unique(
            np.cumsum(sizes, dtype=np.int64) // limit, return_index=True
        )
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the workers of a local session.

    On a cluster, install the package or pass it with ``--py-files``.
    """
    sc = spark.sparkContext
    is_shipped = _PACKAGE.name in {Path(file).name for file in sc.listFiles}
    if is_local(spark) and _PACKAGE.is_dir() and not is_shipped:
        sc.addFile(str(_PACKAGE), recursive=True)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that depends on this package."""

    def run_and_release(batches: Batches) -> Batches:
        yield from func(batches)
        # Workers are reused across tasks and would otherwise retain Arrow's peak memory allocation.
        pa.default_memory_pool().release_unused()

    ship_package(df.sparkSession)
    return df.mapInArrow(run_and_release, schema)


def map_values(
    df: DataFrame,
    func: Callable[[pa.Array], Iterable[tuple]],
    result_ddl: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the last (binary) column with the ``result_ddl`` columns ``func`` computes per value."""
    result_schema = StructType.fromDDL(result_ddl)
    row_type = pa.struct(to_arrow_schema(result_schema))

    def process_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, limit):
            *passthrough, values = batch.columns
            results = pa.array(list(func(values)), row_type).flatten()
            yield pa.record_batch(
                [*passthrough, *results],
                [*batch.schema.names[:-1], *result_schema.names],
            )

    return map_batches(
        df, process_batches, StructType([*df.schema.fields[:-1], *result_schema.fields])
    )
