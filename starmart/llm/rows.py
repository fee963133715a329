"""Helpers for passing input columns through an operator without column name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    isnull,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starmart.errors import InputError
from starmart.llm.expressions import Digest
from starmart.operators.joins import broadcast_if_small

DOCUMENT_KEY_BYTES = 64


def select_as(documents: DataFrame, **aliases: str) -> DataFrame:
    """Select and rename the columns given as ``alias=column_name``."""
    return stash_columns(documents, **aliases).select(*aliases)


def stash_columns(documents: DataFrame, **aliases: str) -> DataFrame:
    """Rename all columns by position, and add a copy of each one given as ``alias=column_name``.

    If several columns have the requested name, the first is used.
    """
    names = documents.columns
    stashed_names = _stashed_column_names(documents)
    missing = sorted(set(aliases.values()) - set(names))
    if missing:
        raise InputError(f"The table lacks these columns: {', '.join(missing)}")
    aliased_columns = [
        col(stashed_names[names.index(name)]).alias(alias)
        for alias, name in aliases.items()
    ]
    return documents.toDF(*stashed_names).select("*", *aliased_columns)


def restore_columns(
    df: DataFrame, documents: DataFrame, output_columns: Mapping[str, Column]
) -> DataFrame:
    """Undo ``stash_columns`` and add output columns, replacing same-named columns in place."""
    pending = {
        name.lower(): column.alias(name) for name, column in output_columns.items()
    }
    output_names, columns = set(pending), []
    for stashed_name, name in zip(_stashed_column_names(documents), documents.columns):
        if name.lower() not in output_names:
            columns.append(col(stashed_name).alias(name))
        elif name.lower() in pending:
            columns.append(pending.pop(name.lower()))
    return df.select(*columns, *pending.values())


def columns_by_name(*names: str) -> dict[str, Column]:
    """Map the names of existing columns to column references, for use with ``restore_columns``."""
    return {name: col(name) for name in names}


def document_key(hash_fn: Digest = xxhash64) -> Column:
    """Build a composite key from ``id`` and a hash of ``text``, allowing null or duplicate ids.

    Keys sort by id, null ids last.
    """
    return struct(
        isnull("id").alias("no_id"), "id", hash_fn(col("text")).alias("text_hash")
    )


def attach_item_lists(
    df: DataFrame, items: DataFrame, item_column: str, item_bytes: int
) -> DataFrame:
    """Add a sorted array of the distinct items for each row's ``document``, empty if none match."""
    item_lists = items.groupBy("document").agg(
        sort_array(collect_set(item_column)).alias(item_column)
    )
    item_lists = broadcast_if_small(
        item_lists, DOCUMENT_KEY_BYTES + item_bytes * size(item_column)
    )
    return df.join(item_lists, "document", "left").withColumn(
        item_column, coalesce(item_column, array())
    )


def _stashed_column_names(documents: DataFrame) -> list[str]:
    return [f"_column_{position}" for position in range(len(documents.columns))]
