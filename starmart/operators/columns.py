"""Column selection and renaming, with errors that identify the offending columns."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from starmart.errors import InputError
from starmart.functions.text import quoted


def require_columns(rows: DataFrame, names: Iterable[str]) -> None:
    """Raise ``InputError`` if any of the named columns is missing."""
    existing_cols = set(rows.columns)
    missing_cols = [name for name in names if name not in existing_cols]
    if missing_cols:
        raise InputError(f"The table lacks these columns: {', '.join(missing_cols)}")


def select_columns(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(rows, names)
    return rows.select(*map(quoted, names))


def rename_by_position(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename all columns by position, raising ``InputError`` on duplicate names."""
    if len(names) != len(rows.columns):
        raise InputError(f"Got {len(names)} names for {len(rows.columns)} columns")
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise InputError(
            f"These names would stand for several columns: {', '.join(duplicates)}"
        )
    return rows if list(names) == rows.columns else rows.toDF(*names)


def rename_by_name(rows: DataFrame, name_mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns using a mapping. Unlike in plain Spark, a missing column raises an error."""
    require_columns(rows, name_mapping)
    return rename_by_position(
        rows, [name_mapping.get(name, name) for name in rows.columns]
    )


def lowercase_columns(rows: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``InputError`` if any differ only in case."""
    return rename_by_position(rows, [name.lower() for name in rows.columns])
