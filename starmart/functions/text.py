"""SQL quoting and string parsing helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import get, split


def quoted(identifier: str) -> str:
    """Escape and backtick-quote a column, table or namespace name for Spark SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + str(text).replace("\\", "\\\\").replace("'", "\\'") + "'"


def split_status(status: Column | str) -> tuple[Column, Column]:
    """Split a measure name on its first underscore. ``status_detail`` is null if there is none."""
    parts = split(status, "_", 2)
    return get(parts, 0).alias("status_name"), get(parts, 1).alias("status_detail")
