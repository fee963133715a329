"""Time series gap filling. A series has one row per day, so its date range bounds the window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    when,
)


def fill_missing_days(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    value_cols: Sequence[str],
    until: Column | None = None,
    step: int = 1,
) -> DataFrame:
    """Zero-fill missing dates at ``step``-day intervals between each series' first and last date.

    ``df`` must have at most one row per key and date. If ``until`` is set, every series is extended
    to that date. Each row is exploded to cover the gap after it, avoiding a calendar table join.
    """
    next_date = lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col))
    end_date = col(date_col) if until is None else greatest(date_col, until)
    gap_days = datediff(coalesce(date_sub("_following", 1), end_date), date_col)
    offset = col("_offset")
    return (
        df.withColumn("_following", next_date)
        .withColumn("_silent_days", gap_days)
        .withColumn("_offset", explode(sequence(lit(0), "_silent_days", lit(step))))
        .select(
            *keys,
            date_add(date_col, offset).alias(date_col),
            *(
                when(offset == 0, col(name)).otherwise(0).alias(name)
                for name in value_cols
            ),
        )
    )
