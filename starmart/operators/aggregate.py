"""Row deduplication, plus grouped sums and modes that partially aggregate before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, isnotnull

from starmart.functions.counts import sum_count_columns
from starmart.functions.text import quoted
from starmart.operators.partitioning import reduce_by_key
from starmart.operators.ranking import deduplicate_by_key


def drop_null_rows(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, allows predicate pushdown."""
    for column in columns:
        df = df.filter(isnotnull(column))
    return df


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows like ``distinct``, but with bounded task sizes for large tables."""
    return reduce_by_key(
        df, list(map(quoted, df.columns)), lambda subset_df: subset_df.distinct()
    )


def grouped_sum(
    df: DataFrame, keys: Sequence[Column | str], value_cols: Sequence[str]
) -> DataFrame:
    """Sum each value column by key. Rows with a null key are dropped; all-null groups sum to 0."""
    return drop_null_rows(df, *keys).groupBy(*keys).agg(*sum_count_columns(value_cols))


def grouped_mode(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    weight_col: str | None = None,
) -> DataFrame:
    """Return the most frequent non-null combination of values per key, taking the smallest on ties.

    For pre-aggregated input, ``weight_col`` names the column of row counts.
    """
    frequencies = (
        drop_null_rows(df, *keys, *value_cols)
        .groupBy(*keys, *value_cols)
        .agg((F.sum(weight_col) if weight_col else count("*")).alias("_votes"))
    )
    return deduplicate_by_key(frequencies, keys, [desc("_votes"), *value_cols]).drop(
        "_votes"
    )
