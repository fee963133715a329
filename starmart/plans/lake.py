"""Validate a lake table and cast it to the schema expected by the dimension and fact builders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    nullif,
    raise_error,
    when,
)

from starmart.cases import CASE_STAR
from starmart.functions.counts import cast_count, bad_counts
from starmart.operators.columns import (
    lowercase_columns,
    require_columns,
    select_columns,
)
from starmart.spec import StarSpec

INVALID_COLUMNS = "columns_at_fault"


def cast_lake_columns(
    lake_df: DataFrame,
    spec: StarSpec = CASE_STAR,
    area_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Select the date as a string, the area columns unchanged, and the measures as bigint.

    A missing column raises immediately. A non-integer count is never rounded and fails the job
    that reads it. Area codes keep their type so that numeric codes sort numerically.
    """
    areas = spec.area_columns if area_columns is None else area_columns
    df = select_columns(lowercase_columns(lake_df), [spec.date, *areas, *spec.measures])
    date_type = dict(df.dtypes)[spec.date]
    if date_type != "string":
        date = col(spec.date).cast(
            "date" if date_type.startswith("timestamp") else date_type
        )
        df = df.withColumn(spec.date, date.cast("string"))
    if measures_to_cast := _non_bigint_measures(df, spec):
        invalid_counts = bad_counts(measures_to_cast)
        error = raise_error(
            concat(lit("A row holds no whole 64-bit number in "), invalid_counts)
        )
        df = _cast_counts(
            df.filter(when(invalid_counts != "", error).otherwise(True)),
            measures_to_cast,
        )
    return df


def filter_with_date_check(spec: StarSpec, keep: Column) -> Column:
    """Wrap the ``keep`` predicate so that any row with a null date fails the job."""
    message = (
        f"A row has a null date ({spec.date}); set undated rows aside before loading"
    )
    return when(isnull(spec.date), raise_error(message)).otherwise(keep)


def split_invalid_rows(
    lake_df: DataFrame, spec: StarSpec = CASE_STAR
) -> tuple[DataFrame, DataFrame]:
    """Split a lake table into valid and invalid rows.

    A row is invalid if its date is null or a count is not a 64-bit integer. Invalid rows keep their
    original values, and ``columns_at_fault`` lists the columns that failed validation.
    """
    df = lowercase_columns(lake_df)
    require_columns(df, spec.columns)
    measures_to_cast = _non_bigint_measures(df, spec)
    is_null_date = isnull(spec.date)
    invalid_counts = bad_counts(measures_to_cast)
    is_invalid = is_null_date | (invalid_counts != "")
    invalid_cols = concat_ws(
        ",", when(is_null_date, lit(spec.date)), nullif(invalid_counts, lit(""))
    )
    valid_df = _cast_counts(df.filter(~is_invalid), measures_to_cast)
    return valid_df, df.filter(is_invalid).withColumn(INVALID_COLUMNS, invalid_cols)


def split_bad_counts(
    lake_df: DataFrame, spec: StarSpec = CASE_STAR
) -> tuple[DataFrame, DataFrame]:
    """Split rows like ``split_invalid_rows``, but allow null dates."""
    df = lowercase_columns(lake_df)
    measures_to_cast = _non_bigint_measures(df, spec)
    invalid_counts = bad_counts(measures_to_cast)
    invalid_df = df.filter(invalid_counts != "").withColumn(
        INVALID_COLUMNS, invalid_counts
    )
    return _cast_counts(df.filter(invalid_counts == ""), measures_to_cast), invalid_df


def _non_bigint_measures(df: DataFrame, spec: StarSpec) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in df.dtypes
        if name in spec.measures and dtype != "bigint"
    }


def _cast_counts(df: DataFrame, source_types: dict[str, str]) -> DataFrame:
    return df.withColumns(
        {name: cast_count(name, dtype) for name, dtype in source_types.items()}
    )
