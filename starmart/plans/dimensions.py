"""Dimension tables of the star schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from starmart.cases import CASE_STAR
from starmart.functions.text import split_status
from starmart.operators.columns import (
    lowercase_columns,
    rename_by_name,
    rename_by_position,
    require_columns,
    select_columns,
)
from starmart.spec import AreaLevel, StarSpec


def select_area_columns(lake_df: DataFrame, level: AreaLevel) -> DataFrame:
    """Select the area code, parent code and name as strings, using their warehouse column names."""
    name_mapping = level.dimension_columns
    areas_df = select_columns(lowercase_columns(lake_df), list(name_mapping))
    string_df = areas_df.select(*(col(name).cast("string") for name in name_mapping))
    return rename_by_position(string_df, list(name_mapping.values()))


def build_area_dimension(lake_df: DataFrame, level: AreaLevel) -> DataFrame:
    """Return every distinct combination of area code, parent code and name.

    No cleansing is applied: a code with two names produces two rows, and null codes are retained.
    """
    return select_area_columns(lake_df, level).distinct()


def build_case_dimension(lake_df: DataFrame, spec: StarSpec = CASE_STAR) -> DataFrame:
    """Return one numbered row per measure. The lake needs every measure column but may be empty."""
    require_columns(lowercase_columns(lake_df), spec.measures)
    measures_df = lake_df.sparkSession.tvf.posexplode(lit(list(spec.measures))).toDF(
        "index", "status"
    )
    return measures_df.select(
        (col("index") + 1).alias("id"), *split_status("status"), "status"
    )


def join_case_dimension(df: DataFrame, case_dim: DataFrame, join_key: str) -> DataFrame:
    """Broadcast join the case dimension (one row per measure) on ``status`` or ``case_id``."""
    return df.join(broadcast(rename_by_name(case_dim, {"id": "case_id"})), join_key)
