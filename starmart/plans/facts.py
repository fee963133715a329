"""Fact tables of the star schema, with one id and total per period, area and case type.

Rows are aggregated, sorted and numbered in wide format, and unpivoted to one row per measure only
at the end. A measure's position determines both its case id and its offset within the group's id
range, so the unpivot needs neither a shuffle nor a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull

from starmart.cases import CASE_STAR
from starmart.errors import refusals_as_input_errors
from starmart.functions.counts import sum_count_columns
from starmart.operators.aggregate import grouped_sum
from starmart.operators.numbering import add_row_numbers
from starmart.operators.reshape import unpivot_by_case
from starmart.plans.lake import filter_with_date_check, cast_lake_columns
from starmart.spec import AreaLevel, StarSpec, TimeGrain


def build_fact(
    lake_df: DataFrame, level: AreaLevel, grain: TimeGrain, spec: StarSpec = CASE_STAR
) -> DataFrame:
    """Build a fact table with ids 1..N, ordered by period, area and case.

    Rows without an area code are dropped, duplicate rows are summed, and null counts are treated
    as 0. Rows with a null date are dropped at daily grain and raise ``InputError`` at coarser ones.
    """
    typed_df = cast_lake_columns(lake_df, spec, [level.code])
    if grain.width is None:
        totals_df = aggregate_by_period(typed_df, level, grain, spec)
    else:
        totals_df = (
            typed_df.filter(filter_with_date_check(spec, keep=isnotnull(level.code)))
            .groupBy(level.key(), grain.period(spec.date))
            .agg(*sum_count_columns(spec.measures))
        )
    keys = [grain.column, level.id_column]
    with refusals_as_input_errors():
        numbered_df = add_row_numbers(totals_df, keys, "group_no", first=0)
    return unpivot_by_case(numbered_df, ["group_no", *keys], spec.measures).select(
        fact_id(spec),
        col(level.id_column).cast("string"),
        "case_id",
        grain.column,
        "total",
    )


def fact_id(spec: StarSpec) -> Column:
    """Derive a fact row's surrogate key from ``case_id`` and its area and period's ``group_no``."""
    return (col("group_no") * len(spec.measures) + col("case_id")).alias("id")


def aggregate_by_period(
    df: DataFrame, level: AreaLevel, grain: TimeGrain, spec: StarSpec = CASE_STAR
) -> DataFrame:
    """Sum each measure by area and period, dropping rows missing either. Supports streaming."""
    return grouped_sum(df, [level.key(), grain.period(spec.date)], spec.measures)


def build_fact_without_ids(
    totals_df: DataFrame, level: AreaLevel, grain: TimeGrain, spec: StarSpec = CASE_STAR
) -> DataFrame:
    """Unpivot the output of ``aggregate_by_period`` into a fact table without ids."""
    long_df = unpivot_by_case(totals_df, [level.id_column, grain.column], spec.measures)
    return long_df.select(level.id_column, "case_id", grain.column, "total")
