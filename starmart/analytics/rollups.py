"""Alternative views of the facts: an all-grain rollup, a pivot table and a denormalized report."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from starmart.cases import (
    CASE_STAR,
    DATE,
    DISTRICT,
    MEASURES,
    PROVINCE,
    STATUS_MEASURES,
)
from starmart.functions.counts import sum_count_columns
from starmart.functions.text import literal
from starmart.operators.aggregate import grouped_mode, grouped_sum, drop_null_rows
from starmart.operators.reshape import unpivot_by_case, stack
from starmart.plans.dimensions import build_case_dimension, join_case_dimension
from starmart.plans.facts import aggregate_by_period
from starmart.session import checkpoint
from starmart.spec import MONTHLY, YEARLY

_ROLLUP_KEYS = ("area_level", "area_id", "time_grain", "period")
_OUTCOME_COLUMNS = ("dikarantina", "diisolasi", "discarded", "meninggal", "sembuh")


def rollup_all_grains(reports: DataFrame) -> DataFrame:
    """Sum each measure at country, province and district level, by day, month, year and overall.

    The lake is scanned once and aggregated by day and area; all other totals roll up from there.
    """
    area_code_cols = [PROVINCE.code, DISTRICT.code]
    daily = (
        drop_null_rows(reports, DATE)
        .groupBy(DATE, *area_code_cols)
        .agg(*sum_count_columns(MEASURES))
    )
    monthly = (
        daily.groupBy(MONTHLY.period(DATE), *area_code_cols)
        .agg(*sum_count_columns(MEASURES))
        .withColumn("year", YEARLY.period("month"))
    )
    coarser_grains = {"month": "month", "year": "year", "all": "'all'"}
    totals = _rollup_area_levels(daily, {"day": DATE}).union(
        _rollup_area_levels(monthly, coarser_grains)
    )
    return unpivot_by_case(totals, _ROLLUP_KEYS, MEASURES)


def pivot_status_outcomes(reports: DataFrame) -> DataFrame:
    """Pivot monthly district totals to one row per status and one column per outcome.

    A value is null if the feed has no measure for that status and outcome.
    """
    null_defaults = dict.fromkeys(_OUTCOME_COLUMNS, "NULL")
    status_exprs = [
        {"status_name": literal(status), **null_defaults, **measures}
        for status, measures in STATUS_MEASURES.items()
    ]
    return stack(
        aggregate_by_period(reports, DISTRICT, MONTHLY),
        ["district_id", "month"],
        status_exprs,
    )


def compute_yearly_totals_with_names(reports: DataFrame) -> DataFrame:
    """Compute yearly district totals with district, province and case type names.

    The dimensions have one row per code and name spelling, so joining them directly would fan out
    the totals. Each code is therefore mapped to its most frequent label.
    """
    summary = checkpoint(
        drop_null_rows(reports, DATE)
        .groupBy(YEARLY.period(DATE), *CASE_STAR.area_columns)
        .agg(count("*").alias("rows"), *sum_count_columns(MEASURES))
        .withColumnsRenamed(
            {**PROVINCE.dimension_columns, **DISTRICT.dimension_columns}
        )
    )
    yearly_totals = grouped_sum(summary, ["year", "district_id"], MEASURES)
    key_by_label = {
        "district_name": "district_id",
        "province_id": "district_id",
        "province_name": "province_id",
    }
    for label, key in key_by_label.items():
        yearly_totals = yearly_totals.join(
            grouped_mode(summary, [key], [label], "rows"), key, "left"
        )
    id_cols = ["year", "district_id", *key_by_label]
    unpivoted = unpivot_by_case(yearly_totals, id_cols, MEASURES)
    return join_case_dimension(
        unpivoted, build_case_dimension(reports), "case_id"
    ).select(*id_cols, "status_name", "status_detail", "total")


def _rollup_area_levels(df: DataFrame, period_exprs: Mapping[str, str]) -> DataFrame:
    area_exprs = {
        "country": "'all'",
        **{level.name: level.code for level in CASE_STAR.levels},
    }
    grouping_sets = [
        dict(zip(_ROLLUP_KEYS, (literal(level), area, literal(grain), period)))
        for level, area in area_exprs.items()
        for grain, period in period_exprs.items()
    ]
    return grouped_sum(stack(df, MEASURES, grouping_sets), _ROLLUP_KEYS, MEASURES)
