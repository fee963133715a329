"""Shared transformations for deduplicating, filtering and aggregating the reports in the lake."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, count, desc, lit

from starmart.cases import CASE_STAR, DATE, NEW_CASES
from starmart.functions.counts import sum_counts
from starmart.functions.dates import is_exact_date
from starmart.functions.text import literal
from starmart.operators.aggregate import drop_null_rows
from starmart.operators.partitioning import reduce_by_key, reduce_repeats
from starmart.operators.ranking import deduplicate_by_key
from starmart.operators.reshape import stack
from starmart.spec import AreaLevel

REPORT_DATE = "report_date"
AREA_KEYS = ["area_level", "area_id"]


def latest_deliveries(reports: DataFrame, *, in_place: bool = False) -> DataFrame:
    """Deduplicate reports, keeping the latest delivery of each. Tied rows are exact duplicates.

    ``in_place`` avoids shuffling reports that have no duplicates; see ``reduce_repeats``.
    """
    return _deduplicate_reports(reports, desc("received_at"), in_place)


def first_deliveries(reports: DataFrame) -> DataFrame:
    """Deduplicate reports, keeping the earliest delivery of each."""
    return _deduplicate_reports(reports, asc("received_at"))


def received_before(cutoff: date, column: str = "received_at") -> Column:
    """Return a predicate for rows received before a date or datetime, in timezone-naive feed time."""
    return col(column) < lit(cutoff.isoformat()).cast("timestamp_ntz")


def filter_valid_reports(reports: DataFrame, level: AreaLevel) -> DataFrame:
    """Filter to rows with an area code and an exact date, and add the area ID and ``report_date``."""
    return _parse_report_date(drop_null_rows(reports, level.code)).withColumn(
        level.id_column, level.key()
    )


def rollup_cases_by_level(reports: DataFrame, *keys: Column) -> DataFrame:
    """Aggregate ``cases`` and ``rows`` by day and ``keys``, stacked by ``area_level`` and ``area_id``.

    Aggregation runs before the levels are stacked, so a province has one row per district.
    """
    code_columns = [level.code for level in CASE_STAR.levels]

    def aggregate_cases(df: DataFrame) -> DataFrame:
        return df.groupBy(*code_columns, REPORT_DATE, *keys).agg(
            sum_new_cases(), count("*").alias("rows")
        )

    totals = reduce_by_key(
        _parse_report_date(reports),
        [*code_columns, REPORT_DATE],
        aggregate_cases,
        scan=reports,
    )
    area_projections = [
        dict(zip(AREA_KEYS, (literal(level.name), level.code)))
        for level in CASE_STAR.levels
    ]
    return drop_null_rows(stack(totals, ["*"], area_projections), "area_id").drop(
        *code_columns
    )


def sum_new_cases() -> Column:
    """Return an aggregate expression that sums new cases as ``cases``."""
    return sum_counts(NEW_CASES).alias("cases")


def aggregate_daily(
    reports: DataFrame, level: AreaLevel, *aggregates: Column
) -> DataFrame:
    """Aggregate by area and report date.

    The result has at most one row per area and calendar day, which bounds the size of any window
    partitioned by area.
    """
    return (
        filter_valid_reports(reports, level)
        .groupBy(level.id_column, REPORT_DATE)
        .agg(*aggregates)
    )


def get_populated_districts(register: DataFrame) -> DataFrame:
    """Return (district_id, population) for registered districts with a positive population."""
    populated_df = register.filter(col("population") > 0)
    return populated_df.select(col("kode_kab").alias("district_id"), "population")


def _deduplicate_reports(
    reports: DataFrame, order_by: Column, in_place: bool = False
) -> DataFrame:
    keys = ["report_id"]
    reduce_fn = reduce_repeats if in_place else reduce_by_key
    return reduce_fn(reports, keys, lambda df: deduplicate_by_key(df, keys, [order_by]))


def _parse_report_date(reports: DataFrame) -> DataFrame:
    return reports.filter(is_exact_date(col(DATE))).withColumn(
        REPORT_DATE, col(DATE).try_cast("date")
    )
