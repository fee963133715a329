"""Case count time series. All windows run over daily or monthly aggregates, never raw reports."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    first,
    floor,
    get,
    month,
    size,
    sort_array,
    trunc,
    unix_date,
    when,
    year,
)

from starmart.cases import (
    DEATH_DETAILS,
    DISTRICT,
    MEASURES,
    PROVINCE,
    STATUS_MEASURES,
    find_measure,
)
from starmart.functions.counts import (
    safe_ratio,
    sum_counts,
    sum_count_columns,
    widen_count,
)
from starmart.functions.dates import DAYS_PER_WEEK, month_label
from starmart.operators.calendar import fill_missing_days
from starmart.operators.reshape import unpivot_by_case
from starmart.plans.reports import (
    REPORT_DATE,
    aggregate_daily,
    filter_valid_reports,
    sum_new_cases,
)


def compute_running_totals(reports: DataFrame) -> DataFrame:
    """Compute daily, cumulative and year-to-date totals per district and measure."""
    cumulative_window = Window.partitionBy("district_id").orderBy(REPORT_DATE)
    ytd_window = Window.partitionBy("district_id", "year").orderBy(REPORT_DATE)
    daily = aggregate_daily(reports, DISTRICT, *sum_count_columns(MEASURES)).withColumn(
        "year", year(REPORT_DATE)
    )
    running_totals = daily.select(
        "*",
        *(
            F.sum(name).over(cumulative_window).alias(f"{name}_ever")
            for name in MEASURES
        ),
        *(F.sum(name).over(ytd_window).alias(f"{name}_year") for name in MEASURES),
    )
    value_templates = {
        "total": "{}",
        "cumulative": "{}_ever",
        "year_to_date": "{}_year",
    }
    unpivoted = unpivot_by_case(
        running_totals, ["district_id", REPORT_DATE], MEASURES, **value_templates
    )
    return unpivoted.select("district_id", "case_id", REPORT_DATE, *value_templates)


def compute_weekly_averages(reports: DataFrame) -> DataFrame:
    """Compute gap-filled daily cases and deaths per district, with trailing seven-day averages."""
    deaths = reduce(
        add,
        (sum_counts(find_measure(status, DEATH_DETAILS)) for status in STATUS_MEASURES),
    )
    count_cols = ["cases", "deaths"]
    daily = aggregate_daily(reports, DISTRICT, sum_new_cases(), deaths.alias("deaths"))
    week_window = (
        Window.partitionBy("district_id")
        .orderBy(REPORT_DATE)
        .rowsBetween(1 - DAYS_PER_WEEK, 0)
    )
    is_full_week = count("*").over(week_window) == DAYS_PER_WEEK
    averages = {
        f"{name}_avg": when(is_full_week, F.sum(name).over(week_window) / DAYS_PER_WEEK)
        for name in count_cols
    }
    return fill_missing_days(
        daily, ["district_id"], REPORT_DATE, count_cols
    ).withColumns(averages)


def compare_monthly_totals(reports: DataFrame) -> DataFrame:
    """Compare monthly province totals month over month and year over year."""
    monthly_totals = (
        filter_valid_reports(reports, PROVINCE)
        .groupBy("province_id", trunc(REPORT_DATE, "month").alias("first_day"))
        .agg(*sum_count_columns(MEASURES))
    )
    month_index = year("first_day") * 12 + month("first_day")
    month_window = Window.partitionBy("province_id", "case_id").orderBy("month_no")

    def get_lagged_total(months: int) -> Column:
        return first("total").over(month_window.rangeBetween(-months, -months))

    id_cols = [
        "province_id",
        month_label("first_day").alias("month"),
        month_index.alias("month_no"),
    ]
    with_lags = unpivot_by_case(monthly_totals, id_cols, MEASURES).select(
        "province_id",
        "month",
        "case_id",
        "total",
        get_lagged_total(1).alias("previous_total"),
        get_lagged_total(12).alias("year_ago_total"),
    )
    previous_total = col("previous_total")
    return with_lags.withColumn(
        "growth", safe_ratio(col("total") - previous_total, previous_total)
    )


def detect_spikes(
    reports: DataFrame, factor: int = 10, lookback_days: int = 28, min_days: int = 7
) -> DataFrame:
    """Return the days on which a district's cases exceed ``factor`` times its trailing median.

    The median uses only days with reports, requires at least ``min_days`` of them, and is treated
    as at least 1 in the comparison.
    """
    lookback_window = (
        Window.partitionBy("district_id")
        .orderBy(unix_date(REPORT_DATE))
        .rangeBetween(-lookback_days, -1)
    )
    cases, num_days = col("cases"), size("recent")
    twice_median = widen_count(
        get("recent", floor((num_days - 1) / 2).cast("int"))
    ) + widen_count(get("recent", floor(num_days / 2).cast("int")))
    return (
        aggregate_daily(reports, DISTRICT, sum_new_cases())
        .withColumn("recent", sort_array(collect_list(cases).over(lookback_window)))
        .filter(
            (cases > factor)
            & (num_days >= min_days)
            & (widen_count(cases) * 2 > twice_median * factor)
        )
        .select(
            "district_id",
            REPORT_DATE,
            cases,
            (twice_median.cast("double") / 2).alias("baseline"),
            num_days.alias("baseline_days"),
        )
    )
