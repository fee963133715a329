"""Exponential trends in daily new cases."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    exp,
    log,
    regr_intercept,
    regr_slope,
)

from starmart.cases import DISTRICT
from starmart.functions.dates import month_label
from starmart.plans.reports import REPORT_DATE, aggregate_daily, sum_new_cases


def fit_monthly_trends(reports: DataFrame, min_days: int = 5) -> DataFrame:
    """Fit a log-linear trend to the positive daily totals of each district and month.

    ``start_level`` is the fitted count on the first of the month, and ``daily_factor`` is the
    day-over-day growth factor. All fits are computed in a single aggregation.
    """
    log_cases = log("cases")
    day_offset = dayofmonth(REPORT_DATE) - 1
    return (
        aggregate_daily(reports, DISTRICT, sum_new_cases())
        .filter(col("cases") > 0)
        .groupBy("district_id", month_label(REPORT_DATE).alias("month"))
        .agg(
            count("*").cast("int").alias("days_used"),
            exp(regr_intercept(log_cases, day_offset)).alias("start_level"),
            exp(regr_slope(log_cases, day_offset)).alias("daily_factor"),
        )
        .filter(col("days_used") >= min_days)
    )
