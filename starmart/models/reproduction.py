"""Daily reproduction number estimates using the renewal method of Cori et al. (2013).

A day's expected count is the product of R, the infection pressure from preceding days, and its
visibility: the fraction of its cases observable so far, given the weekday effect and reporting
delay. A day with no reports has zero visibility, so it carries no information about R.
"""

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    exp,
    get,
    greatest,
    last,
    lit,
    log1p,
    reverse,
    size,
    sqrt,
    weekday,
    when,
    zeroifnull,
    zip_with,
)

from starmart.cases import CASE_STAR, DATE
from starmart.functions.counts import safe_ratio, sum_count_columns
from starmart.functions.dates import DAYS_PER_WEEK, exact_date
from starmart.models.fitting import dampen_outliers
from starmart.operators.calendar import fill_missing_days
from starmart.operators.partitioning import get_task_count
from starmart.operators.reshape import stack
from starmart.plans.reports import AREA_KEYS, REPORT_DATE, rollup_cases_by_level

# A weak gamma prior for R with mean 1, so that sparse districts are not biased towards growth.
_PRIOR_SHAPE, _PRIOR_RATE = 1.0, 1.0

_WEEKDAY_SMOOTHING = 100
_Z_95 = 1.959964


def serial_interval_pmf(mean: float, stddev: float) -> list[float]:
    """Return the probabilities of serial intervals of 1, 2, ... days, from a gamma density.

    The distribution is truncated at eight standard deviations above the mean.
    """
    shape = (mean / stddev) ** 2
    scale = stddev**2 / mean
    days = range(1, math.ceil(mean + 8 * stddev) + 1)
    log_density = [(shape - 1) * math.log(day) - day / scale for day in days]
    density = [math.exp(value - max(log_density)) for value in log_density]
    return [value / sum(density) for value in density]


def estimate_reproduction(
    reports: DataFrame,
    as_of: date | None = None,
    interval_mean: float = 4.7,
    interval_deviation: float = 2.9,
) -> DataFrame:
    """Estimate daily R over a trailing seven-day window for every province and district.

    Only rows received by the end of ``as_of`` are used; it defaults to the latest arrival date.
    ``r_low`` and ``r_high`` bound a 95% credible interval, widened where counts are overdispersed
    relative to Poisson. With sparse data, as in an area's first days or after a week without
    reports, R is near 1 and the interval is wide. ``cases`` is the raw sum; outlier days are
    downweighted in ``adjusted_cases`` and in the estimate.
    """
    arrival_date = col("received_at").cast("date")
    report_date = exact_date(col(DATE))
    if as_of is not None:
        reports = reports.filter(arrival_date <= lit(as_of))
    area_count = sum(approx_count_distinct(level.code) for level in CASE_STAR.levels)
    last_arrival_date, last_report_date, area_days = reports.agg(
        F.max(arrival_date),
        F.max(when(report_date <= arrival_date, report_date)),
        area_count * approx_count_distinct(report_date),
    ).first()
    as_of_date = lit(as_of or last_arrival_date).cast("date")
    is_in_range = col(REPORT_DATE) <= lit(last_report_date).cast("date")

    delay = greatest(datediff(arrival_date, REPORT_DATE), lit(0)).alias("delay")
    totals = rollup_cases_by_level(reports, delay).filter(is_in_range)
    daily = _with_reporting_completeness(
        totals, as_of_date, get_task_count(reports.sparkSession, area_days)
    )
    adjusted = _with_visibility(daily.filter(is_in_range))
    return _compute_posterior(
        adjusted, serial_interval_pmf(interval_mean, interval_deviation)
    )


def _with_reporting_completeness(
    totals: DataFrame, as_of_date: Column, num_partitions: int
) -> DataFrame:
    """Fill each area's days up to ``as_of_date`` and add the estimated share of reports received.

    Delays are right-truncated: each is observable only for days at least that old. The share is thus
    a product over all longer delays, each estimated from its risk set (Lagakos et al., 1988).
    Delay counts are stored at ``as_of_date - delay``, so only one series per area is needed.
    """
    projections = [
        {REPORT_DATE: REPORT_DATE, "cases": "cases", "rows": "rows", "delayed": 0},
        {
            REPORT_DATE: "date_sub(today, delay)",
            "cases": 0,
            "rows": 0,
            "delayed": "rows",
        },
    ]
    count_columns = ["cases", "rows", "delayed"]
    stacked = stack(totals.withColumn("today", as_of_date), AREA_KEYS, projections)
    # All later windows reuse this shuffle. Its size understates the wide, gap-filled series they
    # sort, so set the partition count explicitly instead of letting Spark choose it.
    series = (
        stacked.groupBy(*AREA_KEYS, REPORT_DATE)
        .agg(*sum_count_columns(count_columns))
        .repartition(num_partitions, *AREA_KEYS)
    )
    daily = fill_missing_days(series, AREA_KEYS, REPORT_DATE, count_columns, as_of_date)
    area_window = Window.partitionBy(*AREA_KEYS).orderBy(REPORT_DATE)
    risk_set_size = F.sum(col("rows") - col("delayed")).over(area_window) + col(
        "delayed"
    )
    log_completeness = F.sum("log_share").over(
        area_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return daily.withColumn(
        "log_share", log1p(-col("delayed") / (risk_set_size + 1))
    ).withColumn("arrived_share", exp(coalesce(log_completeness, lit(0.0))))


def _with_visibility(daily: DataFrame) -> DataFrame:
    """Add ``visibility`` and ``adjusted_cases``, forward-filling gaps with the last trailing mean."""
    area_window = Window.partitionBy(*AREA_KEYS).orderBy(REPORT_DATE)
    centred_week = area_window.rowsBetween(-(DAYS_PER_WEEK // 2), DAYS_PER_WEEK // 2)
    is_reported = col("rows") > 0
    delay_adjusted = daily.withColumn("full", col("cases") / col("arrived_share"))
    week_columns = {
        "week_mean": avg("full").over(centred_week),
        "is_usable": is_reported & (count("*").over(centred_week) == DAYS_PER_WEEK),
        "weekday": weekday(REPORT_DATE),
    }
    observed, expected = (
        F.sum(when(col("is_usable"), col(name)).otherwise(0.0)).over(
            Window.partitionBy(*AREA_KEYS, "weekday")
        )
        for name in ("full", "week_mean")
    )
    adjusted = col("full") / col("weekday_effect")
    trailing_mean = when(
        is_reported, avg(adjusted).over(area_window.rowsBetween(1 - DAYS_PER_WEEK, 0))
    )
    visibility = col("weekday_effect") * col("arrived_share") * is_reported.cast("int")
    return (
        dampen_outliers(
            delay_adjusted,
            area_window.rowsBetween(-2 * DAYS_PER_WEEK, 2 * DAYS_PER_WEEK),
            full="full",
        )
        .withColumn("full", when(is_reported, greatest("full", lit(0.0))))
        .withColumns(week_columns)
        .withColumn(
            "weekday_effect",
            (observed + _WEEKDAY_SMOOTHING) / (expected + _WEEKDAY_SMOOTHING),
        )
        .withColumns({"visibility": visibility, "level": trailing_mean})
        .withColumn(
            "adjusted_cases", coalesce(adjusted, last("level", True).over(area_window))
        )
    )


def _compute_posterior(daily: DataFrame, interval_pmf: list[float]) -> DataFrame:
    area_window = Window.partitionBy(*AREA_KEYS).orderBy(REPORT_DATE)
    trailing_week = area_window.rowsBetween(1 - DAYS_PER_WEEK, 0)
    lagged_cases = collect_list("adjusted_cases").over(
        area_window.rowsBetween(-len(interval_pmf), -1)
    )
    terms = zip_with(
        reverse("earlier"), lit(interval_pmf), lambda n, p: zeroifnull(n) * p
    )
    infection_pressure = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
    # In an area's first days only part of the infection pressure is known, so scale cases to match.
    known_share = get(lit([0.0, *accumulate(interval_pmf)]), size("earlier"))
    effective_cases = col("adjusted_cases") * col("visibility") * known_share
    pearson_term = safe_ratio(col("counted") ** 2, col("expected"))
    weekly = (
        daily.withColumn("earlier", lagged_cases)
        .withColumn("expected", infection_pressure * col("visibility"))
        # Cases with no prior infection pressure are treated as imported and excluded.
        .withColumn(
            "counted", when(col("expected") > 0, effective_cases).otherwise(0.0)
        )
        .withColumns(
            {
                "week_cases": F.sum("counted").over(trailing_week),
                "week_expected": F.sum("expected").over(trailing_week),
                "week_squares": F.sum(pearson_term).over(trailing_week),
                "week_days": count_if(col("expected") > 0).over(trailing_week),
            }
        )
    )
    cases = col("week_cases")
    expected = col("week_expected")
    pearson_chi2 = safe_ratio(col("week_squares") * expected, cases) - cases
    dispersion = greatest(safe_ratio(pearson_chi2, col("week_days") - 1), lit(1.0))
    posterior_params = {
        "shape": cases / dispersion + _PRIOR_SHAPE,
        "rate": expected / dispersion + _PRIOR_RATE,
    }
    return weekly.withColumns(posterior_params).select(
        *AREA_KEYS,
        REPORT_DATE,
        "cases",
        "adjusted_cases",
        (col("shape") / col("rate")).alias("r"),
        _gamma_quantile(-_Z_95).alias("r_low"),
        _gamma_quantile(_Z_95).alias("r_high"),
    )


def _gamma_quantile(z: float) -> Column:
    """Approximate a gamma quantile with Wilson-Hilferty, accurate here because shape >= 1."""
    shape = col("shape")
    return shape / col("rate") * (1 - 1 / (9 * shape) + z / (3 * sqrt(shape))) ** 3
