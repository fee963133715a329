"""Nowcasts of final weekly totals, made at the end of each week before late reports arrive."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, date_add, lit, when, zeroifnull

from starmart.cases import NEW_CASES, PROVINCE
from starmart.functions.counts import safe_ratio, sum_counts
from starmart.functions.dates import DAYS_PER_WEEK, week_start
from starmart.models.fitting import TEST_START_DATE, robust_sum, dampen_outliers
from starmart.plans.reports import REPORT_DATE, filter_valid_reports, received_before
from starmart.session import checkpoint

# A week is used for training only if its late reports have had this long to arrive.
_SETTLING_TIME = timedelta(weeks=4)
# Weight of the national late-report ratio as a prior, in equivalent reports from the province.
_NATIONAL_WEIGHT = 50


def nowcast_weeks(reports: DataFrame, test_from: date = TEST_START_DATE) -> DataFrame:
    """Estimate each province's final weekly cases from the reports received by Sunday night.

    Reporting delays vary by province, so each one's ratio of late to on-time reports is estimated
    from rows received before ``test_from`` and shrunk towards the national ratio. Outstanding
    reports are assumed to be the same size as those already received, excluding backlogs.
    """
    is_on_time = col("received_at").cast("date") < date_add(
        week_start(REPORT_DATE), DAYS_PER_WEEK
    )
    weekly = checkpoint(
        filter_valid_reports(reports, PROVINCE)
        .groupBy("province_id", week_start(REPORT_DATE).alias("week_start"))
        .agg(
            sum_counts(NEW_CASES, where=is_on_time).alias("known"),
            sum_counts(NEW_CASES).alias("final_total"),
            robust_sum(when(is_on_time, col(NEW_CASES))).alias("known_level"),
            count_if(is_on_time).alias("prompt_rows"),
            count_if(~is_on_time & received_before(test_from)).alias("late_rows_seen"),
        )
    )
    is_settled = date_add("week_start", DAYS_PER_WEEK) <= lit(
        test_from - _SETTLING_TIME
    )
    late_count = F.sum(col("late_rows_seen") * is_settled.cast("int"))
    on_time_count = F.sum(col("prompt_rows") * is_settled.cast("int"))
    national_ratio = weekly.agg(
        zeroifnull(safe_ratio(late_count, on_time_count))
    ).scalar()
    province_window = Window.partitionBy("province_id")
    late_ratio = safe_ratio(
        col("late") + national_ratio * _NATIONAL_WEIGHT,
        col("prompt") + _NATIONAL_WEIGHT,
    )
    estimate = col("known") + col("known_level") * late_ratio
    return (
        dampen_outliers(
            weekly,
            province_window.orderBy("week_start").rowsBetween(-4, 0),
            known_level="known_level",
        )
        .withColumns(
            {
                "late": late_count.over(province_window),
                "prompt": on_time_count.over(province_window),
            }
        )
        .filter((col("week_start") >= lit(test_from)) & (col("prompt_rows") > 0))
        .select(
            "province_id",
            "week_start",
            "known",
            "final_total",
            estimate.alias("estimate"),
        )
    )
