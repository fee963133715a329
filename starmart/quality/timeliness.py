"""Timeliness checks: reporting gaps and arrival delays."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    isnull,
    lead,
    when,
)

from starmart.cases import DISTRICT, PROVINCE
from starmart.functions.counts import sum_counts
from starmart.functions.dates import month_label
from starmart.plans.reports import REPORT_DATE, filter_valid_reports, first_deliveries
from starmart.session import checkpoint


def find_reporting_gaps(reports: DataFrame, min_days: int = 7) -> DataFrame:
    """Find each district's gaps of at least ``min_days`` consecutive days without a report.

    A gap that extends to the latest date reported by any district is flagged ``still_open``.
    """
    next_date = lead(REPORT_DATE).over(
        Window.partitionBy("district_id").orderBy(REPORT_DATE)
    )
    still_open = isnull("following")
    # These rows include each district's last report date, so they also give the global maximum.
    gap_candidates = checkpoint(
        filter_valid_reports(reports, DISTRICT)
        .select("district_id", REPORT_DATE)
        .distinct()
        .withColumn("following", next_date)
        .filter(still_open | (datediff("following", REPORT_DATE) > min_days))
    )
    max_date = gap_candidates.agg(F.max(REPORT_DATE)).scalar()
    gaps = gap_candidates.withColumn(
        "gap_end", coalesce(date_sub("following", 1), max_date)
    ).select(
        "district_id",
        date_add(REPORT_DATE, 1).alias("gap_start"),
        "gap_end",
        datediff("gap_end", REPORT_DATE).alias("silent_days"),
        still_open.alias("still_open"),
    )
    return gaps.filter(col("silent_days") >= min_days)


def summarize_delays(reports: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Summarize the delay in days from report date to first arrival, per province and month.

    Percentiles are exact, computed from a delay histogram whose size is bounded by the date range.
    """
    group_keys = ["province_id", "month"]
    delay = datediff(col("received_at").cast("date"), REPORT_DATE)
    group_window = Window.partitionBy(*group_keys)
    histogram = (
        filter_valid_reports(first_deliveries(reports), PROVINCE)
        .groupBy(
            "province_id", month_label(REPORT_DATE).alias("month"), delay.alias("delay")
        )
        .count()
        .withColumn("reached", F.sum("count").over(group_window.orderBy("delay")))
        .withColumn("size", F.sum("count").over(group_window))
    )
    late_count = sum_counts("count", where=col("delay") > late_after_days)
    return histogram.groupBy(*group_keys).agg(
        F.sum("count").alias("reports"),
        _percentile(50).alias("median_days"),
        _percentile(95).alias("p95_days"),
        F.max("delay").alias("max_days"),
        (late_count / F.sum("count")).alias("late_share"),
    )


def _percentile(percent: int) -> Column:
    return F.min(when(col("reached") * 100 >= col("size") * percent, col("delay")))
