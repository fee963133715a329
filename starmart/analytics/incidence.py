"""Weekly incidence rates. Weeks start on Monday and are identified by their start date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_sub,
    explode,
    max_by,
    struct,
    unix_date,
)

from starmart.cases import DISTRICT
from starmart.functions.counts import incidence, meets_incidence_threshold
from starmart.functions.dates import DAYS_PER_WEEK, date_range, week_start
from starmart.plans.reports import (
    REPORT_DATE,
    filter_valid_reports,
    sum_new_cases,
    get_populated_districts,
)
from starmart.session import checkpoint, ensure_parallelism

# Minimum weekly cases per 100,000 inhabitants for a week to count as high-incidence.
WEEKLY_INCIDENCE_THRESHOLD = 100


def aggregate_weekly_cases(reports: DataFrame) -> DataFrame:
    """Count rows and new cases per district and reported week."""
    return (
        filter_valid_reports(reports, DISTRICT)
        .groupBy("district_id", week_start(REPORT_DATE).alias("week_start"))
        .agg(count("*").alias("row_count"), sum_new_cases())
    )


def compute_weekly_incidence(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Compute weekly cases per 100,000 for every registered district, zero-filling missing weeks."""
    districts = register.select(DISTRICT.key(), "population")
    weekly = checkpoint(
        aggregate_weekly_cases(reports).join(
            districts.select("district_id"), "district_id"
        )
    )
    weeks = weekly.agg(
        date_range(F.min("week_start"), F.max("week_start"), DAYS_PER_WEEK)
    ).scalar()
    return (
        ensure_parallelism(districts)
        .withColumn("week_start", explode(weeks))
        .join(weekly, ["district_id", "week_start"], "left")
        .fillna(0, ["row_count", "cases"])
        .withColumn("per_100k", incidence(col("cases"), col("population")))
        .drop("population")
    )


def find_outbreak_episodes(
    reports: DataFrame,
    register: DataFrame,
    threshold: int = WEEKLY_INCIDENCE_THRESHOLD,
    min_weeks: int = 2,
) -> DataFrame:
    """Find each district's runs of consecutive weeks at or above the threshold, with their peaks."""
    # Gaps and islands: subtracting row_number weeks from the week start gives one key per run.
    row_number = F.row_number().over(
        Window.partitionBy("district_id").orderBy("week_start")
    )
    earliest_peak_key = struct("cases", -unix_date("week_start"))
    return (
        aggregate_weekly_cases(reports)
        .join(get_populated_districts(register), "district_id")
        .filter(meets_incidence_threshold(col("cases"), col("population"), threshold))
        .withColumn("run", date_sub("week_start", row_number * DAYS_PER_WEEK))
        .groupBy("district_id", "run")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            count("*").cast("int").alias("weeks"),
            F.sum("cases").alias("cases"),
            max_by("week_start", earliest_peak_key).alias("peak_week"),
            F.max("cases").alias("peak_cases"),
        )
        .filter(col("weeks") >= min_weeks)
        .drop("run")
    )
