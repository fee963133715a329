"""Models exposed as queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.models import (
    clustering,
    growth,
    imputation,
    nowcast,
    reproduction,
    waves,
    weekly,
)
from starmart.sources.files import read_table, read_tables


def growth_rate_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an exponential trend to daily new cases for each district and month."""
    return growth.fit_monthly_trends(read_table(spark, folder, "case_reports"))


def forecast_weekly_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Return each district's actual weekly cases with their one-week-ahead forecast."""
    return weekly.forecast_cases(read_table(spark, folder, "case_reports"))


def surge_warning(spark: SparkSession, folder: str) -> DataFrame:
    """Return the probability that a district crosses the outbreak threshold, with the outcome."""
    return weekly.predict_surge_probability(
        *read_tables(spark, folder, "case_reports", "district_register")
    )


def nowcast_late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return each weekly province total as known at week end, with its nowcast and final value."""
    return nowcast.nowcast_weeks(read_table(spark, folder, "case_reports"))


def curve_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group districts into six clusters with similarly shaped epidemic curves."""
    return clustering.cluster_curves(read_table(spark, folder, "case_reports"))


def impute_missing_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate missing and held-out new-case counts, with actual values for the held-out ones."""
    return imputation.impute_new_cases(read_table(spark, folder, "case_reports"))


def wave_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the onset, peak and end of each province's and district's epidemic waves."""
    return waves.find_waves(read_table(spark, folder, "case_reports"))


def reproduction_number(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each province's and district's daily reproduction number, with a 95% interval."""
    return reproduction.estimate_reproduction(read_table(spark, folder, "case_reports"))
