"""Analytical queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.analytics import (
    allocation,
    curves,
    geography,
    incidence,
    outcomes,
    rankings,
    rollups,
)
from starmart.sources.files import read_table, read_tables

_REGISTER_INPUT_TABLES = ("case_reports", "district_register")
_SPATIAL_INPUT_TABLES = (*_REGISTER_INPUT_TABLES, "district_borders")


def allocate_unassigned_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly district cases after allocating the cases reported without a district."""
    return allocation.allocate_unassigned(read_table(spark, folder, "case_reports"))


def star_status_report(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly district totals with names from all three dimensions."""
    return rollups.compute_yearly_totals_with_names(
        read_table(spark, folder, "case_reports")
    )


def all_grain_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Totals for every area level and time grain in one table."""
    return rollups.rollup_all_grains(read_table(spark, folder, "case_reports"))


def monthly_case_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly district totals per status, pivoted by outcome."""
    return rollups.pivot_status_outcomes(read_table(spark, folder, "case_reports"))


def cumulative_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Running and year-to-date totals per district and case type."""
    return curves.compute_running_totals(read_table(spark, folder, "case_reports"))


def seven_day_average(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-filled daily cases and deaths per district, with seven-day moving averages."""
    return curves.compute_weekly_averages(read_table(spark, folder, "case_reports"))


def monthly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month and year-over-year comparison of monthly province totals."""
    return curves.compare_monthly_totals(read_table(spark, folder, "case_reports"))


def count_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a district's new cases far exceed its trailing median."""
    return curves.detect_spikes(read_table(spark, folder, "case_reports"))


def top_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Top five districts by count per province, month and case type."""
    return rankings.rank_top_districts(read_table(spark, folder, "case_reports"))


def district_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """First-case, peak and half-of-total dates per district and case type."""
    return rankings.find_case_milestones(read_table(spark, folder, "case_reports"))


def fatality_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Ratio of deaths to closed cases, per district and nationwide."""
    return outcomes.compute_fatality_ratio(read_table(spark, folder, "case_reports"))


def people_in_isolation(spark: SparkSession, folder: str) -> DataFrame:
    """Number of people in isolation or quarantine per district, status and day."""
    return outcomes.compute_active_isolations(read_table(spark, folder, "case_reports"))


def death_lag_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation between cases and later deaths per province, at lags of up to four weeks."""
    return outcomes.compute_death_lag_correlations(
        read_table(spark, folder, "case_reports")
    )


def weekly_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly new cases per 100,000 inhabitants for every registered district."""
    return incidence.compute_weekly_incidence(
        *read_tables(spark, folder, *_REGISTER_INPUT_TABLES)
    )


def outbreak_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of two or more consecutive high-incidence weeks per district."""
    return incidence.find_outbreak_episodes(
        *read_tables(spark, folder, *_REGISTER_INPUT_TABLES)
    )


def merged_district_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly district totals restated for current district boundaries."""
    return geography.restate_totals_after_mergers(
        *read_tables(spark, folder, *_REGISTER_INPUT_TABLES)
    )


def neighbour_incidence(spark: SparkSession, folder: str) -> DataFrame:
    """Each district's monthly incidence compared with that of its neighbours."""
    return geography.compute_neighbour_incidence(
        *read_tables(spark, folder, *_SPATIAL_INPUT_TABLES)
    )


def outbreak_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each month's high-incidence districts, grouped into contiguous regions."""
    return geography.find_outbreak_regions(
        *read_tables(spark, folder, *_SPATIAL_INPUT_TABLES)
    )


def hotspot_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Hop distance from each district to the nearest high-incidence district."""
    return geography.compute_hotspot_hops(
        *read_tables(spark, folder, *_SPATIAL_INPUT_TABLES)
    )
