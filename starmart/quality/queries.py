"""Data quality checks, exposed as queries over a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starmart.cases import COUNT_COLUMNS, LOAD_COLUMNS
from starmart.plans.reports import REPORT_DATE
from starmart.quality import (
    cleaning,
    files,
    profiles,
    rules,
    sampling,
    timeliness,
    totals,
)
from starmart.quality.recovery import impute_districts
from starmart.quality.warehouse import audit_rows
from starmart.sources.catalog import create_scratch_namespace
from starmart.sources.files import read_table, read_tables


def warehouse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each warehouse and table in a dump for errors caused by interrupted loads or manual edits."""
    return audit_rows(read_table(spark, folder, "warehouse_rows"))


def json_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw file's verdict and its total, invalid and null-date record counts."""
    return files.audit_files(read_table(spark, folder, "report_files"))


def json_field_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the record fields in the raw files by case-sensitive name and JSON type."""
    return files.build_field_inventory(read_table(spark, folder, "report_files"))


def lake_rule_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count the lake rows that violate each rule, per province."""
    register = read_table(spark, folder, "district_register")
    return rules.count_rule_violations(
        read_table(spark, folder, "case_reports"), register
    )


def lake_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the null count, distinct count, min, max and mode of each load column."""
    return profiles.profile_columns(
        read_table(spark, folder, "case_reports"), LOAD_COLUMNS
    )


def repeated_report_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much resent and duplicate reports contribute to each monthly province total."""
    return totals.measure_duplicate_impact(read_table(spark, folder, "case_reports"))


def province_district_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly province totals against district totals and report the unexplained difference."""
    return totals.reconcile_levels(read_table(spark, folder, "case_reports"))


def clean_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean and quarantine tables, and return the reports from both with their verdicts."""
    store = create_scratch_namespace(spark, "clean")
    cleaning.write_clean_lake(
        read_table(spark, folder, "case_reports"), store, "reports"
    )
    columns = [
        "report_id",
        "verdict",
        REPORT_DATE,
        "province_id",
        "district_id",
        *COUNT_COLUMNS,
    ]
    clean_df = store.read("reports").withColumn("verdict", lit("ok"))
    return clean_df.select(*columns).union(
        store.read("reports_rejected").select(*columns)
    )


def recover_district_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Impute the district of each report without a registered code, using its raw code or its clinic."""
    return impute_districts(
        *read_tables(spark, folder, "case_reports", "district_register")
    )


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of a week or more in each district's reports."""
    return timeliness.find_reporting_gaps(read_table(spark, folder, "case_reports"))


def reporting_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize report arrival delays by province and month."""
    return timeliness.summarize_delays(read_table(spark, folder, "case_reports"))


def approx_distinct_clinics(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct clinics and reports per province and period."""
    return profiles.estimate_distinct_counts(read_table(spark, folder, "case_reports"))


def approx_count_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of the reported counts per province and case type."""
    return profiles.estimate_measure_quantiles(
        read_table(spark, folder, "case_reports")
    )


def audit_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Sample five reports per district and year. The result is deterministic for a given seed."""
    return sampling.stratified_sample(read_table(spark, folder, "case_reports"), seed)
