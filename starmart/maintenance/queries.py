"""Maintenance jobs exposed as queries over a folder of Parquet tables.

Each incremental job runs twice in a fresh namespace: first on the data received before ``cutoff``,
then with all data available. The query returns the final stored state.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, when, zeroifnull

from starmart.cases import DISTRICT, MEASURES, PROVINCE
from starmart.functions.counts import sum_counts
from starmart.maintenance import compaction, history, revisions
from starmart.maintenance.backfill import refresh_months
from starmart.maintenance.fact_merge import IncrementalFact
from starmart.maintenance.file_ledger import ingest_new_files, get_ledger_table
from starmart.plans.reports import received_before
from starmart.session import checkpoint
from starmart.sources.catalog import create_scratch_namespace
from starmart.sources.files import read_table, read_tables
from starmart.spec import DAILY, MONTHLY


def incremental_file_ingest(
    spark: SparkSession, folder: str, cutoff: date = date(2022, 1, 1)
) -> DataFrame:
    """Ingest the landed files into a lake in two runs and return the file ledger."""
    report_files = read_table(spark, folder, "report_files")
    lake = create_scratch_namespace(spark, "lake")
    initial_files = report_files.filter(received_before(cutoff, "fetched_at"))
    ingest_new_files(initial_files, lake, "cases", run_no=1)
    ingest_new_files(report_files, lake, "cases", run_no=2)
    return (
        get_ledger_table(lake, "cases")
        .read()
        .select("file_id", "run_no", "outcome", "lake_rows")
    )


def incremental_fact_merge(
    spark: SparkSession, folder: str, cutoff: date = date(2022, 2, 1)
) -> DataFrame:
    """Load the monthly district fact, merge later reports, and label each row's merge outcome."""
    reports = read_table(spark, folder, "case_reports")
    fact = IncrementalFact(create_scratch_namespace(spark, "star"), DISTRICT, MONTHLY)
    fact.merge(reports.filter(received_before(cutoff)), batch_id=1)
    fact.merge(reports.filter(~received_before(cutoff)), batch_id=2)
    outcome = (
        when(col("inserted_in") == 2, "inserted")
        .when(col("changed_in") == 2, "updated")
        .otherwise("kept")
    )
    return fact.read().withColumn("outcome", outcome).drop("inserted_in", "changed_in")


def late_month_backfill(
    spark: SparkSession, folder: str, cutoff: date = date(2022, 2, 28)
) -> DataFrame:
    """Load the daily province fact, then backfill the month partitions that have late reports."""
    reports = read_table(spark, folder, "case_reports")
    star = create_scratch_namespace(spark, "star")
    table = PROVINCE.fact(DAILY)
    refresh_months(reports.filter(received_before(cutoff)), star, table, load_no=1)
    refresh_months(reports, star, table, load_no=2, since=cutoff)
    return star.read(table).select(
        "province_id", "case_id", "date", "month", "total", "load_no"
    )


def compact_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lake as daily files, compact closed months, and return per-month statistics."""
    lake = create_scratch_namespace(spark, "lake")
    month = col(compaction.MONTH_COLUMN)
    compaction.append_days(read_table(spark, folder, "case_reports"), lake, "cases")
    stats_before = checkpoint(compaction.get_monthly_file_stats(lake, "cases"))
    compaction.compact_months(lake, "cases")
    stats_after = compaction.get_monthly_file_stats(lake, "cases").select(
        month, col("files").alias("files_after"), col("rows").alias("row_count")
    )
    metrics = [
        count_distinct("report_id").alias("reports"),
        sum_counts(sum(map(zeroifnull, MEASURES))).alias("total_sum"),
    ]
    is_closed = month < stats_before.agg(F.max(month)).scalar()
    return (
        stats_before.select(
            month, is_closed.alias("compacted"), col("files").alias("files_before")
        )
        .join(stats_after, compaction.MONTH_COLUMN)
        .join(lake.read("cases").groupBy(month).agg(*metrics), compaction.MONTH_COLUMN)
    )


def apply_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Load each report's latest delivery, apply the revisions, and return the current reports."""
    reports, revision_log = read_tables(
        spark, folder, "case_reports", "report_revisions"
    )
    current = revisions.CurrentReports(create_scratch_namespace(spark, "lake"))
    current.load(reports)
    current.apply(revision_log)
    return current.read()


def revision_fact_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly district totals that revisions add, remove or change."""
    return revisions.compute_fact_changes(
        *read_tables(spark, folder, "case_reports", "report_revisions")
    )


def dim_district_current(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per district code, with its latest name and province."""
    return history.get_current_districts(read_table(spark, folder, "case_reports"))


def dim_district_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each district's name and province history with validity ranges (SCD Type 2)."""
    return history.build_district_versions(read_table(spark, folder, "case_reports"))


def fact_by_district_version(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly district totals by the name and province in effect on each day."""
    return history.compute_totals_by_version(read_table(spark, folder, "case_reports"))


def fact_vintages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the point-in-time history of each monthly province total, as of any past day."""
    return history.compute_total_vintages(read_table(spark, folder, "case_reports"))
