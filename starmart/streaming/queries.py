"""Query wrappers that run the streaming jobs over a folder of Parquet tables.

Each query replays its source tables as several micro-batches into a fresh namespace and returns
the job's final output table.
"""

from pyspark.sql import DataFrame, SparkSession

from starmart.cases import DATE, DISTRICT, LOAD_COLUMNS, MEASURES, NEW_CASES, PROVINCE
from starmart.session import scratch_path
from starmart.sources.catalog import create_scratch_namespace
from starmart.sources.files import FILE_COLUMNS, read_table, table_path
from starmart.streaming.job import StreamJob
from starmart.streaming.monitoring import alert_job, bulletin_job, silence_job
from starmart.streaming.replay import replay
from starmart.streaming.revisions import revised_totals_job
from starmart.streaming.warehouse import (
    dimension_job,
    fact_job,
    landing_job,
    latest_delivery_job,
)


def stream_files_to_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest documents into the lake and return the incrementally updated monthly province totals."""
    documents = _replay_table(spark, folder, "report_files", *FILE_COLUMNS, "body")
    return _run_to_completion(
        landing_job(documents, create_scratch_namespace(spark), "cases")
    )


def stream_fact_district_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily district totals, updating past days with late-arriving rows."""
    reports = _replay_table(
        spark, folder, "case_reports", DATE, DISTRICT.code, *MEASURES
    )
    return _run_to_completion(fact_job(reports, create_scratch_namespace(spark)))


def stream_dim_district(spark: SparkSession, folder: str) -> DataFrame:
    """Return the district dimension with first-seen and last-seen timestamps for each member."""
    reports = _replay_table(
        spark, folder, "case_reports", *DISTRICT.dimension_columns, "received_at"
    )
    return _run_to_completion(dimension_job(reports, create_scratch_namespace(spark)))


def stream_latest_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest delivery of each report, dropping duplicate and superseded deliveries."""
    reports = _replay_table(
        spark, folder, "case_reports", "report_id", *LOAD_COLUMNS, "received_at"
    )
    return _run_to_completion(
        latest_delivery_job(reports, create_scratch_namespace(spark))
    )


def stream_revised_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly province totals with all report revisions applied."""
    report_columns = ("report_id", DATE, PROVINCE.code, *MEASURES)
    reports = _replay_table(
        spark, folder, "case_reports", *report_columns, "received_at"
    )
    revisions = _replay_table(
        spark,
        folder,
        "report_revisions",
        *report_columns,
        "revision_id",
        "revised_at",
        "withdrawn"
    )
    return _run_to_completion(
        revised_totals_job(reports, revisions, create_scratch_namespace(spark))
    )


def stream_timely_weekly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly province bulletins, split into on-time and late rows."""
    reports = _replay_table(spark, folder, "case_reports", "*")
    return _run_to_completion(bulletin_job(reports, create_scratch_namespace(spark)))


def stream_incidence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the seven-day windows in which a district reached 200 cases per 100,000 inhabitants."""
    reports = _replay_table(
        spark, folder, "case_reports", DATE, DISTRICT.code, NEW_CASES
    )
    register = read_table(spark, folder, "district_register")
    return _run_to_completion(
        alert_job(reports, register, create_scratch_namespace(spark))
    )


def stream_silent_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each district's reporting gaps longer than one week."""
    reports = _replay_table(spark, folder, "case_reports", DISTRICT.code, "received_at")
    return _run_to_completion(silence_job(reports, create_scratch_namespace(spark)))


def _replay_table(
    spark: SparkSession, folder: str, table: str, *columns: str
) -> DataFrame:
    return replay(spark, table_path(folder, table), columns)


def _run_to_completion(job: StreamJob) -> DataFrame:
    return job.catch_up(scratch_path(job.rows.sparkSession, "progress"))
