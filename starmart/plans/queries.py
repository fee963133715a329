"""Warehouse tables and load jobs, exposed as queries over a folder of Parquet tables.

Each job writes to a new namespace in the shared folder and returns the data it wrote.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, map_filter, map_keys

from starmart.cases import CASE_STAR, DATE, DISTRICT, LOAD_COLUMNS, PROVINCE
from starmart.operators.aggregate import drop_null_rows
from starmart.operators.columns import select_columns
from starmart.plans import feeds
from starmart.plans.dimensions import build_area_dimension, build_case_dimension
from starmart.plans.export import export_sorted
from starmart.plans.facts import build_fact
from starmart.plans.ingest import EXTRA_FIELDS, get_extra_field, ingest
from starmart.plans.releases import VersionedWarehouse
from starmart.plans.reports import received_before
from starmart.session import checkpoint
from starmart.sources.catalog import create_scratch_namespace
from starmart.sources.database import open_configured_schema
from starmart.sources.files import ParquetFolder, read_table
from starmart.spec import DAILY, MONTHLY, YEARLY, AreaLevel, TimeGrain


def ingest_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the raw documents into a lake table and return its load columns and notes."""
    lake = create_scratch_namespace(spark, "lake")
    ingest(read_table(spark, folder, "report_files"), lake, "cases")
    return lake.read("cases").select(*LOAD_COLUMNS, get_extra_field("note"))


def ingest_typed_extras(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest with the IDs, verified flag and note as typed columns, and list the untyped fields."""
    extras = {
        "report_id": "bigint",
        "clinic_id": "bigint",
        "verified": "boolean",
        "note": "string",
    }
    lake = create_scratch_namespace(spark, "lake")
    ingest(read_table(spark, folder, "report_files"), lake, "cases", extras)
    untyped_fields = map_keys(
        map_filter(EXTRA_FIELDS, lambda _, value: value.isNotNull())
    )
    return lake.read("cases").select(
        "file_id",
        DATE,
        DISTRICT.code,
        *extras,
        array_join(untyped_fields, ",").alias("untyped_fields")
    )


def lake_database_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lake to a relational database and read it back."""
    database = open_configured_schema(spark, "lake")
    reports = read_table(spark, folder, "case_reports")
    database.replace_lake("cases", select_columns(reports, LOAD_COLUMNS))
    return database.read("cases")


def dim_province(spark: SparkSession, folder: str) -> DataFrame:
    """Build the province dimension: one row per distinct province code and name."""
    return build_area_dimension(read_table(spark, folder, "case_reports"), PROVINCE)


def dim_district(spark: SparkSession, folder: str) -> DataFrame:
    """Build the district dimension: one row per distinct district code, province code and district name."""
    return build_area_dimension(read_table(spark, folder, "case_reports"), DISTRICT)


def dim_case(spark: SparkSession, folder: str) -> DataFrame:
    """Build the case dimension: one row per measure, with a surrogate key."""
    return build_case_dimension(read_table(spark, folder, "case_reports"))


def fact_province_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals by day, province and case type, with surrogate keys."""
    return _load_and_build_fact(spark, folder, PROVINCE, DAILY)


def fact_province_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals by month, province and case type, with surrogate keys."""
    return _load_and_build_fact(spark, folder, PROVINCE, MONTHLY)


def fact_province_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals by year, province and case type, with surrogate keys."""
    return _load_and_build_fact(spark, folder, PROVINCE, YEARLY)


def fact_district_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals by day, district and case type, with surrogate keys."""
    return _load_and_build_fact(spark, folder, DISTRICT, DAILY)


def fact_district_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals by month, district and case type, with surrogate keys."""
    return _load_and_build_fact(spark, folder, DISTRICT, MONTHLY)


def fact_district_yearly(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals by year, district and case type, with surrogate keys."""
    return _load_and_build_fact(spark, folder, DISTRICT, YEARLY)


def sorted_lake_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the lake sorted by date and area with consecutive row numbers, and read it back."""
    exports = create_scratch_namespace(spark, "exports")
    export_sorted(read_table(spark, folder, "case_reports"), exports, "cases")
    return exports.read("cases")


def _load_and_build_fact(
    spark: SparkSession, folder: str, level: AreaLevel, grain: TimeGrain
) -> DataFrame:
    return build_fact(
        drop_null_rows(read_table(spark, folder, "case_reports"), DATE), level, grain
    )
