"""Individual load steps exposed as queries, so each can be inspected or benchmarked in isolation."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    expr,
    inline,
    lit,
    posexplode_outer,
    when,
)

from starmart.cases import CASE_STAR, DATE, DISTRICT, LOAD_COLUMNS, MEASURES, PROVINCE
from starmart.functions import text
from starmart.operators import aggregate, columns
from starmart.operators.numbering import add_row_numbers, range_partition_and_sort
from starmart.operators.reshape import stack
from starmart.plans import warehouse
from starmart.plans.contents import table_columns
from starmart.plans.dimensions import (
    select_area_columns,
    build_case_dimension,
    join_case_dimension,
)
from starmart.plans.export import EXPORT_COLUMNS, EXPORT_ORDER
from starmart.plans.facts import build_fact
from starmart.plans.ingest import field_lookup_sql, explode_records
from starmart.plans.reports import latest_deliveries, received_before
from starmart.session import run_concurrently, ensure_parallelism
from starmart.sources.catalog import Namespace, create_scratch_namespace
from starmart.sources.envelopes import (
    MALFORMED,
    MARKER_COLUMN,
    NO_CONTENT,
    parse_envelopes,
    record_entries,
    written_text,
)
from starmart.sources.files import ParquetFolder, read_table
from starmart.spec import DAILY, MONTHLY, YEARLY

_PREVIOUS_LOAD_CUTOFF = date(2021, 10, 1)
_REPORT_KEYS = ["report_id", DATE, PROVINCE.code, DISTRICT.code]


def json_envelope_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per record field with its raw value, plus one per malformed or no-content document."""
    envelopes = parse_envelopes(
        ensure_parallelism(read_table(spark, folder, "report_files"))
    )
    file_cols = ["file_id", "verdict"]
    records = envelopes.select(
        *file_cols,
        MARKER_COLUMN,
        posexplode_outer("records").alias("record_no", "record")
    )
    null_entries = array(lit(None).cast("struct<key string, value string>"))
    is_invalid = col("verdict").isin(MALFORMED, NO_CONTENT)
    entries = when(is_invalid, null_entries).otherwise(record_entries(col("record")))
    fields = records.select("*", inline(entries).alias("field_name", "value"))
    return fields.withColumn("value", written_text(col("value"))).drop(
        MARKER_COLUMN, "record"
    )


def lowercase_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records of accepted documents as string columns with lowercase names."""
    records = explode_records(
        ensure_parallelism(read_table(spark, folder, "report_files"))
    )
    values = [
        expr(field_lookup_sql(text.literal(name))).alias(name) for name in LOAD_COLUMNS
    ]
    return aggregate.drop_null_rows(records, "record_no").select(
        "file_id", "record_no", *values
    )


def lake_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a previously loaded lake table in the catalog with all reports, and read it back."""
    lake = create_scratch_namespace(spark, "lake")
    for reports in _read_previous_and_current(spark, folder):
        lake.replace_lake("cases", reports)
    return lake.read("cases")


def lake_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the full lake table by name and lowercase its column names."""
    return columns.lowercase_columns(ParquetFolder(spark, folder).read("case_reports"))


def warehouse_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite a previously loaded monthly district fact table with current data, and read it back."""
    namespace = create_scratch_namespace(spark, "star")
    table = DISTRICT.fact(MONTHLY)
    for reports in _read_previous_and_current(spark, folder):
        namespace.replace(
            table,
            build_fact(aggregate.drop_null_rows(reports, DATE), DISTRICT, MONTHLY),
        )
    return namespace.read(table)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the 16 lake columns used by the load."""
    return columns.select_columns(lake_scan(spark, folder), LOAD_COLUMNS)


def rename_positional(spark: SparkSession, folder: str) -> DataFrame:
    """Select the district columns and rename them to match the district dimension."""
    return select_area_columns(lake_scan(spark, folder), DISTRICT)


def rename_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Select the load columns and rename the date and area columns to their warehouse names."""
    column_mapping = {
        DATE: DAILY.column,
        **PROVINCE.dimension_columns,
        **DISTRICT.dimension_columns,
    }
    return columns.rename_by_name(project_columns(spark, folder), column_mapping)


def unpivot_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the lake to one row per delivered report and case type, including nulls."""
    case_projections = [
        {"status": text.literal(measure), "case_id": case_id, "total": measure}
        for case_id, measure in enumerate(MEASURES, start=1)
    ]
    return stack(lake_scan(spark, folder), _REPORT_KEYS, case_projections)


def unpivot_names(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the measures to (status, total) rows with no identifier columns."""
    return lake_scan(spark, folder).unpivot([], list(MEASURES), "status", "total")


def grouped_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals by day, province and status, without surrogate keys."""
    keys = [DAILY.period(DATE), PROVINCE.key()]
    totals = aggregate.grouped_sum(lake_scan(spark, folder), keys, MEASURES)
    return totals.unpivot(
        [DAILY.column, PROVINCE.id_column], list(MEASURES), "status", "total"
    )


def dimension_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Join the daily province totals to the case dimension on status."""
    case_dim = build_case_dimension(lake_scan(spark, folder))
    return join_case_dimension(grouped_sum(spark, folder), case_dim, "status").select(
        DAILY.column, PROVINCE.id_column, "status", "case_id", "total"
    )


def split_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily province totals with each status split into name and detail."""
    totals = grouped_sum(spark, folder)
    return totals.select(
        DAILY.column, PROVINCE.id_column, *text.split_status("status"), "total"
    )


def distinct_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Select the load columns and drop duplicate rows."""
    return aggregate.deduplicate_rows(project_columns(spark, folder))


def distinct_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate reports, keeping the latest delivery of each."""
    return latest_deliveries(lake_scan(spark, folder), in_place=True).select(
        *EXPORT_COLUMNS
    )


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive surrogate keys to the distinct (day, district) pairs in sorted order."""
    pairs = (
        lake_scan(spark, folder).select(DAILY.period(DATE), DISTRICT.key()).distinct()
    )
    return add_row_numbers(pairs, pairs.columns, "id").select("id", *pairs.columns)


def sort_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sort the lake by date and area, nulls last."""
    return range_partition_and_sort(
        lake_scan(spark, folder).select(*EXPORT_COLUMNS), EXPORT_ORDER
    )


def limit_rows(spark: SparkSession, folder: str, limit: int = 100) -> DataFrame:
    """Return the largest counts in the lake, where data entry errors are easiest to spot."""
    counts = unpivot_measures(spark, folder)
    tiebreakers = [asc_nulls_last(name) for name in (*_REPORT_KEYS, "case_id")]
    return counts.orderBy(desc_nulls_last("total"), *tiebreakers).limit(limit)


def month_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the reporting month of each delivered report."""
    return lake_scan(spark, folder).select("report_id", DATE, MONTHLY.period(DATE))


def year_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the reporting year of each delivered report."""
    return lake_scan(spark, folder).select("report_id", DATE, YEARLY.period(DATE))


def create_dim_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create and populate the three dimension tables, and list their stored columns."""
    namespace = create_scratch_namespace(spark, "star")
    warehouse.create_tables(namespace, CASE_STAR.dimension_schemas)
    _insert_into_tables(namespace, warehouse.build_dimensions(lake_scan(spark, folder)))
    return table_columns(namespace, CASE_STAR.dimension_schemas)


def create_fact_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Create and populate the six fact tables, and list their stored columns."""
    namespace = create_scratch_namespace(spark, "star")
    tables = warehouse.build_star(
        aggregate.drop_null_rows(lake_scan(spark, folder), DATE)
    )
    warehouse.create_tables(namespace, CASE_STAR.fact_schemas)
    _insert_into_tables(
        namespace, {name: tables[name] for name in CASE_STAR.fact_schemas}
    )
    return table_columns(namespace, CASE_STAR.fact_schemas)


def _read_previous_and_current(spark: SparkSession, folder: str) -> list[DataFrame]:
    reports = lake_scan(spark, folder)
    return [reports.filter(received_before(_PREVIOUS_LOAD_CUTOFF)), reports]


def _insert_into_tables(namespace: Namespace, tables: Mapping[str, DataFrame]) -> None:
    """Insert into tables that must already exist, preserving their schemas."""

    def insert(name: str) -> None:
        tables[name].write.insertInto(namespace.qualified(name))

    run_concurrently(namespace.spark, insert, tables)
