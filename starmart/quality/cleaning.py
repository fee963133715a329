"""Build a clean copy of the lake with deduplicated reports, parsed dates and trimmed area codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, nullif, trim, when

from starmart.cases import DATE, DISTRICT, PROVINCE
from starmart.functions.dates import repaired_date
from starmart.functions.text import quoted
from starmart.plans.reports import REPORT_DATE, latest_deliveries
from starmart.sources.base import PART_COLUMN, Store


def clean_reports(reports: DataFrame) -> DataFrame:
    """Add ``report_date``, ``province_id``, ``district_id`` and a ``verdict`` to each row.

    The verdict is ``bad_date`` if the date cannot be parsed, else ``no_area`` if both codes are
    blank, else ``ok``.
    """
    cleaned_columns = {
        REPORT_DATE: repaired_date(_trim_to_null(DATE)),
        PROVINCE.id_column: _trim_to_null(PROVINCE.code),
        DISTRICT.id_column: _trim_to_null(DISTRICT.code),
    }
    verdict = (
        when(isnull(REPORT_DATE), "bad_date")
        .when(isnull(PROVINCE.id_column) & isnull(DISTRICT.id_column), "no_area")
        .otherwise("ok")
    )
    return reports.withColumns(cleaned_columns).withColumn("verdict", verdict)


def write_clean_lake(reports: DataFrame, store: Store, table: str) -> None:
    """Deduplicate reports, then overwrite ``table`` with valid ones and ``<table>_rejected`` with the rest.

    Rejected reports keep their verdict and their original values.
    """
    validated_df = clean_reports(latest_deliveries(reports, in_place=True))
    rejected_table = f"{table}_rejected"
    clean_df = validated_df.drop("verdict", DATE, PROVINCE.code, DISTRICT.code)
    store.create()
    store.replace_parts(
        validated_df.withColumn(
            PART_COLUMN, when(col("verdict") == "ok", table).otherwise(rejected_table)
        ),
        {
            table: list(map(quoted, clean_df.columns)),
            rejected_table: list(map(quoted, validated_df.columns)),
        },
    )


def _trim_to_null(column: str) -> Column:
    return nullif(trim(column), lit(""))
