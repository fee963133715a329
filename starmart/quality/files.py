"""Audit and profile raw JSON files before ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    inline,
    isnotnull,
    isnull,
    lower,
    when,
)

from starmart.cases import DATE, LOAD_COLUMNS
from starmart.plans.ingest import is_bad_record, parse_records
from starmart.session import ensure_parallelism
from starmart.sources.envelopes import (
    MARKER_COLUMN,
    OK,
    json_type,
    parse_envelopes,
    record_entries,
    mark_string_values,
    written_text,
)
from starmart.sources.files import select_document_columns


def audit_files(documents: DataFrame) -> DataFrame:
    """Validate each file using the ingestion rules, and count the records in accepted files."""
    is_record = isnotnull("record_no")
    count_conditions = {
        "records": is_record,
        "bad_records": is_bad_record(),
        "undated_records": is_record & isnull(DATE),
    }
    counts = [
        when(col("verdict") == OK, count_if(condition)).alias(name)
        for name, condition in count_conditions.items()
    ]
    parsed_df = parse_records(ensure_parallelism(select_document_columns(documents)))
    return parsed_df.groupBy("file_id", "verdict", "clashing_keys").agg(*counts)


def build_field_inventory(documents: DataFrame) -> DataFrame:
    """List each distinct field name and JSON type, with occurrence counts and first fetch time.

    Files with keys that differ only by case are included, since they show schema drift most clearly.
    """
    envelopes = parse_envelopes(
        ensure_parallelism(documents), mark_string_values(col("body"))
    )
    file_cols = ["file_id", "fetched_at"]
    counts_per_file = (
        envelopes.select(
            *file_cols, MARKER_COLUMN, explode_outer("records").alias("record")
        )
        .select(
            *file_cols,
            MARKER_COLUMN,
            inline(record_entries(col("record"))).alias("field_name", "value")
        )
        .withColumn("value", written_text(col("value")))
        .groupBy(*file_cols, "field_name", json_type(col("value")).alias("json_type"))
        .count()
    )
    lake_column = lower("field_name")
    return counts_per_file.groupBy("field_name", "json_type").agg(
        lake_column.alias("lake_column"),
        lake_column.isin(*LOAD_COLUMNS).alias("used_by_load"),
        F.sum("count").alias("records"),
        count("*").alias("files"),
        F.min("fetched_at").alias("first_fetched"),
    )
