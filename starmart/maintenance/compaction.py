"""Append daily files to the lake and compact them once their month is closed."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    pmod,
    xxhash64,
)

from starmart.errors import PublishError
from starmart.functions.dates import month_label
from starmart.session import run_concurrently, unique_name
from starmart.sources.catalog import Namespace

MONTH_COLUMN = "arrival_month"

_MAX_DAYS_PER_MONTH = 31
# Compacted files target this fraction of the row limit so that skew does not create extra files.
_FILL_FACTOR = 0.75


def append_days(
    reports: DataFrame, lake: Namespace, table: str, files_per_day: int = 1
) -> None:
    """Append reports to a lake table partitioned by arrival month. Each file covers a single day."""
    df = reports.withColumn(MONTH_COLUMN, month_label("received_at"))
    file_index = pmod(F.hash("report_id"), files_per_day)
    partition_id = (dayofmonth("received_at") - 1) * files_per_day + file_index
    lake.create()
    lake.create_table(table, df.schema, [MONTH_COLUMN])
    df.repartitionById(
        _MAX_DAYS_PER_MONTH * files_per_day, partition_id
    ).write.insertInto(lake.qualified(table))


def get_monthly_file_stats(lake: Namespace, table: str) -> DataFrame:
    """Return monthly counts of ``files`` and ``rows``, and the row count of the ``largest`` file."""
    per_file = lake.read(table).groupBy(MONTH_COLUMN, "_metadata.file_path").count()
    return per_file.groupBy(MONTH_COLUMN).agg(
        count("*").alias("files"),
        F.sum("count").alias("rows"),
        F.max("count").alias("largest"),
    )


def compact_months(
    lake: Namespace, table: str, rows_per_file: int = 1_000_000
) -> list[str]:
    """Compact month partitions as needed, skipping the latest, and return the compacted months.

    Each month is written to a new directory next to the table's and validated against the original
    files. Only then is its partition location atomically updated in the catalog, so an interrupted
    run never loses or duplicates rows. Superseded files are left to the table owner's retention
    policy.
    """
    closed_months = sorted(
        get_monthly_file_stats(lake, table).filter(isnotnull(MONTH_COLUMN)).collect()
    )[:-1]
    target_counts = {
        row[MONTH_COLUMN]: math.ceil(row.rows / (_FILL_FACTOR * rows_per_file))
        for row in closed_months
    }
    months_to_compact = [
        r[MONTH_COLUMN]
        for r in closed_months
        if r.files > target_counts[r[MONTH_COLUMN]] or r.largest > rows_per_file
    ]
    if not months_to_compact:
        return []
    source_df = lake.read(table).filter(col(MONTH_COLUMN).isin(months_to_compact))
    output_dir = f"{lake.table_location(table)}_compacted/{unique_name('run')}"
    file_count = map_from_arrays(
        lit(list(target_counts)), lit(list(target_counts.values()))
    )[col(MONTH_COLUMN)]
    file_index = pmod(
        F.hash("_metadata.file_path") + col("_metadata.row_index"), file_count
    )
    repartitioned_df = (
        source_df.withColumn("_part", file_index)
        .repartition(MONTH_COLUMN, "_part")
        .drop("_part")
    )
    repartitioned_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        MONTH_COLUMN
    ).parquet(output_dir)

    compacted_df = lake.spark.read.schema(source_df.schema).parquet(output_dir)
    source_checksums, compacted_checksums = run_concurrently(
        lake.spark, _checksums, [source_df, compacted_df]
    )
    if source_checksums != compacted_checksums:
        raise PublishError(
            f"The merged files in {output_dir} do not hold the rows of {table}"
        )
    for month in months_to_compact:
        lake.move_partition(
            table, MONTH_COLUMN, month, f"{output_dir}/{MONTH_COLUMN}={month}"
        )
    return months_to_compact


def _checksums(rows: DataFrame) -> Sequence[Row]:
    """Return each month's row count and checksum. Null flags are hashed too, as xxhash64 skips nulls."""
    columns = [rows[position] for position in range(len(rows.columns))]
    row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(28, 0)")
    return sorted(rows.groupBy(MONTH_COLUMN).agg(count("*"), F.sum(row_hash)).collect())
