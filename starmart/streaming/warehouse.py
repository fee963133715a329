"""Streaming jobs that update the lake, dimension and fact tables without a full refresh."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct

from starmart.cases import DISTRICT, LOAD_COLUMNS, PROVINCE
from starmart.plans.facts import aggregate_by_period, build_fact_without_ids
from starmart.plans.ingest import (
    Extras,
    select_valid_records,
    append_to_lake,
    parse_records,
)
from starmart.session import get_bucket_count, checkpoint
from starmart.sources.batches import BATCH_COLUMN, KeyedTable
from starmart.sources.catalog import Namespace
from starmart.sources.files import stream_documents, list_skipped_documents
from starmart.spec import DAILY, MONTHLY, AreaLevel, TimeGrain
from starmart.streaming.job import StreamJob


def fact_job(
    reports: DataFrame,
    namespace: Namespace,
    level: AreaLevel = DISTRICT,
    grain: TimeGrain = DAILY,
    buckets: int | None = None,
) -> StreamJob:
    """Maintain a fact table without ids. State and table hold one wide row per area and period."""
    totals = aggregate_by_period(reports, level, grain)
    table = _sums_table(
        namespace, totals, level, grain, buckets or get_bucket_count(namespace.spark)
    )
    return StreamJob(
        totals, table.upsert, lambda: build_fact_without_ids(table.read(), level, grain)
    )


def dimension_job(
    reports: DataFrame, namespace: Namespace, level: AreaLevel = DISTRICT
) -> StreamJob:
    """Maintain an area dimension with each member's first and last received times and row count."""
    keys = list(level.dimension_columns.values())
    members = (
        reports.withColumnsRenamed(level.dimension_columns)
        .groupBy(*keys)
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            count("*").alias("row_count"),
        )
    )
    table = KeyedTable(namespace, level.dimension, members.schema, keys)
    return StreamJob(members, table.upsert, table.read)


def latest_delivery_job(
    reports: DataFrame, namespace: Namespace, buckets: int | None = None
) -> StreamJob:
    """Upsert each report's latest delivery. Out-of-order deliveries never overwrite newer ones.

    The table resolves precedence between deliveries, so the job is stateless and needs no lookups.
    """

    def get_latest_deliveries(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy("report_id")
            .agg(
                max_by(struct(*LOAD_COLUMNS), "received_at").alias("content"),
                F.min("received_at").alias("first_received"),
                F.max("received_at").alias("received_at"),
            )
            .select("report_id", "content.*", "first_received", "received_at")
        )

    table = KeyedTable(
        namespace,
        "latest_deliveries",
        get_latest_deliveries(reports).schema,
        ["report_id"],
        buckets or get_bucket_count(namespace.spark),
        precedence=["received_at DESC"],
        least=["first_received"],
    )
    return StreamJob(
        reports,
        lambda df, batch_id: table.upsert(get_latest_deliveries(df), batch_id),
        table.read,
    )


def landing_job(
    source: DataFrame | str | PathLike,
    namespace: Namespace,
    lake_table: str,
    extras: Extras | None = None,
) -> StreamJob:
    """Append incoming documents to the lake or quarantine them, and update monthly province totals.

    ``source`` is a stream of documents or a folder to watch. Empty and hidden files in the folder
    do not trigger a batch; they are quarantined with the next one.
    """
    is_folder = not isinstance(source, DataFrame)
    parsed = parse_records(
        stream_documents(namespace.spark, source) if is_folder else source, extras
    )

    def add_skipped_documents(batch_df: DataFrame, batch_id: int) -> DataFrame:
        skipped = list_skipped_documents(batch_df.sparkSession, source)
        if namespace.has(rejected_table := f"{lake_table}_rejected_documents"):
            already_rejected = namespace.read(rejected_table).filter(
                col(BATCH_COLUMN) < batch_id
            )
            skipped = checkpoint(skipped.join(already_rejected, "file_id", "left_anti"))
        return batch_df.unionByName(parse_records(skipped, extras))

    totals = aggregate_by_period(select_valid_records(parsed), PROVINCE, MONTHLY)
    table = _sums_table(namespace, totals, PROVINCE, MONTHLY, buckets=None)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        records = add_skipped_documents(batch_df, batch_id) if is_folder else batch_df
        append_to_lake(records, namespace, lake_table, batch_id)
        appended = namespace.read(lake_table).filter(col(BATCH_COLUMN) == batch_id)
        table.add(aggregate_by_period(appended, PROVINCE, MONTHLY), batch_id)

    def read_fact() -> DataFrame:
        return build_fact_without_ids(table.read(), PROVINCE, MONTHLY)

    return StreamJob(parsed, write_batch, read_fact)


def _sums_table(
    namespace: Namespace,
    totals: DataFrame,
    level: AreaLevel,
    grain: TimeGrain,
    buckets: int | None,
) -> KeyedTable:
    keys = [level.id_column, grain.column]
    return KeyedTable(
        namespace, f"{level.name}_{grain.name}_totals", totals.schema, keys, buckets
    )
