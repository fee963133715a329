"""Incrementally maintain monthly province totals from streams of reports and revisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    current_timestamp,
    lit,
    struct,
    when,
)

from starmart.cases import DATE, MEASURES, PROVINCE
from starmart.functions.counts import sum_count_columns
from starmart.operators.aggregate import drop_null_rows
from starmart.operators.reshape import unpivot_by_case, stack
from starmart.session import checkpoint
from starmart.sources.batches import KeyedTable
from starmart.sources.catalog import Namespace
from starmart.spec import MONTHLY
from starmart.streaming.job import StreamJob

_GROUP_KEYS = ["province_id", "month"]


def revised_totals_job(
    reports: DataFrame, revisions: DataFrame, namespace: Namespace
) -> StreamJob:
    """Maintain ``revised_totals`` from a stream of deliveries and a stream of revisions.

    The state holds each report's versions with their batch timestamps. When a higher-ranked version
    arrives, the old contribution is retracted and the new one added, so a batch updates only its
    own reports. Withdrawn reports stay in state to take precedence over late-arriving deliveries.
    """
    delivery_versions = _versions(
        reports, lit(False), col("received_at"), lit(0), lit(True)
    )
    revision_versions = _versions(
        revisions, lit(True), col("revised_at"), col("revision_id"), ~col("withdrawn")
    )
    # In a streaming query this is the batch timestamp, which stays the same if the batch is retried.
    batch_timestamp = current_timestamp()
    previous_versions = F.filter(
        "versions", lambda version: version["stamp"] != batch_timestamp
    )
    changes = (
        delivery_versions.union(revision_versions)
        .withColumn("stamp", batch_timestamp)
        .groupBy("report_id")
        .agg(collect_set(struct("rank", "content", "stamp")).alias("versions"))
        .select(
            array_max("versions")["content"].alias("content"),
            array_max(previous_versions)["content"].alias("old_content"),
        )
    )
    schema = _compute_net_deltas(changes).schema
    table = KeyedTable(namespace, "revised_totals", schema, [*_GROUP_KEYS, "case_id"])

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # State is committed only if the batch is fully consumed, which a join does not guarantee.
        table.add(
            checkpoint(_compute_net_deltas(batch_df)),
            batch_id,
            delete=col("reports") == 0,
        )

    return StreamJob(changes, write_batch, table.read)


def _versions(
    df: DataFrame,
    is_revision: Column,
    version_time: Column,
    revision_id: Column,
    is_active: Column,
) -> DataFrame:
    """Normalize deliveries or revisions to one schema: a rank and the report's contribution."""
    rank = struct(
        is_revision.alias("is_revision"),
        version_time.alias("made_at"),
        revision_id.cast("bigint").alias("revision_id"),
    )
    content = when(is_active, struct(PROVINCE.key(), MONTHLY.period(DATE), *MEASURES))
    return df.select("report_id", rank.alias("rank"), content.alias("content"))


def _compute_net_deltas(changes: DataFrame) -> DataFrame:
    """Return the net change to each total and its report count from the changed reports."""
    signed_projections = [
        {"sign": 1, "content": "content"},
        {"sign": -1, "content": "old_content"},
    ]
    wide_deltas = (
        drop_null_rows(
            stack(changes, [], signed_projections).select("sign", "content.*"),
            *_GROUP_KEYS
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.sum("sign").alias("reports"), *sum_count_columns(MEASURES, weight="sign")
        )
    )
    deltas = unpivot_by_case(wide_deltas, [*_GROUP_KEYS, "reports"], MEASURES)
    return deltas.select(*_GROUP_KEYS, "case_id", "total", "reports")
