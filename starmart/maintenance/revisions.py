"""Report revisions. The latest revision takes precedence over any delivery, even a later one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, expr, isnull, lit, when, zeroifnull
from pyspark.sql.types import StructType

from starmart.cases import DATE, DISTRICT, LOAD_COLUMNS, MEASURES, TEXT_COLUMNS
from starmart.operators.aggregate import drop_null_rows
from starmart.operators.ranking import deduplicate_by_key
from starmart.operators.reshape import unpivot_by_case
from starmart.plans.reports import latest_deliveries
from starmart.session import get_bucket_count
from starmart.sources.batches import KeyedTable
from starmart.sources.catalog import Namespace
from starmart.spec import MONTHLY


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return each report's latest revision, breaking ties by the highest ``revision_id``."""
    return deduplicate_by_key(
        revisions, ["report_id"], [desc("revised_at"), desc("revision_id")]
    )


class CurrentReports:
    """Persisted table of current reports, each with the ``revision_id`` applied to it.

    Deliveries and revisions are stored together, and each report resolves to its highest-precedence
    version. Writes are therefore idempotent and order-independent, and never rewrite the lake. The
    table is bucketed by report to avoid a shuffle on read. Only one writer may be active.
    """

    def __init__(
        self,
        namespace: Namespace,
        table: str = "current_reports",
        buckets: int | None = None,
    ) -> None:
        load_fields = [
            f"{name} {'string' if name in TEXT_COLUMNS else 'bigint'}"
            for name in LOAD_COLUMNS
        ]
        version_ddl = "revision_id bigint, made_at timestamp_ntz, withdrawn boolean"
        self.namespace, self.name = namespace, table
        self._versions = KeyedTable(
            namespace,
            f"{table}_versions",
            StructType.fromDDL(
                ", ".join(["report_id bigint", version_ddl, *load_fields])
            ),
            ["report_id"],
            buckets or get_bucket_count(namespace.spark),
            precedence=["revision_id IS NULL", "made_at DESC", "revision_id DESC"],
        )
        namespace.declare_view(
            table,
            f"SELECT report_id, revision_id, {', '.join(LOAD_COLUMNS)} "
            f"FROM {namespace.qualified(self._versions.name)} WHERE withdrawn IS NOT TRUE",
        )

    def load(self, reports: DataFrame) -> None:
        """Upsert deliveries. They replace a report's earlier deliveries, but never a revision."""
        version_columns = {"revision_id": lit(None), "made_at": col("received_at")}
        self._store(
            latest_deliveries(reports).withColumns(
                version_columns | {"withdrawn": lit(False)}
            )
        )

    def apply(self, revisions: DataFrame) -> None:
        """Apply a full or partial revision log, updating, inserting and withdrawing reports."""
        self._store(
            get_latest_revisions(revisions).withColumnRenamed("revised_at", "made_at")
        )

    def read(self) -> DataFrame:
        """Return one row per report that has not been withdrawn."""
        return self.namespace.read(self.name)

    def _store(self, versions: DataFrame) -> None:
        self._versions.upsert(versions, max(self._versions.batches(), default=-1) + 1)


def compute_fact_changes(reports: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return the monthly district totals that the revisions add, remove or change.

    Each row is flagged as contributing to the old total, the new total or both, so a single
    aggregation computes both and the lake is scanned once.
    """
    latest_revisions = get_latest_revisions(revisions)
    fact_columns = [DISTRICT.key(), MONTHLY.period(DATE), *MEASURES]
    delivered = (
        latest_deliveries(reports)
        .join(latest_revisions.select("report_id", "revision_id"), "report_id", "left")
        .select(
            *fact_columns, lit(True).alias("old"), isnull("revision_id").alias("new")
        )
    )
    revised = latest_revisions.filter(~col("withdrawn")).select(
        *fact_columns, lit(False), lit(True)
    )
    group_keys = ["district_id", "month"]
    sums = (
        drop_null_rows(delivered.union(revised), *group_keys)
        .groupBy(*group_keys)
        .agg(
            *(_sum_for_side(side, name) for side in ("old", "new") for name in MEASURES)
        )
    )
    totals = unpivot_by_case(
        sums, group_keys, MEASURES, old_total="old_{}", new_total="new_{}"
    )
    old, new = col("old_total"), col("new_total")
    change_kind = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    delta = zeroifnull(new) - zeroifnull(old)
    return totals.filter(~old.eqNullSafe(new)).select(
        *group_keys,
        "case_id",
        change_kind.alias("change_kind"),
        old,
        new,
        delta.alias("delta"),
    )


def _sum_for_side(side: str, measure: str) -> Column:
    """Sum a measure over the rows flagged as ``side`` (old or new); null if the group has none."""
    return expr(f"sum(if({side}, coalesce({measure}, 0), NULL)) AS {side}_{measure}")
