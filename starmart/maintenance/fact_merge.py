"""Incrementally merge report batches into a fact table while preserving its surrogate keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from starmart.cases import CASE_STAR
from starmart.operators.numbering import add_row_numbers
from starmart.plans.facts import fact_id, aggregate_by_period
from starmart.plans.lake import cast_lake_columns
from starmart.session import get_bucket_count, checkpoint
from starmart.sources.batches import KeyedTable
from starmart.sources.catalog import Namespace
from starmart.spec import AreaLevel, StarSpec, TimeGrain


class IncrementalFact:
    """A fact table with stable ids: unlike a full refresh, it numbers new rows after existing ones.

    All measures for an area and period are written together, so they are stored in one row and
    exploded on read. The table is bucketed, so a merge never shuffles it.
    """

    def __init__(
        self,
        namespace: Namespace,
        level: AreaLevel,
        grain: TimeGrain,
        spec: StarSpec = CASE_STAR,
        buckets: int | None = None,
    ) -> None:
        self.level = level
        self.grain = grain
        self.spec = spec
        schema = (
            StructType()
            .add(level.id_column, StringType())
            .add(grain.column, StringType())
            .add("group_no", LongType())
            .add("inserted_in", LongType())
            .add("totals", ArrayType(LongType()))
            .add("changed_in", ArrayType(LongType()))
        )
        keys = [level.id_column, grain.column]
        buckets = buckets or get_bucket_count(namespace.spark)
        self._table = KeyedTable(
            namespace, f"{level.fact(grain)}_groups", schema, keys, buckets
        )

    def read(self) -> DataFrame:
        """Return the fact rows with their ``inserted_in`` and latest ``changed_in`` batch ids."""
        exploded_df = self._table.read().select(
            "*", posexplode("totals").alias("index", "total")
        )
        return exploded_df.withColumn("case_id", col("index") + 1).select(
            fact_id(self.spec),
            self.level.id_column,
            "case_id",
            self.grain.column,
            "total",
            "inserted_in",
            get("changed_in", "index").alias("changed_in"),
        )

    def merge(self, reports: DataFrame, batch_id: int) -> None:
        """Merge a batch of reports. Batch ids must increase; replaying a batch is a no-op.

        Only the incoming batch is aggregated, and only the affected areas and periods are upserted.
        Rows without a date or an area code are dropped.
        """
        merged_batches = self._table.batches()
        if batch_id in merged_batches:
            return
        batch_totals = self._sums(reports)
        batch_id_col = lit(batch_id)
        if not merged_batches:
            self._table.upsert(self._inserts(batch_totals, 0, batch_id), batch_id)
            return

        existing_df = self._table.before(batch_id)
        joined_df = checkpoint(batch_totals.join(existing_df, self._table.keys, "left"))
        updates = joined_df.filter(isnotnull("group_no")).withColumns(
            {
                "totals": zip_with(
                    "totals", "added", lambda total, delta: total + delta
                ),
                "changed_in": zip_with(
                    "changed_in",
                    "added",
                    lambda prev, delta: when(delta != 0, batch_id_col).otherwise(prev),
                ),
            }
        )
        inserts = self._inserts(
            joined_df.filter(isnull("group_no")), existing_df.count(), batch_id
        )
        self._table.upsert(updates.unionByName(inserts), batch_id)

    def _sums(self, reports: DataFrame) -> DataFrame:
        """Aggregate a batch. Area codes are stored as strings; ``code`` keeps their type for sorting."""
        typed_reports = cast_lake_columns(reports, self.spec, [self.level.code])
        return aggregate_by_period(
            typed_reports, self.level, self.grain, self.spec
        ).select(
            col(self.level.id_column).alias("code"),
            col(self.level.id_column).cast("string"),
            self.grain.column,
            array(*self.spec.measures).alias("added"),
        )

    def _inserts(
        self, batch_totals: DataFrame, first_group_no: int, batch_id: int
    ) -> DataFrame:
        numbered_df = add_row_numbers(
            batch_totals, [self.grain.column, "code"], "group_no", first_group_no
        )
        changed_in = array_repeat(lit(batch_id), len(self.spec.measures))
        return numbered_df.withColumns(
            {
                "inserted_in": lit(batch_id),
                "totals": col("added"),
                "changed_in": changed_in,
            }
        )
