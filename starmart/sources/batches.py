"""Catalog tables with idempotent writes in numbered batches.

Each batch is one partition. A job derives batch N only from its input and the batches before N,
so a retry after a failure overwrites the partition with the same rows. Only the latest batch can
be retried: an earlier batch id means that a job has lost track of its progress, and is rejected.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from starmart.errors import InputError
from starmart.functions.text import quoted
from starmart.operators.joins import join_null_safe
from starmart.operators.ranking import deduplicate_by_key
from starmart.session import checkpoint
from starmart.sources.base import PART_COLUMN
from starmart.sources.catalog import Namespace

BATCH_COLUMN = "batch_id"

_DELETED = "is_deleted"
_SNAPSHOT = "is_snapshot"


class AppendTable:
    """An append-only table written one batch at a time. It is created if it does not exist.

    If ``parted`` is set, rows also have a ``PART_COLUMN`` that subpartitions each batch.
    """

    def __init__(
        self, namespace: Namespace, name: str, schema: StructType, parted: bool = False
    ) -> None:
        self.namespace = namespace
        self.name = name
        table_schema = StructType([*schema, StructField(BATCH_COLUMN, LongType())])
        if parted:
            table_schema.add(PART_COLUMN, "string")
        namespace.create()
        namespace.create_table(
            name, table_schema, partition_by=table_schema.names[len(schema) :]
        )
        found = self.read().schema
        if BATCH_COLUMN not in found.names:
            raise InputError(
                f"{name} was not written in batches; appending would overwrite it"
            )
        if found.simpleString() != table_schema.simpleString():
            raise InputError(
                f"{name} was created with other columns: {found.simpleString()}"
            )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as the given batch, overwriting any previous attempt."""
        _validate_batch_order(self.name, batch_id, self.batches())
        self.namespace.replace_partitions(
            self.name, df.withColumn(BATCH_COLUMN, lit(batch_id))
        )

    def read(self) -> DataFrame:
        """Return all rows, each with its ``batch_id``."""
        return self.namespace.read(self.name)

    def batches(self) -> list[int]:
        """List the ids of non-empty batches."""
        return sorted(
            int(partition[BATCH_COLUMN])
            for partition in self.namespace.partitions(self.name)
        )


class KeyedTable:
    """A table with one row per key that supports inserts, updates and deletes. Keys may be null.

    Each batch writes only changed rows to the changelog ``<name>_changes``, and the view ``<name>``
    returns the latest row per key. With ``precedence``, an ORDER BY list, it returns the first row
    in that order instead, and the ``least`` columns hold their all-time minimum, so writers need
    not read existing rows. With ``buckets``, the table is bucketed by key, so reads and joins do
    not shuffle it.

    Changes are counted every ``snapshot_every`` batches. If they reach ``snapshot_share`` of the
    table, the next batch writes a full snapshot, and readers skip all earlier batches.
    """

    snapshot_every = 50
    snapshot_share = 0.5

    def __init__(
        self,
        namespace: Namespace,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        buckets: int | None = None,
        precedence: Sequence[str] = (),
        least: Sequence[str] = (),
    ) -> None:
        self.namespace = namespace
        self.name = name
        self.columns = schema.fieldNames()
        self.keys = list(keys)
        self.buckets = buckets
        self._order = ", ".join([*precedence, f"{BATCH_COLUMN} DESC"])
        self._least = least
        self._changes = f"{name}_changes"
        metadata_fields = {
            _DELETED: BooleanType(),
            BATCH_COLUMN: LongType(),
            _SNAPSHOT: BooleanType(),
        }
        table_schema = StructType(
            [*schema, *(StructField(*field) for field in metadata_fields.items())]
        )
        namespace.create()
        namespace.create_table(
            self._changes, table_schema, [BATCH_COLUMN, _SNAPSHOT], self.keys, buckets
        )
        self._declare_view()

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._query(self._current_rows_sql())

    def before(self, batch_id: int) -> DataFrame:
        """Return the table state before a batch. Key filters are pushed down to the file scan."""
        live_ids = self.live_batches(before=batch_id)
        return self._query(self._standing_rows_sql(self._batches_sql(live_ids)))

    def upsert(
        self, df: DataFrame, batch_id: int, delete: Column | None = None
    ) -> None:
        """Upsert one row per key as the given batch. Rows matching ``delete`` delete their key."""
        is_deleted = lit(False) if delete is None else delete.eqNullSafe(True)
        changes = df.select(
            *self.columns, is_deleted.alias(_DELETED), lit(batch_id).alias(BATCH_COLUMN)
        )
        stored_batches = self._stored_batches()
        _validate_batch_order(self.name, batch_id, stored_batches)
        live_ids = _batches_since_snapshot(stored_batches, batch_id)
        if is_snapshot := self._is_snapshot_due(live_ids):
            prior_changes = self._query(
                f"SELECT * EXCEPT ({_SNAPSHOT}) FROM {self._batches_sql(live_ids)}"
            )
            # Checkpoint so that streaming state is updated in the stream's own session.
            all_changes = prior_changes.unionByName(checkpoint(changes))
            merged = self.namespace.spark.sql(
                self._standing_rows_sql("{both}"), both=all_changes
            )
            changes = merged.withColumns(
                {_DELETED: lit(False), BATCH_COLUMN: lit(batch_id)}
            )
        if self.buckets:
            changes = changes.repartition(self.buckets, *self.keys)
        changes = changes.withColumn(_SNAPSHOT, lit(is_snapshot))
        self.namespace.replace_partitions(self._changes, changes)
        if is_snapshot:
            self._declare_view()

    def add(
        self, deltas: DataFrame, batch_id: int, delete: Column | None = None
    ) -> None:
        """Add one row of deltas per key to the stored values. ``delete`` applies to the new sums."""
        aliases = {
            name: f"_stored_{name}" for name in self.columns if name not in self.keys
        }
        existing = self.before(batch_id).withColumnsRenamed(aliases)
        sums = {
            name: col(name) + coalesce(alias, lit(0)) for name, alias in aliases.items()
        }
        updated = join_null_safe(deltas, existing, self.keys, "left").withColumns(sums)
        self.upsert(updated, batch_id, delete)

    def sync(self, old_df: DataFrame, new_df: DataFrame, batch_id: int) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, writing only the differences."""
        incoming, existing = (
            df.select(*self.columns, lit(is_stored).alias("_stored"))
            for df, is_stored in ((new_df, False), (old_df, True))
        )
        diff = (
            incoming.union(existing)
            .repartition(*self.keys)
            .groupBy(*self.columns)
            .agg(count("*").alias("_sides"), F.max("_stored").alias("_stored"))
            .filter(col("_sides") == 1)
        )
        self.upsert(
            deduplicate_by_key(diff, self.keys, ["_stored"]), batch_id, col("_stored")
        )

    def batches(self) -> list[int]:
        """List the ids of batches that wrote changes."""
        return sorted(self._stored_batches())

    def live_batches(self, before: int | None = None) -> list[int]:
        """List the batches that readers need: the latest snapshot and all later batches.

        Cleanup of older batch partitions is left to the table owner's retention policy.
        """
        return _batches_since_snapshot(self._stored_batches(), before)

    def _stored_batches(self) -> dict[int, bool]:
        """Map each stored batch id to whether it is a snapshot."""
        partitions = self.namespace.partitions(self._changes)
        return {
            int(partition[BATCH_COLUMN]): partition[_SNAPSHOT] == "true"
            for partition in partitions
        }

    def _is_snapshot_due(self, live_ids: list[int]) -> bool:
        if not live_ids or len(live_ids) % self.snapshot_every:
            return False
        counts_sql = f"count_if({BATCH_COLUMN} = {live_ids[0]}), count_if({BATCH_COLUMN} > {live_ids[0]})"
        base_count, change_count = self._query(
            f"SELECT {counts_sql} FROM {self._batches_sql(live_ids)}"
        ).first()
        return change_count >= self.snapshot_share * base_count

    def _declare_view(self) -> None:
        self.namespace.declare_view(self.name, self._current_rows_sql())

    def _query(self, sql: str) -> DataFrame:
        self.namespace.spark.catalog.refreshTable(
            self.namespace.qualified(self._changes)
        )
        return self.namespace.spark.sql(sql)

    def _batches_sql(self, batches: list[int]) -> str:
        condition = (
            f"{BATCH_COLUMN} BETWEEN {batches[0]} AND {batches[-1]}"
            if batches
            else "false"
        )
        return f"{self.namespace.qualified(self._changes)} WHERE {condition}"

    def _current_rows_sql(self) -> str:
        changes_table = self.namespace.qualified(self._changes)
        start_batch = min(self.live_batches(), default=0)
        return self._standing_rows_sql(
            f"{changes_table} WHERE {BATCH_COLUMN} >= {start_batch}"
        )

    def _standing_rows_sql(self, changes_sql: str) -> str:
        partition_clause = f"PARTITION BY {', '.join(map(quoted, self.keys))}"
        select_exprs = (
            (
                f"min({quoted_name}) OVER ({partition_clause}) AS {quoted_name}"
                if name in self._least
                else quoted_name
            )
            for name, quoted_name in zip(self.columns, map(quoted, self.columns))
        )
        return f"""
            SELECT {", ".join(map(quoted, self.columns))}
            FROM (
                SELECT {", ".join(select_exprs)}, {_DELETED},
                       row_number() OVER ({partition_clause} ORDER BY {self._order}) AS _place
                FROM {changes_sql}
            )
            WHERE _place = 1 AND NOT {_DELETED}
        """


def _batches_since_snapshot(
    is_snapshot: Mapping[int, bool], before: int | None
) -> list[int]:
    batches = sorted(batch for batch in is_snapshot if before is None or batch < before)
    start_batch = max((batch for batch in batches if is_snapshot[batch]), default=0)
    return [batch for batch in batches if batch >= start_batch]


def _validate_batch_order(
    table: str, batch_id: int, stored_batches: Iterable[int]
) -> None:
    latest = max(stored_batches, default=0)
    if batch_id < latest:
        raise InputError(
            f"{table} has reached batch {latest} and cannot take batch {batch_id}"
        )
