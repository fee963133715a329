"""Parquet tables in a namespace of the Spark catalog."""

import json
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starmart.functions.text import literal, quoted
from starmart.operators.columns import select_columns
from starmart.operators.partitioning import get_rows_per_task
from starmart.session import defaulting, get_shared_folder, unique_name
from starmart.sources.base import PART_COLUMN, Store, column_definitions

# A planned write drops its sort at planning time but picks its file writer at execution time, so
# it fails if another thread changes the concurrent writer limit in between. Disabling planned
# writes makes Spark decide both at once.
_DISABLE_PLANNED_WRITE = {"spark.sql.optimizer.plannedWrite.enabled": "false"}


class Namespace(Store):
    """A catalog database stored under ``location``, or in the Spark warehouse by default."""

    def __init__(
        self, spark: SparkSession, name: str, location: str | None = None
    ) -> None:
        super().__init__(spark)
        self.name = name
        self.location = location

    def qualified(self, table: str) -> str:
        """Return the quoted, fully qualified table name."""
        return f"{quoted(self.name)}.{quoted(table)}"

    def create(self) -> None:
        location_clause = f"LOCATION {literal(self.location)}" if self.location else ""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} {location_clause}"
        )

    def create_table(
        self,
        table: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
        num_buckets: int | None = None,
    ) -> None:
        clauses = ["USING parquet"]
        if partition_by:
            clauses.append("OPTIONS (partitionOverwriteMode 'dynamic')")
            clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
        if num_buckets:
            clauses.append(f"CLUSTERED BY ({', '.join(map(quoted, bucket_by))})")
            clauses.append(f"INTO {num_buckets} BUCKETS")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} "
            f"({column_definitions(schema)}) {' '.join(clauses)}"
        )

    def read(self, table: str) -> DataFrame:
        # The cached file listing may be stale if another session, such as a stream's, has written.
        self.spark.catalog.refreshTable(self.qualified(table))
        return self.spark.table(self.qualified(table))

    def replace(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Overwrite the table's data and schema with ``df``, placing partition columns last."""
        # Create the table before writing any files. An interrupted saveAsTable would leave
        # orphaned files, and the next run would fail because the location already exists.
        name = self.qualified(table)
        table_type = self.kind_of(table)
        # Overwriting a partitioned table would keep the partitions that receive no rows.
        is_reusable = table_type == "TABLE" and not partition_by
        if table_type and not (
            is_reusable and self.spark.table(name).dtypes == df.dtypes
        ):
            self.spark.sql(f"DROP {table_type} {name}")
        self.create_table(table, df.schema, partition_by)
        self._overwrite(table, df)

    def replace_parts(self, df: DataFrame, tables: Mapping[str, Sequence[str]]) -> None:
        """Write ``df`` once to ``<first table>_parts`` and make each table a view of a partition.

        Each task keeps one file open per partition to avoid sorting its rows by partition. Open
        files buffer their rows, so each is capped at ``spark.starmart.rowsPerTask`` rows.
        """
        backing_table = f"{next(iter(tables))}_parts"
        writer_conf = {
            # Rows with no target table also need a writer, and Spark sorts once it hits this limit.
            "spark.sql.maxConcurrentOutputFileWriters": str(len(tables) + 2),
            "spark.sql.files.maxRecordsPerFile": str(get_rows_per_task(self.spark)),
        }
        with defaulting(self.spark, _DISABLE_PLANNED_WRITE), defaulting(
            self.spark, writer_conf
        ):
            self.replace(backing_table, df, [PART_COLUMN])
        self.declare_parts(backing_table, tables)

    def declare_parts(
        self, backing_table: str, tables: Mapping[str, Sequence[str]]
    ) -> None:
        """Define each table as a view that selects its SQL expressions from its partition."""
        for table, columns in tables.items():
            source = f"{self.qualified(backing_table)} WHERE {PART_COLUMN} = {literal(table)}"
            self.declare_view(table, f"SELECT {', '.join(columns)} FROM {source}")

    def declare_view(self, view: str, sql: str) -> None:
        """Create a view, dropping any table of that name. Existing views are altered atomically."""
        name = self.qualified(view)
        table_type = self.kind_of(view)
        if table_type == "TABLE":
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"{'ALTER' if table_type == 'VIEW' else 'CREATE'} VIEW {name} AS {sql}"
        )

    def replace_partition(
        self, table: str, df: DataFrame, column: str, value: str | int
    ) -> None:
        """Overwrite one partition, even if ``df`` is empty, creating the table if needed."""
        self.create_table(table, df.withColumn(column, lit(value)).schema, [column])
        partition = (
            f"{self.qualified(table)} PARTITION ({quoted(column)} = {literal(value)})"
        )
        escaped = partition.replace("{", "{{").replace("}", "}}")
        self.spark.sql(
            f"INSERT OVERWRITE {escaped} BY NAME SELECT * FROM {{rows}}", rows=df
        )

    def replace_partitions(self, table: str, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        The table must have been created by ``create_table`` with ``partition_by``.
        """
        self._overwrite(table, df)

    def partitions(self, table: str) -> list[dict[str, str]]:
        """List a table's partitions. The catalog registers each only once it is fully written."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.qualified(table)}").collect()
        return [
            dict(segment.split("=", 1) for segment in path.split("/"))
            for (path,) in rows
        ]

    def has(self, table: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(self.qualified(table))

    def table_location(self, table: str) -> str:
        """Return the table's storage location."""
        metadata = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(table)} AS JSON"
        ).first()
        return unquote(json.loads(metadata[0])["location"])

    def move_partition(
        self, table: str, column: str, value: str, location: str
    ) -> None:
        """Set a partition's location in the catalog without moving any files."""
        partition = (
            f"{self.qualified(table)} PARTITION ({quoted(column)} = {literal(value)})"
        )
        self.spark.sql(f"ALTER TABLE {partition} SET LOCATION {literal(location)}")

    def _overwrite(self, table: str, df: DataFrame) -> None:
        name = self.qualified(table)
        select_columns(df, self.spark.table(name).columns).write.insertInto(
            name, overwrite=True
        )

    def kind_of(self, table: str) -> str | None:
        """Return ``"TABLE"`` or ``"VIEW"``, or None if the name is not in the catalog."""
        if not self.has(table):
            return None
        is_view = self.spark.catalog.getTable(self.qualified(table)).tableType == "VIEW"
        return "VIEW" if is_view else "TABLE"


def create_scratch_namespace(spark: SparkSession, label: str = "scratch") -> Namespace:
    """Create a uniquely named namespace in the cluster's shared folder."""
    name = unique_name(label)
    namespace = Namespace(spark, name, location=f"{get_shared_folder(spark)}/{name}")
    namespace.create()
    return namespace
