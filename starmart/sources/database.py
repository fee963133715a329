"""Tables in a relational database such as MySQL or PostgreSQL, accessed over JDBC."""

from __future__ import annotations

import threading
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, to_json
from pyspark.sql.types import ArrayType, MapType, StructType

from starmart.errors import PublishError
from starmart.functions.text import quoted
from starmart.session import checkpoint, is_local, get_shared_folder, unique_name
from starmart.sources.base import Store, column_definitions

SETTINGS_PREFIX = "spark.starmart.database."

# Synthetic partition column for balanced parallel reads of tables without an integer id.
SLICE_COLUMN = "_read_slice"

_NUM_SLICES = 1024
_MAX_WRITE_ATTEMPTS = 3
_MAX_EMBEDDED_CONNECTIONS = 3
_JDBC_CATALOG = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"

# JDBC URL templates by engine, with the parameters that enable batched reads and writes.
_URLS = {
    "mysql": (
        "jdbc:mysql://{host}:{port}/{database}?rewriteBatchedStatements=true&useCursorFetch=true"
    ),
    "postgresql": "jdbc:postgresql://{host}:{port}/{database}?reWriteBatchedInserts=true",
}

# Pushdown is disabled because the database's collation may ignore case or trailing spaces.
_DEFAULT_OPTIONS = {
    "batchsize": "10000",
    "fetchsize": "10000",
    "pushDownPredicate": "false",
    "pushDownAggregate": "false",
    "pushDownLimit": "false",
}


@dataclass(frozen=True)
class ConnectionConfig:
    """JDBC connection settings, including the limit on concurrent connections per job."""

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> ConnectionConfig:
        """Build a config from ``url``, or from ``engine``, ``host``, ``port`` and ``database``.

        ``username``, ``password``, ``max_connections`` and extra JDBC ``options`` are optional.
        """
        if "url" not in settings and settings.get("engine") not in _URLS:
            raise ValueError(f"Give a url, or one of these engines: {', '.join(_URLS)}")
        url = settings.get("url") or _URLS[settings["engine"]].format_map(settings)
        credentials = {
            "user": settings.get("username"),
            "password": settings.get("password"),
        }
        options = {
            name: value for name, value in credentials.items() if value is not None
        }
        options.update(settings.get("options", {}))
        return cls(
            url, options, int(settings.get("max_connections", cls.max_connections))
        )


class DatabaseSchema(Store):
    """A relational database schema. Spark's JDBC dialects handle quoting and type mapping."""

    def __init__(
        self, spark: SparkSession, connection: ConnectionConfig, name: str
    ) -> None:
        super().__init__(spark)
        self.connection = connection
        self.name = name
        self._options = {
            **_DEFAULT_OPTIONS,
            **connection.options,
            "url": connection.url,
        }
        self._one_write_at_a_time = threading.Lock()
        catalog = unique_name("database")
        self._prefix = f"{catalog}.{quoted(name)}"
        spark.conf.set(f"spark.sql.catalog.{catalog}", _JDBC_CATALOG)
        for option, value in self._options.items():
            spark.conf.set(f"spark.sql.catalog.{catalog}.{option}", value)

    def qualified(self, table: str) -> str:
        """Return the fully qualified table name for use in Spark SQL."""
        return f"{self._prefix}.{quoted(table)}"

    def create(self) -> None:
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self._prefix}")

    def create_table(self, table: str, schema: StructType) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({column_definitions(schema)})"
        )

    def replace(self, table: str, df: DataFrame) -> None:
        """Recreate the table from ``df`` and verify the row count.

        Tasks commit independently, so a task lost just after its commit inserts duplicates when
        it is retried. The row count check detects this, and the table is then rewritten.
        """
        df = _serialize_nested_columns(df)
        with self._one_write_at_a_time:
            for _ in range(_MAX_WRITE_ATTEMPTS):
                self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
                self.create_table(table, df.schema)
                expected = self._insert(table, df)
                actual = self._aggregated_in_database(table).count()
                if actual == expected:
                    return
        raise PublishError(
            f"Sent {expected} rows to {self.name}.{table}, but it holds {actual}"
        )

    def replace_lake(self, table: str, df: DataFrame) -> None:
        slice_id = monotonically_increasing_id() % _NUM_SLICES
        self.replace(table, df.withColumn(SLICE_COLUMN, slice_id.cast("int")))

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read the table over parallel connections, range-partitioned on an integer column.

        The partition column is ``split_by``, falling back to the slice column or ``id`` if present.
        Rows with a null in that column are read once, in the first partition.
        """
        pushdown_df = self._aggregated_in_database(table)
        int_columns = [
            name for name, dtype in pushdown_df.dtypes if dtype in ("int", "bigint")
        ]
        split_by = split_by or next(
            (c for c in (SLICE_COLUMN, "id") if c in int_columns), None
        )
        reader = self.spark.read
        if split_by and self.connection.max_connections > 1:
            low, high = pushdown_df.agg(
                F.min(quoted(split_by)), F.max(quoted(split_by))
            ).first()
            reader = reader.options(
                partitionColumn=split_by,
                lowerBound=low or 0,
                upperBound=high or 0,
                numPartitions=self.connection.max_connections,
            )
        return reader.table(self.qualified(table)).drop(SLICE_COLUMN)

    def snapshot(self, table: str) -> DataFrame:
        return checkpoint(self.read(table))

    def query(self, sql: str) -> DataFrame:
        """Run a SELECT in the database's native SQL dialect and return the result."""
        return self.spark.read.format("jdbc").options(**self._options, query=sql).load()

    def _insert(self, table: str, df: DataFrame) -> int:
        """Append ``df`` and return its row count. The shuffle preserves upstream parallelism."""
        observation = Observation()
        repartitioned_df = df.repartition(self.connection.max_connections)
        repartitioned_df.observe(observation, count("*").alias("rows")).writeTo(
            self.qualified(table)
        ).append()
        return observation.get["rows"]

    def _aggregated_in_database(self, table: str) -> DataFrame:
        return self.spark.read.option("pushDownAggregate", True).table(
            self.qualified(table)
        )


def open_configured_schema(spark: SparkSession, default_name: str) -> DatabaseSchema:
    """Open the database and ``namespace`` configured by ``spark.starmart.database.*``.

    A local session with no database configured falls back to an embedded one, which is new on each
    call unless ``namespace`` is set. It runs in-process, so cluster executors could not reach it.
    """
    settings = {
        name.removeprefix(SETTINGS_PREFIX): spark.conf.get(name)
        for name in spark.conf.getAll
        if name.startswith(SETTINGS_PREFIX)
    }
    namespace = settings.pop("namespace", None)
    if settings:
        connection = ConnectionConfig.from_settings(settings)
    elif is_local(spark):
        connection = _embedded_connection(
            spark, "derby" if namespace else unique_name("derby")
        )
    else:
        raise RuntimeError(
            f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    schema = DatabaseSchema(spark, connection, namespace or default_name)
    schema.create()
    return schema


def _embedded_connection(spark: SparkSession, name: str) -> ConnectionConfig:
    """Configure embedded Derby: on disk if the shared folder is local, otherwise in memory."""
    uri = urlparse(f"{get_shared_folder(spark)}/{name}")
    location = uri.path if uri.scheme in ("", "file") else f"memory:{name}"
    return ConnectionConfig(
        f"jdbc:derby:{location};create=true", max_connections=_MAX_EMBEDDED_CONNECTIONS
    )


def _serialize_nested_columns(df: DataFrame) -> DataFrame:
    nested_types = (ArrayType, MapType, StructType)
    nested_columns = [
        column.name for column in df.schema if isinstance(column.dataType, nested_types)
    ]
    return df.withColumns({name: to_json(quoted(name)) for name in nested_columns})
