"""A versioned warehouse with atomic publish and rollback.

Each table stores its releases as partitions of ``<table>_releases``. Readers query views with the
original table names, which all filter on the release in the ``current_release`` view. Publishing or
rolling back alters only that view, so readers never see a mix of releases.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starmart.cases import CASE_STAR
from starmart.errors import InputError, PublishError
from starmart.plans.warehouse import build_star
from starmart.session import run_concurrently
from starmart.sources.catalog import Namespace
from starmart.spec import StarSpec

RELEASE_COLUMN = "release_no"

_CURRENT_RELEASE_TABLE = "current_release"
_MANIFEST_TABLE = "release_manifest"


class VersionedWarehouse:
    """Manages the releases of a star schema in one namespace. Concurrent writers are not supported."""

    def __init__(self, namespace: Namespace, spec: StarSpec = CASE_STAR) -> None:
        self.namespace, self.spec = namespace, spec
        namespace.create()
        if unversioned_tables := [
            table for table in spec.schemas if namespace.kind_of(table) == "TABLE"
        ]:
            raise InputError(
                f"{namespace.name} already has plain tables: {', '.join(unversioned_tables)}"
            )
        if not namespace.has(_CURRENT_RELEASE_TABLE):
            self._point_at(None)
        namespace.create_table(
            _MANIFEST_TABLE,
            StructType.fromDDL(f"table_name string, {RELEASE_COLUMN} int"),
            [RELEASE_COLUMN],
        )
        release_subquery = f"(SELECT {RELEASE_COLUMN} FROM {namespace.qualified(_CURRENT_RELEASE_TABLE)})"
        for table, schema in spec.schemas.items():
            backing_table = f"{table}_releases"
            namespace.create_table(
                backing_table, schema.add(RELEASE_COLUMN, "integer"), [RELEASE_COLUMN]
            )
            source_sql = f"{namespace.qualified(backing_table)} WHERE {RELEASE_COLUMN} = {release_subquery}"
            namespace.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {namespace.qualified(table)} "
                f"AS SELECT * EXCEPT ({RELEASE_COLUMN}) FROM {source_sql}"
            )

    def load(self, lake_df: DataFrame, release_no: int) -> None:
        """Build a release from the lake and publish it, skipping the build if it is already complete."""
        if self.missing_tables(release_no):
            self.stage(build_star(lake_df, self.spec), release_no)
        self.publish(release_no)

    def stage(self, tables: Mapping[str, DataFrame], release_no: int) -> None:
        """Write a release's tables without publishing them.

        Each call overwrites the release's manifest, so all tables must be staged in a single call
        for the release to be complete.
        """
        if not self.missing_tables(release_no):
            raise PublishError(
                f"Release {release_no} is complete and cannot be changed"
            )
        spark = self.namespace.spark

        def write_partition(name: str) -> None:
            self.namespace.replace_partition(
                f"{name}_releases", tables[name], RELEASE_COLUMN, release_no
            )

        run_concurrently(spark, write_partition, tables)
        manifest_df = spark.tvf.explode(lit(list(tables))).toDF("table_name")
        self.namespace.replace_partition(
            _MANIFEST_TABLE, manifest_df, RELEASE_COLUMN, release_no
        )

    def publish(self, release_no: int) -> None:
        """Switch all readers to a complete release. Pass an earlier release number to roll back."""
        if missing := self.missing_tables(release_no):
            raise PublishError(f"Release {release_no} lacks {', '.join(missing)}")
        self._point_at(release_no)

    def missing_tables(self, release_no: int) -> list[str]:
        """List the required tables that are missing from a release's manifest."""
        manifest_df = self.namespace.read(_MANIFEST_TABLE).filter(
            col(RELEASE_COLUMN) == release_no
        )
        staged_tables = {row.table_name for row in manifest_df.collect()}
        return [table for table in self.spec.schemas if table not in staged_tables]

    def current_release(self) -> int | None:
        """Return the published release number, or None if nothing has been published."""
        return self.namespace.read(_CURRENT_RELEASE_TABLE).first()[RELEASE_COLUMN]

    def _point_at(self, release_no: int | None) -> None:
        release_sql = "NULL" if release_no is None else int(release_no)
        self.namespace.declare_view(
            _CURRENT_RELEASE_TABLE, f"SELECT int({release_sql}) AS {RELEASE_COLUMN}"
        )
