"""Base interfaces for reading and writing tables."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmart.session import checkpoint, run_concurrently

# Column holding each row's target table name in ``replace_parts``.
PART_COLUMN = "part_of"


class Source(ABC):
    """A set of tables that can be read by name."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read the full table."""

    def snapshot(self, table: str) -> DataFrame:
        """Return the table in a form that is cheap to scan repeatedly."""
        return self.read(table)


class Store(Source):
    """A namespace whose tables can also be created and replaced."""

    @abstractmethod
    def create(self) -> None:
        """Create the namespace if it does not exist."""

    @abstractmethod
    def create_table(self, table: str, schema: StructType) -> None:
        """Create an empty table if it does not exist. An existing table is left unchanged."""

    @abstractmethod
    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table's data and schema. Retrying recovers from an interrupted write."""

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, lambda table: self.replace(table, tables[table]), tables
        )

    def replace_lake(self, table: str, df: DataFrame) -> None:
        """Overwrite a large table that has no key, in a layout that supports parallel reads."""
        self.replace(table, df)

    def replace_parts(self, df: DataFrame, tables: Mapping[str, Sequence[str]]) -> None:
        """Overwrite a lake and its side tables from a DataFrame too expensive to recompute.

        Rows are routed by ``PART_COLUMN``. ``tables`` maps each table to its SQL select list.
        """
        df = checkpoint(df)
        for table, columns in tables.items():
            self.replace_lake(
                table, df.filter(df[PART_COLUMN] == table).selectExpr(*columns)
            )


def compact_partitions(df: DataFrame) -> DataFrame:
    """Rebalance a small subset of a large table to avoid writing many small files."""
    return df.hint("rebalance")


def column_definitions(schema: StructType) -> str:
    """Return the column list of a CREATE TABLE statement, with every column nullable."""
    return schema.toNullable().toDDL()
