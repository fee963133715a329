"""Star schema specification: date column, area levels, measures and time grains."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, substring
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

CASE_DIMENSION = "dim_case"


@dataclass(frozen=True)
class TimeGrain:
    """An aggregation period for facts, defined by a prefix of the date string.

    Dates are never parsed here: a malformed date forms its own period, so its counts are kept.
    """

    name: str
    column: str
    width: int | None = None

    def period(self, date: Column | str) -> Column:
        """Return the date string's period, aliased to the fact table's column name."""
        date_col = col(date) if isinstance(date, str) else date
        return (
            date_col if self.width is None else substring(date_col, 1, self.width)
        ).alias(self.column)


DAILY = TimeGrain("daily", "date")
MONTHLY = TimeGrain("monthly", "month", width=7)
YEARLY = TimeGrain("yearly", "year", width=4)


@dataclass(frozen=True)
class AreaLevel:
    """A level of the geographic hierarchy, with the lake columns that hold its code and name."""

    name: str
    code: str
    label: str
    parent: AreaLevel | None = None

    @property
    def id_column(self) -> str:
        return f"{self.name}_id"

    @property
    def name_column(self) -> str:
        return f"{self.name}_name"

    @property
    def dimension(self) -> str:
        return f"dim_{self.name}"

    @property
    def dimension_columns(self) -> dict[str, str]:
        """A mapping from lake columns to dimension columns, in dimension column order."""
        parent = {self.parent.code: self.parent.id_column} if self.parent else {}
        return {self.code: self.id_column, **parent, self.label: self.name_column}

    def key(self) -> Column:
        """Return the lake's code column aliased to its warehouse name."""
        return col(self.code).alias(self.id_column)

    def fact(self, grain: TimeGrain) -> str:
        """Return the name of this level's fact table at the given grain."""
        return f"fact_{self.name}_{grain.name}"


@dataclass(frozen=True)
class StarSpec:
    """Defines how a wide table of counts maps to dimensions and facts. Column names are lowercase.

    Measures are sorted alphabetically, and a measure's 1-based position is its case id.
    """

    date: str
    levels: tuple[AreaLevel, ...]
    measures: tuple[str, ...]
    grains: tuple[TimeGrain, ...] = (DAILY, MONTHLY, YEARLY)

    def __post_init__(self) -> None:
        if not (self.levels and self.measures and self.grains):
            raise ValueError(
                "A star needs at least one area level, measure and time grain"
            )
        object.__setattr__(self, "measures", tuple(sorted(set(self.measures))))

    @property
    def area_columns(self) -> tuple[str, ...]:
        """The lake's area code and name columns."""
        names = (name for level in self.levels for name in level.dimension_columns)
        return tuple(dict.fromkeys(names))

    @property
    def columns(self) -> tuple[str, ...]:
        """All lake columns required for a load."""
        return (self.date, *self.area_columns, *self.measures)

    @property
    def dimension_schemas(self) -> dict[str, StructType]:
        """The schema of each dimension table."""
        string_type = StringType()
        area_schemas = {
            level.dimension: _build_schema(
                dict.fromkeys(level.dimension_columns.values(), string_type)
            )
            for level in self.levels
        }
        case_fields = {
            "id": IntegerType(),
            "status_name": string_type,
            "status_detail": string_type,
            "status": string_type,
        }
        return {**area_schemas, CASE_DIMENSION: _build_schema(case_fields)}

    @property
    def fact_schemas(self) -> dict[str, StructType]:
        """The schema of each fact table."""
        return {
            level.fact(grain): fact_schema(level, grain)
            for level in self.levels
            for grain in self.grains
        }

    @property
    def schemas(self) -> dict[str, StructType]:
        """The schema of every table, dimensions first."""
        return {**self.dimension_schemas, **self.fact_schemas}


def fact_schema(level: AreaLevel, grain: TimeGrain) -> StructType:
    """Return the fact table schema for an area level and time grain."""
    return _build_schema(
        {
            "id": LongType(),
            level.id_column: StringType(),
            "case_id": IntegerType(),
            grain.column: StringType(),
            "total": LongType(),
        }
    )


def _build_schema(column_types: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )
