"""Consistency checks across the stored tables of a star schema.

Loads are not atomic across tables, so an interrupted load leaves a mix of old and new tables.
These checks detect a partially loaded warehouse before consumers read it.
"""

from collections.abc import Callable
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    shiftright,
    when,
    zeroifnull,
)

from starmart.cases import CASE_STAR
from starmart.functions.text import literal
from starmart.operators.partitioning import reduce_by_key
from starmart.operators.reshape import stack
from starmart.plans.contents import stacked_star
from starmart.session import checkpoint
from starmart.sources.base import Source
from starmart.spec import CASE_DIMENSION, AreaLevel, StarSpec, TimeGrain

_TABLE_KEYS = ["warehouse_id", "table_name"]


def audit_star(warehouse: Source, spec: StarSpec = CASE_STAR) -> DataFrame:
    """Return (table_name, problem, violations) for one stored warehouse; see ``audit_rows``."""
    df = stacked_star(warehouse, spec).withColumn("warehouse_id", lit(0))
    return audit_rows(df, spec).drop("warehouse_id")


def audit_rows(
    df: DataFrame, spec: StarSpec = CASE_STAR, min_areas: int = 3
) -> DataFrame:
    """Count violations per table in a dump of warehouses. A complete load yields no rows.

    ``df`` has the ``stacked_star`` schema plus a ``warehouse_id``. The violation types are:

    - ``empty_table``: the table is empty although other tables imply it should have rows.
    - ``null_value``: fact rows with a null id, area, case, period or total.
    - ``id_gap``, ``repeated_id``: ids missing between 1 and the maximum, and rows whose id is a
      duplicate or below 1.
    - ``unknown_area``, ``unknown_case``: fact rows with no matching dimension key.
    - ``repeated_key``: duplicate rows for the same area, case and period.
    - ``grain_mismatch``: totals that differ from the rollup of the next finer grain.
    - ``level_mismatch``: periods and cases whose sum differs from the parent level's. If null codes
      could explain the difference, only those present for at least ``min_areas`` areas at one
      level and absent from the other are counted.
    """
    area_id = _lookup_by_fact_table(spec, lambda level, _: col(level.id_column)).alias(
        "area_id"
    )
    facts = df.filter(col("table_name").isin(*spec.fact_schemas)).select(
        *_TABLE_KEYS,
        "id",
        area_id,
        "case_id",
        "period",
        col("total").cast("decimal(28, 0)"),
    )
    has_null = reduce(or_, map(isnull, facts.columns))
    fact_counts = checkpoint(
        facts.groupBy(*_TABLE_KEYS, "area_id", "case_id").agg(
            count("*").alias("rows"), count_if(has_null).alias("null_value")
        )
    )
    dim_keys = checkpoint(_distinct_dimension_keys(df, spec))
    violations = [
        _unpivot_violations(fact_counts, "null_value"),
        _find_empty_tables(fact_counts, dim_keys, spec),
        _find_id_violations(df),
        _find_orphan_keys(fact_counts, dim_keys, spec),
        _find_cell_violations(facts, spec),
        _find_level_mismatches(facts, dim_keys, spec, min_areas),
    ]
    return (
        reduce(DataFrame.union, violations)
        .groupBy(*_TABLE_KEYS, "problem")
        .agg(F.sum("violations").alias("violations"))
    )


def _lookup_by_fact_table(
    spec: StarSpec, value_fn: Callable[[AreaLevel, TimeGrain], object]
) -> Column:
    """Return ``value_fn(level, grain)`` for each row's fact table."""
    branches = (
        when(col("table_name") == level.fact(grain), value_fn(level, grain))
        for level in spec.levels
        for grain in spec.grains
    )
    return coalesce(*branches)


def _unpivot_violations(counts: DataFrame, *columns: str) -> DataFrame:
    """Unpivot violation count columns into (problem, violations) rows, keeping positive counts."""
    projections = [
        {"problem": literal(name), "violations": f"bigint({name})"} for name in columns
    ]
    return stack(counts, _TABLE_KEYS, projections).filter("violations > 0")


def _distinct_dimension_keys(df: DataFrame, spec: StarSpec) -> DataFrame:
    """Return the distinct keys of every dimension, cast to string."""
    keys = {level.dimension: level.id_column for level in spec.levels} | {
        CASE_DIMENSION: "id"
    }
    table = col("table_name")
    dim_key = coalesce(
        *(when(table == t, col(key).cast("string")) for t, key in keys.items())
    )
    return (
        df.filter(table.isin(*keys))
        .select(*_TABLE_KEYS, dim_key.alias("member"))
        .distinct()
    )


def _find_empty_tables(
    fact_counts: DataFrame, dim_keys: DataFrame, spec: StarSpec
) -> DataFrame:
    def get_required_tables(level: AreaLevel) -> Column:
        return lit([CASE_DIMENSION, level.dimension, *map(level.fact, spec.grains)])

    fact_tables = fact_counts.select(*_TABLE_KEYS).distinct()
    table = col("table_name")
    dim_branches = (
        when(table == level.dimension, get_required_tables(level))
        for level in spec.levels
    )
    required = coalesce(
        _lookup_by_fact_table(spec, lambda level, _: get_required_tables(level)),
        *dim_branches,
    )
    populated = fact_tables.union(
        dim_keys.filter("member IS NOT NULL").select(*_TABLE_KEYS).distinct()
    )
    expected = populated.select("warehouse_id", explode(required).alias("table_name"))
    empty = expected.subtract(fact_tables.union(dim_keys.select(*_TABLE_KEYS)))
    return _unpivot_violations(empty.withColumn("empty_table", lit(1)), "empty_table")


def _find_id_violations(df: DataFrame) -> DataFrame:
    """Count missing and duplicate ids using bitmaps, so 64 consecutive ids shuffle as one row."""
    bitmask = expr("if(id > 0, shiftleft(1L, int(id % 64)), 0L)")
    bitmaps = (
        df.filter("id IS NOT NULL")
        .groupBy(*_TABLE_KEYS, shiftright("id", 6))
        .agg(
            bit_or(bitmask).alias("bits"),
            count("*").alias("rows"),
            F.max("id").alias("last_id"),
        )
    )
    distinct_count = F.sum(bit_count("bits"))
    counts = bitmaps.groupBy(*_TABLE_KEYS).agg(
        (F.max("last_id") - distinct_count).alias("id_gap"),
        (F.sum("rows") - distinct_count).alias("repeated_id"),
    )
    return _unpivot_violations(counts, "id_gap", "repeated_id")


def _find_orphan_keys(
    fact_counts: DataFrame, dim_keys: DataFrame, spec: StarSpec
) -> DataFrame:
    case_dimension = literal(CASE_DIMENSION)
    foreign_keys = [
        {"problem": "'unknown_area'", "dimension": "dimension", "member": "area_id"},
        {
            "problem": "'unknown_case'",
            "dimension": case_dimension,
            "member": "string(case_id)",
        },
    ]
    fact_counts = fact_counts.withColumn(
        "dimension", _lookup_by_fact_table(spec, lambda level, _: level.dimension)
    )
    join_keys = ["warehouse_id", "dimension", "member"]
    return (
        stack(fact_counts, [*_TABLE_KEYS, "rows"], foreign_keys)
        .filter("member IS NOT NULL")
        .join(dim_keys.toDF(*join_keys), join_keys, "left_anti")
        .select(*_TABLE_KEYS, "problem", "rows")
    )


def _find_cell_violations(facts: DataFrame, spec: StarSpec) -> DataFrame:
    """Find duplicate keys and rollup mismatches by aggregating rows at their grain and the next."""
    coarser = dict(pairwise(spec.grains))
    rollup_columns = {
        "next_table": _lookup_by_fact_table(
            spec, lambda level, g: coarser.get(g) and level.fact(coarser[g])
        ),
        "next_period": _lookup_by_fact_table(
            spec, lambda _, g: coarser.get(g, g).period("period")
        ),
    }
    projections = [
        {"table_name": "table_name", "period": "period", "is_own": True},
        {"table_name": "next_table", "period": "next_period", "is_own": False},
    ]
    cell_keys = ["warehouse_id", "area_id", "case_id"]

    def compare_grains(df: DataFrame) -> DataFrame:
        return _compare_cells(
            stack(df.withColumns(rollup_columns), [*cell_keys, "total"], projections),
            cell_keys,
        )

    cells = reduce_by_key(facts, cell_keys, compare_grains)
    has_finer_grain = _lookup_by_fact_table(
        spec, lambda _, grain: grain != spec.grains[0]
    )
    checks = {
        "repeated_key": col("own_rows") - 1,
        "grain_mismatch": has_finer_grain & col("differs"),
    }
    return _unpivot_violations(cells.withColumns(checks), *checks)


def _find_level_mismatches(
    facts: DataFrame, dim_keys: DataFrame, spec: StarSpec, min_areas: int
) -> DataFrame:
    child_levels = {level.parent: level for level in spec.levels}
    child_table = _lookup_by_fact_table(
        spec,
        lambda level, g: child_levels[level].fact(g) if level in child_levels else None,
    )
    projections = [
        {"table_name": "table_name", "is_own": True},
        {"table_name": "below", "is_own": False},
    ]
    cell_keys = ["warehouse_id", "case_id"]
    both_levels = stack(
        facts.withColumn("below", child_table),
        [*cell_keys, "period", "total"],
        projections,
    )
    cells = _compare_cells(both_levels, cell_keys)
    null_code_flags = (
        dim_keys.filter(col("table_name") != CASE_DIMENSION)
        .groupBy("warehouse_id")
        .agg(bool_or(isnull("member")).alias("has_null_codes"))
    )
    is_one_sided = (least("own_rows", "other_rows") == 0) & (
        greatest("own_rows", "other_rows") >= min_areas
    )
    mismatch = when(col("has_null_codes"), is_one_sided).otherwise(col("differs"))
    has_parent = _lookup_by_fact_table(
        spec, lambda level, _: level.parent in spec.levels
    )
    child_cells = cells.filter(has_parent).join(null_code_flags, "warehouse_id", "left")
    return _unpivot_violations(
        child_cells.withColumn("level_mismatch", mismatch), "level_mismatch"
    )


def _compare_cells(stacked: DataFrame, cell_keys: list[str]) -> DataFrame:
    """Count a table's own rows and its comparison rows per cell, and flag differing totals."""
    is_own = col("is_own")
    own_total, other_total = (
        F.sum(when(side, zeroifnull("total"))) for side in (is_own, ~is_own)
    )
    return (
        stacked.filter("table_name IS NOT NULL")
        .groupBy(*cell_keys, "table_name", "period")
        .agg(
            count_if(is_own).alias("own_rows"),
            count_if(~is_own).alias("other_rows"),
            (~own_total.eqNullSafe(other_total)).alias("differs"),
        )
    )
