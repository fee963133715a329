"""Data profiling for the lake: exact column statistics and sketch-based approximations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import IntegralType

from starmart.cases import DATE, MEASURES, PROVINCE
from starmart.functions.counts import sum_counts
from starmart.functions.text import literal, quoted
from starmart.operators.aggregate import drop_null_rows
from starmart.operators.reshape import unpivot_by_case, stack
from starmart.spec import MONTHLY, YEARLY

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# About 1% standard error in distinct counts.
_HLL_BITS = 13
# About 0.04% rank error at 99% confidence.
_KLL_SIZE = 8192
# Pre-aggregate each province's sketches into this many groups so no single task merges them all.
_MERGE_GROUPS = 256


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's null count, exact distinct count, min, max and mode in a single scan.

    Integer columns are ordered numerically, all others as strings. Ties for the mode resolve to the
    smallest value.
    """
    projections = [
        (
            {
                "index": index,
                "text": "string(NULL)",
                "number": f"bigint({quoted(name)})",
            }
            if isinstance(df.schema[name].dataType, IntegralType)
            else {
                "index": index,
                "text": f"string({quoted(name)})",
                "number": "bigint(NULL)",
            }
        )
        for index, name in enumerate(columns)
    ]
    frequencies = stack(df, [], projections).groupBy("index", "text", "number").count()
    # Add a zero-count placeholder per column so that an empty table still produces a profile.
    indexes = df.sparkSession.range(0, len(columns), numPartitions=1)
    placeholders = indexes.selectExpr("int(id)", "NULL", "NULL", "0")
    value = coalesce("text", col("number").cast("string"))
    mode_sort_key = struct(-col("count"), "number", value.alias("value"))
    mode = F.min(when(value.isNotNull(), mode_sort_key))
    return (
        frequencies.union(placeholders)
        .groupBy(get(lit(list(columns)), "index").alias("column_name"))
        .agg(
            sum_counts("count").alias("row_count"),
            sum_counts("count", where=value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            coalesce(F.min("text"), F.min("number").cast("string")).alias("min_value"),
            coalesce(F.max("text"), F.max("number").cast("string")).alias("max_value"),
            mode["value"].alias("top_value"),
            F.max(when(value.isNotNull(), col("count")).otherwise(0)).alias(
                "top_count"
            ),
        )
    )


def estimate_distinct_counts(reports: DataFrame) -> DataFrame:
    """Estimate the distinct clinics and reports per province, by month, by year and overall.

    HyperLogLog sketches are built once at the monthly grain and unioned for longer periods.
    """
    sketch_columns = {"clinics": "clinic_id", "reports": "report_id"}
    monthly_sketches = (
        drop_null_rows(reports, DATE, PROVINCE.code)
        .groupBy(PROVINCE.key(), MONTHLY.period(DATE))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(column, _HLL_BITS).alias(name)
                for name, column in sketch_columns.items()
            ),
        )
        .withColumn("year", YEARLY.period("month"))
    )
    periods = {"month": "month", "year": "year", "all": "'all'"}
    grains = [
        {"time_grain": literal(grain), "period": period}
        for grain, period in periods.items()
    ]
    return (
        stack(monthly_sketches, ["province_id", "row_count", *sketch_columns], grains)
        .groupBy("province_id", "time_grain", "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in sketch_columns
            ),
        )
    )


def estimate_measure_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of each measure per province.

    KLL sketches store 64-bit values exactly, so every estimate is a count that was reported. Their
    sampling is nondeterministic, so a rerun may return a different value of similar rank for large groups.
    """
    partial_sketches = (
        drop_null_rows(reports, PROVINCE.code)
        .withColumn("merge_group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy(PROVINCE.key(), "merge_group")
        .agg(
            *(kll_sketch_agg_bigint(name, _KLL_SIZE).alias(name) for name in MEASURES),
            *(count(name).alias(f"{name}_count") for name in MEASURES),
            *(F.max(name).alias(f"{name}_max") for name in MEASURES),
        )
    )
    column_templates = {
        "sketch": "{}",
        "value_count": "{}_count",
        "max_value": "{}_max",
    }
    sketches = unpivot_by_case(
        partial_sketches, ["province_id"], MEASURES, **column_templates
    )
    merged_sketches = (
        sketches.filter(col("value_count") > 0)
        .groupBy("province_id", "case_id")
        .agg(
            kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
            F.sum("value_count").alias("value_count"),
            F.max("max_value").alias("max_value"),
        )
    )
    estimates = [
        kll_sketch_get_quantile_bigint("sketch", lit(quantile)).alias(name)
        for name, quantile in QUANTILES.items()
    ]
    return merged_sketches.select(
        "province_id", "case_id", "value_count", *estimates, "max_value"
    )
