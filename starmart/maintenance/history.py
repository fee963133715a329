"""Track the change history of district attributes and published totals."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    nullifzero,
    struct,
    when,
)

from starmart.cases import DATE, DISTRICT, MEASURES, PROVINCE
from starmart.functions.counts import sum_count_columns
from starmart.functions.dates import month_label
from starmart.operators.aggregate import grouped_sum, drop_null_rows
from starmart.operators.reshape import unpivot_by_case
from starmart.plans.reports import REPORT_DATE, filter_valid_reports
from starmart.spec import MONTHLY

_TRACKED_COLUMNS = ["province_id", "district_name"]


def get_current_districts(reports: DataFrame) -> DataFrame:
    """Return one row per district code, with its most recently received province and name."""
    # A numeric ordering key lets Spark use hash aggregation; a struct would require a sort.
    elapsed = col("received_at") - lit("2000-01-01").cast("timestamp_ntz")
    micros = (elapsed.cast("decimal(18, 6)") * 10**6).cast("bigint")
    arrival_order = micros * lit(Decimal(2**64)) + col("report_id")
    variants = (
        drop_null_rows(reports, DISTRICT.code)
        .withColumnsRenamed(DISTRICT.dimension_columns)
        .groupBy("district_id", *_TRACKED_COLUMNS)
        .agg(F.max(arrival_order).alias("last_seen"))
    )
    return variants.groupBy("district_id").agg(
        *map(_latest_non_null, _TRACKED_COLUMNS),
        count_distinct("district_name").alias("name_count"),
        count_distinct("province_id").alias("province_count"),
    )


def build_district_versions(reports: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each district's province and name.

    Each day's state is its most frequent (province, name) pair. ``valid_to`` is exclusive, and
    null for the current version.
    """
    changes = _aggregate_versioned_days(reports, []).filter("is_change")
    valid_to = lead(REPORT_DATE).over(
        Window.partitionBy("district_id").orderBy(REPORT_DATE)
    )
    validity_columns = [
        col(REPORT_DATE).alias("valid_from"),
        valid_to.alias("valid_to"),
    ]
    return changes.select("district_id", "version", "state.*", *validity_columns)


def compute_totals_by_version(reports: DataFrame) -> DataFrame:
    """Return monthly district totals, attributing each day to the district version then in effect.

    Days before a district's first version get a null version. Versions and totals are computed in
    a single pass over the lake, which avoids a join.
    """
    daily_totals = _aggregate_versioned_days(reports, MEASURES).withColumn(
        "month", month_label(REPORT_DATE)
    )
    monthly_totals = daily_totals.groupBy(
        "district_id", "version", "month", "state"
    ).agg(*sum_count_columns(MEASURES))
    keys = ["district_id", "version", "month"]
    return unpivot_by_case(monthly_totals, [*keys, "state"], MEASURES).select(
        *keys, "case_id", "state.*", "total"
    )


def compute_total_vintages(reports: DataFrame) -> DataFrame:
    """Return each monthly province total as of every date on which reports for it arrived."""
    known_on = col("received_at").cast("date").alias("known_on")
    daily_increments = grouped_sum(
        reports, [PROVINCE.key(), MONTHLY.period(DATE), known_on], MEASURES
    )
    keys = ["province_id", "month", "case_id"]
    window = Window.partitionBy(*keys)
    return unpivot_by_case(
        daily_increments, ["province_id", "month", "known_on"], MEASURES, added="{}"
    ).select(
        *keys,
        "known_on",
        "added",
        F.sum("added").over(window.orderBy("known_on")).alias("total"),
        F.sum("added").over(window).alias("final_total"),
    )


def _aggregate_versioned_days(reports: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Aggregate by district and day, adding the ``state`` and ``version`` in effect on that day."""
    column_mapping = {PROVINCE.code: "province_id", DISTRICT.label: "district_name"}
    has_state = isnotnull("province_id") & isnotnull("district_name")
    state_sort_key = when(
        has_state, struct(-col("rows"), struct(*_TRACKED_COLUMNS).alias("state"))
    )
    window = Window.partitionBy("district_id").orderBy(REPORT_DATE)
    return (
        filter_valid_reports(reports, DISTRICT)
        .withColumnsRenamed(column_mapping)
        .groupBy("district_id", REPORT_DATE, *_TRACKED_COLUMNS)
        .agg(count("*").alias("rows"), *sum_count_columns(measures))
        .groupBy("district_id", REPORT_DATE)
        .agg(
            F.min(state_sort_key)["state"].alias("state"), *sum_count_columns(measures)
        )
        .withColumn("state", last("state", True).over(window))
        .withColumn("is_change", ~col("state").eqNullSafe(lag("state").over(window)))
        .withColumn(
            "version", nullifzero(count_if("is_change").over(window)).cast("int")
        )
    )


def _latest_non_null(column: str) -> Column:
    return max_by(column, when(isnotnull(column), col("last_seen"))).alias(column)
