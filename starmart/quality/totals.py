"""Breakdown and reconciliation of the warehouse's monthly province totals."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmart.cases import DATE, DISTRICT, MEASURES, PROVINCE
from starmart.functions.counts import sum_counts, sum_count_columns
from starmart.operators.aggregate import grouped_mode, grouped_sum, drop_null_rows
from starmart.operators.reshape import unpivot_by_case, stack
from starmart.session import checkpoint
from starmart.spec import MONTHLY

_GROUP_KEYS = ["province_id", "month"]


def measure_duplicate_impact(reports: DataFrame) -> DataFrame:
    """Split each total into latest deliveries, earlier deliveries and duplicates of either.

    The lake is scanned once, and duplicates are aggregated map-side before the shuffle.
    """
    is_latest = col("received_at") == F.max("received_at").over(
        Window.partitionBy("report_id")
    )
    deliveries = (
        reports.groupBy(
            "report_id", "received_at", PROVINCE.key(), MONTHLY.period(DATE), *MEASURES
        )
        .count()
        .withColumn("is_latest", is_latest)
    )
    projections = [
        {"part": "if(is_latest, 'latest', 'resends')", "weight": 1},
        {"part": "'copies'", "weight": "count - 1"},
    ]
    components = stack(
        drop_null_rows(deliveries, *_GROUP_KEYS), [*_GROUP_KEYS, *MEASURES], projections
    )
    sums = (
        components.filter("weight > 0")
        .groupBy(*_GROUP_KEYS, "part")
        .agg(*sum_count_columns(MEASURES, "weight"))
    )
    return _build_case_breakdown(
        sums,
        loaded_total=sum_counts("total"),
        single_total=_sum_component("latest"),
        from_resends=_sum_component("resends"),
        from_copies=_sum_component("copies"),
    )


def reconcile_levels(reports: DataFrame) -> DataFrame:
    """Reconcile each province total against the totals of the districts that belong to it.

    A district's home province is the most frequent one among its rows. The residual after
    subtracting those districts and rows without a district is ``unexplained``: it comes from rows
    reported under a province other than their district's home.
    """
    monthly_totals = checkpoint(
        drop_null_rows(reports, DATE)
        .groupBy(PROVINCE.key(), DISTRICT.key(), MONTHLY.period(DATE))
        .agg(count("*").alias("rows"), *sum_count_columns(MEASURES))
    )
    home_provinces = grouped_mode(
        monthly_totals, ["district_id"], ["province_id"], "rows"
    ).toDF("district_id", "home")
    projections = [
        {
            "province_id": "province_id",
            "part": "nvl2(district_id, 'assigned', 'unassigned')",
        },
        {"province_id": "home", "part": "'at_home'"},
    ]
    components = stack(
        monthly_totals.join(home_provinces, "district_id", "left"),
        ["month", *MEASURES],
        projections,
    )
    return _build_case_breakdown(
        grouped_sum(components, [*_GROUP_KEYS, "part"], MEASURES),
        province_total=_sum_component("assigned") + _sum_component("unassigned"),
        unassigned=_sum_component("unassigned"),
        district_total=_sum_component("at_home"),
        unexplained=_sum_component("assigned") - _sum_component("at_home"),
    )


def _sum_component(name: str) -> Column:
    return sum_counts("total", where=col("part") == name)


def _build_case_breakdown(
    component_sums: DataFrame, **aggregations: Column
) -> DataFrame:
    """Unpivot wide component sums and apply ``aggregations`` per province, month and case."""
    return (
        unpivot_by_case(component_sums, [*_GROUP_KEYS, "part"], MEASURES)
        .groupBy(*_GROUP_KEYS, "case_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
