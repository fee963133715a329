"""Case count rankings: top districts per province and peak days per district."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, struct, when

from starmart.cases import DATE, DISTRICT, MEASURES, PROVINCE
from starmart.functions.counts import sum_count_columns
from starmart.operators.aggregate import grouped_sum
from starmart.operators.ranking import top_n_per_group
from starmart.operators.reshape import unpivot_by_case
from starmart.plans.reports import REPORT_DATE, aggregate_daily
from starmart.spec import MONTHLY


def rank_top_districts(reports: DataFrame, top_n: int = 5) -> DataFrame:
    """Rank the districts with the highest positive totals per province, month and case type.

    ``share`` is the district's fraction of its group's positive totals. The lowest code breaks ties.
    """
    monthly_totals = grouped_sum(
        reports, [PROVINCE.key(), MONTHLY.period(DATE), DISTRICT.key()], MEASURES
    )
    group_keys = ["province_id", "month"]
    partition_keys = [*group_keys, "case_id"]
    positive_totals = unpivot_by_case(
        monthly_totals, [*group_keys, "district_id"], MEASURES
    ).filter(col("total") > 0)
    top_districts = top_n_per_group(
        positive_totals, partition_keys, [desc("total"), "district_id"], top_n, "place"
    )
    positive_sums = [F.sum(greatest(name, lit(0))).alias(name) for name in MEASURES]
    province_totals = unpivot_by_case(
        monthly_totals.groupBy(*group_keys).agg(*positive_sums),
        group_keys,
        MEASURES,
        overall="{}",
    )
    share = col("total") / col("overall")
    return top_districts.join(province_totals, partition_keys).select(
        *partition_keys, "place", "district_id", "total", share.alias("share")
    )


def find_case_milestones(reports: DataFrame) -> DataFrame:
    """Find the first-case, peak and half-of-total dates per district and case type."""
    cumulative_window = Window.partitionBy("district_id").orderBy(REPORT_DATE)
    unbounded_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily = aggregate_daily(reports, DISTRICT, *sum_count_columns(MEASURES)).select(
        "*",
        *(
            F.sum(name).over(cumulative_window).alias(f"{name}_so_far")
            for name in MEASURES
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"{name}_total")
            for name in MEASURES
        ),
        *(
            F.max(name).over(unbounded_window).alias(f"{name}_peak")
            for name in MEASURES
        ),
    )
    district_milestones = daily.groupBy("district_id").agg(
        *map(_aggregate_milestones, MEASURES)
    )
    unpivoted = unpivot_by_case(
        district_milestones, ["district_id"], MEASURES, milestones="{}"
    )
    return unpivoted.select("district_id", "case_id", "milestones.*")


def _aggregate_milestones(measure: str) -> Column:
    count = col(measure)
    cumulative, total, peak = (
        col(f"{measure}_{suffix}") for suffix in ("so_far", "total", "peak")
    )
    return struct(
        F.max(total).alias("total"),
        _first_day(count > 0).alias("first_date"),
        _first_day(count == peak).alias("peak_date"),
        F.max(peak).alias("peak_total"),
        _first_day((total > 0) & (cumulative >= total - cumulative)).alias("half_date"),
    ).alias(measure)


def _first_day(condition: Column) -> Column:
    return F.min(when(condition, col(REPORT_DATE)))
