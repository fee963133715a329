"""Case outcome metrics: active isolations, fatality ratios and the lag from cases to deaths."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    expr,
    first,
    get,
    isnotnull,
    last,
    lit,
    sequence,
    stddev_pop,
    when,
)

from starmart.cases import (
    DATE,
    DEATH_DETAILS,
    DISTRICT,
    ENTRY_DETAILS,
    MEASURES,
    PROVINCE,
    RELEASE_DETAILS,
    STATUS_MEASURES,
    find_measure,
)
from starmart.functions.counts import safe_ratio, sum_counts, sum_count_columns
from starmart.functions.dates import DAYS_PER_WEEK
from starmart.functions.text import literal
from starmart.operators.aggregate import drop_null_rows
from starmart.operators.calendar import fill_missing_days
from starmart.operators.reshape import stack
from starmart.plans.reports import REPORT_DATE, aggregate_daily, sum_new_cases
from starmart.session import checkpoint
from starmart.spec import YEARLY


def compute_fatality_ratio(reports: DataFrame) -> DataFrame:
    """Compute the ratio of deaths to closed cases by year and status, per district and nationwide.

    The national ratio includes rows without a district.
    """
    yearly_totals = checkpoint(
        drop_null_rows(reports, DATE)
        .groupBy(DISTRICT.key(), YEARLY.period(DATE))
        .agg(*sum_count_columns(MEASURES))
    )
    status_exprs = [
        {
            "status_name": literal(s),
            "deaths": find_measure(s, DEATH_DETAILS),
            "closed": _outflow_sql(s),
        }
        for s in STATUS_MEASURES
    ]
    district_outcomes = stack(yearly_totals, ["district_id", "year"], status_exprs)
    group_keys = ["year", "status_name"]
    national_ratios = district_outcomes.groupBy(*group_keys).agg(
        safe_ratio(F.sum("deaths"), F.sum("closed")).alias("national_ratio")
    )
    return (
        drop_null_rows(district_outcomes, "district_id")
        .withColumn("ratio", safe_ratio(col("deaths"), col("closed")))
        .join(national_ratios, group_keys)
        .select(
            "district_id", *group_keys, "deaths", "closed", "ratio", "national_ratio"
        )
    )


def compute_active_isolations(reports: DataFrame) -> DataFrame:
    """Count the people in isolation or quarantine per district, status and day, floored at 0.

    Flooring a running balance at 0 each day is equivalent to subtracting its running minimum, when
    negative, from the unfloored balance. Two window functions compute this without recursion.
    """
    entry_measures = {
        s: find_measure(s, ENTRY_DETAILS)
        for s in STATUS_MEASURES
        if find_measure(s, ENTRY_DETAILS)
    }
    cumulative_window = Window.partitionBy("district_id").orderBy(REPORT_DATE)
    net_changes = {
        s: expr(f"{entry_col} - ({_outflow_sql(s)})")
        for s, entry_col in entry_measures.items()
    }
    balances = (
        aggregate_daily(reports, DISTRICT, *sum_count_columns(MEASURES))
        .withColumns(
            {
                f"{s}_balance": F.sum(net_changes[s]).over(cumulative_window)
                for s in entry_measures
            }
        )
        .withColumns(
            {
                f"{s}_lowest": F.min(f"{s}_balance").over(cumulative_window)
                for s in entry_measures
            }
        )
    )
    status_exprs = [
        {
            "status_name": literal(s),
            REPORT_DATE: REPORT_DATE,
            "entered": entry_col,
            "exited": _outflow_sql(s),
            "active": f"{s}_balance - least({s}_lowest, 0)",
        }
        for s, entry_col in entry_measures.items()
    ]
    return stack(balances, ["district_id"], status_exprs)


def compute_death_lag_correlations(
    reports: DataFrame, max_lag_days: int = 28
) -> DataFrame:
    """Correlate each province's seven-day rolling sums of cases and confirmed deaths at each lag.

    The correlation is null if either series is constant or there are fewer than two pairs.
    """
    count_cols = ["cases", "deaths"]
    deaths = sum_counts(find_measure("confirmation", DEATH_DETAILS)).alias("deaths")
    province_window = Window.partitionBy("province_id").orderBy(REPORT_DATE)
    week_window = province_window.rowsBetween(1 - DAYS_PER_WEEK, 0)
    is_full_week = count("*").over(week_window) == DAYS_PER_WEEK
    daily = aggregate_daily(reports, PROVINCE, sum_new_cases(), deaths)
    rolling_sums = fill_missing_days(
        daily, ["province_id"], REPORT_DATE, count_cols
    ).select(
        "province_id",
        REPORT_DATE,
        when(is_full_week, F.sum("cases").over(week_window)).alias("cases"),
        F.sum("deaths").over(week_window).alias("deaths"),
    )
    # Shift by the first case count and the last death count, which are paired at every lag. This
    # avoids losing floating-point precision to a large offset, such as a data entry error.
    unbounded_window = province_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    shifted_cols = {
        "cases": col("cases") - first("cases", ignorenulls=True).over(unbounded_window),
        "deaths": col("deaths") - last("deaths").over(unbounded_window),
    }
    # Keep unpaired days as nulls so that every province has an output row for every lag.
    deaths_at_lag = get("coming_deaths", "lag_days")
    is_paired = isnotnull("cases") & deaths_at_lag.isNotNull()
    future_deaths = collect_list("deaths").over(
        province_window.rowsBetween(0, max_lag_days)
    )
    pairs = (
        rolling_sums.withColumns(shifted_cols)
        .withColumn("coming_deaths", future_deaths)
        .withColumn("lag_days", explode(sequence(lit(0), lit(max_lag_days))))
        .withColumns(
            {"x": when(is_paired, col("cases")), "y": when(is_paired, deaths_at_lag)}
        )
    )
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    pearson = safe_ratio(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return pairs.groupBy("province_id", "lag_days").agg(
        count("x").alias("pairs"), when(both_vary, pearson).alias("correlation")
    )


def _outflow_sql(status: str) -> str:
    return f"{find_measure(status, RELEASE_DETAILS)} + {find_measure(status, DEATH_DETAILS)}"
