"""Segmentation of each area's daily curve into epidemic waves."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    explode_outer,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    unix_date,
    when,
)

from starmart.functions.dates import DAYS_PER_WEEK
from starmart.models.fitting import dampen_outliers
from starmart.plans.reports import AREA_KEYS, REPORT_DATE, rollup_cases_by_level

# A wave starts and ends at this fraction of the height from the adjacent trough to the peak.
_WAVE_BOUNDARY_FRACTION = 0.1


def find_waves(
    reports: DataFrame,
    smoothing_days: int = 21,
    min_ratio: float = 1.25,
    num_std_errors: float = 1.0,
) -> DataFrame:
    """Return the onset, peak and end of every wave in each province and district.

    The curve is a centred moving average over reported days; unreported days are missing, not zero.
    A rise or fall counts only if its endpoints differ by a factor of ``min_ratio`` after allowing
    each a margin of ``num_std_errors`` standard errors. Outlier days are downweighted in the curve.

    ``onset_date`` is null for a wave already under way on the first day. ``end_date`` is null
    until a decline is confirmed, and can move later while the curve keeps falling.
    ``peak_level`` is in cases per reported day, and ``cases`` is the raw sum over the wave.
    """
    curves = _smooth_curves(reports, smoothing_days // 2, num_std_errors)
    points, peak = col("points"), col("peak")
    start_index = (col("wave_no") - 1) * 2
    trough_candidates = F.filter(
        points,
        lambda p: (p[REPORT_DATE] < peak[REPORT_DATE])
        & (p.high * min_ratio < peak.low),
    )
    first_trough = array_min(
        transform(trough_candidates, lambda p: struct(p.high, p.alias("point")))
    )
    trough = when(start_index == 0, first_trough.point).otherwise(
        get("turns", start_index)
    )
    waves = (
        curves.withColumn("turns", _find_turning_points(points, min_ratio))
        .withColumn(
            "wave_no", explode_outer(_one_based_range(floor(size("turns") / 2)))
        )
        .filter(isnotnull("wave_no"))
        .withColumn("peak", get("turns", start_index + 1))
        .withColumn("trough_before", trough)
        .withColumn("trough_after", get("turns", start_index + 2))
        .filter(isnotnull("trough_before") | isnotnull("trough_after"))
    )
    baseline_before = F.filter(
        points,
        lambda p: (p[REPORT_DATE] < peak[REPORT_DATE])
        & _is_near_baseline(p, "trough_before"),
    )
    baseline_after = F.filter(
        points,
        lambda p: (p[REPORT_DATE] > peak[REPORT_DATE])
        & _is_near_baseline(p, "trough_after"),
    )
    onset = col("onset_date")
    end = col("end_date")
    wave_points = F.filter(
        points, lambda p: coalesce(p[REPORT_DATE].between(onset, end), lit(True))
    )
    return waves.withColumns(
        {
            "onset_date": date_add(array_max(baseline_before[REPORT_DATE]), 1),
            "end_date": array_min(baseline_after[REPORT_DATE]),
        }
    ).select(
        *AREA_KEYS,
        "wave_no",
        onset,
        peak[REPORT_DATE].alias("peak_date"),
        end,
        peak["level"].alias("peak_level"),
        aggregate(
            wave_points["cases"], lit(0).cast("bigint"), lambda acc, x: acc + x
        ).alias("cases"),
    )


def _smooth_curves(
    reports: DataFrame, half_window_days: int, num_std_errors: float
) -> DataFrame:
    """Return a date-sorted array of smoothed points per area, bounded in size by the date range."""
    daily = (
        rollup_cases_by_level(reports)
        .groupBy(*AREA_KEYS, REPORT_DATE)
        .agg(F.sum("cases").alias("cases"))
        .withColumn("day_no", unix_date(REPORT_DATE))
    )
    outlier_window = (
        Window.partitionBy(*AREA_KEYS)
        .orderBy("day_no")
        .rowsBetween(-DAYS_PER_WEEK, DAYS_PER_WEEK)
    )
    smoothing_window = (
        Window.partitionBy(*AREA_KEYS)
        .orderBy("day_no")
        .rangeBetween(-half_window_days, half_window_days)
    )
    level = col("level")
    observed_variance = col("mean_square") - col("level") ** 2
    # Assume at least Poisson variance, even if a few days happen to have similar counts.
    variance = greatest(observed_variance, level + 1)
    margin = num_std_errors * sqrt(variance / greatest(col("days") - 1, lit(1)))
    bounds = (level - margin).alias("low"), (level + margin).alias("high")
    point = struct(REPORT_DATE, "cases", level, *bounds)
    return (
        dampen_outliers(daily, outlier_window, tempered="cases")
        .withColumns(
            {
                "days": count("*").over(smoothing_window),
                "level": greatest(avg("tempered").over(smoothing_window), lit(0.0)),
                "mean_square": avg(col("tempered") ** 2).over(smoothing_window),
            }
        )
        .groupBy(*AREA_KEYS)
        .agg(sort_array(collect_list(point)).alias("points"))
    )


def _find_turning_points(points: Column, min_ratio: float) -> Column:
    """Return the first point, then alternating peaks and troughs. The last one is unconfirmed."""

    def make_state(extremum: Column, turning_points: Column) -> Column:
        return struct(extremum.alias("extreme"), turning_points.alias("turns"))

    def append_extremum(acc: Column) -> Column:
        return array_append(acc["turns"], acc["extreme"])

    def update_state(acc: Column, point: Column) -> Column:
        extremum = acc["extreme"]
        turning_points = acc["turns"]
        reversal = make_state(point, append_extremum(acc))
        continuation = make_state(point, turning_points)
        rising = (
            when(point["high"] * min_ratio < extremum["low"], reversal)
            .when(point["low"] > extremum["low"], continuation)
            .otherwise(acc)
        )
        falling = (
            when(point["low"] > extremum["high"] * min_ratio, reversal)
            .when(point["high"] < extremum["high"], continuation)
            .otherwise(acc)
        )
        return when(size(turning_points) % 2 == 1, rising).otherwise(falling)

    initial_state = make_state(get(points, 0), F.slice(points, 1, 1))
    return aggregate(points, initial_state, update_state, append_extremum)


def _is_near_baseline(point: Column, trough_col: str) -> Column:
    baseline = col(trough_col)["level"]
    return (
        point["level"]
        <= baseline + (col("peak")["level"] - baseline) * _WAVE_BOUNDARY_FRACTION
    )


def _one_based_range(end: Column) -> Column:
    return when(end > 0, sequence(lit(1), end.cast("int")))
