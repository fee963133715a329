"""One-week-ahead forecasts of new cases and surge probability per district.

A single model is trained across all districts on the weeks before ``test_from`` and scores every
week from then on. Features use only earlier weeks, so the result is a backtest.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    when,
    zeroifnull,
)

from starmart.analytics.incidence import WEEKLY_INCIDENCE_THRESHOLD
from starmart.cases import (
    DISTRICT,
    ENTRY_DETAILS,
    NEW_CASES,
    RELEASE_DETAILS,
    find_measure,
)
from starmart.functions.counts import INCIDENCE_SCALE, meets_incidence_threshold
from starmart.functions.dates import DAYS_PER_WEEK, week_start
from starmart.models.fitting import (
    TEST_START_DATE,
    robust_sum,
    fit_linear,
    fit_logistic,
    dampen_outliers,
)
from starmart.operators.calendar import fill_missing_days
from starmart.plans.reports import (
    REPORT_DATE,
    filter_valid_reports,
    sum_new_cases,
    get_populated_districts,
)
from starmart.session import checkpoint

# Number of weekly lags per signal. Quarantined contacts correlate with new cases and reduce noise;
# releases are a lagging indicator, which distinguishes a rising wave from a falling one.
_LAGS = {"level": 4, "rows": 4, "contacts": 1, "releases": 1}
_LAG_FEATURES = {
    f"{name}_{lag}": (name, lag) for name in _LAGS for lag in range(1, _LAGS[name] + 1)
}
_FEATURES = [*_LAG_FEATURES, "national_growth"]
_SIGNAL_MEASURES = {
    "level": NEW_CASES,
    "contacts": find_measure("closecontact", ENTRY_DETAILS),
    "releases": find_measure("suspect", RELEASE_DETAILS),
}

_PANEL_KEYS = ("district_id", "week_start")


def forecast_cases(reports: DataFrame, test_from: date = TEST_START_DATE) -> DataFrame:
    """Forecast weekly cases for each district that reported before ``test_from``.

    Uses a linear regression on log-transformed counts, weighted by case volume because error is
    measured in cases. Falls back to the previous week's level if there is too little training data.
    """
    weekly_signals = checkpoint(_compute_weekly_signals(reports))
    is_train = col("week_start") < lit(test_from)
    train_districts = weekly_signals.filter(is_train).select("district_id").distinct()
    panel = _build_feature_panel(weekly_signals, train_districts, test_from).withColumn(
        "actual", greatest("cases", lit(0))
    )
    predicted_log_cases = fit_linear(
        panel.filter(is_train & col("has_history")),
        _FEATURES,
        log1p(col("actual") / col("unit")),
        weight=sum(
            exp(name)
            for name, (signal, _) in _LAG_FEATURES.items()
            if signal == "level"
        ),
    )
    predicted_cases = expm1(coalesce(predicted_log_cases, "level_1")) * col("unit")
    forecast = least(greatest(predicted_cases, lit(0.0)), lit(2.0**63))
    return panel.filter(~is_train).select(
        *_PANEL_KEYS, "actual", forecast.alias("forecast")
    )


def predict_surge_probability(
    reports: DataFrame,
    register: DataFrame,
    test_from: date = TEST_START_DATE,
    threshold: int = WEEKLY_INCIDENCE_THRESHOLD,
) -> DataFrame:
    """Predict the probability that a district reaches the incidence threshold after a week below it.

    Falls back to a probability of 0 if there is too little training data.
    """
    districts = get_populated_districts(register)
    population = col("population")
    weekly_signals = checkpoint(
        _compute_weekly_signals(reports).join(districts, "district_id", "left_semi")
    )
    cases_needed = population / INCIDENCE_SCALE * threshold
    candidates = (
        _build_feature_panel(weekly_signals, districts, test_from)
        .filter(~meets_incidence_threshold(col("cases_before"), population, threshold))
        .withColumn(
            "surged", meets_incidence_threshold(col("cases"), population, threshold)
        )
        .withColumn("cases_needed", log1p(cases_needed / col("unit")))
    )
    is_train = col("week_start") < lit(test_from)
    train_df = candidates.filter(is_train & col("has_history"))
    probability = fit_logistic(train_df, [*_FEATURES, "cases_needed"], col("surged"))
    return candidates.filter(~is_train).select(
        *_PANEL_KEYS, "surged", zeroifnull(probability).alias("probability")
    )


def _compute_weekly_signals(reports: DataFrame) -> DataFrame:
    weekly_totals = (
        filter_valid_reports(reports, DISTRICT)
        .groupBy("district_id", week_start(REPORT_DATE).alias("week_start"))
        .agg(
            sum_new_cases(),
            count("*").alias("rows"),
            F.min(when(col(NEW_CASES) > 0, col(NEW_CASES))).alias("step"),
            *(
                robust_sum(col(measure)).alias(name)
                for name, measure in _SIGNAL_MEASURES.items()
            ),
        )
    )
    trailing_window = (
        Window.partitionBy("district_id").orderBy("week_start").rowsBetween(-4, 0)
    )
    return dampen_outliers(
        weekly_totals, trailing_window, **{name: name for name in _SIGNAL_MEASURES}
    )


def _build_feature_panel(
    weekly_signals: DataFrame, districts: DataFrame, test_from: date
) -> DataFrame:
    """Build one feature row per district and week through the latest week, filling any gaps.

    Counts are normalised by ``unit``, the smallest positive count reported before ``test_from``,
    so that the models are scale-invariant.
    """
    if test_from.weekday() != 0:
        raise ValueError(f"Weeks start on Mondays, which {test_from} is not")
    signal_cols = ["cases", *_LAGS]
    latest_week = weekly_signals.agg(F.max("week_start")).scalar()
    train_steps = when(col("week_start") < lit(test_from), col("step"))
    (unit,) = weekly_signals.agg(coalesce(F.min(train_steps), lit(1))).first()
    weekly_signals = weekly_signals.withColumns(
        {name: col(name) / unit for name in _SIGNAL_MEASURES}
    )
    # Add a placeholder for the first test week so districts with no reports yet still get a series.
    placeholders = districts.select("district_id", lit(test_from).alias("week_start"))
    sparse_panel = (
        weekly_signals.unionByName(placeholders, allowMissingColumns=True)
        .repartition("district_id")
        .groupBy(*_PANEL_KEYS)
        .agg(*(zeroifnull(F.max(name)).alias(name) for name in signal_cols))
    )
    district_window = Window.partitionBy("district_id").orderBy("week_start")
    feature_exprs = {
        **{
            name: log1p(F.lag(*lag_spec, 0).over(district_window))
            for name, lag_spec in _LAG_FEATURES.items()
        },
        "cases_before": F.lag("cases", 1, 0).over(district_window),
        "unit": lit(unit),
        "has_history": row_number().over(district_window) > max(_LAGS.values()),
    }
    return checkpoint(
        fill_missing_days(
            sparse_panel,
            ["district_id"],
            "week_start",
            signal_cols,
            until=latest_week,
            step=DAYS_PER_WEEK,
        )
        .filter(col("week_start") <= latest_week)
        .withColumns(feature_exprs)
        .join(districts, "district_id")
        .join(broadcast(_compute_national_growth(weekly_signals)), "week_start", "left")
        .fillna(0.0, ["national_growth"])
    )


def _compute_national_growth(weekly_signals: DataFrame) -> DataFrame:
    """Compute, per week, the log growth in national mean cases per report from lag 2 to lag 1.

    The result has at most one row per calendar week, regardless of the size of the lake.
    """
    mean_level = F.sum(col("level").cast("decimal(28, 3)")).cast("double") / F.sum(
        "rows"
    )
    national_df = weekly_signals.groupBy("week_start").agg(
        log1p(mean_level).alias("size")
    )

    def lag_by_weeks(weeks: int) -> DataFrame:
        shifted_week = date_add("week_start", weeks * DAYS_PER_WEEK).alias("week_start")
        return national_df.select(shifted_week, col("size").alias(f"size_{weeks}"))

    growth = (col("size_1") - col("size_2")).alias("national_growth")
    return (
        lag_by_weeks(1).join(lag_by_weeks(2), "week_start").select("week_start", growth)
    )
