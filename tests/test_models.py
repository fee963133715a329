"""Tests for model accuracy on held-out data, data leakage, and edge-case or missing input."""

import math
from datetime import date, datetime, time, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from starmart.cases import MEASURES
from starmart.models import clustering, queries
from starmart.models.clustering import cluster_curves
from starmart.models.fitting import TEST_START_DATE
from starmart.models.imputation import impute_new_cases
from starmart.models.nowcast import nowcast_weeks
from starmart.models.reproduction import estimate_reproduction, serial_interval_pmf
from starmart.models.waves import find_waves
from starmart.models.weekly import forecast_cases, predict_surge_probability
from starmart.sources.files import read_table
from tests.compare import run_duckdb_query, collect_rows
from tests.tables import make_df, make_report

MONDAY = date(2021, 1, 4)


@pytest.fixture(scope="module")
def odd_reports(spark, odd_folder):
    return read_table(spark, odd_folder, "case_reports")


def cases_by_period(folder, period):
    """Pivot case totals by district and week or month, clipping negative totals to 0."""
    sql = f"""
        SELECT kode_kab AS district_id, date_trunc('{period}', tanggal::DATE)::DATE AS period,
               greatest(sum(suspect_diisolasi), 0)::BIGINT AS cases
        FROM case_reports
        WHERE try_cast(tanggal AS DATE)::VARCHAR = tanggal AND kode_kab IS NOT NULL GROUP BY ALL
    """
    totals = run_duckdb_query(folder, sql).to_pandas()
    return totals.pivot(index="district_id", columns="period", values="cases").fillna(0)


def held_out(pivoted):
    return pivoted.loc[:, pivoted.columns >= TEST_START_DATE].stack().sort_index()


def index_by_week(result):
    return result.toPandas().set_index(["district_id", "week_start"]).sort_index()


def triple_cases_where(reports, condition):
    cases = col("suspect_diisolasi")
    return reports.withColumn(
        "suspect_diisolasi", when(condition, cases * 3).otherwise(cases)
    )


def make_daily_reports(counts, delay_days=0):
    """Return one report per day starting at MONDAY, skipping days whose count is None."""
    first_arrival = datetime.combine(MONDAY + timedelta(delay_days), time())
    return [
        make_report(
            MONDAY + timedelta(n),
            cases=round(count),
            received_at=first_arrival + timedelta(n),
        )
        for n, count in enumerate(counts)
        if count is not None
    ]


@pytest.mark.parametrize("tables", ["medium_folder", "odd_folder"])
def test_forecast_beats_naive_baseline(spark, request, tables):
    folder = request.getfixturevalue(tables)
    weekly = cases_by_period(folder, "week")
    result = index_by_week(queries.forecast_weekly_cases(spark, folder))
    actuals = weekly.loc[result.index.unique("district_id")]
    assert result.actual.to_dict() == held_out(actuals).to_dict()
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    naive_error = held_out(actuals.diff(axis=1)).abs().sum()
    assert (result.forecast - result.actual).abs().sum() < 0.9 * naive_error


def test_surge_probabilities_meet_auc_and_brier_score_thresholds(spark, medium_folder):
    sql = "SELECT kode_kab, population FROM district_register WHERE population > 0"
    population = (
        run_duckdb_query(medium_folder, sql)
        .to_pandas()
        .set_index("kode_kab")
        .population
    )
    weekly = cases_by_period(medium_folder, "week").reindex(
        population.index, fill_value=0
    )
    is_high = weekly.mul(1000).ge(population, axis=0)
    was_high = held_out(is_high.shift(axis=1, fill_value=False))
    result = index_by_week(queries.surge_warning(spark, medium_folder))
    assert result.surged.to_dict() == held_out(is_high)[~was_high].to_dict()

    probs = result.probability.to_numpy()
    assert np.greater.outer(probs[result.surged], probs[~result.surged]).mean() > 0.75
    assert ((probs - result.surged) ** 2).mean() < 0.95 * result.surged.var()


def test_weekly_models_are_deterministic_and_do_not_leak_future_data(
    spark, odd_reports, odd_folder
):
    register = read_table(spark, odd_folder, "district_register")
    perturbed = triple_cases_where(
        odd_reports, col("tanggal") >= "2021-12-06"
    ).repartition(5)
    for predict in (
        forecast_cases,
        lambda reports: predict_surge_probability(reports, register),
    ):
        before, after = (
            collect_rows(
                predict(reports)
                .where("week_start <= '2021-12-06'")
                .drop("actual", "surged")
            )
            for reports in (odd_reports, perturbed)
        )
        assert before and before == after


@pytest.mark.parametrize("estimate", [forecast_cases, nowcast_weeks, impute_new_cases])
def test_estimates_scale_linearly_with_counts(odd_reports, estimate):
    scaled = odd_reports.withColumns({name: col(name) * 10**6 for name in MEASURES})
    small, large = (
        [r[-1] for r in sorted(estimate(df).collect())] for df in (odd_reports, scaled)
    )
    np.testing.assert_allclose(np.array(large) / 10**6, small, rtol=0.01, atol=0.01)


def test_forecast_falls_back_to_previous_week_without_history(spark):
    reports = make_df(
        spark, [make_report("2021-10-31", cases=9), make_report("2021-11-08", cases=-4)]
    )
    result = index_by_week(forecast_cases(reports))
    assert result.actual.tolist() == [0, 0]
    assert result.forecast.tolist() == pytest.approx([9, 0])


def test_unregistered_districts_do_not_extend_surge_date_range(spark):
    register = make_df(
        spark, [{"kode_kab": "1101", "population": 1000}], "district_register"
    )
    reports = make_df(
        spark, [make_report("2021-11-02"), make_report("2021-12-01", district="other")]
    )
    assert predict_surge_probability(reports, register).collect() == [
        ("1101", TEST_START_DATE, True, 0.0)
    ]


def test_nowcast_halves_error_of_partial_totals(spark, medium_folder):
    result = queries.nowcast_late_reports(spark, medium_folder).toPandas()
    errors = result[["estimate", "known"]].sub(result.final_total, axis=0).abs().sum()
    assert errors.estimate < 0.5 * errors.known


def test_nowcast_uses_only_reports_received_before_cutoff(odd_reports, odd_folder):
    sql = f"""
        SELECT kode_prov, week, sum(if(received_at < week + 7, n, 0))::BIGINT, sum(n)::BIGINT
        FROM (
            SELECT *, date_trunc('week', tanggal::DATE)::DATE AS week,
                   coalesce(suspect_diisolasi, 0) AS n
            FROM case_reports WHERE try_cast(tanggal AS DATE)::VARCHAR = tanggal
        )
        WHERE kode_prov IS NOT NULL GROUP BY ALL
        HAVING min(week) >= '{TEST_START_DATE}' AND min(received_at) < week + 7
    """
    result = nowcast_weeks(odd_reports)
    expected = zip(*run_duckdb_query(odd_folder, sql).to_pydict().values())
    assert sorted(result.drop("estimate").collect()) == sorted(expected)
    perturbed = nowcast_weeks(
        triple_cases_where(odd_reports, col("received_at") >= "2021-12-06")
    )
    before, after = (
        collect_rows(df.where("week_start < '2021-12-06'").drop("final_total"))
        for df in (result, perturbed)
    )
    assert before == after and all(math.isfinite(row[-1]) for row in before)


def test_imputation_beats_median_baseline(spark, medium_folder):
    result = queries.impute_missing_counts(spark, medium_folder).toPandas()
    assert result.report_id.is_unique and result.reported.isna().any()
    median_error = (result.reported - result.reported.median()).abs().sum()
    assert (result.estimate - result.reported).abs().sum() < 0.55 * median_error


def test_imputation_avoids_target_leakage_and_handles_outliers(odd_reports):
    perturbed = triple_cases_where(
        odd_reports, col("received_at") >= str(TEST_START_DATE)
    ).repartition(5)
    estimates = collect_rows(impute_new_cases(odd_reports), "report_id", "estimate")
    assert estimates == collect_rows(
        impute_new_cases(perturbed), "report_id", "estimate"
    )
    assert all(0 <= estimate < 1000 for _, estimate in estimates)


@pytest.mark.parametrize("tables", ["medium_folder", "odd_folder"])
def test_clusters_are_compact_converged_and_deterministic(spark, request, tables):
    folder = request.getfixturevalue(tables)
    monthly = cases_by_period(folder, "month").loc[lambda df: df.sum(axis=1) > 0]
    curves = monthly.div(monthly.sum(axis=1), axis=0)
    reports = read_table(spark, folder, "case_reports")
    result, repartitioned_result = (
        cluster_curves(df).toPandas().set_index("district_id").sort_index()
        for df in (reports, reports.repartition(5))
    )
    centroids = curves.groupby(result.cluster_no).mean()
    distances = np.linalg.norm(
        curves.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert result.cases.to_dict() == monthly.sum(axis=1).to_dict()
    np.testing.assert_allclose(result.distance, distances.min(axis=1), atol=1e-12)
    assert (result.distance**2).sum() < 0.75 * (
        (curves - curves.mean()) ** 2
    ).to_numpy().sum()
    pd.testing.assert_frame_equal(result, repartitioned_result)


def test_empty_k_means_clusters_are_reseeded(odd_reports, monkeypatch):
    fit = clustering._best_k_means
    monkeypatch.setattr(
        clustering, "_best_k_means", lambda points, k, _: fit(points, k - 2, [0])
    )
    assert {row.cluster_no for row in cluster_curves(odd_reports).collect()} == set(
        range(6)
    )


def test_each_distinct_curve_forms_a_cluster_when_fewer_than_k(spark):
    rows = [
        make_report("2021-01-01", "a", 1),
        make_report("2021-01-09", "b", 5),
        make_report("2021-02-01", "c"),
    ]
    result = cluster_curves(
        make_df(spark, [*rows, make_report(district="d", cases=-1)])
    )
    assert sorted(result.collect()) == [
        ("a", 1, 1, 0.0),
        ("b", 5, 1, 0.0),
        ("c", 1, 0, 0.0),
    ]


@pytest.mark.parametrize("scale", [1, 1_000_000])
def test_wave_detection_is_robust_to_weekends_backlogs_and_gaps(spark, scale):
    peaks = (60, 180, 300)
    curve = [
        5 + sum(200 * math.exp(-(((day - p) / 20) ** 2)) for p in peaks)
        for day in range(295)
    ]
    counts = [
        scale * count * (0.6 if day % 7 > 4 else 1) for day, count in enumerate(curve)
    ]
    counts[120] *= 200
    counts[45] = -20 * scale
    counts[188:200] = [None] * 12
    waves = find_waves(make_df(spark, make_daily_reports(counts)))
    first, second, third = sorted(waves.where("area_level = 'district'").collect())
    for wave, peak in zip((first, second), peaks):
        onset, detected_peak, end = ((day - MONDAY).days for day in wave[3:6])
        assert (
            abs(detected_peak - peak) <= 5
            and 20 < peak - onset < 45
            and 20 < end - peak < 45
        )
        assert wave.cases == sum(round(count or 0) for count in counts[onset : end + 1])
    assert third.wave_no == 3 and third.end_date is None
    assert waves.count() == 6


def test_wave_peaking_on_first_day_has_null_onset(spark):
    counts = [round(5 + 300 * math.exp(-((day / 25) ** 2))) for day in range(120)]
    (wave,) = (
        find_waves(make_df(spark, make_daily_reports(counts)))
        .where("area_id = '11'")
        .collect()
    )
    assert wave.onset_date is None and (wave.peak_date - MONDAY).days < 5
    assert wave.cases == sum(counts[: (wave.end_date - MONDAY).days + 1])


def test_no_waves_are_detected_in_noise(spark):
    counts = np.random.default_rng(1).poisson(20, 400).tolist()
    assert find_waves(make_df(spark, make_daily_reports(counts))).isEmpty()


@pytest.mark.parametrize("tables", ["small_folder", "odd_folder"])
def test_waves_are_sequential_and_do_not_overlap(spark, request, tables):
    waves = sorted(
        queries.wave_segmentation(spark, request.getfixturevalue(tables)).collect()
    )
    assert waves
    for wave, next_wave in zip(waves, [*waves[1:], None]):
        assert wave.onset_date or wave.wave_no == 1
        assert (
            (wave.onset_date or date.min)
            <= wave.peak_date
            < (wave.end_date or date.max)
        )
        if next_wave and next_wave[:2] == wave[:2]:
            assert (
                wave.end_date < next_wave.onset_date
                and next_wave.wave_no == wave.wave_no + 1
            )


@pytest.mark.parametrize(
    ("growth", "size", "delay"), [(-0.02, 2500, 3), (0.03, 2500, 3), (0.03, 2.5e9, 30)]
)
def test_reproduction_estimate_is_robust_to_weekends_and_late_reports(
    spark, growth, size, delay
):
    counts = [
        size * math.exp(growth * day) * (0.5 if day % 7 > 4 else 1)
        for day in range(120)
    ]
    reports = make_df(
        spark, make_daily_reports(counts) + make_daily_reports(counts, delay)
    )
    result = (
        estimate_reproduction(reports, as_of=MONDAY + timedelta(119))
        .toPandas()
        .dropna()
    )
    serial_interval = enumerate(serial_interval_pmf(4.7, 2.9), start=1)
    true_r = 1 / sum(prob * math.exp(-growth * lag) for lag, prob in serial_interval)
    assert len(result) == 2 * 120
    result = result[result.report_date >= MONDAY + timedelta(20)]
    np.testing.assert_allclose(result.r, true_r, rtol=0.02)
    assert ((result.r_low < true_r) & (true_r < result.r_high)).mean() > 0.9


def test_reproduction_interval_coverage_on_noisy_stationary_series(spark):
    counts = np.random.default_rng(2).negative_binomial(5, 0.05, 600).tolist()
    result = (
        estimate_reproduction(make_df(spark, make_daily_reports(counts)))
        .toPandas()
        .dropna()
    )
    assert 0.85 < ((result.r_low < 1) & (1 < result.r_high)).mean() < 1


def test_missing_days_widen_reproduction_interval_without_biasing_estimate(spark):
    counts = [100] * 50 + [None] * 10 + [100] * 30 + [10**10, -3] + [100] * 20
    result = estimate_reproduction(make_df(spark, make_daily_reports(counts)))
    daily = result.where("area_level = 'district'").orderBy("report_date").toPandas()
    assert daily.cases.tolist() == [count or 0 for count in counts]
    assert ((daily.r_low < 1) & (1 < daily.r_high))[:91].all() and daily.r.between(
        0.8, 1.2
    ).all()
    assert daily.r_high[59] > 3 and daily.r_high[49] < 1.1


def test_serial_interval_pmf_preserves_mean_for_long_intervals():
    pmf = serial_interval_pmf(30, 10)
    assert sum(day * p for day, p in enumerate(pmf, start=1)) == pytest.approx(
        30, abs=0.01
    )


def test_reproduction_estimate_handles_edge_case_rows(odd_reports):
    result = estimate_reproduction(odd_reports).toPandas().dropna()
    assert len(result) and np.isfinite(result[["adjusted_cases", "r_high"]]).all(
        axis=None
    )
    assert (
        (0 < result.r_low) & (result.r_low < result.r) & (result.r < result.r_high)
    ).all()


@pytest.mark.parametrize(
    "query",
    [
        queries.forecast_weekly_cases,
        queries.surge_warning,
        queries.nowcast_late_reports,
        queries.curve_clusters,
        queries.impute_missing_counts,
        queries.wave_segmentation,
        queries.reproduction_number,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_folder, query):
    assert query(spark, empty_folder).collect() == []
