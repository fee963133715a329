"""Boundary tests for the reporting queries, with hand-computed expected values."""

from datetime import date, datetime, timedelta

import pytest

from starmart.analytics import allocation, curves, geography, incidence, outcomes
from starmart.maintenance.history import build_district_versions
from starmart.quality.timeliness import summarize_delays, find_reporting_gaps
from starmart.quality.totals import measure_duplicate_impact
from tests.tables import make_df, make_report

MONDAY = date(2021, 3, 1)


def day(offset):
    return MONDAY + timedelta(offset)


def collect_sorted(df, *columns):
    return [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]


def make_register(spark, populations):
    rows = [
        {"kode_kab": code, "population": population}
        for code, population in populations.items()
    ]
    return make_df(spark, rows, "district_register")


@pytest.mark.parametrize(
    ("reported", "allocated"),
    [
        ({None: 5, "a": 1, "b": 1, "c": 1, "d": -9}, [-5, 2, 2, 1, 0]),
        ({None: 4, "a": 1, "b": 9}, [-4, 0, 4]),
        (
            {None: 2**61 + 1, "a": 2**61, "b": 2**61 + 1},
            [-(2**61) - 1, 2**60, 2**60 + 1],
        ),
        ({None: -4, "a": 1}, [0, 0]),
        ({None: 4, "a": 0}, [0, 0]),
    ],
)
def test_unassigned_cases_are_allocated_by_largest_remainder(
    spark, reported, allocated
):
    reports = make_df(
        spark, [make_report(district=code, cases=n) for code, n in reported.items()]
    )
    result = allocation.allocate_unassigned(reports)
    assert collect_sorted(result, "district_id", "allocated") == list(
        zip(reported, allocated)
    )


def test_negative_isolation_balance_is_not_carried_forward(spark):
    flows = [(3, 0), (0, 5), (4, 1), (0, 1)]
    rows = [
        make_report(day(n), cases=inflow, suspect_discarded=outflow)
        for n, (inflow, outflow) in enumerate(flows)
    ]
    isolations = outcomes.compute_active_isolations(make_df(spark, rows)).filter(
        "status_name = 'suspect'"
    )
    assert [
        active for _, active in collect_sorted(isolations, "report_date", "active")
    ] == [3, 0, 3, 2]


def test_spike_must_exceed_ten_times_the_median(spark):
    last_day_cases = {"at": 25, "over": 26}
    rows = [
        make_report(day(n), code, 2 + n % 2)
        for code in last_day_cases
        for n in range(8)
    ]
    rows += [
        make_report(day(28), code, cases) for code, cases in last_day_cases.items()
    ]
    rows += [make_report(day(31), "over", 1000)]
    assert curves.detect_spikes(make_df(spark, rows)).collect() == [
        ("over", day(28), 26, 2.5, 8)
    ]


def test_reporting_gap_requires_seven_missing_days(spark):
    rows = [make_report(day(n), "a") for n in (0, 7, 15)] + [
        make_report(day(8), "b"),
        make_report(day(9), "c"),
    ]
    assert sorted(find_reporting_gaps(make_df(spark, rows)).collect()) == [
        ("a", day(8), day(14), 7, False),
        ("b", day(9), day(15), 7, True),
    ]


def test_delay_percentiles_are_not_interpolated(spark):
    rows = [
        make_report(day(1), report_id=n, received_at=datetime(2021, 3, 1 + n))
        for n in range(20)
    ]
    redelivery = make_report(day(1), report_id=0, received_at=datetime(2022, 1, 1))
    assert summarize_delays(make_df(spark, [*rows, redelivery])).first()[2:] == (
        20,
        8,
        17,
        18,
        0.55,
    )


def test_redelivery_with_different_month_supersedes_original(spark):
    original = make_report("2021-03-01", cases=10)
    redelivery = make_report("2021-04-01", cases=3, received_at=datetime(2021, 5, 1))
    impact = measure_duplicate_impact(
        make_df(spark, [original] * 3 + [redelivery] * 2)
    ).filter("case_id = 9")
    assert [row[3:] for row in sorted(impact.collect())] == [
        (30, 0, 10, 20),
        (6, 3, 0, 3),
    ]


def test_reverted_district_name_starts_new_version(spark):
    names = [(0, "Old"), (1, "Old"), (1, "New"), (9, "New"), (20, "Old")]
    versions = build_district_versions(
        make_df(spark, [make_report(day(n), nama_kab=x) for n, x in names])
    )
    assert collect_sorted(
        versions, "version", "district_name", "valid_from", "valid_to"
    ) == [
        (1, "Old", day(0), day(1)),
        (2, "New", day(1), day(20)),
        (3, "Old", day(20), None),
    ]


def test_week_without_reports_ends_outbreak_episode(spark):
    weekly_cases = {0: 1, 1: 4, 2: 4, 4: 9}
    reports = make_df(
        spark,
        [make_report(day(7 * week + 6), cases=n) for week, n in weekly_cases.items()],
    )
    episodes = incidence.find_outbreak_episodes(
        reports, make_register(spark, {"1101": 1000})
    )
    assert episodes.collect() == [("1101", day(0), day(14), 3, 9, day(7), 4)]


def test_deaths_shifted_from_cases_correlate_perfectly_at_that_lag(spark):
    baseline = 10**15
    signal = [n * n % 11 for n in range(45)]
    rows = [
        make_report(
            day(n), cases=baseline + signal[n + 5], confirmation_meninggal=signal[n]
        )
        for n in range(40)
    ]
    best = max(
        outcomes.compute_death_lag_correlations(make_df(spark, rows)).collect(),
        key=lambda row: row.correlation,
    )
    assert best[1:] == (5, 29, pytest.approx(1, abs=1e-12))


def test_zero_population_district_does_not_connect_outbreak_regions(spark):
    districts = make_register(
        spark, {"a": 250, "b": 250, "empty": 0, "c": 250, "d": 251, "far": 1}
    )
    chain = ["a", "b", "empty", "c", "d"]
    edges = [
        {"kode_kab": src, "neighbour_kab": dst} for src, dst in zip(chain, chain[1:])
    ]
    reports = make_df(spark, [make_report(district=code) for code in chain])
    tables = reports, districts, make_df(spark, edges, "district_borders")
    clusters = collect_sorted(
        geography.find_outbreak_regions(*tables), "district_id", "cluster_id"
    )
    assert clusters == [("a", "a"), ("b", "a"), ("c", "c")]
    hops = collect_sorted(
        geography.compute_hotspot_hops(*tables), "district_id", "hops", "nearest_hot"
    )
    assert hops[2:] == [("c", 0, "c"), ("d", 1, "c"), ("far", None, None)]
