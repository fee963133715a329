"""Tests that approximate aggregates and samples stay within error bounds of the exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import median

import pytest
from pyspark.sql.functions import lit, xxhash64

from starmart.cases import MEASURES
from starmart.quality.profiles import (
    QUANTILES,
    estimate_measure_quantiles,
    estimate_distinct_counts,
)
from starmart.quality.sampling import stratified_sample
from starmart.sources.files import read_table
from tests.compare import collect_rows


@pytest.fixture(params=["medium_folder", "odd_folder", "empty_folder"])
def reports(spark, request):
    return read_table(spark, request.getfixturevalue(request.param), "case_reports")


def test_distinct_count_estimates_are_within_tolerance(reports):
    groups = defaultdict(list)
    for row in reports.dropna(subset=["tanggal", "kode_prov"]).toArrow().to_pylist():
        for period in (
            ("month", row["tanggal"][:7]),
            ("year", row["tanggal"][:4]),
            ("all", "all"),
        ):
            groups[(row["kode_prov"], *period)].append(row)
    estimates = estimate_distinct_counts(reports).collect()
    assert {row[:3]: row.row_count for row in estimates} == {
        k: len(v) for k, v in groups.items()
    }
    for row in estimates:
        for estimate, column in (
            (row.clinics, "clinic_id"),
            (row.reports, "report_id"),
        ):
            exact_count = len({record[column] for record in groups[row[:3]]} - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def assert_quantiles_are_close(reports_df):
    groups = defaultdict(list)
    for row in reports_df.dropna(subset=["kode_prov"]).toArrow().to_pylist():
        for case_id, measure in enumerate(MEASURES, start=1):
            if row[measure] is not None:
                groups[row["kode_prov"], case_id].append(row[measure])
    estimates = estimate_measure_quantiles(reports_df).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = sorted(groups[row[:2]])
        assert (row.value_count, row.max_value) == (len(values), values[-1])
        tolerance = 0.001 * len(values) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(values, row[name]) + 1
            max_rank = bisect_right(values, row[name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


def test_quantile_estimates_are_within_tolerance(reports):
    assert_quantiles_are_close(reports)


def test_quantiles_of_high_cardinality_bigints_are_input_values(spark):
    measure_columns = dict.fromkeys(MEASURES, lit(None).cast("bigint"))
    measure_columns[MEASURES[0]] = xxhash64("id")
    reports_df = spark.range(150_000).withColumns(
        {"kode_prov": lit("11"), **measure_columns}
    )
    assert_quantiles_are_close(reports_df)


def test_sample_is_stratified_and_unbiased(reports):
    sorted_reports = sorted(
        reports.toArrow().to_pylist(), key=lambda row: row["received_at"]
    )
    strata = defaultdict(set)
    samples = defaultdict(list)
    for row in {row["report_id"]: row for row in sorted_reports}.values():
        if None not in (row["tanggal"], row["kode_kab"]):
            strata[row["kode_kab"], row["tanggal"][:4]].add(row["report_id"])
    for row in stratified_sample(reports, seed=1).collect():
        samples[row[:2]].append(row)

    assert samples.keys() == strata.keys()
    below_median = []
    for stratum, report_ids in strata.items():
        sample_size, sampled_ids = min(5, len(report_ids)), {
            row.report_id for row in samples[stratum]
        }
        assert len(sampled_ids) == sample_size and sampled_ids <= report_ids
        assert sorted(
            (row.draw_no, row.stratum_reports, row.weight) for row in samples[stratum]
        ) == [
            (i + 1, len(report_ids), len(report_ids) / sample_size)
            for i in range(sample_size)
        ]
        if len(report_ids) >= 20:
            below_median += [
                report_id < median(report_ids) for report_id in sampled_ids
            ]
    assert abs(sum(below_median) - len(below_median) / 2) <= 2 * math.sqrt(
        len(below_median)
    )


def test_sample_depends_on_seed_not_partitioning(spark, odd_folder):
    reports_df = read_table(spark, odd_folder, "case_reports")
    sample = collect_rows(stratified_sample(reports_df, seed=1))
    assert collect_rows(stratified_sample(reports_df.repartition(7), seed=1)) == sample
    assert collect_rows(stratified_sample(reports_df, seed=2)) != sample
