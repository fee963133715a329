"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import count, lit

from starmart.analytics import queries as analytics
from starmart.maintenance import queries as maintenance
from starmart.operators.joins import join_group_aggregates
from starmart.plans.ingest import select_valid_records, parse_records
from starmart.plans.reports import latest_deliveries
from starmart.quality import queries as quality
from starmart.sources.batches import KeyedTable
from starmart.sources.files import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (analytics.monthly_case_pivot, 1),
        (analytics.cumulative_totals, 2),
        (analytics.seven_day_average, 2),
        (analytics.count_spikes, 2),
        (analytics.district_peaks, 2),
        (analytics.people_in_isolation, 2),
        (analytics.death_lag_correlation, 2),
        (maintenance.fact_vintages, 2),
        (maintenance.dim_district_history, 3),
        (maintenance.fact_by_district_version, 3),
        (quality.repeated_report_impact, 4),
        (quality.lake_column_profile, 2),
        (quality.reporting_delays, 3),
    ],
)
def test_plan_has_one_scan_expected_shuffles_and_no_python_udfs(
    spark, odd_folder, plan_of, query, shuffles
):
    plan = plan_of(query(spark, odd_folder))
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == shuffles
    assert not re.search("SinglePartition|Python|Cartesian|NestedLoop|note#", plan)


@pytest.mark.parametrize(
    "query", [analytics.top_districts, analytics.all_grain_rollup, quality.audit_sample]
)
def test_two_branches_share_one_scan(spark, odd_folder, plan_of, query):
    result = query(spark, odd_folder)
    result.collect()
    assert plan_of(result).count("FileScan") == 1


def test_null_key_filter_is_pushed_down(spark, odd_folder, plan_of):
    plan = plan_of(analytics.monthly_case_pivot(spark, odd_folder))
    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(kode_kab\)", plan)


def test_reports_are_partially_deduplicated_before_shuffle(spark, odd_folder, plan_of):
    plan = plan_of(latest_deliveries(read_table(spark, odd_folder, "case_reports")))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_documents_are_parsed_once_and_never_shuffled(spark, odd_folder, plan_of):
    plan = plan_of(
        select_valid_records(
            parse_records(read_table(spark, odd_folder, "report_files"))
        )
    )
    assert plan.count("StructField(content") == 1
    assert not re.search("Exchange|Python", plan)


def test_parsing_does_not_rescan_document_for_each_record(spark, odd_folder, plan_of):
    plan = plan_of(parse_records(read_table(spark, odd_folder, "report_files")))
    assert "_marked#" in plan and "Contains(_marked#" not in plan


def test_bucketed_table_avoids_shuffle_and_prunes_buckets(
    spark, namespace, many_partitions, plan_of
):
    df = spark.range(100).withColumn("n", lit(1))
    table = KeyedTable(namespace, "numbers", df.schema, ["id"], buckets=8)
    for batch_id in range(2):
        table.upsert(df, batch_id)
    assert "Exchange" not in plan_of(table.read())
    joined = table.before(2).join(spark.range(10).repartition(3), "id")
    assert plan_of(joined).count("Exchange hash") == 1
    assert "SelectedBucketsCount: 1 out of 8" in plan_of(
        table.before(2).filter("id = 3")
    )


def test_join_group_aggregates_uses_aqe_skew_join(spark, configure, plan_of):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(100_000).selectExpr("if(id % 10 > 0, 0, id) AS key", "id")
    joined = join_group_aggregates(df, ["key"], count("*"))
    assert len(joined.collect()) == 100_000
    assert "skew=true" in plan_of(joined)
