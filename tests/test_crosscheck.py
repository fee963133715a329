"""Test that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from starmart.crosscheck import crosscheck_sql
from starmart.registry import get_all_queries
from starmart.session import run_concurrently
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_all_queries().items() if crosscheck_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, small_folder, odd_folder, empty_folder, name
):
    def check_query(folder):
        assert_matches_sql(
            QUERIES_WITH_SQL[name](spark, folder), QUERIES_WITH_SQL[name], folder
        )

    run_concurrently(spark, check_query, [small_folder, odd_folder, empty_folder])


@pytest.mark.parametrize(
    "name",
    [
        "allocate_unassigned_counts",
        "fact_district_daily",
        "incremental_fact_merge",
        "top_districts",
    ],
)
def test_ranked_queries_match_across_many_partitions(
    spark, many_partitions, odd_folder, name
):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, odd_folder), QUERIES_WITH_SQL[name], odd_folder
    )


@pytest.mark.parametrize(
    "name", ["clean_lake", "json_file_audit", "late_month_backfill", "weekly_incidence"]
)
def test_results_are_independent_of_time_zone_and_ansi_mode(
    spark, configure, odd_folder, name
):
    configure(
        {
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.sql.ansi.enabled": "false",
        }
    )
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, odd_folder), QUERIES_WITH_SQL[name], odd_folder
    )
