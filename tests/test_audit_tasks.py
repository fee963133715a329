"""Test auditing a dump that needs more tasks than there are cores. Its errors are synthetic."""

from starmart.quality.warehouse import audit_rows
from tests.compare import collect_rows
from tests.plans import fixed_shuffle_partition_counts


def test_audit_partition_count_respects_rows_per_task(spark, configure):
    cores = spark.sparkContext.defaultParallelism
    dump_df = spark.range(1, 600 * cores + 1).selectExpr(
        "0 AS warehouse_id",
        "if(id % 5 = 0, 'fact_district_monthly', 'fact_district_daily') AS table_name",
        "id",
        "string(NULL) AS province_id",
        "if(id % 2 = 0, NULL, string(id div 20)) AS district_id",
        "1 AS case_id",
        "if(id % 5 = 0, '2021-03', '2021-03-1' || id % 7) AS period",
        "id % 3 AS total",
    )
    expected = collect_rows(audit_rows(dump_df))
    assert {"repeated_key", "grain_mismatch"} <= {
        problem for _, _, problem, _ in expected
    }
    configure({"spark.starmart.rowsPerTask": "200"})
    findings_df = audit_rows(dump_df)
    assert fixed_shuffle_partition_counts(findings_df) == [3 * cores]
    assert collect_rows(findings_df) == expected
