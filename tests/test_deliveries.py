"""Test report deduplication on a lake that needs more tasks than there are cores."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from starmart.plans.reports import first_deliveries, latest_deliveries
from tests.compare import collect_rows
from tests.plans import physical_plan


@pytest.mark.parametrize(
    ("choose", "moment"), [(first_deliveries, 0), (latest_deliveries, 1)]
)
def test_dedup_bounds_task_size_and_reduces_hot_keys_before_shuffle(
    spark, configure, choose, moment
):
    configure({"spark.starmart.rowsPerTask": "200"})
    n_reports = 200 * spark.sparkContext.defaultParallelism
    reports_df = spark.range(-1000, 2 * n_reports).selectExpr(
        "if(id < 0, -1, id div 2) AS report_id", "pmod(id, 2) AS received_at"
    )
    deduped_df = choose(reports_df)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", physical_plan(deduped_df)
    )
    assert collect_rows(deduped_df) == Counter(
        (report_id, moment) for report_id in range(-1, n_reports)
    )
    assert max(collect_rows(deduped_df, spark_partition_id()).values()) < 200


@pytest.mark.parametrize("broadcast_bytes", [0, 320, 1 << 20])
def test_in_place_dedup_is_exact_regardless_of_filter_saturation(
    spark, configure, broadcast_bytes
):
    configure({"spark.starmart.rowsPerTask": "200"})
    configure({"spark.starmart.broadcast.maxBytes": str(broadcast_bytes)})
    reports_df = spark.range(-1000, 3000).selectExpr(
        "CASE WHEN id < -3 THEN -1 WHEN id >= 0 THEN id % 2800 END AS report_id",
        "id AS received_at",
    )
    expected = [(-1, -4), (None, -1), *((ts % 2800, ts) for ts in range(200, 3000))]
    assert collect_rows(latest_deliveries(reports_df, in_place=True)) == Counter(
        expected
    )
