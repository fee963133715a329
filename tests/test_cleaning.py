"""Test cleaning a lake that needs more tasks than there are cores."""

import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.functions import input_file_name

from starmart.quality.cleaning import write_clean_lake
from starmart.quality.queries import clean_lake
from tests.compare import assert_matches_sql, collect_rows


def test_clean_lake_write_tasks_have_bounded_size(spark, configure, odd_folder):
    configure({"spark.starmart.rowsPerTask": "100"})
    stored_df = clean_lake(spark, odd_folder)
    assert max(collect_rows(stored_df, input_file_name()).values()) < 200
    assert_matches_sql(stored_df, clean_lake, odd_folder)


def test_unique_reports_are_written_without_shuffle(spark, namespace):
    reports_df = spark.range(0, 2000, numPartitions=2).selectExpr(
        "if(id = 1999, 0, id) AS report_id",
        "id AS received_at",
        "'2021-03-01' AS tanggal",
        "'11' AS kode_prov",
        "'1101' AS kode_kab",
        "id div 1000 AS read_by",
    )
    write_clean_lake(reports_df, namespace, "clean")
    stored_df = namespace.read("clean").withColumn("file", input_file_name())
    assert collect_rows(stored_df, "received_at") == Counter(
        (ts,) for ts in range(1, 2000)
    )
    largest_groups = collect_rows(stored_df, "file", "read_by").most_common(2)
    assert len({file for (file, _), _ in largest_groups}) == 2
    assert all(count > 950 for _, count in largest_groups)


def test_partitions_are_written_concurrently_without_sort(spark, configure, namespace):
    configure({"spark.starmart.rowsPerTask": "1"})
    partition_expr = "array('kept', 'other', NULL)[id % 3] AS part_of"
    df = spark.range(0, 30, numPartitions=1).selectExpr("id", partition_expr)
    namespace.replace_parts(df, {"kept": ["id"], "other": ["id"]})
    assert collect_rows(namespace.read("kept")) == collect_rows(spark.range(0, 30, 3))
    assert collect_rows(namespace.read("other")) == collect_rows(spark.range(1, 30, 3))
    files_df = namespace.read("kept_parts").select(
        "id", "_metadata.file_modification_time"
    )
    mtime_by_id = dict(files_df.collect())
    assert max(mtime_by_id[3], mtime_by_id[4]) < min(mtime_by_id[27], mtime_by_id[28])
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile", None) is None


def test_concurrent_write_can_outlive_replace_parts(spark, namespace, monkeypatch):
    slow_df = spark.range(0, 8, numPartitions=2).selectExpr(
        "reflect('java.lang.Thread', 'sleep', 500L) AS slept", "id", "id % 2 AS half"
    )
    original_replace, futures = namespace.replace, []

    def start_slow_write(*_):
        futures.append(
            pool.submit(original_replace, "slow", slow_df.repartition(1), ["half"])
        )
        while not (
            spark.sparkContext.statusTracker().getActiveJobsIds() or futures[0].done()
        ):
            time.sleep(0.01)

    monkeypatch.setattr(namespace, "replace", start_slow_write)
    monkeypatch.setattr(namespace, "declare_parts", lambda *_: None)
    with ThreadPoolExecutor() as pool:
        namespace.replace_parts(slow_df, {"kept": ["id"]})
    futures[0].result()
    assert collect_rows(namespace.read("slow"), "id") == collect_rows(spark.range(8))
