"""Tests for warehouse state after reruns, failed writes and rejected input."""

from collections import Counter
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from starmart.plans.export import export_sorted
from starmart.plans.feeds import load_document_feed, load_table_feed
from starmart.quality.queries import warehouse_audit
from starmart.quality.warehouse import audit_star
from starmart.sources.files import read_table
from tests.compare import collect_rows
from tests.tables import make_envelope, make_df, make_landing_rows, make_report


def failed_checks(warehouse):
    return collect_rows(audit_star(warehouse))


def test_reloading_feed_overwrites_only_its_own_rows(spark, namespace):
    numeric_rows = [{"kode_kab": 7, "suspect_diisolasi": count} for count in (2.0, 1.5)]
    files = make_df(
        spark,
        make_landing_rows([make_envelope({"kode_kab": 8}), "<html>"]),
        "report_files",
    )
    load_table_feed(make_df(spark, [make_report()]), namespace, "cases", "emptied")
    load_document_feed(files, namespace, "cases", "files")
    for _ in range(2):
        load_table_feed(
            make_df(spark, numeric_rows, "numeric_reports"),
            namespace,
            "cases",
            "numeric",
        )
    load_table_feed(make_df(spark, []), namespace, "cases", "emptied")
    assert collect_rows(namespace.read("cases"), "feed", "kode_kab") == Counter(
        [("files", "8"), ("numeric", "7")]
    )
    assert collect_rows(namespace.read("cases_rejected"), "feed", "reason") == Counter(
        [("files", "malformed"), ("numeric", "bad_count:suspect_diisolasi")]
    )


def test_partially_failed_write_can_be_retried(spark, namespace):
    failing_df = spark.range(100).selectExpr(
        "if(id < 99, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(SparkRuntimeException):
        namespace.replace("numbers", failing_df)
    namespace.replace("numbers", spark.range(100))
    assert namespace.read("numbers").count() == 100


def test_export_files_contain_consecutive_row_id_ranges(
    spark, namespace, many_partitions, odd_folder
):
    reports = read_table(spark, odd_folder, "case_reports")
    export_sorted(make_df(spark, [make_report()]), namespace, "export")
    export_sorted(reports, namespace, "export")
    files = sorted(
        urlparse(file).path for file in namespace.read("export").inputFiles()
    )
    ids = [
        row_id for file in files for row_id in pq.read_table(file)["row_id"].to_pylist()
    ]
    assert len(files) > 1
    assert ids == list(range(1, reports.count() + 1))
