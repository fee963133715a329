"""Tests for incremental job idempotency and failure recovery. Invalid documents are synthetic."""

from collections import Counter
from datetime import date, datetime

import pytest

from starmart.cases import DISTRICT
from starmart.errors import PublishError
from starmart.maintenance import compaction
from starmart.maintenance.backfill import refresh_months
from starmart.maintenance.fact_merge import IncrementalFact
from starmart.maintenance.file_ledger import ingest_new_files, get_ledger_table
from starmart.maintenance.revisions import CurrentReports
from starmart.quality.cleaning import write_clean_lake
from starmart.sources.files import read_table
from starmart.spec import MONTHLY
from tests.compare import collect_rows
from tests.tables import make_envelope, make_df, make_landing_rows, make_report


@pytest.mark.parametrize("stopped_table", ["cases_parts", "cases_ledger"])
def test_ingest_recovers_without_data_loss_or_duplicates(
    spark, namespace, stop_at, stopped_table
):
    first_body = make_envelope({}, {"suspect_diisolasi": "x"})
    second_body = make_envelope({}, {})
    files_df = make_df(
        spark,
        make_landing_rows(
            [first_body, "<html>", second_body, first_body, "<html>", second_body]
        ),
        "report_files",
    )
    assert ingest_new_files(files_df.filter("file_id < 2"), namespace, "cases") == 2
    stop_at("replace_partitions", stopped_table)
    with pytest.raises(RuntimeError, match="stopped"):
        ingest_new_files(files_df.filter("file_id < 5"), namespace, "cases")
    assert ingest_new_files(files_df, namespace, "cases") == 4
    assert ingest_new_files(files_df, namespace, "cases") == 0

    ledger_df = get_ledger_table(namespace, "cases").read().orderBy("file_id")
    assert ledger_df.select("run_no", "outcome", "lake_rows").collect() == [
        (1, "loaded", 1),
        (1, "rejected", 0),
        (2, "loaded", 2),
        (2, "repeat", 0),
        (2, "rejected", 0),
        (2, "repeat", 0),
    ]
    assert collect_rows(namespace.read("cases"), "file_id") == {(0,): 1, (2,): 2}
    assert collect_rows(namespace.read("cases_rejected_documents"), "file_id") == {
        (1,): 1,
        (4,): 1,
    }
    assert collect_rows(namespace.read("cases_rejected_records"), "file_id") == {
        (0,): 1
    }


def test_late_arriving_files_are_ingested_and_deduplicated(spark, namespace):
    files_df = make_df(
        spark,
        make_landing_rows(
            [make_envelope({}), make_envelope({}, {}), make_envelope({})]
        ),
        "report_files",
    )
    ingest_new_files(files_df.filter("file_id = 2"), namespace, "cases")
    ingest_new_files(files_df, namespace, "cases")
    assert collect_rows(namespace.read("cases"), "file_id") == {(1,): 2, (2,): 1}


def test_merge_preserves_ids_and_is_idempotent(spark, namespace):
    batches = {
        1: [make_report("2021-03-01", "b", 1)],
        2: [make_report("2021-03-09", "b", 2), make_report("2021-02-01", "a", 4)],
        3: [],
        4: [make_report("2021-02-02", "a", 8), make_report("2021-01-01", "a", 16)],
    }
    for batch_id in (1, 2, 2, 3, 4, 2, 4):
        fact = IncrementalFact(namespace, DISTRICT, MONTHLY)
        fact.merge(make_df(spark, batches[batch_id]), batch_id)
    assert sorted(row.id for row in fact.read().collect()) == list(range(1, 34))
    assert sorted(fact.read().filter("case_id = 9").collect()) == [
        (9, "b", 9, "2021-03", 3, 1, 2),
        (20, "a", 9, "2021-02", 12, 2, 4),
        (31, "a", 9, "2021-01", 16, 4, 4),
    ]


def test_retrying_failed_merge_does_not_double_count(spark, namespace, stop_at):
    fact = IncrementalFact(namespace, DISTRICT, MONTHLY)
    batch_df = make_df(spark, [make_report(cases=3)])
    fact.merge(batch_df, 1)
    stop_at("replace_partitions", "fact_district_monthly_groups_changes")
    with pytest.raises(RuntimeError, match="stopped"):
        fact.merge(batch_df, 2)
    fact.merge(batch_df, 2)
    assert collect_rows(fact.read().filter("total != 0"), "id", "total") == {(9, 6): 1}


def test_backfill_does_not_rewrite_unaffected_partitions(spark, namespace):
    def list_partition_files(month):
        return [
            file
            for file in namespace.read("fact").inputFiles()
            if f"month={month}" in file
        ]

    initial_reports = [
        make_report("2021-01-31"),
        make_report("2021-02-01"),
        make_report("2021-03-31", kode_prov="9"),
    ]
    late_reports = [
        make_report(day, received_at=datetime(2021, 6, 1))
        for day in ("2021-01-31", "2021-03-01")
    ]
    refresh_months(make_df(spark, initial_reports), namespace, "fact", 1)
    february_files = list_partition_files("2021-02")
    for load_no, since in [
        (2, date(2021, 6, 1)),
        (2, date(2021, 6, 1)),
        (3, date(2021, 6, 2)),
    ]:
        refresh_months(
            make_df(spark, initial_reports + late_reports),
            namespace,
            "fact",
            load_no,
            since,
        )

    assert february_files and list_partition_files("2021-02") == february_files
    fact_df = namespace.read("fact").filter("case_id = 9").orderBy("date")
    assert fact_df.select("total", "load_no").collect() == [
        (2, 2),
        (1, 1),
        (1, 2),
        (1, 2),
    ]


def test_compaction_resumes_after_failure_and_is_idempotent(
    spark, namespace, stop_at, odd_folder
):
    reports_df = read_table(spark, odd_folder, "case_reports")
    compaction.append_days(reports_df, namespace, "cases")
    *closed_months, open_month_before = sorted(
        compaction.get_monthly_file_stats(namespace, "cases").collect()
    )
    stop_at("move_partition", "cases", occurrence=3)
    with pytest.raises(RuntimeError, match="stopped"):
        compaction.compact_months(namespace, "cases", rows_per_file=200)
    assert collect_rows(namespace.read("cases"), *reports_df.columns) == collect_rows(
        reports_df
    )

    assert (
        len(compaction.compact_months(namespace, "cases", rows_per_file=200))
        == len(closed_months) - 2
    )
    assert compaction.compact_months(namespace, "cases", rows_per_file=200) == []
    *compacted_months, open_month_after = sorted(
        compaction.get_monthly_file_stats(namespace, "cases").collect()
    )
    assert all(
        month.largest <= 200 and month.files <= 1 + month.rows // 100
        for month in compacted_months
    )
    assert open_month_after == open_month_before
    assert collect_rows(namespace.read("cases"), *reports_df.columns) == collect_rows(
        reports_df
    )


def test_compaction_keeps_original_files_on_checksum_mismatch(
    spark, namespace, monkeypatch
):
    arrival_times = [datetime(2021, 3, 1), datetime(2021, 3, 2), datetime(2021, 4, 1)]
    reports_df = make_df(
        spark, [make_report(received_at=timestamp) for timestamp in arrival_times]
    )
    compaction.append_days(reports_df, namespace, "c")
    original_files = sorted(namespace.read("c").inputFiles())
    monkeypatch.setattr(compaction, "_checksums", lambda df: df.inputFiles())
    with pytest.raises(PublishError, match="do not hold"):
        compaction.compact_months(namespace, "c")
    assert sorted(namespace.read("c").inputFiles()) == original_files


def make_revision(revision_id, report_id, withdrawn):
    fields = {
        "revision_id": revision_id,
        "revised_at": datetime(2021, 1, 1),
        "withdrawn": withdrawn,
    }
    return make_report(cases=revision_id * 10, report_id=report_id, **fields)


def collect_current_reports(current_reports):
    return sorted(
        current_reports.read()
        .select("report_id", "revision_id", "suspect_diisolasi")
        .collect()
    )


def test_revision_log_withdraws_inserts_and_restores_reports(spark, namespace):
    def apply_and_collect(revisions):
        current_reports.apply(make_df(spark, revisions, "report_revisions"))
        return collect_current_reports(current_reports)

    current_reports = CurrentReports(namespace)
    current_reports.load(
        make_df(spark, [make_report(report_id=1), make_report(report_id=2)])
    )
    revision_log = [
        make_revision(1, 1, True),
        make_revision(2, 3, False),
        make_revision(3, 1, False),
    ]
    assert (
        apply_and_collect(revision_log[:2])
        == apply_and_collect(revision_log[:2])
        == [(2, None, 1), (3, 2, 20)]
    )
    assert (
        apply_and_collect(revision_log)
        == apply_and_collect(revision_log[:1])
        == [(1, 3, 30), (2, None, 1), (3, 2, 20)]
    )


@pytest.mark.parametrize("stopped_write", [1, 2, 3, 4])
def test_revisions_can_be_retried_after_any_failed_write(
    spark, namespace, stop_at, stopped_write
):
    reports = [make_report(report_id=report_id) for report_id in (1, 2, 3)]
    revisions_df = make_df(
        spark,
        [make_revision(1, 1, True), make_revision(2, 2, False)],
        "report_revisions",
    )

    def load_and_apply_revisions(input_reports):
        current_reports = CurrentReports(namespace)
        current_reports.load(make_df(spark, input_reports))
        current_reports.apply(revisions_df)
        return collect_current_reports(current_reports)

    stop_at("replace_partitions", "current_reports_versions_changes", stopped_write)
    with pytest.raises(RuntimeError, match="stopped"):
        for _ in range(2):
            load_and_apply_revisions(reports)
    assert load_and_apply_revisions(reports) == [(2, 2, 20), (3, None, 1)]
    redelivered_reports = [
        make_report(cases=7, report_id=n, received_at=datetime(2022, 1, 1))
        for n in (1, 2, 3)
    ]
    assert load_and_apply_revisions(redelivered_reports) == [(2, 2, 20), (3, None, 7)]


def test_cleaning_quarantine_preserves_original_values(spark, namespace):
    reports = [
        make_report(" 1/2/2021", report_id=1),
        make_report(district=" ", kode_prov="", report_id=2),
        make_report("01/02/2021 ", "1101 ", report_id=3),
    ]
    write_clean_lake(make_df(spark, reports), namespace, "clean")
    clean_rows = collect_rows(namespace.read("clean"), "report_date", "district_id")
    assert clean_rows == Counter([(date(2021, 2, 1), "1101")])
    assert collect_rows(
        namespace.read("clean_rejected"), "verdict", "tanggal", "kode_kab"
    ) == Counter([("bad_date", " 1/2/2021", "1101"), ("no_area", "2021-03-01", " ")])
