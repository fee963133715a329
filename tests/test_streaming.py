"""Tests that streaming jobs match batch results despite out-of-order rows and mid-batch failures."""

import random
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.crosscheck import crosscheck_sql
from starmart.plans.queries import ingest_raw
from starmart.sources.batches import KeyedTable
from starmart.sources.files import read_table, stream_documents, table_path
from starmart.streaming import queries
from starmart.streaming.monitoring import alert_job, bulletin_job, silence_job
from starmart.streaming.replay import replay
from starmart.streaming.revisions import revised_totals_job
from starmart.streaming.warehouse import (
    dimension_job,
    fact_job,
    landing_job,
    latest_delivery_job,
)
from tests.compare import assert_matches_sql, run_duckdb_query, collect_rows
from tests.tables import make_arrow_table, make_envelope, make_df, make_report


class StreamSourceFolder:
    """A file stream source for one table, to which tests write one Parquet file per micro-batch."""

    def __init__(self, spark, parent, table="case_reports"):
        self.table = table
        self.folder = parent / table
        self.sent = 0
        self.folder.mkdir()
        reader = spark.readStream.schema(make_df(spark, [], table).schema)
        self.stream = reader.option("maxFilesPerTrigger", 1).parquet(str(self.folder))

    def send(self, *rows):
        self.sent += 1
        pq.write_table(
            make_arrow_table(self.table, rows), self.folder / f"{self.sent}.parquet"
        )


@pytest.fixture
def shuffled(spark, tmp_path, odd_folder):
    """Return a function that streams an edge-case table in random order, in three uneven batches."""

    def make_stream(table="case_reports"):
        rows = pq.read_table(table_path(odd_folder, table)).to_pylist()
        random.Random(5).shuffle(rows)
        source = StreamSourceFolder(spark, tmp_path, table)
        split_index = len(rows) // 4
        for batch in (rows[:split_index], rows[split_index:-3], rows[-3:]):
            source.send(*batch)
        return source.stream

    return make_stream


@pytest.fixture
def check_resumed(tmp_path, odd_folder, stop_at):
    """Fail a job just before its second write to a table, restart it, and verify its result."""

    def assert_resumes(query, stopped_table, build_job, *args):
        stop_at("replace_partitions", stopped_table, occurrence=2)
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            build_job(*args).catch_up(tmp_path / "progress")
        assert_matches_sql(
            build_job(*args).catch_up(tmp_path / "progress"), query, odd_folder
        )

    return assert_resumes


@pytest.mark.parametrize(
    ("query", "stopped_table", "build_job"),
    [
        (queries.stream_fact_district_daily, "district_daily_totals_changes", fact_job),
        (queries.stream_dim_district, "dim_district_changes", dimension_job),
        (
            queries.stream_latest_delivery,
            "latest_deliveries_changes",
            latest_delivery_job,
        ),
        (queries.stream_silent_districts, "feed_clock", silence_job),
    ],
)
def test_job_resumes_after_failure(
    check_resumed, shuffled, namespace, query, stopped_table, build_job
):
    check_resumed(query, stopped_table, build_job, shuffled(), namespace)


def test_stateful_job_resumes_across_snapshots(
    check_resumed, shuffled, namespace, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "snapshot_every", 1)
    monkeypatch.setattr(KeyedTable, "snapshot_share", 0)
    query = queries.stream_dim_district
    check_resumed(query, "dim_district_changes", dimension_job, shuffled(), namespace)


def test_landing_job_resumes_without_duplicating_lake_rows(
    check_resumed, shuffled, namespace, odd_folder
):
    query = queries.stream_files_to_facts
    table = "province_monthly_totals_changes"
    check_resumed(
        query, table, landing_job, shuffled("report_files"), namespace, "cases"
    )
    expected = run_duckdb_query(odd_folder, crosscheck_sql(ingest_raw))
    assert namespace.read("cases").count() == expected.num_rows


def test_revised_totals_job_resumes_both_streams(check_resumed, shuffled, namespace):
    streams = shuffled(), shuffled("report_revisions")
    query = queries.stream_revised_totals
    check_resumed(
        query, "revised_totals_changes", revised_totals_job, *streams, namespace
    )


def test_bulletin_job_resumes_without_duplicating_late_rows(
    check_resumed, shuffled, namespace
):
    query = queries.stream_timely_weekly_totals
    check_resumed(
        query, "weekly_bulletins_changes", bulletin_job, shuffled(), namespace
    )
    late_row_count = sum(
        row.late_rows for row in namespace.read("weekly_bulletins").collect()
    )
    assert namespace.read("late_reports").count() == late_row_count > 0


def test_alert_job_resumes_after_failure(
    spark, check_resumed, shuffled, namespace, odd_folder
):
    register = read_table(spark, odd_folder, "district_register")
    query = queries.stream_incidence_alerts
    check_resumed(
        query, "incidence_alerts_changes", alert_job, shuffled(), register, namespace
    )


def test_alert_is_raised_updated_and_retracted(spark, namespace, tmp_path):
    register = make_df(
        spark, [{"kode_kab": "1101", "population": 1000}], "district_register"
    )
    source = StreamSourceFolder(spark, tmp_path)
    job = alert_job(source.stream, register, namespace)

    def send_and_get_alerts(day, cases):
        source.send(make_report(date(2021, 3, day), cases=cases))
        return {
            row.window_end.day: row.cases
            for row in job.catch_up(tmp_path / "p").collect()
        }

    assert send_and_get_alerts(1, cases=2) == dict.fromkeys(range(1, 8), 2)
    assert send_and_get_alerts(2, cases=1) == {1: 2} | dict.fromkeys(range(2, 8), 3)
    assert send_and_get_alerts(3, cases=-2) == {1: 2, 2: 3}


def test_zero_population_produces_no_alerts(spark, namespace, shuffled, tmp_path):
    register = make_df(
        spark, [{"kode_kab": "1101", "population": 0}], "district_register"
    )
    assert alert_job(shuffled(), register, namespace).catch_up(tmp_path / "p").isEmpty()


def test_reporting_gap_is_opened_closed_split_and_retracted(spark, namespace, tmp_path):
    source = StreamSourceFolder(spark, tmp_path)
    job = silence_job(source.stream, namespace)

    def send_and_get_gaps(*arrivals):
        source.send(
            *(
                make_report(district=d, received_at=datetime(2021, 3, day))
                for d, day in arrivals
            )
        )
        gaps = job.catch_up(tmp_path / "p").collect()
        return {(d, start.day, end and end.day) for d, start, end in gaps}

    assert send_and_get_gaps(("a", 1), ("b", 21)) == {("a", 1, None)}
    assert send_and_get_gaps(("a", 21)) == {("a", 1, 21)}
    assert send_and_get_gaps(("a", 11)) == {("a", 1, 11), ("a", 11, 21)}
    assert send_and_get_gaps(("a", 8), ("a", 14)) == set()


def test_withdrawal_removes_group_and_overrides_later_deliveries(
    spark, namespace, tmp_path
):
    reports = StreamSourceFolder(spark, tmp_path)
    revisions = StreamSourceFolder(spark, tmp_path, "report_revisions")
    job = revised_totals_job(reports.stream, revisions.stream, namespace)

    def send_and_get_totals(source, row):
        source.send(row)
        return collect_rows(
            job.catch_up(tmp_path / "p").filter("case_id = 9"), "month", "total"
        )

    revision_fields = {"revised_at": datetime(2021, 1, 1), "report_id": 1}
    assert send_and_get_totals(reports, make_report(cases=5)) == {("2021-03", 5): 1}
    assert not send_and_get_totals(
        revisions, revision_fields | {"revision_id": 1, "withdrawn": True}
    )
    assert not send_and_get_totals(
        reports, make_report(received_at=datetime(2022, 1, 1))
    )
    restored = make_report(
        "2021-04-01", cases=6, revision_id=2, withdrawn=False, **revision_fields
    )
    assert send_and_get_totals(revisions, restored) == {("2021-04", 6): 1}


@pytest.mark.parametrize("table", ["latest_deliveries", "revised_totals", "spells"])
def test_single_row_batch_reads_and_writes_only_affected_rows(
    spark, namespace, tmp_path, monkeypatch, table
):
    reports = StreamSourceFolder(spark, tmp_path)
    revisions = StreamSourceFolder(spark, tmp_path, "report_revisions")
    job = {
        "latest_deliveries": lambda: latest_delivery_job(reports.stream, namespace),
        "revised_totals": lambda: revised_totals_job(
            reports.stream, revisions.stream, namespace
        ),
        "spells": lambda: silence_job(reports.stream, namespace),
    }[table]()
    reports.send(*(make_report(district=str(n), report_id=n) for n in range(500)))
    job.catch_up(tmp_path / "p")

    rows_read = []
    original_before = KeyedTable.before
    original_sync = KeyedTable.sync

    def spy_before(self, batch_id):
        rows_read.append(original_before(self, batch_id).count())
        return original_before(self, batch_id)

    def spy_sync(self, existing_df, *args):
        rows_read.append(existing_df.count())
        original_sync(self, existing_df, *args)

    # The spells table is read through a key filter, so count only the rows that pass it.
    spy_patch = ("sync", spy_sync) if table == "spells" else ("before", spy_before)
    monkeypatch.setattr(KeyedTable, *spy_patch)
    reports.send(
        make_report(district="7", report_id=7, received_at=datetime(2021, 3, 3))
    )
    job.catch_up(tmp_path / "p")
    assert sum(rows_read) <= 11
    assert 0 < namespace.read(f"{table}_changes").filter("batch_id = 1").count() <= 11


def test_json_files_are_ingested_incrementally(spark, namespace, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = landing_job(stream_documents(spark, landing_dir), namespace, "cases")
    for file_number in (1, 2):
        record = {"TANGGAL": "2021-03-01", "kode_prov": 11, "suspect_diisolasi": "4"}
        (landing_dir / f"{file_number}.json").write_text(make_envelope(record))
        totals = job.catch_up(tmp_path / "p").filter("total != 0")
        assert totals.collect() == [("11", 9, "2021-03", 4 * file_number)]


@pytest.mark.parametrize(
    ("files", "limit", "expected"),
    [(1, 10**9, 3), (4, 10**9, 3), (10, 10**9, 3), (10, 700, 10)],
)
def test_replay_emits_each_row_exactly_once_in_bounded_batches(
    spark, tmp_path, files, limit, expected
):
    spark.range(0, 100, numPartitions=files).write.parquet(str(tmp_path / "numbers"))
    batches = []
    stream = replay(spark, str(tmp_path / "numbers"), batch_bytes=limit)
    writer = stream.writeStream.trigger(availableNow=True)
    writer = writer.foreachBatch(lambda batch, _: batches.append(collect_rows(batch)))
    writer.start(checkpointLocation=str(tmp_path / "p")).awaitTermination()
    assert len(batches) == expected
    assert sum(batches, Counter()) == collect_rows(spark.range(100))
