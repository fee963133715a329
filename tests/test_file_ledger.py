"""Tests for the query plan cost of incremental ingestion, using synthetic documents."""

from starmart.maintenance import file_ledger
from tests.plans import physical_plan
from tests.tables import make_envelope, make_df, make_landing_rows


def test_new_files_are_parsed_once(spark, namespace, many_partitions, monkeypatch):
    plans = []
    original_append = file_ledger.append_to_lake

    def capture_plan_and_append(parsed_df, *args):
        plans.append(physical_plan(parsed_df))
        original_append(parsed_df, *args)

    monkeypatch.setattr(file_ledger, "append_to_lake", capture_plan_and_append)
    files_df = make_df(
        spark,
        make_landing_rows([make_envelope({}), make_envelope({}), "<html>"]),
        "report_files",
    )
    assert file_ledger.ingest_new_files(files_df, namespace, "cases") == 3
    (plan,) = plans
    assert plan.count("StructField(content") == 1
    assert "SortMergeJoin" not in plan
