"""Test the corpus queries for SQL parity, empty input handling and physical plans."""

import re

import duckdb
import pyarrow as pa
import pytest

from starmart.crosscheck import crosscheck_sql
from starmart.llm import queries
from starmart.registry import get_module_queries
from starmart.session import run_concurrently
from tests.compare import assert_same_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents

QUERIES = get_module_queries(queries)


def write_corpus(docs_df, folder):
    docs_df.write.parquet(str(folder / "documents.parquet"))
    return str(folder)


@pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if crosscheck_sql(query)]
)
def test_query_matches_reference_sql(spark, small_folder, tmp_path, name):
    edge_case_df = make_documents(
        spark, [(-n, text) for n, text in enumerate(EDGE_CASE_TEXTS, start=1)]
    )
    docs_df = (
        spark.read.parquet(f"{small_folder}/documents.parquet")
        .select(edge_case_df.columns)
        .union(edge_case_df)
    )
    folder = write_corpus(docs_df, tmp_path)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = pa.table(connection.sql(crosscheck_sql(QUERIES[name])))
    assert_same_table(QUERIES[name](spark, folder).toArrow(), expected)


def test_empty_input_returns_empty_results(spark, tmp_path):
    folder = write_corpus(make_documents(spark, []), tmp_path)
    results = run_concurrently(
        spark, lambda query: query(spark, folder).collect(), QUERIES.values()
    )
    assert results == [[]] * 10


@pytest.mark.parametrize(
    "query",
    [queries.document_licenses, queries.secret_findings, queries.quality_verdicts],
)
def test_plans_have_no_python_udfs_or_cross_joins(
    spark, small_folder, monkeypatch, capsys, query
):
    def explain_and_checkpoint(df):
        df.explain()
        return original_checkpoint(df)

    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(dataframe_cls, "checkpoint", explain_and_checkpoint)
    query(spark, small_folder).explain()
    plans = capsys.readouterr().out
    assert "FileScan" in plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", plans
    )
