"""Test the JDBC store against an embedded database. All hosts and credentials are fake."""

import pytest
from pyspark.sql.functions import spark_partition_id

from starmart.cases import LOAD_COLUMNS
from starmart.errors import PublishError
from starmart.plans.queries import lake_database_roundtrip
from starmart.session import unique_name
from starmart.sources.database import (
    ConnectionConfig,
    DatabaseSchema,
    open_configured_schema,
)
from starmart.sources.files import read_table
from tests.compare import collect_rows

URL = "jdbc:derby:memory:tests;create=true"


def new_schema(spark):
    return DatabaseSchema(
        spark, ConnectionConfig(URL, max_connections=3), unique_name("Odd name")
    )


@pytest.fixture
def database(spark):
    schema = new_schema(spark)
    schema.create()
    return schema


def test_lake_round_trips_with_balanced_partitions(spark, database, odd_folder):
    lake_df = read_table(spark, odd_folder, "case_reports").select(*LOAD_COLUMNS)
    database.replace_lake("cases", spark.range(3))
    database.replace_lake("cases", lake_df)
    stored_df = database.read("cases")
    assert collect_rows(stored_df) == collect_rows(lake_df)
    partition_sizes = collect_rows(stored_df, spark_partition_id()).values()
    assert len(partition_sizes) == 3 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )


def test_nulls_in_partition_column_are_read_once(spark, database):
    df = spark.createDataFrame([(None,), (-5,), (0,), (2**40,), (None,)], "n bigint")
    database.replace("numbers", df)
    assert collect_rows(database.read("numbers", split_by="n")) == collect_rows(df)
    count_df = database.query(
        f'SELECT count("n") AS c FROM "{database.name}"."numbers"'
    )
    assert count_df.first() == (3,)


def test_rewrites_table_when_task_retry_duplicates_rows(spark, database, monkeypatch):
    original_insert = database._insert
    copies_per_attempt = iter([2, 1, 2, 2, 2])

    def insert_with_retries(table, df):
        return [original_insert(table, df) for _ in range(next(copies_per_attempt))][-1]

    monkeypatch.setattr(database, "_insert", insert_with_retries)
    database.replace("numbers", spark.range(10))
    assert collect_rows(database.read("numbers")) == collect_rows(spark.range(10))
    with pytest.raises(PublishError, match="Sent 10 rows .* holds 20"):
        database.replace("numbers", spark.range(10))


def test_connection_config_builds_url_and_hides_credentials():
    settings = {
        "engine": "postgresql",
        "host": "db.example",
        "port": 5432,
        "database": "cases",
    }
    connection = ConnectionConfig.from_settings(
        settings | {"username": "loader", "password": "made-up"}
    )
    assert connection.url.startswith("jdbc:postgresql://db.example:5432/cases?")
    assert connection.options == {"user": "loader", "password": "made-up"}
    assert "made-up" not in repr(connection)
    with pytest.raises(ValueError, match="mysql, postgresql"):
        ConnectionConfig.from_settings(settings | {"engine": "other"})


def test_reads_connection_settings_from_spark_conf(spark, configure):
    configure(
        {
            "spark.starmart.database.url": URL,
            "spark.starmart.database.max_connections": "2",
        }
    )
    assert open_configured_schema(spark, "lake").connection == ConnectionConfig(
        URL, {}, 2
    )


def test_rerun_in_configured_namespace_is_idempotent(spark, configure, odd_folder):
    configure({"spark.starmart.database.namespace": "nightly"})
    for _ in range(2):
        result_df = lake_database_roundtrip(spark, odd_folder)
    stored_df = open_configured_schema(spark, "unused").read("cases")
    assert stored_df.count() == read_table(spark, odd_folder, "case_reports").count()
    assert len(collect_rows(result_df, spark_partition_id())) == 3
