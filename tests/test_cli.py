"""Test the CLI using the shared test SparkSession."""

import json
from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from starmart import cli
from starmart.registry import get_all_queries
from starmart.session import unique_name
from tests.tables import make_envelope


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)


def write_config(folder, **lake_options):
    (folder / "landing").mkdir()
    record = {"tanggal": "2021-03-01", "kode_prov": "11", "kode_kab": "1101"}
    (folder / "landing" / "a.json").write_text(make_envelope(record))
    config = {
        "landing": str(folder / "landing"),
        "lake": {"namespace": unique_name("lake"), "table": "cases", **lake_options},
        "warehouse": {
            "namespace": unique_name("star"),
            "location": str(folder / "star"),
        },
    }
    (folder / "config.json").write_text(json.dumps(config))
    return str(folder / "config.json")


def test_refresh_jobs_with_jdbc_lake(spark, tmp_path, capsys):
    config_path = write_config(
        tmp_path, connection={"url": "jdbc:derby:memory:cli;create=true"}
    )
    for job in ("ingest", "create", "load", "audit"):
        cli.main([job, config_path])
    assert "consistent" in capsys.readouterr().out
    assert (
        spark.read.parquet(str(tmp_path / "star" / "fact_district_daily")).count() == 11
    )
    with pytest.raises(SystemExit, match="Refused: 'append' needs"):
        cli.main(["append", config_path])


def test_append_ingests_each_file_once(tmp_path, capsys):
    config_path = write_config(tmp_path)
    for _ in range(2):
        cli.main(["append", config_path])
    assert capsys.readouterr().out.splitlines() == [
        "Took 1 new files",
        "Took 0 new files",
    ]


def test_watch_requires_progress_folder_and_populates_lake(
    spark, tmp_path, monkeypatch
):
    def process_available_and_stop(query):
        query.processAllAvailable()
        query.stop()

    monkeypatch.setattr(StreamingQuery, "awaitTermination", process_available_and_stop)
    config_path = Path(write_config(tmp_path))
    with pytest.raises(SystemExit, match="lacks progress"):
        cli.main(["watch", str(config_path)])
    settings = json.loads(config_path.read_text()) | {
        "progress": str(tmp_path / "progress")
    }
    config_path.write_text(json.dumps(settings))
    cli.main(["watch", str(config_path)])
    assert spark.table(f"{settings['lake']['namespace']}.cases").count() == 1


def test_all_queries_are_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in get_all_queries() if f"| `{name}` |" not in guide] == []


def test_listed_query_writes_parquet_output(spark, empty_folder, tmp_path, capsys):
    cli.main(["list"])
    assert "dim_case" in capsys.readouterr().out
    cli.main(["query", "dim_case", empty_folder, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 11
