"""Command-line interface for running ETL jobs and querying a folder of Parquet tables."""

import argparse
import inspect
import json
import sys
from collections.abc import Mapping, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from starmart.errors import InputError
from starmart.maintenance.file_ledger import ingest_new_files
from starmart.plans.ingest import ingest
from starmart.plans.warehouse import create_star_schema, full_refresh, load_warehouse
from starmart.quality.warehouse import audit_star
from starmart.registry import get_all_queries
from starmart.session import PERSISTENT_CATALOG, build_session
from starmart.sources.base import Store
from starmart.sources.catalog import Namespace
from starmart.sources.database import ConnectionConfig, DatabaseSchema
from starmart.sources.files import read_documents
from starmart.streaming.warehouse import landing_job

_JOBS = {
    "refresh": "run ingest, create and load in one go",
    "ingest": "replace the lake table with the landed files",
    "create": "create the warehouse tables that are absent",
    "load": "replace the warehouse tables from the lake table",
    "audit": "check that the warehouse tables agree with each other",
    "append": "append the newly landed files to the lake table",
    "watch": "keep the lake table and monthly province totals current as files land",
}

_REQUIRED_SETTINGS = ("lake.namespace", "lake.table", "warehouse.namespace")
_REQUIRED_SETTINGS_BY_JOB = {
    "refresh": ("landing",),
    "ingest": ("landing",),
    "append": ("landing",),
    "watch": ("landing", "progress"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, exiting with an error message if the input is invalid."""
    args = _build_parser().parse_args(argv)
    try:
        if args.command == "list":
            for name, query in get_all_queries().items():
                print(f"{name:34}{inspect.getdoc(query)}")
        elif args.command == "query":
            _run_query(args.name, args.tables, args.output)
        else:
            _run_job(args.command, json.loads(args.config.read_text(encoding="utf-8")))
    except InputError as error:
        sys.exit(f"Refused: {error}")


def open_store(spark: SparkSession, settings: Mapping[str, Any]) -> Store:
    """Open ``namespace`` in a database if ``connection`` is set, otherwise in the Spark catalog."""
    if "connection" in settings:
        connection = ConnectionConfig.from_settings(settings["connection"])
        return DatabaseSchema(spark, connection, settings["namespace"])
    return Namespace(spark, settings["namespace"], settings.get("location"))


def _run_query(name: str, tables: str, output: str | None) -> None:
    result = get_all_queries()[name](build_session(), tables)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _run_job(job: str, config: Mapping[str, Any]) -> None:
    _require_settings(
        config, *_REQUIRED_SETTINGS, *_REQUIRED_SETTINGS_BY_JOB.get(job, ())
    )
    spark = build_session(settings={**PERSISTENT_CATALOG, **config.get("spark", {})})
    lake, warehouse = (
        open_store(spark, config[section]) for section in ("lake", "warehouse")
    )
    table = config["lake"]["table"]
    extras = config["lake"].get("extras")
    if job in ("append", "watch") and not isinstance(lake, Namespace):
        raise InputError(
            f"'{job}' needs a lake in the Spark catalog, not in a database"
        )
    match job:
        case "refresh":
            full_refresh(config["landing"], lake, table, warehouse, extras)
        case "ingest":
            ingest(config["landing"], lake, table, extras)
        case "create":
            create_star_schema(warehouse)
        case "load":
            load_warehouse(lake, table, warehouse, quarantine=lake)
        case "audit":
            _report_audit(warehouse)
        case "append":
            landing_files = read_documents(spark, config["landing"])
            ingested_count = ingest_new_files(landing_files, lake, table, extras=extras)
            print(f"Took {ingested_count} new files")
        case "watch":
            streaming_job = landing_job(config["landing"], lake, table, extras)
            streaming_job.start(config["progress"]).awaitTermination()


def _require_settings(config: Mapping[str, Any], *names: str) -> None:
    for name in names:
        section, _, key = name.rpartition(".")
        if key not in (config.get(section, {}) if section else config):
            raise InputError(f"The configuration lacks {name}")


def _report_audit(warehouse: Store) -> None:
    """Exit with any failed audit checks. Collecting is safe: there are at most a few per table."""
    failed_checks = audit_star(warehouse).collect()
    if failed_checks:
        sys.exit(
            "\n".join(
                f"{table}: {count} x {problem}"
                for table, problem, count in failed_checks
            )
        )
    print("The warehouse is consistent")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for job, help_text in _JOBS.items():
        job_parser = subparsers.add_parser(job, help=help_text)
        job_parser.add_argument(
            "config", type=Path, help="JSON file naming landing, lake, warehouse"
        )
    subparsers.add_parser("list", help="list the queries")
    query_parser = subparsers.add_parser(
        "query", help="run a query over a folder of Parquet tables"
    )
    query_parser.add_argument("name", choices=get_all_queries(), metavar="name")
    query_parser.add_argument("tables", help="the folder")
    query_parser.add_argument(
        "--output", help="a new folder for the result; without it, show a few rows"
    )
    return parser
