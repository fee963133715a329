"""Incrementally refresh the daily province fact table by overwriting affected month partitions."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starmart.cases import DATE, PROVINCE
from starmart.plans.facts import aggregate_by_period, build_fact_without_ids
from starmart.plans.reports import filter_valid_reports, received_before
from starmart.sources.catalog import Namespace
from starmart.spec import DAILY, MONTHLY


def refresh_months(
    reports: DataFrame,
    namespace: Namespace,
    table: str,
    load_no: int,
    since: date | datetime | None = None,
) -> None:
    """Overwrite, for all provinces, each month with a report received at or after ``since``.

    Other partitions are untouched. If ``since`` is omitted, every month is written. Each month is
    fully recomputed from the lake, so an interrupted load can be completed by rerunning it.
    """
    valid_reports = filter_valid_reports(reports, PROVINCE)
    if since is not None:
        valid_reports = _filter_affected_months(valid_reports, since)
    fact = build_fact_without_ids(
        aggregate_by_period(valid_reports, PROVINCE, DAILY), PROVINCE, DAILY
    ).withColumns({"load_no": lit(load_no), "month": MONTHLY.period("date")})
    namespace.create()
    namespace.create_table(table, fact.schema, partition_by=["month"])
    namespace.replace_partitions(table, fact.hint("rebalance", "month"))


def _filter_affected_months(reports: DataFrame, since: date | datetime) -> DataFrame:
    """Filter to months that have a report received at or after ``since``.

    The list of months is small enough to collect, and the date range predicate prunes the scan.
    """
    month = MONTHLY.period(DATE)
    affected_months = reports.filter(~received_before(since)).select(month).distinct()
    months = sorted(row["month"] for row in affected_months.collect())
    if not months:
        return reports.filter(lit(False))
    return reports.filter(
        col(DATE).between(months[0], f"{months[-1]}-31") & month.isin(months)
    )
