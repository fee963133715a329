"""District imputation for reports whose code is missing or not in the register."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    desc,
    isnotnull,
    last,
    least,
    octet_length,
    struct,
    to_date,
    trim,
    when,
)

from starmart.cases import DISTRICT
from starmart.operators.joins import join_skewed_groups
from starmart.plans.reports import latest_deliveries
from starmart.session import checkpoint

_CODE = DISTRICT.code
_CLINIC_DAY = ["clinic_id", "day"]
_RANKED_DONOR_TYPE = (
    f"struct<gap interval day to second, report_id bigint, {_CODE} string>"
)


def impute_districts(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Impute ``district_id`` for reports without a registered code; ``basis`` names the method.

    The basis is ``trimmed`` if the trimmed code is registered. Otherwise it is ``clinic`` if the
    same clinic sent a report with a registered code: the nearest in time is the donor, with ties
    broken by lowest report id. If neither applies, it is ``none``.
    """
    latest = checkpoint(
        latest_deliveries(
            reports.select("report_id", _CODE, "clinic_id", "received_at")
        )
    )
    enriched = _with_registered_codes(latest, register).withColumn(
        "day", to_date("received_at")
    )
    is_registered = isnotnull("registered")
    has_trimmed_match = isnotnull("trimmed")
    needs_donor = ~is_registered & ~has_trimmed_match & isnotnull("clinic_id")
    imputed = _with_nearest_donor(
        enriched.filter(needs_donor | is_registered & isnotnull("clinic_id"))
    )
    remaining = enriched.filter(~is_registered & ~needs_donor)
    basis = (
        when(has_trimmed_match, "trimmed")
        .when(isnotnull("donor"), "clinic")
        .otherwise("none")
    )
    return imputed.unionByName(remaining, allowMissingColumns=True).select(
        "report_id",
        _CODE,
        basis.alias("basis"),
        coalesce("trimmed", f"donor.{_CODE}").alias("district_id"),
        col("donor.report_id").alias("donor_report_id"),
    )


def _with_registered_codes(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Add the raw code as ``registered`` and the trimmed as ``trimmed``, null if unregistered."""
    codes = reports.filter(isnotnull(_CODE)).groupBy(_CODE).count()
    for name, join_key in {"registered": col(_CODE), "trimmed": trim(_CODE)}.items():
        lookup = register.select(col(_CODE).alias(name))
        codes = codes.join(lookup, join_key == col(name), "left")
    codes = checkpoint(codes)
    code_bytes = 3 * octet_length(_CODE) + 40
    return join_skewed_groups(
        reports,
        codes,
        [_CODE],
        "left",
        size="count",
        spread_by="report_id",
        group_bytes=code_bytes,
    ).drop("count")


def _with_nearest_donor(df: DataFrame) -> DataFrame:
    """Match each unregistered row to its clinic's ``registered`` row that is nearest in time.

    The windows over reports are partitioned by clinic and day. Donors from other days come from a
    daily aggregate, so no single task holds all the reports of a high-volume clinic.
    """
    is_donor = isnotnull("registered")
    ts = col("received_at")
    donor = struct(ts, "report_id", _CODE)
    # Both the latest and the earliest donor must break timestamp ties by lowest report id.
    latest = F.max(
        when(is_donor, struct(ts, bitwise_not("report_id"), donor.alias("d")))
    )
    earliest = F.min(when(is_donor, donor))
    daily_donors = df.groupBy(*_CLINIC_DAY).agg(
        latest["d"].alias("last"),
        earliest.alias("first"),
        bool_or(~is_donor).alias("is_needed"),
    )

    def get_preceding_donor(name: str, order: Column) -> Column:
        window = Window.partitionBy("clinic_id").orderBy(order)
        return last(name, True).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def with_time_gap(name: str) -> Column:
        candidate = col(name)
        ranked = struct(
            F.abs(ts - candidate.received_at), candidate.report_id, candidate[_CODE]
        )
        return when(candidate.isNotNull(), ranked.cast(_RANKED_DONOR_TYPE))

    adjacent_donors = daily_donors.select(
        *_CLINIC_DAY,
        "is_needed",
        get_preceding_donor("last", asc("day")).alias("before"),
        get_preceding_donor("first", desc("day")).alias("after"),
    )
    day_window = Window.partitionBy(*_CLINIC_DAY)
    candidates = {
        "before": coalesce(latest.over(day_window.orderBy(ts))["d"], "before"),
        "after": coalesce(earliest.over(day_window.orderBy(ts.desc())), "after"),
    }
    return (
        df.join(adjacent_donors.filter("is_needed"), _CLINIC_DAY)
        .withColumns(candidates)
        .filter(~is_donor)
        .select(*df.columns, least(*map(with_time_gap, candidates)).alias("donor"))
    )
