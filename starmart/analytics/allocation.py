"""Proportional allocation of cases reported without a district."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc_nulls_last,
    isnull,
    when,
    zeroifnull,
)

from starmart.cases import DATE, DISTRICT, NEW_CASES, PROVINCE
from starmart.functions.counts import sum_counts, widen_count
from starmart.operators.aggregate import drop_null_rows
from starmart.operators.joins import join_group_aggregates
from starmart.operators.numbering import add_row_numbers
from starmart.session import checkpoint
from starmart.spec import MONTHLY

_GROUP_KEYS = ["province_id", "month"]


def allocate_unassigned(reports: DataFrame, measure: str = NEW_CASES) -> DataFrame:
    """Allocate each province's unassigned monthly cases to its districts as integer counts.

    Uses the largest remainder method: districts with a positive count get their proportional share
    rounded down, and leftover units go to the largest remainders, with ties broken by lowest code.
    Remainders are ranked with a distributed sort because one province may contain most districts.
    """
    reported = col("reported")
    is_unassigned = isnull("district_id")
    is_eligible = ~is_unassigned & (reported > 0)
    monthly_totals = checkpoint(
        drop_null_rows(reports, DATE, PROVINCE.code)
        .groupBy(PROVINCE.key(), MONTHLY.period(DATE), DISTRICT.key())
        .agg(sum_counts(measure).alias("reported"))
    )
    with_province_totals = join_group_aggregates(
        monthly_totals,
        _GROUP_KEYS,
        sum_counts(reported, where=is_unassigned).alias("pool"),
        sum_counts(reported, where=is_eligible).alias("claims"),
    )

    unassigned_total = col("pool")
    eligible_total = col("claims")
    can_allocate = (unassigned_total > 0) & (eligible_total > 0)
    numerator = when(
        can_allocate & is_eligible,
        widen_count(unassigned_total) * widen_count(reported),
    )
    denominator = when(can_allocate, widen_count(eligible_total))
    shares = with_province_totals.withColumns(
        {
            "whole_units": call_function("div", numerator, denominator),
            "remainder": numerator % denominator,
        }
    )
    ranked = join_group_aggregates(
        add_row_numbers(
            shares, [*_GROUP_KEYS, desc_nulls_last("remainder"), "district_id"], "place"
        ),
        _GROUP_KEYS,
        F.min("place").alias("first_place"),
        sum_counts("whole_units").alias("handed_out"),
    )

    gets_extra_unit = col("place") - col("first_place") < unassigned_total - col(
        "handed_out"
    )
    allocated = when(can_allocate & is_unassigned, -unassigned_total).otherwise(
        zeroifnull(col("whole_units") + gets_extra_unit.cast("bigint"))
    )
    return ranked.select(
        *_GROUP_KEYS,
        "district_id",
        reported,
        allocated.alias("allocated"),
        (reported + allocated).alias("total"),
    )
