"""Tests for dimensions and facts: hand-computed examples, input validation and property checks."""

from collections import Counter
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from starmart import DAILY, MONTHLY, YEARLY, AreaLevel, InputError, StarSpec
from starmart.cases import CASE_STAR, DISTRICT, PROVINCE, TEXT_COLUMNS
from starmart.plans.dimensions import build_case_dimension
from starmart.plans.facts import build_fact
from starmart.plans.lake import split_invalid_rows
from tests.compare import collect_rows
from tests.tables import make_df, make_report

EXAMPLE_COLUMNS = (
    *TEXT_COLUMNS,
    "suspect_diisolasi",
    "confirmation_sembuh",
    "probable_meninggal",
)
EXAMPLE_ROWS = [
    ("2020-12-30", "32", "Alpha", "3201", "A-One", 1, 10, None),
    ("2020-12-30", "32", "Alpha", "3202", "A-Two", 2, 20, None),
    ("2020-12-31", "32", "Alpha", "3201", "A-One", 4, None, None),
    ("2020-12-31", "32", "Alpha", "3201", "A-One", 4, None, None),
    ("2021-01-01", "32", "Alpha", "3201", "A-Renamed", 8, -5, 1),
    ("2021-02-01", "32", "Alpha", "3201", "A-One", 64, 160, 3),
    ("2021-02-01", "33", "Beta", "3301", "B-One", 16, 40, 2),
    ("2021-02-01", "33", "Beta", None, None, 32, 80, None),
]

SHOP_LEVEL = AreaLevel("shop", code="shop_no", label="shop")
SALES_SPEC = StarSpec(
    date="day", levels=(SHOP_LEVEL,), measures=("sold_online_abroad", "returned")
)


@pytest.mark.parametrize("district", ["1101", None])
def test_null_date_is_dropped_at_daily_grain_and_raises_at_coarser_grains(
    spark, district
):
    lake = make_df(spark, [make_report(), make_report(day=None, district=district)])
    assert build_fact(lake, DISTRICT, DAILY).count() == 11
    for grain in (MONTHLY, YEARLY):
        with pytest.raises(InputError, match="null date"):
            build_fact(lake, DISTRICT, grain)


def test_periods_are_prefixes_of_unparsed_date_string(spark):
    lake = make_df(spark, [make_report(day="2020-8-5")])
    periods = [
        build_fact(lake, PROVINCE, grain).first()[3] for grain in CASE_STAR.grains
    ]
    assert periods == ["2020-8-5", "2020-8-", "2020"]


@pytest.mark.parametrize(
    ("kind", "order"), [("string", ["10", "9"]), ("int", ["9", "10"])]
)
def test_fact_ids_follow_sort_order_of_source_code_type(spark, kind, order):
    lake = make_df(spark, [make_report(district="9"), make_report(district="10")])
    fact = build_fact(
        lake.withColumn("kode_kab", col("kode_kab").cast(kind)), DISTRICT, DAILY
    )
    assert [
        row.district_id for row in sorted(fact.filter("case_id = 1").collect())
    ] == order


@pytest.mark.parametrize("count", [1.5, float("inf"), "x"])
def test_non_integer_count_raises_or_is_quarantined(spark, count):
    lake = make_df(spark, [make_report(), make_report(day=None)]).withColumn(
        "suspect_meninggal", lit(count)
    )
    with pytest.raises(InputError, match="suspect_meninggal"):
        build_fact(lake, PROVINCE, DAILY)
    valid_df, invalid_df = split_invalid_rows(lake)
    assert valid_df.isEmpty()
    assert collect_rows(invalid_df, "columns_at_fault", "suspect_meninggal") == Counter(
        [("suspect_meninggal", count), ("tanggal,suspect_meninggal", count)]
    )


def test_missing_measure_column_raises(spark):
    with pytest.raises(InputError, match="probable_discarded"):
        build_case_dimension(make_df(spark, []).drop("probable_discarded"))


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            st.text("012-é😀 ", max_size=9),
            st.none() | st.text("19～😀 ", max_size=2),
            st.none() | st.integers(-(2**40), 2**40),
        ),
        min_size=5,
        max_size=30,
    ),
    st.sampled_from(CASE_STAR.grains),
)
def test_fact_matches_sorted_and_numbered_reference_totals(spark, rows, grain):
    totals = Counter()
    for day, district, cases in rows:
        if district is not None:
            totals[day[: grain.width], district] += cases or 0
    fact_keys = [
        (*group, case_id) for group in sorted(totals) for case_id in range(1, 12)
    ]
    fact = build_fact(
        make_df(spark, [make_report(*row) for row in rows]), DISTRICT, grain
    )
    assert sorted(fact.collect()) == [
        (
            row_id,
            district,
            case_id,
            period,
            totals[period, district] if case_id == 9 else 0,
        )
        for row_id, (period, district, case_id) in enumerate(fact_keys, start=1)
    ]
