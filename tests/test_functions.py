"""Unit tests for the date, count and text functions."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from starmart.functions.counts import (
    cast_count,
    bad_counts,
    meets_incidence_threshold,
    whole_number,
)
from starmart.functions.dates import exact_date, repaired_date, week_start
from starmart.functions.text import literal, quoted, split_status

JSON_NUMBERS = st.from_regex(
    r"-?(0|[1-9][0-9]{0,20})(\.(0{1,25}[0-9]?|[0-9]{1,4}))?([eE][+-]?[0-9]{1,2})?",
    fullmatch=True,
)


def apply_to_values(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column_fn(col("value"))).collect())


def test_exact_date_accepts_only_valid_iso_dates(spark):
    valid = {
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date.min,
        "9999-12-31": date.max,
    }
    invalid = [
        "2021-02-29",
        "0000-01-01",
        "2021-9-05",
        " 2021-09-05",
        "2021-09-05\n",
        "",
        None,
    ]
    assert apply_to_values(
        spark, exact_date, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_repaired_date_parses_three_formats_without_rollover(spark):
    valid = [
        "2020-08-05",
        "2020-8-5",
        "2020-08-05 00:00:00",
        "2020-8-5 x\ny",
        "05/08/2020",
    ]
    invalid = [
        "2020-02-30",
        "31/04/2020",
        "5/8/2020",
        "2020-08-05T00",
        "2020-08",
        "00/00/0000",
    ]
    expected = dict.fromkeys(valid, date(2020, 8, 5)) | dict.fromkeys(invalid)
    assert apply_to_values(spark, repaired_date, expected) == expected


def test_weeks_run_from_monday_to_sunday(spark):
    expected = {
        date(2021, 1, 3): date(2020, 12, 28),
        date(2021, 1, 4): date(2021, 1, 4),
    }
    assert apply_to_values(spark, week_start, expected, "date") == expected


def test_whole_number_edge_cases(spark):
    valid = {
        "7.0": 7,
        "-0": 0,
        "0e99999": 0,
        "1.25e2": 125,
        "9007199254740993.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        str(2**63),
        "1.5",
        "1e-30",
        "1e999999999",
        "0." + "9" * 19,
        "1." + "0" * 40 + "1",
    ]
    invalid += ["", " 7", "7\n", "+7", "07", "7.", "1,204", "NaN", "true", "٧", None]
    assert apply_to_values(
        spark, whole_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(JSON_NUMBERS, min_size=20, max_size=40))
def test_whole_number_matches_exact_arithmetic(spark, texts):
    exact_values = {text: Fraction(Decimal(text)) for text in texts}
    assert apply_to_values(spark, whole_number, texts) == {
        text: (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )
        for text, value in exact_values.items()
    }


def test_float_counts_must_be_integral_and_in_range(spark):
    values = [7.0, -(2.0**63), None, float("nan"), 1.5, float("inf"), 2.0**63]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    results = df.select(
        cast_count("value", "double"), bad_counts({"value": "double"})
    ).collect()
    assert results[:4] == [(7, ""), (-(2**63), ""), (None, ""), (None, "")]
    assert [invalid_columns for _, invalid_columns in results[4:]] == ["value"] * 3


def test_incidence_threshold_is_exact_and_does_not_overflow(spark):
    population = lit(9 * 10**18)
    expected = {9 * 10**15: True, 9 * 10**15 - 1: False}
    assert apply_to_values(
        spark,
        lambda n: meets_incidence_threshold(n, population, 100),
        expected,
        "bigint",
    ) == (expected)


def test_status_splits_on_first_underscore(spark):
    parts = apply_to_values(
        spark, lambda status: struct(*split_status(status)), ["a_b_c", "a"]
    )
    assert parts == {"a_b_c": ("a", "b_c"), "a": ("a", None)}


def test_sql_quoting_escapes_special_characters(spark):
    text = "it's a `b`.c \\n"
    assert spark.sql(f"SELECT {literal(text)} AS {quoted(text)}").first().asDict() == {
        text: text
    }
