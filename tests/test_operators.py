"""Unit tests for the generic DataFrame operators, using small inputs."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from starmart.errors import InputError
from starmart.operators import columns
from starmart.operators.aggregate import grouped_mode, grouped_sum
from starmart.operators.calendar import fill_missing_days
from starmart.operators.joins import join_group_aggregates, join_skewed_groups
from starmart.operators.numbering import add_row_numbers, range_partition_and_sort
from starmart.operators.reshape import unpivot_by_case
from starmart.session import checkpoint
from tests.compare import collect_rows


def test_columns_are_selected_and_renamed(spark):
    df = columns.lowercase_columns(spark.createDataFrame([(1, 2)], ["A.b", "C"]))
    assert columns.select_columns(df, ["c", "a.b"]).first() == (2, 1)
    assert columns.rename_by_name(df, {"a.b": "c", "c": "d"}).columns == ["c", "d"]


@pytest.mark.parametrize(
    ("change", "message"),
    [
        (columns.lowercase_columns, "several columns: a"),
        (lambda df: columns.select_columns(df, ["b", "x", "y"]), "x, y"),
        (lambda df: columns.rename_by_name(df, {"x": "y"}), "lacks these columns: x"),
        (lambda df: columns.rename_by_position(df, ["x"]), "1 names for 3 columns"),
    ],
)
def test_invalid_columns_raise_descriptive_errors(spark, change, message):
    with pytest.raises(InputError, match=message):
        change(spark.createDataFrame([(1, 2, 3)], ["A", "a", "b"]))


def test_grouped_sum_drops_null_keys_and_sums_nulls_to_zero(spark):
    df = spark.createDataFrame(
        [("a", 1), ("a", 1), ("b", None), (None, 5)], "key string, n long"
    )
    assert collect_rows(grouped_sum(df, ["key"], ["n"])) == Counter(
        [("a", 2), ("b", 0)]
    )


def test_grouped_mode_skips_nulls_and_breaks_ties_by_code_point(spark):
    rows = [(1, None)] * 3 + [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (2, "😀"),
        (2, "～"),
        (3, None),
    ]
    df = spark.createDataFrame(rows, "key int, name string")
    assert collect_rows(grouped_mode(df, ["key"], ["name"])) == Counter(
        [(1, "b"), (2, "～")]
    )


def test_join_group_aggregates_is_null_safe(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 4)], "key string, n long")
    joined = join_group_aggregates(df, ["key"], F.sum("n"))
    assert collect_rows(joined) == Counter([(None, 1, 3), (None, 2, 3), ("a", 4, 4)])


def test_unpivot_by_case_keeps_null_values(spark):
    df = spark.createDataFrame([("k", None, 2)], "key string, a long, b long")
    assert collect_rows(unpivot_by_case(df, ["key"], ["a", "b"])) == Counter(
        [("k", 1, None), ("k", 2, 2)]
    )


def test_fill_missing_days_fills_gaps_by_step_through_end_date(spark):
    df = spark.createDataFrame(
        [("k", date(2021, 3, d), d) for d in (1, 15)], ["key", "day", "n"]
    )
    filled = fill_missing_days(
        df, ["key"], "day", ["n"], until=lit(date(2021, 3, 22)), step=7
    )
    assert sorted((row.day.day, row.n) for row in filled.collect()) == [
        (1, 1),
        (8, 0),
        (15, 15),
        (22, 0),
    ]


def test_rows_are_sorted_and_numbered_across_partitions(spark, many_partitions):
    texts = random.Random(1).choices(
        [None, "", "9", "11", "～", "😀", *map(str, range(50))], k=500
    )
    expected = sorted(texts, key=lambda text: (text is None, text))
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert [
        row.text for row in range_partition_and_sort(df, ["text"]).collect()
    ] == expected
    numbered = add_row_numbers(df, ["text"], "n", first=10)
    assert numbered.select("n", "text").collect() == list(enumerate(expected, start=10))


def test_add_row_numbers_spreads_skewed_key_across_partitions(spark, many_partitions):
    df = spark.range(0, 8000, numPartitions=40).selectExpr(
        "if(id % 2 = 0, 7, id) AS key"
    )
    numbered = add_row_numbers(df, ["key"], "n")
    assert [row.n for row in numbered.collect()] == list(range(1, 8001))
    assert max(collect_rows(numbered, spark_partition_id()).values()) < 1500


def test_skew_join_spreads_hot_key_across_partitions(spark, many_partitions):
    df = spark.range(9000).selectExpr(
        "id", "if(id % 3 = 0, -1, nullif(id div 10, 5)) AS key"
    )
    groups = checkpoint(df.groupBy("key").count().filter("key % 2 != 0"))
    joined = join_skewed_groups(
        df, groups, ["key"], "left", size="count", spread_by="id"
    )
    assert collect_rows(joined) == collect_rows(df.join(groups, "key", "left"))
    assert max(collect_rows(joined, spark_partition_id()).values()) < 2500
