"""Tests for deduplication and filtering operators that keep task size bounded as tables grow."""

from starmart.operators.aggregate import deduplicate_rows
from starmart.operators.joins import split_by_bloom_filter
from starmart.operators.partitioning import ROWS_PER_TASK_SETTING
from starmart.plans.steps import distinct_rows
from tests.compare import collect_rows


def test_deduplicate_rows_handles_skew_and_nulls(spark, configure):
    configure({ROWS_PER_TASK_SETTING: "200"})
    num_rows = 400 * spark.sparkContext.defaultParallelism
    df = spark.range(num_rows).selectExpr(
        "if(id % 2 = 0, NULL, id div 4) AS `a.b`", "id % 2 AS c"
    )
    assert collect_rows(deduplicate_rows(df)) == collect_rows(df.distinct())


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).toDF("a.b")
    candidates, unmatched = split_by_bloom_filter(df, df.filter("`a.b` < 2000"))
    assert collect_rows(candidates) + collect_rows(unmatched) == collect_rows(df)
    assert unmatched.filter("`a.b` < 2000").isEmpty()
    assert candidates.count() < 2000 + 0.03 * 18_000
