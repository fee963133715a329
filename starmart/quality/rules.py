"""Data quality rules for lake rows and dimension keys. Violations are reported, never fixed."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from starmart.cases import DATE, DISTRICT, MEASURES, PROVINCE
from starmart.functions.dates import exact_date


def find_key_violations(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Report null and duplicate keys. A dimension's key is its first column."""
    key_dfs = [
        df.select(
            lit(table).alias("table_name"), df[0].cast("string").alias("key_value")
        )
        for table, df in dimensions.items()
    ]
    is_null = isnull("key_value")
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("table_name", "key_value")
        .agg(
            when(is_null, "null_key").otherwise("duplicate_key").alias("problem"),
            count("*").alias("row_count"),
        )
        .filter(is_null | (col("row_count") > 1))
    )


def count_rule_violations(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Count rows per province that would fail a load, be excluded from facts or distort them."""
    parsed_date = exact_date(col(DATE))
    rules = {
        "row_count": lit(True),
        "null_date": isnull(DATE),
        "bad_date": isnotnull(DATE) & parsed_date.isNull(),
        "future_date": parsed_date > col("received_at").cast("date"),
        "null_district": isnull(DISTRICT.code),
        "unknown_district": isnotnull(DISTRICT.code),
        "null_measure": reduce(or_, map(isnull, MEASURES)),
        "negative_measure": least(*MEASURES) < 0,
    }
    # Pre-aggregate by province and district to avoid joining the register to the full lake.
    per_district = reports.groupBy(PROVINCE.key(), DISTRICT.code).agg(
        *(count_if(rule).alias(name) for name, rule in rules.items())
    )
    known_districts = register.select(DISTRICT.code, lit(True).alias("is_known"))
    unknown_count = when(col("is_known"), 0).otherwise(col("unknown_district"))
    return (
        per_district.join(known_districts, DISTRICT.code, "left")
        .withColumn("unknown_district", unknown_count)
        .groupBy("province_id")
        .agg(*(F.sum(name).alias(name) for name in rules))
    )
