"""Deterministic sampling of reports for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, least, lit, xxhash64

from starmart.cases import DATE, DISTRICT
from starmart.operators.aggregate import drop_null_rows
from starmart.operators.ranking import top_n_per_group
from starmart.plans.reports import latest_deliveries
from starmart.spec import YEARLY


def stratified_sample(reports: DataFrame, seed: int, sample_size: int = 5) -> DataFrame:
    """Sample up to ``sample_size`` reports per district and year, with sampling weights.

    Selects the reports with the lowest seeded hash of their id. This gives equal probability
    within a stratum and makes the sample independent of row order, partitioning and task retries.
    """
    stratum_keys = ["district_id", "year"]
    population = drop_null_rows(latest_deliveries(reports), DATE, DISTRICT.code).select(
        DISTRICT.key(), YEARLY.period(DATE), "report_id"
    )
    hash_order = [xxhash64(lit(seed).cast("bigint"), "report_id"), "report_id"]
    sampled = top_n_per_group(
        population, stratum_keys, hash_order, sample_size, "draw_no"
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_reports")
    )
    weight = col("stratum_reports") / least("stratum_reports", lit(sample_size))
    return sampled.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "draw_no", "report_id", "stratum_reports", weight.alias("weight")
    )
