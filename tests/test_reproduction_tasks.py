"""Tests for how the reproduction number time series are partitioned across tasks."""

from starmart.models.queries import reproduction_number
from tests.compare import assert_same_table
from tests.plans import fixed_shuffle_partition_counts


def test_partition_count_scales_with_rows_without_changing_estimates(
    spark, configure, odd_folder
):
    expected = reproduction_number(spark, odd_folder).toArrow()
    configure({"spark.starmart.rowsPerTask": "100"})
    estimates = reproduction_number(spark, odd_folder)
    area_partitions, day_partitions = fixed_shuffle_partition_counts(estimates)
    assert min(area_partitions, day_partitions) > 20
    assert_same_table(estimates.toArrow(), expected)
