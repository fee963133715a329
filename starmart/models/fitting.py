"""Outlier-robust weighting, and MLlib regressions returned as plain column expressions."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_remove,
    col,
    collect_list,
    exp,
    get,
    greatest,
    lit,
    shiftright,
    signum,
    size,
    sort_array,
    sqrt,
    transform,
    when,
    zeroifnull,
)

from starmart.functions.counts import safe_ratio, sum_counts
from starmart.session import cached

# Default train/test split date (a Monday). Models train on earlier data and are tested on the rest.
TEST_START_DATE = date(2021, 11, 1)

# Fitted values are rounded to this precision, well above floating-point noise from summation order.
DECIMALS = 6

_RIDGE_PENALTY = 1e-5
_SQRT_SCALE = 1000

# Values above this multiple of the rolling median are downweighted.
_OUTLIER_RATIO = 8


def signed_sqrt(count: Column) -> Column:
    """Return the sign-preserving square root of a count; corrections are negative."""
    return signum(count) * sqrt(F.abs(count.cast("double")))


def median_magnitude(values: Column) -> Column:
    """Return the lower median magnitude of an array's non-zero values, or null if it has none."""
    magnitudes = transform(
        array_remove(array_compact(values), 0.0), lambda value: F.abs(value)
    )
    return get(sort_array(magnitudes), shiftright(size(magnitudes) - 1, 1))


def robust_weight(value: Column, threshold: Column) -> Column:
    """Return weight 1 for magnitudes up to the threshold, else ``(threshold / value) ** 2``."""
    return when(F.abs(value) > threshold, (threshold / value) ** 2).otherwise(1.0)


def dampen_outliers(series: DataFrame, window: WindowSpec, **columns: str) -> DataFrame:
    """Add copies of columns with outliers shrunk towards the rolling median magnitude.

    The threshold is relative to the area's own level, so backlogs and data entry errors are dampened
    regardless of area size, and scaling all counts scales the result by the same factor.
    """
    for output_col, input_col in columns.items():
        value = col(input_col).cast("double")
        median = col("_usual")
        weight = robust_weight(value, _OUTLIER_RATIO * median)
        series = (
            series.withColumn("_nearby", collect_list(value).over(window))
            .withColumn("_usual", zeroifnull(median_magnitude(col("_nearby"))))
            .withColumn(output_col, weight * value + (1 - weight) * median)
        )
    return series.drop("_nearby", "_usual")


def robust_sum(measure: Column) -> Column:
    """Approximate the sum of a measure while limiting the influence of a single backlog.

    Counts are averaged on the square-root scale. Roots are summed as integers to be order-independent.
    """
    scaled_root = (signed_sqrt(measure) * _SQRT_SCALE).cast("bigint")
    return zeroifnull(
        safe_ratio(
            greatest(sum_counts(scaled_root) / _SQRT_SCALE, lit(0)) ** 2,
            F.count(scaled_root),
        )
    )


def fit_linear(
    df: DataFrame, features: Sequence[str], label: Column, weight: Column | None = None
) -> Column:
    """Fit weighted least squares and return the prediction, which is null if there are no rows."""
    return _fit_glm(
        df, features, label, lit(1.0) if weight is None else weight, "gaussian"
    )


def fit_logistic(df: DataFrame, features: Sequence[str], label: Column) -> Column:
    """Fit a logistic regression and return the probability, which is null if there are no rows."""
    return _fit_glm(df, features, label, lit(1.0), "binomial")


def _fit_glm(
    df: DataFrame, features: Sequence[str], label: Column, weight: Column, family: str
) -> Column:
    training_data = df.select(
        array(*features).alias("features"),
        label.cast("double").alias("label"),
        weight.alias("weight"),
    )
    with cached(training_data):
        min_label, max_label = training_data.agg(F.min("label"), F.max("label")).first()
        if min_label == max_label:
            return lit(min_label).cast("double")
        estimator = GeneralizedLinearRegression(
            family=family, weightCol="weight", regParam=_RIDGE_PENALTY
        )
        model = estimator.fit(
            training_data.withColumn("features", array_to_vector("features"))
        )
    score = lit(round(model.intercept, DECIMALS))
    for name, coefficient in zip(features, model.coefficients.toArray().tolist()):
        score += col(name) * round(coefficient, DECIMALS)
    return score if family == "gaussian" else 1 / (1 + exp(-score))
