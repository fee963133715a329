"""Imputation of missing new-case counts, which the fact tables treat as zero."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    greatest,
    isnotnull,
    lit,
    log,
    transform,
    zeroifnull,
)

from starmart.cases import MEASURES, NEW_CASES
from starmart.functions.counts import safe_ratio
from starmart.models.fitting import (
    DECIMALS,
    TEST_START_DATE,
    fit_linear,
    signed_sqrt,
    robust_weight,
    median_magnitude,
)
from starmart.plans.reports import latest_deliveries, received_before
from starmart.session import checkpoint

_PREDICTORS = [measure for measure in MEASURES if measure != NEW_CASES]

# Additive smoothing, so that a report with no usable counts is treated as average-sized.
_SMOOTHING = 0.1
# Counts above this multiple of their report's median count are downweighted.
_OUTLIER_RATIO = 200


def impute_new_cases(
    reports: DataFrame, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Estimate new cases by regressing on the square roots of a report's other counts.

    The model is trained on reports received before ``test_from``. Returns reports with a missing
    count and, for evaluation, all later reports with their actual count in ``reported``.
    Counts far above the others in their report, such as data entry errors, are downweighted.
    """
    counts = checkpoint(
        latest_deliveries(reports)
        .select(
            "report_id",
            col(NEW_CASES).alias("reported"),
            (isnotnull(NEW_CASES) & received_before(test_from)).alias("is_training"),
            array(*_PREDICTORS).cast("array<double>").alias("counts"),
        )
        .withColumn("usual", median_magnitude(col("counts")))
    )
    # Normalise by the geometric mean of the per-report medians to make the fit scale-invariant.
    mean_log = zeroifnull(avg(log("usual")))
    (scale,) = (
        counts.filter("is_training").agg(exp(F.round(mean_log, DECIMALS))).first()
    )
    threshold = _OUTLIER_RATIO * greatest("usual", lit(scale))
    features = _with_predictors(counts, scale, threshold)
    reported = col("reported").cast("double")
    predicted_root = fit_linear(
        features.filter("is_training"),
        _PREDICTORS,
        signed_sqrt(reported / scale),
        robust_weight(reported, threshold),
    )
    return features.filter(~col("is_training")).select(
        "report_id",
        "reported",
        (greatest(predicted_root, lit(0.0)) ** 2 * scale).alias("estimate"),
    )


def _with_predictors(counts: DataFrame, scale: float, threshold: Column) -> DataFrame:
    """Add the signed square root of each normalised count as a feature column.

    Nulls are filled with, and outliers shrunk towards, the training mean scaled to the report's size.
    """
    weighted = counts.withColumns(
        {
            "roots": transform("counts", lambda n: zeroifnull(signed_sqrt(n / scale))),
            "weights": transform(
                "counts",
                lambda n: robust_weight(n, threshold) * n.isNotNull().cast("int"),
            ),
        }
    )
    pairs = [(col("roots")[i], col("weights")[i]) for i in range(len(_PREDICTORS))]
    mean_exprs = (
        safe_ratio(F.sum(root * weight), F.sum(weight)) for root, weight in pairs
    )
    rounded_exprs = [F.round(zeroifnull(expr), DECIMALS) for expr in mean_exprs]
    means = weighted.filter("is_training").agg(*rounded_exprs).first()
    observed = sum(root * weight for root, weight in pairs)
    expected = sum(abs(mean) * weight for mean, (_, weight) in zip(means, pairs))
    return weighted.withColumn(
        "size", (observed + _SMOOTHING) / (expected + _SMOOTHING)
    ).withColumns(
        {
            name: weight * root + (1 - weight) * col("size") * mean
            for name, mean, (root, weight) in zip(_PREDICTORS, means, pairs)
        }
    )
