"""K-means clustering of districts by the shape of their epidemic curves."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    broadcast,
    col,
    collect_list,
    collect_set,
    desc,
    lit,
    map_from_entries,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from starmart.cases import DATE, DISTRICT
from starmart.models.fitting import DECIMALS
from starmart.plans.reports import filter_valid_reports, sum_new_cases
from starmart.session import checkpoint, run_concurrently
from starmart.spec import MONTHLY

_CURVES_PER_TASK = 20_000
_NUM_INITIALISATIONS = 3
_MAX_ITERATIONS = 200
_TOLERANCE = 1e-5


def cluster_curves(reports: DataFrame, clusters: int = 6) -> DataFrame:
    """Cluster the districts by each month's share of their cases, using k-means.

    No cluster is empty. Fewer than ``clusters`` are returned only if there are too few distinct
    curves. ``distance`` is the Euclidean distance from a curve to its cluster centroid.
    """
    curves = checkpoint(_compute_monthly_shares(reports))
    distinct_curves = checkpoint(curves.groupBy("curve").count())
    distinct_count = distinct_curves.count()
    if distinct_count <= clusters:
        sorted_curves = distinct_curves.agg(sort_array(collect_list("curve"))).scalar()
        cluster_no = (array_position(sorted_curves, col("curve")) - 1).cast("int")
        return curves.withColumns(
            {"cluster_no": cluster_no, "distance": lit(0.0)}
        ).drop("curve")

    # K-means initialisation depends on partitioning and row order, so make both deterministic.
    points = (
        distinct_curves.repartition(1 + distinct_count // _CURVES_PER_TASK, "curve")
        .sortWithinPartitions("curve")
        .withColumn("features", array_to_vector("curve"))
    )
    model = _best_k_means(points, clusters, list(range(_NUM_INITIALISATIONS)))
    assignments = model.transform(
        curves.withColumn("features", array_to_vector("curve"))
    )
    distances, non_empty_clusters = _with_distances(assignments)
    for empty_id in sorted(set(range(clusters)) - non_empty_clusters):
        # Reseed with the farthest curve. Distinct curves outnumber clusters, so its current
        # cluster always contains another distinct curve and cannot become empty.
        (farthest,) = (
            distances.orderBy(desc("distance"), "curve").select("curve").first()
        )
        reseeded = when(col("curve") == lit(farthest), empty_id).otherwise(
            col("cluster_no")
        )
        assignments = assignments.withColumn("cluster_no", reseeded)
        distances, _ = _with_distances(assignments)
    return distances.select("district_id", "cases", "cluster_no", "distance")


def _with_distances(assignments: DataFrame) -> tuple[DataFrame, set[int]]:
    """Return the curves with distances to their centroids, and the non-empty cluster IDs."""
    centroid = vector_to_array(Summarizer.mean(col("features"))).alias("mean")
    centroids = checkpoint(assignments.groupBy("cluster_no").agg(centroid))
    non_empty_clusters = {
        cluster_no for (cluster_no,) in centroids.select("cluster_no").collect()
    }
    joined = assignments.join(broadcast(centroids), "cluster_no")
    return (
        joined.withColumn("distance", _euclidean_distance("curve", "mean")),
        non_empty_clusters,
    )


def _compute_monthly_shares(reports: DataFrame) -> DataFrame:
    """Return each district's total cases and the share of that total in each calendar month.

    Months in which no district has cases are omitted.
    """
    monthly_cases = checkpoint(
        filter_valid_reports(reports, DISTRICT)
        .groupBy("district_id", MONTHLY.period(DATE))
        .agg(sum_new_cases())
        .filter(col("cases") > 0)
    )
    months = monthly_cases.agg(sort_array(collect_set("month"))).scalar()
    cases_by_month = map_from_entries(collect_list(struct("month", "cases")))
    shares = transform(
        "months", lambda m: zeroifnull(col("by_month")[m]) / col("cases")
    )
    return (
        monthly_cases.groupBy("district_id")
        .agg(F.sum("cases").alias("cases"), cases_by_month.alias("by_month"))
        .withColumn("months", months)
        .select("district_id", "cases", shares.alias("curve"))
    )


def _best_k_means(points: DataFrame, clusters: int, seeds: list[int]) -> KMeansModel:
    """Fit one model per seed concurrently and return the one with the lowest training cost.

    Uses random initialisation because methods that favour distant points, such as k-means||,
    would waste clusters on individual outlier districts with one anomalous report.
    """

    def fit_model(seed: int) -> KMeansModel:
        return KMeans(
            k=clusters,
            initMode="random",
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
            weightCol="count",
            predictionCol="cluster_no",
        ).fit(points)

    models = run_concurrently(points.sparkSession, fit_model, seeds)
    return min(models, key=lambda model: round(model.summary.trainingCost, DECIMALS))


def _euclidean_distance(column: str, other: str) -> Column:
    squared_diffs = zip_with(column, other, lambda a, b: (a - b) ** 2)
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
