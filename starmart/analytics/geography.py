"""Spatial analysis of district cases: adjacency, outbreak clusters, hop distances and mergers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    monotonically_increasing_id,
    zeroifnull,
)

from starmart.cases import DATE, DISTRICT, MEASURES
from starmart.functions.counts import (
    incidence,
    meets_incidence_threshold,
    sum_count_columns,
)
from starmart.operators.aggregate import drop_null_rows
from starmart.operators.graph import (
    resolve_chain_ends,
    connected_components,
    find_nearest_sources,
    to_undirected,
)
from starmart.operators.joins import join_group_aggregates
from starmart.operators.reshape import unpivot_by_case
from starmart.plans.facts import aggregate_by_period
from starmart.plans.reports import (
    filter_valid_reports,
    sum_new_cases,
    get_populated_districts,
)
from starmart.session import checkpoint, ensure_parallelism
from starmart.spec import MONTHLY, YEARLY

# Minimum monthly cases per 100,000 inhabitants for a district to count as a hotspot.
MONTHLY_HOTSPOT_THRESHOLD = 400


def aggregate_monthly_cases(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Return (district_id, month, cases, population) for populated districts with reports."""
    return (
        filter_valid_reports(reports, DISTRICT)
        .groupBy("district_id", MONTHLY.period(DATE))
        .agg(sum_new_cases())
        .join(get_populated_districts(register), "district_id")
    )


def find_hotspot_districts(
    reports: DataFrame, register: DataFrame, threshold: int = MONTHLY_HOTSPOT_THRESHOLD
) -> DataFrame:
    """Return (month, district_id, cases) where monthly incidence is at or above the threshold."""
    is_hotspot = meets_incidence_threshold(col("cases"), col("population"), threshold)
    return (
        aggregate_monthly_cases(reports, register)
        .filter(is_hotspot)
        .select("month", "district_id", "cases")
    )


def build_adjacency_edges(borders: DataFrame, register: DataFrame) -> DataFrame:
    """Return (src, dst) edges between adjacent populated districts, one in each direction."""
    district_ids = get_populated_districts(register).select("district_id")
    edges = borders.select(
        col("kode_kab").alias("src"), col("neighbour_kab").alias("dst")
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(district_ids.toDF(endpoint), endpoint, "left_semi")
    return to_undirected(edges)


def compute_neighbour_incidence(
    reports: DataFrame, register: DataFrame, borders: DataFrame
) -> DataFrame:
    """Compare each district's monthly incidence with the pooled incidence of its neighbours.

    A neighbour with no reports contributes its population and zero cases.
    """
    monthly = checkpoint(aggregate_monthly_cases(reports, register))
    edges = checkpoint(
        build_adjacency_edges(borders, register).toDF("centre", "district_id")
    )
    centre_id = col("centre").alias("district_id")
    neighbour_population = (
        edges.join(get_populated_districts(register), "district_id")
        .groupBy(centre_id)
        .agg(count("*").alias("neighbours"), F.sum("population").alias("people_around"))
    )
    neighbour_cases = (
        edges.join(monthly, "district_id")
        .groupBy(centre_id, "month")
        .agg(F.sum("cases").alias("cases_around"))
    )
    pooled_incidence = incidence(zeroifnull("cases_around"), col("people_around"))
    return (
        monthly.join(neighbour_population, "district_id", "left")
        .join(neighbour_cases, ["district_id", "month"], "left")
        .select(
            "district_id",
            "month",
            "cases",
            incidence(col("cases"), col("population")).alias("per_100k"),
            zeroifnull("neighbours").alias("neighbours"),
            pooled_incidence.alias("neighbour_per_100k"),
        )
    )


def find_outbreak_regions(
    reports: DataFrame,
    register: DataFrame,
    borders: DataFrame,
    threshold: int = MONTHLY_HOTSPOT_THRESHOLD,
) -> DataFrame:
    """Group each month's hotspots into connected components, identified by lowest district code."""
    hotspots = checkpoint(
        find_hotspot_districts(reports, register, threshold).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    nodes = hotspots.select("month", "district_id", "node")
    hotspot_edges = (
        build_adjacency_edges(borders, register)
        .filter(col("src") < col("dst"))
        .join(nodes.toDF("month", "src", "src_node"), "src")
        .join(nodes.toDF("month", "dst", "dst_node"), ["month", "dst"])
        .select(col("src_node").alias("src"), col("dst_node").alias("dst"))
    )
    cluster_members = checkpoint(
        hotspots.join(connected_components(hotspot_edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        )
    )
    cluster_stats = {
        "cluster_id": F.min("district_id"),
        "cluster_districts": count("*"),
        "cluster_cases": F.sum("cases"),
    }
    aggregates = [expr.alias(name) for name, expr in cluster_stats.items()]
    with_cluster_stats = join_group_aggregates(
        cluster_members, ["component"], *aggregates
    )
    return with_cluster_stats.select("month", "district_id", *cluster_stats)


def compute_hotspot_hops(
    reports: DataFrame,
    register: DataFrame,
    borders: DataFrame,
    threshold: int = MONTHLY_HOTSPOT_THRESHOLD,
) -> DataFrame:
    """Compute each district's hop distance to the nearest hotspot, for every month with a hotspot.

    The hop count and nearest hotspot are null if no hotspot is reachable.
    """
    hotspots = checkpoint(
        find_hotspot_districts(reports, register, threshold).select(
            "month", "district_id"
        )
    )
    distances = find_nearest_sources(
        build_adjacency_edges(borders, register), hotspots.toDF("layer", "node")
    )
    join_keys = ["month", "district_id"]
    # These are valid calendar months, so the collected set stays small regardless of lake size.
    months = hotspots.agg(collect_set("month")).scalar()
    return (
        ensure_parallelism(get_populated_districts(register))
        .select(explode(months).alias("month"), "district_id")
        .join(
            distances.toDF(*join_keys, "hops", "nearest_hot").hint("merge"),
            join_keys,
            "left",
        )
    )


def restate_totals_after_mergers(reports: DataFrame, register: DataFrame) -> DataFrame:
    """Restate yearly district totals under each district's current code.

    A code whose merger chain contains a cycle keeps its own totals.
    """
    mergers = drop_null_rows(register, "merged_into").select("kode_kab", "merged_into")
    successors = resolve_chain_ends(mergers.toDF("node", "target")).toDF(
        "district_id", "successor"
    )
    yearly_totals = (
        aggregate_by_period(reports, DISTRICT, YEARLY)
        .join(successors, "district_id", "left")
        .groupBy(coalesce("successor", "district_id").alias("district_id"), "year")
        .agg(count("*").alias("source_codes"), *sum_count_columns(MEASURES))
    )
    unpivoted = unpivot_by_case(
        yearly_totals, ["district_id", "year", "source_codes"], MEASURES
    )
    return unpivoted.select("district_id", "year", "case_id", "total", "source_codes")
