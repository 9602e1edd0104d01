"""Spread-risk scoring, ranking, tiers, bridges and network summaries.

Rankings are windows partitioned by graph: each window partition holds one
graph's vertices, whose number is bounded by the grid (one row per occupied
cell), not by the number of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Composite spread-risk weights: concentration (per 100 ug/L), PageRank (x10),
# betweenness and degree centrality.
RISK_WEIGHTS = {"concentration": 0.40, "pagerank": 0.30, "betweenness": 0.20, "degree": 0.10}

# Risk tiers by position in the risk order: (name, order, upper bound of the rank fraction).
TIERS = [("Critical", 1, 0.15), ("High", 2, 0.35), ("Moderate", 3, 0.60), ("Low", 4, None)]


def spread_risk(
    concentration: str | Column = "avg_concentration",
    pagerank: str | Column = "pagerank",
    betweenness: str | Column = "betweenness",
    degree_centrality: str | Column = "degree_centrality",
    weights: dict[str, float] = RISK_WEIGHTS,
) -> Column:
    """0.40 conc/100 + 0.30 pagerank*10 + 0.20 betweenness + 0.10 degree centrality; missing terms count 0."""

    def c(x):
        return F.coalesce(F.col(x) if isinstance(x, str) else x, F.lit(0.0))

    return (
        F.lit(weights["concentration"]) * c(concentration) / F.lit(100.0)
        + F.lit(weights["pagerank"]) * c(pagerank) * F.lit(10.0)
        + F.lit(weights["betweenness"]) * c(betweenness)
        + F.lit(weights["degree"]) * c(degree_centrality)
    )


def round_node_metrics(nodes: DataFrame) -> DataFrame:
    """Round node values as stored: coordinates to 2, concentration and ratio to 3,
    degree and clustering to 4, PageRank, betweenness and score to 6 (half away from zero)."""
    places = {
        "lat": 2,
        "lon": 2,
        "avg_concentration": 3,
        "hotspot_ratio": 3,
        "pagerank": 6,
        "betweenness": 6,
        "degree_centrality": 4,
        "clustering_coeff": 4,
        "spread_risk_score": 6,
    }
    return nodes.select(
        *[
            (F.round(F.col(c), places[c]) + F.lit(0.0)).alias(c) if c in places else F.col(c)
            for c in nodes.columns
        ]
    )


def rank_by_risk(nodes: DataFrame, *, group: str = "run_id") -> DataFrame:
    """Add ``risk_rank``: 1..n by rounded score descending, ties by centre (lat, lon)."""
    w = Window.partitionBy(group).orderBy(F.col("spread_risk_score").desc(), F.col("lat"), F.col("lon"), F.col("vkey"))
    return nodes.withColumn("risk_rank", F.row_number().over(w))


def risk_tiers(ranked: DataFrame, *, group: str = "run_id") -> DataFrame:
    """Add ``risk_tier`` and ``tier_order`` from the position ``(rank - 1) / max(n - 1, 1)``."""
    n = F.count(F.lit(1)).over(Window.partitionBy(group))
    pct = (F.col("risk_rank") - 1) / F.greatest(F.col("_n") - 1, F.lit(1))
    tier = None
    order = None
    for name, idx, bound in TIERS:
        if bound is None:
            tier = tier.otherwise(F.lit(name))
            order = order.otherwise(F.lit(idx))
        elif tier is None:
            tier = F.when(pct < bound, F.lit(name))
            order = F.when(pct < bound, F.lit(idx))
        else:
            tier = tier.when(pct < bound, F.lit(name))
            order = order.when(pct < bound, F.lit(idx))
    return ranked.withColumn("_n", n).withColumn("risk_tier", tier).withColumn("tier_order", order.cast("int")).drop("_n")


def tier_attributes() -> tuple[Column, Column]:
    """Literal lookups of tier name to tier order, for joins by name."""
    return (
        F.create_map(*[x for name, idx, _ in TIERS for x in (F.lit(name), F.lit(idx))]),
        F.array(*[F.lit(name) for name, _, _ in TIERS]),
    )


def bridge_nodes(nodes: DataFrame, *, group: str = "run_id") -> DataFrame:
    """Vertices with betweenness above the graph's 80th percentile and concentration above its median.

    Percentiles interpolate linearly and use the rounded node values; both
    comparisons are strict.
    """
    cut = nodes.groupBy(group).agg(
        F.percentile(F.col("betweenness"), F.lit(0.8)).alias("_p80"),
        F.percentile(F.col("avg_concentration"), F.lit(0.5)).alias("_med"),
    )
    return (
        nodes.join(cut, on=group)
        .where((F.col("betweenness") > F.col("_p80")) & (F.col("avg_concentration") > F.col("_med")))
        .drop("_p80", "_med")
    )


def top_nodes(nodes: DataFrame, *, group: str = "run_id") -> DataFrame:
    """Per graph: the largest PageRank, the largest betweenness and risk rank 1; ties to the smaller rank."""
    return nodes.groupBy(group).agg(
        F.max_by("node_id", F.struct(F.col("pagerank"), -F.col("risk_rank"))).alias("top_influence_node"),
        F.max_by("node_id", F.struct(F.col("betweenness"), -F.col("risk_rank"))).alias("top_bridge_node"),
        F.min_by("node_id", F.col("risk_rank")).alias("top_risk_node"),
    )


def zone_counts(nodes: DataFrame, *, group: str = "run_id") -> DataFrame:
    """Per graph: Critical and High vertex counts and the number of distinct communities."""
    return nodes.groupBy(group).agg(
        F.count_if(F.col("risk_tier") == "Critical").cast("long").alias("critical_zones"),
        F.count_if(F.col("risk_tier") == "High").cast("long").alias("high_risk_zones"),
        F.count_distinct("community").cast("long").alias("communities"),
    )
