"""The dashboard refresh job: KPI rows for every model run plus the stored report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gyrescope.plans.network import RiskNetwork

G = "run_id"


def refresh_dashboard(runs: DataFrame, points: DataFrame, out_dir: str) -> DataFrame:
    """Write the KPI table and every report table under ``out_dir`` (replacing them); return the KPIs."""
    from gyrescope.queries.dashboard import cluster_distribution_of, importance_ranking_of, model_kpis_of
    from gyrescope.queries.network import alert_table_of, tier_breakdown_of, top_cells_of

    net = RiskNetwork(points, group=G, communities="louvain")
    summary = net.summary
    kpi = (
        model_kpis_of(runs, points)
        .join(summary, on=G, how="left")
        .select(
            G,
            "accuracy_pct",
            "silhouette",
            "hotspot_count",
            "threshold",
            *[
                F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
                for c in ["total_nodes", "total_edges", "critical_zones", "high_risk_zones", "graph_communities", "bridge_count"]
            ],
            F.coalesce("avg_path_length", F.lit(0.0)).alias("avg_path_length"),
            F.coalesce("graph_density", F.lit(0.0)).alias("graph_density"),
        )
    )
    hot = ["Critical", "High"]
    edges = net.enriched_edges
    tables = {
        "alert_table": alert_table_of(net.nodes),
        "tier_breakdown": tier_breakdown_of(net.nodes),
        "cluster_distribution": cluster_distribution_of(points),
        "importance_ranking": importance_ranking_of(runs),
        "high_risk_edges": edges.where(F.col("source_risk").isin(hot) & F.col("target_risk").isin(hot)),
        "top_pagerank_cells": top_cells_of(net.nodes, "pagerank"),
        "top_betweenness_cells": top_cells_of(net.nodes, "betweenness"),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    kpi.write.mode("overwrite").parquet(f"{out_dir}/kpis")
    return kpi.sparkSession.read.parquet(f"{out_dir}/kpis")
