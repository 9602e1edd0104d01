"""Network queries over scored points: one proximity graph per model run.

Each function takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected. Cells are 5-degree grid cells, linked within
8 degrees to their 6 nearest candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gyrescope.operators.cells import cell_vertices as _cell_vertices
from gyrescope.operators.cells import snap_to_grid as _snap
from gyrescope.operators.coverage import greedy_cover
from gyrescope.operators.proximity import nearest_neighbors, radius_pairs
from gyrescope.plans.network import RiskNetwork
from gyrescope.session import scratch_path
from gyrescope.sources.tables import scored_points

G = "run_id"


def _net(spark: SparkSession, folder: str, communities: str = "components") -> RiskNetwork:
    return RiskNetwork(scored_points(spark, folder), group=G, communities=communities)


def _named(net: RiskNetwork, df: DataFrame, *cols: str) -> DataFrame:
    names = net.vertices.select(G, "vkey", "node_id")
    return df.join(names, on=[G, "vkey"]).select(G, "node_id", *cols)


# ---------------------------------------------------------------- cells and edges


def snap_to_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Each scored point with the centre of its 5-degree cell (halves to the even multiple)."""
    pts = scored_points(spark, folder)
    return _snap(pts).select("point_id", G, "lat", "lon", "cell_lat", "cell_lon")


def cell_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and cell: mean concentration, hotspot share (true label) and point count."""
    v = _cell_vertices(scored_points(spark, folder), cluster=None)
    return v.select(
        G,
        F.col("lat").alias("cell_lat"),
        F.col("lon").alias("cell_lon"),
        "avg_concentration",
        "hotspot_ratio",
        "point_count",
    )


def cell_cluster_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and cell: the most frequent cluster (smallest on ties) and how many points carry it."""
    v = _cell_vertices(scored_points(spark, folder))
    return v.select(
        G, F.col("lat").alias("cell_lat"), F.col("lon").alias("cell_lon"), F.col("cluster").alias("cluster_mode"), "mode_count"
    )


def cell_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Graph vertices: one named node per occupied cell of a run, with its attributes."""
    v = _cell_vertices(scored_points(spark, folder))
    return v.select(G, "node_id", "lat", "lon", "avg_concentration", "hotspot_ratio", "point_count", "cluster")


def radius_cell_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of distinct cells of a run within 8 degrees, with planar distance."""
    v = _cell_vertices(scored_points(spark, folder), cluster=None)
    return radius_pairs(v).select(G, "src", "dst", "distance")


def nearest_neighbor_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's six closest candidates within the radius, ranked by distance, then lat, lon."""
    v = _cell_vertices(scored_points(spark, folder), cluster=None)
    return nearest_neighbors(radius_pairs(v)).select(G, "src", "dst", "distance", F.col("rank").cast("int"))


def proximity_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Undirected weighted edges: linked when either cell chose the other."""
    net = _net(spark, folder)
    return net.edges.select(G, "source", "target", "weight", "distance")


def enriched_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges with both ends' coordinates and risk tiers, rounded for export."""
    return _net(spark, folder).enriched_edges


# ---------------------------------------------------------------- measures


def degree_centrality(spark: SparkSession, folder: str) -> DataFrame:
    net = _net(spark, folder)
    return _named(net, net.degree, "degree", "degree_centrality")


def clustering_coefficient(spark: SparkSession, folder: str) -> DataFrame:
    net = _net(spark, folder)
    return _named(net, net.clustering, "clustering")


def graph_density(spark: SparkSession, folder: str) -> DataFrame:
    return _net(spark, folder).density.select(G, "nodes", "edges", "density")


def cell_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    net = _net(spark, folder)
    return _named(net, net.pagerank, "pagerank")


def cell_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    net = _net(spark, folder)
    return _named(net, net.betweenness, "betweenness")


def sampled_betweenness(spark: SparkSession, folder: str) -> DataFrame:
    """Betweenness estimated from min(n, 256) seeded sources per run, scaled by n / sources."""
    net = _net(spark, folder)
    return _named(net, net.sampled_betweenness(), "betweenness")


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component of every cell, named by its smallest cell, with the component size."""
    net = _net(spark, folder)
    names = net.vertices.select(G, F.col("vkey").alias("component_key"), F.col("node_id").alias("component"))
    comp = net.components.join(names, on=[G, "component_key"])
    return _named(net, comp, "component", F.col("component_size").cast("long").alias("component_size"))


def largest_component(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: the largest component, its vertex and edge counts, connectivity and component count."""
    net = _net(spark, folder)
    big = net.largest
    members = net.components.join(big.select(G, "component_key"), on=[G, "component_key"], how="left_semi")
    edge_count = (
        net.edges.join(members.select(G, F.col("vkey").alias("src_key")), on=[G, "src_key"], how="left_semi")
        .groupBy(G)
        .agg(F.count(F.lit(1)).cast("long").alias("edge_count"))
    )
    names = net.vertices.select(G, F.col("vkey").alias("component_key"), F.col("node_id").alias("component"))
    n = net.density.select(G, "nodes")
    return (
        big.join(names, on=[G, "component_key"])
        .join(edge_count, on=G, how="left")
        .join(n, on=G)
        .select(
            G,
            "component",
            "vertex_count",
            F.coalesce("edge_count", F.lit(0).cast("long")).alias("edge_count"),
            (F.col("vertex_count") == F.col("nodes")).alias("is_connected"),
            "component_count",
        )
    )


def average_path_length(spark: SparkSession, folder: str) -> DataFrame:
    return _net(spark, folder).path_length.select(G, "avg_path_length", "pairs")


def louvain_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted modularity communities of each run's graph (multi-level local moving)."""
    net = _net(spark, folder, communities="louvain")
    return _named(net, net.community, "community")


# ---------------------------------------------------------------- risk


def spread_risk_score(spark: SparkSession, folder: str) -> DataFrame:
    net = _net(spark, folder)
    return net.raw_nodes.select(G, "node_id", "spread_risk_score")


def node_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """One rounded record per cell with its attributes and all network measures."""
    net = _net(spark, folder, communities="louvain")
    return net.nodes.select(
        G,
        "node_id",
        "lat",
        "lon",
        "avg_concentration",
        "hotspot_ratio",
        "point_count",
        "cluster",
        "pagerank",
        "betweenness",
        "degree_centrality",
        "clustering_coeff",
        F.col("community").cast("long"),
        "spread_risk_score",
    )


def rank_by_risk(spark: SparkSession, folder: str) -> DataFrame:
    return _net(spark, folder).nodes.select(G, "node_id", "spread_risk_score", "risk_rank")


def risk_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return _net(spark, folder).nodes.select(G, "node_id", "risk_rank", "risk_tier", "tier_order")


def bridge_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _net(spark, folder).bridges.select(G, "node_id", "betweenness", "avg_concentration", "risk_rank")


def top_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _net(spark, folder).summary.select(G, "top_influence_node", "top_bridge_node", "top_risk_node")


def zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    net = _net(spark, folder, communities="louvain")
    return net.summary.select(G, "critical_zones", "high_risk_zones", F.col("graph_communities").alias("communities"))


def graph_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _net(spark, folder, communities="louvain").summary


def risk_network_nodes(net: RiskNetwork) -> DataFrame:
    return net.nodes.select(
        G,
        "node_id",
        "lat",
        "lon",
        "avg_concentration",
        "hotspot_ratio",
        "point_count",
        "cluster",
        "pagerank",
        "betweenness",
        "degree_centrality",
        "clustering_coeff",
        F.col("community").cast("long"),
        "spread_risk_score",
        "risk_rank",
        "risk_tier",
    )


def write_risk_network(net: RiskNetwork, out_dir: str) -> DataFrame:
    """Write the node, edge and summary tables under ``out_dir`` (replacing them); return the nodes."""
    nodes = risk_network_nodes(net)
    nodes.write.mode("overwrite").parquet(f"{out_dir}/nodes")
    net.enriched_edges.write.mode("overwrite").parquet(f"{out_dir}/edges")
    net.summary.write.mode("overwrite").parquet(f"{out_dir}/summary")
    return nodes.sparkSession.read.parquet(f"{out_dir}/nodes")


def risk_network_job(spark: SparkSession, folder: str) -> DataFrame:
    """The network job: per run, nodes with centralities, risk scores and tiers; writes nodes, edges, summary."""
    net = _net(spark, folder, communities="louvain")
    return write_risk_network(net, scratch_path(spark, "risk_network"))


# ---------------------------------------------------------------- dashboard views


def high_risk_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Edges whose two ends are both Critical or High."""
    hot = ["Critical", "High"]
    e = _net(spark, folder).enriched_edges
    return e.where(F.col("source_risk").isin(hot) & F.col("target_risk").isin(hot))


# Map colours and marker sizes of the risk tiers.
TIER_COLORS = {"Critical": "#ef4444", "High": "#f97316", "Moderate": "#eab308", "Low": "#22c55e"}
TIER_SIZES = {"Critical": 16, "High": 11, "Moderate": 7, "Low": 4}


def _lookup(mapping: dict, key: str):
    return F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])[F.col(key)]


def nodes_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    """Map layers: each cell with its tier colour, marker size and an HTML hover description."""
    n = _net(spark, folder, communities="louvain").nodes
    desc = F.concat_ws(
        "<br>",
        F.concat(F.lit("<b>"), F.col("node_id"), F.lit("</b>")),
        F.concat(F.lit("Risk Tier: "), F.col("risk_tier")),
        F.format_string("Avg Concentration: %.1f µg/L", F.col("avg_concentration")),
        F.format_string("PageRank Influence: %.5f", F.col("pagerank")),
        F.format_string("Betweenness: %.4f", F.col("betweenness")),
        F.format_string("Hotspot Ratio: %.1f%%", F.col("hotspot_ratio") * 100),
        F.format_string("Spread Risk Score: %.4f", F.col("spread_risk_score")),
        F.concat(F.lit("Community: "), F.col("community").cast("string")),
    )
    return n.select(
        G,
        "node_id",
        "lat",
        "lon",
        "risk_tier",
        _lookup(TIER_COLORS, "risk_tier").alias("color"),
        _lookup(TIER_SIZES, "risk_tier").cast("int").alias("size"),
        desc.alias("description"),
    )


def top_cells_of(n: DataFrame, metric: str) -> DataFrame:
    w = Window.partitionBy(G).orderBy(F.col(metric).desc(), F.col("risk_rank"))
    return n.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 20).select(
        G, "rank", "node_id", metric, "risk_tier"
    )


def top_pagerank_cells(spark: SparkSession, folder: str) -> DataFrame:
    return top_cells_of(_net(spark, folder).nodes, "pagerank")


def top_betweenness_cells(spark: SparkSession, folder: str) -> DataFrame:
    return top_cells_of(_net(spark, folder).nodes, "betweenness")


def influence_profile(spark: SparkSession, folder: str) -> DataFrame:
    n = _net(spark, folder, communities="louvain").nodes
    return n.select(
        G,
        "node_id",
        "avg_concentration",
        "pagerank",
        "spread_risk_score",
        "risk_tier",
        "betweenness",
        "hotspot_ratio",
        F.col("community").cast("long"),
    )


def tier_breakdown_of(nodes: DataFrame) -> DataFrame:
    counts = nodes.groupBy(G, "risk_tier", "tier_order").agg(F.count(F.lit(1)).cast("long").alias("zones"))
    totals = nodes.groupBy(G).agg(F.count(F.lit(1)).alias("_n"))
    return counts.join(totals, on=G).select(
        G, "risk_tier", F.col("tier_order").cast("int"), "zones", (F.col("zones") / F.col("_n")).alias("share")
    )


def tier_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Cells and share per run and tier, empty tiers left out."""
    return tier_breakdown_of(_net(spark, folder).nodes)


def alert_table_of(nodes: DataFrame) -> DataFrame:
    hot = nodes.where(F.col("risk_tier").isin("Critical", "High"))
    w = Window.partitionBy(G).orderBy(F.col("spread_risk_score").desc(), F.col("risk_rank"))
    top = hot.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 30)
    return top.select(
        G,
        "rank",
        F.col("node_id").alias("grid_cell"),
        F.col("lat").alias("latitude"),
        F.col("lon").alias("longitude"),
        "risk_tier",
        F.col("avg_concentration").alias("avg_conc"),
        F.format_string("%.1f%%", F.round(F.col("hotspot_ratio") * 100, 1)).alias("hotspot_pct"),
        (F.round("pagerank", 6) + F.lit(0.0)).alias("pagerank"),
        (F.round("betweenness", 4) + F.lit(0.0)).alias("betweenness"),
        (F.round("spread_risk_score", 4) + F.lit(0.0)).alias("spread_risk_score"),
        F.col("community").cast("long"),
    )


def alert_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's thirty riskiest Critical or High cells; also written as a table."""
    table = alert_table_of(_net(spark, folder, communities="louvain").nodes)
    out = scratch_path(spark, "alert_table")
    table.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def network_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: the riskiest cell and the top bridge in full, with the headline network figures."""
    net = _net(spark, folder, communities="louvain")
    n = net.nodes
    risk = n.where(F.col("risk_rank") == 1).select(
        G, F.col("node_id").alias("risk_node"), "lat", "lon", "spread_risk_score", "avg_concentration", "pagerank"
    )
    bridge = n.groupBy(G).agg(
        F.max_by("node_id", F.struct(F.col("betweenness"), -F.col("risk_rank"))).alias("bridge_node"),
        F.max("betweenness").alias("bridge_betweenness"),
    )
    s = net.summary.select(G, "avg_path_length", "graph_density", "bridge_count", "graph_communities")
    return risk.join(bridge, on=G).join(s, on=G)


def community_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and community: its cells, its points' mean concentration and hotspot share, and its riskiest cell."""
    net = _net(spark, folder, communities="louvain")
    cells = net.raw_nodes.select(G, "vkey", "node_id", "community", "point_count", "avg_concentration", "hotspot_ratio")
    ranked = cells.join(net.nodes.select(G, "vkey", "risk_rank"), [G, "vkey"])
    points = F.sum("point_count")
    return ranked.groupBy(G, F.col("community").cast("long").alias("community")).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("vkey", "node_id"))), lambda cell: cell["node_id"]).alias("members"),
        F.count(F.lit(1)).alias("cells"),
        points.alias("points"),
        (F.sum(F.col("avg_concentration") * F.col("point_count")) / points).alias("avg_concentration"),
        (F.sum(F.col("hotspot_ratio") * F.col("point_count")) / points).alias("hotspot_share"),
        F.min_by("node_id", "risk_rank").alias("riskiest_cell"),
    )


def cleanup_site_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per run, the cells where cleanup vessels cover its hotspot points fastest, in order of choice."""
    net = _net(spark, folder)
    hotspots = F.round(F.col("hotspot_ratio") * F.col("point_count")).cast("long").alias("hotspots")
    sites = greedy_cover(net.vertices.select(G, "vkey", hotspots), net.edges, group=G)
    return _named(net, sites, "site_rank", "newly_covered", "covered_share").select(G, "site_rank", "node_id", "newly_covered", "covered_share")
