"""The risk network job: points to a cell graph with centralities, risk scores and tiers.

``RiskNetwork`` builds the vertices and edges once per call (checkpointed,
since every measure reads them), and exposes each product as a DataFrame.
Any number of graphs is processed at once, one per value of ``group``.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gyrescope.operators import graph
from gyrescope.operators.proximity import build_graph
from gyrescope.operators.risk import (
    bridge_nodes,
    rank_by_risk,
    risk_tiers,
    round_node_metrics,
    spread_risk,
    top_nodes,
    zone_counts,
)
from gyrescope.session import checkpoint_root

NODE_COLUMNS = [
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
    "community",
    "spread_risk_score",
    "risk_rank",
    "risk_tier",
]

EDGE_COLUMNS = [
    "source",
    "target",
    "weight",
    "distance",
    "source_lat",
    "source_lon",
    "target_lat",
    "target_lon",
    "source_risk",
    "target_risk",
]


@dataclass
class RiskNetwork:
    """Proximity graphs of ``points`` grouped by ``group`` and everything measured on them."""

    points: DataFrame
    group: str = "run_id"
    resolution: float = 5.0
    radius: float = 8.0
    k: int = 6
    cluster: str | None = "cluster"
    communities: str = "components"
    _cache: dict = field(default_factory=dict, repr=False)

    @cached_property
    def _graph(self) -> tuple[DataFrame, DataFrame]:
        checkpoint_root(self.points.sparkSession)
        v, e = build_graph(
            self.points,
            group=self.group,
            resolution=self.resolution,
            radius=self.radius,
            k=self.k,
            cluster=self.cluster,
        )
        return v.checkpoint(), e.checkpoint()

    @property
    def vertices(self) -> DataFrame:
        return self._graph[0]

    @property
    def edges(self) -> DataFrame:
        return self._graph[1]

    # -- measures ------------------------------------------------------------

    @cached_property
    def pagerank(self) -> DataFrame:
        return graph.pagerank(self.vertices, self.edges, group=self.group).checkpoint()

    @cached_property
    def betweenness(self) -> DataFrame:
        return graph.betweenness(self.vertices, self.edges, group=self.group).checkpoint()

    def sampled_betweenness(self, max_sources: int = 256, seed: int = 42) -> DataFrame:
        src = graph.sample_sources(self.vertices, group=self.group, max_sources=max_sources, seed=seed)
        return graph.betweenness(self.vertices, self.edges, group=self.group, sources=src)

    @cached_property
    def degree(self) -> DataFrame:
        return graph.degree_centrality(self.vertices, self.edges, group=self.group)

    @cached_property
    def clustering(self) -> DataFrame:
        return graph.clustering_coefficient(self.vertices, self.edges, group=self.group)

    @cached_property
    def components(self) -> DataFrame:
        return graph.connected_components(self.vertices, self.edges, group=self.group).checkpoint()

    @cached_property
    def largest(self) -> DataFrame:
        return graph.largest_component(self.components, group=self.group)

    @cached_property
    def path_length(self) -> DataFrame:
        return graph.average_path_length(
            self.vertices, self.edges, self.components, self.largest, group=self.group
        )

    @cached_property
    def density(self) -> DataFrame:
        return graph.graph_density(self.vertices, self.edges, group=self.group)

    @cached_property
    def community(self) -> DataFrame:
        """(group, vkey, community): modularity communities, never spanning two components."""
        if self.communities == "components":
            return self.components.select(self.group, "vkey", F.col("component_key").alias("community"))
        from gyrescope.operators.communities import louvain

        return louvain(self.vertices, self.edges, group=self.group).checkpoint()

    # -- nodes -----------------------------------------------------------------

    @cached_property
    def raw_nodes(self) -> DataFrame:
        """Unrounded vertex attributes and measures, with the unrounded spread risk."""
        g = self.group
        cols = [g, "vkey", "node_id", "lat", "lon", "avg_concentration", "hotspot_ratio", "point_count"]
        if self.cluster:
            cols.append("cluster")
        v = self.vertices.select(*cols)
        out = (
            v.join(self.pagerank, on=[g, "vkey"], how="left")
            .join(self.betweenness, on=[g, "vkey"], how="left")
            .join(self.degree.select(g, "vkey", "degree_centrality"), on=[g, "vkey"], how="left")
            .join(self.clustering.withColumnRenamed("clustering", "clustering_coeff"), on=[g, "vkey"], how="left")
            .join(self.community, on=[g, "vkey"], how="left")
        )
        for c in ["pagerank", "betweenness", "degree_centrality", "clustering_coeff"]:
            out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
        return out.withColumn("spread_risk_score", spread_risk())

    @cached_property
    def nodes(self) -> DataFrame:
        """Rounded node table with ``risk_rank``, ``risk_tier`` and ``tier_order`` (plus ``vkey``)."""
        rounded = round_node_metrics(self.raw_nodes)
        return risk_tiers(rank_by_risk(rounded, group=self.group), group=self.group).checkpoint()

    def node_table(self) -> DataFrame:
        cols = [c for c in NODE_COLUMNS if self.cluster or c != "cluster"]
        return self.nodes.select(self.group, *cols)

    # -- edges -----------------------------------------------------------------

    @cached_property
    def enriched_edges(self) -> DataFrame:
        g = self.group
        n = self.nodes
        a = n.select(g, F.col("vkey").alias("src_key"), F.col("lat").alias("source_lat"), F.col("lon").alias("source_lon"), F.col("risk_tier").alias("source_risk"))
        b = n.select(g, F.col("vkey").alias("dst_key"), F.col("lat").alias("target_lat"), F.col("lon").alias("target_lon"), F.col("risk_tier").alias("target_risk"))
        return (
            self.edges.join(a, on=[g, "src_key"])
            .join(b, on=[g, "dst_key"])
            .select(
                g,
                "source",
                "target",
                (F.round("weight", 3) + F.lit(0.0)).alias("weight"),
                (F.round("distance", 2) + F.lit(0.0)).alias("distance"),
                "source_lat",
                "source_lon",
                "target_lat",
                "target_lon",
                "source_risk",
                "target_risk",
            )
        )

    # -- summaries ---------------------------------------------------------------

    @cached_property
    def bridges(self) -> DataFrame:
        return bridge_nodes(self.nodes, group=self.group)

    @cached_property
    def summary(self) -> DataFrame:
        g = self.group
        dens = self.density
        zones = zone_counts(self.nodes, group=g)
        tops = top_nodes(self.nodes, group=g)
        first = Window.partitionBy(g).orderBy("risk_rank")
        counts = self.bridges.groupBy(g).agg(F.count(F.lit(1)).cast("long").alias("bridge_count"))
        named = (
            self.bridges.withColumn("_r", F.row_number().over(first))
            .where(F.col("_r") <= 5)
            .groupBy(g)
            .agg(
                F.transform(
                    F.array_sort(F.collect_list(F.struct("risk_rank", "node_id"))), lambda x: x["node_id"]
                ).alias("bridge_nodes")
            )
        )
        bridges = counts.join(named, on=g)
        return (
            dens.join(zones, on=g)
            .join(self.path_length, on=g, how="left")
            .join(tops, on=g)
            .join(bridges, on=g, how="left")
            .select(
                g,
                F.col("nodes").alias("total_nodes"),
                F.col("edges").alias("total_edges"),
                "critical_zones",
                "high_risk_zones",
                F.col("communities").alias("graph_communities"),
                (F.round(F.coalesce("avg_path_length", F.lit(0.0)), 2) + F.lit(0.0)).alias("avg_path_length"),
                "top_influence_node",
                "top_bridge_node",
                "top_risk_node",
                F.coalesce("bridge_count", F.lit(0).cast("long")).alias("bridge_count"),
                F.coalesce("bridge_nodes", F.array().cast("array<string>")).alias("bridge_nodes"),
                (F.round("density", 4) + F.lit(0.0)).alias("graph_density"),
            )
        )
