"""Weighted modularity communities by multi-level local moving (Louvain).

Blondel et al. (2008) alternate two phases: move single vertices to the
neighbouring community with the best modularity gain until nothing improves,
then contract communities into vertices and repeat. Here the moving phase runs
inside spatial tiles: at level 0 each tile of ``tile x tile`` grid cells moves
its own vertices (in key order, so results are repeatable), using each
vertex's full weighted degree and the graph's total weight, so every gain is
the exact global modularity gain. Contraction is a Spark aggregation. At each
further level tiles merge 2 x 2, so communities can grow across the former
borders, until one tile spans the whole graph; levels then go on until one
merges nothing, as in the sequential method. A task holds one tile of
vertices at level 0 and, above it, the already contracted communities of one
merged tile.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gyrescope.session import checkpoint_root


def louvain(
    vertices: DataFrame,
    edges: DataFrame,
    *,
    group: str = "run_id",
    tile: int = 64,
    max_passes: int = 50,
    max_levels: int = 32,
) -> DataFrame:
    """(group, vkey, community): community id = the smallest vkey among its members."""
    spark = vertices.sparkSession
    checkpoint_root(spark)
    g = group
    tiles = vertices.select(
        F.col(g).alias("g"),
        F.col("vkey").alias("node"),
        F.floor(F.col("cell_i") / tile).cast("long").alias("ti"),
        F.floor(F.col("cell_j") / tile).cast("long").alias("tj"),
    )
    # Tile indices count from each graph's first tile, so that halving them
    # level by level ends in one tile (0, 0) per graph.
    origin = tiles.groupBy("g").agg(F.min("ti").alias("i0"), F.min("tj").alias("j0"))
    nodes = tiles.join(origin, on="g").select(
        "g", "node", (F.col("ti") - F.col("i0")).alias("ti"), (F.col("tj") - F.col("j0")).alias("tj")
    ).checkpoint()
    links = edges.select(
        F.col(g).alias("g"), F.col("src_key").alias("a"), F.col("dst_key").alias("b"), F.col("weight").alias("w")
    ).checkpoint()
    total = links.groupBy("g").agg(F.sum("w").alias("m"))
    span = nodes.agg(F.max(F.greatest("ti", "tj")).alias("s")).first()["s"] or 0
    levels = 1
    while (span >> (levels - 1)) != 0:
        levels += 1
    membership = nodes.select("g", F.col("node").alias("vkey"), "node")
    size = nodes.count()
    level = 0
    while True:
        scale = 1 << min(level, levels - 1)
        strength = (
            links.select("g", F.col("a").alias("node"), "w")
            .unionByName(links.select("g", F.col("b").alias("node"), "w"))
            .groupBy("g", "node")
            .agg(F.sum("w").alias("k"))
        )
        node_rows = (
            nodes.join(strength, on=["g", "node"], how="left")
            .join(total, on="g", how="left")
            .select(
                "g",
                "node",
                F.floor(F.col("ti") / scale).alias("bi"),
                F.floor(F.col("tj") / scale).alias("bj"),
                F.coalesce("k", F.lit(0.0)).alias("k"),
                F.coalesce("m", F.lit(0.0)).alias("m"),
            )
        )
        block = nodes.select("g", "node", F.floor(F.col("ti") / scale).alias("bi"), F.floor(F.col("tj") / scale).alias("bj"))
        inner = (
            links.where(F.col("a") != F.col("b"))
            .join(block.select("g", F.col("node").alias("a"), "bi", "bj"), on=["g", "a"])
            .join(block.select("g", F.col("node").alias("b"), F.col("bi").alias("bi2"), F.col("bj").alias("bj2")), on=["g", "b"])
            .where((F.col("bi") == F.col("bi2")) & (F.col("bj") == F.col("bj2")))
            .select("g", "bi", "bj", "a", "b", "w")
        )
        assign = (
            inner.groupBy("g", "bi", "bj")
            .cogroup(node_rows.groupBy("g", "bi", "bj"))
            .applyInPandas(lambda e, v: _local_moving(e, v, max_passes), schema="g long, node long, comm long")
            .checkpoint()
        )
        membership = (
            membership.join(assign, on=["g", "node"])
            .select("g", "vkey", F.col("comm").alias("node"))
            .checkpoint()
        )
        position = nodes.join(assign, on=["g", "node"]).groupBy("g", "comm").agg(
            F.min_by("ti", "node").alias("ti"), F.min_by("tj", "node").alias("tj")
        )
        nodes = position.select("g", F.col("comm").alias("node"), "ti", "tj").checkpoint()
        ca = assign.select("g", F.col("node").alias("a"), F.col("comm").alias("ca"))
        cb = assign.select("g", F.col("node").alias("b"), F.col("comm").alias("cb"))
        links = (
            links.join(ca, on=["g", "a"])
            .join(cb, on=["g", "b"])
            .groupBy("g", F.least("ca", "cb").alias("a"), F.greatest("ca", "cb").alias("b"))
            .agg(F.sum("w").alias("w"))
            .checkpoint()
        )
        # once one tile spans each graph, keep contracting until a level merges nothing
        before, size = size, nodes.count()
        level += 1
        if level >= levels and size == before:
            break
        if level >= levels + max_levels:
            raise RuntimeError("Louvain levels did not converge")
    return membership.select(F.col("g").alias(g), "vkey", F.col("node").alias("community"))


def _local_moving(links: pd.DataFrame, nodes: pd.DataFrame, max_passes: int) -> pd.DataFrame:
    """Sequential Louvain moving phase on one tile; returns node -> community (smallest member)."""
    nodes = nodes.sort_values("node")
    keys = nodes["node"].to_numpy()
    n = len(keys)
    if n == 0:
        return pd.DataFrame({"g": [], "node": [], "comm": []}).astype("int64")
    gid = int(nodes["g"].iloc[0])
    k = nodes["k"].to_numpy().astype(float)
    m = float(nodes["m"].iloc[0])
    index = pd.Index(keys)
    adj: list[dict[int, float]] = [dict() for _ in range(n)]
    if not links.empty:
        ia = index.get_indexer(links["a"].to_numpy())
        ib = index.get_indexer(links["b"].to_numpy())
        for x, y, w in zip(ia, ib, links["w"].to_numpy()):
            if x < 0 or y < 0 or x == y:
                continue
            adj[x][y] = adj[x].get(y, 0.0) + w
            adj[y][x] = adj[y].get(x, 0.0) + w
    comm = np.arange(n)
    tot = k.copy()
    if m > 0:
        two_m = 2.0 * m
        for _ in range(max_passes):
            moved = False
            for x in range(n):
                a = comm[x]
                links_to: dict[int, float] = {}
                for y, w in adj[x].items():
                    c = comm[y]
                    links_to[c] = links_to.get(c, 0.0) + w
                tot[a] -= k[x]
                best = a
                best_gain = links_to.get(a, 0.0) - tot[a] * k[x] / two_m
                for c in sorted(links_to):
                    gain = links_to[c] - tot[c] * k[x] / two_m
                    if gain > best_gain + 1e-12 * max(1.0, abs(best_gain)):
                        best, best_gain = c, gain
                tot[best] += k[x]
                if best != a:
                    comm[x] = best
                    moved = True
            if not moved:
                break
        else:
            raise RuntimeError("Louvain's moving phase did not settle")
    smallest = pd.Series(keys).groupby(comm).transform("min").to_numpy()
    return pd.DataFrame({"g": np.full(n, gid, dtype="int64"), "node": keys.astype("int64"), "comm": smallest.astype("int64")})
