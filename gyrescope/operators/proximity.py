"""Proximity graph construction: radius pairs, nearest neighbours and edges.

The distance-band self-join is written as an equi-join: each vertex is
exploded to the grid cells within the radius (a fixed, parameter-sized list of
index offsets) and joined on (group, cell index). Spark therefore plans a hash
or sort-merge join instead of a nested loop, and the work per vertex is bounded
by the number of offsets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbour_offsets(resolution: float, radius: float) -> list[tuple[int, int]]:
    """Grid index offsets whose centres can lie within ``radius`` (self excluded)."""
    reach = int(math.floor(radius / resolution + 1e-9))
    out = []
    for di in range(-reach, reach + 1):
        for dj in range(-reach, reach + 1):
            if (di, dj) == (0, 0):
                continue
            if math.hypot(di * resolution, dj * resolution) <= radius * (1 + 1e-9):
                out.append((di, dj))
    return out


def radius_pairs(
    vertices: DataFrame, *, group: str = "run_id", resolution: float = 5.0, radius: float = 8.0
) -> DataFrame:
    """Ordered pairs of distinct vertices of a group within ``radius``, both directions.

    Distance is planar, in degrees, with no latitude correction or wrap.
    Columns: group, src_key, dst_key, src, dst, distance, dst_lat, dst_lon.
    """
    offsets = neighbour_offsets(resolution, radius)
    if not offsets:
        return vertices.select(
            F.col(group),
            F.col("vkey").alias("src_key"),
            F.col("vkey").alias("dst_key"),
            F.col("node_id").alias("src"),
            F.col("node_id").alias("dst"),
            F.lit(0.0).alias("distance"),
            F.col("lat").alias("dst_lat"),
            F.col("lon").alias("dst_lon"),
        ).where(F.lit(False))
    offset_array = F.array(*[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj")) for di, dj in offsets])
    src = vertices.select(
        F.col(group),
        F.col("vkey").alias("src_key"),
        F.col("node_id").alias("src"),
        F.col("lat").alias("src_lat"),
        F.col("lon").alias("src_lon"),
        F.explode(offset_array).alias("o"),
        F.col("cell_i"),
        F.col("cell_j"),
    ).select(
        group,
        "src_key",
        "src",
        "src_lat",
        "src_lon",
        (F.col("cell_i") + F.col("o.di")).alias("t_i"),
        (F.col("cell_j") + F.col("o.dj")).alias("t_j"),
    )
    dst = vertices.select(
        F.col(group),
        F.col("cell_i").alias("t_i"),
        F.col("cell_j").alias("t_j"),
        F.col("vkey").alias("dst_key"),
        F.col("node_id").alias("dst"),
        F.col("lat").alias("dst_lat"),
        F.col("lon").alias("dst_lon"),
    )
    joined = src.join(dst, on=[group, "t_i", "t_j"], how="inner")
    dist = F.sqrt(
        (F.col("src_lat") - F.col("dst_lat")) * (F.col("src_lat") - F.col("dst_lat"))
        + (F.col("src_lon") - F.col("dst_lon")) * (F.col("src_lon") - F.col("dst_lon"))
    )
    return joined.select(
        group, "src_key", "dst_key", "src", "dst", dist.alias("distance"), "dst_lat", "dst_lon"
    ).where(F.col("distance") <= F.lit(float(radius)))


def nearest_neighbors(pairs: DataFrame, *, group: str = "run_id", k: int = 6) -> DataFrame:
    """The ``k`` closest candidates of each source, ordered by distance, then dst lat, lon.

    Adds ``rank`` (1..k). Each window partition holds one vertex's candidates,
    whose number is bounded by the radius, and Spark limits each group before
    the shuffle.
    """
    w = Window.partitionBy(group, "src_key").orderBy("distance", "dst_lat", "dst_lon")
    return pairs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def proximity_edges(
    vertices: DataFrame, chosen: DataFrame, *, group: str = "run_id"
) -> DataFrame:
    """Undirected edges: a pair is linked when either end chose the other.

    ``source`` is the end with the smaller centre (lat, then lon). ``weight``
    is the mean of both ends' ``avg_concentration``. Columns: group, src_key,
    dst_key, source, target, weight, distance.
    """
    pairs = chosen.select(
        group,
        F.least("src_key", "dst_key").alias("src_key"),
        F.greatest("src_key", "dst_key").alias("dst_key"),
        "distance",
    ).dropDuplicates([group, "src_key", "dst_key"])
    a = vertices.select(
        F.col(group),
        F.col("vkey").alias("src_key"),
        F.col("node_id").alias("source"),
        F.col("avg_concentration").alias("_ca"),
    )
    b = vertices.select(
        F.col(group),
        F.col("vkey").alias("dst_key"),
        F.col("node_id").alias("target"),
        F.col("avg_concentration").alias("_cb"),
    )
    return (
        pairs.join(a, on=[group, "src_key"])
        .join(b, on=[group, "dst_key"])
        .select(
            group,
            "src_key",
            "dst_key",
            "source",
            "target",
            ((F.col("_ca") + F.col("_cb")) / F.lit(2.0)).alias("weight"),
            "distance",
        )
    )


def build_graph(
    points: DataFrame,
    *,
    group: str = "run_id",
    resolution: float = 5.0,
    radius: float = 8.0,
    k: int = 6,
    cluster: str | None = "cluster",
) -> tuple[DataFrame, DataFrame]:
    """Vertices and edges of the proximity graph of every group of points."""
    from gyrescope.operators.cells import cell_vertices

    vertices = cell_vertices(points, group=group, resolution=resolution, cluster=cluster)
    pairs = radius_pairs(vertices, group=group, resolution=resolution, radius=radius)
    chosen = nearest_neighbors(pairs, group=group, k=k)
    edges = proximity_edges(vertices, chosen, group=group)
    return vertices, edges
