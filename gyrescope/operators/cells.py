"""Network cells: snap points to a coarse grid and aggregate them into graph vertices.

All operators are keyed by a ``group`` column (a model run, or one constant
graph), so many graphs are built in one pass and no group affects another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gyrescope.functions import grid_centre, grid_index, node_name, vertex_key


def snap_to_grid(
    df: DataFrame, *, resolution: float = 5.0, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Add ``cell_i``/``cell_j`` (grid indices) and ``cell_lat``/``cell_lon`` (centres).

    Centres are the nearest multiple of ``resolution``; exact halves go to the
    even multiple; longitudes are not wrapped.
    """
    return (
        df.withColumn("cell_i", grid_index(lat, resolution))
        .withColumn("cell_j", grid_index(lon, resolution))
        .withColumn("cell_lat", grid_centre("cell_i", resolution))
        .withColumn("cell_lon", grid_centre("cell_j", resolution))
    )


def cell_vertices(
    points: DataFrame,
    *,
    group: str = "run_id",
    resolution: float = 5.0,
    value: str = "concentration",
    label: str = "hotspot",
    cluster: str | None = "cluster",
) -> DataFrame:
    """One vertex per occupied cell and group, with its attributes.

    Columns: group, ``vkey`` (long, ordered like the centres), ``cell_i``,
    ``cell_j``, ``node_id``, ``lat``, ``lon``, ``avg_concentration``,
    ``hotspot_ratio``, ``point_count`` and, when ``cluster`` is given,
    ``cluster`` (the most frequent value, smallest on ties) and ``mode_count``.

    Points are combined per (cell, cluster) first, so the map side shrinks
    the data before the cell-level shuffle even when one cell is very hot.
    """
    snapped = snap_to_grid(points, resolution=resolution)
    keys = [group, "cell_i", "cell_j"]
    inner = keys + ([cluster] if cluster else [])
    per_value = snapped.groupBy(*inner).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col(value)).alias("_sum"),
        F.sum(F.col(label).cast("double")).alias("_hot"),
    )
    aggs = [
        (F.sum("_sum") / F.sum("_n")).alias("avg_concentration"),
        (F.sum("_hot") / F.sum("_n")).alias("hotspot_ratio"),
        F.sum("_n").cast("long").alias("point_count"),
    ]
    if cluster:
        aggs += [
            F.max_by(F.col(cluster), F.struct(F.col("_n"), -F.col(cluster))).alias("cluster"),
            F.max("_n").cast("long").alias("mode_count"),
        ]
    cells = per_value.groupBy(*keys).agg(*aggs)
    lat = grid_centre("cell_i", resolution)
    lon = grid_centre("cell_j", resolution)
    return cells.select(
        F.col(group),
        vertex_key("cell_i", "cell_j").alias("vkey"),
        "cell_i",
        "cell_j",
        node_name(lat, lon).alias("node_id"),
        lat.alias("lat"),
        lon.alias("lon"),
        *[c for c in cells.columns if c not in keys],
    )
