"""Hotspot maps of labelled readings: layers at several zoom levels, and patches of clustered hotspots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gyrescope.functions import vertex_key
from gyrescope.operators.features import feature_grid
from gyrescope.operators.graph import connected_components
from gyrescope.session import stored

ZOOMS = 9
WIDEST = 90.0  # degrees, side of a square at zoom 0
CELL = ["lat", "lon"]


def zoom_layers(labelled: DataFrame) -> DataFrame:
    """Readings, hotspots, mean and greatest concentration per zoom level and square.

    Each zoom halves the side of the squares. Readings are summed once, in the
    smallest squares; all other levels add those up.
    """
    side = WIDEST / 2 ** (ZOOMS - 1)

    def index(c: str):
        near = F.floor(F.col(c) / side)
        return near - (near * side > F.col(c)).cast("int")  # the division may have rounded up

    finest = labelled.groupBy(index("lat").alias("i"), index("lon").alias("j")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("hotspot").alias("hotspots"), F.sum("concentration").alias("total"), F.max("concentration").alias("most")
    )
    squares = [
        F.struct(
            F.lit(zoom).alias("zoom"),
            (F.shiftright("i", ZOOMS - 1 - zoom) * (WIDEST / 2**zoom)).alias("south"),
            (F.shiftright("j", ZOOMS - 1 - zoom) * (WIDEST / 2**zoom)).alias("west"),
        )
        for zoom in range(ZOOMS)
    ]
    every = finest.select("*", F.inline(F.array(*squares)))
    return every.groupBy("zoom", "south", "west").agg(
        F.sum("readings").alias("readings"),
        F.sum("hotspots").alias("hotspots"),
        (F.sum("total") / F.sum("readings")).alias("avg_concentration"),
        F.max("most").alias("max_concentration"),
    )


def _blocks(cells: DataFrame, *columns: str) -> DataFrame:
    """Each cell's ``columns`` at the cell itself and its eight neighbours, named by ``lat`` and ``lon``; ``_at`` is its key."""
    steps = F.array(*[F.struct(F.lit(i).alias("_i"), F.lit(j).alias("_j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    spread = cells.select("*", vertex_key("lat", "lon").alias("_at"), F.inline(steps))
    return spread.select((F.col("lat") + F.col("_i")).alias("lat"), (F.col("lon") + F.col("_j")).alias("lon"), "_at", *columns)


def hotspot_cells(labelled: DataFrame, *, significant: float = 1.96) -> DataFrame:
    """(lat, lon, readings, hotspots, total, z, patch) of each occupied 1-degree cell.

    ``z`` is the Getis-Ord statistic of a cell and its neighbours: by how many standard
    deviations their hotspot shares exceed what chance gives; null where all shares are equal or all
    cells are neighbours. ``patch`` is the key of the first of the adjoining cells with a
    ``z`` above ``significant``, null for the other cells.
    """
    whole = [F.col(f"grid_{c}").cast("long").alias(c) for c in CELL]
    counts = [F.count(F.lit(1)).alias("readings"), F.sum("hotspot").alias("hotspots"), F.sum("concentration").alias("total")]
    cells = stored(feature_grid(labelled).groupBy(*whole).agg(*counts), "patch-cells")
    share = F.col("hotspots") / F.col("readings")
    whole = cells.agg(F.count(F.lit(1)).alias("n"), F.avg(share).alias("mean"), F.stddev_pop(share).alias("spread")).first()
    n, mean, spread = whole["n"], whole["mean"] or 0.0, whole["spread"] or 0.0
    blocks = _blocks(cells.withColumn("share", share), "share").groupBy(*CELL).agg(F.sum("share").alias("_sum"), F.count(F.lit(1)).alias("_m"))
    m = F.col("_m")
    divisor = spread * F.sqrt((n * m - m * m) / max(n - 1, 1))
    z = F.when(divisor > 0, (F.col("_sum") - m * mean) / divisor).alias("z")
    scored = stored(cells.join(blocks, CELL).select(*cells.columns, z, vertex_key("lat", "lon").alias("vkey"), F.lit(0).alias("map")), "patch-scores")
    high = scored.where(F.col("z") > significant)
    touching = _blocks(high).join(high.select(*CELL, "vkey"), CELL).where("_at < vkey")
    edges = touching.select(F.lit(0).alias("map"), F.col("_at").alias("src_key"), F.col("vkey").alias("dst_key"))
    patches = connected_components(high, edges, group="map").select("vkey", F.col("component_key").alias("patch"))
    return scored.join(patches, "vkey", "left").drop("map", "vkey")


def hotspot_patches(cells: DataFrame) -> DataFrame:
    """One row per patch of :func:`hotspot_cells`, placed at its first cell by latitude, then longitude."""
    first = F.min(F.struct(*CELL))
    return cells.where("patch IS NOT NULL").groupBy("patch").agg(
        first["lat"].cast("double").alias("patch_lat"),
        first["lon"].cast("double").alias("patch_lon"),
        F.count(F.lit(1)).alias("cells"),
        F.sum("readings").alias("readings"),
        F.sum("hotspots").alias("hotspots"),
        (F.sum("total") / F.sum("readings")).alias("avg_concentration"),
        F.max("z").alias("peak_z"),
    ).drop("patch")
