"""Queries that map hotspots over all readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gyrescope.operators import maps
from gyrescope.queries.readings import labelled_readings
from gyrescope.session import scratch_path


def map_zoom_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspot map at nine zoom levels, stored in a folder for each level so that one can be read alone."""
    layers = maps.zoom_layers(labelled_readings(spark, folder).select("lat", "lon", "concentration", "hotspot"))
    out = scratch_path(spark, "map-layers")
    layers.write.partitionBy("zoom").parquet(out)
    return spark.read.schema(layers.schema).parquet(out).select(layers.columns)


def hotspot_patch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Pollution patches: adjoining 1-degree cells whose hotspots cluster more than chance explains.

    Writes the table of cells and that of patches to a new folder and returns the patches.
    """
    out = scratch_path(spark, "patches")
    cells = maps.hotspot_cells(labelled_readings(spark, folder).select("lat", "lon", "concentration", "hotspot"))
    cells.drop("total").write.parquet(f"{out}/cells")
    patches = maps.hotspot_patches(cells)
    patches.write.parquet(f"{out}/patches")
    return spark.read.schema(patches.schema).parquet(f"{out}/patches")


_LABELLED = """
    filled AS (
        SELECT coalesce(CASE WHEN NOT isnan(lat) THEN lat END, 0.0) AS lat, coalesce(CASE WHEN NOT isnan(lon) THEN lon END, 0.0) AS lon,
               coalesce(CASE WHEN NOT isnan(concentration) THEN concentration END, 0.0) AS c
        FROM readings),
    labelled AS (SELECT *, (c > (SELECT quantile_disc(c, 0.75) FROM filled))::INT AS hot FROM filled)"""

MAP_ZOOM_LAYERS_SQL = f"""
    WITH {_LABELLED}
    SELECT zoom::INT AS zoom, floor(lat / (90 / 2 ** zoom)) * (90 / 2 ** zoom) + 0.0 AS south,
           floor(lon / (90 / 2 ** zoom)) * (90 / 2 ** zoom) + 0.0 AS west,
           count(*) AS readings, sum(hot)::BIGINT AS hotspots, avg(c) AS avg_concentration, max(c) AS max_concentration
    FROM labelled, range(9) AS zooms(zoom) GROUP BY 1, 2, 3"""

HOTSPOT_PATCH_JOB_SQL = f"""
    WITH RECURSIVE {_LABELLED},
    cells AS (
        SELECT round(lat)::INT AS a, round(lon)::INT AS b, count(*) AS n, sum(hot) AS h, avg(hot) AS x, sum(c) AS total
        FROM labelled GROUP BY 1, 2),
    overall AS (SELECT count(*) AS n, avg(x) AS mean, stddev_pop(x) AS spread FROM cells),
    blocks AS (
        SELECT p.a, p.b, sum(q.x) AS s, count(*) AS m FROM cells p JOIN cells q ON abs(p.a - q.a) <= 1 AND abs(p.b - q.b) <= 1
        GROUP BY 1, 2),
    high AS (
        SELECT a, b, (s - m * mean) / (spread * sqrt((o.n * m - m * m) / (o.n - 1))) AS z
        FROM blocks, overall o WHERE o.n > m AND spread > 0 AND z > 1.96),
    reach AS (
        SELECT a, b, a AS first_a, b AS first_b FROM high
        UNION
        SELECT h.a, h.b, r.first_a, r.first_b FROM reach r JOIN high h ON abs(r.a - h.a) <= 1 AND abs(r.b - h.b) <= 1),
    placed AS (SELECT a, b, min((first_a, first_b)) AS patch FROM reach GROUP BY 1, 2)
    SELECT patch[1]::DOUBLE AS patch_lat, patch[2]::DOUBLE AS patch_lon, count(*) AS cells, sum(n)::BIGINT AS readings,
           sum(h)::BIGINT AS hotspots, sum(total) / sum(n) AS avg_concentration, max(z) AS peak_z
    FROM placed JOIN high USING (a, b) JOIN cells USING (a, b) GROUP BY patch"""
