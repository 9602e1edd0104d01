"""Queries over the whole readings table: cleaning, threshold, labels, features and cell views.

Every query reads all rows (duplicates and late deliveries included) and fills
numeric NULL and NaN with 0 first, as the model job does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gyrescope.functions import fill_zero, grid_centre, grid_index
from gyrescope.operators.cleaning import fill_nulls as _fill
from gyrescope.operators.cleaning import latest_per_key
from gyrescope.operators.crosscheck import sensor_bias
from gyrescope.operators.delivery import delivery_health
from gyrescope.operators.features import feature_grid as _feature_grid
from gyrescope.operators.features import rolling_mean, time_weighted_mean
from gyrescope.operators.features import seasonal_index as _seasonal
from gyrescope.operators.threshold import approx_quantile, exact_quantile, hotspot_flag
from gyrescope.sources.tables import MEASUREMENTS, readings, sensors

# Shared SQL fragments of the reference queries below (DuckDB dialect).
_FILLED_SQL = """
    SELECT reading_id, sensor_id, obs_ts,
           CASE WHEN lat IS NULL OR isnan(lat) THEN 0.0 ELSE lat END AS lat,
           CASE WHEN lon IS NULL OR isnan(lon) THEN 0.0 ELSE lon END AS lon,
           CASE WHEN current_velocity IS NULL OR isnan(current_velocity) THEN 0.0 ELSE current_velocity END AS current_velocity,
           CASE WHEN concentration IS NULL OR isnan(concentration) THEN 0.0 ELSE concentration END AS concentration
    FROM readings"""

_THRESHOLD_SQL = f"""
    filled AS ({_FILLED_SQL}),
    ordered AS (SELECT concentration AS c, row_number() OVER (ORDER BY concentration) AS rn,
                       count(*) OVER () AS n FROM filled),
    thr AS (SELECT min(c) AS threshold FROM ordered WHERE rn >= ceil(0.75 * n))"""


def filled_readings(spark: SparkSession, folder: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    return _fill(readings(spark, folder), exclude=exclude)


def hotspot_threshold_value(filled: DataFrame) -> float | None:
    """Exact nearest-rank 75th percentile of filled concentration."""
    return exact_quantile(filled, "concentration", 0.75)[0]


def labelled_readings(spark: SparkSession, folder: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Filled readings with the binary ``hotspot`` label against the exact threshold."""
    filled = filled_readings(spark, folder, exclude)
    thr = hotspot_threshold_value(filled)
    return filled.withColumn("hotspot", hotspot_flag("concentration", thr))


# ---------------------------------------------------------------- cleaning and labels


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with numeric NULL and NaN replaced by 0; timestamps untouched."""
    return filled_readings(spark, folder)


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per reading_id: the latest delivery, with the number of copies received."""
    return latest_per_key(readings(spark, folder), "reading_id", "ingest_ts", copies="copies")


def _fill_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END AS {c}"


FILL_NULLS_SQL = (
    "SELECT coalesce(reading_id, 0) AS reading_id, coalesce(sensor_id, 0) AS sensor_id, obs_ts, "
    + ", ".join(
        _fill_sql(c)
        for c in ["lat", "lon", "sst", "salinity", "wind_speed", "current_velocity", "chlorophyll",
                  "wave_height", "coast_km", "river_km", "concentration"]
    )
    + ", ingest_ts FROM readings"
)


DEDUPE_READINGS_SQL = """
    SELECT r.*, c.copies FROM (
        SELECT * EXCLUDE (rk) FROM (
            SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingest_ts DESC) AS rk FROM readings)
        WHERE rk = 1) r
    JOIN (SELECT reading_id, count(*) AS copies FROM readings GROUP BY reading_id) c USING (reading_id)"""


def hotspot_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Exact global 75th percentile of concentration (an observed value) and the row count."""
    filled = filled_readings(spark, folder)
    thr, n = exact_quantile(filled, "concentration", 0.75)
    return spark.createDataFrame([(thr, n)], "threshold double, rows bigint")


HOTSPOT_THRESHOLD_SQL = f"""
    WITH {_THRESHOLD_SQL}
    SELECT (SELECT threshold FROM thr) AS threshold, (SELECT count(*) FROM filled) AS rows"""


def approx_hotspot_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 75th percentile of concentration within 1% rank error, as the model job computes it."""
    return approx_quantile(filled_readings(spark, folder), "concentration", 0.75, accuracy=100)


def label_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """reading_id, filled concentration and hotspot (strictly above the exact threshold)."""
    return labelled_readings(spark, folder).select("reading_id", "concentration", F.col("hotspot").cast("int"))


LABEL_HOTSPOTS_SQL = f"""
    WITH {_THRESHOLD_SQL}
    SELECT reading_id, concentration,
           CASE WHEN concentration > (SELECT threshold FROM thr) THEN 1 ELSE 0 END::INTEGER AS hotspot
    FROM filled"""


# ---------------------------------------------------------------- features


def feature_grid(spark: SparkSession, folder: str) -> DataFrame:
    """1-degree feature cell of every reading: coordinates rounded half away from zero."""
    r = readings(spark, folder).select("reading_id", "lat", "lon")
    return _feature_grid(_fill(r, exclude=("reading_id",))).select("reading_id", "lat", "lon", "grid_lat", "grid_lon")


FEATURE_GRID_SQL = f"""
    SELECT reading_id, lat, lon, round(lat, 0) + 0.0 AS grid_lat, round(lon, 0) + 0.0 AS grid_lon
    FROM ({_FILLED_SQL})"""


def seasonal_index(spark: SparkSession, folder: str) -> DataFrame:
    """UTC observation date and month (0 when the observation time is missing)."""
    return _seasonal(readings(spark, folder).select("reading_id", "obs_ts")).select(
        "reading_id", "obs_date", "seasonal_index"
    )


SEASONAL_INDEX_SQL = """
    SELECT reading_id, (obs_ts AT TIME ZONE 'UTC')::DATE AS obs_date,
           coalesce(month((obs_ts AT TIME ZONE 'UTC')::DATE), 0)::INTEGER AS seasonal_index
    FROM readings"""


def rolling_features(filled: DataFrame) -> DataFrame:
    """Filled readings with grid cells, UTC date, month and the 30-day rolling current mean."""
    return rolling_mean(_seasonal(_feature_grid(filled)), "current_velocity")


def rolling_current_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 30-day mean current velocity per 1-degree cell, for every reading."""
    r = readings(spark, folder).select("reading_id", "obs_ts", "lat", "lon", "current_velocity")
    out = rolling_features(_fill(r, exclude=("reading_id",)))
    return out.select("reading_id", "grid_lat", "grid_lon", "obs_date", "current_velocity", "rolling_current")


ROLLING_CURRENT_MEAN_SQL = f"""
    WITH f AS (SELECT reading_id, round(lat, 0) + 0.0 AS grid_lat, round(lon, 0) + 0.0 AS grid_lon,
                      (obs_ts AT TIME ZONE 'UTC')::DATE AS obs_date, current_velocity
               FROM ({_FILLED_SQL}))
    SELECT a.reading_id, a.grid_lat, a.grid_lon, a.obs_date, a.current_velocity,
           (SELECT avg(b.current_velocity) FROM f b
            WHERE b.grid_lat = a.grid_lat AND b.grid_lon = a.grid_lon
              AND ((a.obs_date IS NULL AND b.obs_date IS NULL)
                   OR (b.obs_date BETWEEN a.obs_date - INTERVAL 30 DAY AND a.obs_date))) AS rolling_current
    FROM f a"""


# ---------------------------------------------------------------- cell and season views


def _cells(df: DataFrame, resolution: float = 5.0) -> DataFrame:
    return df.withColumn("_ci", grid_index("lat", resolution)).withColumn("_cj", grid_index("lon", resolution))


def cell_hotspot_share_top(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty 5-degree cells with the highest share of hotspot readings."""
    lab = _cells(labelled_readings(spark, folder).select("lat", "lon", "concentration", "hotspot"))
    per_cell = lab.groupBy("_ci", "_cj").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("hotspot").cast("long").alias("hotspots"),
        F.avg("concentration").alias("avg_concentration"),
    )
    per_cell = per_cell.select(
        grid_centre("_ci", 5.0).alias("cell_lat"),
        grid_centre("_cj", 5.0).alias("cell_lon"),
        "readings",
        "hotspots",
        (F.col("hotspots") / F.col("readings")).alias("hotspot_share"),
        "avg_concentration",
    )
    order = [F.col("hotspot_share").desc(), F.col("readings").desc(), F.col("cell_lat"), F.col("cell_lon")]
    top = per_cell.orderBy(*order).limit(20)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *per_cell.columns)


CELL_HOTSPOT_SHARE_TOP_SQL = f"""
    WITH {_THRESHOLD_SQL},
    cells AS (
        SELECT round_even(lat / 5, 0) * 5 + 0.0 AS cell_lat, round_even(lon / 5, 0) * 5 + 0.0 AS cell_lon,
               count(*) AS readings,
               sum(CASE WHEN concentration > (SELECT threshold FROM thr) THEN 1 ELSE 0 END) AS hotspots,
               avg(concentration) AS avg_concentration
        FROM filled GROUP BY 1, 2)
    SELECT row_number() OVER (ORDER BY hotspots / readings DESC, readings DESC, cell_lat, cell_lon)::INTEGER AS rank,
           cell_lat, cell_lon, readings, hotspots::BIGINT AS hotspots, hotspots / readings AS hotspot_share,
           avg_concentration
    FROM cells ORDER BY rank LIMIT 20"""


def seasonal_hotspot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspot share, mean concentration and mean current by calendar month."""
    lab = _seasonal(labelled_readings(spark, folder))
    return lab.groupBy("seasonal_index").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("hotspot").cast("long").alias("hotspots"),
        (F.sum("hotspot") / F.count(F.lit(1))).alias("hotspot_share"),
        F.avg("concentration").alias("avg_concentration"),
        F.avg("current_velocity").alias("avg_current"),
    )


SEASONAL_HOTSPOT_PROFILE_SQL = f"""
    WITH {_THRESHOLD_SQL}
    SELECT coalesce(month((obs_ts AT TIME ZONE 'UTC')::DATE), 0)::INTEGER AS seasonal_index,
           count(*) AS readings,
           sum(CASE WHEN concentration > (SELECT threshold FROM thr) THEN 1 ELSE 0 END)::BIGINT AS hotspots,
           sum(CASE WHEN concentration > (SELECT threshold FROM thr) THEN 1 ELSE 0 END) / count(*) AS hotspot_share,
           avg(concentration) AS avg_concentration, avg(current_velocity) AS avg_current
    FROM filled GROUP BY 1"""


def readings_cell_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Risk-network cell statistics computed from every reading."""
    from gyrescope.operators.cells import cell_vertices

    lab = labelled_readings(spark, folder).select(F.lit(0).alias("_graph"), "lat", "lon", "concentration", "hotspot")
    v = cell_vertices(lab, group="_graph", cluster=None)
    return v.select(
        "node_id",
        F.col("lat").alias("cell_lat"),
        F.col("lon").alias("cell_lon"),
        "avg_concentration",
        "hotspot_ratio",
        "point_count",
    )


READINGS_CELL_STATS_SQL = f"""
    WITH {_THRESHOLD_SQL},
    cells AS (
        SELECT round_even(lat / 5, 0) * 5 + 0.0 AS cell_lat, round_even(lon / 5, 0) * 5 + 0.0 AS cell_lon,
               avg(concentration) AS avg_concentration,
               avg(CASE WHEN concentration > (SELECT threshold FROM thr) THEN 1.0 ELSE 0.0 END) AS hotspot_ratio,
               count(*) AS point_count
        FROM filled GROUP BY 1, 2)
    SELECT printf('%.1f_%.1f', cell_lat, cell_lon) AS node_id, cell_lat, cell_lon,
           avg_concentration, hotspot_ratio, point_count
    FROM cells"""


def hotspot_share_by_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspot share and mean concentration by normalised sensor platform ('unregistered' if unknown)."""
    labelled = labelled_readings(spark, folder, exclude=("sensor_id",))
    # Summed per sensor first, so that only one row of each sensor meets the sensors table.
    per_sensor = labelled.groupBy("sensor_id").agg(F.count(F.lit(1)).alias("n"), F.sum("hotspot").alias("hot"), F.sum("concentration").alias("total"))
    known = sensors(spark, folder).select("sensor_id", F.lower(F.trim("platform")).alias("platform"))
    joined = per_sensor.join(known, "sensor_id", "left").withColumn("platform", F.coalesce("platform", F.lit("unregistered")))
    return joined.groupBy("platform").agg(
        F.sum("n").alias("readings"),
        F.count("sensor_id").alias("sensors"),
        F.sum("hot").alias("hotspots"),
        (F.sum("hot") / F.sum("n")).alias("hotspot_share"),
        (F.sum("total") / F.sum("n")).alias("avg_concentration"),
    )


HOTSPOT_SHARE_BY_PLATFORM_SQL = f"""
    WITH {_THRESHOLD_SQL}
    SELECT coalesce(lower(trim(s.platform)), 'unregistered') AS platform,
           count(*) AS readings, count(DISTINCT f.sensor_id) AS sensors,
           sum(CASE WHEN f.concentration > (SELECT threshold FROM thr) THEN 1 ELSE 0 END)::BIGINT AS hotspots,
           sum(CASE WHEN f.concentration > (SELECT threshold FROM thr) THEN 1 ELSE 0 END) / count(*) AS hotspot_share,
           avg(f.concentration) AS avg_concentration
    FROM filled f LEFT JOIN sensors s ON f.sensor_id = s.sensor_id
    GROUP BY 1"""


def sensor_cross_check(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor and measurement, the mean difference from what other sensors measured in its cell shortly before."""
    placed = [f"{c} IS NOT NULL" for c in ("sensor_id", "obs_ts", "lat", "lon")] + ["NOT isnan(lat)", "NOT isnan(lon)"]
    return sensor_bias(dedupe_readings(spark, folder).where(" AND ".join(placed)))


_DIFFERENCES = " UNION ALL ".join(
    f"SELECT p.sensor_id, '{m}' AS measurement, p.{m} - q.{m} AS d FROM pairs JOIN rows p ON p.reading_id = own "
    f"JOIN rows q ON q.reading_id = other WHERE NOT isnan(p.{m}) AND NOT isnan(q.{m})"
    for m in MEASUREMENTS
)
SENSOR_CROSS_CHECK_SQL = f"""
    WITH latest AS (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY ingest_ts DESC) AS place FROM readings),
    rows AS (
        SELECT *, round(lat) AS a, round(lon) AS b FROM latest
        WHERE place = 1 AND sensor_id IS NOT NULL AND obs_ts IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)),
    pairs AS (
        SELECT p.reading_id AS own, arg_max(q.reading_id, (q.obs_ts, q.reading_id)) AS other
        FROM rows p JOIN rows q ON p.a = q.a AND p.b = q.b AND p.sensor_id <> q.sensor_id
         AND q.obs_ts <= p.obs_ts AND q.obs_ts >= p.obs_ts - INTERVAL 24 HOURS
        GROUP BY 1),
    differences AS ({_DIFFERENCES})
    SELECT sensor_id, measurement, count(*) AS pairs, avg(d) AS bias, stddev_samp(d) / sqrt(count(*)) AS standard_error
    FROM differences GROUP BY 1, 2"""


def hotspot_depth_map(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspot share and mean concentration per 5-degree cell and ten-metre layer of water.

    A reading is as deep as its sensor; without a usable depth its layer is 'unknown'.
    Readings are summed per sensor and cell first, so the join moves few rows.
    """
    rows = _cells(labelled_readings(spark, folder, exclude=("sensor_id",)))
    counts = [F.count(F.lit(1)).alias("readings"), F.sum("hotspot").alias("hotspots"), F.sum("concentration").alias("total")]
    per_sensor = rows.groupBy("sensor_id", "_ci", "_cj").agg(*counts)
    depth = F.col("depth_m")
    top = F.floor(depth / 10) * 10
    usable = (depth >= 0) & (depth < float("inf"))  # NaN counts as greater than infinity
    layer = F.when(usable, F.concat_ws("-", top, top + 10)).otherwise("unknown").alias("layer")
    layers = per_sensor.join(sensors(spark, folder).select("sensor_id", "depth_m"), "sensor_id", "left")
    sums = [F.sum(c).alias(c) for c in ("readings", "hotspots", "total")]
    return (
        layers.groupBy("_ci", "_cj", layer)
        .agg(*sums)
        .select(
            grid_centre("_ci", 5.0).alias("cell_lat"),
            grid_centre("_cj", 5.0).alias("cell_lon"),
            "layer",
            "readings",
            "hotspots",
            (F.col("hotspots") / F.col("readings")).alias("hotspot_share"),
            (F.col("total") / F.col("readings")).alias("avg_concentration"),
        )
    )


HOTSPOT_DEPTH_MAP_SQL = f"""
    WITH {_THRESHOLD_SQL},
    placed AS (
        SELECT round_even(lat / 5, 0) * 5 + 0.0 AS cell_lat, round_even(lon / 5, 0) * 5 + 0.0 AS cell_lon, concentration,
               CASE WHEN depth_m >= 0 AND isfinite(depth_m)
                    THEN printf('%d-%d', (floor(depth_m / 10) * 10)::BIGINT, (floor(depth_m / 10) * 10 + 10)::BIGINT) ELSE 'unknown' END AS layer,
               CASE WHEN concentration > (SELECT threshold FROM thr) THEN 1 ELSE 0 END AS hot
        FROM filled LEFT JOIN sensors USING (sensor_id))
    SELECT cell_lat, cell_lon, layer, count(*) AS readings, sum(hot)::BIGINT AS hotspots, avg(hot) AS hotspot_share,
           avg(concentration) AS avg_concentration
    FROM placed GROUP BY 1, 2, 3"""


def sensor_delivery_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per sensor: how much it delivers, and how much of that is late, missing or corrected."""
    return delivery_health(readings(spark, folder), sensors(spark, folder))


def time_weighted_current_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean current velocity of each reading's 1-degree cell over the 30 days before it, weighted by time."""
    current = dedupe_readings(spark, folder).select("reading_id", "obs_ts", *[fill_zero(c).alias(c) for c in ("lat", "lon", "current_velocity")])
    weighted = time_weighted_mean(_feature_grid(current), "current_velocity")
    return weighted.select("reading_id", "grid_lat", "grid_lon", "obs_ts", "weighted_current")


def readings_network(spark: SparkSession, folder: str):
    """The risk network of all readings at once, as one graph."""
    from gyrescope.plans.network import RiskNetwork

    lab = labelled_readings(spark, folder).select(F.lit(0).cast("long").alias("_graph"), "lat", "lon", "concentration", "hotspot")
    return RiskNetwork(lab, group="_graph", cluster=None, communities="louvain")


def readings_risk_network(spark: SparkSession, folder: str) -> DataFrame:
    """Centralities, spread risk and tiers of every occupied 5-degree cell over all readings.

    Writes node, edge and summary tables to a fresh folder under the
    checkpoint root and returns the node table read back.
    """
    from gyrescope.session import scratch_path

    net = readings_network(spark, folder)
    out = scratch_path(spark, "readings_risk_network")
    nodes = net.nodes.select(
        "node_id",
        "lat",
        "lon",
        "avg_concentration",
        "hotspot_ratio",
        "point_count",
        "pagerank",
        "betweenness",
        "degree_centrality",
        "spread_risk_score",
        "risk_rank",
        "risk_tier",
    )
    nodes.write.mode("overwrite").parquet(f"{out}/nodes")
    net.enriched_edges.drop("_graph").write.mode("overwrite").parquet(f"{out}/edges")
    net.summary.drop("_graph").write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/nodes")

