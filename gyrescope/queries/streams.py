"""Streaming queries: the readings table consumed as a stream, each job run until the input is drained.

Every query starts a fresh job (its own output and progress folders), runs it
with an available-now trigger and returns the table the job keeps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gyrescope.session import scratch_path
from gyrescope.sources.tables import READINGS, model_runs, sensors
from gyrescope.streaming import jobs


# A batch has fixed costs, so a backlog of small files is taken in batches of this size.
BACKLOG = 1 << 30


def readings_stream(spark: SparkSession, path: str, batch_size: int | None = None) -> DataFrame:
    """The readings files at ``path`` as a stream with the declared schema.

    A batch takes one file, or with ``batch_size`` as many files as fit in so many bytes.
    """
    limit = ("maxBytesPerTrigger", batch_size) if batch_size else ("maxFilesPerTrigger", 1)
    return spark.readStream.schema(READINGS).option(*limit).parquet(path)


def _source(folder: str) -> str:
    # A pattern rather than a path: a stream source needs a directory or a
    # glob, and the readings table may be stored as a single file.
    return f"{folder.rstrip('/')}/readings.[p]arquet"


def ingest_readings(spark: SparkSession, source: str, sensor_table: DataFrame, out_dir: str, batch_size: int | None = None) -> DataFrame:
    jobs.ingest_stream(readings_stream(spark, source, batch_size), sensor_table, out_dir)
    return jobs.stored_readings(spark, out_dir)


def readings_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated readings (latest delivery per reading_id) of known sensors."""
    return ingest_readings(spark, _source(folder), sensors(spark, folder), scratch_path(spark, "stream-ingest"), BACKLOG)


def live_cell_stats(spark: SparkSession, source: str, out_dir: str, batch_size: int | None = None) -> DataFrame:
    jobs.cell_stats_stream(readings_stream(spark, source, batch_size), out_dir)
    return jobs.current_cells(spark, out_dir)


def streaming_cell_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Running per-cell statistics over the latest delivery of every reading."""
    return live_cell_stats(spark, _source(folder), scratch_path(spark, "stream-cells"), BACKLOG)


def daily_cell_counts(spark: SparkSession, source: str, out_dir: str, batch_size: int | None = None, *, flush: bool = True) -> DataFrame:
    """Run the daily-count job; with ``flush`` the days that are still open are counted as they stand."""
    jobs.daily_counts_stream(readings_stream(spark, source, batch_size), out_dir)
    return jobs.daily_counts(spark, out_dir, open_days=flush).select("day", "cell_lat", "cell_lon", "readings", "avg_concentration")


def streaming_daily_cell_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and cell: count and mean concentration of on-time first deliveries."""
    return daily_cell_counts(spark, _source(folder), scratch_path(spark, "stream-daily"), BACKLOG)


def hotspot_labels(spark: SparkSession, source: str, runs: DataFrame, out_dir: str, batch_size: int | None = None) -> DataFrame:
    if picked := jobs.latest_threshold(runs):
        jobs.labels_stream(readings_stream(spark, source, batch_size), *picked, out_dir)
    return jobs.stored_labels(spark, out_dir).select("reading_id", "run_id", "concentration", "hotspot")


def streaming_hotspot_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspot label of every reading's first delivery against the latest successful run's threshold."""
    return hotspot_labels(spark, _source(folder), model_runs(spark, folder), scratch_path(spark, "stream-labels"), BACKLOG)


def pollution_episodes(spark: SparkSession, source: str, runs: DataFrame, out_dir: str, batch_size: int | None = None) -> DataFrame:
    if picked := jobs.latest_threshold(runs):
        jobs.episodes_stream(readings_stream(spark, source, batch_size), picked[1], out_dir)
    return jobs.stored_episodes(spark, out_dir)


def streaming_pollution_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Per cell, each series of hotspot readings without a gap of more than 48 hours, those still going on included."""
    return pollution_episodes(spark, _source(folder), model_runs(spark, folder), scratch_path(spark, "stream-episodes"), BACKLOG)


# ---------------------------------------------------------------- batch equivalents (DuckDB dialect)

# "+ 0.0" turns a rounded -0.0 into 0.0, as the cell centres are built from integer indices
_CELL = "(round_even(coalesce(CASE WHEN isnan({c}) THEN 0.0 ELSE {c} END, 0.0) / 5.0, 0) * 5.0 + 0.0)"
_FILL = "coalesce(CASE WHEN isnan({c}) THEN 0.0 ELSE {c} END, 0.0)"

READINGS_STREAM_INGEST_SQL = """
    SELECT DISTINCT r.* FROM readings r
    JOIN (SELECT reading_id, max(ingest_ts) AS m FROM readings
          WHERE sensor_id IN (SELECT sensor_id FROM sensors) GROUP BY reading_id) l
      ON r.reading_id = l.reading_id AND r.ingest_ts = l.m
    WHERE r.sensor_id IN (SELECT sensor_id FROM sensors)"""

STREAMING_CELL_STATS_SQL = f"""
    WITH latest AS (
        SELECT DISTINCT r.* FROM readings r
        JOIN (SELECT reading_id, max(ingest_ts) AS m FROM readings GROUP BY reading_id) l
          ON r.reading_id = l.reading_id AND r.ingest_ts = l.m)
    SELECT {_CELL.format(c="lat")} AS cell_lat, {_CELL.format(c="lon")} AS cell_lon,
           count(*) AS readings, avg({_FILL.format(c="concentration")}) AS avg_concentration,
           max({_FILL.format(c="concentration")}) AS max_concentration, max(obs_ts) AS last_obs_ts
    FROM latest GROUP BY 1, 2"""

STREAMING_DAILY_CELL_COUNTS_SQL = f"""
    WITH first AS (
        SELECT DISTINCT r.* FROM readings r
        JOIN (SELECT reading_id, min(ingest_ts) AS m FROM readings GROUP BY reading_id) f
          ON r.reading_id = f.reading_id AND r.ingest_ts = f.m)
    SELECT CAST(obs_ts AS DATE) AS day, {_CELL.format(c="lat")} AS cell_lat, {_CELL.format(c="lon")} AS cell_lon,
           count(*) AS readings, avg({_FILL.format(c="concentration")}) AS avg_concentration
    FROM first
    WHERE obs_ts IS NOT NULL AND ingest_ts <= obs_ts + INTERVAL 48 HOURS
    GROUP BY 1, 2, 3"""

_PICKED_RUN = """
    runs AS (
        SELECT run_id, finished_at, TRY_CAST(json_extract(metrics_json, '$.hotspot_threshold') AS DOUBLE) AS t
        FROM model_runs WHERE status = 'succeeded'),
    pick AS (SELECT run_id, t FROM runs WHERE t IS NOT NULL AND NOT isnan(t)
             ORDER BY finished_at DESC NULLS LAST, run_id DESC LIMIT 1)"""

STREAMING_HOTSPOT_LABELS_SQL = f"""
    WITH {_PICKED_RUN},
    first AS (
        SELECT DISTINCT r.reading_id, r.concentration FROM readings r
        JOIN (SELECT reading_id, min(ingest_ts) AS m FROM readings GROUP BY reading_id) f
          ON r.reading_id = f.reading_id AND r.ingest_ts = f.m)
    SELECT f.reading_id, p.run_id, {_FILL.format(c="f.concentration")} AS concentration,
           CAST({_FILL.format(c="f.concentration")} > p.t AS INTEGER) AS hotspot
    FROM first f, pick p"""

STREAMING_POLLUTION_EPISODES_SQL = f"""
    WITH {_PICKED_RUN},
    first AS (
        SELECT DISTINCT r.* FROM readings r
        JOIN (SELECT reading_id, min(ingest_ts) AS m FROM readings GROUP BY reading_id) f
          ON r.reading_id = f.reading_id AND r.ingest_ts = f.m),
    hot AS (
        SELECT {_CELL.format(c="lat")} AS cell_lat, {_CELL.format(c="lon")} AS cell_lon, obs_ts, {_FILL.format(c="concentration")} AS c
        FROM first, pick
        WHERE {_FILL.format(c="concentration")} > t AND obs_ts <= ingest_ts AND ingest_ts <= obs_ts + INTERVAL 48 HOURS),
    gaps AS (
        SELECT *, coalesce(obs_ts > lag(obs_ts) OVER (PARTITION BY cell_lat, cell_lon ORDER BY obs_ts) + INTERVAL 48 HOURS, true) AS begins
        FROM hot),
    numbered AS (
        SELECT *, sum(begins::INT) OVER (PARTITION BY cell_lat, cell_lon ORDER BY obs_ts) AS episode FROM gaps)
    SELECT cell_lat, cell_lon, min(obs_ts) AS episode_start, max(obs_ts) AS episode_end,
           count(*) AS readings, avg(c) AS avg_concentration, max(c) AS max_concentration
    FROM numbered GROUP BY cell_lat, cell_lon, episode"""
