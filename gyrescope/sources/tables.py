"""Declared schemas of the input tables and readers that apply them.

Tables are read with their schema declared up front, never inferred, so a scan
costs one pass and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MEASUREMENTS = [
    "sst",
    "salinity",
    "wind_speed",
    "current_velocity",
    "chlorophyll",
    "wave_height",
    "coast_km",
    "river_km",
    "concentration",
]

READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("sensor_id", T.LongType()),
        T.StructField("obs_ts", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        *[T.StructField(m, T.DoubleType()) for m in MEASUREMENTS],
        T.StructField("ingest_ts", T.TimestampType()),
    ]
)

SENSORS = T.StructType(
    [
        T.StructField("sensor_id", T.LongType()),
        T.StructField("sensor_code", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("operator", T.StringType()),
        T.StructField("deployed_on", T.DateType()),
        T.StructField("retired_on", T.DateType()),
        T.StructField("depth_m", T.DoubleType()),
        T.StructField("home_lat", T.DoubleType()),
        T.StructField("home_lon", T.DoubleType()),
        T.StructField("notes", T.StringType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

MODEL_RUNS = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("finished_at", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("num_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("seed", T.LongType()),
        T.StructField("metrics_json", T.StringType()),
    ]
)

SCORED_POINTS = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("sst", T.DoubleType()),
        T.StructField("salinity", T.DoubleType()),
        T.StructField("wind_speed", T.DoubleType()),
        T.StructField("current_velocity", T.DoubleType()),
        T.StructField("concentration", T.DoubleType()),
        T.StructField("cluster", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("hotspot", T.IntegerType()),
    ]
)

SCHEMAS = {
    "readings": READINGS,
    "sensors": SENSORS,
    "feed_lines": FEED_LINES,
    "model_runs": MODEL_RUNS,
    "scored_points": SCORED_POINTS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "readings")


def sensors(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensors")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def model_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_runs")


def scored_points(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scored_points")
