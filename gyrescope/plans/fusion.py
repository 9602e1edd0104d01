"""One daily grid of ocean conditions from sensor readings and delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gyrescope.functions import fill_zero, utc_date
from gyrescope.operators.features import feature_grid
from gyrescope.sources.tables import MEASUREMENTS


def fuse_sources(readings: DataFrame, feed: DataFrame, out_dir: str) -> DataFrame:
    """Daily means per 1-degree cell over both sources together.

    ``readings`` has one row per reading with ``obs_ts``, ``feed`` parsed CSV rows with ``obs_date``. Each
    value counts once and alike, wherever it comes from; NULL and NaN are no values, so one source
    fills the other's gaps. Sums and counts merge, so no cell and day has to meet in one task. Missing
    coordinates count as 0. Rows without a date go to ``out_dir/undated`` and count
    nowhere else; the grid goes to ``out_dir/grid``. Both replace earlier output.
    """
    shared = ["obs_date", "lat", "lon", *MEASUREMENTS]
    sensed = readings.withColumn("obs_date", utc_date("obs_ts")).select(F.lit("sensor").alias("source"), *shared)
    rows = sensed.unionByName(feed.select(F.lit("feed").alias("source"), *shared))
    rows.where("obs_date IS NULL").write.mode("overwrite").parquet(f"{out_dir}/undated")
    placed = rows.where("obs_date IS NOT NULL").withColumns({"lat": fill_zero("lat"), "lon": fill_zero("lon")})
    grid = feature_grid(placed).groupBy("obs_date", "grid_lat", "grid_lon").agg(
        F.count_if(F.col("source") == "sensor").alias("sensor_readings"),
        F.count_if(F.col("source") == "feed").alias("feed_readings"),
        *[F.avg(F.when(~F.isnan(m), F.col(m))).alias(m) for m in MEASUREMENTS],
    )
    grid.write.mode("overwrite").parquet(f"{out_dir}/grid")
    return readings.sparkSession.read.schema(grid.schema).parquet(f"{out_dir}/grid")
