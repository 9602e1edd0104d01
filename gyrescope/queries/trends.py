"""Queries on how pollution changes over time: lasting hotspots, trends and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gyrescope.operators import months
from gyrescope.plans.forecast import forecast_hotspots
from gyrescope.queries.readings import labelled_readings
from gyrescope.session import scratch_path


def cell_months(spark: SparkSession, folder: str) -> DataFrame:
    """Readings and hotspots of every 5-degree cell and month, with the flag ``hot``."""
    labelled = labelled_readings(spark, folder).select("lat", "lon", "obs_ts", "concentration", "hotspot")
    return months.hot_months(months.cell_months(labelled))


def hotspot_persistence(spark: SparkSession, folder: str) -> DataFrame:
    """Longest run of consecutive months with an above-average hotspot share, per 5-degree cell."""
    return months.longest_hot_runs(cell_months(spark, folder))


def cell_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Slope of the monthly mean concentration of every 5-degree cell, in µg/L a month."""
    return months.monthly_trends(cell_months(spark, folder))


def hotspot_forecast_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which 5-degree cells will be hotspots in the month after the last, and how well that works for the last."""
    return forecast_hotspots(cell_months(spark, folder), scratch_path(spark, "forecast"))
