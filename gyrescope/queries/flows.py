"""Queries that follow water and data: the drifters' flow network and the fusion of both data sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gyrescope.plans import drift, fusion
from gyrescope.queries.exchange import readings_csv_ingest
from gyrescope.queries.readings import dedupe_readings
from gyrescope.session import scratch_path
from gyrescope.sources.tables import sensors


def source_fusion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily ocean conditions per 1-degree cell from sensor readings and CSV files together."""
    feed = readings_csv_ingest(spark, folder)
    return fusion.fuse_sources(dedupe_readings(spark, folder), feed, scratch_path(spark, "fusion"))


def drift_network_job(spark: SparkSession, folder: str) -> DataFrame:
    """Where drifting material goes and ends up, by the tracks of drifters."""
    return drift.drift_network(dedupe_readings(spark, folder), sensors(spark, folder), scratch_path(spark, "drift"))
