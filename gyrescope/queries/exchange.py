"""Queries that move data in and out: CSV drops, CSV export and the per-run JSON documents.

Every job writes to a fresh folder below the session's checkpoint root and
returns what it stored, read back with a declared schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gyrescope.plans.network import RiskNetwork
from gyrescope.queries.network import risk_network_nodes
from gyrescope.session import scratch_path
from gyrescope.sources import documents, feed
from gyrescope.sources.tables import feed_lines, model_runs, readings, scored_points


def parse_date(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and parsed observation date of every data line of every delivery."""
    return feed.raw_dates(feed_lines(spark, folder))


def readings_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings parsed from the latest delivery of each CSV file; bad lines quarantined."""
    return feed.ingest_feed(feed_lines(spark, folder), scratch_path(spark, "csv-ingest"))


def readings_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The readings table written as CSV files with a header, then read back with its schema."""
    path = scratch_path(spark, "readings-csv")
    feed.write_readings_csv(readings(spark, folder), path)
    return feed.read_readings_csv(spark, path)


def predictions_document(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document of metrics and scored points per model run."""
    path = scratch_path(spark, "predictions")
    return documents.write_prediction_documents(model_runs(spark, folder), scored_points(spark, folder), path)


def predictions_document_read(spark: SparkSession, folder: str) -> DataFrame:
    """Scored points read back from freshly written prediction documents."""
    path = scratch_path(spark, "predictions")
    documents.write_prediction_documents(model_runs(spark, folder), scored_points(spark, folder), path)
    points, _metrics = documents.read_prediction_documents(spark, path)
    return points


def _graph_docs(spark: SparkSession, folder: str) -> tuple[RiskNetwork, DataFrame]:
    net = RiskNetwork(scored_points(spark, folder), communities="louvain")
    docs = documents.graph_documents(net.summary, risk_network_nodes(net), net.enriched_edges)
    return net, docs


def _members(df: DataFrame) -> StructType:
    """Schema of a document member: the table's columns without run_id."""
    return StructType([f for f in df.schema.fields if f.name != "run_id"])


def graph_document(spark: SparkSession, folder: str) -> DataFrame:
    """One JSON document of network summary, nodes and edges per run."""
    _net, docs = _graph_docs(spark, folder)
    return documents.write_graph_documents(docs, scratch_path(spark, "graphs"))


def graph_document_read(spark: SparkSession, folder: str) -> DataFrame:
    """Node rows read back from freshly written graph documents."""
    net, docs = _graph_docs(spark, folder)
    path = scratch_path(spark, "graphs")
    documents.write_graph_documents(docs, path)
    nodes, _summary, _edges = documents.read_graph_documents(
        spark, path, _members(net.summary), _members(risk_network_nodes(net)), _members(net.enriched_edges)
    )
    return nodes.select(
        "run_id", "node_id", "lat", "lon", "avg_concentration", "hotspot_ratio", "point_count", "risk_tier"
    )
