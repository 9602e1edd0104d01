"""JSON documents exchanged between the jobs: one document per model run.

A prediction document holds a run's metrics and scored points; a graph
document holds a run's network summary, nodes and edges. Files are JSON lines
of ``{"run_id": ..., "document": {...}}``, written with dynamic partition
overwrite on run_id so a run's new document replaces its earlier one, and
read back with declared schemas. Documents are assembled per run by Spark's
grouped ``collect_list``: one run's points or nodes form one document, which
is the exchange format itself; the scored points of a run are the dashboard's
sample, not the whole readings table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Member names of a point object and the scored_points columns they carry.
POINT_MEMBERS = [
    ("Latitude", "lat", T.DoubleType()),
    ("Longitude", "lon", T.DoubleType()),
    ("Sea_Surface_Temperature", "sst", T.DoubleType()),
    ("Salinity", "salinity", T.DoubleType()),
    ("Wind_Speed", "wind_speed", T.DoubleType()),
    ("Ocean_Current_Velocity", "current_velocity", T.DoubleType()),
    ("Microplastic_Concentration", "concentration", T.DoubleType()),
    ("cluster", "cluster", T.IntegerType()),
    ("prediction", "prediction", T.DoubleType()),
    ("Hotspot", "hotspot", T.IntegerType()),
]

METRICS = T.StructType(
    [
        T.StructField("silhouette_score", T.DoubleType()),
        T.StructField("rf_accuracy", T.DoubleType()),
        T.StructField("hotspot_threshold", T.DoubleType()),
        T.StructField("feature_importances", T.MapType(T.StringType(), T.DoubleType())),
    ]
)

PREDICTION_FILE = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField(
            "document",
            T.StructType(
                [
                    T.StructField("metrics", METRICS),
                    T.StructField(
                        "points",
                        T.ArrayType(T.StructType([T.StructField(m, t) for m, _, t in POINT_MEMBERS])),
                    ),
                ]
            ),
        ),
    ]
)

RAW_FILE = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("document", T.StringType())])


def _write_lines(docs: DataFrame, path: str) -> None:
    """Write (run_id, document JSON text) as JSON lines, one partition folder per run."""
    line = F.concat(F.lit('{"run_id":'), F.col("run_id").cast("string"), F.lit(',"document":'), F.col("document"), F.lit("}"))
    (
        docs.select(line.alias("value"), F.col("run_id").alias("run"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run")
        .text(path)
    )


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """(run_id, document) with the document as its JSON text."""
    return spark.read.schema(RAW_FILE).json(path).select("run_id", "document")


# ---------------------------------------------------------------- predictions


def prediction_documents(runs: DataFrame, points: DataFrame) -> DataFrame:
    """(run_id, document): one JSON text per run of ``runs``; runs without points get an empty array."""
    point = F.struct(*[F.col(c).alias(m) for m, c, _ in POINT_MEMBERS])
    per_run = points.groupBy("run_id").agg(F.to_json(F.collect_list(point)).alias("points"))
    joined = runs.select("run_id", "metrics_json").join(per_run, on="run_id", how="left")
    doc = F.concat(
        F.lit('{"metrics":'),
        F.coalesce(F.col("metrics_json"), F.lit("{}")),
        F.lit(',"points":'),
        F.coalesce(F.col("points"), F.lit("[]")),
        F.lit("}"),
    )
    return joined.select("run_id", doc.alias("document"))


def write_prediction_documents(runs: DataFrame, points: DataFrame, path: str) -> DataFrame:
    """Write every run's document below ``path`` and return (run_id, document, point_count) as stored."""
    _write_lines(prediction_documents(runs, points), path)
    raw = read_raw(runs.sparkSession, path)
    count = F.coalesce(F.json_array_length(F.get_json_object("document", "$.points")), F.lit(0))
    return raw.select("run_id", "document", count.cast("long").alias("point_count"))


def read_prediction_documents(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(points, metrics) read back from prediction documents with the declared schema."""
    docs = spark.read.schema(PREDICTION_FILE).json(path).select("run_id", "document")
    points = docs.select("run_id", F.explode("document.points").alias("p")).select(
        "run_id", *[F.col(f"p.{m}").alias(c) for m, c, _ in POINT_MEMBERS]
    )
    metrics = docs.select("run_id", "document.metrics.*")
    return points, metrics


# ---------------------------------------------------------------- graphs


def graph_documents(summary: DataFrame, nodes: DataFrame, edges: DataFrame, *, group: str = "run_id") -> DataFrame:
    """(run_id, document, node_count, edge_count): summary, nodes and edges of each run as one JSON text."""

    def listed(df: DataFrame, name: str) -> DataFrame:
        body = F.struct(*[F.col(c) for c in df.columns if c != group])
        return df.groupBy(group).agg(
            F.to_json(F.collect_list(body)).alias(name), F.count(F.lit(1)).alias(f"{name}_n")
        )

    head = summary.select(group, F.to_json(F.struct(*[c for c in summary.columns if c != group])).alias("summary"))
    joined = head.join(listed(nodes, "nodes"), on=group, how="left").join(listed(edges, "edges"), on=group, how="left")
    doc = F.concat(
        F.lit('{"summary":'),
        F.col("summary"),
        F.lit(',"nodes":'),
        F.coalesce("nodes", F.lit("[]")),
        F.lit(',"edges":'),
        F.coalesce("edges", F.lit("[]")),
        F.lit("}"),
    )
    return joined.select(
        F.col(group).alias("run_id"),
        doc.alias("document"),
        F.coalesce("nodes_n", F.lit(0)).cast("long").alias("node_count"),
        F.coalesce("edges_n", F.lit(0)).cast("long").alias("edge_count"),
    )


def write_graph_documents(docs: DataFrame, path: str) -> DataFrame:
    """Write graph documents below ``path``; return (run_id, document, node_count, edge_count) as stored."""
    _write_lines(docs.select("run_id", "document"), path)
    raw = read_raw(docs.sparkSession, path)

    def count(member: str):
        return F.coalesce(F.json_array_length(F.get_json_object("document", f"$.{member}")), F.lit(0)).cast("long")

    return raw.select("run_id", "document", count("nodes").alias("node_count"), count("edges").alias("edge_count"))


def read_graph_documents(
    spark: SparkSession, path: str, summary: T.StructType, node: T.StructType, edge: T.StructType
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(nodes, summary, edges) read back from graph documents with the given member schemas."""
    schema = T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField(
                "document",
                T.StructType(
                    [
                        T.StructField("summary", summary),
                        T.StructField("nodes", T.ArrayType(node)),
                        T.StructField("edges", T.ArrayType(edge)),
                    ]
                ),
            ),
        ]
    )
    docs = spark.read.schema(schema).json(path)
    nodes = docs.select("run_id", F.explode("document.nodes").alias("n")).select("run_id", "n.*")
    edges = docs.select("run_id", F.explode("document.edges").alias("e")).select("run_id", "e.*")
    head = docs.select("run_id", "document.summary.*")
    return nodes, head, edges
