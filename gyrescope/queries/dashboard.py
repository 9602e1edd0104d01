"""Dashboard queries over model runs and scored points: KPIs, maps, clusters and report tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gyrescope.functions import json_number
from gyrescope.sources.tables import model_runs, scored_points

G = "run_id"

# Dashboard names of the five cluster ids; any other id is "Unknown".
CLUSTER_NAMES = {0: "North Pacific", 1: "North Atlantic", 2: "South Pacific", 3: "South Atlantic", 4: "Indian Ocean"}

# Map marker colour of each cluster id; any other id is white.
CLUSTER_COLORS = {0: "#3498db", 1: "#e74c3c", 2: "#2ecc71", 3: "#f1c40f", 4: "#9b59b6"}

METRIC_KEYS = ["silhouette_score", "rf_accuracy", "hotspot_threshold"]


def _lookup(mapping: dict, key: Column, default: str) -> Column:
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(m, key), F.lit(default))


# ---------------------------------------------------------------- points


def hotspot_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: points whose true label is a hotspot, and all points."""
    return scored_points(spark, folder).groupBy(G).agg(
        F.count_if(F.col("hotspot") == 1).cast("long").alias("hotspot_count"),
        F.count(F.lit(1)).cast("long").alias("points"),
    )


HOTSPOT_COUNT_SQL = """
    SELECT run_id, count(*) FILTER (WHERE hotspot = 1) AS hotspot_count, count(*) AS points
    FROM scored_points GROUP BY run_id"""


def training_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: share of points whose prediction equals the true label."""
    agg = scored_points(spark, folder).groupBy(G).agg(
        F.count(F.lit(1)).cast("long").alias("points"),
        F.count_if(F.col("prediction") == F.col("hotspot").cast("double")).cast("long").alias("correct"),
    )
    return agg.withColumn("accuracy", F.col("correct") / F.col("points"))


TRAINING_ACCURACY_SQL = """
    SELECT run_id, count(*) AS points, count(*) FILTER (WHERE prediction = hotspot) AS correct,
           count(*) FILTER (WHERE prediction = hotspot) / count(*) AS accuracy
    FROM scored_points GROUP BY run_id"""


def name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Each point's cluster with its fixed ocean-basin label."""
    p = scored_points(spark, folder)
    return p.select("point_id", G, "cluster", _lookup(CLUSTER_NAMES, F.col("cluster"), "Unknown").alias("cluster_name"))


_CLUSTER_NAME_SQL = (
    "CASE cluster WHEN 0 THEN 'North Pacific' WHEN 1 THEN 'North Atlantic' WHEN 2 THEN 'South Pacific' "
    "WHEN 3 THEN 'South Atlantic' WHEN 4 THEN 'Indian Ocean' ELSE 'Unknown' END"
)

NAME_CLUSTERS_SQL = f"SELECT point_id, run_id, cluster, {_CLUSTER_NAME_SQL} AS cluster_name FROM scored_points"


def cluster_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and cluster name: points, hotspots (true label) and mean concentration."""
    return cluster_distribution_of(scored_points(spark, folder))


def cluster_distribution_of(points: DataFrame) -> DataFrame:
    p = points.withColumn("cluster_name", _lookup(CLUSTER_NAMES, F.col("cluster"), "Unknown"))
    return p.groupBy(G, "cluster_name").agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.sum("hotspot").cast("long").alias("hotspots"),
        F.avg("concentration").alias("avg_conc"),
    )


CLUSTER_DISTRIBUTION_SQL = f"""
    SELECT run_id, {_CLUSTER_NAME_SQL} AS cluster_name, count(*) AS total,
           sum(hotspot)::BIGINT AS hotspots, avg(concentration) AS avg_conc
    FROM scored_points GROUP BY 1, 2"""


def map_points(spark: SparkSession, folder: str) -> DataFrame:
    """Marker colour by cluster and size by true label for every point."""
    p = scored_points(spark, folder)
    return p.select(
        "point_id",
        G,
        "lat",
        "lon",
        _lookup(CLUSTER_COLORS, F.col("cluster"), "#ffffff").alias("color"),
        F.when(F.col("hotspot") == 1, F.lit(150000)).otherwise(F.lit(15000)).cast("int").alias("size"),
    )


MAP_POINTS_SQL = """
    SELECT point_id, run_id, lat, lon,
           CASE cluster WHEN 0 THEN '#3498db' WHEN 1 THEN '#e74c3c' WHEN 2 THEN '#2ecc71'
                        WHEN 3 THEN '#f1c40f' WHEN 4 THEN '#9b59b6' ELSE '#ffffff' END AS color,
           (CASE WHEN hotspot = 1 THEN 150000 ELSE 15000 END)::INTEGER AS size
    FROM scored_points"""


def sample_points(spark: SparkSession, folder: str, fraction: float = 0.1, cap: int = 2000, seed: int = 42) -> DataFrame:
    """Repeatable per-run sample: each point kept by a seeded hash of point_id, at most ``cap`` per run."""
    from gyrescope.operators.sampling import sample_per_group

    return sample_per_group(scored_points(spark, folder), key="point_id", group=G, fraction=fraction, cap=cap, seed=seed)


# ---------------------------------------------------------------- runs


def run_metrics(runs: DataFrame) -> DataFrame:
    """(run_id, silhouette_score, rf_accuracy, hotspot_threshold) parsed from metrics_json, NULL when absent."""
    return runs.select(G, *[json_number("metrics_json", k).alias(k) for k in METRIC_KEYS])


def model_kpis_of(runs: DataFrame, points: DataFrame) -> DataFrame:
    m = run_metrics(runs)
    hot = points.groupBy(G).agg(F.count_if(F.col("hotspot") == 1).cast("long").alias("hotspot_count"))
    return m.join(hot, on=G, how="left").select(
        G,
        (F.round(F.coalesce("rf_accuracy", F.lit(0.0)) * 100, 2) + F.lit(0.0)).alias("accuracy_pct"),
        (F.round(F.coalesce("silhouette_score", F.lit(0.0)), 3) + F.lit(0.0)).alias("silhouette"),
        F.coalesce("hotspot_count", F.lit(0).cast("long")).alias("hotspot_count"),
        (F.round(F.coalesce("hotspot_threshold", F.lit(0.0)), 1) + F.lit(0.0)).alias("threshold"),
    )


def model_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: accuracy in percent, silhouette, hotspot count and threshold."""
    return model_kpis_of(model_runs(spark, folder), scored_points(spark, folder))


def importance_ranking_of(runs: DataFrame) -> DataFrame:
    raw = F.get_json_object("metrics_json", "$.feature_importances")
    parsed = runs.select(
        G, F.from_json(raw, T.MapType(T.StringType(), T.DoubleType()), {"mode": "PERMISSIVE"}).alias("m")
    ).where(F.col("m").isNotNull())
    rows = parsed.select(G, F.posexplode("m").alias("pos", "feature", "importance"))
    w = Window.partitionBy(G).orderBy(F.col("importance").desc_nulls_last(), F.col("pos"))
    return rows.select(G, "feature", "importance", F.row_number().over(w).alias("rank"))


def importance_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Each run's feature importances as ranked rows, ties in the order written."""
    return importance_ranking_of(model_runs(spark, folder))


def run_changes(runs: DataFrame) -> DataFrame:
    """What changed from each succeeded run to the next, in order of start: this run's value minus the previous one's.

    A change is NULL where either run lacks the number. ``rank_changes`` maps each
    feature that both runs list to the change of its importance rank; negative means it gained importance.
    """
    done = runs.where("status = 'succeeded'").select(G, "started_at", "metrics_json")
    ranks = importance_ranking_of(done).groupBy(G).agg(F.map_from_entries(F.collect_list(F.struct("feature", "rank"))).alias("ranks"))
    values = done.join(ranks, G, "left").select(G, "started_at", "ranks", *[json_number("metrics_json", k).alias(k) for k in METRIC_KEYS])
    turn = Window.orderBy("started_at", G)
    pairs = values.select("*", F.lag(F.struct(G, "ranks", *METRIC_KEYS)).over(turn).alias("old")).where("old IS NOT NULL")
    both = F.map_filter("ranks", lambda name, _: F.map_contains_key("old.ranks", name))
    change = F.transform_values(both, lambda name, rank: rank - F.element_at("old.ranks", name))
    return pairs.select(
        G,
        F.col("old.run_id").alias("previous_run_id"),
        (F.col("hotspot_threshold") - F.col("old.hotspot_threshold")).alias("threshold_change"),
        (F.col("rf_accuracy") - F.col("old.rf_accuracy")).alias("accuracy_change"),
        (F.col("silhouette_score") - F.col("old.silhouette_score")).alias("silhouette_change"),
        F.coalesce(change, F.create_map().cast("map<string,int>")).alias("rank_changes"),
    )


def run_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Changes in threshold, accuracy, silhouette and feature ranks between consecutive succeeded runs."""
    return run_changes(model_runs(spark, folder))


def dashboard_refresh_job(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute every run's KPI row and store the dashboard's report tables."""
    from gyrescope.plans.dashboard import refresh_dashboard
    from gyrescope.session import scratch_path

    return refresh_dashboard(model_runs(spark, folder), scored_points(spark, folder), scratch_path(spark, "dashboard"))
