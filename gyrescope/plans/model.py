"""The hotspot model: labelled, clustered and classified readings plus a quality record.

Two layers, fitted with Spark MLlib: KMeans on the ten standardised features, then a random
forest on the ten unscaled features plus the cluster id as an ordinary number. The features are
derived once and stored as one narrow table; everything else is worked out from it. A fitted model
is an MLlib ``PipelineModel`` that can be saved, loaded and applied to the features of other readings.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gyrescope.operators.cleaning import fill_nulls
from gyrescope.operators.features import feature_grid, rolling_mean, seasonal_index
from gyrescope.operators.threshold import exact_quantile, hotspot_flag
from gyrescope.session import smaller_tasks, stored

# Model features in their fixed order: column name and the name used in reports.
FEATURES = [
    ("sst", "Sea_Surface_Temperature"),
    ("salinity", "Salinity"),
    ("wind_speed", "Wind_Speed"),
    ("current_velocity", "Ocean_Current_Velocity"),
    ("chlorophyll", "Chlorophyll_Concentration"),
    ("wave_height", "Wave_Height"),
    ("coast_km", "Distance_from_Coastline"),
    ("river_km", "Distance_from_River_Mouth"),
    ("seasonal_index", "Seasonal_Index"),
    ("rolling_current", "Rolling_30D_Current"),
]
STACKED_NAMES = [name for _, name in FEATURES] + ["cluster"]


KEPT = ["reading_id", "ingest_ts", "lat", "lon", "concentration"]


def model_table(readings: DataFrame) -> DataFrame:
    """One row per reading with the ten features, stored: numeric NULL and NaN are 0, copies stay.

    The rolling mean of a reading covers all of ``readings``, so features of new
    readings are derived together with the earlier ones.
    """
    own = [c for c, _ in FEATURES if c not in ("seasonal_index", "rolling_current")]
    filled = fill_nulls(readings.select(*KEPT, "obs_ts", *own))
    derived = rolling_mean(seasonal_index(feature_grid(filled)), "current_velocity")
    rolling = F.coalesce("rolling_current", F.lit(0.0)).alias("rolling_current")
    return stored(derived.select(*KEPT, *own, "seasonal_index", rolling), "model-features", full_size=True)


@dataclass
class HotspotModel:
    """Fits both layers on the rows of ``table``, see :func:`model_table`.

    ``threshold`` is the concentration above which a reading is a hotspot, by default the
    ``quantile`` of the rows given. Without any rows nothing is fitted, and clusters and predictions are null.
    """

    table: DataFrame
    threshold: float | None = None
    k: int = 5
    seed: int = 42
    num_trees: int = 30
    max_depth: int = 10
    quantile: float = 0.75

    def __post_init__(self) -> None:
        if self.threshold is None:
            self.threshold = exact_quantile(self.table, "concentration", self.quantile)[0]
        self.empty = self.table.isEmpty()

    def labelled(self, table: DataFrame) -> DataFrame:
        """``table`` with the label ``hotspot`` by this model's threshold."""
        return table.withColumn("hotspot", hotspot_flag("concentration", self.threshold))

    @cached_property
    def assembler(self) -> VectorAssembler:
        return VectorAssembler(inputCols=[c for c, _ in FEATURES], outputCol="features")

    @cached_property
    def features(self) -> DataFrame:
        """The labelled rows with the assembled ``features`` vector."""
        return self.assembler.transform(self.labelled(self.table))

    @cached_property
    def scaler(self) -> StandardScalerModel:
        return StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True).fit(self.features)

    @cached_property
    def scaled(self) -> DataFrame:
        return self.scaler.transform(self.features)

    @cached_property
    def kmeans(self) -> KMeansModel:
        return fit_clusters(self.scaled, self.k, self.seed)

    @cached_property
    def clustered(self) -> DataFrame:
        return self.kmeans.transform(self.scaled)

    @cached_property
    def stacker(self) -> VectorAssembler:
        return VectorAssembler(inputCols=["features", "cluster"], outputCol="rf_features")

    @cached_property
    def stacked(self) -> DataFrame:
        return self.stacker.transform(self.clustered)

    @cached_property
    def forest(self) -> RandomForestClassificationModel:
        # With the node of each row kept for every tree, a level doesn't send all rows down from the roots again.
        rf = RandomForestClassifier(
            featuresCol="rf_features",
            labelCol="hotspot",
            predictionCol="prediction",
            numTrees=self.num_trees,
            maxDepth=self.max_depth,
            seed=self.seed,
            cacheNodeIds=True,
            checkpointInterval=-1,
        )
        with smaller_tasks(self.table.sparkSession):
            return rf.fit(self.stacked)

    @cached_property
    def fitted(self) -> PipelineModel:
        """Every fitted step in one model, from the columns of :func:`model_table` to ``cluster`` and ``prediction``."""
        return PipelineModel([self.assembler, self.scaler, self.kmeans, self.stacker, self.forest])

    def score(self, table: DataFrame) -> DataFrame:
        """``table`` labelled by this model's threshold, with ``cluster`` and ``prediction``."""
        return score_with(None if self.empty else self.fitted, self.labelled(table))

    @cached_property
    def predicted(self) -> DataFrame:
        """The training rows, scored."""
        return self.score(self.table)

    # -- reports ---------------------------------------------------------------

    def silhouette(self) -> DataFrame:
        return silhouette(self.clustered, features="scaled", cluster="cluster")

    def accuracy(self, scored: DataFrame | None = None) -> float | None:
        """Share of rows predicted right, of the training rows unless others are given; None without rows."""
        return accuracy(self.predicted if scored is None else scored)

    def importances(self) -> DataFrame:
        values = self.forest.featureImportances.toArray().tolist()
        spark = self.table.sparkSession
        rows = [(name, float(v), i) for i, (name, v) in enumerate(zip(STACKED_NAMES, values))]
        df = spark.createDataFrame(rows, "feature string, importance double, position int")
        w = Window.orderBy(F.col("importance").desc(), F.col("position"))
        return df.select("feature", "importance", F.row_number().over(w).alias("rank"))

    def metrics(self, scored: DataFrame | None = None) -> DataFrame:
        """One row: silhouette, accuracy on ``scored`` (the training rows), threshold and the importance map.

        Without training rows every value is null.
        """
        row = (None, None, None, None)
        if not self.empty:
            values = self.forest.featureImportances.toArray().tolist()
            row = (self.silhouette().first()["silhouette"], self.accuracy(scored), self.threshold, dict(zip(STACKED_NAMES, values)))
        schema = "silhouette_score double, rf_accuracy double, hotspot_threshold double, feature_importances map<string,double>"
        return self.table.sparkSession.createDataFrame([row], schema)

    def scored_rows(self) -> DataFrame:
        measures = ["sst", "salinity", "wind_speed", "current_velocity"]
        return self.predicted.select("reading_id", "lat", "lon", *measures, "concentration", "cluster", "prediction", "hotspot")


def fit_clusters(scaled: DataFrame, k: int, seed: int, out: str = "cluster") -> KMeansModel:
    """KMeans with squared Euclidean distance on the ``scaled`` vectors."""
    with smaller_tasks(scaled.sparkSession):
        return KMeans(k=k, seed=seed, maxIter=40, featuresCol="scaled", predictionCol=out).fit(scaled)


def score_with(model: PipelineModel | None, table: DataFrame) -> DataFrame:
    """``table`` with the model's ``cluster`` and ``prediction``, both null without a model."""
    if model is None:
        return table.withColumns({"cluster": F.lit(None).cast("int"), "prediction": F.lit(None).cast("double")})
    return model.transform(table).select(*table.columns, "cluster", "prediction")


def accuracy(scored: DataFrame) -> float | None:
    """Share of rows whose ``prediction`` is their ``hotspot`` label; None without rows."""
    return scored.agg(F.avg((F.col("prediction") == F.col("hotspot")).cast("double"))).first()[0]


def silhouette(df: DataFrame, *, features: str = "scaled", cluster: str = "cluster") -> DataFrame:
    """Mean silhouette with squared Euclidean distance; one row (silhouette, rows)."""
    parts = silhouette_parts(df, cluster_sums(df, [cluster], features), features)
    return parts.agg((F.sum("total") / F.sum("rows")).alias("silhouette"), F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"))


def cluster_sums(df: DataFrame, clusters: list[str], features: str = "scaled") -> DataFrame:
    """Per column of ``clusters`` and cluster: rows ``n``, sum of squared lengths ``square`` and of the vectors ``sums``."""
    values = vector_to_array(features)
    square = F.aggregate(values, F.lit(0.0), lambda total, v: total + v * v)
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("grouping"), F.col(c).alias("cluster")) for c in clusters])).alias("of")
    rows = df.select(values.alias("x"), square.alias("square"), each)
    first = df.select(features).first()
    sums = F.array(*[F.sum(F.col("x")[i]) for i in range(len(first[0]) if first else 0)]).cast("array<double>").alias("sums")
    return rows.groupBy("of.grouping", "of.cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("square").alias("square"), sums)


def silhouette_parts(df: DataFrame, sums: DataFrame, features: str = "scaled") -> DataFrame:
    """Silhouettes of all groupings in ``sums``, see :func:`cluster_sums`, added up in parts: grouping, total, rows.

    For row i in cluster A, a is its mean distance to all rows of A (itself
    included) and b the smallest mean distance to another cluster. With squared
    distances the mean distance to a cluster C is
    |x|^2 - 2 x.mu_C + mean_C |y|^2, so every task needs the sums of each
    cluster only, and one pass over the rows does for all groupings.
    """
    found: dict[str, list] = {}
    for row in sums.orderBy("grouping", "cluster").collect():  # a row for each cluster
        found.setdefault(row["grouping"], []).append((row["cluster"], row["n"], row["square"], row["sums"]))
    groupings = {name: [np.array(column) for column in zip(*rows)] for name, rows in found.items()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch["_x"].flatten().to_numpy().reshape(batch.num_rows, -1)
            square, rows = (x * x).sum(axis=1), np.arange(len(x))
            totals = []
            for name, (ids, n, squares, vectors) in groupings.items():
                distance = square[:, None] - 2 * x @ (vectors / n[:, None]).T + squares / n
                own = np.searchsorted(ids, batch[name].to_numpy())
                a = distance[rows, own]
                distance[rows, own] = np.inf
                b = distance.min(axis=1)
                scored = (n[own] > 1) & (len(ids) > 1) & (np.maximum(a, b) != 0)
                totals.append(float(np.divide(b - a, np.maximum(a, b), out=np.zeros(len(x)), where=scored).sum()))
            yield pa.RecordBatch.from_pydict({"grouping": list(groupings), "total": totals, "rows": [len(x)] * len(totals)})

    return df.select(vector_to_array(features).alias("_x"), *groupings).mapInArrow(score, "grouping string, total double, rows long")
