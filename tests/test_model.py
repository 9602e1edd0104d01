"""The model layers on the smallest readings table, checked against direct computations."""

from __future__ import annotations

import os
from datetime import datetime
from urllib.parse import unquote, urlparse

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from gyrescope.plans.model import FEATURES, STACKED_NAMES, HotspotModel, cluster_sums, model_table, silhouette, silhouette_parts
from gyrescope.session import smaller_tasks
from gyrescope.sources.tables import READINGS, readings


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    return HotspotModel(model_table(readings(spark, f"{data_dir}/sf0.001")))


@pytest.fixture(scope="module")
def arrays(fitted):
    from pyspark.ml.functions import vector_to_array
    from pyspark.sql import functions as F

    rows = (
        fitted.clustered.select(
            "reading_id",
            vector_to_array("features").alias("f"),
            vector_to_array("scaled").alias("s"),
            "cluster",
            F.col("hotspot").cast("int").alias("hotspot"),
        )
        .collect()
    )
    f = np.array([r["f"] for r in rows])
    s = np.array([r["s"] for r in rows])
    c = np.array([r["cluster"] for r in rows])
    y = np.array([r["hotspot"] for r in rows])
    return f, s, c, y


def test_one_row_per_reading_and_finite_features(spark, data_dir, fitted, arrays):
    f, _, _, _ = arrays
    assert len(f) == readings(spark, f"{data_dir}/sf0.001").count()
    assert f.shape[1] == len(FEATURES) == 10
    assert np.isfinite(f).all()


def test_standardised_features(arrays):
    f, s, _, _ = arrays
    mean = f.mean(axis=0)
    sd = f.std(axis=0, ddof=1)
    want = np.where(sd > 0, (f - mean) / np.where(sd > 0, sd, 1), 0.0)
    assert np.allclose(s, want, atol=1e-9)


def test_clusters_cover_all_ids_and_fit_well(arrays):
    _, s, c, _ = arrays
    assert set(c.tolist()) == set(range(5))
    centres = np.array([s[c == k].mean(axis=0) for k in range(5)])
    dist = ((s[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assert (dist.argmin(axis=1) == c).mean() >= 0.99
    within = sum(((s[c == k] - centres[k]) ** 2).sum() for k in range(5))
    total = ((s - s.mean(axis=0)) ** 2).sum()
    assert within < 0.85 * total


def test_silhouette_matches_pairwise_formula(fitted, arrays):
    _, s, c, _ = arrays
    sq = (s**2).sum(axis=1)
    d = sq[:, None] + sq[None, :] - 2 * s @ s.T
    d = np.maximum(d, 0.0)
    scores = []
    for i in range(len(s)):
        own = c == c[i]
        if own.sum() <= 1:
            scores.append(0.0)
            continue
        a = d[i, own].mean()
        b = min(d[i, c == k].mean() for k in set(c.tolist()) if k != c[i])
        scores.append((b - a) / max(a, b))
    row = fitted.silhouette().first()
    assert row["rows"] == len(s)
    assert row["silhouette"] == pytest.approx(float(np.mean(scores)), abs=1e-6)


def test_forest_quality_and_importances(fitted, arrays):
    _, _, _, y = arrays
    pred = np.array([r["prediction"] for r in fitted.predicted.select("prediction").collect()])
    acc = fitted.accuracy()
    majority = max(y.mean(), 1 - y.mean())
    assert acc > majority
    assert 0.5 * y.sum() <= (pred == 1.0).sum() <= 1.5 * y.sum()
    imp = {r["feature"]: (r["importance"], r["rank"]) for r in fitted.importances().collect()}
    assert list(imp) == STACKED_NAMES or set(imp) == set(STACKED_NAMES)
    assert sum(v for v, _ in imp.values()) == pytest.approx(1.0, abs=1e-9)
    assert sorted(r for _, r in imp.values()) == list(range(1, 12))


def test_feature_order(spark):
    """Each feature has a value of its own, so a changed order shows."""
    row = (1, 1, datetime(2023, 7, 5), 10.0, 20.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0, datetime(2023, 7, 6))
    model = HotspotModel(model_table(spark.createDataFrame([row], READINGS)))
    assert model.features.first()["features"].toArray().tolist() == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 7.0, 4.0]


def test_features_take_their_full_size_on_disk(spark):
    """Made-up readings that are all alike: tasks are cut by bytes, so well-compressed rows would pile up in one."""
    names = [f for f in READINGS.fieldNames() if f not in ("reading_id", "obs_ts", "ingest_ts")]
    now = F.timestamp_seconds(F.lit(1_700_000_000))
    rows = spark.range(20_000).select(F.lit(1).alias("reading_id"), now.alias("obs_ts"), now.alias("ingest_ts"), *[F.lit(1.0).alias(n) for n in names])
    files = model_table(rows).inputFiles()
    assert sum(os.path.getsize(unquote(urlparse(f).path)) for f in files) > 20_000 * 14 * 8


def test_one_pass_scores_several_groupings(spark):
    """Both vectors of the far cluster are equal; in ``same`` each of them is alone in its cluster and scores 0."""
    rows = [(Vectors.dense(0.0, 0.0), 0, 0), (Vectors.dense(0.0, 2.0), 0, 0), (Vectors.dense(9.0, 1.0), 1, 1), (Vectors.dense(9.0, 1.0), 1, 2)]
    df = spark.createDataFrame(rows, ["scaled", "two", "same"])
    found = {r["grouping"]: r["total"] for r in silhouette_parts(df, cluster_sums(df, ["two", "same"])).groupBy("grouping").agg(F.sum("total").alias("total")).collect()}
    near = (82 - 2) / 82
    assert found == {"two": pytest.approx(2 * near + 2), "same": pytest.approx(2 * near)}
    for name, total in found.items():
        assert tuple(silhouette(df, cluster=name).first()) == (pytest.approx(total / 4), 4)


def test_smaller_tasks_never_raise_the_limit(spark):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    with smaller_tasks(spark, 1 << 16):
        assert spark.conf.get(name) == str(1 << 16)
        with smaller_tasks(spark):
            assert spark.conf.get(name) == str(1 << 16)
    assert spark.conf.get(name) == before


def test_forest_keeps_the_node_of_each_row(fitted):
    plain = RandomForestClassifier(featuresCol="rf_features", labelCol="hotspot", numTrees=30, maxDepth=10, seed=42).fit(fitted.stacked)
    trees = [model.toDebugString.split("\n", 1)[1] for model in (fitted.forest, plain)]
    assert fitted.forest.getCacheNodeIds() and not plain.getCacheNodeIds()
    assert trees[0] == trees[1]
