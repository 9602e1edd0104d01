"""Risk ranking, tiers and bridge cells on generated node tables, against direct computations."""

from __future__ import annotations

import numpy as np
import pytest

from gyrescope.operators.risk import bridge_nodes, rank_by_risk, risk_tiers, spread_risk

NODE_SCHEMA = (
    "run_id long, vkey long, node_id string, lat double, lon double, avg_concentration double, "
    "pagerank double, betweenness double, degree_centrality double"
)


def _nodes(spark, sizes, seed=3):
    rng = np.random.default_rng(seed)
    rows = []
    for run, n in sizes.items():
        for i in range(n):
            lat, lon = float(i // 40 * 5), float(i % 40 * 5)
            rows.append(
                (run, i, f"{lat:.1f}_{lon:.1f}", lat, lon, float(round(rng.gamma(2, 15), 2)),
                 float(rng.random() / n), float(round(rng.random() * (i % 3), 6)), float(rng.random()))
            )
    return spark.createDataFrame(rows, NODE_SCHEMA), rows


def test_tier_sizes(spark):
    sizes = {1: 1, 2: 2, 3: 21, 4: 729}
    df, _ = _nodes(spark, sizes)
    scored = df.withColumn("spread_risk_score", spread_risk())
    tiers = risk_tiers(rank_by_risk(scored)).groupBy("run_id", "risk_tier").count().collect()
    got = {(r["run_id"], r["risk_tier"]): r["count"] for r in tiers}
    want = {1: (1, 0, 0, 0), 2: (1, 0, 0, 1), 3: (3, 4, 5, 9), 4: (110, 145, 182, 292)}
    for run, counts in want.items():
        for name, c in zip(["Critical", "High", "Moderate", "Low"], counts):
            assert got.get((run, name), 0) == c


def test_rank_follows_score_then_centre(spark):
    df, rows = _nodes(spark, {1: 60})
    ranked = rank_by_risk(df.withColumn("spread_risk_score", spread_risk())).collect()
    score = {
        r[1]: 0.4 * r[5] / 100 + 0.3 * r[6] * 10 + 0.2 * r[7] + 0.1 * r[8]
        for r in rows
    }
    order = sorted(rows, key=lambda r: (-score[r[1]], r[3], r[4]))
    got = {r["vkey"]: r["risk_rank"] for r in ranked}
    assert [got[r[1]] for r in order] == list(range(1, 61))
    for r in ranked:
        assert r["spread_risk_score"] == pytest.approx(score[r["vkey"]], rel=1e-12)


def test_bridge_nodes_use_linear_percentiles(spark):
    df, rows = _nodes(spark, {1: 50, 2: 7})
    got = {(r["run_id"], r["vkey"]) for r in bridge_nodes(df).collect()}
    want = set()
    for run in (1, 2):
        mine = [r for r in rows if r[0] == run]
        p80 = np.percentile([r[7] for r in mine], 80)
        med = np.percentile([r[5] for r in mine], 50)
        want |= {(run, r[1]) for r in mine if r[7] > p80 and r[5] > med}
    assert got == want
