"""Cells, candidate pairs, nearest neighbours and edges of the proximity graph against plain Python.

The points are generated here: scattered positions on both sides of zero,
exact grid halves, a point at (0, 0), repeated points and far-apart cells.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from gyrescope.queries import network

POINT_SCHEMA = (
    "point_id long, run_id long, lat double, lon double, sst double, salinity double, wind_speed double, "
    "current_velocity double, concentration double, cluster int, prediction double, hotspot int"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = np.random.default_rng(11)
    rows = []
    pid = 0

    def add(run, lat, lon, conc, cluster):
        nonlocal pid
        rows.append((pid, run, lat, lon, 20.0, 35.0, 5.0, 0.5, conc, cluster, float(conc > 30), int(conc > 30)))
        pid += 1

    for run in (1, 2):
        for _ in range(220):
            add(run, float(rng.uniform(-30, 30)), float(rng.uniform(-45, 45)), float(rng.gamma(2, 15)), int(rng.integers(0, 5)))
    for lat, lon in [(0.5, 2.5), (-2.5, 7.5), (12.5, -0.4), (0.0, 0.0), (0.0, 0.0), (60.0, 183.0)]:
        add(1, lat, lon, 10.0, 3)
    for c in (3, 1, 3, 1):
        add(2, 40.0, 40.0, 5.0, c)
    path = str(tmp_path_factory.mktemp("points") / "scored_points.parquet")
    spark.createDataFrame(rows, POINT_SCHEMA).write.parquet(path)
    return str(path).rsplit("/", 1)[0], rows


def _cell(x):
    return float(round(x / 5.0) * 5) + 0.0  # Python's round goes half to even


def _name(lat, lon):
    return f"{lat:.1f}_{lon:.1f}"


def _vertices(rows):
    cells = defaultdict(list)
    for r in rows:
        cells[(r[1], _cell(r[2]), _cell(r[3]))].append(r)
    return cells


def test_snap_to_grid(spark, folder):
    path, rows = folder
    got = {r["point_id"]: (r["cell_lat"], r["cell_lon"]) for r in network.snap_to_grid(spark, path).collect()}
    for r in rows:
        assert got[r[0]] == (_cell(r[2]), _cell(r[3]))
        assert math.copysign(1.0, got[r[0]][0]) == 1.0 or got[r[0]][0] != 0.0


def test_cell_stats_and_mode(spark, folder):
    path, rows = folder
    cells = _vertices(rows)
    stats = {(r["run_id"], r["cell_lat"], r["cell_lon"]): r for r in network.cell_stats(spark, path).collect()}
    modes = {(r["run_id"], r["cell_lat"], r["cell_lon"]): r for r in network.cell_cluster_mode(spark, path).collect()}
    assert set(stats) == set(cells) == set(modes)
    for key, pts in cells.items():
        s = stats[key]
        assert s["point_count"] == len(pts)
        assert s["avg_concentration"] == pytest.approx(sum(p[8] for p in pts) / len(pts))
        assert s["hotspot_ratio"] == pytest.approx(sum(p[11] for p in pts) / len(pts))
        counts = Counter(p[9] for p in pts)
        best = max(counts.values())
        assert modes[key]["cluster_mode"] == min(c for c, n in counts.items() if n == best)
        assert modes[key]["mode_count"] == best


def _pairs(cells):
    out = {}
    keys = list(cells)
    for a in keys:
        for b in keys:
            if a[0] != b[0] or a == b:
                continue
            d = math.hypot(a[1] - b[1], a[2] - b[2])
            if d <= 8.0:
                out[(a[0], _name(a[1], a[2]), _name(b[1], b[2]))] = (d, (b[1], b[2]))
    return out


def test_radius_pairs(spark, folder):
    path, rows = folder
    want = _pairs(_vertices(rows))
    got = {(r["run_id"], r["src"], r["dst"]): r["distance"] for r in network.radius_cell_pairs(spark, path).collect()}
    assert set(got) == set(want)
    for k, d in got.items():
        assert d == pytest.approx(want[k][0], rel=1e-12)


def _nearest(pairs, k=6):
    by_src = defaultdict(list)
    for (run, src, dst), (d, centre) in pairs.items():
        by_src[(run, src)].append((d, centre, dst))
    out = {}
    for (run, src), cands in by_src.items():
        cands.sort()
        for rank, (d, _c, dst) in enumerate(cands[:k], start=1):
            out[(run, src, dst)] = rank
    return out


def test_nearest_neighbours(spark, folder):
    path, rows = folder
    want = _nearest(_pairs(_vertices(rows)))
    got = {(r["run_id"], r["src"], r["dst"]): r["rank"] for r in network.nearest_neighbor_cells(spark, path).collect()}
    assert got == want


def test_proximity_edges(spark, folder):
    path, rows = folder
    cells = _vertices(rows)
    conc = {(k[0], _name(k[1], k[2])): sum(p[8] for p in v) / len(v) for k, v in cells.items()}
    centre = {(k[0], _name(k[1], k[2])): (k[1], k[2]) for k in cells}
    pairs = _pairs(cells)
    want = {}
    for run, src, dst in _nearest(pairs):
        a, b = sorted([src, dst], key=lambda n: centre[(run, n)])
        want[(run, a, b)] = ((conc[(run, a)] + conc[(run, b)]) / 2, pairs[(run, src, dst)][0])
    got = {(r["run_id"], r["source"], r["target"]): (r["weight"], r["distance"]) for r in network.proximity_edges(spark, path).collect()}
    assert set(got) == set(want)
    for k, (w, d) in got.items():
        assert w == pytest.approx(want[k][0], rel=1e-12)
        assert d == pytest.approx(want[k][1], rel=1e-12)
