"""Cleanup sites, time-weighted means and metrics records on small invented tables, against plain Python."""

from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

import pytest
from helpers import assert_same_rows

from gyrescope.functions import json_number
from gyrescope.operators.coverage import greedy_cover
from gyrescope.operators.features import time_weighted_mean
from gyrescope.queries.dashboard import model_kpis_of, run_changes
from gyrescope.sources.tables import MODEL_RUNS


def one_by_one(amounts, edges):
    """Sites chosen strictly one after another."""
    near = {v: {v} for v in amounts}
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    left, total, so_far, sites = dict(amounts), sum(amounts.values()), 0, []
    while any(left.values()):
        gain, site = max((sum(left[v] for v in near[s]), -s) for s in near)
        so_far += gain
        sites.append((-site, len(sites) + 1, gain, so_far / total))
        left |= dict.fromkeys(near[-site], 0)
    return sites


def test_cover_equals_choosing_one_by_one(spark):
    draw = random.Random(8)
    vertices, edges, want = [], [], []
    for run in range(4):
        amounts = {v: draw.choice([0, 0, 1, 2, 3]) if run else 0 for v in range(40)}
        own = {(a, b) for a in range(40) for b in (a + 1, a + 7, a + 8) if b < 39 and draw.random() < 0.7}
        vertices += [(run, v, n) for v, n in amounts.items()]
        edges += [(run, a, b) for a, b in own]
        want += [(run, *site) for site in one_by_one(amounts, own)]
    found = greedy_cover(spark.createDataFrame(vertices, "run_id long, vkey long, hotspots long"), spark.createDataFrame(edges, "run_id long, src_key long, dst_key long"))
    assert_same_rows(found.collect(), want)


def test_time_weighted_mean_of_four_readings(spark):
    noon = [datetime(2023, m, d, 12) for m, d in ((1, 1), (1, 21), (1, 31), (3, 1))]
    rows = [(0.0, 0.0, t, v) for t, v in zip([*noon, None], [1.0, 4.0, 9.0, 0.0, 5.0])]
    found = time_weighted_mean(spark.createDataFrame(rows, "grid_lat double, grid_lon double, obs_ts timestamp, v double"), "v").collect()
    assert_same_rows(found, [(*r, w) for r, w in zip(rows, [1.0, 1.0, 2.0, 53 / 6, None])])


def test_time_weighted_mean_with_uneven_gaps(spark):
    draw, span, start = random.Random(6), timedelta(days=30), datetime(2023, 1, 1)
    rows = []
    for cell in range(5):
        time = start
        for _ in range(40):
            time += timedelta(hours=draw.choice([0, 0, 1, 30, 24 * 30, 24 * 200]), microseconds=draw.choice([0, 1]))
            rows.append((float(cell), 0.0, time, float(draw.randrange(9))))
    found = time_weighted_mean(spark.createDataFrame(rows, "grid_lat double, grid_lon double, obs_ts timestamp, v double"), "v").collect()

    def mean(cell, at):
        times = sorted({t for c, _, t, _ in rows if c == cell})
        value = {t: (lambda own: sum(own) / len(own))([v for c, _, s, v in rows if (c, s) == (cell, t)]) for t in times}
        low = max(times[0], at - span)
        if at == low:
            return value[at]
        parts = ((value[t], max(t, low), min(end, at)) for t, end in zip(times, [*times[1:], datetime.max]))
        return sum(v * ((b - a) / (at - low)) for v, a, b in parts if a < b)

    assert_same_rows(found, [(*r, mean(r[0], r[2])) for r in rows])


def test_json_numbers_are_typed_and_at_the_top(spark):
    texts = ['{"note":{"a":0.5},"a":0.9}', '{"a":"0.5"}', '{"A":1,"a":3}', '{"a":1e3}', '{"a":null}', "x", None, '{"a":[1]}', "[1]"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, d string").select("k", json_number("d", "a")).collect()
    assert [r[1] for r in sorted(rows)] == [0.9, None, 3.0, 1000.0, None, None, None, None, None]


def runs(spark, *rows):
    """Model runs given as (run_id, day of start, status, metrics_json)."""
    full = [(k, datetime(2024, 1, day, tzinfo=UTC), None, status, 5, 30, 10, None, text) for k, day, status, text in rows]
    return spark.createDataFrame(full, MODEL_RUNS)


def test_model_kpis_read_top_level_numbers(spark):
    table = runs(spark, (1, 1, "succeeded", '{"note":{"rf_accuracy":0.5},"rf_accuracy":0.81237,"silhouette_score":0.16951}'), (2, 2, "failed", None))
    points = spark.createDataFrame([(1, 1), (1, 0), (1, 1)], "run_id long, hotspot int")
    assert_same_rows(model_kpis_of(table, points).collect(), [(1, 81.24, 0.17, 2, 0.0), (2, 0.0, 0.0, 0, 0.0)])


def test_changes_between_succeeded_runs(spark):
    table = runs(
        spark,
        (5, 1, "succeeded", '{"hotspot_threshold":30.0,"rf_accuracy":0.8,"feature_importances":{"a":0.5,"b":0.3,"c":0.2}}'),
        (1, 2, "failed", '{"hotspot_threshold":99.0}'),
        (4, 3, "succeeded", '{"hotspot_threshold":31.5,"rf_accuracy":"0.9","feature_importances":{"a":0.1,"b":0.6,"C":0.3}}'),
        (3, 3, "succeeded", None),
    )
    found = run_changes(table).collect()
    assert_same_rows(found, [(3, 5, None, None, None, {}), (4, 3, None, None, None, {})])
    found = run_changes(table.where("run_id <> 3")).collect()
    assert len(found) == 1 and found[0]["rank_changes"] == {"a": 2, "b": -1}
    assert (found[0]["threshold_change"], found[0]["accuracy_change"]) == (pytest.approx(1.5), None)
