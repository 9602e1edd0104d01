"""Monthly cells, forecasts, fused sources and drifter tracks on small invented tables, against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from helpers import assert_same_rows

from gyrescope.operators import months
from gyrescope.plans.drift import drift_network
from gyrescope.plans.forecast import cell_signs, forecast_hotspots, forecast_month
from gyrescope.plans.fusion import fuse_sources
from gyrescope.sources.tables import MEASUREMENTS, READINGS

MONTHLY = "cell_lat double, cell_lon double, month int, readings long, hotspots long, total double"


def monthly(spark, hot, per_month=4):
    """Cells with ``per_month`` readings in each listed month; ``hot`` maps a cell's latitude to {month: hotspots}."""
    rows = [(lat, 0.0, m, per_month, n, 10.0 * n) for lat, own in hot.items() for m, n in own.items()]
    return months.hot_months(spark.createDataFrame(rows, MONTHLY))


def test_months_are_neighbours_across_the_year(spark):
    rows = [(datetime(2023, 12, 31, 23, 59), 0, 1.0), (datetime(2024, 1, 1), 1, 5.0), (None, 1, 7.0), (datetime(2024, 1, 2), 1, 9.0)]
    table = spark.createDataFrame([(2.5, -7.5, *r) for r in rows], "lat double, lon double, obs_ts timestamp, hotspot int, concentration double")
    found = months.cell_months(table).collect()
    december = 12 * 2023 + 12
    assert_same_rows(found, [(0.0, -10.0, december, 1, 0, 1.0), (0.0, -10.0, december + 1, 2, 2, 14.0), (0.0, -10.0, None, 1, 1, 7.0)])


def test_longest_runs(spark):
    first = 12 * 2023 + 11
    hot = {
        0.0: {first: 4, first + 1: 4, first + 2: 4, first + 4: 4},  # three months across the year's end, then a gap
        5.0: {first: 4, first + 1: 0, first + 2: 4},  # two equally long runs
        10.0: {first: 0, first + 1: 0},
        15.0: {None: 4},  # readings without a time
    }
    want = [(0.0, 0.0, 4, 4, 3, date(2023, 11, 1)), (5.0, 0.0, 3, 2, 1, date(2023, 11, 1)), (10.0, 0.0, 2, 0, 0, None), (15.0, 0.0, 0, 0, 0, None)]
    assert_same_rows(months.longest_hot_runs(monthly(spark, hot)).collect(), want)


def test_a_share_equal_to_the_overall_one_is_not_hot(spark):
    assert monthly(spark, {0.0: {1: 2, 2: 2}, 5.0: {1: 2}}).where("hot").count() == 0


def test_trend_weighs_months_alike(spark):
    rows = [(0.0, 0.0, 1, 1, 0, 1.0), (0.0, 0.0, 2, 10, 0, 20.0), (0.0, 0.0, 4, 2, 0, 12.0), (0.0, 0.0, None, 5, 0, 900.0), (5.0, 0.0, 3, 1, 0, 8.0), (9.0, 0.0, None, 1, 0, 1.0)]
    found = months.monthly_trends(spark.createDataFrame(rows, MONTHLY)).collect()
    assert_same_rows(found, [(0.0, 0.0, 13, 3, 3.0, 12 / 7), (5.0, 0.0, 1, 1, 8.0, None)])


def test_forecast_uses_nothing_from_later_months(spark, tmp_path):
    draw = random.Random(2)
    first, last_month = 24277, 24284  # January and August 2023
    cells = {5.0 * k: {m: (4 if draw.random() < (0.9 if k % 3 == 0 else 0.1) else 0) for m in range(first, last_month + 1) if draw.random() < 0.9} for k in range(40)}
    table = monthly(spark, cells)
    found = forecast_hotspots(table, str(tmp_path)).collect()
    last = [r for r in found if r["forecast_month"] == date(2023, 8, 1)]
    hot = {(r["cell_lat"], r["month"]): int(r["hot"]) for r in table.collect()}
    assert {r["cell_lat"] for r in last} == {lat for lat, m in hot if m == last_month - 1}
    assert all(r["actual"] == hot.get((r["cell_lat"], last_month)) for r in last)
    assert all(r["actual"] is None for r in found if r["forecast_month"] == date(2023, 9, 1))
    known = [r for r in last if r["actual"] is not None]
    right = sum(r["actual"] == r["predicted"] for r in known) / len(known)
    assert right > max(np.mean([r["actual"] for r in known]), 1 - np.mean([r["actual"] for r in known]))
    record = spark.read.json(f"{tmp_path}/record").first()
    assert (record["accuracy"], record["cells"], record["month"]) == (pytest.approx(right), len(known), str(date(2023, 8, 1)))

    turned = table.selectExpr("* EXCEPT (hot)", f"CASE WHEN month = {last_month} THEN NOT hot ELSE hot END AS hot")
    before, after = ({r["cell_lat"]: r["probability"] for r in forecast_month(cell_signs(t), last_month).collect()} for t in (table, turned))
    assert before == after


def test_forecast_without_history_repeats_the_month(spark, tmp_path):
    found = forecast_hotspots(monthly(spark, {0.0: {24277: 4}, 5.0: {24277: 0}}), str(tmp_path)).collect()
    assert_same_rows(found, [(date(2023, 2, 1), 0.0, 0.0, 1.0, 1, None), (date(2023, 2, 1), 5.0, 0.0, 0.0, 0, None)])
    assert forecast_hotspots(monthly(spark, {0.0: {24277: 4}}).where("false"), str(tmp_path)).count() == 0


def test_sources_fill_each_others_gaps(spark, tmp_path):
    nan, none = float("nan"), [None] * 8
    sensed = [
        (1, 1, datetime(2023, 5, 1, 23, 59), 0.5, None, 4.0, *none, datetime(2023, 5, 2)),
        (2, 1, datetime(2023, 5, 1), 1.4, nan, nan, *none, datetime(2023, 5, 2)),
        (3, 1, None, 1.0, 0.0, 100.0, *none, datetime(2023, 5, 2)),
    ]
    schema = "obs_date date, lat double, lon double, " + ", ".join(f"{m} double" for m in MEASUREMENTS)
    feed = [(date(2023, 5, 1), 1.0, 0.0, 10.0, 7.0, *none[1:]), (date(2023, 5, 2), 1.0, 0.0, nan, *none), (None, 1.0, 0.0, 1.0, *none)]
    found = fuse_sources(spark.createDataFrame(sensed, READINGS), spark.createDataFrame(feed, schema), str(tmp_path)).collect()
    want = [(date(2023, 5, 1), 1.0, 0.0, 2, 1, 7.0, 7.0, *none[1:]), (date(2023, 5, 2), 1.0, 0.0, 0, 1, None, *none)]
    assert_same_rows(found, want)
    assert sorted(r["source"] for r in spark.read.parquet(f"{tmp_path}/undated").collect()) == ["feed", "sensor"]


def test_drift_network_matches_plain_python(spark, tmp_path):
    draw = random.Random(4)
    start = datetime(2023, 1, 1)
    rows = [(k, draw.choice([1, 1, 1, 2, 3]), start + timedelta(hours=draw.choice([6, 30]) * draw.randrange(40)), 5.0 * draw.randrange(3), 5.0 * draw.randrange(2)) for k in range(150)]
    rows += [(900, 9, start, 50.0, 50.0), (901, 1, None, 0.0, 0.0), (902, 1, start, None, 0.0), (903, 1, start, float("nan"), 0.0), (904, 4, start, 0.0, 0.0)]
    sensors = spark.createDataFrame([(1, "Drifter "), (2, "drifter"), (3, "DRIFTER"), (9, "drifter"), (4, "vessel")], "sensor_id long, platform string")
    table = spark.createDataFrame(rows, "reading_id long, sensor_id long, obs_ts timestamp, lat double, lon double")
    found = drift_network(table, sensors, str(tmp_path)).collect()

    tracks, seen, moves = defaultdict(list), Counter(), Counter()
    for reading, sensor, time, lat, lon in rows[:151]:
        tracks[sensor].append((time, reading, (lat, lon)))
        seen[lat, lon] += 1
    for track in tracks.values():
        cells = [cell for *_, cell in sorted(track)]
        moves.update(zip(cells, cells[1:]))
    cells = sorted(seen)
    flow = np.array([[moves[u, v] for v in cells] for u in cells], float)
    leaving = flow.sum(axis=1)
    rank = np.full(len(cells), 1 / len(cells))
    for _ in range(300):
        idle = rank[leaving == 0].sum()
        rank = 0.15 / len(cells) + 0.85 * ((rank / np.where(leaving, leaving, 1)) @ flow + idle / len(cells))
    for row in found:
        k = cells.index((row["cell_lat"], row["cell_lon"]))
        stays = flow[k, k]
        assert tuple(row)[2:6] == (seen[cells[k]], stays, leaving[k] - stays, flow[:, k].sum() - stays)
        assert row["pagerank"] == pytest.approx(rank[k], rel=1e-4)
    assert len(found) == len(cells)
    edges = spark.read.parquet(f"{tmp_path}/edges").collect()
    assert {((r[0], r[1]), (r[2], r[3])): r[4] for r in edges} == dict(moves)
