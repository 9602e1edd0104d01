"""Re-deliveries, resumed streams, odd values and other time zones lose or change nothing."""

from __future__ import annotations

import datetime
import math
import os

import pytest

from gyrescope.operators.threshold import exact_quantile
from gyrescope.queries import streams
from gyrescope.sources import feed
from gyrescope.sources.tables import FEED_LINES, READINGS, SENSORS


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


def reading(key, obs, ingest):
    return (key, 1, obs, 1.0, 1.0, *[1.0] * 9, ingest)


def utc(day, hour):
    return datetime.datetime(2024, 1, day, hour, tzinfo=datetime.timezone.utc)


def land(spark, folder, name, rows, at):
    """One file of made-up readings in ``folder``, with a modification time that sets its turn."""
    spark.createDataFrame(rows, READINGS).coalesce(1).write.mode("append").parquet(folder)
    for file in os.listdir(folder):
        if file.startswith("part-") and file not in land.seen:
            os.utime(os.path.join(folder, file), (at, at))
            land.seen.add(file)


land.seen = set()


def test_daily_counts_reopen_after_the_end_of_input(spark, tmp_path, new_york):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    land(spark, source, "a", [reading(1, utc(5, 2), utc(5, 3))], 1_700_000_000)
    first = streams.daily_cell_counts(spark, source, out).collect()
    assert [(r["day"], r["readings"]) for r in first] == [(datetime.date(2024, 1, 5), 1)]
    land(spark, source, "b", [reading(2, utc(5, 22), utc(5, 23))], 1_700_000_060)
    second = streams.daily_cell_counts(spark, source, out).collect()
    assert [(r["day"], r["readings"]) for r in second] == [(datetime.date(2024, 1, 5), 2)]


def test_streams_without_accepted_readings(spark, tmp_path):
    source = str(tmp_path / "in")
    land(spark, source, "a", [reading(1, utc(5, 2), utc(5, 3))], 1_700_000_000)
    nobody = spark.createDataFrame([], SENSORS)
    assert streams.ingest_readings(spark, source, nobody, str(tmp_path / "out")).count() == 0
    empty = str(tmp_path / "empty")
    land(spark, empty, "a", [], 1_700_000_000)
    assert streams.live_cell_stats(spark, empty, str(tmp_path / "cells")).count() == 0


def test_a_new_delivery_replaces_readings_and_quarantine(spark, tmp_path):
    good, bad = "2024-01-01," + ",".join(["1.5"] * 11), "2024-01-01,junk"
    out = str(tmp_path)
    for turn, (line, kept, refused) in enumerate([(good, 1, 0), (bad, 0, 1), (good, 1, 0)]):
        lines = spark.createDataFrame([("0007", 1, line, utc(1, turn))], FEED_LINES)
        rows = feed.ingest_feed(lines, out).collect()
        assert [r["file_name"] for r in rows] == ["0007"] * kept
        assert feed.landed(spark, out, "quarantine").count() == refused


def test_exported_timestamps_are_utc(spark, tmp_path, new_york):
    path = str(tmp_path / "csv")
    rows = spark.createDataFrame([reading(1, utc(5, 2), utc(5, 3))], READINGS)
    feed.write_readings_csv(rows, path)
    text = "".join(r["value"] for r in spark.read.text(path).collect())
    assert "2024-01-05T02:00:00.000000Z" in text and "-05:00" not in text
    assert feed.read_readings_csv(spark, path).exceptAll(rows).count() == 0


@pytest.mark.parametrize(
    "values",
    [
        [1.0, 2.0, math.inf, math.inf, -math.inf, 3.0],
        [5.0] * 50 + [1.0, 9.0],
        [float(k % 997) for k in range(5000)],
        [math.inf] * 4,
        [7.0],
    ],
)
def test_exact_quantile(spark, values):
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    for q in (0.01, 0.5, 0.75, 1.0):
        want = sorted(values)[max(1, math.ceil(q * len(values))) - 1]
        assert exact_quantile(rows, "v", q, accuracy=20) == (want, len(values))
    assert exact_quantile(rows.limit(0), "v") == (None, 0)
