"""Streaming jobs give the batch result however the input is split and however often they restart.

The test lays the readings table out as several files in ingest_ts order,
lets each job consume the first half, stops it, adds the rest and restarts it
on the same progress folder.
"""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from helpers import assert_same_rows, duckdb_views
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gyrescope.queries import streams
from gyrescope.sources.tables import READINGS, model_runs, sensors
from gyrescope.streaming import jobs


@pytest.fixture(scope="module")
def source(data_dir):
    """(folder of tables, landing folder holding the first half, the files to add later)."""
    folder = f"{data_dir}/odd"
    table = pq.read_table(f"{folder}/readings.parquet")
    table = table.take(pc.sort_indices(table, sort_keys=[("ingest_ts", "ascending")]))
    work = tempfile.mkdtemp(prefix="stream-test-")
    staged = os.path.join(work, "staged")
    os.makedirs(staged)
    parts = 4
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        # the file source takes files in modification-time order
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
        files.append(path)
    return folder, work, files


def _landing(work: str, name: str) -> str:
    path = os.path.join(work, name)
    os.makedirs(path)
    return path


def _two_runs(run, work, files, name):
    """Run a job on half of the files, add the rest, run again; return the second result."""
    landing = _landing(work, f"in-{name}")
    out = os.path.join(work, f"out-{name}")
    for f in files[:2]:
        shutil.copy2(f, landing)
    run(landing, out)
    for f in files[2:]:
        shutil.copy2(f, landing)
    return run(landing, out)


def test_stream_ingest(spark, source):
    folder, work, files = source
    sens = sensors(spark, folder)
    got = _two_runs(lambda src, out: streams.ingest_readings(spark, src, sens, out), work, files, "ingest")
    want = duckdb_views(folder).execute(streams.READINGS_STREAM_INGEST_SQL).fetchall()
    assert_same_rows(got.collect(), want)


def test_stream_cell_stats(spark, source):
    folder, work, files = source
    got = _two_runs(lambda src, out: streams.live_cell_stats(spark, src, out), work, files, "cells")
    want = duckdb_views(folder).execute(streams.STREAMING_CELL_STATS_SQL).fetchall()
    assert_same_rows(got.collect(), want)


def test_stream_daily_counts(spark, source):
    folder, work, files = source
    first = _two_runs(
        lambda src, out: streams.daily_cell_counts(spark, src, out, flush=False), work, files, "daily"
    )
    # days closed while streaming are final: a full flush changes none of them
    closed = {tuple(r) for r in first.collect()}
    got = streams.daily_cell_counts(spark, os.path.join(work, "in-daily"), os.path.join(work, "out-daily"))
    rows = got.collect()
    assert closed <= {tuple(r) for r in rows}
    want = duckdb_views(folder).execute(streams.STREAMING_DAILY_CELL_COUNTS_SQL).fetchall()
    assert_same_rows(rows, want)


def test_stream_hotspot_labels(spark, source):
    folder, work, files = source
    runs = model_runs(spark, folder)
    got = _two_runs(lambda src, out: streams.hotspot_labels(spark, src, runs, out), work, files, "labels")
    want = duckdb_views(folder).execute(streams.STREAMING_HOTSPOT_LABELS_SQL).fetchall()
    assert_same_rows(got.collect(), want)


def test_stream_pollution_episodes(spark, source):
    folder, work, files = source
    runs = model_runs(spark, folder)
    got = _two_runs(lambda src, out: streams.pollution_episodes(spark, src, runs, out), work, files, "episodes")
    finished = spark.read.parquet(os.path.join(work, "out-episodes", "episodes")).count()
    want = duckdb_views(folder).execute(streams.STREAMING_POLLUTION_EPISODES_SQL).fetchall()
    assert 0 < finished < len(want)
    assert_same_rows(got.collect(), want)


@pytest.mark.parametrize("name", ["ingest", "cells", "daily", "episodes"])
def test_a_stop_between_two_writes_loses_nothing(spark, source, tmp_path, monkeypatch, name):
    """The second batch stops before and after its second write; the job then runs again."""
    folder, _, files = source
    sens, runs = sensors(spark, folder), model_runs(spark, folder)
    run, sql = {
        "ingest": (lambda src, out: streams.ingest_readings(spark, src, sens, out), streams.READINGS_STREAM_INGEST_SQL),
        "cells": (lambda src, out: streams.live_cell_stats(spark, src, out), streams.STREAMING_CELL_STATS_SQL),
        "daily": (lambda src, out: streams.daily_cell_counts(spark, src, out), streams.STREAMING_DAILY_CELL_COUNTS_SQL),
        "episodes": (lambda src, out: streams.pollution_episodes(spark, src, runs, out), streams.STREAMING_POLLUTION_EPISODES_SQL),
    }[name]
    landing, out, whole = str(tmp_path / "in"), str(tmp_path / "out"), jobs.append
    shutil.copytree(os.path.dirname(files[0]), landing, copy_function=shutil.copy2)
    for write_first in (False, True):
        calls = []

        def stopping(rows, path, batch_id):
            calls.append(batch_id)
            stop = calls.count(1) == 2
            stored = whole(rows, path, batch_id) if write_first or not stop else None
            if stop:
                raise RuntimeError("stopped for the test")
            return stored

        monkeypatch.setattr(jobs, "append", stopping)
        with pytest.raises(StreamingQueryException):
            run(landing, out)
    monkeypatch.setattr(jobs, "append", whole)
    assert_same_rows(run(landing, out).collect(), duckdb_views(folder).execute(sql).fetchall())


def _one_batch(spark, source, tmp_path, run, table, sql):
    """Run a job on all files with a large batch size; return its output folder."""
    folder, _, files = source
    out = str(tmp_path / "out")
    found = run(os.path.dirname(files[0]), out).collect()
    assert [n for n in os.listdir(f"{out}/{table}") if n.startswith("batch_id=")] == ["batch_id=0"]
    assert_same_rows(found, duckdb_views(folder).execute(sql).fetchall())
    return out


def test_daily_counts_take_a_backlog_at_once(spark, source, tmp_path):
    run = lambda src, out: streams.daily_cell_counts(spark, src, out, 1 << 30)
    _one_batch(spark, source, tmp_path, run, "daily", streams.STREAMING_DAILY_CELL_COUNTS_SQL)


def test_episodes_keep_their_state_on_disk(spark, source, tmp_path):
    runs, name = model_runs(spark, source[0]), "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name)
    run = lambda src, out: streams.pollution_episodes(spark, src, runs, out, 1 << 30)
    out = _one_batch(spark, source, tmp_path, run, "hotspots", streams.STREAMING_POLLUTION_EPISODES_SQL)
    for query in ("hotspots", "episodes"):
        with open(f"{out}/_checkpoint/{query}/offsets/0") as f:
            assert "RocksDBStateStoreProvider" in f.read()
    assert spark.conf.get(name) == before


def test_labels_keep_no_state(spark, source, tmp_path):
    runs = model_runs(spark, source[0])
    run = lambda src, out: streams.hotspot_labels(spark, src, runs, out, 1 << 30)
    out = _one_batch(spark, source, tmp_path, run, "labels", streams.STREAMING_HOTSPOT_LABELS_SQL)
    assert not os.path.exists(f"{out}/_checkpoint/state")


def test_cell_stats_take_a_backlog_at_once(spark, source, tmp_path):
    run = lambda src, out: streams.live_cell_stats(spark, src, out, 1 << 30)
    _one_batch(spark, source, tmp_path, run, "cells", streams.STREAMING_CELL_STATS_SQL)


def test_ingest_takes_a_backlog_at_once(spark, source, tmp_path):
    sens = sensors(spark, source[0])
    run = lambda src, out: streams.ingest_readings(spark, src, sens, out, 1 << 30)
    _one_batch(spark, source, tmp_path, run, "readings", streams.READINGS_STREAM_INGEST_SQL)


def test_episodes_at_the_limits(spark, tmp_path):
    """Made-up hotspots: a gap of exactly 48 hours, one of a microsecond more, late ones and a correction."""
    from datetime import datetime, timedelta, timezone

    start, hour, tick = datetime(2024, 1, 1, tzinfo=timezone.utc), timedelta(hours=1), timedelta(microseconds=1)

    def row(key, obs, delay, conc=9.0):
        return (key, 1, obs, 1.0, 1.0, *[1.0] * 8, conc, (obs or start) + delay)

    second, third = start + 48 * hour, start + 96 * hour + tick
    rows = [
        row(1, start, hour),
        row(2, second, 48 * hour, 11.0),
        row(2, second, 60 * hour, 1.0),  # a correction comes too late to count
        row(3, third, hour),
        row(4, start + 20 * hour, 48 * hour + tick),  # late
        row(5, start + 21 * hour, -tick),  # observed after it was delivered
        row(6, None, hour),
        row(7, start + 22 * hour, hour, 5.0),  # not above the threshold
    ]
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    spark.createDataFrame(rows, READINGS).coalesce(1).write.parquet(source)
    jobs.episodes_stream(streams.readings_stream(spark, source), 5.0, out)
    found = jobs.stored_episodes(spark, out).orderBy("episode_start").select(F.unix_micros("episode_start"), F.unix_micros("episode_end"), "readings", "avg_concentration")
    micros = lambda t: (t - datetime(1970, 1, 1, tzinfo=timezone.utc)) // tick
    assert [tuple(r) for r in found.collect()] == [(micros(start), micros(second), 2, 10.0), (micros(third), micros(third), 1, 9.0)]
    assert {r["reading_id"] for r in spark.read.parquet(f"{out}/late").collect()} == {4, 5, 6}


def test_cell_stats_corrections_across_batches(spark, tmp_path):
    """Made-up deliveries: a correction lowers a cell's maximum, another moves a reading to a new cell."""
    import datetime

    import duckdb

    t = datetime.datetime(2024, 1, 1)
    cols = "reading_id sensor_id obs_ts lat lon sst salinity wind_speed current_velocity chlorophyll wave_height coast_km river_km concentration ingest_ts".split()

    def row(rid, lat, lon, conc, hours):
        obs = t + datetime.timedelta(hours=rid)
        return (rid, 1, obs, lat, lon, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, conc, t + datetime.timedelta(hours=hours))

    batches = [
        [row(1, 1.0, 1.0, 50.0, 1), row(2, 1.2, 0.8, 10.0, 1), row(3, 20.0, 20.0, 5.0, 1)],
        [row(1, 1.0, 1.0, 1.0, 2), row(3, -20.0, 40.0, 6.0, 2)],
        [row(2, 1.2, 0.8, 10.0, 1), row(4, 20.0, 20.0, float("nan"), 3)],
    ]
    landing = tmp_path / "in"
    out = str(tmp_path / "out")
    for i, rows in enumerate(batches):
        path = str(tmp_path / f"stage-{i}")
        spark.createDataFrame(rows, READINGS).coalesce(1).write.parquet(path)
        part = next(p for p in os.listdir(path) if p.endswith(".parquet"))
        landing.mkdir(exist_ok=True)
        shutil.copy2(os.path.join(path, part), landing / f"part-{i:03d}.parquet")
        os.utime(landing / f"part-{i:03d}.parquet", (1_700_000_000 + i * 60,) * 2)
        got = streams.live_cell_stats(spark, str(landing), out)
    everything = str(tmp_path / "all")
    spark.createDataFrame([r for b in batches for r in b], READINGS).write.parquet(everything)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW readings AS SELECT {', '.join(cols)} FROM '{everything}/*.parquet'")
    want = con.execute(streams.STREAMING_CELL_STATS_SQL).fetchall()
    assert_same_rows(got.collect(), want)
