"""CSV drops, CSV export and JSON documents against plain-Python parsing and exact round trips."""

from __future__ import annotations

import datetime
import json
import math
import re

import pytest

from gyrescope.queries import exchange
from gyrescope.sources.feed import CSV_COLUMNS, ingest_feed
from gyrescope.sources.tables import feed_lines, readings, scored_points

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)")
DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?")
HEADER = [c.lower() for c in CSV_COLUMNS]


def _clean(line):
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    return line


def _is_data(text):
    fields = [f.strip(" ") for f in text.split(",")]
    return text.strip(" ") != "" and not text.startswith("#") and [f.lower() for f in fields] != HEADER


def _date(raw):
    if not DATE.fullmatch(raw):
        return None
    try:
        return datetime.date.fromisoformat(raw[:10])
    except ValueError:
        return None


def _value(field):
    low = field.lower()
    if low in ("", "na", "n/a"):
        return None
    if low == "nan":
        return float("nan")
    return float(field)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_parse_date_matches_python(spark, odd):
    got = {(r["file_name"], r["line_no"], r["received_at"]): (r["raw_date"], r["obs_date"]) for r in exchange.parse_date(spark, odd).collect()}
    want = {}
    for r in feed_lines(spark, odd).collect():
        text = _clean(r["line"])
        if _is_data(text):
            raw = text.split(",")[0].strip(" ")
            want[(r["file_name"], r["line_no"], r["received_at"])] = (raw, _date(raw))
    assert got == want


def test_csv_ingest_matches_python(spark, odd):
    got = {(r["file_name"], r["line_no"]): r for r in exchange.readings_csv_ingest(spark, odd).collect()}
    rows = feed_lines(spark, odd).collect()
    latest = {}
    for r in rows:
        latest[r["file_name"]] = max(latest.get(r["file_name"], r["received_at"]), r["received_at"])
    want = {}
    for r in rows:
        if r["received_at"] != latest[r["file_name"]]:
            continue
        text = _clean(r["line"])
        if not _is_data(text):
            continue
        fields = [f.strip(" ") for f in text.split(",")]
        if len(fields) != 12:
            continue
        if not all(f.lower() in ("", "na", "n/a", "nan") or NUMBER.fullmatch(f) for f in fields[1:]):
            continue
        want[(r["file_name"], r["line_no"])] = [_date(fields[0])] + [_value(f) for f in fields[1:]]
    assert set(got) == set(want)
    for key, values in want.items():
        row = got[key]
        actual = [row["obs_date"]] + [row[c] for c in row.__fields__[3:]]
        assert all(_same(a, b) for a, b in zip(actual, values)), key


def test_csv_ingest_stores_a_delivered_file_as_one(spark, odd, tmp_path):
    ingest_feed(feed_lines(spark, odd), str(tmp_path))
    names = feed_lines(spark, odd).select("file_name").distinct().count()
    for table in ("readings", "quarantine"):
        assert len(list((tmp_path / table).rglob("*.parquet"))) == names


def test_csv_export_round_trip_is_exact(spark, odd):
    back = exchange.readings_csv_export(spark, odd)
    original = readings(spark, odd)
    assert back.schema == original.schema
    assert back.exceptAll(original).count() == 0
    assert original.exceptAll(back).count() == 0


def test_prediction_documents_round_trip(spark, odd):
    docs = exchange.predictions_document(spark, odd).collect()
    total = 0
    for d in docs:
        parsed = json.loads(d["document"].replace("NaN", "null"))
        assert set(parsed) == {"metrics", "points"}
        assert len(parsed["points"]) == d["point_count"]
        total += d["point_count"]
    points = scored_points(spark, odd)
    assert total == points.count()
    back = exchange.predictions_document_read(spark, odd)
    expected = points.drop("point_id")
    assert back.exceptAll(expected).count() == 0
    assert expected.exceptAll(back).count() == 0
