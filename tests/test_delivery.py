"""Delivery figures of sensors on a small invented table."""

from __future__ import annotations

from datetime import datetime, timedelta

from helpers import assert_same_rows

from gyrescope.operators.delivery import delivery_health
from gyrescope.sources.tables import READINGS


def test_delivery_health(spark):
    start, nan = datetime(2023, 5, 1), float("nan")

    def row(reading, sensor, hours, values, observed=start):
        return (reading, sensor, observed, 0.0, 0.0, *values, start + timedelta(hours=hours))

    full, gap, odd = [1.0] * 9, [None] + [1.0] * 8, [nan] + [1.0] * 8
    rows = [
        row(1, 7, 48, full),  # exactly 48 hours is in time
        row(1, 7, 48, full),  # a copy
        row(1, 7, 60, full),  # sent again without a change
        row(2, 7, 49, gap),
        row(2, 7, 50, odd),  # NULL and NaN differ
        row(3, 7, 1, gap, None),
        row(4, 7, 1, odd),
        row(4, 7, 90, odd),
        row(5, 8, 1, full),
        row(6, None, 1, full),
    ]
    sensors = spark.createDataFrame([(7,), (9,)], "sensor_id long")
    found = delivery_health(spark.createDataFrame(rows, READINGS), sensors).collect()
    want = [(7, True, 4, 7, 0.5, 5 / 63, 0.25), (8, False, 1, 1, 0.0, 0.0, 0.0), (9, True, 0, 0, None, None, None)]
    assert_same_rows(found, want)
