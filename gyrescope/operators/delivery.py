"""How reliably sensors deliver: late readings, missing values and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gyrescope.sources.tables import MEASUREMENTS

_HOUR = 3_600_000_000  # microseconds


def delivery_health(readings: DataFrame, sensors: DataFrame, *, hours: int = 48) -> DataFrame:
    """One row per sensor_id of either table: readings, deliveries and the shares of late, missing and corrected ones.

    Rows of a sensor that are equal in reading_id and ingest_ts are copies of one delivery. A reading is late if its
    first delivery has no obs_ts or comes more than ``hours`` after it, and corrected if two deliveries differ
    in a measurement, where NULL and NaN are values of their own. ``null_share`` is the part of all delivered
    measurements that are NULL or NaN. A sensor without readings has counts of 0 and null shares.
    """
    values = F.struct(*MEASUREMENTS)
    missing = sum((F.when(F.col(m).isNull() | F.isnan(m), 1).otherwise(0) for m in MEASUREMENTS), F.lit(0))
    late = F.coalesce(F.unix_micros("ingest_ts") - F.unix_micros("obs_ts") > hours * _HOUR, F.lit(True))
    rows = readings.where("sensor_id IS NOT NULL").select("sensor_id", "reading_id", "ingest_ts", late.alias("late"), missing.alias("missing"), values.alias("values"))
    deliveries = rows.dropDuplicates(["sensor_id", "reading_id", "ingest_ts"])
    per_reading = deliveries.groupBy("sensor_id", "reading_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("missing").alias("missing"),
        F.min_by("late", "ingest_ts").alias("late"),
        (~F.min("values").eqNullSafe(F.max("values"))).alias("corrected"),
    )
    n = F.count(F.lit(1))
    per_sensor = per_reading.groupBy("sensor_id").agg(
        n.alias("readings"),
        F.sum("deliveries").alias("deliveries"),
        (F.count_if("late") / n).alias("late_share"),
        (F.sum("missing") / (len(MEASUREMENTS) * F.sum("deliveries"))).alias("null_share"),
        (F.count_if("corrected") / n).alias("correction_share"),
    )
    known = sensors.select("sensor_id", F.lit(True).alias("registered"))
    zero = F.lit(0).cast("long")
    counts = [F.coalesce(c, zero).alias(c) for c in ("readings", "deliveries")]
    joined = known.join(per_sensor, "sensor_id", "full")
    return joined.select("sensor_id", F.coalesce("registered", F.lit(False)).alias("registered"), *counts, "late_share", "null_share", "correction_share")
