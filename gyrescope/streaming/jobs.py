"""Structured Streaming jobs over arriving readings.

A job only ever appends. Each micro-batch writes its rows to a ``batch_id=``
folder of its own, so a batch that runs again after a stop replaces its own
attempt and nothing else. The query's checkpoint records which files each batch
consumed. Which delivery of a reading counts is decided in one of two ways:

* by an aggregate that Spark keeps in its state store, where a batch needs to know
  a reading's first delivery. A re-sent reading is handed on again with the same
  values, which readers drop;
* by comparing the appended rows of a reading when they are read, elsewhere.

The state holds one small row per reading. RocksDB keeps it on disk, so that a
batch costs what it changes and not a copy of all readings so far.
Files are expected to arrive in ingest_ts order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from gyrescope.functions import fill_zero, grid_centre, grid_index, json_number, utc_date
from gyrescope.operators.cleaning import latest_per_key
from gyrescope.sources.tables import READINGS

LATE_AFTER_HOURS = 48
HOUR_MICROS = 3_600_000_000
CELL = ["cell_lat", "cell_lon"]
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def appended(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The rows that batches have appended to ``path``; none before the first batch."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append(rows: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Add a batch's rows to the table at ``path`` and return them as stored, with their ``batch_id``."""
    rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return of_batch(rows.sparkSession, path, rows.schema, batch_id)


def of_batch(spark: SparkSession, path: str, schema: StructType | str, batch_id: int) -> DataFrame:
    """The rows that one batch has appended to ``path``; the folders of the others are not even listed."""
    return appended(spark, f"{path}/batch_id={batch_id}", schema).withColumn("batch_id", F.lit(batch_id).cast("long"))


def first_deliveries(stream: DataFrame, *columns: str) -> DataFrame:
    """Per reading_id: ``columns`` and ingest_ts of its first delivery, and the latest ingest_ts as ``seen``.

    A batch gets the readings delivered in it; one that was delivered before comes again with unchanged values.
    """
    values = [F.min_by(c, "ingest_ts").alias(c) for c in columns]
    return stream.groupBy("reading_id").agg(*values, F.min("ingest_ts").alias("ingest_ts"), F.max("ingest_ts").alias("seen"))


def _is_late() -> Column:
    """Whether a delivery has no obs_ts or came more than 48 hours after it."""
    delay = F.unix_micros("ingest_ts") - F.unix_micros("obs_ts")
    return F.coalesce(delay > LATE_AFTER_HOURS * HOUR_MICROS, F.lit(True))


def _cells(df: DataFrame) -> DataFrame:
    lat, lon = fill_zero("lat"), fill_zero("lon")
    return df.withColumns(
        {
            "cell_lat": grid_centre(grid_index(lat, 5.0), 5.0),
            "cell_lon": grid_centre(grid_index(lon, 5.0), 5.0),
            "conc": fill_zero("concentration"),
        }
    )


def _drain(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Run the query until it has taken all input that is there, with its state in RocksDB."""
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        query = writer.trigger(availableNow=True).start()  # takes its own copy of the settings
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def _run(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> None:
    """Hand all input that is there to ``handler``, batch by batch."""
    writer = stream.writeStream.foreachBatch(handler).outputMode(mode)
    _drain(stream.sparkSession, writer.option("checkpointLocation", checkpoint))


# ---------------------------------------------------------------- ingest


def ingest_stream(stream: DataFrame, sensors: DataFrame, out_dir: str) -> None:
    """Append arriving readings of known sensors to ``out_dir/readings``, all others to ``out_dir/quarantine``."""
    known = sensors.select("sensor_id").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        append(batch.join(known, "sensor_id", "left_anti"), f"{out_dir}/quarantine", batch_id)
        append(batch.join(known, "sensor_id", "left_semi"), f"{out_dir}/readings", batch_id)

    _run(stream, handle, f"{out_dir}/_checkpoint")


def stored_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest accepted delivery of each reading_id."""
    rows = appended(spark, f"{out_dir}/readings", READINGS)
    return latest_per_key(rows, "reading_id", "ingest_ts", copies="_copies").select(READINGS.fieldNames())


# ---------------------------------------------------------------- live cell statistics

VERSION = ["ingest_ts", "obs_ts", *CELL, "conc"]
CHANGES = (
    "reading_id long, sign int, ingest_ts timestamp, obs_ts timestamp, cell_lat double, cell_lon double, conc double, batch_id long"
)
CELLS = "cell_lat double, cell_lon double, n long, total double, max_conc double, last_obs_ts timestamp, batch_id long"


def _in_force(changes: DataFrame) -> DataFrame:
    """The versions of readings that were added and not replaced since."""
    versions = changes.groupBy("reading_id", "ingest_ts").agg(F.sum("sign").alias("_n"), *[F.first(c).alias(c) for c in VERSION[1:]])
    return versions.where("_n > 0").select("reading_id", *VERSION)


def _changes(batch: DataFrame, before: DataFrame) -> DataFrame:
    """What ``batch`` changes: the version of a reading it adds (sign 1) and the one that this replaces (sign -1)."""
    latest = _cells(latest_per_key(batch, "reading_id", "ingest_ts", copies="_copies"))
    new = latest.select("reading_id", F.struct(*VERSION).alias("new"))
    old = _in_force(before.join(new, "reading_id", "left_semi")).select("reading_id", F.struct(*VERSION).alias("old"))
    newer = new.join(old, "reading_id", "left").where("old IS NULL OR new.ingest_ts > old.ingest_ts")
    signed = [F.struct(F.lit(sign).alias("sign"), F.col(side).alias("version")) for sign, side in ((1, "new"), (-1, "old"))]
    each = newer.select("reading_id", F.inline(F.array(*signed)))
    return each.where("version IS NOT NULL").select("reading_id", "sign", "version.*")


def cell_stats_stream(stream: DataFrame, out_dir: str) -> None:
    """Keep per-cell count, mean and greatest concentration and last obs_ts of the latest deliveries.

    Each batch appends its changes to ``out_dir/changes`` and a new version of the
    small cell table to ``out_dir/cells``: the previous one plus the changes. A cell
    is computed anew from its changes only if a replaced reading held its greatest
    concentration or last obs_ts.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        log = appended(spark, f"{out_dir}/changes", CHANGES).where(F.col("batch_id") < batch_id)
        changes = append(_changes(batch, log), f"{out_dir}/changes", batch_id)
        added, gone = F.col("sign") > 0, F.col("sign") < 0
        delta = changes.groupBy(*CELL).agg(
            F.sum("sign").alias("d_n"),
            F.sum(F.col("sign") * F.col("conc")).alias("d_total"),
            F.max(F.when(added, F.col("conc"))).alias("add_max"),
            F.max(F.when(added, F.col("obs_ts"))).alias("add_last"),
            F.max(F.when(gone, F.col("conc"))).alias("gone_max"),
            F.max(F.when(gone, F.col("obs_ts"))).alias("gone_last"),
        )
        previous = of_batch(spark, f"{out_dir}/cells", CELLS, batch_id - 1).drop("batch_id")
        stale = (F.col("gone_max") >= F.col("max_conc")) | (F.col("gone_last") >= F.col("last_obs_ts"))
        updated = previous.join(delta, CELL, "full").select(
            *CELL,
            (F.coalesce("n", F.lit(0)) + F.coalesce("d_n", F.lit(0))).alias("n"),
            (F.coalesce("total", F.lit(0.0)) + F.coalesce("d_total", F.lit(0.0))).alias("total"),
            F.greatest("max_conc", "add_max").alias("max_conc"),
            F.greatest("last_obs_ts", "add_last").alias("last_obs_ts"),
            F.coalesce(stale, F.lit(False)).alias("stale"),
        )
        own = _in_force(log.unionByName(changes).join(updated.where("stale"), CELL, "left_semi"))
        anew = own.groupBy(*CELL).agg(
            F.count(F.lit(1)).alias("n"), F.sum("conc").alias("total"), F.max("conc").alias("max_conc"), F.max("obs_ts").alias("last_obs_ts")
        )
        append(updated.where("NOT stale AND n > 0").drop("stale").unionByName(anew), f"{out_dir}/cells", batch_id)

    columns = ["reading_id", "obs_ts", "lat", "lon", "concentration", "ingest_ts"]
    _run(stream.select(*columns), handle, f"{out_dir}/_checkpoint")


def current_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per-cell statistics after the latest batch."""
    tables = appended(spark, f"{out_dir}/cells", CELLS)
    latest = tables.agg(F.max("batch_id")).first()[0]
    return tables.where(F.col("batch_id") == latest).select(
        *CELL,
        F.col("n").alias("readings"),
        (F.col("total") / F.col("n")).alias("avg_concentration"),
        F.col("max_conc").alias("max_concentration"),
        "last_obs_ts",
    )


# ---------------------------------------------------------------- daily counts with late rows

FIRST = (
    "reading_id long, obs_ts timestamp, lat double, lon double, concentration double, ingest_ts timestamp, "
    "seen timestamp, day date, batch_id long"
)
DAYS = "day date, seen timestamp, batch_id long"
DAILY = "day date, cell_lat double, cell_lon double, readings long, avg_concentration double, batch_id long"


def daily_counts_stream(stream: DataFrame, out_dir: str) -> None:
    """Count first deliveries per UTC day and 5-degree cell; a day closes 48 hours after it ends.

    ``out_dir/first`` holds the deliveries, ``out_dir/late`` those that came
    too late to count, ``out_dir/days`` the days and the greatest ingest_ts of each
    batch, and ``out_dir/daily`` the counts of closed days, which no timely delivery can change.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = append(batch.withColumn("day", utc_date("obs_ts")), f"{out_dir}/first", batch_id)
        append(rows.where(_is_late()).drop("seen", "day"), f"{out_dir}/late", batch_id)
        append(rows.groupBy(F.when(~_is_late(), F.col("day")).alias("day")).agg(F.max("seen").alias("seen")), f"{out_dir}/days", batch_id)
        days = appended(spark, f"{out_dir}/days", DAYS).where(F.col("batch_id") <= batch_id)
        seen = days.agg(F.unix_micros(F.max("seen"))).first()[0]
        if seen is not None:
            # Days end at midnight UTC, whatever the session's time zone.
            last = (seen - LATE_AFTER_HOURS * HOUR_MICROS) // (24 * HOUR_MICROS) - 1
            closed = appended(spark, f"{out_dir}/daily", DAILY).where(F.col("batch_id") < batch_id)
            append(_count_days(spark, out_dir, days.where(F.unix_date("day") <= last), closed), f"{out_dir}/daily", batch_id)

    first = first_deliveries(stream, "obs_ts", "lat", "lon", "concentration")
    _run(first, handle, f"{out_dir}/_checkpoint", "update")


def _count_days(spark: SparkSession, out_dir: str, days: DataFrame, closed: DataFrame) -> DataFrame:
    """Counts per cell of those ``days`` that are not in ``closed``; only the batches that hold them are read."""
    wanted = days.select("day", "batch_id").join(closed.select("day").distinct(), "day", "left_anti")
    rows = appended(spark, f"{out_dir}/first", FIRST).join(wanted, ["day", "batch_id"], "left_semi").where(~_is_late())
    counts = _cells(rows.dropDuplicates(["day", "reading_id"])).groupBy("day", *CELL)
    return counts.agg(F.count(F.lit(1)).alias("readings"), F.avg("conc").alias("avg_concentration"))


def daily_counts(spark: SparkSession, out_dir: str, *, open_days: bool = True) -> DataFrame:
    """Counts per day and cell: stored ones of closed days and, with ``open_days``, those of the others so far."""
    closed = appended(spark, f"{out_dir}/daily", DAILY).drop("batch_id")
    if not open_days:
        return closed
    return closed.unionByName(_count_days(spark, out_dir, appended(spark, f"{out_dir}/days", DAYS), closed))


# ---------------------------------------------------------------- hotspot labels

LABELS = "reading_id long, ingest_ts timestamp, concentration double, run_id long, hotspot int"


def labels_stream(stream: DataFrame, run_id: int, threshold: float, out_dir: str) -> None:
    """Append every delivery to ``out_dir/labels``, labelled against the ``threshold`` of model run ``run_id``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        conc = fill_zero("concentration")
        hot = (conc > threshold).cast("int").alias("hotspot")
        run = F.lit(run_id).cast("long").alias("run_id")
        append(batch.select("reading_id", "ingest_ts", conc.alias("concentration"), run, hot), f"{out_dir}/labels", batch_id)

    _run(stream, handle, f"{out_dir}/_checkpoint")


def stored_labels(spark: SparkSession, out_dir: str) -> DataFrame:
    """The labelled first delivery of each reading_id."""
    return first_deliveries(appended(spark, f"{out_dir}/labels", LABELS), "concentration", "run_id", "hotspot")


def latest_threshold(runs: DataFrame) -> tuple[int, float] | None:
    """(run_id, threshold) of the latest succeeded run with a numeric hotspot_threshold, or None."""
    thr = json_number("metrics_json", "hotspot_threshold")
    row = (
        runs.where((F.col("status") == "succeeded") & thr.isNotNull() & ~F.isnan(thr))
        .select("run_id", "finished_at", thr.alias("t"))
        .orderBy(F.col("finished_at").desc_nulls_last(), F.col("run_id").desc())
        .limit(1)
        .collect()
    )
    return (int(row[0]["run_id"]), float(row[0]["t"])) if row else None


# ---------------------------------------------------------------- pollution episodes

HOTSPOTS = "reading_id long, obs_ts timestamp, ingest_ts timestamp, cell_lat double, cell_lon double, conc double, timely boolean, batch_id long"
EPISODES = (
    "cell_lat double, cell_lon double, episode_start timestamp, episode_end timestamp, "
    "readings long, avg_concentration double, max_concentration double"
)


def _episodes(hotspots: DataFrame) -> DataFrame:
    """Series of a cell's hotspot readings without a gap of more than 48 hours."""
    return (
        hotspots.groupBy(F.session_window("obs_ts", f"{LATE_AFTER_HOURS} hours"), *CELL)
        .agg(
            F.min("obs_ts").alias("episode_start"),
            F.max("obs_ts").alias("episode_end"),
            F.count(F.lit(1)).alias("readings"),
            F.avg("conc").alias("avg_concentration"),
            F.max("conc").alias("max_concentration"),
        )
        .drop("session_window")
    )


def episodes_stream(stream: DataFrame, threshold: float, out_dir: str) -> None:
    """Follow pollution episodes: when a cell's hotspot readings began, how long they lasted and how bad they got.

    A first query appends the hotspots among first deliveries to ``out_dir/hotspots``,
    and those without a usable obs_ts (none, after ingest_ts, or over 48 hours before it) to ``out_dir/late`` as
    well. A second one reads the timely hotspots as a stream into session windows and
    writes an episode to ``out_dir/episodes`` once no timely reading can extend it.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        timely = ~_is_late() & (F.col("obs_ts") <= F.col("ingest_ts"))
        hot = _cells(batch).where(F.col("conc") > threshold).withColumn("timely", F.coalesce(timely, F.lit(False)))
        rows = append(hot.select("reading_id", "obs_ts", "ingest_ts", *CELL, "conc", "timely"), f"{out_dir}/hotspots", batch_id)
        append(rows.where("NOT timely").drop("timely"), f"{out_dir}/late", batch_id)

    first = first_deliveries(stream, "obs_ts", "lat", "lon", "concentration")
    _run(first, handle, f"{out_dir}/_checkpoint/hotspots", "update")
    spark = stream.sparkSession
    if not _exists(spark, f"{out_dir}/hotspots"):
        return
    # An hour more than a timely reading needs, so that none is ever taken for late here.
    hotspots = spark.readStream.schema(HOTSPOTS).parquet(f"{out_dir}/hotspots").where("timely")
    once = hotspots.withWatermark("obs_ts", f"{LATE_AFTER_HOURS + 1} hours").dropDuplicates(["reading_id"])
    writer = _episodes(once).writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/_checkpoint/episodes")
    _drain(spark, writer.option("path", f"{out_dir}/episodes"))


def stored_episodes(spark: SparkSession, out_dir: str) -> DataFrame:
    """All episodes: the finished ones as stored, and those that may still go on, from the hotspots after them."""
    finished = appended(spark, f"{out_dir}/episodes", EPISODES)
    ends = finished.groupBy(*CELL).agg(F.max("episode_end").alias("_end"))
    hotspots = appended(spark, f"{out_dir}/hotspots", HOTSPOTS).where("timely").join(ends, CELL, "left")
    going_on = hotspots.where("_end IS NULL OR obs_ts > _end").dropDuplicates(["reading_id"])
    return finished.unionByName(_episodes(going_on))
