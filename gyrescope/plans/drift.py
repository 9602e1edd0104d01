"""The ocean's flow network: where drifters go from each grid cell, and where drifting material ends up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gyrescope.functions import utc_date
from gyrescope.operators.cells import snap_to_grid
from gyrescope.session import checkpoint_root


def track_transitions(track: DataFrame) -> DataFrame:
    """(from_cell, to_cell, transitions) between each sensor's consecutive readings, stays included.

    ``track`` has sensor_id, obs_ts, reading_id and ``cell``. A sensor's readings are ordered by time, then
    reading_id. They are ordered within each day first and the days joined end to end
    afterwards, so a busy sensor's track is never sorted in one task.
    """
    order = F.struct("obs_ts", "reading_id")
    day = track.withColumn("day", utc_date("obs_ts"))
    within = day.select("cell", F.lag("cell").over(Window.partitionBy("sensor_id", "day").orderBy(order)).alias("before"))
    ends = day.groupBy("sensor_id", "day").agg(F.min_by("cell", order).alias("cell"), F.max_by("cell", order).alias("last"))
    between = ends.select("cell", F.lag("last").over(Window.partitionBy("sensor_id").orderBy("day")).alias("before"))
    steps = within.unionByName(between).where("before IS NOT NULL")
    return steps.groupBy(F.col("before").alias("from_cell"), F.col("cell").alias("to_cell")).agg(F.count(F.lit(1)).alias("transitions"))


def flow_pagerank(cells: DataFrame, edges: DataFrame, *, damping: float = 0.85, tolerance: float = 1e-6, steps: int = 8) -> DataFrame:
    """(cell, pagerank) of a directed graph with weighted edges (from_cell, to_cell, transitions), summing to 1.

    Cells without an outgoing edge spread their rank over all cells, as the random restart does. Both
    therefore only scale the result, so the rank is the limit of x = 1 + damping * (inflow of x), divided by
    its sum. Each round takes ``steps`` such steps in one job and ends in a checkpoint; it stops once no
    cell changes by more than ``tolerance`` of its rank.
    """
    checkpoint_root(cells.sparkSession)
    leaving = edges.groupBy("from_cell").agg(F.sum("transitions").alias("leaving"))
    share = edges.join(leaving, "from_cell").select("from_cell", "to_cell", (F.lit(damping) * F.col("transitions") / F.col("leaving")).alias("share")).checkpoint()
    rank = cells.select("cell", F.lit(1.0).alias("rank")).checkpoint()
    while True:
        new = rank
        for _ in range(steps):
            flow = share.join(new, share["from_cell"] == new["cell"]).select(F.col("to_cell").alias("cell"), (F.col("share") * F.col("rank")).alias("rank"))
            new = rank.select("cell", F.lit(1.0).alias("rank")).unionByName(flow).groupBy("cell").agg(F.sum("rank").alias("rank"))
        new = new.checkpoint()
        change = F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))
        moved = new.join(rank.select("cell", F.col("rank").alias("old")), "cell").agg(change).first()[0]
        rank = new
        if moved is None or moved <= tolerance:
            return rank.crossJoin(rank.agg(F.sum("rank").alias("total"))).select("cell", (F.col("rank") / F.col("total")).alias("pagerank"))


def drift_network(readings: DataFrame, sensors: DataFrame, out_dir: str) -> DataFrame:
    """One row per 5-degree cell that drifters visited: how many stay, leave and arrive, and its PageRank.

    ``readings`` has one row per reading. Only sensors of platform drifter count, and readings with a
    time and a position. Writes ``out_dir/edges`` (coordinates of both cells, transitions) and ``out_dir/cells``,
    replacing earlier ones, and returns the cells as stored.
    """
    spark = readings.sparkSession
    drifters = sensors.where(F.lower(F.trim("platform")) == "drifter").select("sensor_id")
    placed = readings.select("reading_id", "sensor_id", "obs_ts", "lat", "lon").where("obs_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)")
    track = snap_to_grid(placed.join(drifters, "sensor_id", "left_semi")).select("reading_id", "sensor_id", "obs_ts", F.struct("cell_lat", "cell_lon").alias("cell")).checkpoint()
    edges = track_transitions(track)
    flat = edges.select(*[F.col(f"{end}_cell")[c].alias(f"{end}_{c[5:]}") for end in ("from", "to") for c in ("cell_lat", "cell_lon")], "transitions")
    flat.write.mode("overwrite").parquet(f"{out_dir}/edges")
    flat = spark.read.schema(flat.schema).parquet(f"{out_dir}/edges")
    ends = {end: F.struct(F.col(f"{end}_lat").alias("cell_lat"), F.col(f"{end}_lon").alias("cell_lon")).alias(f"{end}_cell") for end in ("from", "to")}
    edges = flat.select(*ends.values(), "transitions")

    seen = track.groupBy("cell").agg(F.count(F.lit(1)).alias("readings"))
    n, same = F.col("transitions"), F.col("from_cell") == F.col("to_cell")
    zero = F.lit(0).cast("long")
    moves = edges.select(F.col("from_cell").alias("cell"), F.when(same, n).otherwise(zero).alias("stays"), F.when(same, zero).otherwise(n).alias("departures"), zero.alias("arrivals"))
    moves = moves.unionByName(edges.where(~same).select(F.col("to_cell").alias("cell"), zero.alias("stays"), zero.alias("departures"), n.alias("arrivals")))
    sums = moves.groupBy("cell").agg(*[F.sum(c).alias(c) for c in ("stays", "departures", "arrivals")])
    cells = seen.join(sums, "cell", "left").join(flow_pagerank(seen, edges), "cell")
    counts = [F.coalesce(c, zero).alias(c) for c in ("stays", "departures", "arrivals")]
    result = cells.select("cell.cell_lat", "cell.cell_lon", "readings", *counts, "pagerank")
    result.write.mode("overwrite").parquet(f"{out_dir}/cells")
    return spark.read.schema(result.schema).parquet(f"{out_dir}/cells")
