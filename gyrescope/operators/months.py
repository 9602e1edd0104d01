"""Grid cells month by month: how polluted each was, for how long, and where pollution builds up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gyrescope.functions import utc_date
from gyrescope.operators.cells import snap_to_grid

CELL = ["cell_lat", "cell_lon"]


def month_number(date: str | Column) -> Column:
    """12 x year + month, so that neighbouring months are one apart; NULL stays NULL."""
    return (F.year(date) * 12 + F.month(date)).cast("int")


def month_start(month: str | Column) -> Column:
    """First day of the month with this :func:`month_number`."""
    zero_based = (F.col(month) if isinstance(month, str) else month) - 1
    return F.make_date(F.floor(zero_based / 12).cast("int"), (zero_based % 12 + 1).cast("int"), F.lit(1))


def cell_months(labelled: DataFrame, *, resolution: float = 5.0) -> DataFrame:
    """(cell_lat, cell_lon, month, readings, hotspots, total): labelled readings per cell and UTC month.

    ``total`` is the sum of concentrations. Readings without a time have a NULL month.
    """
    snapped = snap_to_grid(labelled, resolution=resolution)
    return snapped.groupBy(*CELL, month_number(utc_date("obs_ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("readings"), F.sum("hotspot").cast("long").alias("hotspots"), F.sum("concentration").alias("total")
    )


def hot_months(monthly: DataFrame) -> DataFrame:
    """``monthly`` (see :func:`cell_months`) with ``hot``: the cell's hotspot share was above that of all readings."""
    overall = monthly.agg((F.sum("hotspots") / F.sum("readings")).alias("overall_share"))
    share = F.col("hotspots") / F.col("readings")
    hot = F.col("month").isNotNull() & (share > F.col("overall_share"))
    return monthly.crossJoin(overall).withColumn("hot", hot).drop("overall_share")


def longest_hot_runs(monthly: DataFrame) -> DataFrame:
    """(cell_lat, cell_lon, months, hot_months, longest_run, run_start) per cell of ``monthly`` with its flag ``hot``.

    A run is a series of hot months without a gap; a month without readings ends it. Of equally long
    runs the earliest counts. Cells without any hot month have a run of 0 and no start.
    """
    run = F.col("month") - F.row_number().over(Window.partitionBy(*CELL).orderBy("month"))
    runs = monthly.where("hot").select(*CELL, "month", run.alias("run")).groupBy(*CELL, "run").agg(F.count(F.lit(1)).alias("length"), F.min("month").alias("start"))
    best = F.max(F.struct("length", (-F.col("start")).alias("start"))).alias("best")
    longest = runs.groupBy(*CELL).agg(best, F.sum("length").alias("hot"))
    cells = monthly.groupBy(*CELL).agg(F.count("month").cast("int").alias("months"))
    return cells.join(longest, CELL, "left").select(
        *CELL,
        "months",
        F.coalesce("hot", F.lit(0)).cast("int").alias("hot_months"),
        F.coalesce("best.length", F.lit(0)).cast("int").alias("longest_run"),
        month_start(-F.col("best.start")).alias("run_start"),
    )


def monthly_trends(monthly: DataFrame) -> DataFrame:
    """(cell_lat, cell_lon, readings, months, avg_concentration, slope): the line through each cell's monthly means.

    Every month weighs the same, however many readings it has. A cell with a single
    month has no slope, and readings without a time don't count.
    """
    means = monthly.where("month IS NOT NULL").withColumn("mean", F.col("total") / F.col("readings"))
    return means.groupBy(*CELL).agg(
        F.sum("readings").alias("readings"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.avg("mean").alias("avg_concentration"),
        F.when(F.count(F.lit(1)) > 1, F.regr_slope("mean", "month")).alias("slope"),
    )
