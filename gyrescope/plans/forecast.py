"""Forecast of next month's hotspot cells from the months before it."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gyrescope.operators.months import CELL, month_start
from gyrescope.session import stored

SIGNS = ["cell_lat", "cell_lon", "season", "readings", "share", "mean", "hot_now", "past_readings", "past_share", "past_mean", "past_hot"]


def cell_signs(monthly: DataFrame) -> DataFrame:
    """``monthly`` (see :func:`gyrescope.operators.months.hot_months`) with what is known of each cell at the end of the month.

    Adds the columns ``SIGNS``, which cover this month and earlier ones, and ``hot_next``: whether the
    cell was hot in the month that follows, null if it has no readings then.
    """
    order = Window.partitionBy(*CELL).orderBy("month")
    past = order.rowsBetween(Window.unboundedPreceding, 0)
    following = F.lead(F.struct("month", "hot")).over(order)
    return monthly.where("month IS NOT NULL").select(
        "*",
        ((F.col("month") - 1) % 12 + 1).alias("season"),
        (F.col("hotspots") / F.col("readings")).alias("share"),
        (F.col("total") / F.col("readings")).alias("mean"),
        F.col("hot").cast("double").alias("hot_now"),
        F.sum("readings").over(past).alias("past_readings"),
        (F.sum("hotspots").over(past) / F.sum("readings").over(past)).alias("past_share"),
        (F.sum("total").over(past) / F.sum("readings").over(past)).alias("past_mean"),
        F.avg(F.col("hot").cast("double")).over(past).alias("past_hot"),
        F.when(following["month"] == F.col("month") + 1, following["hot"].cast("int")).alias("hot_next"),
    )


def forecast_month(signs: DataFrame, month: int, *, trees: int = 30, depth: int = 10, seed: int = 42) -> DataFrame:
    """(cell_lat, cell_lon, probability, hot_next) of every cell with readings in the month before ``month``.

    The forest learns from pairs of neighbouring months that both lie before ``month``. If
    none of them, or all of them, end in a hot month, there is nothing to learn,
    and each cell is expected to stay as it is.
    """
    known = signs.where((F.col("month") + 1 < month) & F.col("hot_next").isNotNull())
    asked = signs.where(F.col("month") == month - 1)
    if known.select("hot_next").distinct().count() < 2:
        return asked.select(*CELL, F.col("hot_now").alias("probability"), "hot_next")
    pack = VectorAssembler(inputCols=SIGNS, outputCol="signs")
    forest = RandomForestClassifier(featuresCol="signs", labelCol="hot_next", numTrees=trees, maxDepth=depth, seed=seed)
    scored = forest.fit(pack.transform(known)).transform(pack.transform(asked))
    return scored.select(*CELL, vector_to_array("probability")[1].alias("probability"), "hot_next")


def forecast_hotspots(monthly: DataFrame, out_dir: str) -> DataFrame:
    """Forecasts for the latest month with readings, whose outcome is known, and for the month after it.

    Writes ``out_dir/forecast`` (Parquet) and ``out_dir/record`` (JSON: the month and the share of right
    forecasts for it), replacing earlier ones, and returns the forecasts as stored.
    """
    spark = monthly.sparkSession
    signs = stored(cell_signs(monthly), "cell-signs")
    last = signs.agg(F.max("month")).first()[0]
    parts = []
    for month in [last, last + 1] if last else [0]:
        row = forecast_month(signs, month).select(
            month_start(F.lit(month)).alias("forecast_month") if last else F.lit(None).cast("date").alias("forecast_month"),
            *CELL,
            "probability",
            (F.col("probability") > 0.5).cast("int").alias("predicted"),
            F.col("hot_next").alias("actual"),
        )
        parts.append(row)
    forecast = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    forecast.write.mode("overwrite").parquet(f"{out_dir}/forecast")
    forecast = spark.read.schema(forecast.schema).parquet(f"{out_dir}/forecast")
    known = forecast.where("actual IS NOT NULL")
    right = F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy")
    known.agg(F.max("forecast_month").alias("month"), F.count(F.lit(1)).alias("cells"), right).coalesce(1).write.mode("overwrite").json(f"{out_dir}/record")
    return forecast
