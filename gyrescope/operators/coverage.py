"""Greedy maximum coverage on many graphs at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gyrescope.session import checkpoint_root


def greedy_cover(vertices: DataFrame, edges: DataFrame, *, group: str = "run_id", amount: str = "hotspots") -> DataFrame:
    """(group, vkey, site_rank, newly_covered, covered_share): vertices that cover the whole ``amount`` fastest.

    A site covers itself and its neighbours. Sites are chosen one after another, each time the one that
    covers the most of what is left, ties to the smallest vkey, until nothing is left. Groups without any amount have no rows.

    The choices are found many at a time. A site that covers more than every other site with which it
    shares an uncovered vertex keeps its full gain until its turn comes, since gains only
    fall. So all such sites are settled in one round, and their gains give the order in the end.
    """
    checkpoint_root(vertices.sparkSession)
    ends = edges.select(group, F.col("src_key").alias("site"), F.col("dst_key").alias("vkey"))
    both = ends.unionByName(ends.select(group, F.col("vkey").alias("site"), F.col("site").alias("vkey")))
    reach = both.unionByName(vertices.select(group, F.col("vkey").alias("site"), "vkey"))
    left = vertices.where(F.col(amount) > 0).select(group, "vkey", F.col(amount).cast("long").alias("_amount"))
    by_site, by_vertex = Window.partitionBy(group, "site"), Window.partitionBy(group, "vkey")
    pairs, rounds = left.join(reach, [group, "vkey"]), []
    while True:
        gains = pairs.withColumn("_gain", F.sum("_amount").over(by_site))
        order = F.struct("_gain", -F.col("site"))
        ahead = gains.withColumn("_first", order == F.max(order).over(by_vertex))
        settled = ahead.withColumn("_chosen", F.min("_first").over(by_site))
        state = settled.withColumn("_taken", F.max("_chosen").over(by_vertex)).drop("_first").checkpoint()
        if state.isEmpty():
            break
        rounds.append(state.where("_chosen").select(group, F.col("site").alias("vkey"), F.col("_gain").alias("newly_covered")).distinct())
        pairs = state.where("NOT _taken").select(group, "vkey", "_amount", "site")
    if not rounds:
        rounds = [left.select(group, "vkey", F.col("_amount").alias("newly_covered"))]
    sites = reduce(DataFrame.unionByName, rounds)
    turn = Window.partitionBy(group).orderBy(F.col("newly_covered").desc(), "vkey")
    so_far = F.sum("newly_covered").over(turn.rowsBetween(Window.unboundedPreceding, 0))
    total = F.sum("newly_covered").over(Window.partitionBy(group))
    return sites.select(group, "vkey", F.row_number().over(turn).alias("site_rank"), "newly_covered", (so_far / total).alias("covered_share"))
