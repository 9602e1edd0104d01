"""Mixing sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_RATE = 1000


def poisson_count(uniform: Column, mean: Column) -> Column:
    """The smallest k whose Poisson distribution function reaches ``uniform``, for numbers in [0, 1).

    Terms are summed in logarithms, so a large mean does not underflow. The sum runs
    to 12 standard deviations above the mean, beyond what a double can tell from 1.
    """
    most = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(F.lit(0).alias("k"), (-mean).alias("log_p"), F.exp(-mean).alias("reached"))

    def step(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.ln(mean) - F.ln(k)
        more = F.struct(k.alias("k"), log_p.alias("log_p"), (state["reached"] + F.exp(log_p)).alias("reached"))
        return F.when(state["reached"] > uniform, state).otherwise(more)

    drawn = F.aggregate(F.sequence(F.lit(1), most), start, step, lambda state: state["k"])
    return F.when(mean > 0, drawn).otherwise(F.lit(0))


def hash_uniform(*parts: Column) -> Column:
    """A number in [0, 1) that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """(source, rate): mean copies per document that bring each source's characters to its target share.

    ``weights`` are relative; sources it leaves out get 0. Without weights all sources
    count alike. A null source is a source of its own, named null, that only equal
    weights include. The mix keeps the total number of characters.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).alias("size")).where("size > 0")
    if weights is None:
        weight = F.lit(1.0)
    else:
        chosen = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
        weight = F.coalesce(F.try_element_at(chosen, "source") if weights else chosen, F.lit(0.0))
    sizes = sizes.withColumn("weight", weight)
    total = sizes.agg(F.sum("size").alias("all_size"), F.sum("weight").alias("all_weight"))
    rate = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight") * F.col("all_size") / F.col("size")).otherwise(0.0)
    return sizes.crossJoin(total).select("source", rate.alias("rate"))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, *, seed: int = 0, copy: str = "copy") -> DataFrame:
    """``docs`` with column ``copy``: each document as often as its Poisson draw says, in global random order.

    The draw inverts a Poisson distribution whose mean is the source's rate at a
    number hashed from doc_id, text and seed, so the same input gives the same mix
    on any cluster. Rows that repeat a document repeat its draw. A document drawn 0
    times is left out. Null and empty texts follow their source's rate; a source
    without any characters cannot reach a share and is left out. Rows are dealt to
    partitions and sorted by hash, so a reader in file order sees sources mixed.

    A tiny source may need a document a million times. Its rate is then split into parts of at
    most ``PART_RATE``, each with a draw of its own (a sum of Poisson draws is one of the summed mean), and
    the parts are dealt to many tasks before they are copied. ``copy`` numbers a document's copies;
    numbers of later parts leave gaps. A column that already has its name is replaced, so name another to keep it.
    """
    rates = source_rates(docs, weights).select(F.col("source").alias("_source"), F.col("rate").alias("_rate"))
    parts = F.greatest(F.ceil(F.col("_rate") / PART_RATE), F.lit(1).cast("long"))
    rated = docs.join(rates, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_parts", parts)
    # Two steps keep the arrays short, however high the rate is.
    split = rated.where("_parts > 1").withColumn("_many", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1, F.lit(PART_RATE).cast("long"))))
    last = F.least(F.col("_many") + PART_RATE, F.col("_parts")) - 1
    split = split.withColumn("_part", F.explode(F.sequence("_many", last))).drop("_many").repartition(F.xxhash64("doc_id", "_part"))
    single = rated.where("_parts = 1").withColumn("_part", F.lit(0).cast("long"))

    key = [F.lit(seed), F.col("doc_id"), F.col("text")]
    uniform = F.when(F.col("_part") == 0, hash_uniform(*key)).otherwise(hash_uniform(*key, F.col("_part")))
    drawn = single.unionByName(split).withColumn("_copies", poisson_count(uniform, F.col("_rate") / F.col("_parts")))
    copies = drawn.where("_copies > 0").select("*", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_number"))
    copies = copies.withColumn("_copy", F.col("_part") * (2 * PART_RATE) + F.col("_number"))
    return (
        copies.withColumn("_place", F.xxhash64(F.lit(seed + 1), "doc_id", "_copy", F.length("text")))
        .repartition("_place")
        .sortWithinPartitions("_place")
        .select(*[c for c in docs.columns if c != copy], F.col("_copy").alias(copy))
    )
