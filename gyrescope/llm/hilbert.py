"""Approximate nearest neighbours along shifted Hilbert curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gyrescope.llm.common import stored
from gyrescope.llm.vectors import by_length

BITS = 10


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position of each row of grid coordinates along the Hilbert curve (Skilling, 2004)."""
    x = cells.astype(np.int64).T.copy()
    step = 1 << (bits - 1)
    while step > 1:
        low = step - 1
        for k in range(len(x)):
            high = (x[k] & step) > 0
            swap = np.where(high, 0, (x[0] ^ x[k]) & low)
            x[0] ^= np.where(high, low, swap)
            x[k] ^= swap
        step >>= 1
    for k in range(1, len(x)):
        x[k] ^= x[k - 1]
    flip, step = np.zeros_like(x[0]), 1 << (bits - 1)
    while step > 1:
        flip ^= np.where(x[-1] & step, step - 1, 0)
        step >>= 1
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def _curve_positions(points: np.ndarray, scale: float, curves: int, dims: int) -> np.ndarray:
    """Key of each point on each curve: a random rotation, cut to ``dims`` axes and shifted, sets each curve."""
    random, dims = np.random.default_rng(29), min(dims, points.shape[1])
    keys = []
    for _ in range(curves):
        axes = np.linalg.qr(random.normal(size=(points.shape[1], points.shape[1])))[0][:, :dims]
        shift = random.uniform(0.4, 0.6, dims)
        # A projected coordinate of a vector of length ``scale`` spreads about scale / sqrt(dimension).
        unit = np.einsum("nd,dk->nk", points, axes) / scale * np.sqrt(points.shape[1]) / 8 + shift
        keys.append(hilbert_keys((np.clip(unit, 0, 1 - 1e-9) * (1 << BITS)).astype(np.int64), BITS))
    return np.stack(keys)


def _best(row: np.ndarray, vec_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` greatest scores of each row, ties by smaller vec_id."""
    order = np.lexsort((vec_id, -score, row))
    row, vec_id, score = row[order], vec_id[order], score[order]
    starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]][: len(row)])
    place = np.arange(len(row)) - np.repeat(starts, np.diff(np.r_[starts, len(row)]))
    return row[place < k], vec_id[place < k], score[place < k]


class _Search:
    """The best finds so far of the queries of one group, while the vectors of its segment stream past."""

    def __init__(self, k: int):
        self.k = k
        self.asked: list[tuple[np.ndarray, np.ndarray]] = []
        self.ids = self.queries = self.place = self.least = None
        self.found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))

    def ask(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.asked.append((ids, vectors))

    def give(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        if not self.asked:
            return
        if self.ids is None:
            asked, self.queries = (np.concatenate(part) for part in zip(*self.asked))
            self.ids, self.place = np.unique(asked, return_inverse=True)  # rows with the same id share one list of finds
            self.least = np.full(len(self.ids), -np.inf)
            self.size = np.sqrt(np.einsum("nd,nd->n", self.queries, self.queries))
        longest = np.sqrt(np.einsum("nd,nd->n", vectors, vectors).max())
        most, parts = min(self.k, len(ids)), [self.found]
        for at in range(0, len(self.queries), 256):
            own = slice(at, at + 256)
            place = self.place[own]
            score = self.queries[own] @ vectors.T
            score[self.ids[place][:, None] == ids] = -np.inf
            least = np.maximum(np.partition(score, -most, axis=1)[:, -most], self.least[place])
            # Rounding may differ between blocks: keep near ties and score them one pair at a time.
            row, col = np.nonzero((score >= (least - 1e-9 * self.size[own] * longest)[:, None]) & (score > -np.inf))
            parts.append((place[row], ids[col], np.einsum("nd,nd->n", self.queries[at + row], vectors[col])))
        self.found = _best(*(np.concatenate(part) for part in zip(*parts)), self.k)
        full = np.bincount(self.found[0], minlength=len(self.ids)) == self.k
        last = np.r_[self.found[0][1:] != self.found[0][:-1], True][: len(self.found[0])]
        self.least[full] = self.found[2][last & full[self.found[0]]]

    def finds(self) -> pd.DataFrame:
        row, vec_id, score = self.found
        return pd.DataFrame({"query_id": self.ids[row] if len(row) else row, "vec_id": vec_id, "score": score})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, *, k: int = 20, **options: float) -> DataFrame:
    """(query_id, rank, vec_id, score): about the ``k`` largest inner products of each query.

    Both inputs have vec_id and embedding, see :func:`~gyrescope.llm.vectors.usable_vectors`.
    The finds of all curves and segments, see :func:`segment_neighbours` and its ``options``, merge and are
    ranked by exact score, ties by smaller vec_id. A query never finds its own vec_id. With
    fewer than ``k`` others it finds all in reach; no vectors give no rows.
    """
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        segment_neighbours(vectors, queries, k=k, **options)
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def segment_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    *,
    k: int = 20,
    curves: int = 4,
    dims: int = 3,
    window: float = 0.5,
    segments: int = 4,
    segment_rows: int = 4_096,
    query_rows: int = 8_192,
) -> DataFrame:
    """(query_id, vec_id, score): the ``k`` largest inner products of each query in each segment that it searches.

    An added coordinate gives all vectors one length, so that the largest inner
    product is the nearest point. Points are projected to a few dimensions and
    ordered along several shifted Hilbert curves, each range-partitioned by Spark and
    cut into segments. A query is compared with the segments that hold the nearest
    ``window`` share of each curve.

    A curve has at most ``segments`` segments, so the finds grow with the number of queries
    and not with that of the vectors as well. A segment's vectors stream past up to ``query_rows``
    queries, which are all that a task holds, with their best finds so far.

    Vectors of different lengths are never compared: each length has curves of its own.

    ``window`` sets recall against work. Vectors with structure do with a small one;
    directions spread evenly in many dimensions need about half of each curve.
    """
    square = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)
    longest = vectors.groupBy(F.size("embedding").alias("size")).agg(F.max(square).alias("square")).collect()
    scales = {r["size"]: float(np.sqrt(r["square"])) for r in longest}

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, points in (part for batch in batches for part in by_length(batch)):
            size = points.shape[1]
            scale = scales.get(size, 1.0)
            square = np.einsum("nd,nd->n", points, points)
            asks = rows["asks"].to_numpy()
            last = np.where(asks, 0.0, np.sqrt(np.maximum(scale**2 - square, 0)))
            stretch = np.where(asks, scale / np.sqrt(square), 1.0)
            keys = _curve_positions(np.c_[points * stretch[:, None], last], scale, curves, dims)
            for curve, key in enumerate(keys):
                yield rows.assign(curve=size * curves + curve, key=key)

    both = vectors.select("vec_id", "embedding", F.lit(False).alias("asks")).unionByName(
        queries.select("vec_id", "embedding", F.lit(True).alias("asks"))
    )
    placed = both.mapInPandas(place, "vec_id long, embedding array<double>, asks boolean, curve int, key long")
    parts = max(curves, -(-vectors.count() * curves // segment_rows))
    # The hash breaks ties, so that equal vectors do not pile up in one range.
    ranged = placed.withColumn("tie", F.xxhash64("vec_id")).repartitionByRange(parts, "curve", "key", "tie")
    points = stored(ranged.withColumn("part", F.spark_partition_id()), "curves")

    # One row per curve and partition: which segments it belongs to and which its queries search.
    sizes = points.where("NOT asks").groupBy("curve", "part").count().toPandas()
    sizes = points.select("curve", "part").distinct().toPandas().merge(sizes, "left").fillna({"count": 0}).sort_values(["curve", "part"])
    by_curve = sizes.groupby("curve")["count"]
    total, end = by_curve.transform("sum"), by_curve.cumsum()
    reach = np.minimum(total * window / 2, total)
    begin = np.clip(end - sizes["count"] - reach, 0, np.maximum(total - 2 * reach, 0))
    until = np.clip(end + reach, np.minimum(2 * reach, total), total)
    sizes["segment"] = ((end - sizes["count"]) // np.maximum(np.ceil(total / segments), segment_rows)).astype(int)
    first = [int(sizes["segment"][(sizes["curve"] == c) & (end > b)].min()) if t else 0 for c, b, t in zip(sizes["curve"], begin, total)]
    final = [int(sizes["segment"][(sizes["curve"] == c) & (end - sizes["count"] < u)].max()) if t else 0 for c, u, t in zip(sizes["curve"], until, total)]
    plan = list(zip(*(map(int, sizes[c]) for c in ("curve", "part", "segment")), first, final))
    plan = points.sparkSession.createDataFrame(plan, "curve int, part int, segment int, first int, final int")
    points = points.join(F.broadcast(plan), ["curve", "part"])

    asked = points.where("asks").withColumn("segment", F.explode(F.sequence("first", "final")))
    chunks = max(1, -(-queries.count() // query_rows))
    asked = asked.withColumn("chunk", F.pmod("tie", F.lit(chunks)).cast("int"))
    given = points.where("NOT asks").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))

    group = ["curve", "segment", "chunk"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, search = None, _Search(k)
        for batch in batches:
            for (*key, is_given), rows in batch.groupby([*group, "given"]):
                if key != current:
                    yield search.finds()
                    current, search = key, _Search(k)
                (search.give if is_given else search.ask)(rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy()))
        yield search.finds()

    columns = [*group, (~F.col("asks")).alias("given"), "vec_id", "embedding"]
    both = asked.select(columns).unionByName(given.select(columns))
    # Sorted, so that the queries of a group come before the vectors they are compared with.
    return both.repartition(*group).sortWithinPartitions(*group, "given").mapInPandas(compare, "query_id long, vec_id long, score double")
