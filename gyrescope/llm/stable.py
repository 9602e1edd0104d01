"""Embedding near-duplicates: p-stable hashing of normalised vectors, then exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gyrescope.llm.common import merge_labels, pairs_in_blocks, split_cells, stored
from gyrescope.llm.vectors import by_length, usable_vectors
from gyrescope.operators.graph import connected_components

BLOCK_ROWS = 1_000
BUCKET_ROWS = 10_000


def near_vectors(
    rows: DataFrame,
    *,
    least: float = 0.93,
    tables: int = 16,
    hashes: int = 6,
    width: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """(vec_id, n_links, component_id, kept): near-duplicates among vectors of the same label.

    ``rows`` has vec_id, label and embedding. Vectors link if their labels and lengths are
    equal and their cosine is at least ``least``. Each of ``tables`` hash tables puts a normalised
    vector in the cell of ``hashes`` random projections, shifted and cut to steps of
    ``width``; vectors at 0.93 share a cell of some table in 999.5 of 1,000 cases with
    the defaults, closer ones more often. Vectors that share a cell are compared
    exactly, each pair in the first table only. Tasks return sums of links and a
    spanning forest, never all pairs, and equal vectors count as one point.

    Vectors that are null, zero or hold null or non-finite components, and rows without
    a label, link with nothing: they get 0 links and stay their own component. ``kept``
    marks the smallest vec_id of each component.
    """
    own = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), "embedding")
    sound = usable_vectors(own.where("label IS NOT NULL"))
    members = sound.withColumn("content", F.xxhash64("label", "embedding"))
    points = stored(
        members.groupBy("content", "label", "embedding").agg(F.min("vec_id").alias("point"), F.count("*").alias("copies")), "vectors"
    )

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        drawn = {}
        for batch, x in (part for batch in batches for part in by_length(batch)):
            x /= np.linalg.norm(x, axis=1, keepdims=True)
            size = x.shape[1]
            if size not in drawn:
                random = np.random.default_rng(seed)
                lines = random.normal(size=(size, tables * hashes))
                drawn[size] = lines, random.uniform(0, width, tables * hashes), random.integers(1, 1 << 62, hashes + 1) | 1
            lines, shift, mix = drawn[size]
            steps = np.floor((x @ lines + shift) / width).astype(np.int64).reshape(len(x), tables, hashes)
            label = batch["label"].to_numpy()
            hashed = pd.util.hash_array(label, categorize=False).view(np.int64)
            keys = (steps * mix[:hashes]).sum(axis=2) + (hashed * mix[hashes])[:, None] + np.arange(tables) * 1_000_003
            base = batch[["point", "copies"]].assign(embedding=list(x), cells=list(keys), size=size)
            for table in range(tables):
                yield base.assign(cell=keys[:, table], label=label)

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(["block", "point"], kind="stable")
        block, chunk, lower, point, copies, label = (batch[c].to_numpy() for c in ("block", "chunk", "lower", "point", "copies", "label"))
        x, keys, cell = np.stack(batch["embedding"].to_numpy()), np.stack(batch["cells"].to_numpy()), batch["cell"].to_numpy()
        edge = np.r_[True, block[1:] != block[:-1]]
        start = np.flatnonzero(edge)
        two = np.maximum.reduceat(chunk, start) > np.minimum.reduceat(chunk, start)
        links, group = np.zeros(len(batch), np.int64), np.arange(len(batch))
        for i, j in pairs_in_blocks(block, chunk, lower, two[np.cumsum(edge) - 1]):
            near = (np.einsum("nd,nd->n", x[i], x[j]) >= least) & (label[i] == label[j])
            i, j = i[near], j[near]
            first = (keys[i] == keys[j]).argmax(axis=1)
            near = keys[i, first] == cell[i]
            i, j = i[near], j[near]
            if len(i):
                np.add.at(links, i, copies[j])
                np.add.at(links, j, copies[i])
                group = merge_labels(group, i, j)
        out = pd.DataFrame({"point": point, "other": point[group], "links": links})
        return out[out["links"] > 0]

    schema = "point long, copies long, embedding array<double>, cells array<long>, size int, cell long, label string"
    hashed = split_cells(points.mapInPandas(cells, schema), "cell", F.col("point"), BLOCK_ROWS)
    buckets = max(1, -(-points.count() * tables // BUCKET_ROWS))
    found = stored(
        hashed.withColumn("bucket", F.pmod("block", F.lit(buckets)))
        .groupBy("bucket", "size")
        .applyInPandas(lambda batch: link(batch), "point long, other long, links long"),
        "links",
    )
    run = F.lit(0).alias("run_id")
    groups = connected_components(
        points.select(run, F.col("point").alias("vkey")),
        found.select(run, F.col("point").alias("src_key"), F.col("other").alias("dst_key")),
    ).select(F.col("vkey").alias("point"), "component_key")
    sums = found.groupBy("point").agg(F.sum("links").alias("links"))
    known = points.join(groups, "point").join(sums, "point", "left")
    known = known.select("content", "component_key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = members.select("vec_id", "content").join(known, "content").select("vec_id", "component_key", "n_links")
    component = F.coalesce("component_key", "vec_id")
    return own.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
