"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gyrescope.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage: a later job, or one that lost an executor, reads the files
    instead of computing the rows again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


FILTER_BITS = 1 << 26


def perhaps_listed(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` with column ``_listed``: false only where doc_id is surely not in ``ids``.

    One bit per hashed id goes to every executor, in pages of 4 KB. There are at most
    2,049 pages (8 MB) however many ids there are.
    """
    place = F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FILTER_BITS))
    pages = (
        ids.select(place.alias("_place"))
        .groupBy(F.bitmap_bucket_number("_place").alias("_page"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("_place")).alias("_bits"))
    )
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    listed = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    return docs.join(F.broadcast(pages), F.bitmap_bucket_number(place) == F.col("_page"), "left").select(
        *docs.columns, listed.alias("_listed")
    )


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is in ``ids``; hardly any other text is shuffled."""
    return perhaps_listed(docs, ids).where("_listed").join(ids.hint("merge"), "doc_id", "left_semi").select(docs.columns)


def without_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose doc_id is not in ``ids``, null ones among them; few of those that stay are shuffled."""
    rows = perhaps_listed(docs, ids)
    unsure = rows.where("_listed").join(ids.hint("merge"), "doc_id", "left_anti")
    return rows.where("NOT _listed").unionByName(unsure).select(docs.columns)


def split_cells(rows: DataFrame, cell: str, item: Column, most: int) -> DataFrame:
    """Deal the rows of each cell to blocks of about ``most`` rows that together hold every pair.

    A cell with more than ``most`` rows is cut into chunks by the hash of ``item``,
    and each pair of chunks becomes a block of its own, so no task has to hold a
    whole hot cell. Adds ``block`` (one per cell and pair of chunks), ``chunk`` and
    ``lower`` (the smaller chunk of the block): in a block of two chunks only pairs
    across them count, see :func:`pairs_in_blocks`.
    """
    heavy = (
        rows.groupBy(F.col(cell).alias("_cell"))
        .count()
        .where(F.col("count") > most)
        .select("_cell", F.ceil(F.col("count") / F.lit(most)).cast("int").alias("_chunks"))
    )
    chunks = F.coalesce("_chunks", F.lit(1))
    return (
        rows.join(heavy, F.col(cell) == F.col("_cell"), "left")
        .withColumn("chunk", F.pmod(F.xxhash64(item, F.lit(7)), chunks).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), chunks - 1)))
        .withColumn("lower", F.least("chunk", "_other"))
        .withColumn("block", F.xxhash64(cell, "lower", F.greatest("chunk", "_other")))
        .drop("_cell", "_chunks", "_other")
    )


def pairs_in_blocks(
    block: np.ndarray, chunk: np.ndarray, lower: np.ndarray, two: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs (i, j) of rows in the same block, a bounded number at a time.

    ``block`` must be sorted. In blocks of two chunks (``two``) only pairs across
    the chunks are given, as pairs within a chunk belong to that chunk's own block.
    """
    live, step = np.arange(len(block)), 1
    while True:
        live = live[live + step < len(block)]
        live = live[block[live] == block[live + step]]
        if not len(live):
            return
        other = live + step
        keep = ~two[live] | (chunk[live] != chunk[other])
        if keep.any():
            yield live[keep], other[keep]
        step += 1


def merge_labels(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Union the sets of rows ``i`` and ``j``; ``label`` names each row's set by its smallest index."""
    while True:
        a, b = label[i], label[j]
        apart = a != b
        if not apart.any():
            return label
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label = up
