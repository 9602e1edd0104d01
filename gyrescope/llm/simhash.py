"""SimHash near-duplicates: fingerprints that differ in few bits, found through per-segment bit counts."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gyrescope.llm.common import merge_labels, pairs_in_blocks, split_cells, stored, without_ids
from gyrescope.operators.graph import connected_components

SEGMENT_BITS = 2
SEGMENTS = 64 // SEGMENT_BITS
BLOCK_ROWS = 2_000
BUCKET_ROWS = 60_000


def fingerprints(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint long): the SimHash of each text's word shingles.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and a
    shingle is ``shingle`` words joined by single spaces, repeats included. A text
    of fewer words is one shingle; a null text or one without words gets 0. A bit
    is set if it is set in over half of the shingles' XXH64 values (seed 42).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = np.zeros(batch.num_rows, np.uint64)
            hashes: list[int] = []
            starts: list[int] = []
            rows: list[int] = []

            def flush() -> None:
                if rows:
                    bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
                    size = np.diff([*starts, len(hashes)])
                    out[rows] = np.packbits(2 * ones > size[:, None], axis=1, bitorder="little").view("<u8")[:, 0]
                    hashes.clear(), starts.clear(), rows.clear()

            for k, value in enumerate(batch.column(1)):
                words = (value.as_py() or b"").lower().split()
                if not words:
                    continue
                rows.append(k)
                starts.append(len(hashes))
                parts = zip(*(words[s:] for s in range(shingle))) if len(words) >= shingle else [words]
                hashes.extend(map(xxhash.xxh64_intdigest, map(b" ".join, parts), repeat(42)))
                if len(hashes) > 200_000:
                    flush()
            flush()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _segment_counts(prints: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return bits.reshape(-1, SEGMENTS, SEGMENT_BITS).sum(axis=2, dtype=np.int8)


def fingerprint_links(prints: DataFrame, *, max_distance: int = 4) -> DataFrame:
    """(a, b): links that connect exactly the fingerprints within ``max_distance`` bits of each other.

    ``prints`` holds distinct values in column ``fingerprint``. Each is mapped to the
    bit counts of its 32 segments. One differing bit moves one count by at most one,
    so the Manhattan distance of the counts never exceeds the Hamming distance. The
    32 dimensions form ``max_distance + 2`` subspaces; fingerprints within reach agree
    on at least two of them. Every pair of subspaces is a grid whose cells are joined;
    the Manhattan bound drops most pairs and the exact distance decides. Each task
    returns a spanning forest of its links, never all pairs.
    """
    groups = max_distance + 2
    if groups > SEGMENTS:
        raise ValueError("max_distance is too large for the number of segments")

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.random.default_rng(11).integers(1, 1 << 62, SEGMENTS, dtype=np.int64) | 1
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            mixed = _segment_counts(values).astype(np.int64) * weights
            part = np.stack([mixed[:, g::groups].sum(axis=1) for g in range(groups)])
            for n, (g, h) in enumerate(combinations(range(groups), 2)):
                cell = (part[g] * 3 + part[h]) * 31 + n
                yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(values)], ["cell", "fingerprint"])

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "fingerprint"], kind="stable")
        values = rows["fingerprint"].to_numpy()
        counts = _segment_counts(values)
        block, chunk, lower = (rows[c].to_numpy() for c in ("block", "chunk", "lower"))
        edge = np.r_[True, block[1:] != block[:-1]]
        start = np.flatnonzero(edge)
        two = np.maximum.reduceat(chunk, start) > np.minimum.reduceat(chunk, start)
        label = np.arange(len(rows))
        for i, j in pairs_in_blocks(block, chunk, lower, two[np.cumsum(edge) - 1]):
            near = np.abs(counts[i] - counts[j]).sum(axis=1) <= max_distance
            i, j = i[near], j[near]
            near = np.bitwise_count((values[i] ^ values[j]).view(np.uint64)) <= max_distance
            if near.any():
                label = merge_labels(label, i[near], j[near])
        own = label != np.arange(len(rows))
        return pd.DataFrame({"a": values[own], "b": values[label[own]]}).drop_duplicates()

    cells = prints.select("fingerprint").mapInArrow(keys, "cell long, fingerprint long")
    blocks = split_cells(cells, "cell", F.col("fingerprint"), BLOCK_ROWS)
    buckets = max(1, -(-prints.count() * groups * (groups - 1) // 2 // BUCKET_ROWS))
    return (
        blocks.withColumn("bucket", F.pmod("block", F.lit(buckets)))
        .groupBy("bucket")
        .applyInPandas(lambda rows: link(rows), "a long, b long")
    )


def simhash_groups(
    docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", shingle: int = 4, max_distance: int = 4
) -> DataFrame:
    """(doc_id, fingerprint long, component_id): near-duplicate groups named by their smallest doc_id.

    Documents link when their fingerprints differ in at most ``max_distance`` bits;
    groups are the connected components of all links. Equal fingerprints count as
    one point, so thousands of copies cost no more than one. Texts without words
    share fingerprint 0 and link like any others. Empty input gives an empty result.
    """
    prints = stored(fingerprints(docs, doc_id=doc_id, text=text, shingle=shingle), "fingerprints")
    points = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "points")
    links = fingerprint_links(points, max_distance=max_distance)
    run = F.lit(0).alias("run_id")
    named = connected_components(
        points.select(run, F.col("fingerprint").alias("vkey")),
        links.select(run, F.col("a").alias("src_key"), F.col("b").alias("dst_key")),
    ).select(F.col("vkey").alias("fingerprint"), "component_key")
    points = named.join(points, "fingerprint")
    least = points.groupBy("component_key").agg(F.min("first_id").alias("component_id"))
    groups = points.join(least, "component_key").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, *, shingle: int = 4, max_distance: int = 4) -> DataFrame:
    """The documents without near-duplicates: of each group only the smallest doc_id stays.

    All columns are kept as they are. Rows that repeat a doc_id stay or go together.
    """
    groups = stored(simhash_groups(docs, shingle=shingle, max_distance=max_distance), "groups")
    gone = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return without_ids(docs, gone)
