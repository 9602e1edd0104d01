"""Repeated passages: bytes of 50-byte strings that an earlier document holds too.

A suffix sort of every byte position would move many times the input. Two documents
that share a 50-byte string also share its anchor, the 20-byte part with the smallest
hash, so only suffixes around anchors that occur in several documents are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH, ANCHOR = 50, 20
SHIFTS = LENGTH - ANCHOR  # how far an anchor may lie behind the start of its string
BLOCK_BYTES = 10_000_000
PIECE = 1_000_000
CONTEXTS = 40_000
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.uint64(2**64 - 1)


def _power(n: int) -> np.uint64:
    return np.uint64(pow(int(BASE), n, 2**64))


def _hash_grams(data: np.ndarray) -> np.ndarray:
    """Mixed polynomial hash of the ``ANCHOR`` bytes from each position, by doubling."""
    one = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
    size, parts = 1, {1: one}
    while size * 2 <= ANCHOR:
        last = parts[size]
        parts[size * 2] = last[:-size] * _power(size) + last[size:]
        size *= 2
    total, done = parts[size], size
    while done < ANCHOR:
        size = max(s for s in parts if done + s <= ANCHOR)
        more = parts[size][done:]
        total, done = total[: len(more)] * _power(size) + more, done + size
    total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(29))


def _slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each window of ``width`` values."""
    size = 1
    while size * 2 <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return pick(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, hashes) of the anchors of every 50-byte string in joined texts that end at ``ends``."""
    found, hashes = [], []
    for start in range(0, len(data), PIECE):
        low = max(0, start - SHIFTS)
        piece = data[low : start + PIECE + SHIFTS + ANCHOR]
        if len(piece) < LENGTH:
            continue
        grams = _hash_grams(piece)
        near = ends[(ends > low) & (ends < low + len(piece) + ANCHOR)]
        across = (near[:, None] - np.arange(1, ANCHOR) - low).ravel()
        grams[across[(across >= 0) & (across < len(grams))]] = NEVER
        least = _slide(grams, SHIFTS + 1, np.minimum)
        edge = np.zeros(SHIFTS, np.uint64)
        chosen = (_slide(np.r_[edge, least, edge], SHIFTS + 1, np.maximum) == grams) & (grams != NEVER)
        at = np.flatnonzero(chosen)
        at = at[(at + low >= start) & (at + low < start + PIECE)]
        found.append(at + low), hashes.append(grams[at])
    return np.concatenate([np.zeros(0, np.int64), *found]), np.concatenate([np.zeros(0, np.uint64), *hashes])


class _Block:
    """The texts of one block, joined in a fixed order, with their anchors."""

    def __init__(self, rows: pd.DataFrame) -> None:
        ids, texts = rows["doc_id"].tolist(), rows["text"].tolist()
        order = sorted(range(len(ids)), key=lambda k: (ids[k], texts[k]))
        self.ids, self.texts = np.array([ids[k] for k in order], np.int64), [texts[k] for k in order]
        self.ends = np.cumsum([len(t) for t in self.texts])
        self.starts = self.ends - [len(t) for t in self.texts]
        self.data = np.frombuffer(b"".join(self.texts), np.uint8)

    def anchors(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        at, hashes = anchors(self.data, self.ends)
        return at, hashes, np.searchsorted(self.ends, at, side="right")

    def by_shard(self, hashes: np.ndarray, text: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
        """(shard, hashes in it): each distinct hash, twice if several documents of the block hold it."""
        if not len(hashes):
            return
        doc = self.ids[text]
        order = np.lexsort((doc, hashes))
        value, doc = hashes[order], doc[order]
        first = np.r_[True, value[1:] != value[:-1]]
        other = np.r_[False, (value[1:] == value[:-1]) & (doc[1:] != doc[:-1])]
        second = other & (np.r_[0, np.cumsum(other)[:-1]] == np.maximum.accumulate(np.where(first, np.cumsum(other), 0)))
        value = value[first | second]
        shard = (value >> np.uint64(32)) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(shards + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            yield int(k), value[order[cuts[k] : cuts[k + 1]]]


def _shared_hashes(rows: pd.DataFrame) -> pd.DataFrame:
    """For each block's hashes in this shard, one bit each: does another document hold it?"""
    parts = [np.frombuffer(v, np.uint32) for v in rows["hashes"]]
    _, which, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    bits = np.split(count[which] > 1, np.cumsum([len(p) for p in parts])[:-1])
    return pd.DataFrame({"to": rows["block"], "part": rows["shard"], "bits": [np.packbits(b).tobytes() for b in bits]})


def _prefix_hashes(rows: np.ndarray) -> np.ndarray:
    """Polynomial hash of each row's first 0, 1, 2, ... bytes."""
    prefix = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
    for k in range(rows.shape[1]):
        prefix[:, k + 1] = prefix[:, k] * BASE + rows[:, k] + np.uint64(1)
    return prefix


def _earlier_strings(context: np.ndarray, before: np.ndarray, after: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last shift at which each context holds a 50-byte string of a smaller document; -1 for none.

    All suffixes at one shift are merge-sorted by the hash of their first 50 bytes,
    taken from prefix hashes in constant time. Bytes are compared before a match
    counts; texts that only share the hash are sorted again among themselves.
    """
    order = np.argsort(doc, kind="stable")
    prefix = _prefix_hashes(context)
    first, last = np.full(len(doc), -1), np.full(len(doc), -1)
    for shift in range(SHIFTS + 1):
        rows = order[(before[order] >= SHIFTS - shift) & (after[order] >= shift + ANCHOR)]
        value = prefix[:, shift + LENGTH] - prefix[:, shift] * _power(LENGTH)
        while len(rows):
            rows = rows[np.argsort(value[rows], kind="stable")]
            head = np.r_[True, value[rows[1:]] != value[rows[:-1]]]
            rows, least = rows[~head], rows[np.flatnonzero(head)[np.cumsum(head) - 1]][~head]
            same = (context[rows, shift : shift + LENGTH] == context[least, shift : shift + LENGTH]).all(axis=1)
            hit = rows[same & (doc[rows] > doc[least])]
            first[hit] = np.where(first[hit] < 0, shift, first[hit])
            last[hit] = shift
            rows = rows[~same]
    return first, last


def remove_repeats(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): texts without what an earlier document says too.

    Texts count as UTF-8 bytes, a null text as empty. A byte goes if it lies in a
    50-byte string that also starts in a document with a smaller doc_id, judged on the
    input. ``kept`` holds the remaining bytes, which may cut a character. Rows with the
    same doc_id count as one document and do not remove each other's text.

    The texts are shuffled once, to blocks. Blocks exchange four bytes per anchor to
    learn which are shared, then the bytes around shared anchors, of the smallest
    document per block only, so a passage in a third of all documents costs each block
    one row.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    def offer(rows: pd.DataFrame) -> pd.DataFrame:
        block = _Block(rows)
        _, hashes, doc = block.anchors()
        out = [(k, int(rows["block"].iloc[0]), v.astype(np.uint32).tobytes()) for k, v in block.by_shard(hashes, doc, blocks)]
        return pd.DataFrame(out, columns=["shard", "block", "hashes"])

    def surroundings(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """Bytes around shared anchors by shard; what the block can settle itself goes out as settled spans."""
        names = ["shard", "to", "context", "docs", "places"]
        if not len(rows) or not len(answers):
            return pd.DataFrame(columns=names)
        block = _Block(rows)
        at, hashes, doc = block.anchors()
        bits = dict(zip(answers["part"], answers["bits"]))
        shared = [v[np.unpackbits(np.frombuffer(bits[k], np.uint8), count=len(v)) > 0] for k, v in block.by_shard(hashes, doc, blocks)]
        use = np.isin(hashes, np.concatenate([np.zeros(0, np.uint64), *shared]))
        at, hashes, doc = at[use], hashes[use], doc[use]
        before = np.minimum(at - block.starts[doc], SHIFTS)
        after = np.minimum(block.ends[doc] - at, LENGTH)
        padded = np.r_[np.zeros(SHIFTS, np.uint8), block.data, np.zeros(LENGTH, np.uint8)]
        context = np.lib.stride_tricks.sliding_window_view(padded, SHIFTS + LENGTH)[at]
        place = np.arange(-SHIFTS, LENGTH)
        context = np.where((place >= -before[:, None]) & (place < after[:, None]), context, 0).astype(np.uint8)
        # Equal surroundings in the block: all but the smallest document's are repeats.
        whole = np.c_[context, before.astype(np.uint8), after.astype(np.uint8)]
        _, which = np.unique(np.ascontiguousarray(whole).view(f"V{whole.shape[1]}").ravel(), return_inverse=True)
        least = np.full(which.max(initial=-1) + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, which, block.ids[doc])
        own = least[which] == block.ids[doc]
        long = ~own & (before + after >= LENGTH)
        to, out = int(rows["block"].iloc[0]), []
        settled = np.stack([at - before, at + after], axis=1)[long].astype(np.int64)
        out.append((to % blocks, to, b"", _merge(settled).tobytes(), b""))
        whole, docs, places = whole[own], block.ids[doc[own]], at[own].astype(np.int32)
        shard = (hashes[own] >> np.uint64(32)) % np.uint64(blocks)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(blocks + 1))
        for k in np.flatnonzero(np.diff(cuts)):
            part = order[cuts[k] : cuts[k + 1]]
            out.append((int(k), to, whole[part].tobytes(), docs[part].tobytes(), places[part].tobytes()))
        return pd.DataFrame(out, columns=names)

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        """Spans (from, to) to remove in each block."""
        is_open = rows["context"].map(len) > 0
        out = list(zip(rows["to"][~is_open], rows["docs"][~is_open]))
        if is_open.any():
            rows = rows[is_open]
            whole = np.frombuffer(b"".join(rows["context"]), np.uint8).reshape(-1, SHIFTS + LENGTH + 2)
            doc, at = np.frombuffer(b"".join(rows["docs"]), np.int64), np.frombuffer(b"".join(rows["places"]), np.int32)
            first, last = np.full(len(doc), -1), np.full(len(doc), -1)
            # Some anchors at a time, so that the prefix hashes stay small.
            turn = _prefix_hashes(whole[:, SHIFTS : SHIFTS + ANCHOR])[:, -1] >> np.uint64(40)
            turn = turn % np.uint64(len(doc) // CONTEXTS + 1)
            for k in range(len(doc) // CONTEXTS + 1):
                now = np.flatnonzero(turn == k)
                first[now], last[now] = _earlier_strings(whole[now, :-2], whole[now, -2], whole[now, -1], doc[now])
            spans = np.stack([at - SHIFTS + first, at - SHIFTS + last + LENGTH], axis=1).astype(np.int64)
            ends = np.cumsum([len(v) // 8 for v in rows["docs"]])
            for to, start, end in zip(rows["to"], [0, *ends[:-1]], ends):
                hit = np.flatnonzero(first[start:end] >= 0) + start
                if len(hit):
                    out.append((to, _merge(spans[hit]).tobytes()))
        return pd.DataFrame(out, columns=["target", "spans"])

    def cut(rows: pd.DataFrame, removals: pd.DataFrame) -> pd.DataFrame:
        if not len(rows):
            return pd.DataFrame(columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])
        block = _Block(rows)
        spans = _merge(np.concatenate([np.zeros((0, 2), np.int64), *(np.frombuffer(v, np.int64).reshape(-1, 2) for v in removals["spans"])]), block.starts)
        first, last = np.searchsorted(spans[:, 0], block.starts), np.searchsorted(spans[:, 0], block.ends)
        out = []
        for doc, text, start, a, b in zip(block.ids.tolist(), block.texts, block.starts.tolist(), first.tolist(), last.tolist()):
            own = (spans[a:b] - start).tolist()
            kept = b"".join(text[x:y] for x, y in zip([0, *(e for _, e in own)], [*(s for s, _ in own), len(text)])) if own else text
            out.append((doc, len(text), len(text) - len(kept), len(own), kept))
        return pd.DataFrame(out, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    offers = dealt.groupBy("block").applyInPandas(lambda rows: offer(rows), "shard int, block int, hashes binary")
    answers = offers.groupBy("shard").applyInPandas(lambda rows: _shared_hashes(rows), "to int, part int, bits binary")
    asked = dealt.groupBy("block").cogroup(answers.groupBy("to"))
    around = asked.applyInPandas(lambda a, b: surroundings(a, b), "shard int, to int, context binary, docs binary, places binary")
    removals = around.groupBy("shard").applyInPandas(lambda rows: settle(rows), "target int, spans binary")
    return (
        dealt.groupBy("block")
        .cogroup(removals.groupBy("target"))
        .applyInPandas(lambda a, b: cut(a, b), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def _merge(spans: np.ndarray, borders: np.ndarray | None = None) -> np.ndarray:
    """Union of spans as sorted, disjoint ones.

    Spans that only meet stay apart, as they may belong to two texts. Given the
    texts' ``borders``, those that meet within a text become one.
    """
    if not len(spans):
        return spans
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    start, reach = spans[1:, 0], np.maximum.accumulate(spans[:, 1])
    apart = start >= reach[:-1]
    if borders is not None:
        apart &= (start > reach[:-1]) | np.isin(start, borders)
    at = np.flatnonzero(np.r_[True, apart])
    return np.stack([spans[at, 0], reach[np.r_[at[1:], len(spans)] - 1]], axis=1)
