"""Which conversations begin with the same turns: a trie of turns, built in sorted ranges.

A turn becomes a record of 20 bytes, a digest of role and text and the text's length,
and a conversation the string of its records. Byte order then keeps conversations
with a common beginning together. Distinct conversations are dealt to tasks
by range, each task builds small tries one after another, and only the few
nodes that reach over the edge of such a trie are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gyrescope.llm.common import stored

RECORD = 20
IDS_PER_PART = 4096

SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODES = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "task int, first binary, last binary"
)
ARROW = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string(), "int": pa.int32()}


def gather_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): one row per conversation from a table of (conv_id, turn, role, text).

    Turns are ordered by number, null first; equal numbers by role, then text. Null
    roles and texts become empty. Rows without conv_id belong to no conversation.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return rows.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"], t["text"])).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """(path, conv_id, n, ids): distinct conversations with their ids, at most ``IDS_PER_PART`` ids a row."""

    def record(turn):
        said = F.concat(F.length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"])
        return F.concat(F.md5(said.cast("binary")), F.lpad(F.hex(F.length(turn["text"]).cast("long")), 8, "0"))

    path = F.unhex(F.array_join(F.transform("turns", record), "")).alias("path")
    part = F.floor(F.col("conv_id") / F.lit(IDS_PER_PART)).alias("part")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",")
    return (
        conversations.select("conv_id", path, part)
        .groupBy("path", "part")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), ids.alias("ids"))
        .select("path", "conv_id", "n", "ids")
    )


@dataclass
class _Member:
    """A distinct conversation: how many there are, the smallest id and a hash of all ids in order."""

    path: bytes
    conv_id: int
    n: int
    ends: str


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[_Member]:
    """Rows of the same path, which follow one another, as one member; ids pass through a running hash."""
    path = digest = None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if row[0] == path:
                n += row[2]
                digest.update(b",")
            else:
                if path is not None:
                    yield _Member(path, conv_id, n, digest.hexdigest())
                path, conv_id, n = row[:3]
                digest = hashlib.sha256()
            digest.update(row[3].encode())
    if path is not None:
        yield _Member(path, conv_id, n, digest.hexdigest())


def _shared(a: bytes, b: bytes) -> int:
    """Number of turns that two conversations have in common at their start."""
    most = min(len(a), len(b)) // RECORD
    return next((d for d in range(most) if a[d * RECORD : (d + 1) * RECORD] != b[d * RECORD : (d + 1) * RECORD]), most)


def _keys(path: bytes, depth: int) -> list[bytes]:
    """Names of the nodes at depth 0 to ``depth`` of a path."""
    digest = hashlib.md5()
    keys = [digest.digest()]
    for d in range(depth):
        digest.update(path[d * RECORD : (d + 1) * RECORD])
        keys.append(digest.copy().digest())
    return keys


def _lengths(records: bytes) -> list[int]:
    """Text lengths of a string of turn records."""
    return np.frombuffer(records, np.uint8).reshape(-1, RECORD)[:, 16:].copy().view(">u4").ravel().tolist()


class _Trie:
    """A ternary search tree of turn codes: among siblings ``low`` and ``high`` lead on, ``down`` leads to the next turn."""

    def __init__(self) -> None:
        self.code, self.low, self.high, self.down, self.up = [-1], [-1], [-1], [-1], [-1]

    def _add(self, code: int, up: int) -> int:
        for column, value in ((self.code, code), (self.low, -1), (self.high, -1), (self.down, -1), (self.up, up)):
            column.append(value)
        return len(self.code) - 1

    def insert(self, codes: list[int]) -> list[int]:
        """The nodes along ``codes``, from the root on; missing ones are added."""
        at, nodes = 0, [0]
        for code in codes:
            links, node = self.down, at
            while links[node] >= 0:
                node = links[node]
                if code == self.code[node]:
                    break
                links = self.low if code < self.code[node] else self.high
            else:
                links[node] = len(self.code)
                node = self._add(code, at)
            at = node
            nodes.append(at)
        return nodes


def _middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, the median of each range before its halves, so that search trees stay balanced."""
    ranges = [(0, n)]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            ranges += [(middle + 1, b), (a, middle)]


def _trie_nodes(members: list[_Member], before: bytes | None, after: bytes | None) -> list[tuple]:
    """Rows (see ``NODES``) of one trie over ``members``, which follow one another in path order.

    ``before`` and ``after`` are the paths next to them in the same task, None at its ends.
    A node that reaches beyond the trie, or may do so, gets a key: its row holds only a part of its sums.
    """
    records = b"".join(m.path for m in members)
    turns = pa.FixedSizeBinaryArray.from_buffers(pa.binary(RECORD), len(records) // RECORD, [None, pa.py_buffer(records)])
    coded = turns.cast(pa.binary()).dictionary_encode()
    order = pc.array_sort_indices(coded.dictionary)
    rank = np.argsort(order.to_numpy())
    codes = rank[coded.indices.to_numpy()].tolist()
    length = _lengths(b"".join(coded.dictionary.take(order).to_pylist()))
    starts = np.r_[0, np.cumsum([len(m.path) // RECORD for m in members])].tolist()

    trie, edges, ending = _Trie(), {}, {}
    for k in _middle_first(len(members)):
        nodes = trie.insert(codes[starts[k] : starts[k + 1]])
        ending[nodes[-1]] = members[k]
        if k in (0, len(members) - 1):
            edges[k] = nodes
    first, last = members[0].path, members[-1].path
    old = _shared(first, before) if before is not None else 0
    reach = {0: old if before is not None else len(first) // RECORD}
    tail = _shared(last, after) if after is not None else len(last) // RECORD
    reach[len(members) - 1] = max(tail, reach.get(len(members) - 1, 0))
    keys = {node: key for k, depth in reach.items() for node, key in zip(edges[k], _keys(members[k].path, depth))}
    begun_before = set(edges[0][: old + 1]) if before is not None else set()
    goes_on = edges[len(members) - 1][-1] if after is not None and after.startswith(last) else None

    size = len(trie.code)
    depth, convs, saved, leaves, children = [0] * size, [0] * size, [0] * size, [0] * size, [0] * size
    smallest: list[int | None] = [None] * size
    for node in range(1, size):
        depth[node] = depth[trie.up[node]] + 1
    for node in range(size - 1, -1, -1):
        if member := ending.get(node):
            convs[node] += member.n
            smallest[node] = member.conv_id if smallest[node] is None else min(smallest[node], member.conv_id)
        if trie.down[node] < 0 and node != goes_on:
            leaves[node] += 1
        if node:
            up, new = trie.up[node], node not in begun_before
            saved[node] += (convs[node] - new) * length[trie.code[node]]
            convs[up] += convs[node]
            saved[up] += saved[node]
            leaves[up] += leaves[node]
            children[up] += new
            smallest[up] = smallest[node] if smallest[up] is None else min(smallest[up], smallest[node])
    rows = []
    for node in range(size):
        up = trie.up[node]
        parent_key = keys.get(up)
        parent = None if up < 0 or parent_key else smallest[up]
        ends = ending[node].ends if node in ending else None
        sums = (convs[node], children[node], leaves[node], saved[node])
        rows.append((keys.get(node), parent_key, smallest[node], depth[node], parent, *sums, ends, None, None, None))
    return rows


def _grow_tries(batches: Iterator[pa.RecordBatch], trie_turns: int) -> Iterator[pa.RecordBatch]:
    """Node rows of one task's range of paths, and a last row with its first and last path."""
    schema = pa.schema([(name, ARROW[kind]) for name, kind in map(str.split, NODES.split(", "))])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    held, turns, before, first = [], 0, None, None
    for member in _members(batches):
        if turns >= trie_turns:
            yield table(_trie_nodes(held, before, member.path))
            held, turns, before = [], 0, held[-1].path
        first = member.path if first is None else first
        held.append(member)
        turns += 1 + len(member.path) // RECORD
    if held:
        yield table(_trie_nodes(held, before, None))
        yield table([(None,) * 10 + (TaskContext.get().partitionId(), first, held[-1].path)])


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Corrections to nodes that two neighbouring tasks both counted as begun, or took for the end of a path."""
    for batch in batches:
        rows = []
        for last, following in zip(*(column.to_pylist() for column in batch.columns)):
            shared = _shared(last, following)
            length, ended = _lengths(last[: shared * RECORD]) if shared else [], len(last) == shared * RECORD
            saved = 0
            for depth, key in reversed(list(enumerate(_keys(last, shared)))):
                saved += length[depth - 1] if depth else 0
                rows.append((key, -int(depth < shared), -int(ended), saved))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))], ["key", *SUMS[1:]]
            )


def prefix_trie(conversations: DataFrame, *, trie_turns: int = 50_000) -> DataFrame:
    """One row per distinct beginning of conversations, the empty one included.

    ``conversations`` has conv_id (unique) and turns, an array of (role, text) without nulls; see
    :func:`gather_turns`. Conversations that begin with a node's turns are its members. Returns
    conv_id (smallest member), depth (number of turns), parent_conv_id (conv_id of the node one turn
    shorter, null for the empty beginning), n_convs (members), n_children, n_leaves (nodes
    without children below it, or itself), saved_tokens (characters that need not be stored or
    computed again, for this node and all below it, if each shared turn is kept once) and ends_sha256
    (of the comma-joined ids, in ascending order, of members that end here).

    Copies of a conversation are combined before paths are sorted, and a frequent beginning
    is spread over many tasks. ``trie_turns`` bounds the size of one trie, and so a task's memory. An empty table gives an empty result. A conversation without turns
    ends at the empty beginning.
    """
    ranged = _paths(conversations).repartitionByRange("path").sortWithinPartitions("path", "conv_id")
    found = stored(ranged.mapInArrow(lambda batches: _grow_tries(batches, trie_turns), NODES), "prefix-nodes")
    nodes = found.where("task IS NULL").drop("task", "first", "last")
    # One row per task: as many as there are shuffle partitions, however many conversations.
    following = F.lead("first").over(Window.orderBy("task")).alias("following")
    seams = found.where("task IS NOT NULL").select("last", following).where("following IS NOT NULL")
    mended = seams.mapInArrow(_seams, "key binary, n_children long, n_leaves long, saved_tokens long")
    single = ["parent_key", "conv_id", "depth", "ends_sha256"]
    parts = nodes.where("key IS NOT NULL").select("key", *single, *SUMS).unionByName(mended, allowMissingColumns=True)
    merged = parts.groupBy("key").agg(
        *[F.max(c).alias(c) for c in single if c != "conv_id"], F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in SUMS]
    )
    merged = stored(merged, "prefix-shared-nodes")
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    inner = nodes.where("key IS NULL")
    below = inner.where("parent_key IS NOT NULL").drop("parent_conv_id").unionByName(merged.where("parent_key IS NOT NULL")).join(parents, "parent_key")
    root = merged.where("parent_key IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long"))
    out = ["conv_id", "depth", "parent_conv_id", *SUMS, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")]
    return inner.where("parent_key IS NULL").select(*out).unionByName(below.select(*out)).unionByName(root.select(*out))
