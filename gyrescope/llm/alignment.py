"""How the tokens of two tokenizers line up, and how common each pair of overlapping tokens is.

Both tokenizers treat a text word by word, so each distinct word is aligned once per
task. A first pass over the texts counts in how many documents each pair of token ids
occurs. The distinct pairs get consecutive numbers from a minimal perfect hash, the tasks' counts
become vectors under these numbers, and the vectors are summed in a tree. A second
pass aligns the texts again and looks the counts up.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gyrescope.llm.common import stored
from gyrescope.llm.perfect import PerfectHash, build_page, page_of
from gyrescope.llm.pieces import BYTE, SPACE, parse_model, splits_at_spaces
from gyrescope.llm.wordcache import as_strings, distinct, spaced_words, sums_per_text, text_slices

CACHE_BYTES = 64_000_000
JOINT_WORDS = 2_000
COUNTED_PAIRS = 1_000_000
PAGE_PAIRS = 50_000
BLOCK = 1 << 16
BRANCHES = 64

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_level_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if it prints, else one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _joined(values: pa.Array, offsets: np.ndarray, mark: str | bytes) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values), mark)


def _stands_alone(word: str) -> bool:
    """Whether a word could get other tokens, or lengths, with another word after it."""
    return word[-1] <= " " or word[-1].isspace() or SPACE in word


def _encoded(words: list[str], joint: int, encode: Callable[[list[str]], list[list[int]]], length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(token ids of all words, offsets of each word's).

    The first ``joint`` words are encoded many at a time, which is several times as fast, and
    told apart by the tokens' lengths in bytes. If they can't be, all words are encoded alone.
    """
    runs = ["".join(words[k : min(k + JOINT_WORDS, joint)]) for k in range(0, joint, JOINT_WORDS)]
    found = encode(runs + words[joint:])
    ids = np.array(list(chain.from_iterable(found)), np.int64)
    size = pc.binary_length(pa.array(words[:joint], pa.string())).to_numpy()
    tokens, ends = np.cumsum(length[ids[: sum(map(len, found[: len(runs)]))]]), np.cumsum(size)
    stops = np.searchsorted(tokens, ends) + 1
    if joint and (len(tokens) != stops[-1] or (tokens[stops - 1] != ends).any()):
        return _encoded(words, 0, encode, length)
    alone = np.cumsum(list(map(len, found[len(runs) :])), dtype=np.int64)
    return ids, np.r_[0, stops, len(tokens) + alone]


class WordAligner:
    """Aligns words once and keeps the results in columns; :meth:`places` says where a word's are."""

    def __init__(self, byte_level: str, piece_model: bytes) -> None:
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        value, size = byte_level_characters(), self.a.get_vocab_size()
        names = (self.a.id_to_token(k) or "" for k in range(size))
        self.a_bytes = pa.array([bytes(value.get(c, 63) for c in name) for name in names], pa.binary())
        pieces = parse_model(piece_model)["pieces"]
        self.b_bytes = pa.array(
            [bytes([int(p[3:5], 16)]) if kind == BYTE else p.replace(SPACE, " ").encode() for p, _, kind in pieces], pa.binary()
        )
        self.a_length, self.b_length = (pc.binary_length(x).to_numpy().astype(np.int64) for x in (self.a_bytes, self.b_bytes))
        self.lone_space = [self.b.piece_to_id(SPACE)]
        self.b_size = len(pieces)
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self.sound = np.zeros(0, bool)
        self.groups = pa.array([], pa.string())
        self.ends = np.zeros(1, np.int64)
        self.pairs = np.zeros(0, np.int64)

    def places(self, words: list[str]) -> np.ndarray:
        """The row of each of these distinct words; the rows stay valid until the next call."""
        if self.groups.nbytes + self.pairs.nbytes > CACHE_BYTES:
            self.clear()
        new = [word for word in words if word not in self.known]
        if new:
            new.sort(key=_stands_alone)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self._align(new)
        return np.array([self.known[word] for word in words], np.int64)

    def _a_ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]

    def _b_ids(self, texts: list[str]) -> list[list[int]]:
        return [ids or self.lone_space for ids in self.b.encode([text[1:] for text in texts], num_threads=1)]

    def _align(self, words: list[str]) -> None:
        """Append the alignment of each word to the columns; words that stand alone come last."""
        joint = bisect_left(words, True, key=_stands_alone)
        (a, a_from), (b, b_from) = (
            _encoded(words, joint, encode, length) for encode, length in ((self._a_ids, self.a_length), (self._b_ids, self.b_length))
        )
        raw = pa.array(words, pa.string()).cast(pa.binary())
        same = (pc.equal(_joined(text.take(pa.array(ids)), ends, b""), raw) for text, ids, ends in ((self.a_bytes, a, a_from), (self.b_bytes, b, b_from)))
        sound = pc.and_(*same).to_numpy(zero_copy_only=False)
        n_a, n_b = np.diff(a_from), np.diff(b_from)
        a, b, n_a, n_b = a[np.repeat(sound, n_a)], b[np.repeat(sound, n_b)], n_a * sound, n_b * sound
        a_end, b_end = np.cumsum(self.a_length[a]), np.cumsum(self.b_length[b])
        word_end = np.cumsum(pc.binary_length(raw).to_numpy() * sound)

        first = np.searchsorted(b_end, np.r_[0, a_end[:-1]] if len(a) else a_end, "right")
        many = np.searchsorted(b_end, a_end, "left") + 1 - first
        b_at = np.repeat(first - np.r_[0, np.cumsum(many)[:-1]] if len(a) else first, many) + np.arange(many.sum())
        pairs = np.repeat(a, many) * self.b_size + b[b_at]
        a_stop = np.r_[0, np.cumsum(n_a)]
        link_stop = np.r_[0, np.cumsum(many)][a_stop]

        both = np.intersect1d(a_end, b_end, assume_unique=True)
        a_cut, b_cut = (np.r_[0, np.searchsorted(end, both, "right")] for end in (a_end, b_end))
        sides = [_joined(pa.array(ids).cast(pa.string()), cut, ",") for ids, cut in ((a, a_cut), (b, b_cut))]
        group_stop = np.r_[0, np.searchsorted(both, word_end, "right")]
        groups = _joined(pc.binary_join_element_wise(*sides, "|"), group_stop, ";")

        self.counts = np.r_[self.counts, np.c_[n_a, n_b, np.diff(group_stop), np.diff(link_stop)]]
        self.sound = np.r_[self.sound, sound]
        self.groups = pa.concat_arrays([self.groups, groups])
        self.ends = np.r_[self.ends, self.ends[-1] + link_stop[1:]]
        self.pairs = np.r_[self.pairs, pairs]

    def links(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(pairs of ids of the links in these rows, offsets of each row's)."""
        size = self.ends[places + 1] - self.ends[places]
        ends = np.r_[0, np.cumsum(size)]
        return self.pairs[np.repeat(self.ends[places] - ends[:-1], size) + np.arange(ends[-1])], ends


@lru_cache(maxsize=1)
def _aligner(byte_level: str, piece_model: bytes) -> WordAligner:
    """One for all tasks of a Python worker, as its cache and the tokenizers are worth keeping."""
    return WordAligner(byte_level, piece_model)


def _aligned(aligner: WordAligner, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(distinct words' places, the number of each word of the texts among them, offsets of texts, whether a text has tokens)."""
    words = spaced_words(texts)
    coded, ends = words.flatten().dictionary_encode(), words.offsets.to_numpy()
    places, which = aligner.places(as_strings(coded.dictionary)), coded.indices.to_numpy()
    sound = sums_per_text(~aligner.sound[places][which], ends) == 0
    return places, which, ends, sound & (pc.binary_length(texts).to_numpy() > 0)


def _merged(pairs: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, which = np.unique(pairs, return_inverse=True)
    return found, np.bincount(which, counts, len(found)).astype(np.int64)


def _count_pairs(batches: Iterator[pa.RecordBatch], aligner: WordAligner) -> Iterator[pa.RecordBatch]:
    """(pair, documents of this task that hold it linked); a pair may come again after ``COUNTED_PAIRS`` others."""
    held, size = [], 0

    def counted() -> pa.RecordBatch:
        pairs, counts = _merged(*map(np.concatenate, zip(*held)))
        return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(counts)], ["pair", "documents"])

    for batch in batches:
        for _, texts in text_slices(batch, 0):
            places, which, ends, sound = _aligned(aligner, texts)
            owner = np.repeat(np.arange(len(texts)), np.diff(ends))
            keep = sound[owner]
            held_words = distinct(owner[keep] * len(places) + which[keep])
            pairs, stops = aligner.links(places)
            kinds, pairs = np.unique(pairs, return_inverse=True)
            word, many = held_words % max(len(places), 1), np.diff(stops)
            links = np.repeat(stops[word] - np.r_[0, np.cumsum(many[word])][:-1], many[word]) + np.arange(many[word].sum())
            seen = distinct(np.repeat(held_words // max(len(places), 1), many[word]) * len(kinds) + pairs[links])
            found, counts = np.unique(seen % max(len(kinds), 1), return_counts=True)
            held.append((kinds[found], counts))
            size += len(found)
            if size > COUNTED_PAIRS:
                held = [_merged(*map(np.concatenate, zip(*held)))]
                size = len(held[0][0])
                if size > COUNTED_PAIRS // 2:
                    yield counted()
                    held, size = [], 0
            pa.default_memory_pool().release_unused()
    if size:
        yield counted()


def _hash_page(page: pa.Table) -> pa.Table:
    """The hash of one page's distinct pairs, and the pairs in the order of their numbers."""
    pairs = page["pair"].to_numpy()
    hashed = build_page(pairs)
    ordered = np.empty_like(pairs)
    ordered[PerfectHash([hashed])(pairs)] = pairs
    return pa.table({"page": page["page"][:1], "sizes": [hashed[0]], "bits": [hashed[1]], "pairs": [ordered.tobytes()]})


def _hashed_pages(pairs: DataFrame, pages: int) -> DataFrame:
    """(page, sizes, bits, pairs): the distinct ``pairs`` dealt to pages, each with its perfect hash."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(page_of(batch.column(0).to_numpy(), pages)), batch.column(0)], ["page", "pair"])

    dealt = pairs.mapInArrow(deal, "page long, pair long")
    return dealt.groupBy("page").applyInArrow(_hash_page, "page long, sizes array<long>, bits binary, pairs binary")


def _summed_vectors(parts: DataFrame, perfect: PerfectHash) -> DataFrame:
    """(block, counts): for every pair's number the documents of all tasks, as a vector cut into blocks."""
    shared = parts.sparkSession.sparkContext.broadcast(perfect)
    schema = "branch int, block int, counts binary"

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(-(-len(shared.value) // BLOCK) * BLOCK, np.int64)
        for batch in batches:
            number = shared.value(batch.column(0).to_numpy())
            np.add.at(counts, number[number >= 0], batch.column(1).to_numpy()[number >= 0])
        for block, part in enumerate(counts.reshape(-1, BLOCK)):
            if part.any():
                yield _vector(TaskContext.get().partitionId() % BRANCHES, block, part)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, total = None, None
        for batch in batches:
            for branch, block, part in zip(*(column.to_pylist() for column in batch.columns)):
                if (branch, block) != last:
                    if last:
                        yield _vector(*last, total)
                    last, total = (branch, block), np.zeros(BLOCK, np.int64)
                total += np.frombuffer(part, np.int64)
        if last:
            yield _vector(*last, total)

    vectors = parts.select("pair", "documents").mapInArrow(spread, schema)
    for branch in (F.col("branch"), F.lit(0)):
        vectors = vectors.withColumn("branch", branch).repartition("branch", "block").sortWithinPartitions("branch", "block").mapInArrow(add, schema)
    return vectors.select("block", "counts")


def _vector(branch: int, block: int, counts: np.ndarray) -> pa.RecordBatch:
    columns = [pa.array([branch], pa.int32()), pa.array([block], pa.int32()), pa.array([counts.tobytes()], pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["branch", "block", "counts"])


class PairTable:
    """Document counts of a share of all pairs; ``pairs`` holds the pair of each number, to verify a hit."""

    def __init__(self, hashed: DataFrame, parts: DataFrame, first: int, last: int, total: int) -> None:
        pages = hashed.where(F.col("page").between(first, last - 1)).orderBy("page").collect()
        by_page = {row["page"]: (row["sizes"], bytes(row["bits"])) for row in pages}
        self.perfect = PerfectHash([by_page.get(page, ([], b"")) for page in range(first, last)], first, total)
        pairs = np.frombuffer(b"".join(bytes(row["pairs"]) for row in pages), np.int64)
        counts = np.zeros(-(-len(pairs) // BLOCK) * BLOCK, np.int64)
        for row in _summed_vectors(parts, self.perfect).collect():
            counts[row["block"] * BLOCK :][:BLOCK] = np.frombuffer(bytes(row["counts"]), np.int64)
        self.pairs, self.counts = (x.astype(np.min_scalar_type(x.max(initial=0))) for x in (pairs, counts[: len(pairs)]))

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        """Count of each pair, 0 for those of other shares."""
        number = self.perfect(pairs)
        found = np.flatnonzero(number >= 0)
        found = found[self.pairs[number[found]] == pairs[found]]
        counts = np.zeros(len(pairs), np.int64)
        counts[found] = self.counts[number[found]]
        return counts


def align_tokens(
    docs: DataFrame, byte_level: str, piece_model: bytes, *, doc_id: str = "doc_id", text: str = "text", table_pairs: int = 1 << 23
) -> DataFrame:
    """How the tokens of each whole text under tokenizer A overlap with those under tokenizer B.

    A is a byte-level BPE file of the ``tokenizers`` library (its content), B a SentencePiece BPE model
    (its bytes) that puts a space before a text. A therefore encodes the text with a space before it.
    Strings of special tokens are plain text.

    Returns doc_id, n_a and n_b (tokens), n_groups (stretches between byte offsets where tokens of both
    end), n_links (pairs of an A and a B token that share bytes), n_best (links whose pair of ids occurs
    in as many documents as any pair of that A id), count_sum (over the links, the number of documents
    that hold the pair linked) and groups (ids of A, '|', ids of B, the groups joined by ';'), as its SHA-256.

    Null and empty texts, and texts that the tokens of A or B don't give back, have no tokens: zeros
    and an empty string. Repeated rows count as documents of their own.

    At most ``table_pairs`` pairs and counts go to the executors at a time. If the texts hold more, the
    second pass is made once for each share of them, and the sums are added up.
    """
    if not splits_at_spaces(model := parse_model(piece_model)) or model["charsmap"] or model["squeeze"] or not model["prefix"]:
        raise ValueError("the SentencePiece model must keep white space, put a space first and end its pieces with words")
    b_size = len(model["pieces"])
    a_size = Tokenizer.from_str(byte_level).get_vocab_size()
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    parts = stored(rows.select("text").mapInArrow(lambda b: _count_pairs(b, _aligner(byte_level, piece_model)), "pair long, documents long"), "pair-counts")
    distinct = stored(parts.select("pair").distinct(), "pairs")
    page_pairs = min(PAGE_PAIRS, table_pairs)
    pages = max(1, -(-distinct.count() // page_pairs))
    hashed = stored(_hashed_pages(distinct, pages), "pair-pages")
    step = table_pairs // page_pairs
    shares = [(first, min(first + step, pages)) for first in range(0, pages, step)]

    best = np.zeros(a_size, np.int64)
    for share in shares:
        table = PairTable(hashed, parts, *share, pages)
        np.maximum.at(best, table.pairs.astype(np.int64) // b_size, table.counts.astype(np.int64))
    if len(shares) == 1:
        return _looked_up(rows, byte_level, piece_model, table, best).drop("row")
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-texts")
    found = [_looked_up(rows, byte_level, piece_model, PairTable(hashed, parts, *share, pages), best) for share in shares]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    same = [F.first(c).alias(c) for c in ("doc_id", *COUNTS)]
    sums = [F.sum(c).alias(c) for c in ("n_best", "count_sum")]
    return every.groupBy("row").agg(*same, *sums, F.first("groups_sha256").alias("groups_sha256")).drop("row")


def _looked_up(rows: DataFrame, byte_level: str, piece_model: bytes, table: PairTable, best: np.ndarray) -> DataFrame:
    """The second pass: the result's columns, with the sums over the pairs of ``table`` alone."""
    shared = rows.sparkSession.sparkContext.broadcast((table, best))
    names = ["row", "doc_id", *COUNTS, "n_best", "count_sum", "groups_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(byte_level, piece_model)
        table, best = shared.value
        for batch in batches:
            for part, texts in text_slices(batch, 2):
                places, which, ends, sound = _aligned(aligner, texts)
                pairs, stops = aligner.links(places)
                counts = table(pairs)
                top = (counts > 0) & (counts == best[pairs // aligner.b_size])
                each = [*aligner.counts[places].T, sums_per_text(top, stops), sums_per_text(counts, stops)]
                columns = [pa.array(sums_per_text(column[which], ends) * sound) for column in each]
                groups = _joined(aligner.groups.take(pa.array(places)).take(pa.array(which)), ends, ";")
                hashes = [hashlib.sha256(g.as_buffer()).hexdigest() if s else "" for g, s in zip(groups, sound)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns, pa.array(hashes, pa.string())], names)
                pa.default_memory_pool().release_unused()

    rows = rows if "row" in rows.columns else rows.withColumn("row", F.lit(0).cast("long"))
    schema = ", ".join(f"{name} {'string' if name == 'groups_sha256' else 'long'}" for name in names)
    return rows.select("row", "doc_id", "text").mapInArrow(run, schema)
