"""Minimal perfect hashing of 64-bit keys: n keys get the numbers 0 to n - 1, in about 5 bits a key.

Keys are dealt to pages by hash, so that Spark can build the pages in parallel. On each level of
a page the keys left over are hashed to twice as many bits. A key alone on its bit is settled
there; the others go to the next level. A key's number is that of its bit among all bits set.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

ODD = 0x9E3779B97F4A7C15


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key."""
    x = keys.astype(np.uint64) + np.uint64(ODD * (seed + 1) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def page_of(keys: np.ndarray, pages: int) -> np.ndarray:
    return (mix(keys, -1) % np.uint64(pages)).astype(np.int64)


def build_page(keys: np.ndarray) -> tuple[list[int], bytes]:
    """(words on each level, bits) for distinct ``keys``; a word has 64 bits."""
    sizes, parts = [], []
    while len(keys):
        size = -(-2 * len(keys) // 64)
        place = (mix(keys, len(sizes)) % np.uint64(64 * size)).astype(np.int64)
        count = np.bincount(place, minlength=64 * size)
        parts.append(np.packbits(count == 1, bitorder="little").tobytes())
        sizes.append(size)
        keys = keys[count[place] > 1]
    return sizes, b"".join(parts)


class PerfectHash:
    """Numbers for the keys of ``pages``, made by :func:`build_page`; any other key gets some number or -1.

    The pages are those from number ``first`` on, of ``total`` pages altogether.
    """

    def __init__(self, pages: Sequence[tuple[list[int], bytes]], first: int = 0, total: int | None = None) -> None:
        self.first, self.total = first, len(pages) if total is None else total
        self.levels = max((len(sizes) for sizes, _ in pages), default=0)
        self.size = np.zeros((self.levels, len(pages)), np.int64)
        for page, (sizes, _) in enumerate(pages):
            self.size[: len(sizes), page] = sizes
        self.start = np.r_[0, np.cumsum(self.size.T.ravel())[:-1]].reshape(len(pages), -1).T if pages else self.size
        self.words = np.frombuffer(b"".join(bits for _, bits in pages), "<u8")
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)].astype(np.uint32)

    def __len__(self) -> int:
        return int(self.before[-1])

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        number, page = np.full(len(keys), -1, np.int64), page_of(keys, max(self.total, 1)) - self.first
        left = np.flatnonzero((page >= 0) & (page < self.size.shape[1]))
        for level in range(self.levels):
            size = self.size[level, page[left]]
            left, size = left[size > 0], size[size > 0]
            place = (mix(keys[left], level) % (size.astype(np.uint64) * np.uint64(64))).astype(np.int64)
            at, bit = self.start[level, page[left]] + place // 64, (place % 64).astype(np.uint64)
            word = self.words[at]
            here = (word >> bit) & np.uint64(1) == 1
            lower = word[here] & ((np.uint64(1) << bit[here]) - np.uint64(1))
            number[left[here]] = self.before[at[here]].astype(np.int64) + np.bitwise_count(lower)
            left = left[~here]
        return number
