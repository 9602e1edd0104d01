"""Words of a batch of texts, each distinct one listed once, and slices of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 3_000_000
# Last bytes of the white-space characters outside ASCII, by the bytes before them.
WIDE_SPACES = {b"\xc2": b"\x85\xa0", b"\xe1\x9a": b"\x80", b"\xe2\x80": bytes([*range(0x80, 0x8B), 0xA8, 0xA9, 0xAF]), b"\xe2\x81": b"\x9f", b"\xe3\x80": b"\x80"}


def text_slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Parts of ``batch`` with about ``most`` bytes of text each, and their texts with null as ''.

    A single longer text forms a part of its own.
    """
    texts = pc.fill_null(batch.column(column), "")
    part = np.cumsum(pc.binary_length(texts).to_numpy()) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        if b > a:
            yield batch.slice(a, b - a), pa.concat_arrays([texts.slice(a, b - a)])


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct ``values`` in ascending order."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def sums_per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values[offsets[k] : offsets[k + 1]]`` for each text k; 0 where it has none."""
    total = np.r_[0, np.cumsum(values, dtype=np.int64)]
    return total[offsets[1:]] - total[offsets[:-1]]


def spaced_words(texts: pa.Array) -> pa.ListArray:
    """Each text with a space before it, cut before every space that follows a character other than white space.

    The parts of a text, joined, give the space and the text. Each holds a run of white
    space and the word after it; a text that ends in spaces has them as its last part.
    """
    spaced = pc.binary_join_element_wise(" ", texts, "").cast(pa.large_string())
    _, ends, data = spaced.buffers()
    ends = np.frombuffer(ends, np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    if not len(texts):
        return pa.array([], pa.list_(pa.string()))
    chars = np.frombuffer(data, np.uint8)
    at = np.flatnonzero(chars[ends[0] : ends[-1]] == 32) + ends[0]
    at = at[at > ends[0]]
    before = chars[at - 1]
    cut = (before > 32) & (before != 127)
    for lead, last in WIDE_SPACES.items():
        wide = np.isin(before, np.frombuffer(last, np.uint8)) & (at > len(lead))
        for k, byte in enumerate(reversed(lead)):
            wide &= chars[np.maximum(at - 2 - k, 0)] == byte
        cut &= ~wide
    starts = distinct(np.r_[at[cut], ends[:-1]])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(np.r_[starts, ends[-1]]), data]).cast(pa.string())
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(starts, ends).astype(np.int32)), words)


def as_strings(words: pa.Array) -> list[str]:
    """The words as Python strings; much faster than ``to_pylist``."""
    return words.to_numpy(zero_copy_only=False).tolist()
