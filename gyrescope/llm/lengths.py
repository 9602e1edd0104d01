"""Token counts of texts, looked up word by word in two tiers without moving words between tasks."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gyrescope.llm.wordcache import as_strings, sums_per_text, text_slices

WHITE = r"[ \t\n\x0B\f\r]+"
SKETCH_GROUPS = 256
CACHED_WORDS = 1 << 18
CACHED_BYTES = 64


def frequent_words(docs: DataFrame, *, text: str = "text", most: int = 1 << 14, tracked: int = 1 << 15) -> list[str]:
    """Up to ``most`` frequent words of all texts, found with mergeable sketches of ``tracked`` words each.

    Only sketches leave the tasks. They merge in two steps, so no task merges more
    than ``SKETCH_GROUPS`` of them at the end. Words of over ``CACHED_BYTES`` characters are left out.
    """
    words = docs.select(F.explode(F.split(text, WHITE)).alias("word"), F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("part"))
    sketches = words.where(F.length("word").between(1, CACHED_BYTES)).groupBy("part").agg(
        F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch")
    )
    # Grouped by a constant, since without a group the function fails on an empty table.
    found = sketches.groupBy(F.lit("all")).agg(F.expr("approx_top_k_combine(sketch)").alias("sketch"))
    rows = found.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("found"))
    return [row[0] for row in rows.select("found.item").collect()]


@lru_cache(maxsize=2)
def _counter(tokenizer_json: str) -> _WordCounter:
    """One for all tasks of a Python worker, so that its cache outlives them."""
    return _WordCounter(tokenizer_json)


class _WordCounter:
    """Encodes words that are not in the table of frequent ones and remembers their lengths."""

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[str, int] = {}

    def lengths(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each word."""
        found = list(map(self.known.get, words))
        missing = [word for word, n in zip(words, found) if n is None]
        if missing:
            new = iter(coded := [len(e) for e in self.tokenizer.encode_batch(missing, add_special_tokens=False)])
            found = [next(new) if n is None else n for n in found]
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            self.known.update((word, n) for word, n in zip(missing, coded) if len(word) <= CACHED_BYTES)
        return np.array(found, np.int64)


def splits_at_white_space(tokenizer: Tokenizer) -> bool:
    """Whether a few telling texts get as many tokens as their words do one by one."""

    def count(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False))

    texts = ["two words", " lead", "trail ", "a  b\n\nc\t", "it's 12 o'clock , ...  yes", "x\r\ny é é"]
    return all(count(text) == sum(map(count, text.split())) for text in texts)


def count_tokens(docs: DataFrame, tokenizer_json: str, *, doc_id: str = "doc_id", text: str = "text", limit: int = 2048) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit): the tokens of each whole text.

    ``tokenizer_json`` is the content of a tokenizer file of the ``tokenizers`` library
    that drops white space, so that words can be counted one by one. No special
    tokens are added; their strings inside a text are handled as the library does by default.

    Each task splits its texts at white space and lists each distinct word once. The
    lengths of frequent words come from a broadcast table of at most 16,384 entries.
    The others are encoded, through a cache that each worker keeps. The table
    only saves time; the counts don't depend on it. Null and empty texts have 0 bytes and tokens.
    Repeated rows give repeated results, an empty table an empty one.
    """
    tokenizer = Tokenizer.from_str(tokenizer_json)
    if not splits_at_white_space(tokenizer):
        raise ValueError("this tokenizer does not treat words between white space one by one")
    words = frequent_words(docs, text=text)
    sizes = _WordCounter(tokenizer_json).lengths(words)
    table = docs.sparkSession.sparkContext.broadcast((pa.array(words, pa.string()), sizes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_json)
        frequent, frequent_sizes = table.value
        for batch in batches:
            for part, texts in text_slices(batch, 1):
                words = pc.ascii_split_whitespace(texts)
                coded = words.flatten().dictionary_encode()
                place = pc.fill_null(pc.index_in(coded.dictionary, value_set=frequent), -1).to_numpy()
                size = np.zeros(len(place), np.int64)
                size[place >= 0] = frequent_sizes[place[place >= 0]]
                size[place < 0] = counter.lengths(as_strings(coded.dictionary.filter(pa.array(place < 0))))
                n = sums_per_text(size[coded.indices.to_numpy()], words.offsets.to_numpy())
                columns = [part.column(0), pc.binary_length(texts).cast(pa.int64()), pa.array(n), pa.array(n > limit)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])
                pa.default_memory_pool().release_unused()

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
