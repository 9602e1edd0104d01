"""Quality classifier: perplexity under modified Kneser-Ney models of trusted text, of its characters and its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gyrescope.llm.common import stored, with_ids, without_ids
from gyrescope.llm.wording import discounts, word_perplexities

ORDER = 4
SYMBOL_BITS = 6
SYMBOLS = 1 << SYMBOL_BITS
PUNCTUATION = ".,;:!?'\"()-/|"
PIECE_CHARS = 300_000
START = "\n" * (ORDER - 1)


def _symbol_table() -> np.ndarray:
    """Symbol 0-63 of each code point below 65,536: letters in lower case keep their own, the rest share some.

    0 white space but for the line break (1), 2-27 a-z, 28 A-Z, 29 digits, 30-42
    punctuation, 43 other ASCII; letters beyond ASCII share 44-63 by code point.
    """
    table = 44 + np.arange(1 << 16) % 20
    table[:128] = 43
    table[[9, 11, 12, 13, 32, 160]] = 0
    table[10] = 1
    table[ord("a") : ord("z") + 1] = np.arange(2, 28)
    table[ord("A") : ord("Z") + 1] = 28
    table[ord("0") : ord("9") + 1] = 29
    for k, char in enumerate(PUNCTUATION):
        table[ord(char)] = 30 + k
    return table.astype(np.int32)


def _grams(text: str, table: np.ndarray) -> np.ndarray:
    """The packed n-gram that ends at each character but the first ``ORDER - 1``."""
    symbols = table[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4") & 0xFFFF]
    grams = symbols[: len(symbols) - ORDER + 1].copy()
    for k in range(1, ORDER):
        grams <<= SYMBOL_BITS
        grams |= symbols[k : len(symbols) - ORDER + 1 + k]
    return grams


def _pieces(texts: pa.Array) -> Iterator[tuple[list[int], str, list[int]]]:
    """(rows, joined texts, start of each): at most about ``PIECE_CHARS`` characters at a time, texts kept whole."""
    rows, parts, starts, size = [], [], [], 0
    for k, value in enumerate(texts):
        if text := value.as_py():
            rows.append(k), parts.append(START + text), starts.append(size)
            size += len(text) + len(START)
            if size > PIECE_CHARS:
                yield rows, "".join(parts), starts
                rows, parts, starts, size = [], [], [], 0
    if rows:
        yield rows, "".join(parts), starts


def count_grams(texts: DataFrame) -> DataFrame:
    """(gram, n): how often each n-gram of the highest order occurs in column ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _symbol_table()
        for batch in batches:
            for _, joined, starts in _pieces(batch.column(0)):
                grams = _grams(joined, table)
                own = np.ones(len(joined), bool)
                for k in range(1, ORDER):  # those that would reach from one text into the next
                    own[np.array(starts[1:], int) - k] = False
                gram, n = np.unique(grams[own[: len(grams)]], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(gram.astype(np.int32)), pa.array(n.astype(np.int64))], ["gram", "n"])

    return texts.select("text").mapInArrow(run, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def fit_model(texts: DataFrame) -> np.ndarray:
    """Log probability of the last symbol of every possible n-gram, as an array of 64 ** 4 entries.

    Every text counts in full. Lower orders count the distinct symbols before an
    n-gram. Order by order, Spark joins the sharded counts with their contexts'
    totals and with the order below. Only the finished table leaves the shards: the
    symbol set bounds it to 64 ** 4 entries (67 MB) however large the corpus is.
    """
    levels = [stored(count_grams(texts), "grams")]
    for _ in range(ORDER - 1):
        tail = F.col("gram").bitwiseAND((1 << SYMBOL_BITS * (ORDER - len(levels))) - 1)
        levels.append(levels[-1].groupBy(tail.alias("gram")).agg(F.count("*").alias("n")))
    chance = np.full(SYMBOLS, 1 / SYMBOLS, np.float32)
    for order, counts in enumerate(reversed(levels), 1):
        one, two, more = discounts(counts)
        cut = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        context = F.shiftright("gram", SYMBOL_BITS)
        totals = counts.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(cut).alias("freed"))
        seen = counts.join(totals, context == F.col("context")).select(
            "gram", "context", ((F.col("n") - cut) / F.col("total")).alias("own"), (F.col("freed") / F.col("total")).alias("rest")
        )
        rows = seen.toArrow()
        gram, at = rows["gram"].to_numpy(), rows["context"].to_numpy()
        rest = np.ones(SYMBOLS ** (order - 1), np.float32)
        rest[at] = rows["rest"].to_numpy()
        # Each context leaves what it frees to the order below, that is, to the context without its first symbol.
        if order > 1:
            chance = rest.reshape(SYMBOLS, -1, 1) * chance.reshape(1, -1, SYMBOLS)
        else:
            chance = rest * chance
        chance = chance.reshape(-1)
        chance[gram] += rows["own"].to_numpy()
    return np.log(chance, out=chance)


def perplexities(docs: DataFrame, model: np.ndarray, *, keep: list[str]) -> DataFrame:
    """Columns ``keep`` and ``perplexity``: per character of the whole text; null for a null or empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = docs.select(*keep).schema.add("perplexity", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, logs = _symbol_table(), shared.value
        for batch in batches:
            out = np.full(batch.num_rows, np.nan)
            for rows, joined, starts in _pieces(batch.column(len(keep))):
                value = logs[_grams(joined, table)].astype(np.float64)
                ends = np.array([*starts[1:], len(joined)]) - len(START)
                sums = np.add.reduceat(value, np.c_[starts, np.minimum(ends, len(value) - 1)].ravel())[::2]
                if ends[-1] >= len(value):  # the last text has no successor to end before
                    sums[-1] = value[starts[-1] :].sum()
                out[rows] = np.exp(-sums / (ends - starts))
            found = pa.array(out, mask=np.isnan(out))
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], found], schema.names)
        batch = None
        pa.default_memory_pool().release_unused()  # a worker waits for its next task with what it holds

    return docs.select(*keep, "text").mapInArrow(run, schema)


def classify_quality(
    docs: DataFrame, trusted_ids: DataFrame, *, quantile: float = 0.99, margin: float = 1.2
) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, word_perplexity, word_threshold, keep): does each document read like trusted text?

    ``docs`` has doc_id, lang and text; ``trusted_ids`` has the doc_id of trusted
    documents, all of which train the models. ``perplexity`` is per character and tells
    odd spelling and signs, ``word_perplexity`` is per word and tells ordinary words in
    an order that trusted text does not have. A document is rejected if either exceeds
    ``margin`` times the given quantile of the trusted documents of its language. Where
    nothing can be said it is kept: null or empty texts, and languages without trusted
    text. A null lang counts as a language of its own.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "lang", "text")
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text"))
    marks = trusted_ids.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
    trusted = with_ids(rows, marks)
    by_character = stored(perplexities(rows, fit_model(trusted), keep=["doc_id", "lang", "key"]), "perplexities")
    scores = stored(by_character.join(word_perplexities(rows, trusted), "key", "left"), "word-perplexities")
    limit = lambda column: F.percentile_approx(column, quantile, 10_000) * margin
    limits = (
        scores.join(marks, "doc_id", "left_semi")
        .groupBy(F.col("lang").alias("_lang"))
        .agg(limit("perplexity").alias("threshold"), limit("held_perplexity").alias("word_threshold"))
    )
    exceeds = lambda column, most: F.coalesce(F.col(column) > F.col(most), F.lit(False))
    rejected = exceeds("perplexity", "threshold") | exceeds("word_perplexity", "word_threshold")
    return scores.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "doc_id", "lang", "perplexity", "threshold", "word_perplexity", "word_threshold", (~rejected).alias("keep")
    )


def keep_quality(docs: DataFrame, trusted_ids: DataFrame, **options: float) -> DataFrame:
    """The documents that :func:`classify_quality` keeps, with all their columns."""
    verdicts = stored(classify_quality(docs, trusted_ids, **options), "quality")
    return without_ids(docs, verdicts.where("NOT keep").select("doc_id"))
