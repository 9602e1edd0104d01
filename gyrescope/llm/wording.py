"""Word order: perplexity under a modified Kneser-Ney model of all word pairs of trusted text, kept in Spark tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gyrescope.llm.common import perhaps_listed, stored

BEFORE, AFTER = 1 << 40, 1 << 41  # stand for the start and the end of a text
BASES = 64  # grams 0 to 63 carry what a document's score starts from, 64 to 127 its number of words
FREQUENT, COMMON = 1 << 20, 1000  # at most so many grams are broadcast, each counted at least so often
SALTS = 8
BATCH_BYTES = 4_000_000


def _sequences(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, word, pair) of each word and each text's end: index, hash, and hash of the word with the one before."""
    words = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    size = np.where(pc.equal(pc.utf8_trim_whitespace(texts), "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(words).to_numpy())
    coded = words.flatten().dictionary_encode()
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[coded.indices.to_numpy()]
    hashes = hashes[np.repeat(size > 0, pc.list_value_length(words).to_numpy())]
    text = np.repeat(np.arange(len(texts)), np.where(size, size + 1, 0))
    last = np.r_[text[1:] != text[:-1], True][: len(text)]
    word = np.full(len(text), AFTER, np.uint64)
    word[~last] = hashes
    before = np.r_[np.uint64(BEFORE), word[:-1]][: len(text)]
    before[before == AFTER] = BEFORE
    pair = (before ^ (before >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + word
    pair = (pair ^ (pair >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return text, np.c_[before, word].view(np.int64), pair.view(np.int64)


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """(keys, texts) of a batch, about ``BATCH_BYTES`` at a time."""
    texts = pc.fill_null(batch.column(1), "")
    part = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64)) // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.column(0).slice(a, b - a).to_numpy(), texts.slice(a, b - a)


def count_pairs(texts: DataFrame) -> DataFrame:
    """(pair, b, c, n, first, last): how often word c follows b, and the least and greatest ``key`` of texts with both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, own in _slices(batch):
                text, words, pair = _sequences(own)
                order = np.argsort(pair)
                starts = np.flatnonzero(np.r_[True, np.diff(pair[order]) != 0][: len(pair)])
                if len(starts):
                    key, at = keys[text[order]], order[starts]
                    columns = [pair[at], words[at, 0], words[at, 1], np.diff(np.r_[starts, len(pair)])]
                    columns += [np.minimum.reduceat(key, starts), np.maximum.reduceat(key, starts)]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["pair", "b", "c", "n", "first", "last"])

    found = texts.select("key", "text").mapInArrow(run, "pair long, b long, c long, n long, first long, last long")
    sums = [F.sum("n").alias("n"), F.min("first").alias("first"), F.max("last").alias("last")]
    return found.groupBy("pair").agg(F.first("b").alias("b"), F.first("c").alias("c"), *sums)


def discounts(counts: DataFrame) -> list[float]:
    """Discounts of n-grams counted once, twice, and three times or more (Chen and Goodman, 1999)."""
    found = {int(r["n"]): r["of"] for r in counts.where("n <= 4").groupBy("n").agg(F.count("*").alias("of")).collect()}
    n1, n2, n3, n4 = (found.get(k, 0) for k in (1, 2, 3, 4))
    if not n1 or not n2:
        return [0.5, 0.5, 0.5]
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if n3 else 1.0]
    return [min(max(d, 0.05), k + 0.95) for k, d in enumerate(raw)]


def _discount(counts: DataFrame) -> Callable[[Column], Column]:
    """What modified Kneser-Ney smoothing takes off a count."""
    one, two, more = discounts(counts)
    return lambda n: F.when(n <= 0, 0.0).when(n == 1, one).when(n == 2, two).otherwise(more)


def fit_pairs(texts: DataFrame) -> tuple[DataFrame, float, Callable[[Column], Column]]:
    """(gram, weight, only, n, scale) of words and pairs, the log probability of an unseen word, and the discount of pairs.

    A text's log probability is that of as many unseen words, plus the weights of its
    words and pairs. A word weighs what it gains over an unseen one, and what it leaves
    to pairs never seen after it; a pair what it gains over its two words, which is
    log(1 + discounted n * scale). ``only`` is the key of the text that alone holds the
    gram, else null; ``scale`` is null for words.
    """
    pairs = stored(count_pairs(texts), "pairs")
    ends = [F.min("first").alias("first"), F.max("last").alias("last")]
    discount = _discount(pairs)
    cut = discount(F.col("n"))
    left = pairs.groupBy(F.col("b").alias("gram")).agg(F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("rest"), *ends)
    follows = stored(pairs.groupBy(F.col("c").alias("gram")).agg(F.count("*").alias("n"), *ends), "words")
    less = _discount(follows)(F.col("n"))
    whole = follows.agg(F.sum("n").alias("n"), F.sum(less).alias("freed"), F.count("*").alias("words")).first()
    if not whole["words"]:
        return pairs, 0.0, discount
    unseen = whole["freed"] / whole["n"] / (whole["words"] + 1)
    chances = follows.select("gram", ((F.col("n") - less) / whole["n"] + unseen).alias("chance"), "first", "last")
    words = stored(
        chances.join(left.withColumnsRenamed({"first": "_first", "last": "_last"}), "gram", "full").select(
            "gram", "chance", "total", "rest", F.least("first", "_first").alias("first"), F.greatest("last", "_last").alias("last")
        ),
        "word-chances",
    )
    # Frequent words stand in many pairs, so each word is repeated for SALTS parts of them.
    salted = words.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    b = salted.select(F.col("gram").alias("b"), "salt", "total", "rest")
    c = salted.select(F.col("gram").alias("c"), "salt", "chance")
    joined = pairs.withColumn("salt", F.pmod("pair", F.lit(SALTS)).cast("int")).join(b, ["b", "salt"]).join(c, ["c", "salt"])
    scale = 1 / (F.col("total") * F.col("rest") * F.col("chance"))
    gain = F.log1p((F.col("n") - cut) * scale)
    only = F.when(F.col("first") == F.col("last"), F.col("first")).alias("only")
    weight = F.coalesce(F.log(F.col("chance") / unseen), F.lit(0.0)) + F.coalesce(F.log("rest"), F.lit(0.0))
    grams = words.select("gram", weight.alias("weight"), only, F.coalesce("total", F.lit(1)).alias("n"), F.lit(None).cast("double").alias("scale"))
    grams = grams.unionByName(joined.select(F.col("pair").alias("gram"), gain.alias("weight"), only, "n", scale.alias("scale")))
    return stored(grams, "weights"), float(np.log(unseen)), discount


def word_perplexities(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(key, word_perplexity, held_perplexity): per word, for each ``key`` of ``docs`` whose text has words.

    Both tables have key and text; all of ``trusted`` trains the model. A trusted text's
    ``held_perplexity`` leaves out what the model learned from that text alone, so it
    compares with the ``word_perplexity`` of texts that were not trained on. The most frequent grams are broadcast, a bounded number;
    all others are joined with each document's distinct grams.
    """
    weights, unseen, discount = fit_pairs(trusted)
    if not unseen:
        nothing = F.lit(None).cast("double")
        return docs.select("key", nothing.alias("word_perplexity"), nothing.alias("held_perplexity")).limit(0)
    top = weights.where((F.col("n") >= COMMON) & F.col("only").isNull()).orderBy(F.desc("n"), "gram").limit(FREQUENT).select("gram", "weight").toArrow().sort_by("gram")
    shared = docs.sparkSession.sparkContext.broadcast((top["gram"].to_numpy(), top["weight"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, value = shared.value
        for batch in batches:
            for keys, own in _slices(batch):
                text, words, pair = _sequences(own)
                size = np.bincount(text, minlength=len(own))
                first = np.flatnonzero(np.r_[True, np.diff(text) != 0][: len(text)])
                # Each text's start is a gram too: it leaves a part to pairs never seen there.
                at, gram = np.r_[text, text, text[first]], np.r_[words[:, 1], pair, words[first, 0]]
                place = np.minimum(np.searchsorted(known, gram), max(len(known) - 1, 0))
                found = known[place] == gram if len(known) else np.zeros(len(gram), bool)
                base = size * unseen + np.bincount(at[found], value[place[found]], len(own))
                at, gram = at[~found], gram[~found]
                order = np.lexsort((gram, at))
                at, gram = at[order], gram[order]
                starts = np.flatnonzero(np.r_[True, (np.diff(at) != 0) | (np.diff(gram) != 0)][: len(at)])
                some = np.flatnonzero(size)
                columns = [
                    np.r_[keys[some], keys[some], keys[at[starts]]],
                    np.r_[keys[some] % BASES, keys[some] % BASES + BASES, gram[starts]],
                    np.r_[base[some], size[some], np.diff(np.r_[starts, len(at)])],
                ]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "gram", "times"])

    asked = docs.select("key", "text").mapInArrow(run, "key long, gram long, times double")
    bases = docs.sparkSession.range(2 * BASES).select(F.col("id").alias("gram"), (F.col("id") < BASES).cast("double").alias("weight"))
    known = weights.unionByName(bases, allowMissingColumns=True)
    # Most grams that the model lacks are dropped before the shuffle.
    likely = perhaps_listed(asked.withColumnRenamed("gram", "doc_id"), known.select(F.col("gram").alias("doc_id"))).where("_listed")
    found = likely.withColumnRenamed("doc_id", "gram").join(known, "gram")
    words = F.sum(F.when(F.col("gram").between(BASES, 2 * BASES - 1), F.col("times")))
    left = F.col("n") - F.col("times")
    others = F.log1p(F.greatest(left - discount(left), F.lit(0.0)) * F.col("scale"))
    held = F.when(F.col("only") == F.col("key"), 0.0).when(F.col("scale").isNotNull(), others).otherwise(F.col("weight"))
    per_word = lambda weight: F.exp(-F.sum(F.col("times") * weight) / words)
    return found.groupBy("key").agg(per_word(F.col("weight")).alias("word_perplexity"), per_word(held).alias("held_perplexity"))
