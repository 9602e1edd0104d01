"""Toxicity: ordinal regression on the words of a text, with one set of weights for all severity grades."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 8_000_000
STEM = 4
EDGES = r"^[^\p{L}]+|[^\p{L}]+$"


@dataclass
class OrdinalModel:
    """Cumulative-link model: P(grade > k) = sigmoid(weights . words - thresholds[k])."""

    words: list[str]
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, score: np.ndarray) -> np.ndarray:
        """Chance of each text to lie above each threshold, one column per threshold."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - score[:, None], -40, 40)))


def word_hits(texts: pa.Array, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row of text, position in ``words``) of each distinct listed feature of each text, by batches of texts.

    Features are lower-case words without the punctuation around them, and the first
    letters of longer words with a star, which stand for all endings. Texts must not
    be null.
    """
    part = np.cumsum(pc.binary_length(texts).to_numpy()) // BATCH_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(cuts, cuts[1:]):
        split = pc.utf8_split_whitespace(pc.utf8_lower(texts.slice(a, b - a)))
        coded = split.flatten().dictionary_encode()
        bare = pc.replace_substring_regex(coded.dictionary, EDGES, "")
        stem = pc.if_else(pc.greater(pc.utf8_length(bare), STEM), pc.binary_join_element_wise(pc.utf8_slice_codeunits(bare, 0, STEM), "*", ""), "")
        row, which = np.repeat(np.arange(a, b), pc.list_value_length(split).to_numpy()), coded.indices.to_numpy()
        pairs = []
        for feature in (bare, stem):
            at = pc.fill_null(pc.index_in(feature, words), -1).to_numpy()[which]
            pairs.append((row * len(words) + at)[at >= 0])
        pairs = np.unique(np.concatenate(pairs))
        yield pairs // len(words), pairs % len(words)


def fit_ordinal(row: np.ndarray, word: np.ndarray, grade: np.ndarray, n_words: int, *, steps: int = 400, penalty: float = 1e-4) -> tuple:
    """(weights, thresholds) that maximise the likelihood of the grades, by Adam on all rows.

    Thresholds stay in order, as each is the one before plus a positive gap.
    """
    levels = int(grade.max())
    share = np.clip([(grade > k).mean() for k in range(levels)], 1e-4, 1 - 1e-4)
    start = np.log((1 - share) / share)
    gaps = np.log(np.maximum(np.diff(start), 1e-2))
    theta = np.r_[np.zeros(n_words), start[0], gaps]
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        weights, cuts = theta[:n_words], theta[n_words] + np.r_[0, np.cumsum(np.exp(theta[n_words + 1 :]))]
        score = np.bincount(row, weights[word], len(grade))
        sigma = lambda k: 1 / (1 + np.exp(np.clip(cuts[k] - score, -40, 40)))
        above = np.stack([np.ones(len(grade)), *map(sigma, range(levels)), np.zeros(len(grade))])
        at = np.arange(len(grade))
        upper, lower = above[grade, at], above[grade + 1, at]
        chance = np.maximum(upper - lower, 1e-12)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_cut = np.array([low[grade == k].sum() - up[grade == k + 1].sum() for k in range(levels)]) / len(grade)
        by_word = np.bincount(word, (up - low)[row], n_words) / len(grade) - penalty * weights
        tails = np.cumsum(by_cut[::-1])[::-1]
        slope = np.r_[by_word, tails[0], tails[1:] * np.exp(theta[n_words + 1 :])]
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta = theta + 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return theta[:n_words], theta[n_words] + np.r_[0, np.cumsum(np.exp(theta[n_words + 1 :]))]


def train_severity(
    labelled: DataFrame, *, max_rows: int = 20_000, max_words: int = 5_000, least_texts: int = 5, least_z: float = 4.0
) -> OrdinalModel:
    """Fit the model on rows with text and an integer ``grade`` from 0 up.

    At most ``max_rows`` rows are used, those with the smallest hash of text and id.
    Features are the words whose share of texts differs clearly between grade 0 and
    the rest (``least_z`` standard errors), at most ``max_words``. Without any grade
    above 0, or any such word, the model knows no words and rates every text alike.
    """
    known = labelled.where("text IS NOT NULL AND grade >= 0").select("doc_id", F.col("grade").cast("int").alias("grade"), "text")
    chosen = known.select("doc_id", F.xxhash64("doc_id").alias("_place")).orderBy("_place", "doc_id").limit(max_rows).select("doc_id")
    sample = known.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
    totals = {r["grade"]: r["count"] for r in sample.groupBy("grade").count().collect()}
    clean, rest = totals.get(0, 0), sum(n for grade, n in totals.items() if grade > 0)
    nothing = OrdinalModel([], np.zeros(0), np.array([np.log((clean + 1) / (rest + 1))]))
    if not clean or not rest:
        return nothing
    bare = F.transform(F.split(F.lower("text"), r"\s+"), lambda w: F.regexp_replace(w, EDGES, ""))
    stems = F.transform(F.filter("bare", lambda w: F.length(w) > STEM), lambda w: F.concat(F.left(w, F.lit(STEM)), F.lit("*")))
    words = F.explode(F.array_distinct(F.concat("bare", stems))).alias("word")
    counts = sample.select("grade", bare.alias("bare")).select("grade", words).groupBy("word").agg(
        F.sum((F.col("grade") == 0).cast("long")).alias("a"), F.sum((F.col("grade") > 0).cast("long")).alias("b")
    )
    share = (F.col("a") + F.col("b")) / (clean + rest)
    z = (F.col("b") / rest - F.col("a") / clean) / F.sqrt(share * (1 - share) * (1 / clean + 1 / rest))
    telling = counts.where(F.col("a") + F.col("b") >= least_texts).where("word <> ''").withColumn("z", F.abs(z)).where(F.col("z") >= least_z)
    chosen = [r["word"] for r in telling.orderBy(F.desc("z"), "word").limit(max_words).collect()]
    if not chosen:
        return nothing

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[list[int]] = [[] for _ in range(batch.num_rows)]
            for row, word in word_hits(batch.column(1), pa.array(chosen)):
                for r, w in zip(row.tolist(), word.tolist()):
                    found[r].append(w)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["grade", "words"])

    rows = sample.select("grade", "text").mapInArrow(hits, "grade int, words array<int>").toPandas()
    size = rows["words"].map(len).to_numpy()
    word = np.concatenate(rows["words"].to_numpy()).astype(np.int64)
    weights, thresholds = fit_ordinal(np.repeat(np.arange(len(rows)), size), word, rows["grade"].to_numpy(), len(chosen))
    return OrdinalModel(chosen, weights, thresholds)


def rate_severity(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """(doc_id, severity, grade, toxic): the expected grade, the likeliest side of each threshold, and grade > 0.

    Whole texts are read. A null or empty text is rated as one without telling words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = pa.array(model.words, pa.string())
        for batch in batches:
            score = np.zeros(batch.num_rows)
            if len(words):
                for row, word in word_hits(pc.fill_null(batch.column(1), ""), words):
                    score += np.bincount(row, model.weights[word], batch.num_rows)
            above = model.above(score)
            grade = (above > 0.5).sum(axis=1).astype(np.int32)
            columns = [batch.column(0), pa.array(above.sum(axis=1)), pa.array(grade), pa.array(grade > 0)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "severity", "grade", "toxic"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, severity double, grade int, toxic boolean")
