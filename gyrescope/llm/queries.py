"""The corpus operators applied to whole tables, each a function of (spark, folder of tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gyrescope.llm import alignment, hilbert, lengths, mixing, perplexity, personal, pieces, repeats, secrets, severity, simhash, stable
from gyrescope.llm.spans import count_kind, span_list
from gyrescope.llm.vectors import usable_vectors

TOKENIZER = "piece_bpe_32k.model"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the documents that people have labelled as good."""
    return read(spark, folder, "labels").where("quality = 1").select("doc_id")


def tokenizer_model(name: str = TOKENIZER) -> bytes:
    """A tokenizer file, by default the SentencePiece model, from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _span_digest(spans: Column, kinds: list[str], base: list[str]) -> dict[str, Column]:
    counts = {f"n_{kind}": count_kind(spans, kind) for kind in base}
    known = F.filter(spans, lambda s: s["kind"].isin(base))
    return counts | {"base_sha256": F.sha2(span_list(known, kinds), 256), "spans": span_list(spans, kinds)}


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents read like trusted text, by perplexity."""
    return perplexity.classify_quality(read(spark, folder, "documents"), trusted_ids(spark, folder))


def document_simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by SimHash of 4-word shingles, at most 4 bits apart."""
    groups = simhash.simhash_groups(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in each document: counts and positions."""
    found = secrets.with_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    digest = _span_digest(F.col("spans"), secrets.KINDS, secrets.KINDS[:3])
    return found.select("doc_id", *[c.alias(name) for name, c in digest.items()])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that every source gets the same share of characters, in random order."""
    return mixing.mix_sources(read(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document, and whether decoding them gives the text back."""
    return pieces.encode_texts(read(spark, folder, "documents"), tokenizer_model())


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    rows = usable_vectors(read(spark, folder, "embeddings"))
    return hilbert.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate vectors of the same label: links, components and which to keep."""
    return stable.near_vectors(read(spark, folder, "embeddings"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in each document: counts and positions."""
    found = personal.find_personal_data(read(spark, folder, "documents"))
    digest = _span_digest(F.col("spans"), personal.KINDS, personal.KINDS[:4])
    return found.select("doc_id", *[c.alias(name) for name, c in digest.items()])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of toxic language in each document.

    Grade 1 is a document labelled toxic, grade 2 one that is of no use besides.
    """
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    grade = F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2).otherwise(1)
    graded = labels.where("toxic IS NOT NULL").select("doc_id", grade.alias("grade"))
    model = severity.train_severity(docs.select("doc_id", "text").join(graded, "doc_id"))
    return severity.rate_severity(docs, model)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without 50-byte strings of earlier documents."""
    found = repeats.remove_repeats(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of word-level BPE tokens of each document, and whether they exceed a context of 2,048."""
    return lengths.count_tokens(read(spark, folder, "documents"), tokenizer_model(WORD_TOKENIZER).decode())


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How byte-level and SentencePiece tokens of each document line up."""
    byte_level = tokenizer_model(BYTE_LEVEL_TOKENIZER).decode()
    return alignment.align_tokens(read(spark, folder, "documents"), byte_level, tokenizer_model())
