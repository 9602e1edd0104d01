"""From raw documents to a training mix of tokens, in five stages over the whole table.

Each stage takes (spark, docs, folder of tables) and returns the documents for the
next one. ``run`` writes every stage to the shared checkpoint folder and reads it
back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gyrescope.llm import mixing, perplexity, pieces, secrets, simhash
from gyrescope.llm.common import stored
from gyrescope.llm.queries import read, tokenizer_model, trusted_ids


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that do not read like the trusted ones of their language."""
    return perplexity.keep_quality(docs, trusted_ids(spark, folder))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Overwrite credentials in the texts."""
    return secrets.redact(docs)


def balance_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until all sources weigh the same, in random order."""
    return mixing.mix_sources(docs, copy="_mixed_copy").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Turn the texts into token ids."""
    return pieces.encode_texts(docs, tokenizer_model())


STAGES = [
    ("quality", keep_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", balance_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, starting from the documents table."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
