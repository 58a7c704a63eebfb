"""Training-corpus pipeline: from raw documents to a deduplicated, mixed, tokenized corpus.

Each stage takes ``(spark, docs, data_dir)`` and returns what it keeps; its result is
written as Parquet and read again as the next stage's ``docs``.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm import exact, langid, mixing, pieces, simhash
from eventide.llm.common import Workspace
from eventide.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter or without a language that the classifier trusts."""
    model = langid.fit_model(docs)
    judged = langid.identify(docs, model).where(~F.col("rejected"))
    return judged.select(*[F.col(f"`{c}`") for c in docs.columns])


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.drop_exact_duplicates(docs)


def distinct_fingerprints(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: 3-word shingles, at most 3 bits apart."""
    return simhash.drop_near_duplicates(docs, words=3, radius=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mixing.mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document in place of its text, and whether they decode to it."""
    return pieces.checked_tokens(docs, pieces.default_model())


STAGES = [
    ("language ID", known_language),
    ("exact dedup", distinct_texts),
    ("SimHash near-dedup", distinct_fingerprints),
    ("mixing sources", mixed_sources),
    ("SentencePiece encoding and decoding", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    work = Workspace(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = work.store(stage(spark, docs, data_dir))
    return docs
