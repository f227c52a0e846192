"""Prepare a text corpus for training: filter, deduplicate, decontaminate and pack.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame. :func:`run` stores every
stage's result and hands the stored table to the next, so a lost executor or a restart costs
one stage at most. All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.llm import decontaminate, language, lines, packing, simhash
from armscope.llm.queries import tokenizer_file
from armscope.llm.tables import fresh_name, read, stored

#: Posterior probability below which a document's language counts as unclear.
SURE = 0.5


def _recounted(docs: DataFrame, like: DataFrame) -> DataFrame:
    """``docs`` in the columns of ``like``, with ``n_chars`` counted anew where there is one."""
    return docs.select(*(F.char_length("text").cast(like.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in like.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those whose language is unclear."""
    name = fresh_name(docs, "found_language")
    found = language.identify(docs, language.fit(docs, tokenizer_file("piece_bpe_32k.model")), name)
    return found.where((F.col(f"{name}.lang") != language.UNDETERMINED) & (F.col(f"{name}.score") >= SURE)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that many documents share, but for one document each."""
    return _recounted(lines.drop_repeated_lines(docs), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that also stand in the benchmark."""
    return _recounted(decontaminate.cut_passages(docs, read(spark, folder, "benchmark")), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and place them in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``; returns the packed pieces."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
