"""Corpus jobs over the stored tables ``documents``, ``labels`` and ``benchmark`` of a folder.

Each function takes ``(spark, folder)``, applies one operator to the whole table and returns
one row per document or piece. Digests (hashes of texts, spans, ids) stand in for bulky
results, so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.llm import byte_pairs, decontaminate, divergence, language, lines, packing, pii, quality, rules, simhash, toxicity
from armscope.llm.tables import fold, read

#: Score from which a document counts as positive.
POSITIVE = 0.3


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "documents").select("doc_id", "text")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; a fifth of the labels is held out of learning."""
    docs = _texts(spark, folder)
    model = quality.fit(docs, read(spark, folder, "labels"), fold("id", 5) != 0)
    scored = quality.score_quality(docs, model, "score")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= POSITIVE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of them is held out of learning."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs, tokenizer_file("piece_bpe_32k.model"), fold("id", 4) != 2)
    found = language.identify(docs.select("doc_id", "text"), model, "found")
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document has and loses, and the SHA-256 of what stays."""
    kept = lines.drop_repeated_lines(_texts(spark, folder))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that stand in benchmark passages, and from how many items."""
    found = decontaminate.find_passages(_texts(spark, folder), read(spark, folder, "benchmark"), "found")
    digest = F.sha2(F.array_join("found.items", ",").cast("binary"), 256)
    return found.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("bigint").alias("n_items"), digest.alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by fixed pattern, and where all of it stands."""
    docs = _texts(spark, folder)
    found = pii.find_personal_data(docs, pii.fit(docs), "found")
    joined = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")
    count = lambda kind: F.size(F.filter("found.fixed", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, pii.KINDS), F.sha2(joined("found.fixed").cast("binary"), 256).alias("base_sha256"), joined("found.spans").alias("spans"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out of learning."""
    docs = _texts(spark, folder)
    model = toxicity.fit(docs, read(spark, folder, "labels"), fold("id", 4) != 2)
    scored = toxicity.score_toxicity(docs, model, "score")
    return scored.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", (F.col("score") >= POSITIVE).cast("int").alias("predicted"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts that the quality rules look at, and whether each document is kept."""
    docs = _texts(spark, folder)
    judged = rules.apply_rules(docs, rules.fit(docs, read(spark, folder, "labels")), "judged")
    return judged.select("doc_id", "judged.*")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return packing.pack_documents(_texts(spark, folder), tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near-duplicates it is in."""
    found = simhash.near_duplicates(_texts(spark, folder))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of each document's byte-pair ids, and the digest of what they decode to."""
    back = byte_pairs.encode_texts(_texts(spark, folder), tokenizer_file("byte_bpe_50k.tiktoken"), decoded="decoded")
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return back.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(ids.cast("binary"), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the words of every source differ from other sources and from the language."""
    return divergence.audit_sources(read(spark, folder, "documents").select("text", "lang", "source"))
