"""Removing lines that repeat across documents, with Spark expressions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armscope.llm.tables import fresh_name, stored

_SPACE = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_keys(lines: Column) -> Column:
    """Each line without ASCII white space at its ends, A-Z as a-z and all else as it is."""

    def folded(bare: Column) -> Column:
        # lower() equals the ASCII rule where all characters are ASCII, and is much faster there.
        return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))

    return F.transform(F.transform(lines, lambda line: F.btrim(line, F.lit(_SPACE))), folded)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Drop lines found in at least ``min_docs`` documents, except in the largest id that holds them.

    Lines are compared by :func:`line_keys`; keys shorter than ``min_chars`` code points never
    count. Returns ``docs`` with ``text`` replaced by the lines that stay, joined by line
    feeds, and with the new columns ``n_lines`` (before) and ``n_dropped``; existing columns
    of these names are replaced.

    A NULL or empty text is one empty line and comes back empty. Rows that share
    an id count as one document, so all rows with the largest id keep their lines. Rows
    without an id keep all lines and don't count. An empty table gives no rows.

    Only hashes of lines (96 bits), ids and positions are counted and joined; texts move
    once, to meet the positions of their dropped lines. Lines are first dealt by hash and id
    and counted there, so a line in a third of all documents costs one row per task after that.
    """
    whole = fresh_name(docs, "text_hash")
    lines = F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)
    # One entry for each line that can count: its place and hash.
    marks = F.transform(
        line_keys(lines),
        lambda key, at: F.when(F.char_length(key) >= min_chars, F.struct(at.alias("at"), F.xxhash64(key).alias("h"), F.hash(key).alias("g"))),
    )
    placed = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(F.col(text)).alias("whole"), F.inline(F.filter(marks, lambda m: m.isNotNull()))
    )
    once = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.explode(F.array_distinct(F.transform(F.filter(marks, lambda m: m.isNotNull()), lambda m: F.struct(m.h.alias("h"), m.g.alias("g"))))).alias("key")
    )
    # Stored, so that the join below reads it as it is and Spark can split a common line's rows.
    common = stored(
        once.groupBy(F.col("key.h").alias("h"), F.col("key.g").alias("g"))
        .agg(F.count_distinct("id").alias("docs"), F.max("id").alias("keeper"))
        .where(F.col("docs") >= min_docs)
        .select("h", "g", "keeper"),
        "common-lines",
    )
    dropped = (
        placed.join(common, ["h", "g"])
        .where(F.col("id") != F.col("keeper"))
        .groupBy("id", "whole")
        .agg(F.collect_set("at").alias("dropped_at"))
        .select(F.col("id").alias(f"{whole}_id"), F.col("whole").alias(f"{whole}_of"), F.col("dropped_at").alias(f"{whole}_at"))
    )
    at = F.coalesce(F.col(f"{whole}_at"), F.array().cast("array<int>"))
    # transform over a one-element array binds the split text to a name, so it is split once.
    kept = F.transform(
        F.array(lines),
        lambda all_lines: F.when(F.size(at) == 0, F.array_join(all_lines, "\n")).otherwise(
            F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), at), lambda i: F.get(all_lines, i)), "\n")
        ),
    )[0]
    same = (F.col(id_col) == F.col(f"{whole}_id")) & (F.xxhash64(F.col(text)) == F.col(f"{whole}_of"))
    out = {"n_lines": F.size(lines).cast("bigint"), "n_dropped": F.size(at).cast("bigint"), text: kept}
    columns = [F.col(c) for c in docs.columns if c.lower() not in {k.lower() for k in out}]
    return docs.join(dropped, same, "left").select(*columns, *(v.alias(k) for k, v in out.items()))
