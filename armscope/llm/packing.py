"""Packing tokenised documents into training sequences of one fixed length."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armscope.llm.byte_pairs import SPLIT
from armscope.llm.tables import held, stored

#: Documents whose pieces are handed over together.
TOGETHER = 250
#: Partial fillings that one search may visit before it settles for the best one found.
VISITS = 20_000
#: Pieces of one length that are numbered together, about.
NUMBERED = 10_000
#: Words and gaps of twice this length are left to the vocabulary's own library: ranked merging takes the square of their length.
LONG = 1000


def _bytes_of_characters() -> dict[str, int]:
    """The byte behind each character of byte-level vocabularies, which write bytes that can't be seen as characters from 256 on."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + k): b for k, b in enumerate(hidden)}


def ranked_encoding(tokenizer):
    """The same encoding by ranks, which takes half the time, or ``None`` if the vocabulary has no such form.

    It has one if it merges bytes, splits texts in the usual way and numbers its tokens in the order of merging.
    """
    import tiktoken

    parts = json.loads(tokenizer.to_str())
    model, split, added = parts["model"], parts["pre_tokenizer"] or {}, parts["added_tokens"]
    usual = split.get("type") == "ByteLevel" and split["use_regex"] and not split["add_prefix_space"] and not parts["normalizer"]
    changed = any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
    if model["type"] != "BPE" or not usual or changed or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip")):
        return None
    merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if any(a >= b for a, b in zip(merged, merged[1:])):
        return None
    special, byte = {t["content"]: t["id"] for t in added}, _bytes_of_characters()
    ranks = {bytes(map(byte.__getitem__, token)): rank for token, rank in model["vocab"].items() if token not in special}
    return tiktoken.Encoding("ranked", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def has_long_run(text: str) -> bool:
    """Whether a text may hold a word or gap of ``LONG`` characters; always true from twice that length on."""
    return any(len(text[k : k + LONG].split(None, 1)) < 2 for k in range(0, len(text) - LONG + 1, LONG))


class TokenCounter:
    """Token ids of texts as little-endian 32-bit numbers, by a vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.ranked = ranked_encoding(self.tokenizer)

    def encode(self, text: str) -> bytes:
        """Ids of a text; special tokens in it count as such, and none are added."""
        if self.ranked is None or has_long_run(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.ranked.encode_to_numpy(text, allowed_special="all")
        return np.asarray(ids, "<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    A document is its text's ids and then ``end_id``. Only longer ones are cut: all pieces
    but the first are full. Returns ``doc_id``, ``piece`` (from 0), ``start``, ``length``,
    ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers) and, if asked for,
    ``ids``. NULL and empty texts are just ``end_id``; repeated rows and rows without an id
    give pieces like any other.
    """
    import zlib

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = held(f"tokens {tokenizer}", lambda: TokenCounter(tokenizer))
        end = np.array([end_id], "<u4").tobytes()
        for some in (batch.slice(k, TOGETHER) for batch in batches for k in range(0, len(batch), TOGETHER)):
            rows, parts = [], []
            for doc_id, body in zip(*(column.to_pylist() for column in some.columns)):
                data = counter.encode(body or "") + end
                n = len(data) // 4
                bounds = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for k, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    parts.append(data[4 * a : 4 * b])
                    rows.append((doc_id, k, a, b - a, zlib.crc32(parts[-1])))
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))]
            if with_ids:
                begins = np.cumsum([0, *(row[3] for row in rows)], dtype=np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(begins), pa.array(np.frombuffer(b"".join(parts), "<i4"))))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids])

    return docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text).alias("text")).mapInArrow(cut, schema)


@dataclass(frozen=True)
class Filling:
    """Lengths that share a sequence, the largest first, and how many sequences are filled so."""

    lengths: tuple[int, ...]
    times: int


def best_filling(room: int, free: np.ndarray, present: int) -> tuple[int, ...]:
    """Lengths that fill ``room`` with the least waste, by branch and bound.

    ``free[n]`` pieces of length ``n`` are left; bit ``n`` of ``present`` says whether there is
    one. Lengths are tried from large to small, so the first filling is the best fit of single
    pieces. A branch is left when even pieces as large as the last one can't beat the best
    waste so far. A filling that replaces one piece by smaller ones of no larger sum is
    dominated, and is visited only after the one that it can't beat.
    """
    best: tuple[int, tuple[int, ...]] = (0, ())
    visits = 0

    def largest(up_to: int) -> int:
        return (present & ((1 << (up_to + 1)) - 1)).bit_length() - 1

    def grow(left: int, chosen: tuple[int, ...], slots: int) -> bool:
        """Try fillings with at most ``slots`` more pieces; true once no waste is left."""
        nonlocal best, visits
        length = largest(min(left, chosen[-1]) if chosen else left)
        while length > 0:
            visits += 1
            filled = room - left
            if filled + slots * length <= best[0] or visits > VISITS:
                return False
            if chosen.count(length) < free[length]:
                if filled + length > best[0]:
                    best = (filled + length, (*chosen, length))
                    if filled + length == room:
                        return True
                if slots > 1 and grow(left - length, (*chosen, length), slots - 1):
                    return True
            length = largest(length - 1)
        return False

    for slots in (1, 2, 3, 4, 8, 64, room):
        if grow(room, (), slots) or visits > VISITS:
            break
    # What the search left open is closed by best fit.
    filled, chosen = best
    while (length := largest(room - filled)) > 0:
        while length > 0 and chosen.count(length) >= free[length]:
            length = largest(length - 1)
        if length <= 0:
            break
        filled, chosen = filled + length, (*chosen, length)
    return chosen


def plan_fillings(counts: dict[int, int], capacity: int = 2048) -> list[Filling]:
    """Fill sequences around the largest piece left, until no piece is left.

    Pieces of one length are alike, so the plan works on ``counts`` by length, at most
    ``capacity`` numbers however large the corpus is, and repeats a filling as often as its
    pieces last.
    """
    free = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        free[length] = count
    present = sum(1 << int(n) for n in np.flatnonzero(free))
    plan = []
    while present:
        top = present.bit_length() - 1
        free[top] -= 1
        rest = best_filling(capacity - top, free, present if free[top] else present ^ (1 << top)) if top < capacity else ()
        free[top] += 1
        lengths = (top, *sorted(rest, reverse=True))
        times = min(int(free[n]) // lengths.count(n) for n in set(lengths))
        for n in set(lengths):
            free[n] -= times * lengths.count(n)
            if not free[n]:
                present ^= 1 << n
        plan.append(Filling(lengths, times))
    return plan


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Place pieces into as few sequences of ``capacity`` tokens as the search finds.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and any other
    columns, and should be a stored table, as it is read twice. Adds ``sequence_id`` and
    ``offset``; the places in a sequence follow each other from 0 without gaps.

    Pieces of one length are interchangeable: they are numbered within hashed shares of
    their length, so no task numbers a whole length, and the number decides the place.
    """
    shares = pieces.groupBy("length").agg(F.count("*").alias("n")).collect()
    counts = {int(r["length"]): int(r["n"]) for r in shares}
    plan = plan_fillings(counts, capacity)
    slots, used, first = [], dict.fromkeys(counts, 0), 0
    for filling in plan:
        offset = 0
        for length in dict.fromkeys(filling.lengths):
            slots.append((length, used[length], first, filling.times, offset))
            used[length] += filling.times * filling.lengths.count(length)
            offset += length * filling.lengths.count(length)
        first += filling.times
    slots.sort()
    table = np.array(slots or [(0, 0, 0, 1, 0)], np.int64)
    starts = (table[:, 0] << 48) | table[:, 1]

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        row = table[np.searchsorted(starts, (length << 48) | number, side="right") - 1]
        copy, turn = np.divmod(number - row[:, 1], row[:, 3])
        return pd.DataFrame({"sequence_id": row[:, 2] + turn, "offset": row[:, 4] + copy * length})

    # One row per length, so at most ``capacity`` rows.
    parts = pieces.sparkSession.createDataFrame([(n, c // NUMBERED + 1) for n, c in counts.items()], "shared_length bigint, shares bigint")
    share = F.pmod(F.xxhash64("doc_id", "piece"), F.col("shares"))
    dealt = pieces.join(F.broadcast(parts), F.col("length") == F.col("shared_length")).withColumn("share", share).drop("shared_length", "shares")
    sizes = dealt.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")
    sizes = sizes.select(F.col("length").alias("of_length"), F.col("share").alias("of_share"), before.alias("before"))
    number = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece")) - 1
    numbered = dealt.withColumn("number", number).join(sizes, (F.col("length") == F.col("of_length")) & (F.col("share") == F.col("of_share")))
    placed = numbered.withColumn("place", place("length", F.col("number") + F.col("before")))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text: str = "text", with_ids: bool = True) -> DataFrame:
    """Tokenise ``docs`` and pack them (see :func:`token_pieces` and :func:`pack`).

    Texts are tokenised once; the pieces are stored before they are placed.
    """
    return pack(stored(token_pieces(docs, tokenizer, capacity, end_id, id_col, text, with_ids), "pieces"), capacity)
