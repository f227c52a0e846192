"""Finding and cutting benchmark passages in training texts."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.llm.fm_index import FMIndex
from armscope.llm.tables import fresh_name

#: Characters of benchmark text that one block of phrases holds in a task's memory.
BLOCK_CHARS = 16_000_000
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = bytes(range(256)).translate(bytes(c + 32 if 65 <= c <= 90 else c for c in range(256)))
#: Maps bytes to lower case, and those that are in no word to spaces.
_FOLD = bytes(c if c >= 128 or chr(c).isdigit() or 97 <= c <= 122 else 32 for c in _LOWER)


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: runs of ASCII letters (as a-z), digits and all non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


class Phrases:
    """Every window of some benchmark items, as rows of word numbers by window length."""

    def __init__(self, items: list[tuple[str, str | None]], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for k in range(max(1, len(ids) - window + 1) if ids else 0):
                found.setdefault(tuple(ids[k : k + window]), set()).add(item)
        self.shortest = min(map(len, found), default=1)
        self.groups = []
        for size in sorted({len(p) for p in found}):
            rows = [p for p in found if len(p) == size]
            self.groups.append((np.array(rows, np.int64), [sorted(found[p]) for p in rows]))

    def find(self, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
        """Words hit in the concatenated texts, where each text begins, and the items found in each.

        Texts are arrays of word numbers, 0 for words in no phrase. Such words cut a text into
        runs; runs shorter than the shortest phrase can't hold one, and the index is built over
        the rest.
        """
        begins = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)))
        stream = np.zeros(int(begins[-1]) + 1, np.int64)
        for begin, ids in zip(begins, texts):
            stream[begin : begin + len(ids)] = ids
        hit, items = np.zeros(len(stream), bool), [set() for _ in texts]
        edge = np.flatnonzero(np.diff(np.concatenate(([0], stream > 0, [0]))))
        run_from, run_to = edge[::2], edge[1::2]
        long = run_to - run_from >= self.shortest
        run_from, run_to = run_from[long], run_to[long]
        if not len(run_from) or not self.groups:
            return hit, begins, items
        sizes = run_to - run_from + 1  # with the 0 behind each run
        place = np.arange(int(sizes.sum())) + np.repeat(run_from - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
        index = FMIndex(stream[place])
        change = np.zeros(len(stream) + 1, np.int64)
        for patterns, owners in self.groups:
            low, high = index.search(patterns)
            count = np.maximum(high - low, 0)
            which = np.repeat(np.arange(len(patterns)), count)
            rows = np.arange(int(count.sum())) + np.repeat(low - np.concatenate(([0], np.cumsum(count)[:-1])), count)
            starts = place[index.locate(rows)]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + patterns.shape[1], -1)
            text = np.searchsorted(begins, starts, side="right") - 1
            for t, p in np.unique(np.stack((text, which), axis=1), axis=0).tolist():
                items[t].update(owners[p])
        return np.cumsum(change[:-1]) > 0, begins, items


def phrase_blocks(benchmark: DataFrame, window: int, id_col: str, text: str) -> list[Broadcast]:
    """The benchmark's phrases, in as many blocks of bounded size as it takes.

    Each block is gathered and sent on its own, and tasks hold one at a time.
    """
    chars = benchmark.agg(F.sum(F.char_length(text))).first()[0] or 0
    blocks = int(chars) // BLOCK_CHARS + 1
    context = benchmark.sparkSession.sparkContext
    known = benchmark.where(F.col(text).isNotNull()).select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    share = F.pmod(F.xxhash64("item", "text"), F.lit(blocks))
    return [context.broadcast(Phrases([tuple(r) for r in known.where(share == k).collect()], window)) for k in range(blocks)]


SPANS = "array<struct<start:int,stop:int>>"


def find_passages(docs: DataFrame, benchmark: DataFrame, column: str, window: int = 10, text: str = "text", item_col: str = "item_id", item_text: str = "text") -> DataFrame:
    """Add ``column``: what of each text also stands in the benchmark.

    A phrase is ``window`` consecutive words of an item, or a shorter item as a whole. The
    new struct holds ``n_words``; ``n_hit``, the words inside any occurrence of a phrase;
    ``items``, the sorted ids of items with a phrase in the text; and ``spans``, the merged
    parts to remove as code points, from the first to past the last letter of words in a row
    that are hit.

    NULL and empty texts have no words. Items without words are never found, items with equal
    ids count as one, and with an empty benchmark nothing is hit. Each Arrow batch of texts is
    a shard with an FM-index of its own; nothing is shuffled.
    """
    blocks = phrase_blocks(benchmark, window, item_col, item_text)

    @F.pandas_udf(f"n_words bigint, n_hit bigint, items array<string>, spans {SPANS}")
    def passages(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield _search(texts.tolist(), [b.value for b in blocks])

    return docs.withColumn(column, passages(F.col(text)))


def _search(texts: list[str | None], blocks: list[Phrases]) -> pd.DataFrame:
    hits, items = None, [set() for _ in texts]
    for phrases in blocks:
        numbers = phrases.numbers.get
        ids = []
        for body in texts:
            words = words_of(body)
            ids.append(np.fromiter(map(numbers, words, repeat(0)), np.int32, len(words)))
        found, begins, owners = phrases.find(ids)
        hits = found if hits is None else hits | found
        for mine, more in zip(items, owners):
            mine |= more
    rows = []
    for k, body in enumerate(texts):
        mine = hits[begins[k] : begins[k + 1] - 1]
        rows.append((len(mine), int(mine.sum()), sorted(items[k]), _merged(body, mine) if items[k] else []))
    return pd.DataFrame(rows, columns=["n_words", "n_hit", "items", "spans"])


def _merged(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    words = [m.span() for m in _WORD.finditer(text.translate({c: c + 32 for c in range(65, 91)}))]
    edge = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0]))))
    return [{"start": words[a][0], "stop": words[b - 1][1]} for a, b in zip(edge[::2], edge[1::2])]


def cut_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text; clean texts stay as they are.

    All columns are kept. A text of nothing but passages keeps the characters around them.
    """
    name = fresh_name(docs, "passages")
    found = find_passages(docs, benchmark, name, window, text)
    spans = F.col(f"{name}.spans")
    # What stays: before the first span, between neighbours, and after the last one.
    bounds = F.arrays_zip(F.concat(F.array(F.lit(0)), spans["stop"]).alias("a"), F.concat(spans["start"], F.array(F.char_length(text))).alias("b"))
    kept = F.array_join(F.transform(bounds, lambda x: F.substring(F.col(text), x["a"] + 1, x["b"] - x["a"])), "")
    cleaned = F.when(F.size(spans) > 0, kept).otherwise(F.col(text))
    return found.select(*(cleaned.alias(c) if c == text else F.col(c) for c in docs.columns))
