"""How far the sources of each language differ in their words, in exact whole numbers."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armscope.llm.tables import stored

#: Entries (a word of a source) that a block may hold in memory before it is spilled.
BLOCK = 1_000_000
#: Pairs of sources that are compared at once.
PAIRS = 1 << 20
_RUN = ["lang", "term", "source", "n", "docs"]
#: Letters A-Z in lower case, other ASCII characters as spaces, and bytes of all others as they are.
_LETTERS = bytes(b | 32 if chr(b).isalpha() and b < 128 else 32 if b < 128 else b for b in range(256))


def term_runs(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", block: int = BLOCK) -> DataFrame:
    """Word counts of blocks of documents: ``lang, term, source, n, docs``, each source's words sorted.

    Words are runs of ASCII letters and non-ASCII characters; only A-Z are lower-cased. Each
    task reads its documents once and counts in memory. When a block holds more than ``block``
    entries, it is handed to Spark as a sorted run, and the next one begins. ``docs`` is the
    number of rows with the word. Every language and source also has a row with an empty word,
    so those without words are known too. NULLs are read as empty text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def spill() -> Iterator[pa.RecordBatch]:
            for (of_lang, of_source), (n, held_by) in sorted(counts.items()):
                terms = sorted(n)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(of_lang, len(terms)),
                        pa.array(terms, pa.binary()).cast(pa.string()),
                        pa.repeat(of_source, len(terms)),
                        pa.array(map(n.__getitem__, terms), pa.int64()),
                        pa.array(map(held_by.__getitem__, terms), pa.int64()),
                    ],
                    _RUN,
                )
            counts.clear()

        for batch in batches:
            for body, *group in zip(*(column.to_pylist() for column in batch.columns)):
                n, held_by = counts.setdefault(tuple(group), (Counter({b"": 0}), Counter({b"": 0})))
                terms = body.translate(_LETTERS).split()
                n.update(terms)
                held_by.update(set(terms))
            if sum(len(n) for n, _ in counts.values()) > block:
                yield from spill()
        yield from spill()

    filled = [F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in ((text, "body"), (lang, "lang"), (source, "source"))]
    readable = docs.select(*filled).withColumn("body", F.col("body").cast("binary"))
    return readable.mapInArrow(count, "lang string, term string, source string, n bigint, docs bigint")


def _starts(*columns: pa.ChunkedArray) -> np.ndarray:
    """Rows that differ from the row before in any of the columns; row 0 is one of them."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for column in columns:
        new[1:] |= pc.not_equal(column.slice(1), column.slice(0, max(len(column) - 1, 0))).to_numpy()
    return np.flatnonzero(new)


def term_frequencies(runs: DataFrame, min_docs: int = 10) -> DataFrame:
    """Words in at least ``min_docs`` documents of a language, with their count in each source.

    Returns ``lang, term, sources, counts``, one row a word; the row of the empty word lists every
    source. The runs are dealt to shards by the hash of language and word. Spark's sort merges those
    of a shard on a heap, spilling what memory can't hold, and one pass adds up what then lies together.
    """

    def words(rows: pa.Table) -> pa.RecordBatch:
        starts = _starts(rows["lang"], rows["term"])
        lengths = np.diff([*starts, len(rows)])
        docs = np.add.reduceat(rows["docs"].to_numpy(), starts) if len(rows) else np.array([], np.int64)
        kept = (docs >= min_docs) | (pc.binary_length(rows["term"]).to_numpy()[starts] == 0)
        entries = rows.filter(pa.array(np.repeat(kept, lengths))).combine_chunks()
        ends = pa.array(np.cumsum([0, *lengths[kept]]), pa.int32())
        lists = [pa.ListArray.from_arrays(ends, pa.concat_arrays(entries[c].chunks or [pa.array([], entries[c].type)])) for c in ("source", "n")]
        first = rows.take(pa.array(starts[kept], pa.int64()))
        return pa.RecordBatch.from_arrays([*(pa.concat_arrays(first[c].chunks or [pa.array([], pa.string())]) for c in ("lang", "term")), *lists], ["lang", "term", "sources", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_word = None
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if open_word is None else pa.concat_tables([open_word, rows])
            if not len(rows):
                continue
            # One row for each source of a word, so a word never holds more rows than there are sources.
            starts = _starts(rows["lang"], rows["term"], rows["source"])
            sums = [pa.array(np.add.reduceat(rows[c].to_numpy(), starts)) for c in ("n", "docs")]
            rows = pa.table([*(rows[c].take(pa.array(starts)) for c in _RUN[:3]), *sums], _RUN)
            last = int(_starts(rows["lang"], rows["term"])[-1])
            yield words(rows.slice(0, last))
            open_word = rows.slice(last)
        if open_word is not None:
            yield words(open_word)

    shards = runs.repartition("lang", "term").sortWithinPartitions("lang", "term", "source")
    return shards.mapInArrow(merge, "lang string, term string, sources array<string>, counts array<bigint>")


def share(n: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``1 + floor(10**9 * (n + 2) / size)`` by long division, as the product may exceed 64 bits."""
    rest, whole = n + 2, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, size)
        whole = whole * 1000 + digits
    return 1 + whole


def apart(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """``floor((p - q)**2 / (p + q))`` of positive shares."""
    return (p - q) ** 2 // (p + q)


@dataclass(frozen=True)
class Language:
    """The sources of a language in order, their numbers of counted words, and the vocabulary's size."""

    sources: list[str]
    words: np.ndarray
    vocabulary: int

    @property
    def sizes(self) -> np.ndarray:
        """What shares in each source are taken of; 1 where there is no word at all."""
        return np.maximum(self.words + 2 * self.vocabulary, 1)

    @property
    def absent(self) -> np.ndarray:
        """Share of a word that a source doesn't have."""
        return share(np.zeros(len(self.sources), np.int64), self.sizes)


def languages(frequencies: DataFrame) -> dict[str, Language]:
    """Totals of every language and source.

    The comparison gives a row for each pair of a language's sources, so its result is as large
    as the square of what is gathered here.
    """
    totals = frequencies.select("lang", F.inline(F.arrays_zip("sources", "counts"))).groupBy("lang", "sources").agg(F.sum("counts").alias("words"))
    kept = {r["lang"]: r["n"] - 1 for r in frequencies.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    found: dict[str, list[tuple[str, int]]] = {}
    for r in totals.collect():
        found.setdefault(r["lang"], []).append((r["sources"], r["words"]))
    return {k: Language([s for s, _ in sorted(v)], np.array([n for _, n in sorted(v)], np.int64), kept[k]) for k, v in found.items()}


_PARTIAL = "lang string, source string, other string, value bigint"


def _shared_words(frequencies: DataFrame, known: dict[str, Language]) -> DataFrame:
    """For each pair of sources, what their shared words add to the sum of words that only one has."""

    def correct(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, words in frame[frame["term"] != ""].groupby("lang"):
                of, order = known[lang], {s: k for k, s in enumerate(known[lang].sources)}
                lengths = words["sources"].map(len).to_numpy()
                source = np.fromiter((order[s] for many in words["sources"] for s in many), np.int64, lengths.sum())
                p, absent = share(np.concatenate(words["counts"].to_numpy()).astype(np.int64), of.sizes[source]), of.absent[source]
                # Each source of a word meets those behind it; what one has to meet is never more than all sources.
                partners = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(source)) - 1
                reach = np.cumsum(partners)
                first = 0
                while first < len(source):
                    last = max(int(np.searchsorted(reach, (reach[first - 1] if first else 0) + PAIRS)), first + 1)
                    some = partners[first:last]
                    a = np.repeat(np.arange(first, last), some)
                    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(some) - some, some)
                    first = last
                    if not len(a):
                        continue
                    value = apart(p[a], p[b]) - apart(p[a], absent[b]) - apart(absent[a], p[b]) + apart(absent[a], absent[b])
                    pair = source[a] * len(of.sources) + source[b]
                    by_pair = np.argsort(pair, kind="stable")
                    pairs, starts = np.unique(pair[by_pair], return_index=True)
                    left, right = np.divmod(pairs, len(of.sources))
                    names = np.array(of.sources, object)
                    yield pd.DataFrame({"lang": lang, "source": names[left], "other": names[right], "value": np.add.reduceat(value[by_pair], starts)})

    return frequencies.mapInPandas(correct, _PARTIAL)


def _single_words(frequencies: DataFrame, known: dict[str, Language]) -> DataFrame:
    """For each pair of sources, the sum over all words as if no word were in both.

    Words that a source has equally often count alike, so one comparison serves them all.
    """

    def compare(key: tuple, words: pd.DataFrame) -> pd.DataFrame:
        lang, name = key
        of = known[lang]
        own = of.sources.index(name)
        absent = of.absent
        base = apart(absent[own], absent)
        # Counted for one of the two sources only, as the pair comes up twice.
        value = np.where(np.arange(len(base)) > own, base * of.vocabulary, 0)
        p, times = share(words["counts"].to_numpy(np.int64), of.sizes[own]), words["times"].to_numpy(np.int64)
        step = max(PAIRS // len(base), 1)
        for k in range(0, len(p), step):
            value = value + ((apart(p[k : k + step, None], absent) - base) * times[k : k + step, None]).sum(0)
        others = pd.DataFrame({"lang": lang, "source": name, "other": of.sources, "value": value})
        return others[others["other"] != name]

    counts = frequencies.select("lang", F.inline(F.arrays_zip("sources", "counts"))).groupBy("lang", "sources", "counts").agg(F.count("*").alias("times"))
    return counts.groupBy("lang", "sources").applyInPandas(compare, _PARTIAL)


def source_pairs(frequencies: DataFrame, known: dict[str, Language]) -> DataFrame:
    """Divergence of every two sources of a language over all its words: ``lang, source, other, value``."""
    parts = _single_words(frequencies, known).union(_shared_words(frequencies, known))
    sums = parts.groupBy("lang", F.least("source", "other").alias("a"), F.greatest("source", "other").alias("b")).agg(F.sum("value").alias("value"))
    both = F.array(*(F.struct(F.col(x).alias("source"), F.col(y).alias("other"), "value") for x, y in (("a", "b"), ("b", "a"))))
    return sums.select("lang", F.inline(both))


def typical_terms(frequencies: DataFrame, known: dict[str, Language]) -> DataFrame:
    """Words that a source has more often than its language, and how far: ``lang, source, term, value``."""

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, words in frame.groupby("lang"):
                of, order = known[lang], {s: k for k, s in enumerate(known[lang].sources)}
                q = share(words["counts"].map(sum).to_numpy(np.int64), np.maximum(of.words.sum() + 2 * of.vocabulary, 1))
                flat = words.assign(q=q).explode(["sources", "counts"])
                n, q = flat["counts"].to_numpy(np.int64), flat["q"].to_numpy(np.int64)
                p = share(n, of.sizes[flat["sources"].map(order).to_numpy(np.int64)])
                more = pd.DataFrame({"lang": lang, "source": flat["sources"], "term": flat["term"], "value": apart(p, q)})
                yield more[(n > 0) & (p > q)]

    return frequencies.where("term != ''").mapInPandas(compare, "lang string, source string, term string, value bigint")


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", min_docs: int = 10, top: int = 10) -> DataFrame:
    """Compare the words of every source with those of the other sources and of its language.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` has every other source of the
    language, part ``term`` the ``top`` words that are most over-represented; the largest value has
    rank 1, ties go by item. Words in fewer than ``min_docs`` documents of a language don't count.
    A value is the sum of ``(p - q)**2 / (p + q)``, rounded down for each word, over smoothed shares
    ``p`` and ``q`` in parts of 10**9, all in whole numbers.

    NULL texts, languages and sources count as empty text, and repeated rows as documents of their
    own. A source without counted words is compared like any other; in a language without any, all
    values are 0. An empty table gives no rows; other columns of ``docs`` are not read.
    """
    frequencies = stored(term_frequencies(term_runs(docs, text, lang, source), min_docs), "frequencies")
    known = languages(frequencies)
    ranked = lambda rows: rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    pairs = ranked(source_pairs(frequencies, known).withColumnRenamed("other", "item")).withColumn("part", F.lit("pair"))
    terms = ranked(typical_terms(frequencies, known).withColumnRenamed("term", "item")).where(F.col("rank") <= top).withColumn("part", F.lit("term"))
    return pairs.unionByName(terms).select("lang", "source", "part", "item", "value", "rank")
